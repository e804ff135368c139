"""Reproducible per-image random draws.

Spark's ``rand(seed)`` depends on partitioning and, inside a lambda, draws
again for every element. Augmentations instead draw from a keyed hash of
``seed:stage:epoch:image_id``: the same image, stage and pass always get the
same value, on any cluster layout, and different stages draw independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: 2^32, the range of the eight hex digits taken from the digest.
_TWO_POW_32 = 4294967296.0


def _text(value) -> Column:
    return value.cast("string") if isinstance(value, Column) else F.lit(str(value))


def keyed_uniform(image_id: Column, stage: str, seed: int = 42, epoch: int | Column = 0) -> Column:
    """Uniform draw on [0, 1) from the first 8 hex digits of md5('seed:stage:epoch:image_id')."""
    key = F.concat_ws(":", _text(seed), _text(stage), _text(epoch), image_id.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)
