"""Cutting shard images into messages, and the wire format of those messages.

A shard of N images is cut into whole groups of ``bs`` consecutive images in
file order; the remainder of each shard is dropped, never carried into the
next shard. Each group becomes one JSON line::

    {"0": {"feature-0": 125, ..., "feature-3071": 98, "label": 2}, "1": {...}}

with ", " between members and ": " after keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _check_bs(bs: int) -> None:
    if not isinstance(bs, int) or bs < 1:
        raise ValueError("bs must be an integer of at least 1")


def drop_remainder(images: DataFrame, bs: int) -> DataFrame:
    """Keep rows with ``row_idx < (shard_rows div bs) * bs``; needs ``shard_rows`` from ingestion."""
    _check_bs(bs)
    kept = F.floor(F.col("shard_rows") / bs) * bs
    return images.where(F.col("row_idx") < kept)


def assign_batches(images: DataFrame, bs: int) -> DataFrame:
    """Add message_idx = row_idx div bs and record_pos = row_idx mod bs."""
    _check_bs(bs)
    return images.withColumn("message_idx", F.floor(F.col("row_idx") / bs).cast("bigint")).withColumn(
        "record_pos", (F.col("row_idx") % bs).cast("int")
    )


def repeat_epochs(images: DataFrame, passes: int) -> DataFrame:
    """Each row once per pass, tagged with ``epoch`` 0..passes-1."""
    if passes < 1:
        raise ValueError("passes must be at least 1")
    return images.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))


def record_json(record_pos: Column, pixels_chw: Column, label: Column) -> Column:
    """One record as '"pos": {"feature-0": v, ..., "label": l}'."""
    fields = F.array_join(
        F.transform(pixels_chw, lambda v, i: F.concat(F.lit('"feature-'), i.cast("string"), F.lit('": '), v.cast("string"))),
        ", ",
    )
    return F.concat(F.lit('"'), record_pos.cast("string"), F.lit('": {'), fields, F.lit(', "label": '),
                    label.cast("string"), F.lit("}"))


def encode_messages(batched: DataFrame, keys=("folder", "shard", "message_idx")) -> DataFrame:
    """One JSON line per message; records in increasing record_pos order.

    Groups hold exactly ``bs`` rows, so each collected list is bounded by the
    batch size. Pixels travel through the shuffle as integer arrays and are
    formatted after grouping.
    """
    grouped = batched.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("record_pos", "label", "pixels_chw"))).alias("records")
    )
    body = F.array_join(
        F.transform(F.col("records"), lambda r: record_json(r["record_pos"], r["pixels_chw"], r["label"])), ", "
    )
    return grouped.select(*keys, F.concat(F.lit("{"), body, F.lit("}")).alias("value"))
