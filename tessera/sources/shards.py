"""Image shard files: listing a split, ingesting shards into an image table, and refusals.

The input is a binary file listing (``path``, ``modification_time``,
``length``, ``content``), as ``spark.read.format("binaryFile")`` gives it or
as stored in a table. Shards are named ``data_batch_1`` ... ``data_batch_5``
(train) and ``test_batch`` (test); other files are never opened.

Decoding runs in Arrow batches on the executors (see ``shard_codec``): each
shard is read whole by one task, so scale comes from the number of shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import shard_codec

TRAIN_SHARDS = tuple(f"data_batch_{k}" for k in range(1, 6))
TEST_SHARDS = ("test_batch",)
SPLIT_SHARDS = {"train": TRAIN_SHARDS, "test": TEST_SHARDS}

_DECODED_SCHEMA = (
    "path string, length bigint, row_idx bigint, shard_rows bigint, label int, pixels_chw array<int>, reason string"
)


def read_shard_folder(spark: SparkSession, root: str) -> DataFrame:
    """A binary file listing of every shard-named file under ``root`` (recursively).

    Spark's file scan does not list zero-length files, so an empty upload is
    absent here rather than refused; a listing kept as a table keeps it.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .where(shard_name(F.col("path")).isin(*TRAIN_SHARDS, *TEST_SHARDS))
    )


def shard_name(path):
    """Last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def shard_folder(path):
    """A path without its last segment."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def shard_split(name):
    """'train' or 'test' for shard names, NULL for any other file."""
    return F.when(name.isin(*TRAIN_SHARDS), F.lit("train")).when(name.isin(*TEST_SHARDS), F.lit("test"))


def scan_split(files: DataFrame, split: str) -> DataFrame:
    """The shard files of one split, per folder, without opening them."""
    if split not in SPLIT_SHARDS:
        raise ValueError("split must be 'train' or 'test'")
    name = shard_name(F.col("path"))
    return files.where(name.isin(*SPLIT_SHARDS[split])).select(
        shard_folder(F.col("path")).alias("folder"), name.alias("shard"), "path", "length", "modification_time"
    )


def decode_shards(files: DataFrame) -> DataFrame:
    """Every shard-named file decoded: image rows of accepted shards and one reason row per refused shard."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(shard_codec)
    shards = files.where(shard_split(shard_name(F.col("path"))).isNotNull()).select("path", "length", "content")
    decoded = shards.mapInArrow(shard_codec.shard_mapper(), _DECODED_SCHEMA)
    name = shard_name(F.col("path"))
    return decoded.select(
        shard_folder(F.col("path")).alias("folder"), name.alias("shard"), shard_split(name).alias("split"),
        "path", "length", "row_idx", "shard_rows", "label", "pixels_chw", "reason",
    )


def shard_images(files: DataFrame, keep_size: bool = False) -> DataFrame:
    """One row per image of each accepted shard: folder, shard, split, row_idx, label, pixels_chw."""
    extra = ["shard_rows"] if keep_size else []
    return decode_shards(files).where(F.col("reason").isNull()).select(
        "folder", "shard", "split", "row_idx", "label", "pixels_chw", *extra
    )


def shard_rejects(files: DataFrame) -> DataFrame:
    """One row per refused shard with the first reason that applies."""
    return decode_shards(files).where(F.col("reason").isNotNull()).select("path", "length", "reason")


def shard_catalog(files: DataFrame) -> DataFrame:
    """Per accepted shard: split, image count, number of classes, label range and file size.

    A shard's rows leave one task, so the map-side combine reduces them to one
    row per shard before the shuffle.
    """
    decoded = decode_shards(files).where(F.col("reason").isNull())
    return decoded.groupBy("folder", "shard", "split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.countDistinct("label").alias("n_classes"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.max("length").alias("bytes"),
    )


def write_image_table(images: DataFrame, path: str) -> None:
    """Write ingested images as Parquet partitioned by split (reads of one split prune the other)."""
    images.write.mode("overwrite").partitionBy("split").parquet(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("overwrite").parquet(path)


# ------------------------------------------------------------------ reference SQL

SCAN_SPLIT_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, split_part(path, '/', -1) AS shard,
       path, length, modification_time
FROM shard_files
WHERE split_part(path, '/', -1) IN ('data_batch_1', 'data_batch_2', 'data_batch_3', 'data_batch_4', 'data_batch_5')"""
