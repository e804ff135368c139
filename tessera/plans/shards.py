"""Jobs over image shard files (``shard_files``): listing, ingestion, refusals and message export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators import batching as b
from tessera.session import work_path
from tessera.sources import shards as sh
from tessera.sources.tables import SHARD_FILES, read_table, read_written


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHARD_FILES)


def split_listing(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """The shard files making up one split, per folder, with size and time."""
    return sh.scan_split(_files(spark, folder), split)


def ingested_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every accepted shard's images as one table, written partitioned by split; refusals written beside it."""
    out = out or work_path(spark, "ingest_shard_files")
    # one decode feeds both tables; it is deterministic, so a lost partition is recomputed
    decoded = sh.decode_shards(_files(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        images = decoded.where(F.col("reason").isNull()).select(
            "folder", "shard", "split", "row_idx", "label", "pixels_chw")
        sh.write_image_table(images, f"{out}/images")
        sh.write_rejects(decoded.where(F.col("reason").isNotNull()).select("path", "length", "reason"),
                         f"{out}/rejects")
    finally:
        decoded.unpersist()
    return read_written(spark, f"{out}/images", images.schema)


def refused_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard-named files that cannot be ingested, with the reason."""
    return sh.shard_rejects(_files(spark, folder))


def shard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted shard: split, image count, classes, label range and bytes."""
    return sh.shard_catalog(_files(spark, folder))


def whole_batches(spark: SparkSession, folder: str, bs: int = 32) -> DataFrame:
    """Images of each shard that fill whole groups of ``bs``."""
    images = sh.shard_images(_files(spark, folder), keep_size=True)
    return b.drop_remainder(images, bs).select("folder", "shard", "split", "row_idx", "label", "pixels_chw")


def batch_positions(spark: SparkSession, folder: str, bs: int = 32) -> DataFrame:
    """Message number and position in the message of every kept image."""
    images = b.drop_remainder(sh.shard_images(_files(spark, folder), keep_size=True), bs)
    return b.assign_batches(images, bs).select("folder", "shard", "row_idx", "message_idx", "record_pos")


def epoch_copies(spark: SparkSession, folder: str, split: str = "train", passes: int = 2) -> DataFrame:
    """A split's images repeated for ``passes`` passes, tagged with the pass number."""
    images = sh.shard_images(_files(spark, folder)).where(F.col("split") == split)
    return b.repeat_epochs(images, passes).select("folder", "shard", "row_idx", "epoch", "label", "pixels_chw")


def encoded_messages(spark: SparkSession, folder: str, bs: int = 32) -> DataFrame:
    """Every whole group of ``bs`` images as one JSON message line."""
    images = b.drop_remainder(sh.shard_images(_files(spark, folder), keep_size=True), bs)
    return b.encode_messages(b.assign_batches(images, bs))


def exported_messages(spark: SparkSession, folder: str, split: str = "train", bs: int = 32, passes: int = 1,
                      out: str | None = None) -> DataFrame:
    """A split published as message lines for ``passes`` passes; lines written as text, refusals reported.

    The text files hold the lines in replay order: pass, folder, shard, message.
    Images are put in that order before they are encoded, as a line is several
    times as long as its pixels. A table beside them holds the same lines with
    their keys, and is what comes back.
    """
    out = out or work_path(spark, "export_messages")
    files = _files(spark, folder)
    decoded = sh.decode_shards(files.where(sh.shard_split(sh.shard_name(F.col("path"))) == split))
    order = ["epoch", "folder", "shard", "message_idx"]
    images = b.drop_remainder(decoded.where(F.col("reason").isNull()), bs)
    batched = b.repeat_epochs(b.assign_batches(images, bs), passes)
    lines = b.encode_messages(batched.repartitionByRange(*order), order).sortWithinPartitions(*order)
    # both are deterministic, so a lost partition is recomputed
    for table in (decoded, lines):
        table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decoded.where(F.col("reason").isNotNull()).select("path", "length", "reason").write.mode(
            "overwrite").parquet(f"{out}/refused")
        lines.select("value").write.mode("overwrite").text(f"{out}/lines")
        lines.write.mode("overwrite").parquet(f"{out}/messages")
    finally:
        lines.unpersist()
        decoded.unpersist()
    return read_written(spark, f"{out}/messages", lines.schema).select("folder", "shard", "epoch", "message_idx", "value")
