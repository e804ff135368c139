"""Jobs over landed message lines (``message_lines``): parsing, decoding, accounting and training."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from urllib.parse import quote

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.functions.records import record_id
from tessera.operators import images as im
from tessera.operators import models as md
from tessera.session import work_path
from tessera.sources import messages as msg
from tessera.sources.tables import MESSAGE_LINES, read_table, read_written


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGE_LINES)


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each line parsed into a map from record position to record, or NULL."""
    return msg.parse_messages(_lines(spark, folder))


def message_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every parsed message."""
    return msg.explode_records(msg.parse_messages(_lines(spark, folder)))


def record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each record split by position into features and label."""
    return msg.split_features_label(msg.explode_records(msg.parse_messages(_lines(spark, folder))))


def decoded_images(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted records as 32x32 HWC images; rejected lines and records go to a quarantine table.

    The tables are ``<out>/records/table=images`` and ``<out>/records/table=rejects``.
    """
    out = out or work_path(spark, "decode_messages")
    decoded = msg.decoded_records(msg.check_records(_lines(spark, folder)))
    tables = decoded.withColumn("table", F.when(F.col("reason").isNull(), "images").otherwise("rejects"))
    tables.write.mode("overwrite").partitionBy("table").parquet(f"{out}/records")
    return read_written(spark, f"{out}/records", tables.schema).where(F.col("table") == "images").select(
        "origin", "line_no", "record_pos", "label", "height", "width", "pixels")


def rejected_messages(spark: SparkSession, folder: str, key_check: bool = False) -> DataFrame:
    """Every line or record that cannot be decoded, with the reason."""
    return msg.message_rejects(_lines(spark, folder), key_check)


def file_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, empty and bad lines, records, accepted, rejected and bytes."""
    return msg.message_volume(_lines(spark, folder))


def checked_examples(checked: DataFrame, steps: Iterable | None = None, seed: int = im.DEFAULT_SEED) -> DataFrame:
    """Accepted records of ``check_records`` as training examples: stable example_id, augmented, vector features.

    ``steps`` are image steps and user functions applied in order; by default
    the standard flip and normalisation. Stateless, so it serves tables and streams alike.
    """
    images = msg.accepted_images(checked, keep=("line_md5",)).withColumn(
        "image_id", record_id(F.col("origin"), F.col("line_md5"), F.col("record_pos"))).drop("line_md5")
    augmented = im.default_augment(images, seed=seed) if steps is None else im.compose(images, steps, seed)
    return im.to_feature_vector(augmented).select(
        "origin", "line_no", "record_pos", F.col("image_id").alias("example_id"), "label", "features")


def examples(lines: DataFrame, steps: Iterable | None = None, seed: int = im.DEFAULT_SEED) -> DataFrame:
    """Training examples from message lines (see :func:`checked_examples`)."""
    return checked_examples(msg.check_records(lines), steps, seed)


def message_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples from every landed line (the batch form of the streaming example job)."""
    return examples(_lines(spark, folder))


def train_on_all_messages(spark: SparkSession, folder: str, model: str | Estimator = "lr",
                          steps: Iterable | None = None, out: str | None = None) -> DataFrame:
    """Decode all lines, augment, fit ``model`` and report training metrics; rejects are quarantined."""
    out = out or work_path(spark, "train_on_messages")
    checked = msg.check_records(_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        msg.rejected(checked).write.mode("overwrite").parquet(f"{out}/rejects")
        frame = checked_examples(checked, steps).withColumnRenamed("example_id", "image_id")
        fitted, scores = md.train_and_score(frame, model)
    finally:
        checked.unpersist()
    md.save(fitted, f"{out}/model")
    return scores


def refit_per_file(spark: SparkSession, folder: str, model: str | Estimator = "rf", steps: Iterable | None = None,
                   out: str | None = None, parallel: int = 4) -> DataFrame:
    """A fresh model per landed file, fitted and scored on that file's records alone.

    Each file's fit is an independent MLlib job; up to ``parallel`` run at
    once. Files without accepted records get no fit and no row. A file's model
    and scores are saved under its URL-encoded origin as soon as it is done.
    """
    out = out or work_path(spark, "per_batch_refit")
    frame = examples(_lines(spark, folder), steps).withColumnRenamed("example_id", "image_id")
    frame.write.mode("overwrite").partitionBy("origin").parquet(f"{out}/examples")
    stored = read_written(spark, f"{out}/examples", frame.schema)

    def one(origin: str) -> None:
        fitted, scores = md.train_and_score(stored.where(F.col("origin") == origin), model)
        name = quote(origin, safe="")
        md.save(fitted, f"{out}/models/{name}")
        scores.select(F.lit(origin).alias("origin"), "*").write.mode("overwrite").parquet(f"{out}/reports/{name}")

    names = (row["origin"] for row in stored.select("origin").distinct().toLocalIterator())
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        while some := list(islice(names, parallel)):
            list(pool.map(one, some))
    return read_written(spark, f"{out}/reports/*", "origin string, " + md.SCORE_SCHEMA)
