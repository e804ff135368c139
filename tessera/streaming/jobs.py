"""Streaming jobs: ingest, examples, per-batch training, accounting, scoring and log maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from tessera.operators import metrics
from tessera.operators import models as md
from tessera.operators.predictions import LOG_COLUMNS
from tessera.plans.messages import checked_examples, examples
from tessera.sources import messages as msg
from tessera.sources.tables import read_written

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing only that partition."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------------ message streams


def lines_to_table(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the raw line stream in a Parquet table, exactly once (the file sink keeps its own commit log)."""
    writer = lines.select("origin", "line_no", "arrived_at", "value").writeStream.format("parquet")
    return _trigger(writer.option("path", out).option("checkpointLocation", checkpoint), trigger).start()


def ingest_images(lines: DataFrame, images_out: str, rejects_out: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Decode each micro-batch into the image table and quarantine its rejects, one parse per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = msg.check_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if checked.isEmpty():
                return
            write_batch_partition(msg.accepted_images(checked), images_out, batch_id)
            write_batch_partition(msg.rejected(checked), rejects_out, batch_id)
        finally:
            checked.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def examples_to_table(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stateless example stream (decode, default augment, vectors) into a Parquet table, exactly once."""
    writer = examples(lines).writeStream.format("parquet")
    return _trigger(writer.option("path", out).option("checkpointLocation", checkpoint), trigger).start()


def predict_to_table(lines: DataFrame, model_path: str, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Score each decoded record with a saved model (never refitted) into a Parquet table, exactly once."""
    model = md.load(model_path)
    scored = md.predict(model, examples(lines), keep=("origin", "line_no", "record_pos", "label"))
    writer = scored.writeStream.format("parquet")
    return _trigger(writer.option("path", out).option("checkpointLocation", checkpoint), trigger).start()


#: Tables the streaming trainer writes; read them with these schemas, since a stream without rows writes no file.
REPORT_SCHEMA = "batch_id bigint, batch_time timestamp, " + md.SCORE_SCHEMA
BATCH_FILES_SCHEMA = "batch_id bigint, origin string, lines bigint, records bigint"
EARLIER_MODEL_SCHEMA = "batch_id bigint, scored_by bigint, accuracy double"


@dataclass
class BatchTrainer:
    """The streaming trainer: refit a fresh model on each micro-batch alone, save it and report it.

    Output folders under ``out``: ``reports`` (one metrics row per non-empty
    batch), ``models/batch_id=<id>``, ``rejects`` and ``batch_files`` (lines
    and accepted records per landed file of each batch). A batch with no
    accepted record fits nothing and reports nothing, so the latest model
    stays in place. With ``fit=False`` only the accounting is written.

    ``model`` is a family name or an MLlib classifier that can be saved, and
    ``steps`` are the image steps (by default the standard augmentation). With
    ``test_first``, each batch is also scored by the latest earlier model, to
    report accuracy on unseen images in ``earlier_model``.
    """

    out: str
    model: str | Estimator = "rf"
    fit: bool = True
    steps: Sequence | None = None
    test_first: bool = False
    overrides: dict = field(default_factory=dict)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
        checked = msg.check_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = checked.where(F.col("reason").isNull()).groupBy("origin").agg(F.count("*").alias("records"))
            per_file = lines.groupBy("origin").agg(F.count("*").alias("lines")).join(accepted, "origin", "left")
            write_batch_partition(per_file.fillna(0, "records"), f"{self.out}/batch_files", batch_id)
            write_batch_partition(msg.rejected(checked), f"{self.out}/rejects", batch_id)
            if self.fit and not checked.where(F.col("reason").isNull()).isEmpty():
                batch_time = lines.select(F.max("batch_time")).first()[0]
                self.refit(checked_examples(checked, self.steps).withColumnRenamed("example_id", "image_id"),
                           batch_id, batch_time)
        finally:
            checked.unpersist()
            lines.unpersist()

    def refit(self, frame: DataFrame, batch_id: int, batch_time) -> None:
        if self.test_first:
            self.score_earlier_model(frame, batch_id)
        fitted, scores = md.train_and_score(frame, self.model, **self.overrides)
        md.save(fitted, f"{self.out}/models/batch_id={batch_id}")
        report = scores.select(F.lit(batch_time).cast("timestamp").alias("batch_time"), "*")
        write_batch_partition(report, f"{self.out}/reports", batch_id)

    def score_earlier_model(self, frame: DataFrame, batch_id: int) -> None:
        """Score a batch with the model of the latest earlier batch that had one; NULL for the first."""
        reports = read_written(frame.sparkSession, f"{self.out}/reports", REPORT_SCHEMA)
        latest = reports.where(F.col("batch_id") < batch_id).agg(F.max("batch_id").alias("scored_by"))
        earlier = latest.first()["scored_by"]
        if earlier is None:
            result = latest.withColumn("accuracy", F.lit(None).cast("double"))
        else:
            scored = md.predict(md.load(f"{self.out}/models/batch_id={earlier}"), frame)
            result = md.score(scored, "").select(F.lit(earlier).alias("scored_by"), "accuracy")
        write_batch_partition(result, f"{self.out}/earlier_model", batch_id)


def train_per_batch(lines: DataFrame, out: str, checkpoint: str, model: str | Estimator = "rf", fit: bool = True,
                    trigger: dict | None = None, steps: Sequence | None = None, test_first: bool = False,
                    **overrides) -> StreamingQuery:
    """Start the streaming trainer over a line stream (see :class:`BatchTrainer`)."""
    stamped = lines.withColumn("batch_time", F.current_timestamp())
    handler = BatchTrainer(out, model, fit, steps, test_first, overrides)
    writer = stamped.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def volume_per_batch(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-file accounting as files land. All lines of an origin must land together, so its row is final in its batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(msg.message_volume(batch), out, batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


# ------------------------------------------------------------------ prediction log streams


def stream_table(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of landed files."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def running_accuracy(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running scored rows, hits and accuracy per (model, split); state survives restarts in the checkpoint.

    The result has one row per model and split, so each trigger rewrites it whole.
    """
    totals = metrics.scored(log).groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = totals.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def upsert_batch_metrics(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a per-batch metrics table current as log rows arrive, late re-logs included.

    A streaming aggregation keeps the running count of every (batch, model,
    split, label, prediction) cell and emits the cells that changed, with
    their new totals. Each trigger merges those cells into a cell table and
    recomputes the metric rows of every batch in the days it touched. Both
    tables are partitioned by the batch's date, and only the touched dates
    are rewritten, so a trigger costs what its days hold, not the whole
    table. Totals (not increments) make a replayed trigger harmless.
    """
    keys = list(metrics.BATCH_KEYS)
    cells = metrics.scored(log).groupBy(*keys, "label", "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.max("batch_time").alias("batch_time"))
    cell_path, metric_path = f"{out}/cells", f"{out}/metrics"
    cell_key = [*keys, "label", "prediction"]

    def handle(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        changed = updated.withColumn("batch_date", F.to_date("batch_time")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # distinct dates of one trigger's rows: bounded by the span of a trigger
            dates = [r[0] for r in changed.select("batch_date").distinct().collect()]
            if not dates:
                return
            merged = changed
            if _exists(spark, cell_path):
                old = spark.read.parquet(cell_path).where(F.col("batch_date").isin(dates))
                merged = old.join(changed.select(*cell_key), cell_key, "left_anti").unionByName(changed)
            merged = merged.checkpoint(eager=True)
            _replace_dates(merged, cell_path)
            summary = _summary_from_cells(merged, keys).withColumn("batch_date", F.to_date("batch_time"))
            _replace_dates(summary, metric_path)
        finally:
            changed.unpersist()

    writer = cells.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _replace_dates(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path)


def _summary_from_cells(cells: DataFrame, keys) -> DataFrame:
    times = cells.groupBy(*keys).agg(F.max("batch_time").alias("batch_time"))
    return metrics.summary_of_cells(cells, keys).join(times, list(keys)).select(
        *keys, "batch_time", "n", "accuracy", "macro_precision", "macro_recall", "f1")


def dedupe_log_stream(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append only the first copy of each identical log row.

    Seen rows are kept for good, so a copy arriving at any later time is still
    dropped, and a late first copy never is. Use the RocksDB state store at scale.
    """
    deduped = log.select(*LOG_COLUMNS).dropDuplicates(list(LOG_COLUMNS))
    writer = deduped.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _exists(spark: SparkSession, path: str) -> bool:
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
