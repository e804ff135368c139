"""Jobs over the prediction log: batch metrics, whole-log reports, copies and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import metrics as m
from tessera.operators import predictions as pr
from tessera.session import work_path
from tessera.sources.tables import IMAGE_RECORDS, PREDICTION_LOG, read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PREDICTION_LOG)


def batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Images scored per micro-batch and model."""
    return m.batch_count(_log(spark, folder))


def batch_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows and accuracy per micro-batch and model."""
    return m.summary(_log(spark, folder)).select(*m.BATCH_KEYS, "n", "accuracy")


def batch_macro_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Macro precision per micro-batch and model."""
    return m.summary(_log(spark, folder)).select(*m.BATCH_KEYS, "macro_precision")


def batch_macro_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Macro recall per micro-batch and model."""
    return m.summary(_log(spark, folder)).select(*m.BATCH_KEYS, "macro_recall")


def batch_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonic mean of macro precision and macro recall per micro-batch and model."""
    return m.summary(_log(spark, folder)).select(*m.BATCH_KEYS, "f1")


def batch_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Long confusion table per micro-batch and model, zero cells included."""
    return m.confusion_matrix(_log(spark, folder))


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, accuracy, macro precision, macro recall and F1 of every logged batch."""
    return m.metrics_by_batch(_log(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, split and class: support, predictions, hits, precision, recall, F1."""
    return m.per_class_report(_log(spark, folder))


def wide_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix per model and split with one column per predicted class."""
    return m.confusion_wide(_log(spark, folder))


def report_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The per-batch report line, also written partitioned by batch_id (reruns replace their batch)."""
    report = m.batch_report(_log(spark, folder))
    m.write_batch_report(report, out or work_path(spark, "batch_report"))
    return report


def frequent_mistakes(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent (label, prediction) mistakes per model and split."""
    return m.top_confusions(_log(spark, folder))


def deduplicated_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The log without verbatim copies, written as a table and read back."""
    out = out or work_path(spark, "dedupe_prediction_log")
    pr.write_table(pr.dedupe_log(_log(spark, folder)), out)
    return spark.read.parquet(out)


def relogs(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged batch: rows, distinct rows, verbatim copies, late re-logs and logging span."""
    return pr.relog_summary(_log(spark, folder))


def source_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Logged accuracy per model, split and the upload collection the images came from."""
    return pr.accuracy_by_source(_log(spark, folder), read_table(spark, folder, IMAGE_RECORDS))


def mistakes_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged mistake with what the catalogue says about the image."""
    return pr.misclassified(_log(spark, folder), read_table(spark, folder, IMAGE_RECORDS))


def accuracy_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch accuracy with a rolling mean over the last five batches of each model and split."""
    return pr.accuracy_trend(_log(spark, folder))
