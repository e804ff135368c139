"""Classification metrics over prediction tables, for any grouping.

Everything derives from one grouped count of (label, prediction) cells, so a
single pass over the log scores every batch and model at once. The heavy
step is that first aggregation, which Spark combines map-side before the
shuffle; later steps only see one row per cell or per class.

Definitions follow the project's reports:

* scored rows have a non-NULL label; repeated rows count each time;
* the class set of a group is the union of its labels and predictions;
* per-class precision is ``tp / predicted`` and recall ``tp / support``,
  0 when the denominator is 0; macro values are plain means over the class
  set, so a class seen on one side only still counts;
* F1 is the harmonic mean of macro precision and macro recall (not the mean
  of per-class F1, not support-weighted), NULL when both are 0.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Grouping of a micro-batch report.
BATCH_KEYS = ("batch_id", "model", "split")
#: Grouping of whole-log reports.
MODEL_KEYS = ("model", "split")


def scored(predictions: DataFrame) -> DataFrame:
    """Rows that can be scored: those with a label."""
    return predictions.where(F.col("label").isNotNull())


def confusion_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per group and (label, prediction) pair that occurs; NULL labels left out."""
    return scored(predictions).groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Support, predicted and true-positive counts per group and class of the class set.

    Cells with a NULL label are masked out here rather than filtered before,
    so one cell aggregation can feed both this and whole-group row counts.
    """
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    labelled = F.col("label").isNotNull()
    sides = F.explode(
        F.array(
            F.struct(F.col("label").alias("class"), n.alias("support"), zero.alias("predicted"),
                     F.when(F.col("label") == F.col("prediction"), n).otherwise(zero).alias("tp")),
            F.struct(F.when(labelled, F.col("prediction")).alias("class"), zero.alias("support"),
                     n.alias("predicted"), zero.alias("tp")),
        )
    )
    return (
        cells.select(*keys, sides.alias("s"))
        .select(*keys, "s.*")
        .where(F.col("class").isNotNull())
        .groupBy(*keys, "class")
        .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    )


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def f1_of(p, r):
    """Harmonic mean of precision and recall; NULL when both are 0."""
    return F.when(p + r == 0, F.lit(None).cast("double")).otherwise(2.0 * p * r / (p + r))


def summary(predictions: DataFrame, keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """n, accuracy, macro precision, macro recall and F1 per group with at least one scored row."""
    return summary_of_cells(confusion_cells(predictions, keys), keys)


def batch_count(predictions: DataFrame, keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Rows per group, NULL labels and repeated rows included."""
    return predictions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def batch_summary(log: DataFrame, keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Metrics, batch time and total row count per group, from a single scan of the log.

    One linear pipeline: cells, then classes, then groups. Unlabelled cells
    travel as a NULL class that carries only their row count, so they count
    in ``row_count`` and nowhere else. Groups whose rows are all unlabelled
    give no row.
    """
    cells = log.groupBy(*keys, "label", "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.max("batch_time").alias("batch_time"))
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    labelled = F.col("label").isNotNull()
    scored_n = F.when(labelled, n).otherwise(zero)
    sides = F.explode(F.array(
        F.struct(F.col("label").alias("class"), scored_n.alias("support"), zero.alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), n).otherwise(zero).alias("tp"),
                 n.alias("rows"), F.col("batch_time").alias("bt")),
        F.struct(F.when(labelled, F.col("prediction")).alias("class"), zero.alias("support"),
                 scored_n.alias("predicted"), zero.alias("tp"), zero.alias("rows"), F.col("batch_time").alias("bt")),
    ))
    classes = cells.select(*keys, sides.alias("s")).select(*keys, "s.*").groupBy(*keys, "class").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"),
        F.sum("rows").alias("rows"), F.max("bt").alias("bt"))
    is_class = F.col("class").isNotNull()
    per_class = classes.select(
        *keys, "support", "tp", "rows", "bt",
        F.when(is_class, _ratio(F.col("tp"), F.col("predicted"))).alias("precision"),
        F.when(is_class, _ratio(F.col("tp"), F.col("support"))).alias("recall"),
    )
    out = per_class.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.sum("rows").alias("row_count"),
        F.max("bt").alias("batch_time"),
    ).where(F.col("n") > 0)
    return (
        out.withColumn("accuracy", F.col("_tp") / F.col("n"))
        .withColumn("f1", f1_of(F.col("macro_precision"), F.col("macro_recall")))
        .drop("_tp")
    )


def summary_of_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, accuracy, macro precision, macro recall and F1 per group from (label, prediction, n) cells."""
    per_class = class_counts(cells, keys).select(
        *keys, "support", "tp",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"),
    )
    out = per_class.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
    )
    return out.withColumn("f1", f1_of(F.col("macro_precision"), F.col("macro_recall")))


def metrics_by_batch(log: DataFrame) -> DataFrame:
    """Every logged batch of every model scored in one pass, with its batch time."""
    return batch_summary(log).select(
        *BATCH_KEYS, "batch_time", "n", "accuracy", "macro_precision", "macro_recall", "f1"
    )


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = BATCH_KEYS) -> DataFrame:
    """Long confusion table per group: every (label, prediction) pair of the class set, zero cells included.

    The grid has k*k rows for a group of k classes; k is bounded by the class
    count, never by the row count.
    """
    group = list(keys) or ["_group"]
    if not keys:
        predictions = predictions.withColumn("_group", F.lit(0))
    cells = confusion_cells(predictions, group)
    classes = class_counts(cells, group).select(*group, "class")
    grid = classes.withColumnRenamed("class", "label").join(classes.withColumnRenamed("class", "prediction"), group)
    return (
        grid.join(cells, [*group, "label", "prediction"], "left")
        .select(*keys, "label", "prediction", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"))
    )


def per_class_report(predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Support, predictions, hits, precision, recall and F1 per group and class."""
    classes = class_counts(confusion_cells(predictions, keys), keys)
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    return (
        classes.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", F.coalesce(f1_of(F.col("precision"), F.col("recall")), F.lit(0.0)))
        .select(*keys, "class", "support", "predicted", "tp", "precision", "recall", "f1")
    )


def confusion_wide(predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS, classes: int = 10) -> DataFrame:
    """One row per group and true class; columns p0..p{classes-1}, p_other and total."""
    pred = F.col("prediction")
    zero = F.lit(0).cast("bigint")
    cells = [F.sum(F.when(pred == k, 1).otherwise(0)).cast("bigint").alias(f"p{k}") for k in range(classes)]
    other = F.sum(F.when(pred.isNull() | (pred < 0) | (pred >= classes), 1).otherwise(0)).cast("bigint").alias("p_other")
    out = scored(predictions).groupBy(*keys, "label").agg(*cells, other, F.count(F.lit(1)).alias("total"))
    return out.select(*keys, "label", *[F.coalesce(F.col(f"p{k}"), zero).alias(f"p{k}") for k in range(classes)], "p_other", "total")


def top_confusions(predictions: DataFrame, keys: Sequence[str] = MODEL_KEYS, top: int = 5) -> DataFrame:
    """The ``top`` most frequent (label, prediction) mistakes per group, with their share of all mistakes."""
    mistakes = scored(predictions).where(F.col("prediction") != F.col("label"))
    pairs = mistakes.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    order = group.orderBy(F.col("n").desc(), F.col("label").asc(), F.col("prediction").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("share", F.col("n") / F.sum("n").over(group))
    return ranked.where(F.col("rank") <= top).select(*keys, F.col("rank").cast("int"), "label", "prediction", "n", "share")


def round_half_away(x, digits: int = 4):
    """Text with exactly ``digits`` decimals, rounded half away from zero."""
    return F.format_string(f"%.{digits}f", F.round(x, digits))


def batch_report(log: DataFrame) -> DataFrame:
    """The per-batch report line: time, four metrics as 4-decimal text and the batch's row count."""
    return batch_summary(log).select(
        *BATCH_KEYS, "batch_time",
        round_half_away(F.col("accuracy")).alias("accuracy"),
        round_half_away(F.col("macro_precision")).alias("precision"),
        round_half_away(F.col("macro_recall")).alias("recall"),
        F.when(F.col("f1").isNull(), F.lit(None).cast("string")).otherwise(round_half_away(F.col("f1"))).alias("f1"),
        "row_count",
    )


def write_batch_report(report: DataFrame, path: str) -> None:
    """Write report rows partitioned by batch_id, replacing the partitions of rerun batches only."""
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered under their own names; tests
# compare the jobs above with them.

_CELLS_SQL = """
cells AS (
  SELECT batch_id, model, split, label, prediction, count(*) AS n
  FROM prediction_log WHERE label IS NOT NULL
  GROUP BY ALL),
classes AS (
  SELECT batch_id, model, split, class,
         sum(support) AS support, sum(predicted) AS predicted, sum(tp) AS tp
  FROM (SELECT batch_id, model, split, label AS class, n AS support, 0 AS predicted,
               CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
        UNION ALL
        SELECT batch_id, model, split, prediction, 0, n, 0 FROM cells)
  GROUP BY ALL),
per_batch AS (
  SELECT batch_id, model, split,
         sum(support)::BIGINT AS n,
         sum(tp) / sum(support) AS accuracy,
         avg(CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END) AS macro_precision,
         avg(CASE WHEN support = 0 THEN 0 ELSE tp / support END) AS macro_recall
  FROM classes GROUP BY ALL)
"""

BATCH_COUNT_SQL = """
SELECT batch_id, model, split, count(*) AS n FROM prediction_log GROUP BY ALL
"""

ACCURACY_SQL = f"WITH {_CELLS_SQL} SELECT batch_id, model, split, n, accuracy FROM per_batch"
MACRO_PRECISION_SQL = f"WITH {_CELLS_SQL} SELECT batch_id, model, split, macro_precision FROM per_batch"
MACRO_RECALL_SQL = f"WITH {_CELLS_SQL} SELECT batch_id, model, split, macro_recall FROM per_batch"
F1_OF_MACROS_SQL = f"""WITH {_CELLS_SQL}
SELECT batch_id, model, split,
       CASE WHEN macro_precision + macro_recall = 0 THEN NULL
            ELSE 2 * macro_precision * macro_recall / (macro_precision + macro_recall) END AS f1
FROM per_batch"""

METRICS_BY_BATCH_SQL = f"""WITH {_CELLS_SQL}
SELECT p.batch_id, p.model, p.split, t.batch_time, p.n, p.accuracy, p.macro_precision, p.macro_recall,
       CASE WHEN macro_precision + macro_recall = 0 THEN NULL
            ELSE 2 * macro_precision * macro_recall / (macro_precision + macro_recall) END AS f1
FROM per_batch p
JOIN (SELECT batch_id, model, split, max(batch_time) AS batch_time FROM prediction_log GROUP BY ALL) t
USING (batch_id, model, split)"""

CONFUSION_MATRIX_SQL = f"""WITH {_CELLS_SQL}
SELECT a.batch_id, a.model, a.split, a.class AS label, b.class AS prediction, coalesce(c.n, 0)::BIGINT AS n
FROM classes a
JOIN classes b USING (batch_id, model, split)
LEFT JOIN cells c ON c.batch_id = a.batch_id AND c.model = a.model AND c.split = a.split
                 AND c.label = a.class AND c.prediction = b.class"""

PER_CLASS_REPORT_SQL = """
WITH cells AS (
  SELECT model, split, label, prediction, count(*) AS n
  FROM prediction_log WHERE label IS NOT NULL GROUP BY ALL),
classes AS (
  SELECT model, split, class, sum(support)::BIGINT AS support, sum(predicted)::BIGINT AS predicted,
         sum(tp)::BIGINT AS tp
  FROM (SELECT model, split, label AS class, n AS support, 0 AS predicted,
               CASE WHEN label = prediction THEN n ELSE 0 END AS tp FROM cells
        UNION ALL SELECT model, split, prediction, 0, n, 0 FROM cells)
  GROUP BY ALL),
pr AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall
  FROM classes)
SELECT model, split, class, support, predicted, tp, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr"""

CONFUSION_WIDE_SQL = (
    "SELECT model, split, label, "
    + ", ".join(f"count(*) FILTER (WHERE prediction = {k}) AS p{k}" for k in range(10))
    + ", count(*) FILTER (WHERE prediction IS NULL OR prediction < 0 OR prediction > 9) AS p_other,"
    + " count(*) AS total FROM prediction_log WHERE label IS NOT NULL GROUP BY ALL"
)

TOP_CONFUSIONS_SQL = """
WITH pairs AS (
  SELECT model, split, label, prediction, count(*) AS n
  FROM prediction_log WHERE label IS NOT NULL AND prediction <> label GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, split ORDER BY n DESC, label, prediction) AS rank,
         n / sum(n) OVER (PARTITION BY model, split) AS share
  FROM pairs)
SELECT model, split, rank::INTEGER AS rank, label, prediction, n, share FROM ranked WHERE rank <= 5"""

BATCH_REPORT_SQL = f"""WITH {_CELLS_SQL},
m AS (
  SELECT *, CASE WHEN macro_precision + macro_recall = 0 THEN NULL
                 ELSE 2 * macro_precision * macro_recall / (macro_precision + macro_recall) END AS f1
  FROM per_batch)
SELECT m.batch_id, m.model, m.split, t.batch_time,
       printf('%.4f', round(accuracy, 4)) AS accuracy,
       printf('%.4f', round(macro_precision, 4)) AS precision,
       printf('%.4f', round(macro_recall, 4)) AS recall,
       CASE WHEN f1 IS NULL THEN NULL ELSE printf('%.4f', round(f1, 4)) END AS f1,
       t.row_count
FROM m JOIN (SELECT batch_id, model, split, max(batch_time) AS batch_time, count(*) AS row_count
             FROM prediction_log GROUP BY ALL) t USING (batch_id, model, split)"""
