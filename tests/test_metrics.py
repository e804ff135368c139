"""Metric definitions on hand-made predictions, and every prediction-log job against its reference SQL."""

from __future__ import annotations

import pytest

from tessera.operators import metrics as m
from tessera.plans import predictions as plans

PAIRS = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0), (2, 0), (2, 2), (5, 0)]


def preds(spark, pairs, batch=1):
    rows = [(batch, "rf", "train", label, pred) for label, pred in pairs]
    return spark.createDataFrame(rows, "batch_id long, model string, split string, label int, prediction int")


def test_macro_metrics_golden(spark):
    row = m.summary(preds(spark, PAIRS)).first()
    assert row["n"] == 10
    assert row["accuracy"] == pytest.approx(0.5)
    assert row["macro_precision"] == pytest.approx(0.4)
    assert row["macro_recall"] == pytest.approx(0.316667, abs=1e-6)
    assert row["f1"] == pytest.approx(0.353488, abs=1e-6)


def test_all_wrong_gives_null_f1(spark):
    row = m.summary(preds(spark, [(0, 1), (1, 0)])).first()
    assert row["accuracy"] == 0 and row["macro_precision"] == 0 and row["macro_recall"] == 0
    assert row["f1"] is None


def test_null_labels_are_not_scored(spark):
    df = preds(spark, PAIRS + [(None, 3)])
    assert m.summary(df).first()["n"] == 10
    assert m.batch_count(df).first()["n"] == 11


def test_confusion_grid_is_complete(spark):
    cm = m.confusion_matrix(preds(spark, PAIRS)).collect()
    assert len(cm) == 25
    assert sum(r["n"] for r in cm) == 10
    cells = {(r["label"], r["prediction"]): r["n"] for r in cm}
    assert cells[(0, 0)] == 3 and cells[(5, 0)] == 1 and cells[(3, 3)] == 0


def test_report_text(spark):
    row = m.summary(preds(spark, PAIRS)).select(m.round_half_away(m.F.col("f1")).alias("t")).first()
    assert row["t"] == "0.3535"


def test_batch_metrics_scan_the_log_once(spark, odd):
    """Metrics, batch time and row counts come from one aggregation of one scan."""
    df = m.batch_report(spark.read.parquet(f"{odd}/prediction_log.parquet"))
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert physical.count("FileScan parquet") == 1 and "Join" not in physical


def test_report_written_by_batch(spark, odd, tmp_path):
    out = str(tmp_path / "report")
    plans.report_lines(spark, odd, out=out)
    plans.report_lines(spark, odd, out=out)
    written = spark.read.parquet(out)
    assert written.count() == plans.batch_metrics(spark, odd).count()


def test_rolling_mean_matches_brute_force(spark):
    import random

    from tessera.operators.ordering import rolling_mean

    rng = random.Random(7)
    # one key holds most of the rows, on purpose
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}", i, rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, t long, v double")
    got = {(r["key"], r["t"]): (r["rolling_mean"], r["window_size"]) for r in rolling_mean(df, ["key"], ["t"], "v", 5).collect()}
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append((t, v))
    for k, series in by_key.items():
        for i, (t, _) in enumerate(series):
            window = [v for _, v in series[max(0, i - 4): i + 1]]
            mean, size = got[(k, t)]
            assert size == len(window)
            assert mean == pytest.approx(sum(window) / len(window))
