"""Model fitting laws on small sets built here and on the catalogue."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tessera.operators import models as md
from tessera.plans import models as plans
from tests.conftest import data_root


def small(spark, points):
    rows = [(i, label, Vectors.dense(x)) for i, (x, label) in enumerate(points)]
    schema = StructType([StructField("image_id", LongType()), StructField("label", IntegerType()),
                         StructField("features", VectorUDT())])
    return spark.createDataFrame(rows, schema)


def test_tree_separates_six_points(spark):
    frame = small(spark, [([0.0, 0.0], 0), ([1.0, 0.0], 0), ([10.0, 0.0], 1), ([11.0, 0.0], 1),
                          ([20.0, 0.0], 2), ([21.0, 0.0], 2)])
    model = md.fit(frame, "dt")
    assert {r["prediction"] for r in md.predict(model, frame).collect() if r["prediction"] != r["label"]} == set()


def test_labels_keep_their_values(spark):
    frame = small(spark, [([0.0], 2), ([0.1], 2), ([5.0], 7), ([5.1], 7), ([9.0], -1), ([9.1], -1)])
    for name in ("dt", "lr"):
        model = md.fit(frame, name)
        assert sorted(md.classes(model)) == [-1, 2, 7]
        assert {r["prediction"] for r in md.predict(model, frame).collect()} <= {-1, 2, 7}


def test_one_class_predicts_it(spark):
    frame = small(spark, [([0.0, 1.0], 3), ([1.0, 0.0], 3), ([2.0, 2.0], 3)])
    for name in md.MODEL_NAMES:
        model = md.fit(frame, name, **({"numTrees": 5} if name == "rf" else {}))
        scores = md.score(md.predict(model, frame), name).first()
        assert scores["accuracy"] == 1.0


def test_save_load_predicts_the_same(spark, sf001, tmp_path):
    path = plans.fit_and_save(spark, sf001, "dt", out=str(tmp_path / "dt"))
    first = plans.saved_model_predictions(spark, sf001, model_path=path)
    second = plans.saved_model_predictions(spark, sf001, model_path=path)
    assert first.exceptAll(second).count() == 0
    assert first.count() == second.count()


def test_logistic_coefficients_shape(spark, sf001):
    w = plans.logistic_coefficients(spark, sf001)
    classes = w.select("class").distinct().count()
    assert w.count() == classes * 3073
    intercepts = w.where(F.col("feature") == -1).agg(F.sum("weight")).first()[0]
    assert intercepts == pytest.approx(0.0, abs=1e-9)


def test_logistic_fit_is_the_optimum(spark):
    """Points made up for this test, with uncentred features."""
    rng = np.random.default_rng(1)
    labels = np.repeat([0, 4, 9], 30)
    x = rng.normal(size=(90, 4)) + labels[:, None] * 0.2 + 5
    frame = small(spark, [(list(map(float, row)), int(label)) for row, label in zip(x, labels)])
    fitted = md.fit(frame, "lr").stages[0]
    w, b = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    odds = np.exp(x @ w.T + b)
    off = odds / odds.sum(axis=1, keepdims=True) - (labels[:, None] == np.array([0, 4, 9]))
    assert np.abs(off.T @ x + w).max() < 1e-3 and np.abs(off.sum(axis=0)).max() < 1e-3
    with pytest.raises(RuntimeError):
        md.fit(frame, "lr", maxIter=3)


def test_logistic_fit_needs_few_passes(spark):
    """Points made up for this test: correlated features in classes that few rows separate, as in images."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 3, 600)
    x = rng.normal(size=(600, 12)) @ rng.normal(size=(12, 40)) * 3 + labels[:, None] * rng.normal(size=40) + 2
    frame = small(spark, [(list(map(float, row)), int(label)) for row, label in zip(x, labels)])
    fitted = md.fit(frame, "lr", maxIter=60).stages[0]
    w, b = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    odds = np.exp((scores := x @ w.T + b) - scores.max(axis=1, keepdims=True))
    off = odds / odds.sum(axis=1, keepdims=True) - (labels[:, None] == np.arange(3))
    assert np.abs(off.T @ x + w).max() < 1e-3 * np.abs(w).max()


def test_predictions_can_be_filtered(spark, odd):
    """Conditions on predictions leave malformed images to the earlier filters."""
    path = plans.fit_and_save(spark, odd, "dt", maxDepth=3)
    scored = plans.saved_model_predictions(spark, odd, model_path=path)
    hits = sum(r["prediction"] == r["label"] for r in scored.collect())
    assert scored.where("prediction = label").count() == hits > 0


def test_forest_is_right_on_unseen_images(spark):
    """The whole forest of 200 trees on the largest tables."""
    scored = plans.random_forest_holdout(spark, os.path.join(data_root(), "sf0.1"))
    assert scored.where("prediction = label").count() >= 0.7 * scored.count() > 0


def test_holdout_floors(spark, sf001):
    lr = plans.holdout_evaluation(spark, sf001, "lr").first()
    dt = plans.holdout_evaluation(spark, sf001, "dt").first()
    assert lr["accuracy"] >= 0.85
    assert dt["accuracy"] >= 0.40
    train = plans.training_metrics(spark, sf001, "dt").first()
    assert train["accuracy"] >= 0.9


def test_cross_validation_picks_the_deep_tree(spark):
    """Points made up for this test: eight stripes of two classes, which a tree of depth 1 can't tell apart."""
    frame = small(spark, [([float(i)], (i // 20) % 2) for i in range(160)])
    report = md.cross_validate(frame, "dt", [{"maxDepth": 1}, {"maxDepth": 8}, {"maxDepth": 9}], folds=4).collect()
    assert {(r["setting_no"], r["fold"]) for r in report} == {(s, k) for s in (1, 2, 3) for k in range(4)}
    assert all(r["n_train"] + r["n_test"] == 160 for r in report)
    overall = {r["setting_no"]: r["overall_accuracy"] for r in report}
    assert overall[1] < 0.75 < overall[2]
    for s in overall:
        assert overall[s] == pytest.approx(sum(r["accuracy"] * r["n_test"] for r in report if r["setting_no"] == s) / 160)
    assert {r["setting_no"] for r in report if r["best"]} == {min(s for s in overall if overall[s] == max(overall.values()))}
    with pytest.raises(ValueError):
        md.cross_validate(frame, "dt", [])


def test_tuned_model_is_saved(spark, sf0001, tmp_path):
    report = plans.tuned_model(spark, sf0001, settings=[{"maxDepth": 2}, {"maxDepth": 5}], folds=2, out=str(tmp_path / "best"))
    assert report.where("best").select("setting_no").distinct().count() == 1
    assert md.classes(md.load(str(tmp_path / "best")))
