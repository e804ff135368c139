"""Model jobs over the image catalogue: fit, save, load, predict and evaluate.

Training rows are ``training_frame`` rows of split 'train' (labelled 32x32
images after the default flip and normalisation); held-out rows are those of
split 'test'. Every fit saves its model (with the class list) under the
session's checkpoint root, and evaluation jobs load the saved model instead
of refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators import images as im
from tessera.operators import metrics
from tessera.operators import models as md
from tessera.session import work_path
from tessera.sources.tables import IMAGE_RECORDS, read_table


def _frame(spark: SparkSession, folder: str, split: str) -> DataFrame:
    return im.training_frame(read_table(spark, folder, IMAGE_RECORDS), split)


def fit_and_save(spark: SparkSession, folder: str, name: str, out: str | None = None, **overrides) -> str:
    """Fit family ``name`` on the training split and save it; returns the model path."""
    path = out or work_path(spark, f"model-{name}")
    model = md.fit(_frame(spark, folder, "train"), name, **overrides)
    md.save(model, path)
    return path


def _fit_predict_holdout(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = fit_and_save(spark, folder, name)
    return md.predict(md.load(path), _frame(spark, folder, "test"))


def random_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the random forest on the training split (saved) and predict the held-out split."""
    return _fit_predict_holdout(spark, folder, "rf")


def decision_tree_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the decision tree on the training split (saved) and predict the held-out split."""
    return _fit_predict_holdout(spark, folder, "dt")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the L2 multinomial logistic regression (saved) and report (class, feature, weight)."""
    path = fit_and_save(spark, folder, "lr")
    return md.logistic_weights(md.load(path))


def saved_model_predictions(spark: SparkSession, folder: str, name: str = "lr", split: str = "test",
                            model_path: str | None = None) -> DataFrame:
    """Predictions of a saved model (fitted now when no path is given) for one split; labels may be NULL."""
    path = model_path or fit_and_save(spark, folder, name)
    rows = read_table(spark, folder, IMAGE_RECORDS)
    rows = rows.where(im.clean_split(F.col("split")) == split).where(
        (F.col("height") == im.MODEL_HEIGHT) & (F.col("width") == im.MODEL_WIDTH))
    frame = im.to_feature_vector(im.default_augment(im.valid_images(rows))).select("image_id", "label", "features")
    return md.predict(md.load(path), frame)


def training_metrics(spark: SparkSession, folder: str, name: str = "rf") -> DataFrame:
    """Fit ``name`` on the training split and report its metrics on those same rows."""
    _, scores = md.train_and_score(_frame(spark, folder, "train"), name)
    return scores


def holdout_evaluation(spark: SparkSession, folder: str, name: str = "lr", model_path: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Score the held-out split with a saved model (no refit); writes the scores and the confusion matrix."""
    path = model_path or fit_and_save(spark, folder, name)
    out = out or work_path(spark, f"evaluate-{name}")
    scored = md.predict(md.load(path), _frame(spark, folder, "test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics.confusion_matrix(scored, keys=()).write.mode("overwrite").parquet(f"{out}/confusion")
        md.score(scored, name).write.mode("overwrite").parquet(f"{out}/scores")
    finally:
        scored.unpersist()
    return spark.read.parquet(f"{out}/scores")


def compare_models(spark: SparkSession, folder: str, names=md.MODEL_NAMES) -> DataFrame:
    """All three families fitted on the training split and compared on the held-out split.

    Each family contributes one metrics row; the rows are gathered once the
    fits are done, so the cached training and held-out frames can be released.
    """
    train = _frame(spark, folder, "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = _frame(spark, folder, "test").persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name in names:
            model = md.fit(train, name)
            on_train = md.score(md.predict(model, train), name).select(
                "model", F.col("n").alias("n_train"), F.col("accuracy").alias("train_accuracy"))
            on_test = md.score(md.predict(model, test), name).select(
                "model", F.col("n").alias("n_test"), F.col("accuracy").alias("test_accuracy"),
                F.col("macro_precision").alias("test_macro_precision"),
                F.col("macro_recall").alias("test_macro_recall"), F.col("f1").alias("test_f1"))
            results.extend(on_train.join(on_test, "model").collect())
    finally:
        train.unpersist()
        test.unpersist()
    schema = ("model string, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double, "
              "test_macro_precision double, test_macro_recall double, test_f1 double")
    ordered = [(r["model"], r["n_train"], r["n_test"], r["train_accuracy"], r["test_accuracy"],
                r["test_macro_precision"], r["test_macro_recall"], r["test_f1"]) for r in results]
    return spark.createDataFrame(ordered, schema)


#: Tree depths that are tried by default, up to the deepest possible.
TREE_SETTINGS = ({"maxDepth": 2}, {"maxDepth": 8}, {"maxDepth": md.MAX_DEPTH})


def tuned_model(spark: SparkSession, folder: str, name: str = "dt", settings: Sequence[dict] = TREE_SETTINGS,
                folds: int = 5, out: str | None = None) -> DataFrame:
    """Choose settings by cross-validation on the training split, then fit the best on all of it and save that model."""
    train = _frame(spark, folder, "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = md.cross_validate(train, name, settings, folds)
        best = report.where("best").select("setting_no").first()["setting_no"]
        md.save(md.fit(train, name, **settings[best - 1]), out or work_path(spark, f"tuned-{name}"))
    finally:
        train.unpersist()
    return report
