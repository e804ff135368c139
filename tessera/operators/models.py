"""Fitting, saving, loading and scoring the project's three classifier families with MLlib.

Labels may be any integers (-1 included). They are indexed to 0..K-1 in
ascending order before fitting, and the fitted model is saved as a
``PipelineModel`` of the classifier followed by an ``IndexToString`` stage
that holds the class list, so predictions map back to the original labels
and are always one of the training classes.

Settings (the reference behaviour each family reproduces):

* ``rf``: 200 trees, Gini, bootstrap, sqrt(d) features per split, depth 30
  (MLlib's deepest), seed 42. Trees are grown by :mod:`tessera.operators.trees`,
  and by MLlib for other kinds of settings;
* ``lr``: multinomial, L2 with C = 1 on the summed loss and an unpenalised
  intercept, features not rescaled. MLlib averages the loss, so
  ``regParam = 1 / (C * n)`` is recomputed for every training set. The optimum
  is found by :mod:`tessera.operators.logistic`, and by MLlib for other settings;
* ``dt``: one Gini tree, depth 30, seed 42.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.functions.draws import keyed_uniform
from tessera.operators import logistic, metrics, trees
from tessera.operators.images import DEFAULT_SEED

MODEL_NAMES = ("rf", "lr", "dt")
SEED = 42
MAX_DEPTH = 30
FOREST_TREES = 200
LOGISTIC_C = 1.0
#: For settings that MLlib solves: intercepts absorb sums over thousands of unscaled features and converge last.
LOGISTIC_TOL = 1e-12
#: A fit that needs more iterations fails instead of returning an unfinished model.
LOGISTIC_MAX_ITER = 10000

#: Rows per partition for fitting: about 6 MB of 3072-value double vectors.
FIT_ROWS_PER_PARTITION = 256
#: Larger inputs get this many partitions, until each has 16 times as many rows.
FIT_PARTITIONS = 8

#: Columns of a score report.
SCORE_SCHEMA = "model string, n bigint, accuracy double, macro_precision double, macro_recall double, f1 double"

#: Columns of a cross-validation report.
VALIDATION_SCHEMA = ("setting_no int, fold int, model string, n_train bigint, n_test bigint, accuracy double, "
                     "overall_accuracy double, best boolean")

_INDEX = "label_index"
_PREDICTED = "predicted_label"


def estimator(name: str, n_rows: int, **overrides):
    """The MLlib estimator for ``name`` with the project's settings; ``overrides`` replace single params."""
    if name == "rf":
        params = dict(numTrees=FOREST_TREES, maxDepth=MAX_DEPTH, impurity="gini", featureSubsetStrategy="sqrt",
                      bootstrap=True, subsamplingRate=1.0, seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True)
        params.update(overrides)
        return RandomForestClassifier(featuresCol="features", labelCol=_INDEX, **params)
    if name == "lr":
        c = overrides.pop("C", LOGISTIC_C)
        params = dict(family="multinomial", elasticNetParam=0.0, regParam=1.0 / (c * max(n_rows, 1)),
                      standardization=False, fitIntercept=True, maxIter=LOGISTIC_MAX_ITER, tol=LOGISTIC_TOL)
        params.update(overrides)
        return LogisticRegression(featuresCol="features", labelCol=_INDEX, **params)
    if name == "dt":
        params = dict(maxDepth=MAX_DEPTH, impurity="gini", seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True)
        params.update(overrides)
        return DecisionTreeClassifier(featuresCol="features", labelCol=_INDEX, **params)
    raise ValueError(f"unknown model {name!r}; choose one of {MODEL_NAMES}")


def model_name(model: str | Estimator) -> str:
    """The name reports give a model: its family, or the class of a user's own classifier."""
    return model if isinstance(model, str) else type(model).__name__


def fit_partitions(n_rows: int, rows_per_partition: int = FIT_ROWS_PER_PARTITION) -> int:
    """Over how many partitions to deal training rows.

    Each partition of a tree fit shuffles statistics of every open node, whatever
    rows it has, so many small partitions cost more than a few large ones.
    """
    return max(min(-(-n_rows // rows_per_partition), FIT_PARTITIONS), -(-n_rows // (16 * rows_per_partition)))


def _is_plain_ridge(classifier: LogisticRegression) -> bool:
    """Whether the settings are those that :func:`logistic.solve` covers."""
    bounds = (classifier.lowerBoundsOnCoefficients, classifier.upperBoundsOnCoefficients,
              classifier.lowerBoundsOnIntercepts, classifier.upperBoundsOnIntercepts, classifier.weightCol)
    return (classifier.getFamily() == "multinomial" and classifier.getElasticNetParam() == 0 and classifier.getRegParam() > 0
            and classifier.getFitIntercept() and not classifier.getStandardization() and not any(map(classifier.isSet, bounds)))


def _fit_logistic(classifier: LogisticRegression, rows: DataFrame, n_classes: int, n_rows: int) -> LogisticRegressionModel:
    """The optimum for all rows as an MLlib model.

    MLlib makes its models only by fitting. So it fits two rows, within bounds
    that leave the solved weights as the only choice.
    """
    weights, intercepts = logistic.solve(rows, _INDEX, n_classes, classifier.getRegParam() * n_rows, classifier.getMaxIter())
    size = weights.shape[1]
    matrix, vector = DenseMatrix(n_classes, size, weights.ravel(order="F")), DenseVector(intercepts - intercepts.mean())
    held = classifier.copy({
        classifier.lowerBoundsOnCoefficients: matrix, classifier.upperBoundsOnCoefficients: matrix,
        classifier.lowerBoundsOnIntercepts: vector, classifier.upperBoundsOnIntercepts: vector})
    two = [(DenseVector([0.0] * size), 0.0), (DenseVector([1.0] * size), n_classes - 1.0)]
    return held.fit(rows.sparkSession.createDataFrame(two, ["features", _INDEX]))


def _is_plain_tree(classifier: DecisionTreeClassifier | RandomForestClassifier) -> bool:
    """Whether the settings are those that :func:`trees.fit_trees` covers."""
    forest = isinstance(classifier, RandomForestClassifier)
    return (classifier.getImpurity() == "gini" and classifier.getMinInstancesPerNode() == 1 and classifier.getMinInfoGain() == 0
            and classifier.getMinWeightFractionPerNode() == 0 and not classifier.isSet(classifier.weightCol)
            and not classifier.isSet(classifier.thresholds) and not classifier.getLeafCol()
            and (not forest or classifier.getFeatureSubsetStrategy() == "sqrt" and classifier.getSubsamplingRate() == 1))


def _fit_trees(classifier: DecisionTreeClassifier | RandomForestClassifier, rows: DataFrame, n_classes: int, n_rows: int,
               parts: int) -> trees.TreesModel:
    forest = isinstance(classifier, RandomForestClassifier)
    model = trees.fit_trees(
        rows, _INDEX, n_classes, n_rows, parts, n_trees=classifier.getNumTrees() if forest else 1,
        bootstrap=forest and classifier.getBootstrap(), tried=(lambda n: math.ceil(math.sqrt(n))) if forest else (lambda n: n),
        bins=classifier.getMaxBins(), max_depth=classifier.getMaxDepth(), seed=classifier.getSeed())
    return model._set(featuresCol=classifier.getFeaturesCol(), predictionCol=classifier.getPredictionCol())


def fit(frame: DataFrame, model: str | Estimator = "rf", rows_per_partition: int = FIT_ROWS_PER_PARTITION,
        **overrides) -> PipelineModel:
    """Fit a classifier on (features, label) rows; returns a model that predicts original labels.

    ``model`` is a family name or any classifier with MLlib's ``featuresCol``,
    ``labelCol`` and ``predictionCol`` parameters; the first two are set here.
    The rows are dealt evenly over partitions whose number depends on the rows
    alone (see :func:`fit_partitions`), so a fit doesn't depend on the size of the cluster.
    """
    labelled = frame.select("features", "label").where(F.col("label").isNotNull())
    if not frame.is_cached:
        labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
        n_rows, found = sum(sizes.values()), sorted(sizes)
        if n_rows == 0:
            raise ValueError("no labelled rows to fit on")
        indexer = StringIndexerModel.from_labels([str(label) for label in found], inputCol="label", outputCol=_INDEX)
        if isinstance(model, str):
            classifier = estimator(model, n_rows, **overrides)
        else:
            classifier = model.copy({model.featuresCol: "features", model.labelCol: _INDEX})
        parts = fit_partitions(n_rows, rows_per_partition)
        rows = indexer.transform(labelled.repartition(parts))
        if model == "lr" and len(found) > 1 and _is_plain_ridge(classifier):
            fitted = _fit_logistic(classifier, rows, len(found), n_rows)
        elif model in ("rf", "dt") and _is_plain_tree(classifier):
            fitted = _fit_trees(classifier, indexer.transform(labelled), len(found), n_rows, parts)
        else:
            fitted = classifier.fit(rows)
    finally:
        if not frame.is_cached:
            labelled.unpersist()
    if isinstance(classifier, LogisticRegression) and fitted.summary.totalIterations >= classifier.getMaxIter():
        raise RuntimeError(f"logistic regression did not converge in {classifier.getMaxIter()} iterations")
    back = IndexToString(inputCol=classifier.getPredictionCol(), outputCol=_PREDICTED, labels=indexer.labels)
    return PipelineModel(stages=[fitted, back])


def classes(model: PipelineModel) -> list[int]:
    """The model's classes (original labels), in index order."""
    return [int(v) for v in model.stages[-1].getLabels()]


def predict(model: PipelineModel, frame: DataFrame, keep: Sequence[str] = ("image_id", "label")) -> DataFrame:
    """One predicted class per input row (repeated rows included), as ``prediction``.

    A later condition on the prediction must not run before the conditions that
    keep malformed images out of ``frame``, as models fail on those. Catalyst
    moves no condition below a column that depends on the partition.
    """
    features = F.when(F.spark_partition_id() >= 0, F.col("features")).alias("features")
    scored = model.transform(frame.select(*keep, features))
    return scored.select(*keep, F.col(_PREDICTED).cast("int").alias("prediction"))


def save(model: PipelineModel, path: str) -> None:
    """Save the model (classifier and class list) to ``path``, replacing an earlier save."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(predictions: DataFrame, name: str) -> DataFrame:
    """One row: model, n, accuracy, macro precision, macro recall and F1 over the scored rows."""
    return metrics.summary(predictions, keys=()).select(
        F.lit(name).alias("model"), "n", "accuracy", "macro_precision", "macro_recall", "f1")


def train_and_score(frame: DataFrame, model: str | Estimator = "rf", **overrides) -> tuple[PipelineModel, DataFrame]:
    """Fit on ``frame`` and score the same rows, as the streaming trainer does (training metrics).

    The metrics are one row, computed here so that the cached rows can be released.
    """
    rows = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit(rows, model, **overrides)
        scores = score(predict(fitted, rows), model_name(model))
        report = frame.sparkSession.createDataFrame(scores.collect(), SCORE_SCHEMA)
    finally:
        rows.unpersist()
    return fitted, report


def cross_validate(frame: DataFrame, model: str, settings: Sequence[dict], folds: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and score every setting on every fold; one row for each setting and fold that has rows.

    ``frame`` holds image_id, label and features. Rows with equal ids share a
    fold. Each setting is a set of estimator parameters that replace the
    family's own. ``best`` marks the setting that is right most often over all
    folds, the first of them if several are. At least two folds must have rows.
    """
    if not settings or folds < 2:
        raise ValueError("cross-validation needs a setting and at least two folds")
    fold = F.floor(folds * keyed_uniform(F.col("image_id"), "fold", seed)).cast("int")
    rows = frame.where(F.col("label").isNotNull()).withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().orderBy("fold").collect()}
        total, found = sum(sizes.values()), []
        for number, setting in enumerate(settings, 1):
            right = {}
            for held_out in sizes:
                fitted = fit(rows.where(F.col("fold") != held_out), model, **setting)
                scored = predict(fitted, rows.where(F.col("fold") == held_out))
                right[held_out] = scored.where(F.col("prediction") == F.col("label")).count()
            found.append((number, right))
    finally:
        rows.unpersist()
    best = max(found, key=lambda one: sum(one[1].values()), default=(None,))[0]
    report = [(number, k, model, total - sizes[k], sizes[k], hits / sizes[k], sum(right.values()) / total, number == best)
              for number, right in found for k, hits in right.items()]
    return frame.sparkSession.createDataFrame(report, VALIDATION_SCHEMA)


def logistic_weights(model: PipelineModel) -> DataFrame:
    """(class, feature, weight) of a fitted logistic regression; feature -1 is the intercept.

    Intercepts are shifted to sum to zero over classes, which makes them
    unique. The weight matrix has one row per class, so its size is bounded
    by classes x features.
    """
    from pyspark.sql import SparkSession

    lr = model.stages[0]
    spark = SparkSession.active()
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    shift = float(intercepts.mean())
    rows = [(c, [float(x) for x in matrix[k]], float(intercepts[k]) - shift) for k, c in enumerate(classes(model))]
    per_class = spark.createDataFrame(rows, "class int, weights array<double>, intercept double")
    weights = per_class.select("class", F.posexplode("weights").alias("feature", "weight"))
    bias = per_class.select("class", F.lit(-1).alias("feature"), F.col("intercept").alias("weight"))
    return weights.select("class", F.col("feature").cast("int"), "weight").unionByName(bias)
