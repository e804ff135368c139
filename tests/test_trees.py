"""Trees grown from few rows and level by level from many, on points made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as md
from tessera.operators import trees
from tests.test_models import small


def blobs(spark):
    """Points around four corners that overlap a little."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 4, 700)
    x = rng.normal(size=(700, 70)) * 0.4
    x[:, 3] += labels % 2 * 2
    x[:, 66] += labels // 2 * 2
    return small(spark, [(list(map(float, row)), int(label)) for row, label in zip(x, labels)])


@pytest.mark.parametrize("few", [10, 2048])
def test_trees_learn_from_few_and_many_rows(spark, monkeypatch, few, tmp_path):
    monkeypatch.setattr(trees, "FEW_ROWS", few)
    frame = blobs(spark)
    train, test = frame.where("image_id < 500"), frame.where("image_id >= 500")
    for name, settings in (("dt", {}), ("rf", {"numTrees": 40})):
        model = md.fit(train, name, **settings)
        assert isinstance(model.stages[0], trees.TreesModel)
        right = md.predict(model, test).where(F.col("prediction") == F.col("label")).count()
        assert right >= 0.85 * 200
        md.save(model, str(tmp_path / name))
        again = md.predict(md.load(str(tmp_path / name)), test)
        assert again.exceptAll(md.predict(model, test)).isEmpty()


def test_tree_is_that_of_mllib(spark, monkeypatch):
    """With more different values than bins and many equally good splits."""
    frame = blobs(spark)
    train, test = frame.where("image_id < 120"), frame.where("image_id >= 120")
    own = md.predict(md.fit(train, "dt"), test).collect()
    monkeypatch.setattr(md, "_is_plain_tree", lambda classifier: False)
    assert sorted(own) == sorted(md.predict(md.fit(train, "dt"), test).collect())


def test_best_split_is_the_purest():
    """Every way to split is tried, for nodes of all sizes."""
    rng = np.random.default_rng(2)
    settings = trees.Settings(3, 5, 5, 32, 30, 1)
    for size in (2, 3, 7, 16, 31, 40, 200):
        node, x = np.repeat([4, 9], size), rng.integers(0, 32, (2 * size, 5))
        y, weight = rng.integers(0, 3, 2 * size), rng.integers(1, 4, 2 * size)
        for at, gain, feature, cut, left, right in zip(*map(np.concatenate, zip(*trees._best_splits(node, x, y, weight, settings)))):
            own = node == at
            counts = lambda rows: np.bincount(y[rows], weight[rows], 3)
            pure = lambda c: (c ** 2).sum() / c.sum() if c.sum() else 0
            every = [pure(counts(own & (x[:, f] <= b))) + pure(counts(own & (x[:, f] > b))) for f in range(5) for b in range(32)]
            assert gain == pytest.approx((max(every) - pure(counts(own))) / weight[own].sum())
            assert (left == counts(own & (x[:, feature] <= cut))).all() and (right == counts(own & (x[:, feature] > cut))).all()
