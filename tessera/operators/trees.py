"""Classification trees and forests whose cost follows the rows, not the number of open nodes.

Deep trees have thousands of nodes with a few rows each. A table of class counts
per node, feature and bin from every partition is then far larger than the rows
themselves. So each level sends the rows' binned values of the features that their
node tries, and each node's best split is found where its rows meet. Few rows are
copied to all tasks instead, and each task grows some of the trees to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Up to this many rows are copied to every task. Of more rows, about as many are drawn to place the bins.
FEW_ROWS = 2048
#: Tasks that share the trees of such a fit.
TREE_TASKS = 8
#: Rows that are handled at once.
BLOCK_ROWS = 512
#: Features whose splits are compared in one piece of work.
FEATURES_AT_ONCE = 64
#: Class counts that are held at once.
COUNTS_AT_ONCE = 1 << 21

LEAF, OPEN = -1, -2


@dataclass
class Nodes:
    """Nodes of several trees, parents first; ``left`` is the first of two neighbouring children, or LEAF or OPEN."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    counts: np.ndarray
    roots: np.ndarray


@dataclass
class Settings:
    n_classes: int
    n_features: int
    tried: int
    bins: int
    max_depth: int
    seed: int

    @property
    def pieces(self) -> int:
        return -(-self.tried // FEATURES_AT_ONCE)

    def features(self, nodes: np.ndarray, depth: int) -> np.ndarray:
        """The different features that each node tries, one from each of equal shares of the shuffled features."""
        if self.tried == self.n_features:
            found = np.broadcast_to(np.arange(self.n_features), (len(nodes), self.n_features))
        else:
            mixed = nodes[:, None].astype(np.uint64) * np.uint64(self.tried) + np.arange(self.tried, dtype=np.uint64)
            mixed = (mixed + np.uint64(self.seed % 2**32 << 31)) * np.uint64(0x9E3779B97F4A7C15)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
            share = (mixed >> np.uint64(32)).astype(np.float64) / 2**32
            place = ((np.arange(self.tried) + share) * self.n_features / self.tried).astype(np.int64)
            found = np.random.default_rng([self.seed % 2**32, depth]).permutation(self.n_features)[np.minimum(place, self.n_features - 1)]
        # pieces of equal width; a few features may be tried twice
        return np.take(found, np.arange(self.pieces * -(-self.tried // self.pieces)) % self.tried, axis=1)


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def find_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins - 1`` values per feature between which about equally many of the rows lie; infinite where fewer will do."""
    cuts = np.full((values.shape[1], bins - 1), np.inf)
    for row, column in zip(cuts, values.T):
        found, counts = np.unique(column, return_counts=True)
        ends = np.arange(len(found) - 1)
        if len(found) > bins:
            step = target = len(column) / bins
            upto, ends = counts.cumsum().tolist(), []
            for k in range(len(found) - 1):
                if abs(upto[k] - target) < abs(upto[k + 1] - target):
                    ends.append(k)
                    target += step
            ends = np.array(ends, int)
        row[:len(ends)] = (found[ends] + found[ends + 1]) / 2
    return cuts


def _binned(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    found = np.empty(values.shape, np.uint8 if cuts.shape[1] < 256 else np.int32)
    for k, column in enumerate(np.ascontiguousarray(values.T)):
        found[:, k] = np.searchsorted(cuts[k], column)
    return found


def _work(x: np.ndarray, y: np.ndarray, times: np.ndarray, nodes: Nodes, depth: int, settings: Settings) -> tuple:
    """The rows of every open node, once per piece of its features: piece, binned values, class and weight."""
    row, at = np.nonzero(times)
    weight = times[row, at]
    for _ in range(depth):
        alive = nodes.left[at] != LEAF
        row, at, weight = row[alive], at[alive], weight[alive]
        at = nodes.left[at] + (x[row, nodes.feature[at]] > nodes.cut[at])
    alive = nodes.left[at] == OPEN
    row, at, weight = row[alive], at[alive], weight[alive]
    found, which = np.unique(at, return_inverse=True)
    values = x[row[:, None], settings.features(found, depth)[which]]
    pieces = settings.pieces
    piece = (at[:, None].astype(np.int64) * pieces + np.arange(pieces)).ravel()
    return piece, values.reshape(len(piece), -1 if len(piece) else 1), np.repeat(y[row], pieces), np.repeat(weight, pieces)


def _counts_by_bin(values: np.ndarray, y: np.ndarray, weight: np.ndarray, sizes: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """For nodes with many rows: the class counts up to each bin, and the bins."""
    n, width = len(sizes), values.shape[1]
    shape = (n, width, settings.bins, settings.n_classes)
    place = np.repeat(np.arange(n), sizes)[:, None] * width + np.arange(width)
    cell = (place * settings.bins + values) * settings.n_classes + y[:, None]
    counts = np.bincount(cell.ravel(), np.repeat(weight, width), int(np.prod(shape)))
    return counts.reshape(shape).cumsum(axis=2), np.broadcast_to(np.arange(settings.bins), shape[:3])


def _counts_by_row(values: np.ndarray, classes: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For nodes with at most ``most`` rows: the class counts up to each row in the order of its feature, and the rows' bins."""
    place, starts = np.arange(most), np.cumsum(sizes) - sizes
    rows = starts[:, None] + np.minimum(place, sizes[:, None] - 1)
    own = classes[rows] * (place < sizes[:, None])[:, :, None]
    bins = values[rows].transpose(0, 2, 1)
    order = np.argsort(bins, axis=2, kind="stable")
    return own[np.arange(len(sizes))[:, None, None], order].cumsum(axis=2), np.take_along_axis(bins, order, axis=2)


def _impurity(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Gini impurity, summed in MLlib's order so that equally good splits stay equal."""
    impurity = np.ones(total.shape)
    for k in range(counts.shape[-1]):
        share = counts[..., k] / total
        impurity -= share * share
    return impurity


def _best_splits(piece: np.ndarray, values: np.ndarray, y: np.ndarray, weight: np.ndarray, settings: Settings) -> Iterator[tuple]:
    """Of each piece of work, the split that lowers the impurity most, the first of equal ones: piece, gain, place of the feature, bin, counts on both sides."""
    found, which, sizes = np.unique(piece, return_inverse=True, return_counts=True)
    # pieces of similar size are compared together
    most = 2 ** np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
    most[most >= settings.bins] = settings.bins
    by_size = np.lexsort((found, most))
    rank = np.empty_like(by_size)
    rank[by_size] = np.arange(len(found))
    order = np.argsort(rank[which], kind="stable")
    found, sizes, most = found[by_size], sizes[by_size], most[by_size]
    ends, first = np.cumsum(sizes), 0
    while first < len(found):
        room = max(1, COUNTS_AT_ONCE // int(values.shape[1] * most[first] * settings.n_classes))
        last = min(first + room, int(np.searchsorted(most, most[first], side="right")))
        rows, own = order[ends[first] - sizes[first]:ends[last - 1]], sizes[first:last]
        if most[first] == settings.bins:
            left, bins = _counts_by_bin(values[rows], y[rows], weight[rows], own, settings)
        else:
            left, bins = _counts_by_row(values[rows], np.eye(settings.n_classes)[y[rows]] * weight[rows, None], own, int(most[first]))
        total = left[:, 0, -1]
        right = total[:, None, None] - left
        n_left, n_right = left.sum(axis=3), right.sum(axis=3)
        possible = (n_left > 0) & (n_right > 0)
        possible[:, :, :-1] &= bins[:, :, :-1] != bins[:, :, 1:]
        n_all = total.sum(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (_impurity(total, n_all)[:, None, None] - n_left / n_all[:, None, None] * _impurity(left, n_left)
                    - n_right / n_all[:, None, None] * _impurity(right, n_right))
        gain = np.where(possible, gain, -1).reshape(len(own), -1)
        each, best = np.arange(len(own)), gain.argmax(axis=1)
        feature, place = np.divmod(best, left.shape[2])
        good = gain[each, best] > 0
        yield tuple(a[good] for a in (found[first:last], gain[each, best], feature, bins[each, feature, place].astype(np.int32),
                                      left[each, feature, place], right[each, feature, place]))
        first = last


def _grow(totals: np.ndarray, settings: Settings, splits: Callable[[Nodes, int], Iterable[tuple]]) -> Nodes:
    """Grow all trees level by level; ``splits`` finds the best splits of the open nodes."""
    def ready(counts):
        return np.where((counts > 0).sum(axis=1) > 1, OPEN, LEAF)

    n = len(totals)
    nodes = Nodes(np.zeros(n, np.int32), np.zeros(n, np.int32), ready(totals), totals, np.arange(n))
    for depth in range(settings.max_depth):
        found = list(splits(nodes, depth)) if (nodes.left == OPEN).any() else []
        if not sum(len(one[0]) for one in found):
            break
        piece, gain, feature, cut, left, right = (np.concatenate(column) for column in zip(*found))
        at, part = np.divmod(piece, settings.pieces)
        order = np.lexsort((part, -gain, at))
        order = order[np.unique(at[order], return_index=True)[1]]
        at, place = at[order], (part * -(-settings.tried // settings.pieces) + feature)[order]
        nodes.left[nodes.left == OPEN] = LEAF
        nodes.left[at] = len(nodes.left) + 2 * np.arange(len(at))
        nodes.cut[at] = cut[order]
        for some in np.array_split(np.arange(len(at)), len(at) * settings.tried // COUNTS_AT_ONCE + 1):
            nodes.feature[at[some]] = settings.features(at[some], depth)[np.arange(len(some)), place[some]]
        counts = np.stack([left[order], right[order]], axis=1).reshape(-1, settings.n_classes)
        new = np.zeros(len(counts), np.int32)
        nodes = Nodes(np.append(nodes.feature, new), np.append(nodes.cut, new), np.append(nodes.left, ready(counts)),
                      np.concatenate([nodes.counts, counts]), nodes.roots)
    nodes.left[nodes.left == OPEN] = LEAF
    return nodes


def _totals(y: np.ndarray, times: np.ndarray, n_classes: int) -> np.ndarray:
    return times.T.astype(np.float64) @ np.eye(n_classes)[y]


def _times(random: np.random.Generator, n_rows: int, n_trees: int, bootstrap: bool) -> np.ndarray:
    """How often each tree's sample has each row."""
    return random.poisson(1.0, (n_rows, n_trees)).astype(np.uint8) if bootstrap else np.ones((n_rows, n_trees), np.uint8)


def _grow_from_few(spark, x: np.ndarray, y: np.ndarray, n_trees: int, bootstrap: bool, settings: Settings) -> Nodes:
    def some_trees(numbers):
        times = np.hstack([_times(np.random.default_rng([settings.seed % 2**32, k]), len(y), 1, bootstrap) for k in numbers])
        # other trees try other features
        own = replace(settings, seed=settings.seed + 7919 * int(numbers[0]))
        return _grow(_totals(y, times, settings.n_classes), own,
                     lambda nodes, depth: _best_splits(*_work(x, y, times, nodes, depth, own), own))

    shares = np.array_split(np.arange(n_trees), min(n_trees, TREE_TASKS))
    grown = spark.sparkContext.parallelize(shares, len(shares)).map(some_trees).collect()
    starts = np.cumsum([0] + [len(part.left) for part in grown])
    return Nodes(*(np.concatenate(column) for column in zip(*(
        (part.feature, part.cut, np.where(part.left >= 0, part.left + start, LEAF), part.counts, part.roots + start)
        for part, start in zip(grown, starts)))))


def _grow_from_many(arrays: DataFrame, parts: int, cuts: np.ndarray, n_trees: int, bootstrap: bool, settings: Settings) -> Nodes:
    context = arrays.sparkSession.sparkContext

    def to_bins(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                x = _binned(_matrix(some.column(0)), cuts)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary()), some.column(1)], ["x", "y"])

    def to_blocks(part, rows):
        random = np.random.default_rng([settings.seed % 2**32, part])
        while some := list(islice(rows, BLOCK_ROWS)):
            y = np.array([row["y"] for row in some])
            x = np.frombuffer(b"".join(row["x"] for row in some), np.uint8 if settings.bins <= 256 else np.int32).reshape(len(y), -1)
            yield x, y, _times(random, len(y), n_trees, bootstrap)

    binned = arrays.mapInArrow(to_bins, "x binary, y bigint").repartition(parts)
    blocks = binned.rdd.mapPartitionsWithIndex(to_blocks).persist(StorageLevel.MEMORY_AND_DISK)

    def splits(nodes: Nodes, depth: int) -> list:
        shape = context.broadcast(Nodes(nodes.feature, nodes.cut, nodes.left, None, None))

        def send(block):
            work = _work(*block, shape.value, depth, settings)
            target = work[0] % parts
            order = np.argsort(target, kind="stable")
            ends = np.searchsorted(target[order], np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(ends)):
                yield int(k), tuple(column[order[ends[k]:ends[k + 1]]] for column in work)

        def receive(messages):
            found = [work for _, work in messages]
            return _best_splits(*(np.concatenate(column) for column in zip(*found)), settings) if found else []

        try:
            return blocks.flatMap(send).partitionBy(parts, lambda k: k).mapPartitions(receive).collect()
        finally:
            shape.destroy()

    try:
        totals = blocks.map(lambda block: _totals(block[1], block[2], settings.n_classes)).treeReduce(np.add)
        return _grow(totals, settings, splits)
    finally:
        blocks.unpersist()


def fit_trees(rows: DataFrame, label: str, n_classes: int, n_rows: int, parts: int, *, n_trees: int, bootstrap: bool, tried: Callable[[int], int],
              bins: int, max_depth: int, seed: int) -> "TreesModel":
    """Grow trees on vectors ``features`` and the class index ``label``, many rows dealt over ``parts``; ``tried`` gives the features tried per split from their number."""
    arrays = rows.select(vector_to_array("features").alias("x"), F.col(label).cast("long").alias("y"))
    drawn = arrays if n_rows <= FEW_ROWS else arrays.sample(FEW_ROWS / n_rows, seed)
    table = drawn.toArrow().combine_chunks()
    x, y = _matrix(table.column(0).combine_chunks()), table.column(1).to_numpy()
    cuts = find_cuts(x, bins)
    settings = Settings(n_classes, x.shape[1], tried(x.shape[1]), bins, max_depth, seed)
    if n_rows <= FEW_ROWS:
        nodes = _grow_from_few(rows.sparkSession, _binned(x, cuts), y, n_trees, bootstrap, settings)
    else:
        nodes = _grow_from_many(arrays, parts, cuts, n_trees, bootstrap, settings)
    return TreesModel(nodes=nodes, thresholds=np.where(nodes.left >= 0, cuts[nodes.feature, np.minimum(nodes.cut, bins - 2)], 0.0))


class _TreesWriter(MLWriter):
    def __init__(self, model: "TreesModel"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        nodes = self.model.nodes
        root = np.zeros(len(nodes.left), bool)
        root[nodes.roots] = True
        counts = pa.FixedSizeListArray.from_arrays(pa.array(nodes.counts.ravel()), nodes.counts.shape[1]).cast(pa.list_(pa.float64()))
        table = pa.table({"node": np.arange(len(root)), "root": root, "feature": nodes.feature, "threshold": self.model.thresholds,
                          "left": nodes.left.astype(np.int64), "counts": counts})
        self.sparkSession.createDataFrame(table).coalesce(len(root) // 1_000_000 + 1).write.parquet(f"{path}/nodes")


class _TreesReader(MLReader):
    def load(self, path: str) -> "TreesModel":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/nodes").toArrow().sort_by("node").combine_chunks()
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        feature, threshold, left, root = (column[name].to_numpy(zero_copy_only=False) for name in ("feature", "threshold", "left", "root"))
        nodes = Nodes(feature, np.zeros(len(left), np.int32), left, _matrix(column["counts"]), np.flatnonzero(root))
        model = TreesModel(nodes=nodes, thresholds=threshold)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class TreesModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """Predicts the class with the highest probability on average over the trees; of equal ones, the first."""

    def __init__(self, nodes: Nodes, thresholds: np.ndarray):
        super().__init__()
        self.nodes, self.thresholds = nodes, thresholds

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes, thresholds = self.nodes, self.thresholds
        feature, left, roots = nodes.feature, nodes.left, nodes.roots
        shares = (nodes.counts / np.maximum(nodes.counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)

        def classes(x: np.ndarray) -> np.ndarray:
            at, row = np.tile(roots, (len(x), 1)), np.arange(len(x))[:, None]
            while (inner := left[at] >= 0).any():
                at = np.where(inner, left[at] + (x[row, feature[at]] > thresholds[at]), at)
            return sum(shares[column].astype(np.float64) for column in at.T).argmax(axis=1).astype(np.float64)

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            found = [classes(_matrix(features.slice(start, BLOCK_ROWS))) for start in range(0, len(features), BLOCK_ROWS)]
            return pa.array(np.concatenate(found) if found else np.zeros(0))

        return dataset.withColumn(self.getPredictionCol(), predicted(vector_to_array(F.col(self.getFeaturesCol()))))

    def write(self) -> MLWriter:
        return _TreesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TreesReader()
