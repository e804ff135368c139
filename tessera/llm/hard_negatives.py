"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Candidates are held in cover trees. Each row is a node; it covers all rows
below it within a radius, and the radii shrink from level to level. An extra
coordinate gives all rows the same length, so a larger inner product with a
query is a smaller distance, and a node's radius bounds the inner products of
everything it covers. A search goes down to the most promising nodes first and
leaves out those whose bounds lie outside all score windows of the query.

Queries are handled in blocks of bounded size, which go to all workers; each
worker takes them through its own trees and passes on the best few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Vectors whose squared length stays below this have inner products that doubles hold exactly.
EXACT = float(1 << 53)
TREE_SCHEMA = "extent double, vec_id array<bigint>, label array<bigint>, first array<int>, last array<int>, radius array<double>, vector array<int>"
FOUND_SCHEMA = "query_id long, slot int, vec_id long, score long"


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Components in whole steps of ``1 / steps``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def usable_rows(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (``vec_id``, ``label``, ``vector``) that take part, one for each vec_id, vectors equally long."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector").dropna().filter(length < EXACT)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = stored(rows.withColumn("vector", F.col("vector").cast("array<int>")), "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    missing = F.array_repeat(F.lit(0), size - F.size("vector"))
    return rows.withColumn("vector", F.when(F.size("vector") < size, F.concat("vector", missing)).otherwise(F.col("vector")))


@dataclass
class CoverTree:
    """Rows in an order in which the children of each row lie side by side, from ``first`` up to ``last``."""

    extent: float
    vec_id: np.ndarray
    label: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    vector: np.ndarray

    @classmethod
    def build(cls, vec_id: np.ndarray, label: np.ndarray, vector: np.ndarray, extent: float) -> CoverTree:
        """A tree of all given rows. ``extent`` is the squared length that the extra coordinate gives every row."""
        squares = (vector**2).sum(axis=1)
        extra = np.sqrt(np.maximum(extent - squares, 0))
        apart = squares[:, None] + squares[None, :] - 2 * (vector @ vector.T) + (extra[:, None] - extra[None, :]) ** 2
        apart = np.sqrt(np.maximum(apart, 0, out=apart), out=apart)
        order, below = [0], [np.arange(1, len(vec_id))]
        first, last, radius = (np.zeros(len(vec_id), kind) for kind in (np.int32, np.int32, np.float64))
        for place in range(len(vec_id)):
            node, rest = order[place], below[place]
            below[place] = None
            first[place], radius[place] = len(order), apart[node, rest].max(initial=0)
            while rest.size:
                reach = apart[node, rest].max() / 2
                if not reach:
                    # equal vectors: each is a child of its own
                    order += rest.tolist()
                    below += [rest[:0]] * rest.size
                    break
                far, rest = rest[apart[node, rest] > reach], rest[apart[node, rest] <= reach]
                while far.size:
                    near = apart[far[0], far] <= reach
                    near[0] = True
                    order.append(int(far[0]))
                    below.append(far[near][1:])
                    far = far[~near]
            last[place] = len(order)
        return cls(extent, vec_id[order], label[order], first, last, radius, vector[order])


class BestRows:
    """The best ``k`` rows of one query for each of its score windows, found in any number of trees."""

    def __init__(self, vec_id: int, label: int, vector: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.vec_id, self.label, self.vector, self.same_label, self.k = vec_id, label, vector, same_label, k
        self.square = float(self.vector @ self.vector)
        self.floor, self.high = low, high
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in low]

    def search(self, tree: CoverTree) -> None:
        """Go down the tree, highest bound first, until no node left can hold a better row for any window."""
        reach = self.square + tree.extent
        slack = 1e-6 + 1e-12 * reach  # for the rounding of roots
        open_nodes = [(-np.inf, 0, 1)]
        while open_nodes:
            bound, a, b = heappop(open_nodes)
            if -bound < self.floor.min():
                break
            scores = tree.vector[a:b] @ self.vector
            fits = ((tree.label[a:b] == self.label) == self.same_label) & (tree.vec_id[a:b] != self.vec_id)
            self.take(scores[fits], tree.vec_id[a:b][fits])
            inner = np.flatnonzero(tree.last[a:b] > tree.first[a:b])
            if not inner.size:
                continue
            away, radius = np.sqrt(np.maximum(reach - 2 * scores[inner], 0)), tree.radius[a:b][inner]
            upper = (reach - np.maximum(away - radius, 0) ** 2) / 2 + slack
            lower = (reach - (away + radius) ** 2) / 2 - slack
            wanted = ((upper[:, None] >= self.floor) & (lower[:, None] <= self.high)).any(axis=1)
            for i, top in zip(inner[wanted].tolist(), upper[wanted].tolist(), strict=True):
                heappush(open_nodes, (-top, int(tree.first[a + i]), int(tree.last[a + i])))

    def take(self, scores: np.ndarray, vec_id: np.ndarray) -> None:
        for slot, (floor, high) in enumerate(zip(self.floor, self.high, strict=True)):
            hits = np.flatnonzero((scores >= floor) & (scores <= high))
            if hits.size:
                all_scores, all_ids = (np.concatenate(x) for x in zip(self.best[slot], (scores[hits], vec_id[hits]), strict=True))
                order = np.lexsort((all_ids, -all_scores))[: self.k]
                self.best[slot] = all_scores[order], all_ids[order]
                if order.size == self.k:
                    self.floor[slot] = all_scores[order[-1]]


def matrix(column: pa.ListArray) -> np.ndarray:
    """Equally long lists as the rows of an array of doubles."""
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def matrix_row(value: pa.ListScalar) -> np.ndarray:
    return value.values.to_numpy().astype(np.float64)


def cover_trees(rows: DataFrame, copies: int, tree_rows: int = 2048, most_regions: int = 256) -> DataFrame:
    """Cover trees over all ``rows`` (see ``usable_rows``), one in each row of the result.

    Rows are first dealt to the nearest of up to ``most_regions`` rows, drawn by
    a hash of their ids, so that a tree covers a narrow region; a region with
    many rows has several trees. Of rows with equal label and vector only the
    ``copies`` smallest ids can be among the best, so the others stay out.
    """
    equal = Window.partitionBy("label", "vector").orderBy("vec_id")
    rows = stored(rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= copies).drop("copy"), "candidates")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, extent = rows.agg(F.count("*"), F.coalesce(F.max(square), F.lit(0.0))).first()
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(most_regions, -(-n // tree_rows))).select("vector").collect()
    centres = np.array([r["vector"] for r in drawn], np.float64)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column(2))
                extra, own = (np.sqrt(np.maximum(extent - (v**2).sum(axis=1), 0)) for v in (vectors, centres))
                # all have the same length with the extra coordinate, so the nearest has the largest product
                region = np.argmax(vectors @ centres.T + extra[:, None] * own, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region.astype(np.int32))], ["vec_id", "label", "vector", "region"])

    dealt = stored(rows.select("vec_id", "label", "vector").mapInArrow(deal, "vec_id long, label long, vector array<int>, region int"), "regions")
    # one number for each region
    sizes = {r["region"]: r["count"] for r in dealt.groupBy("region").count().collect()}
    trees = [-(-sizes.get(i, 0) // tree_rows) for i in range(len(drawn))] or [0]
    start = np.concatenate([[0], np.cumsum(trees)]).tolist()
    among = F.pmod(F.xxhash64("vec_id"), F.greatest(F.lit(1), F.get(F.array(*map(F.lit, trees)), "region")))
    numbered = dealt.withColumn("tree", (F.get(F.array(*map(F.lit, start)), "region") + among).cast("int"))

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in one_tree_at_a_time(batches):
            if held and held[0].column(3)[0] != part.column(3)[0]:
                yield grown(held, extent)
                held = []
            held.append(part)
        if held:
            yield grown(held, extent)

    tasks = max(1, min(start[-1], 10_000))
    by_tree = numbered.select("vec_id", "label", "vector", "tree").repartition(tasks, "tree").sortWithinPartitions("tree", "vec_id")
    return stored(by_tree.mapInArrow(grow, TREE_SCHEMA), "cover-trees")


def one_tree_at_a_time(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by their fourth column where its value changes."""
    for batch in batches:
        tree = batch.column(3).to_numpy()
        cuts = [0, *(np.flatnonzero(tree[1:] != tree[:-1]) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def grown(parts: list[pa.RecordBatch], extent: float) -> pa.RecordBatch:
    vec_id, label = (np.concatenate([p.column(i).to_numpy() for p in parts]) for i in (0, 1))
    vector = np.concatenate([matrix(p.column(2)) for p in parts])
    tree = CoverTree.build(vec_id, label, vector, extent)
    values = [[tree.extent], [tree.vec_id], [tree.label], [tree.first], [tree.last], [tree.radius], [tree.vector.astype(np.int32).ravel()]]
    kinds = [pa.float64(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in TREE_SCHEMA.split(", ")])


def best_rows(trees: DataFrame, queries: DataFrame, same_label: bool, k: int, numbers_at_once: int = 4_000_000) -> DataFrame:
    """The best ``k`` rows for each score window of each query: query_id, slot (number of the window), rank, vec_id, score.

    queries: ``vec_id``, ``label``, ``vector``, and ``low`` and ``high``, arrays
    with the bounds of each window. Higher scores come first, then smaller ids;
    the query's own id is left out. ``numbers_at_once`` bounds the vector
    components of one block of queries.
    """
    spark = trees.sparkSession
    total = queries.agg(F.coalesce(F.sum(F.size("vector") + F.size("low") * (2 + 2 * k)), F.lit(0))).first()[0]
    blocks = max(1, -(-total // numbers_at_once))
    found = None
    for number in range(blocks):
        table = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).select("vec_id", "label", "vector", "low", "high").toArrow()
        shared = spark.sparkContext.broadcast(table.combine_chunks())

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked = [
                BestRows(vec_id, label, *arrays, same_label, k)
                for batch in shared.value.to_batches()
                for vec_id, label, *arrays in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *(map(matrix_row, batch.column(i)) for i in (2, 3, 4)), strict=True)
            ]
            for batch in batches:
                for i in range(batch.num_rows):
                    extent, *arrays = (c[i] for c in batch.columns)
                    *nodes, vector = (a.values.to_numpy() for a in arrays)
                    tree = CoverTree(extent.as_py(), *nodes, vector.reshape(nodes[0].size, -1).astype(np.float64))
                    for query in asked:
                        query.search(tree)
            hits = [(q.vec_id, slot, ids, scores) for q in asked for slot, (scores, ids) in enumerate(q.best) if ids.size]
            if hits:
                sizes = [ids.size for _, _, ids, _ in hits]
                columns = [
                    np.repeat(np.array([h[0] for h in hits], np.int64), sizes), np.repeat(np.array([h[1] for h in hits], np.int32), sizes),
                    np.concatenate([h[2] for h in hits]), np.concatenate([h[3] for h in hits]).astype(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "slot", "vec_id", "score"])

        part = trees.mapInArrow(search, FOUND_SCHEMA)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "slot", "rank", "vec_id", "score")


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and each of its positives, by inner product over all rows.

    vectors: ``vec_id``, ``label``, ``vector`` (whole numbers; see
    ``whole_steps``). anchors: which rows are anchors. An anchor's positives are
    the ``positives`` rows of its label that score highest with it. Negatives
    are the highest rows of other labels that score at most as much as the
    positive, and at least ``least_percent`` of that. Equal scores go by vec_id.

    Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Anchors without positives, and positives
    without negatives, give no rows.

    Rows with a null in any column, and vectors of a squared length of 2**53 or
    more, take no part. Shorter vectors are continued by zeros. Of rows that
    share a vec_id, the one with the smallest label, then vector, counts. An
    empty table gives no rows. Other columns aren't read.
    """
    rows = usable_rows(vectors)
    trees = cover_trees(rows, max(positives + 1, negatives))
    asked = stored(rows.filter(anchors), "anchors")
    bound = lambda value: F.array(F.lit(value).cast("double"))
    near = best_rows(trees, asked.withColumn("low", bound("-inf")).withColumn("high", bound("inf")), True, positives)
    near = stored(near.select("query_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # at most `positives` windows for each anchor
    windows = near.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))).alias("windows"))
    high = F.transform("windows", lambda w: w["positive_score"].cast("double"))
    low = F.transform("windows", lambda w: F.ceil(w["positive_score"] * least_percent / F.lit(100)).cast("double"))
    asked = stored(asked.join(windows, F.col("vec_id") == F.col("query_id")).select("vec_id", "label", "vector", low.alias("low"), high.alias("high")), "windows")
    found = best_rows(trees, asked, False, negatives).withColumnRenamed("rank", "place")
    return near.join(found, ["query_id"]).filter(F.col("slot") == F.col("rank") - 1).select(
        F.col("query_id").alias("anchor_id"), "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
