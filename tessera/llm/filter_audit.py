"""How text filters interact: what each one removes in every possible order.

Documents are counted by the set of filters that they fail, which is all that
an order of filters depends on. Walking through all subsets of the filters in
Gray-code order, one filter is switched on or off at a time: every set of
failures keeps a counter of its active filters, and only the sets whose counter
reaches or leaves zero change the number of survivors. What a step of any order
removes is then the difference of two stored subsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.pixels import bind
from tessera.llm.tables import plain_words, stored, text_of

#: The filter that a document fails if its text already stands under a smaller id.
COPIES = "E"
COUNTS = ("n", "good", "toxic")
SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_checks(text: Column, min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 2, signs: str = r"[#$%&*|]") -> dict[str, Column]:
    """Conditions under which a text fails: A short, B repetitive, C many capitals, D code or table signs."""
    counted = bind(plain_words(text), lambda words: F.struct(F.size(words).cast("long").alias("all"), F.size(F.array_distinct(words)).cast("long").alias("distinct")))
    checks = bind(counted, lambda n: F.struct((n["all"] < min_words).alias("A"), (n["distinct"] * 100 < n["all"] * distinct_percent).alias("B")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return {"A": checks["A"], "B": checks["B"], "C": capitals * 100 > F.length(text).cast("long") * capital_percent, "D": text.rlike(signs)}


def failure_cells(docs: DataFrame, labels: DataFrame, checks: Mapping[str, Column], part: str = "source") -> DataFrame:
    """Count documents by part and set of failed filters: part, failed (bit i for filter i, copies last), n, good, toxic.

    Of each text the row with the smallest doc_id (a null one only if there is
    no other) passes the filter of copies, and all others fail. So every row is
    counted as a copy first, and each text's first row is then moved over. That
    needs no join of equal texts, however many there are.
    """
    bits = sum((condition.cast("int") * (1 << i) for i, condition in enumerate(checks.values())), F.lit(0))
    rows = docs.select(F.col("doc_id").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), bits.alias("failed"), F.unhex(F.sha2(text_of(), 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # stored, so that texts are read once
    rows = stored(rows.join(marks, F.col("doc_id") == F.col("id"), "left").drop("id").fillna(0, ["good", "toxic"]), "filter-failures")
    copy = 1 << len(checks)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "part", "failed", "good", "toxic")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*")
    moved = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("n")), F.struct(F.lit(copy).alias("bit"), F.lit(-1).alias("n")))).alias("move")
    changes = firsts.select("part", "failed", "good", "toxic", moved).select("part", (F.col("failed") + F.col("move.bit")).alias("failed"), "good", "toxic", F.col("move.n").alias("n"))
    every = rows.select("part", (F.col("failed") + copy).alias("failed"), "good", "toxic", F.lit(1).alias("n"))
    total = lambda name: F.coalesce(F.sum(F.col("n") * F.col(name)), F.lit(0)).alias(name)
    return every.unionByName(changes).groupBy("part", "failed").agg(total("good"), total("toxic"), F.sum("n").alias("n")).select("part", "failed", *COUNTS)


def survivors(cells: np.ndarray) -> np.ndarray:
    """Survivors of each subset of filters, from counts by set of failures; both are the axis before the last one."""
    states = cells.shape[-2]
    failed, active = np.arange(states), np.zeros(states, np.int64)
    running = cells.sum(axis=-2)
    found = np.empty_like(cells)
    found[..., 0, :] = running
    for step in range(1, states):
        subset, switched = step ^ (step >> 1), step & -step
        touched = (failed & switched) != 0
        if subset & switched:
            gone = touched & (active == 0)
            running = running - cells[..., gone, :].sum(axis=-2)
            active[touched] += 1
        else:
            active[touched] -= 1
            back = touched & (active == 0)
            running = running + cells[..., back, :].sum(axis=-2)
        found[..., subset, :] = running
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, checks: Mapping[str, Column] | None = None, part: str = "source", parts_at_once: int = 256) -> DataFrame:
    """What each filter removes at each step of every order of the filters, for every part of ``docs``.

    docs: ``doc_id``, ``text`` and the column ``part``; labels: ``doc_id``,
    ``quality``, ``toxic``. checks: failure conditions by one-letter name, at
    most six; by default ``text_checks``. The filter of copies comes on top.

    Columns: part, filter_order (letters, applied from left to right), step
    (from 1), kept (documents left after it), removed (by it), redundant (fail
    its filter but were removed earlier), unique_fails (fail no other filter),
    good_lost and toxic_lost (removed with quality or toxic 1), shapley (what
    its filter removes, summed over all orders).

    A null text is an empty one, a null part the one with an empty name. A
    document is good or toxic if any of its labels says so. Repeated rows are
    copies of each other. An empty table gives no rows. Other columns aren't read.
    """
    checks = text_checks(text_of()) if checks is None else checks
    letters = "".join(checks) + COPIES
    if len(set(letters)) != len(letters) or len(letters) != len(checks) + 1 or len(letters) > 7:
        raise ValueError("filters need different one-letter names, at most six besides the one for copies")
    states = 1 << len(letters)
    orders = ["".join(p) for p in permutations(letters)]
    bit = np.array([[1 << letters.index(c) for c in order] for order in orders])
    after = np.bitwise_or.accumulate(bit, axis=1).ravel()
    bit = bit.ravel()
    before, everything = after - bit, states - 1

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, parts_at_once):
                some = batch.slice(start, parts_at_once)
                cells = np.zeros((some.num_rows, states, len(COUNTS)), np.int64)
                for i, found in enumerate(some.column(1).to_pylist()):
                    for cell in found:
                        cells[i, cell["failed"]] = [cell[c] for c in COUNTS]
                left = survivors(cells)
                lost = left[:, before] - left[:, after]
                n, removed = left[:, :, 0], lost[:, :, 0]
                by_filter = np.stack([removed[:, bit == 1 << i].sum(axis=1) for i in range(len(letters))], axis=1)
                columns = [
                    n[:, after], removed, n[:, :1] - n[:, bit] - removed, n[:, everything - bit] - n[:, [everything]], lost[:, :, 1], lost[:, :, 2],
                    by_filter[:, np.log2(bit).astype(int)],
                ]
                names = some.column(0).take(pa.array(np.repeat(np.arange(some.num_rows), after.size)))
                order = pa.array(np.tile(np.repeat(orders, len(letters)), some.num_rows).tolist(), pa.string())
                steps = pa.array(np.tile(np.arange(1, len(letters) + 1, dtype=np.int32), some.num_rows * len(orders)))
                yield pa.RecordBatch.from_arrays([names, order, steps, *[pa.array(c.ravel()) for c in columns]], [c.split()[0] for c in SCHEMA.split(", ")])

    cells = failure_cells(docs, labels, checks, part)
    # at most one cell for each set of failures
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    return by_part.mapInArrow(walk, SCHEMA)
