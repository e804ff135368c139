"""Packing documents into training sequences of a fixed length, wasting as little room as possible.

A packing depends only on how many pieces there are of each length, and there
are no more lengths than tokens in a sequence. So Spark counts the lengths,
the packing is worked out on that small histogram, and every piece then finds
its own place from its length and its number among pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored, text_of, unused_name
from tessera.llm.tokens import text_encoder, text_slices, tokenizer_definition

PIECE_COLUMNS = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = True) -> DataFrame:
    """Encode every whole text and cut those longer than ``capacity`` into pieces.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 and, if asked for, token_ids. All pieces of a document
    but the first have ``capacity`` tokens. A null or empty text gives one
    piece with the end id alone; repeated rows give repeated pieces.
    """
    definition = tokenizer_definition(tokenizer)
    columns = PIECE_COLUMNS | ({"token_ids": pa.list_(pa.int32())} if with_ids else {})
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, 1):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1).to_pylist()), strict=True):
                ids += end
                first = (len(ids) // 4 - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) // 4 + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), *[np.frombuffer(part, "<i4")] * with_ids))
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, list(columns))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Every piece gets a place, pieces of a sequence lie side by side from
    offset 0, and equal pieces are interchangeable. All columns of ``pieces``
    stay, but for earlier ones of the two new names; an empty table stays empty.
    """
    pieces = pieces.select(*[c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")])
    task, number = unused_name(pieces, "task"), unused_name(pieces, "number")
    names = pieces.columns
    length_at = names.index("length")
    kinds = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)

    def count_off(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, own = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(length_at).to_numpy(zero_copy_only=False).astype(np.int64)
            if lengths.size and (lengths.min() < 1 or lengths.max() > capacity):
                raise ValueError(f"piece lengths must be 1 to {capacity}")
            numbers = seen[lengths] + places_among_equals(lengths)
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(lengths.size, own, np.int32)), pa.array(numbers)], [*names, task, number])

    # Stored, so that a piece keeps its number; the costly encoding also runs once.
    numbered = stored(pieces.mapInArrow(count_off, f"{kinds}, {task} int, {number} long"), "pieces")
    of_task = numbered.groupBy("length", task).agg(F.count("*").alias("n"))
    # at most one row for each length
    histogram = {r["length"]: r["n"] for r in of_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    starts = plan_table(plan_sequences(histogram, capacity))

    before = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    bases = of_task.select("length", task, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    base = unused_name(pieces, "base")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(length_at).to_numpy(zero_copy_only=False).astype(np.int64)
            at = batch.column(len(names)).to_numpy(zero_copy_only=False)
            sequences, offsets = np.zeros(lengths.size, np.int64), np.zeros(lengths.size, np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                first, sequence, offset = starts[length]
                run = np.searchsorted(first, at[rows], "right") - 1
                sequences[rows], offsets[rows] = sequence[run] + at[rows] - first[run], offset[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequences), pa.array(offsets)], [*names, "sequence_id", "offset"])

    placed = numbered.join(bases.withColumnRenamed("base", base), ["length", task])
    return placed.select(*names, (F.col(base) + F.col(number)).alias(number)).mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def places_among_equals(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if ranked.size else np.zeros(0, np.int64)
    places = np.empty(values.size, np.int64)
    places[order] = np.arange(values.size) - np.repeat(first, np.diff([*first, values.size]))
    return places


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack pieces given by their number of each length: (lengths in a sequence, how many such sequences).

    First, sets of pieces that provably dominate every alternative are fixed
    for good, which shrinks the instance. What is left is packed longest
    first, each piece into the fullest sequence that has room.
    """
    left = Counter({k: n for k, n in histogram.items() if n})
    return fix_dominating_sets(left, capacity) + best_fit(left, capacity)


def fix_dominating_sets(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take from ``left`` the sets that dominate all other sets with the same longest piece.

    A set dominates another if the other's pieces can be grouped so that each
    group is no longer than one piece of the set: exchanging them never needs
    another sequence. With piece ``a`` and room ``r`` beside it, that holds for

    * ``a`` alone, if nothing fits beside it;
    * ``a`` and the longest piece ``b`` that fits, if ``b`` fills the room, or
      no two pieces fit together, or no more than two do and none of these
      pairs is longer than ``b``;
    * ``a``, ``b`` and the longest piece ``c`` that fits beside both, if no more
      than two pieces fit and the shorter one of every pair that is longer than
      ``b`` is no longer than ``c``.
    """
    fixed = []
    for a in sorted(left, reverse=True):
        while left[a] > 0:
            left[a] -= 1
            room, sizes = capacity - a, sorted(k for k, n in left.items() if n > 0)
            fitting = [k for k in sizes if k <= room]
            left[a] += 1
            if not fitting:
                fixed.append(((a,), left.pop(a)))
                break
            b = fitting[-1]
            beside = (b,) if b == room or single_is_best(left, a, fitting, b, room) else best_pair(left, a, fitting, b, room)
            if not beside:
                break
            chosen = Counter((a, *beside))
            # taking pieces away only removes alternatives, so the same set dominates until one length is used up
            n = min(left[k] // times for k, times in chosen.items())
            fixed.append((tuple(sorted(chosen.elements(), reverse=True)), n))
            for k, times in chosen.items():
                left[k] -= times * n
    for k in [k for k, n in left.items() if n <= 0]:
        del left[k]
    return fixed


def single_is_best(left: Counter, a: int, fitting: list[int], b: int, room: int) -> bool:
    """Whether no set of pieces that fits in ``room`` is better there than the single piece ``b``."""
    smallest = []
    for k in fitting:
        smallest += [k] * min(3, left[k] - (k == a))
        if len(smallest) >= 3:
            break
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return True
    if len(smallest) > 2 and sum(smallest[:3]) <= room:
        return False
    low, high, longest = 0, len(fitting) - 1, 0
    while low <= high:
        x, y = fitting[low], fitting[high]
        if x + y > room or (low == high and left[x] - (x == a) < 2):
            high -= 1
        else:
            longest = max(longest, x + y)
            low += 1
    return longest <= b


def best_pair(left: Counter, a: int, fitting: list[int], b: int, room: int) -> tuple[int, ...]:
    """``b`` and the piece beside it that dominate all other sets in ``room``; none if there is no such pair."""
    free = left - Counter([a])
    smallest = [k for k in fitting for _ in range(min(3, free[k]))][:3]
    if len(smallest) > 2 and sum(smallest) <= room:
        return ()
    c = max((k for k in fitting if k <= room - b and free[k] > (k == b)), default=0)
    for shorter in fitting[bisect_right(fitting, c) :]:
        at = bisect_right(fitting, room - shorter) - 1
        longer = fitting[at] if at >= 0 else 0
        if longer + shorter > b and (longer > shorter or longer == shorter and free[shorter] > 1):
            return ()
    return (b, c) if c else ()


def best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence with room; equal sequences are handled together."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            room = min((r for r, found in open_by_room.items() if r >= length and found), default=capacity)
            lengths, there = open_by_room[room].pop() if room < capacity else ((), -(-n // (capacity // length)))
            each = room // length
            full = min(there, n // each)
            if full:
                open_by_room[room - each * length].append((lengths + (length,) * each, full))
                n -= full * each
            if there > full and 0 < n < each:
                open_by_room[room - n * length].append((lengths + (length,) * n, 1))
                full, n = full + 1, 0
            if there > full and lengths:
                open_by_room[room].append((lengths, there - full))
    return [group for found in open_by_room.values() for group in found]


def plan_table(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, runs of its pieces: number of the first, its sequence, and the offset there."""
    runs, used, sequence = defaultdict(list), Counter(), 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            runs[length].append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return {length: tuple(np.array(x, np.int64) for x in zip(*found, strict=True)) for length, found in runs.items()}
