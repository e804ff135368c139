"""Near duplicates by SimHash: fingerprints that differ in few bits, found by exact comparison in tiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import components
from tessera.llm.tables import keep_rows, stored, text_key, text_of
from tessera.llm.tokens import text_slices

SEED = 42


def simhash(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lowered, words are what stands between ASCII white space, and a
    repeated shingle counts each time. A text of fewer words is one shingle, a
    text without words has fingerprint 0. A bit is 1 if more than half of the
    shingles' XXH64 values have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, hashes.size, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > hashes.size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key and fingerprint (a signed long holding the 64 bits) of every whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), text_of().alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its group of near copies.

    Fingerprints are linked if they differ in ``max_bits`` bits or fewer, and a
    group is all that links connect. Columns: doc_id, fingerprint (16 hex
    digits), component_id (the group's smallest doc_id), kept (true for one row
    content of each group), text_key.

    A null text is an empty one; all texts without words share fingerprint 0.
    A null doc_id names its group only if the group has no other. Repeated rows
    all come back. An empty table gives no rows. Other columns are not read.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    # nulls sort first, so they are told apart before taking the smallest
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")).alias("first")
    distinct = rows.groupBy("fingerprint").agg(first)
    roots = components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("best")), "root").select("fingerprint", "best")
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_key") == F.col("best.text_key"))
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("best.doc_id").alias("component_id"), kept.alias("kept"), "text_key"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns as they were."""
    return keep_rows(docs, near_copies(docs, shingle_words, max_bits).filter("kept"))


def bit_counts(values: np.ndarray, parts: int) -> np.ndarray:
    """How many bits are set in each of ``parts`` equal parts of 64-bit values, one row for each value."""
    width = np.uint64(64 // parts)
    mask = np.uint64((1 << int(width)) - 1)
    return np.stack([np.bitwise_count((values >> (width * np.uint64(i))) & mask) for i in range(parts)], axis=1).astype(np.int64)


def close_fingerprints(distinct: DataFrame, max_bits: int, tile: int = 16384) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` bits apart.

    Fingerprints are laid in tiles by the number of set bits in their two
    halves. Two fingerprints differ in at least as many bits as their counts
    do, so only pairs of tiles whose counts are within ``max_bits`` are
    compared, each pair once, value by value. Within a pair of tiles a group of
    n fingerprints gives at most n links, however many of its pairs are close.
    """
    schema = "ones_low int, ones_high int, tile_no int, tile binary"

    def lay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            counts = bit_counts(values, 2)
            keys, place = np.unique(counts, axis=0, return_inverse=True)
            for k, (low, high) in enumerate(keys.tolist()):
                own = values[place.ravel() == k]
                for start in range(0, own.size, tile):
                    yield pa.RecordBatch.from_pylist([{"ones_low": low, "ones_high": high, "tile_no": number, "tile": own[start : start + tile].tobytes()}], TILE_SCHEMA)
                    number += 1

    low, high = F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)), F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    placed = distinct.repartition(low, high).sortWithinPartitions(low, high)
    tiles = stored(placed.mapInArrow(lay, schema).withColumn("task", F.spark_partition_id()), "tiles")
    # every pair of tiles meets once: from the tile with the smaller counts, or once among equals
    steps = [(i, j) for i, j in product(range(max_bits + 1), range(-max_bits, max_bits + 1)) if i + abs(j) <= max_bits and (i, j) >= (0, 0)]
    step = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in steps])).alias("step")
    left = tiles.select("*", step).select(
        (F.col("ones_low") + F.col("step.i")).alias("ones_low"), (F.col("ones_high") + F.col("step.j")).alias("ones_high"), ((F.col("step.i") == 0) & (F.col("step.j") == 0)).alias("equal"),
        F.struct("task", "tile_no").alias("at"), F.col("tile").alias("left_tile"),
    )
    right = tiles.select("ones_low", "ones_high", F.struct("task", "tile_no").alias("right_at"), F.col("tile").alias("right_tile"))
    pairs = left.join(right, ["ones_low", "ones_high"]).filter(~F.col("equal") | (F.col("at") <= F.col("right_at")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column(0), batch.column(1), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                links = spanning_links(*close_pairs(a, b, max_bits))
                yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in links], ["a", "b"])

    # tiles with the same counts meet in one task, so their pairs are dealt evenly before they are compared
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "at", "right_at").select("left_tile", "right_tile").mapInArrow(compare, "a long, b long").distinct()


TILE_SCHEMA = pa.schema([("ones_low", pa.int32()), ("ones_high", pa.int32()), ("tile_no", pa.int32()), ("tile", pa.binary())])


def close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int, parts: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of two tiles that differ in at most ``max_bits`` bits; large tiles are first cut by finer bit counts."""
    found = []
    if a.size * b.size <= 1 << 22 or parts > 8:
        rows = max(1, (1 << 18) // max(b.size, 1))
        for start in range(0, a.size, rows):
            part = a[start : start + rows]
            i, j = np.nonzero(np.bitwise_count(part[:, None] ^ b[None, :]) <= max_bits)
            found.append((part[i], b[j]))
    else:
        (keys_a, at_a), (keys_b, at_b) = (np.unique(bit_counts(v, parts), axis=0, return_inverse=True) for v in (a, b))
        in_a, in_b = ([v[at.ravel() == k] for k in range(len(keys))] for v, at, keys in ((a, at_a, keys_a), (b, at_b, keys_b)))
        for key, own in zip(keys_a, in_a, strict=True):
            near = np.flatnonzero(np.abs(keys_b - key).sum(axis=1) <= max_bits)
            if near.size:
                found.append(close_pairs(own, np.concatenate([in_b[k] for k in near]), max_bits, 2 * parts))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each value to the smallest value it is connected with; the groups stay the same."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: a.size], at[a.size :]
    label = np.arange(values.size)
    while True:
        lowest = label.copy()
        np.minimum.at(lowest, x, label[y])
        np.minimum.at(lowest, y, label[x])
        lowest = lowest[lowest]
        if np.array_equal(lowest, label):
            break
        label = lowest
    moved = label != np.arange(values.size)
    return values[moved], values[label[moved]]
