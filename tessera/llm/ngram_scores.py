"""Scoring texts with an n-gram model held in a log-frequency Bloom filter.

The filter stores for each n-gram the rounded logarithm of its count, as that
many entries: the n-gram with level 1, with level 2, and so on. A count is read
back by probing one level after another until one is missing. The filter holds
every n-gram of the training texts. It consists of parts, one for each range of
hashes, whose number grows with the texts. Each part is a file in the shared work
folder. Workers read the parts from there and keep only some of them in memory at once.

Words are told apart by 63-bit hashes. Two of a billion different words share
one with odds of about one in twenty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.tables import open_store, stored, text_of
from tessera.llm.tokens import text_slices
from tessera.session import work_path

#: Odd multipliers that mix the bits of 64-bit numbers: the golden ratio's fraction and that of the square root of 3.
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBB67AE8584CAA73B)
BLOCK_BITS, PROBES = 512, 6


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's tokens: its words between ASCII white space, A-Z lowered, then one end of text. The lowest bit is 0."""
    return np.fromiter(map(xxh64_intdigest, [*text.encode().lower().split(), b""]), np.uint64) & ~np.uint64(1)


def joined_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their beginnings and last words; the lowest bit is 1."""
    return (mix(before) * MIX_A + word) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX_B
    return x ^ (x >> np.uint64(29))


def text_ngrams(text: str, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each token; a text starts after an end."""
    words = word_hashes(text)
    grams = [words]
    for n in range(1, order):
        before = np.concatenate([words[-1:], grams[-1][:-1]])
        grams.append(joined_hashes(before, words))
    return grams


def part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that holds an n-gram; it doesn't fall as hashes rise."""
    return ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def count_ngrams(docs: DataFrame, order: int, text_per_part: int = 16 << 20, bits_per_entry: int = 12) -> tuple[DataFrame, DataFrame, int]:
    """Count all n-grams of all texts of ``docs``: single words (gram, n), the parts of the filter (part, path) and how many there are.

    A part without n-grams has no row. Tasks that ran again may leave files that have none either.
    """
    texts = docs.select(text_of().alias("text"))
    folder = work_path(docs.sparkSession, "ngram-filter")
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // text_per_part

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            grams, n = np.unique(np.concatenate([g for t in batch.column(0) for g in text_ngrams(t.as_py(), order)]), return_counts=True)
            columns = [part_of(grams, parts).astype(np.int32), grams.view(np.int64), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "gram", "n"])

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        store.create_dir(inner)
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            own, grams, n = (c.to_numpy() for c in batch.columns)
            words = np.flatnonzero((grams & 1) == 0)
            yield pa.RecordBatch.from_arrays([pa.nulls(words.size, pa.int32()), pa.nulls(words.size, pa.string()), pa.array(grams[words]), pa.array(n[words])], FILTER_COLUMNS)
            levels = np.frexp(n.astype(np.float64))[1].astype(np.int8)
            for part in np.unique(own).tolist():
                held.setdefault(part, []).append((grams[own == part].view(np.uint64), levels[own == part]))
        while held:
            part, found = held.popitem()
            bits = filter_bits(*map(np.concatenate, zip(*found, strict=True)), bits_per_entry)
            name = uuid.uuid4().hex
            with store.open_output_stream(f"{inner}/{name}") as file:
                file.write(bits)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], FILTER_COLUMNS)

    # All n-grams of a part meet in one task, which counts them and sets the part's bits without another shuffle.
    counted = texts.mapInArrow(count, "part int, gram long, n long").repartition(parts, "part").groupBy("part", "gram").agg(F.sum("n").alias("n"))
    found = stored(counted.mapInArrow(fill, "part int, path string, gram long, n long"), "ngram-counts")
    return found.filter("part IS NULL").select("gram", "n"), found.filter("part IS NOT NULL").select("part", "path"), parts


FILTER_COLUMNS = ["part", "path", "gram", "n"]


def filter_bits(grams: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> np.ndarray:
    """One part of the filter, with an entry for each level of each n-gram."""
    blocks = max(1, -(-int(levels.sum(dtype=np.int64)) * bits_per_entry // BLOCK_BITS))
    bits = np.zeros(blocks * BLOCK_BITS // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        own = grams[levels >= level]
        for start in range(0, own.size, 1 << 18):
            some = own[start : start + (1 << 18)]
            word, mask = probes(some, np.full(some.size, level), blocks)
            np.bitwise_or.at(bits, word.ravel(), mask.ravel())
    return bits


class FilterPart:
    """One part of the filter, whose bits are read from its file when they are needed; without a file it holds no n-grams."""

    def __init__(self, path: str | None):
        self.path = path

    @property
    def value(self) -> pa.Buffer | bytes:
        if not hasattr(self, "_value"):
            self._value = self.read() if self.path else bytes(BLOCK_BITS // 8)
        return self._value

    def read(self) -> pa.Buffer:
        store, path = open_store(self.path)
        if isinstance(store, fs.LocalFileSystem):
            # workers on one machine share the pages of mapped files
            store = fs.LocalFileSystem(use_mmap=True)
        with store.open_input_file(path) as file:
            return file.read_buffer()


class LogFilter:
    """Rounded counts of n-grams: level q stands for ``2**(q-1)`` up to, but not including, twice as many occurrences.

    At most ``room`` bytes of them stay in
    memory from one call to the next.
    """

    def __init__(self, parts: list[FilterPart], room: int):
        self.parts, self.room = parts, room

    def levels(self, grams: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
        """The level of each n-gram, 0 for unknown ones; ``grams`` in ascending order."""
        found, held = np.zeros(grams.size, np.int64), 0
        bounds = np.searchsorted(part_of(grams, len(self.parts)), np.arange(len(self.parts) + 1))
        for part, a, b in zip(self.parts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if a == b:
                continue
            bits = np.frombuffer(part.value, np.uint64)
            for start in range(a, b, at_once):
                alive = np.arange(start, min(start + at_once, b))
                while alive.size:
                    word, mask = probes(grams[alive], found[alive] + 1, bits.size // (BLOCK_BITS // 64))
                    alive = alive[((bits[word] & mask) == mask).all(axis=1)]
                    found[alive] += 1
            held += bits.nbytes
            if held > self.room:
                # it is read again when it is needed
                del part._value
        return found

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The middle of each n-gram's range of counts."""
        levels = self.levels(grams)
        return np.where(levels > 0, 1.5 * 2.0 ** (levels - 1) - 0.5, 0.0)


def block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return mix(grams * MIX_A) % np.uint64(blocks)


def probes(grams: np.ndarray, level: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and bits of an n-gram's entry at a level; all lie in the n-gram's one block."""
    drawn = mix(mix(grams) + level.astype(np.uint64) * MIX_A)
    nine = (drawn[:, None] >> (np.uint64(9) * np.arange(PROBES, dtype=np.uint64))) & np.uint64(BLOCK_BITS - 1)
    word = (block_of(grams, blocks) * np.uint64(BLOCK_BITS // 64))[:, None] + (nine >> np.uint64(6))
    return word.astype(np.int64), np.uint64(1) << (nine & np.uint64(63))


def power_of_two(name: str) -> Column:
    """The exponent of the largest power of two that is not above a positive integer."""
    return F.length(F.bin(name)) - 1


def common_from(words: DataFrame, room: int) -> int:
    """The lowest power of two from which on all words that occur so often number at most ``room``.

    At most 64 rows come back, one for each power.
    """
    found = {r["level"]: r["count"] for r in words.groupBy(power_of_two("n").alias("level")).count().collect()}
    return next(1 << least for least in range(65) if sum(n for level, n in found.items() if level >= least) <= room)


def score_texts(docs: DataFrame, training: Column, order: int = 2, common_words: int = 500_000, share: float = 0.25, filter_room: int = 128 << 20) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) with a model of those where ``training`` is true.

    Columns: doc_id, training, n_tokens, n_known (tokens that occur in the
    training texts), train_tokens, base_score and score. base_score is the
    add-one-smoothed log10 probability of the text's single words, from exact
    counts. score is the n-gram model's: how often a word follows its
    predecessors makes up ``share`` of its probability, what fewer predecessors
    say makes up the rest. All n-grams of the training texts count, to the
    nearest power of two. ``filter_room`` bounds the bytes of their filter that a
    worker keeps in memory between slices of text.

    Exact counts of the ``common_words`` most frequent words at most go to all
    workers; those of the other words come by a join. A null text is an empty
    one and has one token, its end. Rows for which ``training`` is null aren't
    learned from. Repeated rows are learned from and returned each time. Without
    training texts every word is unknown. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), text_of().alias("text"))
    words, files, n_parts = count_ngrams(rows.filter("training"), order)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    smoothed = total["tokens"] + total["distinct"] + 1

    least = common_from(words, common_words)
    table = words.filter(F.col("n") >= least).toArrow()
    common, common_n = (table[c].to_numpy() for c in ("gram", "n"))
    by_hash = np.argsort(common)
    shared = spark.sparkContext.broadcast((common[by_hash], common_n[by_hash]))
    paths = {r["part"]: r["path"] for r in files.collect()}
    model = LogFilter([FilterPart(paths.get(i)) for i in range(n_parts)], filter_room)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n = shared.value
        task, number = TaskContext.get().partitionId() << 40, 0
        for batch in text_slices(batches, 2, 2_000_000):
            grams = [text_ngrams(t.as_py(), order) for t in batch.column(2)]
            ends = np.cumsum([g[0].size for g in grams])
            starts = np.concatenate([[0], ends[:-1]])
            by_order = [np.concatenate(g) for g in zip(*grams, strict=True)]
            tokens = by_order[0].view(np.int64)
            at = np.minimum(np.searchsorted(known, tokens), max(known.size - 1, 0))
            exact = known_n[at] * (known[at] == tokens) if known.size else np.zeros(tokens.size, np.int64)
            rare = np.flatnonzero(exact == 0)
            bounds = np.searchsorted(rare, [0, *ends])
            numbers = task + number + np.arange(ends.size)
            number += ends.size
            columns = [
                *batch.columns[:2], pa.array(numbers), pa.array(ends - starts), pa.array(np.add.reduceat(exact > 0, starts, dtype=np.int64)),
                pa.array(np.add.reduceat(np.log10(exact + 1.0), starts)), pa.array(np.add.reduceat(log_probabilities(model, by_order, exact, smoothed, share), starts)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens[rare])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "training", "row", "n_tokens", "known", "logs", "score", "rare"])

    schema = "doc_id long, training boolean, row long, n_tokens long, known long, logs double, score double, rare array<long>"
    scored = stored(rows.mapInArrow(score, schema), "scores")
    rest = scored.select("row", F.explode("rare").alias("gram")).join(words.filter(F.col("n") < least), "gram")
    rest = rest.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count("*").alias("rare_known"))
    return scored.join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(smoothed)))).alias("base_score"), "score",
    )


def log_probabilities(model: LogFilter, grams: list[np.ndarray], exact: np.ndarray, smoothed: int, share: float) -> np.ndarray:
    """log10 of each token's probability after its predecessors; ``grams`` as from ``text_ngrams``, ``exact`` counts of common words or 0."""
    counts = []
    for g in grams:
        distinct, at = np.unique(g, return_inverse=True)
        counts.append(model.counts(distinct)[at])
    counts[0] = np.where(exact > 0, exact, counts[0])
    chance = np.minimum((counts[0] + 1) / smoothed, 1.0)
    for shorter, longer in zip(counts, counts[1:], strict=False):
        # An n-gram's beginning is the shorter n-gram one token back; texts, the last one too, end where the next begins.
        before = np.maximum(np.roll(shorter, 1), longer)
        chance = share * longer / np.maximum(before, 1) + (1 - share) * chance
    return np.log10(chance)
