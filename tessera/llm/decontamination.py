"""Finding benchmark items inside training documents.

A document window of an item's size is compared with the item in three steps.
Windows are cut where the document has a word shingle of an item, which every
window similar to it has. SimHash fingerprints then tell which of these windows
are within a Hamming radius of their item: fingerprints are cut into one block
more than the radius has bits, so two within it agree in at least one block, and
equal blocks are found by a join. Last, the shared shingles are counted exactly.
Items too short for a shingle are looked up as a whole.
Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.pixels import bind
from tessera.llm.tables import stored, text_key, text_of, unused_name

SHINGLE = 5
#: Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
#: Items of more distinct shingles than this are joined by a shuffle, not sent to all workers (24 bytes each).
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters and digits, or single ones in scripts without spaces."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(parts: Column) -> Column:
    """Hashes of all runs of five words, repeats included; none for fewer words."""
    last = F.size(parts) - SHINGLE
    hashed = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(SHINGLE)]))
    return F.when(last >= 0, hashed).otherwise(F.array().cast("array<bigint>"))


def fingerprint(hashes: Column) -> Column:
    """The 64-bit SimHash: a bit is set if more than half of the shingles, by weight of their repeats, have it."""

    def majority(acc: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("bigint"), lambda n, h: n + F.call_function("shiftright", h, bit).bitwiseAND(1))
        return acc.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).otherwise(F.lit(0).cast("bigint")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), majority)


def blocks(value: Column, radius: int) -> Column:
    """The fingerprint cut into ``radius + 1`` blocks: an array of (block, bits)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftright(value, a).bitwiseAND((1 << (b - a)) - 1).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it is repeated."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_items(docs: DataFrame, benchmark: DataFrame, radius: int = 20, least: float = 0.8, shortest: int = 1) -> DataFrame:
    """The documents that hold a benchmark item: doc_id, text_key, item_id, similarity, differing_bits, first_word.

    docs: ``doc_id``, ``text``; benchmark: ``item_id``, ``text``. One row for
    each pair of a document and an item it holds, with the best place.

    ``least`` is the smallest similarity of five-word shingles that counts. Two
    windows that similar differ in 10 of 64 bits on average; more than 20 happen
    about once in ten thousand. Case and punctuation don't matter. A null text
    holds nothing. Items of fewer than five words are found where all their words
    stand in order, so a one-word item is in every document with that word;
    items of fewer than ``shortest`` words are not looked for.
    Repeated items and documents give one row. Other columns aren't read.
    """
    cut_items = benchmark.select("item_id", words(text_of()).alias("words")).filter(F.size("words") >= shortest).distinct()
    items = cut_items.filter(F.size("words") >= SHINGLE)
    items = stored(items.select("item_id", F.size("words").alias("size"), shingles(F.col("words")).alias("item")).withColumn("item_print", fingerprint(F.col("item"))), "benchmark-items")
    anchors = stored(items.select(F.col("item_id").alias("item_at"), "size", F.posexplode("item").alias("at", "hash")), "benchmark-shingles")
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    texts = docs.select(F.col("doc_id").alias("doc_id"), text_key().alias("text_key"), text_of().alias("text"))
    parts = texts.select("doc_id", "text_key", words(F.col("text")).alias("words"))
    places = parts.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode(bind(F.col("words"), shingles)).alias("place", "hash"))
    # A window begins where the item would; one that would leave the text is moved to its edge.
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("n_words") - F.col("size")))
    starts = places.join(anchors, "hash").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set(F.struct("size", start.alias("start"), "item_at")).alias("cuts"))

    # few documents have a window, so texts are fetched again for these rather than carried along
    key = ["doc_id", "text_key"]
    cut = texts.join(stored(starts, "window-starts"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    cut = cut.select(*key, "cuts", words(F.col("text")).alias("words")).select(*key, "words", F.explode("cuts").alias("cut"))
    windows = cut.select(*key, "cut.*", bind(F.slice("words", F.col("cut.start") + 1, F.col("cut.size")), shingles).alias("window")).distinct()
    # the same passage in many documents is compared once
    passages = stored(windows.withColumn("passage", F.xxhash64("window")), "windows")
    distinct = passages.groupBy("passage", "size").agg(F.first("window").alias("window"), F.collect_set("item_at").alias("items"))
    # only with the items that gave the window its place
    distinct = distinct.withColumn("window_print", fingerprint(F.col("window"))).withColumn("item_at", F.explode("items")).drop("items")

    left = distinct.withColumn("part", F.explode(blocks(F.col("window_print"), radius)))
    right = items.withColumn("part", F.explode(blocks(F.col("item_print"), radius))).withColumnRenamed("size", "item_size")
    bits = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))).alias("differing_bits")
    near = left.join(right, (F.col("item_at") == F.col("item_id")) & (F.col("size") == F.col("item_size")) & (left["part"] == right["part"])).select("passage", "size", "item_id", "window", "item", bits)
    same = near.filter(F.col("differing_bits") <= radius).dropDuplicates(["passage", "size", "item_id"]).withColumn("similarity", similarity(F.col("window"), F.col("item")))
    best = F.max(F.struct("similarity", -F.col("differing_bits"), -F.col("start"))).alias("best")
    hits = passages.select(*key, "size", "start", "passage").distinct().join(same.filter(F.col("similarity") >= least).drop("window", "item"), ["passage", "size"])
    found = hits.groupBy(*key, "item_id").agg(best).select(
        *key, "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.col2")).alias("differing_bits"), (-F.col("best.col3")).alias("first_word")
    )
    short = cut_items.filter(F.size("words").between(1, SHINGLE - 1)).select("item_id", F.size("words").alias("size"), F.xxhash64("words").alias("hash"))
    # at most four sizes
    sizes = sorted(r["size"] for r in short.select("size").distinct().collect())
    return found.unionByName(find_short_items(parts, short, sizes)) if sizes else found


def find_short_items(parts: DataFrame, short: DataFrame, sizes: list[int]) -> DataFrame:
    """Where documents (``doc_id``, ``text_key``, ``words``) hold all words of an item (``item_id``, ``size``, ``hash``) in order."""

    def runs(n: int) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        return F.transform(at, lambda i: F.struct(F.lit(n).alias("size"), i.alias("start"), F.xxhash64(F.slice("words", i + 1, F.lit(n))).alias("hash")))

    places = parts.select("doc_id", "text_key", F.explode(F.concat(*map(runs, sizes))).alias("run")).select("doc_id", "text_key", "run.*")
    if short.count() <= BROADCAST_ROWS:
        short = F.broadcast(short)
    return places.join(short, ["size", "hash"]).groupBy("doc_id", "text_key", "item_id").agg(
        F.lit(1.0).alias("similarity"), F.lit(0).alias("differing_bits"), F.min("start").alias("first_word")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = 2) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``shortest`` words.

    All other rows and all columns stay, whatever their names. Items of one
    word ("yes", "42") are left out by default, as clean documents hold them
    too. Without documents or items nothing is dropped.
    """
    a, b = unused_name(docs, "found_id"), unused_name(docs, "found_text")
    found = find_items(docs, benchmark, shortest=shortest).select(F.col("doc_id").alias(a), F.col("text_key").alias(b)).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(a)) & (text_key() == F.col(b)), "left_anti")
