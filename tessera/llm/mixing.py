"""Mixing sources to target weights, with a limit on how often a source may be repeated.

Every source gets a share of all words by its weight. A small source would have
to be repeated too often for that, so its share stops at ``max_repeats`` times
its size and what is left over goes to the others, by weight, until no source
is above its limit. Documents are then repeated as a whole; for the remaining
part of a repetition, a source's documents are drawn in a seeded order until
the target is met to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import plain_words, stored, text_key, text_of
from tessera.operators.ordering import global_position

#: Documents of a source are counted in so many groups before single ones are looked at.
BUCKETS = 4096


def source_key(name: str = "source") -> Column:
    """A source's name as a join key: null is a source of its own, apart from an empty name."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``target`` (words to take) to ``sizes`` (``source``, ``source_size``), one row for each source.

    Weights go to the sources in order of their names, null last, and begin
    again when they run out. Targets add up to all words. Each round of the loop
    finds the sources above their limit; only sums reach the driver.
    """
    if not weights or min(weights) <= 0 or max_repeats < 1:
        raise ValueError("mixing needs positive weights and at least one repetition")
    numbered = global_position(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "number").drop("unnamed")
    share = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights)).cast("int"))
    sources = stored(numbered.withColumn("weight", share), "sources")
    limit = F.col("source_size") * max_repeats
    whole = sources.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    level, full = (whole["words"] or 0) / (whole["weight"] or 1), 0
    while True:
        above = F.col("weight") * level >= limit
        found = sources.agg(F.count_if(above).alias("n"), F.sum(F.when(above, limit)).alias("words"), F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if found["n"] == full or not found["weight"]:
            break
        level, full = (whole["words"] - found["words"]) / found["weight"], found["n"]
    return sources.select("source", "source_size", F.least(F.col("weight") * level, limit.cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id``, ``text``, ``source``) a mixture takes.

    Columns: doc_id, size (words between ASCII white space), source_size, target
    (of its source, in words), copies (whole repetitions), words_of_last (how
    many first words a further, incomplete repetition has; 0 for all but one
    document of a source), taken (all words it gives), text_key.

    A null text has no words and gives none; a source without words has target
    0. A null source is one of its own and comes last. Repeated rows are drawn
    each for itself. The same rows and seed give the same mixture. An empty
    table gives no rows. Other columns aren't read.
    """
    own = F.xxhash64("doc_id", "text_key", F.lit(seed))
    rows = docs.select(F.col("doc_id").alias("doc_id"), F.col("source").alias("source"), F.size(plain_words(text_of())).cast("long").alias("size"), text_key().alias("text_key"))
    # stored, so that texts are read once
    rows = stored(rows.withColumn("draw", own).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS))), "document-sizes")
    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "source-buckets")
    sources = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    # whole repetitions, and the words still to take after them
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("copies", repeats).withColumn("rest", F.round("target").cast("long") - F.col("copies") * F.col("source_size"))
    sources = stored(sources.withColumn("key", source_key()).drop("source"), "source-targets")

    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = buckets.withColumn("key", source_key()).withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    # the one bucket of a source in which its remaining words run out
    last = filled.join(sources.select("key", "rest"), "key").filter((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    plan = stored(sources.join(last.select("key", F.col("bucket").alias("last"), "before"), "key", "left"), "mixture")

    planned = rows.withColumn("key", source_key()).join(plan, "key")
    ends = F.col("bucket") == F.col("last")
    in_order = Window.partitionBy("key").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    at_end = planned.filter(ends).withColumn("further", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - taken_before)))
    elsewhere = planned.filter(~F.coalesce(ends, F.lit(False))).withColumn("further", F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0))
    whole = (F.col("further") == F.col("size")) & (F.col("size") > 0)
    return at_end.unionByName(elsewhere).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") + whole.cast("long")).alias("copies"), F.when(whole, 0).otherwise(F.col("further")).cast("long").alias("words_of_last"),
        (F.col("copies") * F.col("size") + F.col("further")).cast("long").alias("taken"), "text_key",
    )


def mixed_texts(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The texts of a mixture: ``doc_id``, ``copy`` (from 1) and ``text``, with ``docs`` and the result of ``mix_sources`` for them.

    An incomplete repetition holds the document's first words, one space apart.
    Rows of ``docs`` that are repeated verbatim are taken once.
    """
    chosen = mixture.filter("taken > 0").dropDuplicates(["doc_id", "text_key"]).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "copies", "words_of_last")
    texts = docs.select(F.col("doc_id").alias("doc_id"), text_of().alias("text"), text_key().alias("text_key")).dropDuplicates(["doc_id", "text_key"])
    found = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    copy = F.explode(F.sequence(F.lit(1), (F.col("copies") + (F.col("words_of_last") > 0).cast("long")).cast("int")))
    part = F.array_join(F.slice(plain_words(F.col("text")), F.lit(1), F.col("words_of_last").cast("int")), " ")
    repeated = found.withColumn("copy", copy)
    return repeated.select("doc_id", "copy", F.when(F.col("copy") > F.col("copies"), part).otherwise(F.col("text")).alias("text"))
