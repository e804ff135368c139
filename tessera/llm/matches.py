"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.pixels import bind

BLOCK = 256


def running_totals(lengths: Column) -> Column:
    """For an array of lengths, the sum of those before each element.

    Sums are taken in blocks, so an array of many thousand matches isn't copied
    for each of its elements.
    """

    def totals(values: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<bigint>").alias("before"))
        step = lambda acc, x: F.struct((acc["sum"] + x).alias("sum"), F.concat(acc["before"], F.array(acc["sum"])).alias("before"))
        return F.aggregate(values, first, step, lambda acc: acc["before"])

    zero = F.lit(0).cast("bigint")
    number = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / BLOCK).cast("int"))
    cut = bind(lengths, lambda all_lengths: F.transform(number, lambda i: F.slice(all_lengths, i * BLOCK + 1, BLOCK)))
    sums = lambda blocks: F.transform(blocks, lambda b: F.aggregate(b, zero, lambda acc, x: acc + x))
    return bind(cut, lambda blocks: F.flatten(F.zip_with(blocks, totals(sums(blocks), zero), totals)))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and not overlapping: an array of (start, end, value).

    Positions count code points; the end is exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # each match with the length of what stands before it; the last part has no match after it
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, m: F.struct(F.length(b).cast("bigint").alias("gap"), m.alias("value")))
    span = lambda p, before: F.struct((before + p["gap"]).alias("start"), (before + p["gap"] + F.length(p["value"])).alias("end"), p["value"].alias("value"))
    spans = bind(pairs, lambda all_pairs: F.zip_with(all_pairs, running_totals(F.transform(all_pairs, lambda p: p["gap"] + F.length(p["value"]))), span))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast("array<struct<start: bigint, end: bigint, value: string>>"))
