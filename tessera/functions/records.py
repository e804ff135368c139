"""Expressions over parsed JSON messages and their records.

A message line is parsed with ``from_json`` into ``map<string, map<string,
double>>``. Spark keeps map entries in text order and keeps repeated keys,
so records are read by position. A repeated key keeps its first position and
its last value; that clean-up only runs on maps that actually repeat a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.pixels import bind

MESSAGE_TYPE = "map<string,map<string,double>>"
#: Strict JSON: NaN and Infinity literals and single quotes make a line invalid.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
#: Wire geometry of a record: 3x32x32 planar pixels, then the label.
WIRE_HEIGHT = 32
WIRE_WIDTH = 32
WIRE_PIXELS = 3 * WIRE_HEIGHT * WIRE_WIDTH
WIRE_VALUES = WIRE_PIXELS + 1
#: Key names of a well-formed record, in order.
WIRE_KEYS = [f"feature-{k}" for k in range(WIRE_PIXELS)] + ["label"]


def parse_message(value: Column) -> Column:
    """The raw parsed message, or NULL when the line is not one JSON object of objects of numbers or nulls.

    A JSON parser stops after the first document it finds. So the line is read as
    the first of two list elements. The second has the line's digest as its key,
    which no line can hold itself; unless exactly these two come out, the line
    held more or less than one document.
    """
    digest = F.md5(value)
    listed = F.concat(F.lit("["), value, F.lit(', {"'), digest, F.lit('": {}}]'))

    def only_message(found: Column) -> Column:
        message = F.get(found, 0)
        alone = (F.size(found) == 2) & (F.get(F.map_keys(F.get(found, 1)), 0) == digest)
        return F.when(alone & ~F.exists(F.map_values(message), lambda record: record.isNull()), message)

    return bind(F.from_json(listed, f"array<{MESSAGE_TYPE}>", JSON_OPTIONS), only_message)


def _dedupe(keys: Column, values: Column) -> Column:
    """struct(keys, values) with each key once, at its first position, holding its last value.

    Entries are sorted by (key, position); in each run of equal keys the first
    entry gives the position and the last the value. Sorting keeps this
    O(n log n) on a 3073-field record.
    """
    entries = F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), (i + 1).alias("p"))))

    def runs(e: Column) -> Column:
        m = F.size(e)
        firsts = F.filter(e, lambda x, j: (j == 0) | (F.get(e, j - 1)["k"] != x["k"]))
        lasts = F.filter(e, lambda x, j: (j == m - 1) | (F.get(e, j + 1)["k"] != x["k"]))
        merged = F.zip_with(firsts, lasts, lambda f, l: F.struct(
            f["p"].alias("first"), f["k"].alias("k"), l["p"].alias("last")))
        ordered = F.array_sort(merged)
        return F.struct(
            F.transform(ordered, lambda x: x["k"]).alias("keys"),
            F.transform(ordered, lambda x: F.element_at(values, x["last"])).alias("values"),
        )

    return bind(entries, runs)


def dedupe_map(m: Column) -> Column:
    """The map with repeated keys resolved (first position, last value); unchanged when no key repeats.

    The input is bound once, so a parse feeding it is evaluated once per row.
    """

    def resolve(m: Column) -> Column:
        keys = F.map_keys(m)
        fixed = _dedupe(keys, F.map_values(m))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).otherwise(
            F.map_from_arrays(fixed["keys"], fixed["values"])
        )

    return F.transform(F.array(m), resolve).getItem(0)


def record_keys(record: Column) -> Column:
    """Field names of a record in text order, each once."""
    return F.array_distinct(F.map_keys(record))


def record_values(record: Column) -> Column:
    """Field values of a record in text order, repeated keys resolved."""
    keys = F.map_keys(record)
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.map_values(record)).otherwise(
        _dedupe(keys, F.map_values(record))["values"]
    )


def reject_reason(values: Column, keys: Column | None = None) -> Column:
    """Why a record cannot be decoded, or NULL: 'null_value', 'wrong_count', or with ``keys`` 'key_order'."""
    reason = F.when(F.exists(values, lambda v: v.isNull()), F.lit("null_value")).when(
        F.size(values) != WIRE_VALUES, F.lit("wrong_count"))
    if keys is not None:
        reason = reason.when(keys != F.lit(WIRE_KEYS), F.lit("key_order"))
    return reason


def truncate_int(v: Column, to: str = "bigint") -> Column:
    """A JSON number truncated toward zero."""
    return v.try_cast(to)


def planar_pixels(values: Column) -> Column:
    """The first 3072 values as wrapped bytes, planar order."""
    return F.transform(F.slice(values, 1, WIRE_PIXELS), lambda v: F.pmod(truncate_int(v), F.lit(256)).cast("int"))


def record_label(values: Column) -> Column:
    """The last value, truncated toward zero (NULL for an empty record)."""
    return truncate_int(F.try_element_at(values, F.lit(-1)), "int")


def record_id(origin: Column, line_md5: Column, record_pos: Column) -> Column:
    """Stable record id: first 15 hex digits of md5(origin:md5(line):record_pos), as a BIGINT.

    Identical lines in one file share ids, so ids are never used to join or deduplicate.
    """
    key = F.concat_ws(":", origin, line_md5, record_pos.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("bigint")
