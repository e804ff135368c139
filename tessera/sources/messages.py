"""Decoding landed JSON message lines into labelled images.

A line is one message: a JSON object mapping record positions ("0", "1",
...) to records, each holding 3072 planar pixels and then a label. Decoding
is positional: key names are not read, so a record that lists its label
first still decodes (``key_check`` can reject such records instead).

Everything is a projection or a generator over the line table; the only
shuffle is the per-file grouping of :func:`message_volume`. Bad lines and
records are not errors: they are routed, with a reason, to a rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import pixels as px
from tessera.functions import records as rec

LINE_KEYS = ("origin", "line_no")
#: Field names of the entries of a parsed message.
ENTRY_KEY, ENTRY_RECORD = "key", "value"


def parse_messages(lines: DataFrame) -> DataFrame:
    """One row per line: origin, line_no, message (NULL when not a message) and n_records.

    A key repeated in the message or in a record keeps its first position and last value.
    """
    message = px.bind(
        rec.dedupe_map(rec.parse_message(F.col("value"))),
        lambda m: F.transform_values(m, lambda _, record: rec.dedupe_map(record)),
    )
    parsed = lines.select("origin", "line_no", message.alias("message"))
    return parsed.withColumn("n_records", F.size("message").cast("int")).withColumn(
        "n_records", F.when(F.col("message").isNull(), F.lit(None).cast("int")).otherwise(F.col("n_records"))
    )


def explode_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every parsed message: origin, line_no, record_pos, record."""
    return parsed.select(*LINE_KEYS, *keep, F.explode("message").alias("_key", "record")).select(
        *LINE_KEYS, *keep, F.col("_key").try_cast("int").alias("record_pos"), "record"
    )


def split_features_label(records: DataFrame) -> DataFrame:
    """Each record split by position: all values but the last as features, the last as the label."""
    values = rec.record_values(F.col("record"))
    return records.select(
        *LINE_KEYS, "record_pos",
        F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0))).alias("features"),
        rec.record_label(values).alias("label"),
        F.size(values).cast("int").alias("n_values"),
    )


def check_records(lines: DataFrame, key_check: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line's records with their cleaned values and a reject reason (NULL when accepted).

    Lines that are not messages come out once with ``record_pos`` NULL and
    reason 'bad_json'; '{}' lines give no rows. ``value`` (the whole line) is
    kept on rejected rows only; ``line_md5`` identifies the line everywhere.
    Each line is parsed once: a bad line stands as one entry without a record.
    """
    bad_line = F.array(F.struct(
        F.lit(None).cast("string").alias(ENTRY_KEY), F.lit(None).cast("map<string,double>").alias(ENTRY_RECORD)))
    entries = px.bind(
        rec.dedupe_map(rec.parse_message(F.col("value"))),
        lambda message: F.when(message.isNull(), bad_line).otherwise(F.map_entries(message)),
    )
    # an inner explode would make Spark parse each line once more to filter empty messages
    records = lines.select(
        *LINE_KEYS, "value", F.md5("value").alias("line_md5"), *keep, F.explode_outer(entries).alias("_entry")
    ).where(F.col("_entry").isNotNull())

    def assess(record):
        def with_reason(values):
            keys = rec.record_keys(record) if key_check else None
            reason = F.when(record.isNull(), F.lit("bad_json")).otherwise(rec.reject_reason(values, keys))
            return F.struct(values.alias("values"), reason.alias("reason"))

        return px.bind(rec.record_values(record), with_reason)

    return records.select(
        *LINE_KEYS, "value", "line_md5", *keep, F.col("_entry")[ENTRY_KEY].try_cast("int").alias("record_pos"),
        px.bind(F.col("_entry")[ENTRY_RECORD], assess).alias("_v"),
    ).select(
        *LINE_KEYS,
        # the whole line is kept only where a reject must show it
        F.when(F.col("_v.reason").isNotNull(), F.col("value")).alias("value"),
        "line_md5", *keep, "record_pos", "_v.values", "_v.reason",
    )


def decoded_records(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Checked records with their label and 32x32 HWC pixels in place of their values; both NULL on rejects."""
    h, w = F.lit(rec.WIRE_HEIGHT), F.lit(rec.WIRE_WIDTH)

    def image(values):
        return F.struct(
            rec.record_label(values).alias("label"),
            px.chw_to_hwc(rec.planar_pixels(values), h, w).alias("pixels"),
        )

    decoded = F.when(F.col("reason").isNull(), px.bind(F.col("values"), image))
    return checked.select(*LINE_KEYS, "record_pos", "reason", "value", *keep, decoded.alias("_img")).select(
        *LINE_KEYS, "record_pos", "reason", "value", *keep,
        "_img.label", h.alias("height"), w.alias("width"), "_img.pixels")


def accepted_images(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records as 32x32 images in HWC order."""
    return decoded_records(checked.where(F.col("reason").isNull()), keep).select(
        *LINE_KEYS, "record_pos", *keep, "label", "height", "width", "pixels")


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected lines and records: origin, line_no, record_pos, reason and the whole line."""
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEYS, "record_pos", "reason", "value")


def decode_messages(lines: DataFrame, key_check: bool = False) -> DataFrame:
    """Accepted records of every line as labelled 32x32 HWC images."""
    return accepted_images(check_records(lines, key_check))


def message_rejects(lines: DataFrame, key_check: bool = False) -> DataFrame:
    """Every line or record that cannot be decoded, with the reason."""
    return rejected(check_records(lines, key_check))


def message_volume(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, lines, '{}' lines, bad lines, records, accepted, rejected and bytes.

    Record outcomes are counted per line inside the parsed map, so the one
    shuffle moves a handful of counters per line.
    """
    message = rec.dedupe_map(rec.parse_message(F.col("value")))
    per_line = lines.select("origin", "arrived_at", "value", message.alias("m")).select(
        "origin", "arrived_at",
        (F.col("value") == "{}").cast("int").alias("empty"),
        F.col("m").isNull().cast("int").alias("bad"),
        F.coalesce(F.size("m"), F.lit(0)).alias("records"),
        F.coalesce(
            F.size(F.filter(F.map_values("m"), lambda r: rec.reject_reason(rec.record_values(r)).isNull())), F.lit(0)
        ).alias("accepted"),
        F.octet_length("value").alias("bytes"),
    )
    return per_line.groupBy("origin").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("empty").cast("bigint").alias("empty_messages"),
        F.sum("bad").cast("bigint").alias("bad_lines"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("accepted").cast("bigint").alias("accepted"),
        (F.sum("records") - F.sum("accepted")).cast("bigint").alias("rejected"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB reads the lines with its own JSON functions; a repeated field keeps
# its first position and its last value, as in the jobs.

_CHECKED_SQL = """
objects AS (
  SELECT origin, line_no, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_object
  FROM message_lines),
records AS (
  SELECT o.origin, o.line_no, r.key, r.value AS record, json_type(r.value) AS record_type
  FROM objects o, json_each(CASE WHEN o.is_object THEN o.value ELSE '{}' END) r),
fields AS (
  SELECT r.origin, r.line_no, r.key AS record_key, f.key, f.id, f.value, json_type(f.value) AS field_type
  FROM records r, json_each(CASE WHEN r.record_type = 'OBJECT' THEN r.record ELSE '{}' END) f),
broken AS (
  SELECT origin, line_no FROM records WHERE record_type <> 'OBJECT'
  UNION SELECT origin, line_no FROM fields WHERE field_type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')),
lines AS (
  SELECT o.origin, o.line_no, o.value, o.is_object AND b.origin IS NULL AS ok
  FROM objects o LEFT JOIN broken b USING (origin, line_no)),
entries AS (
  SELECT origin, line_no, record_key, key, min(id) AS pos,
         arg_max(CASE WHEN field_type = 'NULL' THEN NULL ELSE value::DOUBLE END, id) AS v
  FROM fields GROUP BY ALL),
vals AS (
  SELECT origin, line_no, record_key, list(v ORDER BY pos) AS vals FROM entries GROUP BY ALL),
checked AS (
  SELECT r.origin, r.line_no, l.value, r.key::INTEGER AS record_pos, coalesce(v.vals, []) AS vals,
         CASE WHEN list_bool_or(list_transform(coalesce(v.vals, []), lambda x: x IS NULL)) THEN 'null_value'
              WHEN len(coalesce(v.vals, [])) <> 3073 THEN 'wrong_count' END AS reason
  FROM records r
  JOIN lines l USING (origin, line_no)
  LEFT JOIN vals v ON v.origin = r.origin AND v.line_no = r.line_no AND v.record_key = r.key
  WHERE l.ok)
"""

MESSAGE_REJECTS_SQL = f"""WITH {_CHECKED_SQL}
SELECT origin, line_no, record_pos, reason, value FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT origin, line_no, NULL, 'bad_json', value FROM lines WHERE NOT ok"""

DECODE_MESSAGES_SQL = f"""WITH {_CHECKED_SQL}
SELECT origin, line_no, record_pos, trunc(vals[3073])::INTEGER AS label, 32 AS height, 32 AS width,
       list_transform(range(3072), lambda i:
           (((trunc(vals[(i % 3) * 1024 + i // 3 + 1])::BIGINT % 256) + 256) % 256)::INTEGER) AS pixels
FROM checked WHERE reason IS NULL"""

MESSAGE_VOLUME_SQL = f"""WITH {_CHECKED_SQL}
SELECT l.origin, max(m.arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE l.value = '{{}}') AS empty_messages,
       count(*) FILTER (WHERE NOT l.ok) AS bad_lines,
       coalesce(sum(r.records), 0)::BIGINT AS records,
       coalesce(sum(r.accepted), 0)::BIGINT AS accepted,
       coalesce(sum(r.records - r.accepted), 0)::BIGINT AS rejected,
       sum(octet_length(encode(l.value)))::BIGINT AS bytes
FROM lines l
JOIN message_lines m USING (origin, line_no)
LEFT JOIN (SELECT origin, line_no, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS accepted
           FROM checked GROUP BY ALL) r USING (origin, line_no)
GROUP BY l.origin"""

SPLIT_FEATURES_LABEL_SQL = f"""WITH {_CHECKED_SQL}
SELECT origin, line_no, record_pos, vals[1:len(vals) - 1] AS features,
       trunc(vals[len(vals)])::INTEGER AS label, len(vals)::INTEGER AS n_values
FROM checked"""
