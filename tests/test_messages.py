"""Message decoding: odd lines built here, and the whole table against reference SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import messages as plans
from tessera.sources import messages as msg
from tests.conftest import assert_same


def record(pixels, label, label_first=False, repeat_key=None):
    parts = [f'"feature-{k}": {"null" if v is None else v}' for k, v in enumerate(pixels)]
    if repeat_key is not None:
        parts.append(f'"feature-{repeat_key}": 7')
    label_part = f'"label": {label}'
    body = [label_part] + parts if label_first else parts + [label_part]
    return "{" + ", ".join(body) + "}"


def message(records):
    return "{" + ", ".join(f'"{k}": {r}' for k, r in enumerate(records)) + "}"


def lines_frame(spark, values):
    rows = [("made-up/f1.txt", k + 1, v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "origin string, line_no int, value string").withColumn(
        "arrived_at", F.current_timestamp())


# All lines here are made up for the test.
GOOD = list(range(3072))
ODD_LINES = [
    message([record(GOOD, 3)] * 12),                         # more than ten records
    "{}",                                                    # empty message
    "",                                                      # empty line
    message([record(GOOD, 1)])[:500],                        # cut off mid-way
    message([record([-1, 256, 300] + GOOD[3:], 2)]),         # pixels that wrap
    message([record([1.5] + GOOD[1:], 4)]),                  # fractional pixel, truncated
    message([record([None] + GOOD[1:], 4)]),                 # null pixel
    message([record(GOOD, "null")]),                         # null label
    message([record(GOOD[:-1], 5)]),                         # 3071 features
    message([record(GOOD, 6, label_first=True)]),            # label first
    message([record(GOOD, 8, repeat_key=5)]),                # repeated key
    "[1, 2]",                                                # not an object
    '{"0": {"feature-0": "12"}}',                            # text where a number belongs
    '{"0": {}}',                                             # a record without values
]


def test_odd_lines(spark):
    lines = lines_frame(spark, ODD_LINES)
    rejects = {(r["line_no"], r["record_pos"]): r["reason"] for r in msg.message_rejects(lines).collect()}
    assert rejects == {
        (3, None): "bad_json", (4, None): "bad_json", (7, 0): "null_value", (8, 0): "null_value",
        (9, 0): "wrong_count", (12, None): "bad_json", (13, None): "bad_json", (14, 0): "wrong_count",
    }
    images = {(r["line_no"], r["record_pos"]): r for r in msg.decode_messages(lines).collect()}
    assert sorted(k[1] for k in images if k[0] == 1) == list(range(12))
    wrapped = images[(5, 0)]["pixels"]
    assert (wrapped[0], wrapped[3], wrapped[6]) == (255, 0, 44)
    assert images[(6, 0)]["pixels"][0] == 1
    assert images[(10, 0)]["label"] == 3071 and images[(10, 0)]["pixels"][0] == 6
    repeated = images[(11, 0)]
    assert repeated["label"] == 8 and repeated["pixels"][15] == 7
    key_checked = {(r["line_no"], r["record_pos"]): r["reason"] for r in msg.message_rejects(lines, key_check=True).collect()}
    assert key_checked[(10, 0)] == "key_order"
    assert (11, 0) not in key_checked
    volume = msg.message_volume(lines).first()
    assert volume["lines"] == len(ODD_LINES) and volume["empty_messages"] == 1 and volume["bad_lines"] == 4
    assert volume["records"] == volume["accepted"] + volume["rejected"] == 20
    assert volume["rejected"] == 4
    fields = {(r["line_no"], r["record_pos"]): r for r in msg.split_features_label(
        msg.explode_records(msg.parse_messages(lines))).collect()}
    assert fields[(14, 0)]["n_values"] == 0 and fields[(14, 0)]["label"] is None
    assert fields[(11, 0)]["n_values"] == 3073 and fields[(9, 0)]["n_values"] == 3072


def test_parse_and_explode_laws(spark, sf001):
    parsed = plans.parsed_messages(spark, sf001)
    total = parsed.agg(F.sum("n_records")).first()[0]
    assert plans.message_records(spark, sf001).count() == total
    fields = plans.record_fields(spark, sf001)
    assert fields.count() == total


def test_record_order_is_numeric(spark):
    lines = lines_frame(spark, [message([record(GOOD, k % 10) for k in range(12)])])
    rows = msg.explode_records(msg.parse_messages(lines)).collect()
    assert sorted(r["record_pos"] for r in rows) == list(range(12))


@pytest.mark.parametrize("job,sql", [
    (plans.rejected_messages, msg.MESSAGE_REJECTS_SQL),
    (plans.file_volume, msg.MESSAGE_VOLUME_SQL),
    (plans.decoded_images, msg.DECODE_MESSAGES_SQL),
    (plans.record_fields, msg.SPLIT_FEATURES_LABEL_SQL),
])
def test_message_jobs_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_examples_ids_and_flip(spark, sf001):
    ex = plans.message_examples(spark, sf001)
    decoded = plans.decoded_images(spark, sf001)
    assert ex.count() == decoded.count()
    assert ex.where(F.col("example_id") < 0).count() == 0
    line = json.loads(spark.read.parquet(f"{sf001}/message_lines.parquet").orderBy("origin", "line_no").first()["value"])
    assert len(line) >= 1


def test_only_whole_messages_are_read(spark):
    """Lines made up for this test: each breaks one rule of the wire format."""
    record = '{"a": 1, "b": 2, "a": 9}'
    lines = ['{"0": %s}' % record, ' {"0": %s} \t' % record, '{"0": %s}{"0": %s}' % (record, record), '{"0": %s} x' % record, '{"0": null}', "{'0': {'a': 1}}",
             '{"0": {"a": 1}}, {"0": {"a": 1}}', '[{"0": {"a": 1}}]', "", "{}", '{"0": {"a": NaN}}', '{"0": {"a": 1}},', None,
             '{"0": {"a": 1}}] {"1": {"a": 2}}', '{"0": {"a": 1}}] {"1": {"a": 2}}, [{"b": {}}', '{"0": {"a": 1}}]', '{"0": {"a": 1}}], {"1": {}}', '{"0": {"a": 1}} // {"1": {}}']
    table = spark.createDataFrame([("o", i, line) for i, line in enumerate(lines)], "origin string, line_no int, value string")
    rows = {r["line_no"]: r["message"] for r in msg.parse_messages(table).collect()}
    assert {i for i, message in rows.items() if message is not None} == {0, 1, 9}
    entries = msg.explode_records(msg.parse_messages(table)).selectExpr("map_entries(record) as e").collect()
    assert [[tuple(x) for x in r["e"]] for r in entries] == [[("a", 9.0), ("b", 2.0)]] * 2
    checked = msg.check_records(table)
    assert checked.filter("reason = 'bad_json'").count() == len(lines) - 3


def test_each_line_is_parsed_once(spark, sf0001, capsys):
    checked = msg.check_records(spark.read.parquet(f"{sf0001}/message_lines.parquet"))
    msg.decoded_records(checked).explain("extended")
    plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert plan.count("FileScan") == 1
    assert plan.count("from_json(") == 1


def test_refit_per_file(spark, tmp_path):
    """File names made up for this test: a number, and two that differ only in a separator."""
    origins = ["7", "a/b", "a_b", "empty"]
    lines = [(o, 1, "{}" if o == "empty" else message([record(GOOD, k), record(GOOD[::-1], k + 1)])) for k, o in enumerate(origins)]
    spark.createDataFrame(lines, "origin string, line_no int, value string").write.parquet(str(tmp_path / "message_lines.parquet"))
    reports = plans.refit_per_file(spark, str(tmp_path), "dt", out=str(tmp_path / "out")).collect()
    assert sorted((r["origin"], r["n"], r["accuracy"]) for r in reports) == [("7", 2, 1.0), ("a/b", 2, 1.0), ("a_b", 2, 1.0)]
    assert len(list((tmp_path / "out" / "models").iterdir())) == 3
