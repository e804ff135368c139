"""Shard ingestion from the table and from shard files built here, refusals, batching and the wire round trip."""

from __future__ import annotations

import array
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import pixels as px
from tessera.operators import batching as b
from tessera.plans import shards as plans
from tessera.sources import messages as msg
from tessera.sources import shard_codec
from tessera.sources import shards as sh
from tests.conftest import assert_same


def write_shard(path, data, labels):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(pickle.dumps({b"batch_label": b"made up", b"data": data, b"labels": labels, b"filenames": []}))


@pytest.fixture(scope="module")
def shard_folder(tmp_path_factory):
    """Shard files made up for the test: sound ones and one of each kind of damage."""
    root = tmp_path_factory.mktemp("landing")
    rng = np.random.default_rng(1)
    good = root / "set-a"
    for k in range(1, 6):
        n = 7 + k
        write_shard(good / f"data_batch_{k}", rng.integers(0, 256, (n, 3072), dtype=np.uint8), list(range(n)))
    write_shard(good / "test_batch", rng.integers(0, 256, (5, 3072), dtype=np.uint8), [1, 2, 3, 4, 5])
    (good / "readme.html").write_text("<html>not a shard</html>")
    bad = root / "set-a-retry"
    write_shard(bad / "data_batch_1", rng.integers(0, 256, (4, 3072), dtype=np.uint8), [0, 1, 2])
    write_shard(bad / "data_batch_2", rng.integers(0, 256, (4, 3000), dtype=np.uint8), [0, 1, 2, 3])
    write_shard(bad / "data_batch_3", rng.integers(0, 256, (4, 3072), dtype=np.uint8), array.array("q", [0, 1, 2, 3]))
    (bad / "data_batch_4").write_bytes(pickle.dumps({b"data": np.zeros((2, 3072), np.uint8), b"labels": [1, 2]})[:100])
    (bad / "test_batch").write_bytes(b"")
    return str(root)


def test_files_built_here(spark, shard_folder):
    files = sh.read_shard_folder(spark, shard_folder)
    got = sorted(("/".join(r["path"].split("/")[-2:]), r["reason"]) for r in sh.shard_rejects(files).collect())
    assert got == [
        ("set-a-retry/data_batch_1", "label_count"),
        ("set-a-retry/data_batch_2", "bad_shape"),
        ("set-a-retry/data_batch_3", "forbidden_global"),
        ("set-a-retry/data_batch_4", "unreadable"),
    ]
    # Spark's file scan never lists zero-length files, so the empty test_batch
    # is only reported when the listing comes from a table (see the table test).
    images = sh.shard_images(files)
    assert images.where(F.col("split") == "train").count() == sum(7 + k for k in range(1, 6))
    assert images.where(F.col("split") == "test").count() == 5
    catalog = {r["shard"]: r for r in sh.shard_catalog(files).collect()}
    assert catalog["data_batch_3"]["n_images"] == 10 and catalog["data_batch_3"]["max_label"] == 9


def test_forbidden_global_is_never_called(spark, tmp_path):
    """A pickle naming os.system must be refused before anything runs (payload made up for the test)."""
    marker = tmp_path / "ran"
    payload = pickle.dumps({b"data": _Evil(str(marker)), b"labels": []})
    shard = tmp_path / "x" / "data_batch_1"
    shard.parent.mkdir()
    shard.write_bytes(payload)
    rejects = sh.shard_rejects(sh.read_shard_folder(spark, str(tmp_path))).collect()
    assert [r["reason"] for r in rejects] == ["forbidden_global"]
    assert not marker.exists()


class _Evil:
    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        import os

        return (os.system, (f"touch {self.path}",))


def test_table_ingest_and_rejects(spark, sf001):
    rejects = {r["path"].rsplit("/", 1)[-1]: r["reason"] for r in plans.refused_shards(spark, sf001).collect()}
    assert set(rejects.values()) <= {"forbidden_global", "unreadable", "bad_shape", "label_count"}
    assert "forbidden_global" in rejects.values()
    images = plans.ingested_images(spark, sf001)
    catalog = plans.shard_summary(spark, sf001)
    assert images.count() == catalog.agg(F.sum("n_images")).first()[0]
    assert assert_same(plans.split_listing(spark, sf001, "train"), sh.SCAN_SPLIT_SQL, sf001) is None


@pytest.mark.parametrize("bs", [1, 3, 4, 30])
def test_drop_remainder_and_batches(spark, sf001, bs):
    kept = plans.whole_batches(spark, sf001, bs)
    per_shard = kept.groupBy("folder", "shard").count().collect()
    assert all(r["count"] % bs == 0 for r in per_shard)
    positions = plans.batch_positions(spark, sf001, bs)
    groups = positions.groupBy("folder", "shard", "message_idx").agg(
        F.count(F.lit(1)).alias("n"), F.min("record_pos").alias("lo"), F.max("record_pos").alias("hi")).collect()
    assert all(r["n"] == bs and r["lo"] == 0 and r["hi"] == bs - 1 for r in groups)


def test_bs_must_be_positive():
    with pytest.raises(ValueError):
        b.assign_batches(None, 0)


def test_encode_then_decode_round_trip(spark, sf001):
    bs = 3
    lines = plans.encoded_messages(spark, sf001, bs)
    value = lines.first()["value"]
    assert value.startswith('{"0": {"feature-0": ') and '"label": ' in value and ", " in value
    landed = lines.select(F.concat_ws("/", "folder", "shard").alias("origin"),
                          F.col("message_idx").cast("int").alias("line_no"), "value")
    decoded = msg.decode_messages(landed).select(
        F.col("origin"), F.col("line_no").cast("long").alias("message_idx"), "record_pos", "label", "pixels")
    kept = b.assign_batches(plans.whole_batches(spark, sf001, bs), bs).select(
        F.concat_ws("/", "folder", "shard").alias("origin"), "message_idx", "record_pos", "label",
        px.chw_to_hwc(F.col("pixels_chw"), F.lit(32), F.lit(32)).alias("pixels"))
    assert decoded.exceptAll(kept).count() == 0 and kept.exceptAll(decoded).count() == 0


def test_export_replays_passes(spark, sf001, tmp_path):
    out = plans.exported_messages(spark, sf001, "train", 3, 2, out=str(tmp_path / "export"))
    per_epoch = {r["epoch"]: r["count"] for r in out.groupBy("epoch").count().collect()}
    assert per_epoch[0] == per_epoch[1] > 0
    parts = sorted((tmp_path / "export" / "lines").glob("part-*"))
    written = [line for part in parts for line in part.read_text().splitlines()]
    assert written == [r["value"] for r in out.orderBy("epoch", "folder", "shard", "message_idx").collect()]


@pytest.mark.parametrize("label", [2**70, 2**40, 2**31, -(2**31) - 1])
def test_oversized_labels_refuse_the_shard(label):
    # a shard made up for this test, with one label that no class can have
    content = pickle.dumps({b"data": np.zeros((2, 3072), np.uint8), b"labels": [3, label]}, protocol=4)
    with pytest.raises(shard_codec.ShardRefused) as refused:
        shard_codec.decode_shard(content)
    assert refused.value.reason == "label_count"


@pytest.mark.parametrize("protocol", range(6))
def test_every_pickle_protocol_is_read(protocol):
    """A shard made up for the test."""
    pixels = (np.arange(2 * 3072) % 256).astype("u1").reshape(2, 3072)
    shard = {b"data": pixels, b"labels": [3, 4]}
    data, labels = shard_codec.decode_shard(pickle.dumps(shard, protocol=protocol))
    assert (data == pixels).all() and list(labels) == [3, 4]
    with pytest.raises(shard_codec.ShardRefused):
        shard_codec.decode_shard(pickle.dumps({**shard, b"data": pixels.astype("i8")}, protocol=protocol))


def test_refused_shards_give_an_empty_table(spark, tmp_path):
    """Shards made up for the test: both damaged."""
    files = [(f"in/data_batch_{k}", 3, bytearray(b"bad")) for k in (1, 2)]
    spark.createDataFrame(files, "path string, length long, content binary").write.parquet(str(tmp_path / "shard_files.parquet"))
    images = plans.ingested_images(spark, str(tmp_path), out=str(tmp_path / "out"))
    assert images.columns == ["folder", "shard", "split", "row_idx", "label", "pixels_chw"] and images.count() == 0
