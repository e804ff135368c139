"""Catalogue checks and statistics against reference SQL and brute-force counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import images as im
from tessera.operators import quality as q
from tessera.plans import catalog
from tests.conftest import assert_same, duck_rows

CASES = [
    (catalog.hwc_images, im.CHW_TO_HWC_SQL),
    (catalog.wrapped_pixels, im.WRAP_UINT8_SQL),
    (catalog.flipped_images, im.RANDOM_FLIP_SQL),
    (catalog.shifted_images, im.COLOR_SHIFT_SQL),
    (catalog.normalized_images, im.NORMALIZE_SQL),
    (catalog.default_augmented, im.DEFAULT_AUGMENT_SQL),
    (catalog.custom_images, im.CUSTOM_TRANSFORM_SQL),
    (catalog.resized_images, im.RESIZE_BILINEAR_SQL),
    (catalog.standardized_images, im.STANDARDIZE_GEOMETRY_SQL),
    (catalog.composed_images, im.COMPOSE_SQL),
    (catalog.holdout_assignment, q.KEYED_HOLDOUT_SQL),
    (catalog.image_problems, q.VALIDATE_IMAGES_SQL),
    (catalog.channel_statistics, q.CHANNEL_STATS_SQL),
    (catalog.class_balance, q.LABEL_DISTRIBUTION_SQL),
    (catalog.duplicates, q.DUPLICATE_IMAGES_SQL),
    (catalog.leakage, q.TRAIN_TEST_LEAKAGE_SQL),
    (catalog.collection_quality, q.SOURCE_QUALITY_SQL),
    (catalog.pixel_quantiles, q.APPROX_CHANNEL_QUANTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalogue_jobs_match_reference_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r["split"], r["channel"]): r for r in catalog.pixel_quantiles(spark, sf001).collect()}
    values = duck_rows(q.CHANNEL_STATS_SQL.split("SELECT split, channel::INTEGER")[0]
                       + "SELECT split, channel::INTEGER, v FROM vals", sf001)
    by_group = {}
    for split, channel, v in values:
        by_group.setdefault((split, channel), []).append(v)
    assert set(got) == set(by_group)
    for key, vals in by_group.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        qs = [row["q01"], row["q25"], row["q50"], row["q75"], row["q99"]]
        assert qs == sorted(qs)
        for p, qv in zip((0.01, 0.25, 0.5, 0.75, 0.99), qs):
            lo = sum(1 for v in vals if v < qv)
            hi = sum(1 for v in vals if v <= qv)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_distinct_estimate_within_five_percent(spark, sf001):
    got = {r["split"]: r for r in catalog.distinct_image_estimate(spark, sf001).collect()}
    exact = {s: (rows, d) for s, rows, d in duck_rows(q.APPROX_DISTINCT_IMAGES_SQL, sf001)}
    for split, (rows, distinct) in exact.items():
        assert got[split]["row_count"] == rows
        assert abs(got[split]["distinct_estimate"] - distinct) <= 0.05 * distinct


def test_sample_keeps_about_f_of_each_class(spark):
    frame = spark.range(20000).select(F.col("id").alias("image_id"), (F.col("id") % 4).cast("int").alias("label"))
    kept = q.sample_rows(frame, 0.1).groupBy("label").count().collect()
    for r in kept:
        n = 5000
        assert abs(r["count"] - 0.1 * n) <= 3 * (n * 0.1 * 0.9) ** 0.5 + 1
    assert q.sample_rows(frame, 0.0).count() == 0
    assert q.sample_rows(frame, 1.0).count() == 20000


def test_fit_normalize_standardises_train(spark, sf001):
    out = catalog.fitted_normalization(spark, sf001).where(F.col("split") == "train")
    vals = out.select(F.posexplode("pixels").alias("i", "v")).select((F.col("i") % 3).alias("c"), "v")
    for r in vals.groupBy("c").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect():
        assert r["m"] == pytest.approx(0.0, abs=1e-9)
        assert r["s"] == pytest.approx(1.0, abs=1e-9)


def test_standardize_geometry(spark, odd):
    out = catalog.standardized_images(spark, odd)
    assert out.where((F.col("height") != 32) | (F.col("width") != 32) | (F.size("pixels") != 3072)).count() == 0
    assert out.count() == im.valid_images(spark.read.parquet(f"{odd}/image_records.parquet")).count()


def test_augment_epochs(spark, sf001):
    out = catalog.augmented_epochs(spark, sf001, passes=3)
    base = catalog.training_rows(spark, sf001, "train").count()
    assert out.count() == 3 * base
    assert out.select("epoch").distinct().count() == 3


def test_holdout_extremes_and_shares(spark, odd):
    records = spark.read.parquet(f"{odd}/image_records.parquet")
    assert q.keyed_holdout(records, 0.0).where("holdout").count() == 0
    assert q.keyed_holdout(records, 1.0).where("NOT holdout").count() == 0
    one = {r["image_id"]: r["holdout"] for r in q.keyed_holdout(records.repartition(3)).collect()}
    two = {r["image_id"]: r["holdout"] for r in q.keyed_holdout(records.coalesce(1)).collect()}
    assert one == two
    shares = q.label_distribution(records).groupBy("split").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)


def test_clean_and_quarantine_partition_the_rows(spark, odd):
    records = spark.read.parquet(f"{odd}/image_records.parquet")
    clean, quarantine = q.split_clean_and_quarantine(records)
    assert clean.count() + quarantine.count() == records.count()
    assert quarantine.where(F.size(F.filter("problems", lambda p: p != "out_of_range")) == 0).count() == 0


def test_unflipped_passes_are_equal(spark, sf001):
    out = catalog.augmented_epochs(spark, sf001, passes=3).where(~F.col("flipped"))
    first = out.where(F.col("epoch") == 0).select("image_id", F.col("features").alias("f0"))
    later = out.where(F.col("epoch") > 0).select("image_id", "features")
    pairs = later.join(first.dropDuplicates(["image_id"]), "image_id").collect()
    assert pairs and all(r["features"] == r["f0"] for r in pairs)


@pytest.mark.parametrize("check", [q.validate_images, q.source_quality, q.duplicate_images, q.train_test_leakage])
def test_checks_shuffle_no_pixels(spark, odd, capsys, check):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        check(spark.read.parquet(f"{odd}/image_records.parquet")).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in part]
    assert exchanges and not any("pixels" in part for part in exchanges)
