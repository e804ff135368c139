"""Golden values and properties of the pixel layout, augmentation and resize expressions."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.draws import keyed_uniform
from tessera.operators import images as im

SCHEMA = "image_id long, label int, height int, width int, pixels_chw array<int>, split string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def pixels_of(df):
    return [r["pixels"] for r in df.orderBy("image_id").collect()]


def small(spark):
    return im.valid_images(frame(spark, [(1, 3, 2, 3, list(range(18)), "train")]))


def test_chw_to_hwc_golden(spark):
    assert pixels_of(small(spark)) == [[0, 6, 12, 1, 7, 13, 2, 8, 14, 3, 9, 15, 4, 10, 16, 5, 11, 17]]


def test_flips_golden(spark):
    img = small(spark)
    assert pixels_of(im.random_flip(img, True, False, p=1.0)) == [
        [2, 8, 14, 1, 7, 13, 0, 6, 12, 5, 11, 17, 4, 10, 16, 3, 9, 15]]
    assert pixels_of(im.random_flip(img, False, True, p=1.0)) == [
        [3, 9, 15, 4, 10, 16, 5, 11, 17, 0, 6, 12, 1, 7, 13, 2, 8, 14]]
    assert pixels_of(im.random_flip(img, True, True, p=1.0)) == [
        [5, 11, 17, 4, 10, 16, 3, 9, 15, 2, 8, 14, 1, 7, 13, 0, 6, 12]]


def test_color_shift_golden(spark):
    img = small(spark)
    assert pixels_of(im.color_shift(img, (1, 1, 0), p=1.0)) == [
        [3, 8, 12, 4, 6, 13, 5, 7, 14, 0, 11, 15, 1, 9, 16, 2, 10, 17]]
    assert pixels_of(im.color_shift(img, (0, -1, 3), p=1.0)) == [
        [0, 7, 15, 1, 8, 16, 2, 6, 17, 3, 10, 12, 4, 11, 13, 5, 9, 14]]
    tall = im.valid_images(frame(spark, [(2, 0, 3, 1, [0, 1, 2, 3, 4, 5, 6, 7, 8], "test")]))
    assert pixels_of(im.color_shift(tall, (1, 0, -1), p=1.0)) == [[2, 3, 7, 0, 4, 8, 1, 5, 6]]


def test_normalize_golden(spark):
    img = im.valid_images(frame(spark, [(3, 0, 1, 3, [0, 128, 255] * 3, "train")]))
    got = pixels_of(im.normalize(img))[0]
    want = [-1.989474, -1.980287, -1.706804, 0.042756, 0.081153, 0.212006, 2.059109, 2.126489, 2.115826]
    assert all(abs(a - b) < 1e-6 for a, b in zip(got, want))


def test_draws_golden(spark):
    draws = [r[0] for r in spark.range(4).select(keyed_uniform(F.col("id"), "flip_h")).orderBy("id").collect()]
    assert [round(d, 6) for d in draws] == [0.992428, 0.765704, 0.331790, 0.366356]
    flips = spark.range(10000).where(keyed_uniform(F.col("id"), "flip_h") < 0.35).count()
    assert flips == 3497


def one_row_resize(spark, values, new_width):
    img = im.valid_images(frame(spark, [(4, 0, 1, len(values), values * 3, "train")]))
    return pixels_of(im.resize_bilinear(img, new_width, 1))[0][0::3]


def test_resize_golden(spark):
    assert one_row_resize(spark, [0, 100], 4) == [0, 25, 75, 100]
    assert one_row_resize(spark, [0, 70, 140, 210], 4) == [0, 70, 140, 210]
    assert one_row_resize(spark, [0, 70, 140, 210], 2) == [50, 160]
    assert one_row_resize(spark, [0, 70, 140, 210], 1) == [105]


def test_wrap_uint8(spark):
    rows = frame(spark, [(5, 0, 1, 1, [-1, 256, 300], "train"), (6, 0, 1, 1, None, "train"),
                         (7, 0, 1, 1, [None, 5, 255], "train")])
    got = {r["image_id"]: r["pixels_chw"] for r in im.wrap_uint8(rows).collect()}
    assert got == {5: [255, 0, 44], 6: None, 7: [None, 5, 255]}


images = st.tuples(st.integers(1, 4), st.integers(1, 4)).flatmap(
    lambda hw: st.tuples(st.just(hw), st.lists(st.integers(0, 255), min_size=3 * hw[0] * hw[1],
                                                max_size=3 * hw[0] * hw[1])))


@settings(max_examples=12, deadline=None)
@given(images, st.integers(-5, 5), st.integers(-5, 5), st.integers(-5, 5))
def test_transform_identities(spark, image, r, g, b):
    (h, w), chw = image
    img = im.valid_images(frame(spark, [(9, 1, h, w, chw, "train")]))
    start = pixels_of(img)
    twice = im.random_flip(im.random_flip(img, True, True, p=1.0).drop("flipped_h", "flipped_v"), True, True, p=1.0)
    assert pixels_of(twice) == start
    shifted = im.color_shift(im.color_shift(img, (r, g, b), p=1.0).drop("shifted"), (-r, -g, -b), p=1.0)
    assert pixels_of(shifted) == start
    assert pixels_of(im.resize_bilinear(img, w, h)) == start
    assert pixels_of(im.random_flip(img, True, True, p=0.0)) == start


def test_compose_flattens_and_empty_is_identity(spark):
    img = small(spark)
    steps = [im.RandomFlip(p=1.0, stage="a"), [im.ColorShift((1, 1, 0), p=1.0, stage="b"), im.Normalize()]]
    flat = [im.RandomFlip(p=1.0, stage="a"), im.ColorShift((1, 1, 0), p=1.0, stage="b"), im.Normalize()]
    assert pixels_of(im.compose(img, steps)) == pixels_of(im.compose(img, flat))
    assert pixels_of(im.compose(img, [])) == [[float(v) for v in pixels_of(img)[0]]]


def test_resize_weights_are_made_once_per_size(spark):
    """Each pixel costs a weighted sum only: 200 large images made up for the test take seconds."""
    images = spark.range(200).select(F.lit(256).alias("height"), F.lit(256).alias("width"), F.transform(
        F.sequence(F.lit(0), F.lit(256 * 256 * 3 - 1)), lambda i: ((i + F.col("id")) % 256).cast("int")).alias("pixels"))
    start = time.monotonic()
    im.resize_bilinear(images, 64, 64).write.format("noop").mode("overwrite").save()
    assert time.monotonic() - start < 20


def test_composed_resize_is_made_once_per_image(spark):
    """Steps before and after the resize don't repeat it: 100 large images made up for the test take seconds."""
    images = spark.range(100).select(F.col("id").alias("image_id"), F.lit(256).alias("height"), F.lit(256).alias("width"), F.transform(
        F.sequence(F.lit(0), F.lit(256 * 256 * 3 - 1)), lambda i: (i % 256).cast("int")).alias("pixels"))
    steps = [im.RandomFlip(horizontal=True, p=0.5, stage="flip"), im.Resize(64, 64), im.Normalize()]
    start = time.monotonic()
    im.compose(images, steps).write.format("noop").mode("overwrite").save()
    assert time.monotonic() - start < 20


def test_resize_after_normalize_is_refused():
    import pytest

    with pytest.raises(ValueError):
        im.Compose([im.Normalize(), im.Resize(4, 4)])


def test_transform_plan_is_narrow(spark):
    """A chain of steps compiles to one stage: no shuffle, no Python."""
    img = small(spark)
    out = im.default_augment(im.color_shift(img, (1, 2, 3), p=0.5))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_chain_on_full_size_images_is_fast(spark):
    """Bound inputs keep a chain of index maps linear in the pixel count."""
    import time

    rows = spark.range(64).select(
        F.col("id").alias("image_id"), F.lit(0).alias("label"), F.lit(32).alias("height"), F.lit(32).alias("width"),
        F.transform(F.sequence(F.lit(0), F.lit(3071)), lambda j: F.pmod(F.hash(F.col("id"), j), F.lit(256))).alias(
            "pixels_chw"), F.lit("train").alias("split"))
    start = time.time()
    out = im.default_augment(im.color_shift(im.random_flip(im.valid_images(rows), True, True, p=0.5), (1, 2, 3)))
    assert out.count() == 64
    assert len(out.first()["pixels"]) == 3072
    assert time.time() - start < 60


@settings(max_examples=8, deadline=None)
@given(images)
def test_layout_round_trip(spark, image):
    from tessera.functions import pixels as px

    (h, w), chw = image
    df = frame(spark, [(1, 0, h, w, chw, "train")])
    back = df.select(px.hwc_to_chw(px.chw_to_hwc(F.col("pixels_chw"), F.col("height"), F.col("width")),
                                   F.col("height"), F.col("width")).alias("p")).first()["p"]
    assert back == chw


def test_random_steps_need_different_stages():
    with pytest.raises(ValueError, match="stage names"):
        im.Compose([im.RandomFlip(), [im.RandomFlip()]])
    assert len(im.Compose([im.RandomFlip(stage="a"), im.RandomFlip(stage="b"), im.ColorShift((1, 1, 0))]).steps) == 3
