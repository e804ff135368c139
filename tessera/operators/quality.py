"""Checks and statistics over an image catalogue, run before training.

Pixel statistics are pre-aggregated per image (sums per channel, or a
value histogram combined map-side) so that no job shuffles individual pixel
values. Content comparisons shuffle a SHA-256 digest of each image, and label
checks only ids and labels.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import pixels as px
from tessera.functions.draws import keyed_uniform
from tessera.operators.images import DEFAULT_SEED, chw_has_no_null, chw_is_complete, clean_split

SPLITS = ("train", "test")

PROBLEMS = (
    "bad_split", "conflicting_label", "negative_label", "null_label",
    "null_pixels", "null_value", "out_of_range", "wrong_length",
)


def conflicting_ids(records: DataFrame) -> DataFrame:
    """The image_ids that carry two different labels."""
    labels = records.groupBy("image_id").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return labels.where(F.col("low") != F.col("high")).select("image_id")


def image_problems(records: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Every row with ``problems``: the sorted names of what is wrong with it (empty when nothing is).

    Each row's own problems are found before the join with ``conflicts`` (by
    default worked out from ``records``), so a result without pixels shuffles none.
    """
    chw = F.col("pixels_chw")
    h, w = F.col("height"), F.col("width")
    split = clean_split(F.col("split"))
    checks = {
        "bad_split": split.isNull() | ~split.isin(*SPLITS),
        "negative_label": F.coalesce(F.col("label") < 0, F.lit(False)),
        "null_label": F.col("label").isNull(),
        "null_pixels": chw.isNull(),
        "null_value": F.coalesce(F.exists(chw, lambda v: v.isNull()), F.lit(False)),
        "out_of_range": F.coalesce(F.exists(chw, lambda v: F.coalesce((v < 0) | (v > 255), F.lit(False))), F.lit(False)),
        "wrong_length": chw.isNotNull() & (F.size(chw) != 3 * h * w),
    }
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    conflicts = conflicting_ids(records) if conflicts is None else conflicts
    joined = records.withColumn("problems", found).join(
        conflicts.withColumn("_conflict", F.lit(True)), "image_id", "left")
    with_conflict = F.array_sort(F.array_append("problems", F.lit("conflicting_label")))
    return joined.withColumn(
        "problems", F.when(F.col("_conflict"), with_conflict).otherwise(F.col("problems"))).drop("_conflict")


def is_clean(problems) -> Column:
    """Fit for training: no problem other than out_of_range, which wrapping fixes."""
    return F.size(F.array_remove(problems, "out_of_range")) == 0


def validate_images(records: DataFrame) -> DataFrame:
    """(image_id, problems) for each row with at least one problem, repeated rows included."""
    return image_problems(records).where(F.size("problems") > 0).select("image_id", "problems")


def split_clean_and_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows fit for training (no problem other than out_of_range, which wrapping fixes) and the rest with problems."""
    checked = image_problems(records)
    clean = is_clean(F.col("problems"))
    return checked.where(clean).drop("problems"), checked.where(~clean)


def source_quality(records: DataFrame) -> DataFrame:
    """Per upload collection: rows, rows without any problem, and rows with each problem.

    Tells which collection a bad batch of images came from. A collection
    holding a large share of the catalogue is combined map-side like any other.
    """
    checked = image_problems(records)
    counts = [F.sum(F.array_contains("problems", name).cast("long")).alias(name) for name in PROBLEMS]
    return checked.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.size("problems") == 0).cast("long")).alias("clean_rows"),
        *counts,
    )


def label_distribution(records: DataFrame) -> DataFrame:
    """Rows per (cleaned split, label) and each class's share of its split; NULLs form their own groups."""
    counts = records.groupBy(clean_split(F.col("split")).alias("split"), "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def split_images(records: DataFrame) -> DataFrame:
    """Valid planar rows (complete, no NULL element) with split cleaned to train or test, values wrapped."""
    chw = F.col("pixels_chw")
    return records.where(
        chw_is_complete(chw, F.col("height"), F.col("width")) & chw_has_no_null(chw)
        & clean_split(F.col("split")).isin(*SPLITS)
    ).select(
        "image_id", clean_split(F.col("split")).alias("split"), "label", "height", "width",
        px.wrap_uint8(chw).alias("pixels_chw"),
    )


def channel_stats(records: DataFrame) -> DataFrame:
    """Per (split, channel): value count, mean and population standard deviation of v/255.

    Each image contributes exact integer sums per channel; the shuffle moves
    three small rows per image, never the pixels.
    """
    imgs = split_images(records)
    hw = F.col("height") * F.col("width")

    def plane(c: int):
        return F.slice(F.col("pixels_chw"), hw * c + 1, hw)

    per_image = imgs.select(
        "split",
        F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("channel"),
                hw.cast("bigint").alias("n"),
                F.aggregate(plane(c), F.lit(0).cast("bigint"), lambda a, v: a + v).alias("s"),
                F.aggregate(plane(c), F.lit(0).cast("bigint"), lambda a, v: a + v * v).alias("q"),
            )
            for c in range(3)
        ])).alias("t"),
    ).select("split", "t.*")
    sums = per_image.groupBy("split", "channel").agg(
        F.sum("n").alias("n_values"), F.sum("s").alias("s"), F.sum("q").alias("q")
    )
    mean = F.col("s") / F.col("n_values")
    var = F.greatest(F.col("q") / F.col("n_values") - mean * mean, F.lit(0.0))
    return sums.select(
        "split", "channel", "n_values",
        (mean / 255.0).alias("mean"),
        (F.sqrt(var) / 255.0).alias("std"),
    )


def fit_normalize(records: DataFrame, fit_split: str = "train") -> DataFrame:
    """Normalise every image with channel constants measured on ``fit_split``.

    The constants are three rows (one per channel), read back once.
    """
    stats = {r["channel"]: r for r in channel_stats(records).where(F.col("split") == fit_split).collect()}
    if len(stats) != 3:
        raise ValueError(f"no valid images in split {fit_split!r} to fit the constants on")
    mean = [stats[c]["mean"] for c in range(3)]
    std = [stats[c]["std"] for c in range(3)]
    imgs = split_images(records)
    hwc = px.chw_to_hwc(F.col("pixels_chw"), F.col("height"), F.col("width"))
    return imgs.select(
        "image_id", "split", "label", "height", "width",
        px.normalize(hwc, mean, std).alias("pixels"),
    )


def value_histogram(records: DataFrame) -> DataFrame:
    """Counts of each byte value per (split, channel), combined map-side (at most 256 rows per group)."""
    imgs = split_images(records)
    hw = F.col("height") * F.col("width")
    values = imgs.select("split", "height", "width", F.posexplode("pixels_chw").alias("pos", "value"))
    return values.groupBy("split", px.idiv(F.col("pos"), hw).alias("channel"), "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def channel_quantiles(records: DataFrame, probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Pixel-value quantiles per (split, channel): the smallest value whose cumulative count reaches p*n.

    Exact, since values are bytes and the histogram is complete.
    """
    hist = value_histogram(records)
    group = Window.partitionBy("split", "channel")
    cum = hist.withColumn("cum", F.sum("count").over(group.orderBy("value"))).withColumn(
        "total", F.sum("count").over(group)
    )
    names = [f"q{int(round(p * 100)):02d}" for p in probabilities]
    aggs = [
        F.min(F.when(F.col("cum") >= F.lit(p) * F.col("total"), F.col("value"))).cast("int").alias(name)
        for p, name in zip(probabilities, names)
    ]
    return cum.groupBy("split", "channel").agg(*aggs)


def content_digests(records: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """(image_id, label, digest) of valid images; equal digests mean equal geometry and pixels."""
    chw, h, w = F.col("pixels_chw"), F.col("height"), F.col("width")
    content = F.concat_ws(",", h.cast("string"), w.cast("string"), px.wrap_uint8(chw).cast("array<string>"))
    return records.where(chw_is_complete(chw, h, w) & chw_has_no_null(chw)).select(
        "image_id", "label", *keep, F.sha2(content, 256).alias("digest"))


def approx_distinct_images(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per split: exact valid row count and a HyperLogLog++ estimate of distinct image contents."""
    imgs = split_images(records)
    key = F.xxhash64("height", "width", "pixels_chw")
    return imgs.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(key, rsd).alias("distinct_estimate"),
    )


def duplicate_images(records: DataFrame) -> DataFrame:
    """Sets of two or more rows with identical height, width and pixels."""
    sets = content_digests(records).groupBy("digest").agg(
        F.min("image_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("image_id")).alias("image_ids"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return sets.where(F.col("n_rows") > 1).drop("digest")


def train_test_leakage(records: DataFrame) -> DataFrame:
    """Test rows whose exact content also appears among train rows, with the matching train ids and labels."""
    images = content_digests(records, keep=[clean_split(F.col("split")).alias("split")])
    train = images.where(F.col("split") == "train")
    test = images.where(F.col("split") == "test")
    train_sets = train.join(test, "digest", "left_semi").groupBy("digest").agg(
        F.array_sort(F.collect_set("image_id")).alias("train_ids"),
        F.array_sort(F.collect_set("label")).alias("train_labels"),
    )
    return test.join(train_sets, "digest").select("image_id", "label", "train_ids", "train_labels")


def keyed_holdout(records: DataFrame, fraction: float = 0.2, seed: int = DEFAULT_SEED, epoch: int = 0) -> DataFrame:
    """(image_id, holdout): a reproducible assignment from the id alone, whatever the partitioning."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return records.select("image_id", (keyed_uniform(F.col("image_id"), "holdout", seed, epoch) < fraction).alias("holdout"))


def sample_rows(frame: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (so every class keeps about that share)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction == 0.0:
        return frame.limit(0)
    if fraction == 1.0:
        return frame
    return frame.sample(withReplacement=False, fraction=fraction, seed=seed)


# ------------------------------------------------------------------ reference SQL

_VALID_SQL = """
valid AS (
  SELECT image_id, lower(trim(split)) AS split, label, height, width,
         list_transform(pixels_chw, lambda v: ((v % 256) + 256) % 256) AS chw
  FROM image_records
  WHERE pixels_chw IS NOT NULL AND len(pixels_chw) = 3 * height * width
    AND NOT list_bool_or(list_transform(pixels_chw, lambda v: v IS NULL))
    AND lower(trim(split)) IN ('train', 'test'))
"""

LABEL_DISTRIBUTION_SQL = """
WITH counts AS (
  SELECT lower(trim(split)) AS split, label, count(*) AS n FROM image_records GROUP BY ALL)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM counts"""

CHANNEL_STATS_SQL = f"""WITH {_VALID_SQL},
vals AS (
  SELECT split, (i - 1) // (height * width) AS channel, chw[i] AS v
  FROM valid, range(1, len(chw) + 1) t(i))
SELECT split, channel::INTEGER AS channel, count(*) AS n_values, avg(v / 255) AS mean, stddev_pop(v / 255) AS std
FROM vals GROUP BY ALL"""

APPROX_DISTINCT_IMAGES_SQL = f"""WITH {_VALID_SQL}
SELECT split, count(*) AS row_count, count(DISTINCT (height, width, chw)) AS distinct_estimate
FROM valid GROUP BY ALL"""

KEYED_HOLDOUT_SQL = """
SELECT image_id,
       ('0x' || substr(md5('42:holdout:0:' || image_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.2 AS holdout
FROM image_records"""

VALIDATE_IMAGES_SQL = """
WITH conflicts AS (
  SELECT image_id FROM image_records WHERE label IS NOT NULL
  GROUP BY image_id HAVING count(DISTINCT label) > 1),
checked AS (
  SELECT r.image_id, list_filter([
      CASE WHEN r.split IS NULL OR lower(trim(r.split)) NOT IN ('train', 'test') THEN 'bad_split' END,
      CASE WHEN c.image_id IS NOT NULL THEN 'conflicting_label' END,
      CASE WHEN r.label < 0 THEN 'negative_label' END,
      CASE WHEN r.label IS NULL THEN 'null_label' END,
      CASE WHEN r.pixels_chw IS NULL THEN 'null_pixels' END,
      CASE WHEN list_bool_or(list_transform(r.pixels_chw, lambda v: v IS NULL)) THEN 'null_value' END,
      CASE WHEN list_bool_or(list_transform(r.pixels_chw, lambda v: coalesce(v < 0 OR v > 255, false)))
           THEN 'out_of_range' END,
      CASE WHEN r.pixels_chw IS NOT NULL AND len(r.pixels_chw) <> 3 * r.height * r.width THEN 'wrong_length' END
    ], lambda p: p IS NOT NULL) AS problems
  FROM image_records r LEFT JOIN conflicts c USING (image_id))
SELECT image_id, problems FROM checked WHERE len(problems) > 0"""

SOURCE_QUALITY_SQL = (
    VALIDATE_IMAGES_SQL.replace("SELECT r.image_id, list_filter([", "SELECT r.source, list_filter([")
    .replace("SELECT image_id, problems FROM checked WHERE len(problems) > 0",
             "SELECT source, count(*) AS rows, count(*) FILTER (WHERE len(problems) = 0) AS clean_rows, "
             + ", ".join(f"count(*) FILTER (WHERE list_contains(problems, '{p}')) AS {p}" for p in PROBLEMS)
             + " FROM checked GROUP BY source")
)

DUPLICATE_IMAGES_SQL = f"""WITH {_VALID_SQL.replace("AND lower(trim(split)) IN ('train', 'test')", "")}
SELECT min(image_id) AS first_id, count(*) AS n_rows,
       list_sort(list_distinct(list(image_id))) AS image_ids,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels
FROM valid GROUP BY height, width, chw HAVING count(*) > 1"""

TRAIN_TEST_LEAKAGE_SQL = f"""WITH {_VALID_SQL},
train AS (
  SELECT height, width, chw, list_sort(list_distinct(list(image_id))) AS train_ids,
         list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS train_labels
  FROM valid WHERE split = 'train' GROUP BY ALL)
SELECT t.image_id, t.label, train.train_ids, train.train_labels
FROM valid t JOIN train USING (height, width, chw) WHERE t.split = 'test'"""

APPROX_CHANNEL_QUANTILES_SQL = f"""WITH {_VALID_SQL},
vals AS (
  SELECT split, (i - 1) // (height * width) AS channel, chw[i] AS v
  FROM valid, range(1, len(chw) + 1) t(i)),
hist AS (SELECT split, channel, v, count(*) AS c FROM vals GROUP BY ALL),
cum AS (
  SELECT *, sum(c) OVER (PARTITION BY split, channel ORDER BY v) AS cum,
         sum(c) OVER (PARTITION BY split, channel) AS total
  FROM hist)
SELECT split, channel::INTEGER AS channel,
       min(v) FILTER (WHERE cum >= 0.01::DOUBLE * total)::INTEGER AS q01,
       min(v) FILTER (WHERE cum >= 0.25::DOUBLE * total)::INTEGER AS q25,
       min(v) FILTER (WHERE cum >= 0.5::DOUBLE * total)::INTEGER AS q50,
       min(v) FILTER (WHERE cum >= 0.75::DOUBLE * total)::INTEGER AS q75,
       min(v) FILTER (WHERE cum >= 0.99::DOUBLE * total)::INTEGER AS q99
FROM cum GROUP BY ALL"""
