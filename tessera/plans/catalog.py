"""Jobs over the image catalogue (``image_records``): layout, augmentation, checks and statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images as im
from tessera.operators import quality as q
from tessera.session import work_path
from tessera.sources.tables import IMAGE_RECORDS, read_table, read_written


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, IMAGE_RECORDS)


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return im.valid_images(_records(spark, folder))


def hwc_images(spark: SparkSession, folder: str) -> DataFrame:
    """Complete planar images reordered to interleaved (HWC) order, values untouched."""
    return im.chw_to_hwc(_records(spark, folder))


def wrapped_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue row with its planar values wrapped to bytes."""
    return im.wrap_uint8(_records(spark, folder))


def flipped_images(spark: SparkSession, folder: str, horizontal: bool = True, vertical: bool = False,
                   p: float = 0.5, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Valid images mirrored on reproducible per-image draws."""
    return im.random_flip(_images(spark, folder), horizontal, vertical, p, seed, epoch).select(
        "image_id", "label", "height", "width", "pixels", "flipped_h", "flipped_v")


def shifted_images(spark: SparkSession, folder: str, shift=(2, -1, 3), p: float = 0.5,
                   seed: int = 42, epoch: int = 0) -> DataFrame:
    """Valid images with colour channels rolled in space on a reproducible per-image draw."""
    return im.color_shift(_images(spark, folder), shift, p, seed, epoch).select(
        "image_id", "label", "height", "width", "pixels", "shifted")


def normalized_images(spark: SparkSession, folder: str, mean=im.DEFAULT_MEAN, std=im.DEFAULT_STD) -> DataFrame:
    """Valid images standardised per channel with fixed constants."""
    return im.normalize(_images(spark, folder), mean, std).select("image_id", "label", "height", "width", "pixels")


def resized_images(spark: SparkSession, folder: str, width: int = 16, height: int = 16) -> DataFrame:
    """Valid images resampled to ``width`` x ``height`` with antialiased bilinear filtering."""
    return im.resize_bilinear(_images(spark, folder), width, height).select(
        "image_id", "label", "height", "width", "pixels")


#: The composition the catalogue job applies: flip, colour roll, resize to 16x16, normalise.
SAMPLE_STEPS = (
    im.RandomFlip(horizontal=True, p=0.5, stage="s1_h"),
    im.ColorShift((2, -1, 3), p=0.5, stage="s2"),
    im.Resize(16, 16),
    im.Normalize(),
)


def composed_images(spark: SparkSession, folder: str, steps=SAMPLE_STEPS) -> DataFrame:
    """Valid images through a list of steps applied left to right."""
    return im.compose(_images(spark, folder), list(steps)).select("image_id", "label", "height", "width", "pixels")


def invert_image(img: np.ndarray) -> np.ndarray:
    """A sample user function: every value v becomes 255 - v."""
    return 255.0 - img


def custom_images(spark: SparkSession, folder: str, fn=invert_image) -> DataFrame:
    """Valid images through a user's own H x W x 3 function, with the output geometry recorded."""
    return im.custom_transform(_images(spark, folder), fn).select("image_id", "label", "height", "width", "pixels")


def default_augmented(spark: SparkSession, folder: str) -> DataFrame:
    """Valid images through the standard flip (p=0.35) and normalisation."""
    return im.default_augment(_images(spark, folder)).select(
        "image_id", "label", "height", "width", "pixels", "flipped")


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Valid images flattened, unscaled and in HWC order, into dense vectors."""
    return im.to_feature_vector(_images(spark, folder)).select("image_id", "label", "features")


def training_rows(spark: SparkSession, folder: str, split: str | None = None) -> DataFrame:
    """Labelled 32x32 images augmented by the default steps, as feature vectors."""
    return im.training_frame(_records(spark, folder), split)


def standardized_images(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid image brought to 32x32 with the bilinear resize."""
    return im.standardize_geometry(_images(spark, folder)).select(
        "image_id", "label", "height", "width", "pixels", "resized")


def augmented_epochs(spark: SparkSession, folder: str, passes: int = 3) -> DataFrame:
    """Several freshly augmented passes over the training images."""
    return im.augment_epochs(_records(spark, folder), passes)


def holdout_assignment(spark: SparkSession, folder: str, fraction: float = 0.2) -> DataFrame:
    """Reproducible train / hold-out assignment from each image id."""
    return q.keyed_holdout(_records(spark, folder), fraction)


def image_problems(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rows with problems, listed; every row is written to the clean or the quarantine table with its problems.

    The tables are ``<out>/images/table=clean`` and ``<out>/images/table=quarantine``. The ids
    with conflicting labels are stored first: their known size decides whether they are broadcast.
    """
    records = _records(spark, folder)
    out = out or work_path(spark, "validate_images")
    q.conflicting_ids(records).write.mode("overwrite").parquet(f"{out}/conflicting_ids")
    checked = q.image_problems(records, spark.read.parquet(f"{out}/conflicting_ids"))
    tables = checked.withColumn("table", F.when(q.is_clean(F.col("problems")), "clean").otherwise("quarantine"))
    tables.write.mode("overwrite").partitionBy("table").parquet(f"{out}/images")
    written = read_written(spark, f"{out}/images", tables.schema)
    return written.where(F.size("problems") > 0).select("image_id", "problems")


def channel_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and channel: value count, mean and standard deviation on the 0-1 scale."""
    return q.channel_stats(_records(spark, folder))


def fitted_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid image normalised with constants measured on the training split."""
    return q.fit_normalize(_records(spark, folder))


def collection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload collection: rows, clean rows and rows with each problem."""
    return q.source_quality(_records(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Images per class and split, with each class's share of its split."""
    return q.label_distribution(_records(spark, folder))


def duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of rows holding exactly the same image."""
    return q.duplicate_images(_records(spark, folder))


def leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows whose exact content appears in the training split."""
    return q.train_test_leakage(_records(spark, folder))


def pixel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel-value quantiles per split and channel."""
    return q.channel_quantiles(_records(spark, folder))


def distinct_image_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct images per split, with the exact row count."""
    return q.approx_distinct_images(_records(spark, folder))


def class_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """A random sample keeping about ``fraction`` of every class of the training rows."""
    return im.training_frame(q.sample_rows(_records(spark, folder), fraction))
