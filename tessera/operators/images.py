"""Image table jobs: layout, validation and the augmentation steps.

An image table has ``image_id``, ``label``, ``height``, ``width`` and
``pixels`` (HWC). Every step here is a narrow projection: no shuffle, no
Python, so a chain of steps runs in one stage next to the scan.
"""

from __future__ import annotations

from typing import Callable, Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import pixels as px
from tessera.functions.draws import keyed_uniform

#: Channel constants of the standard normalisation (red, green, blue).
DEFAULT_MEAN = (0.4914, 0.4822, 0.4465)
DEFAULT_STD = (0.2470, 0.2435, 0.2616)
#: Probability of the standard horizontal flip.
DEFAULT_FLIP_P = 0.35
DEFAULT_SEED = 42
#: Geometry the models are trained at.
MODEL_HEIGHT = 32
MODEL_WIDTH = 32
MODEL_FEATURES = 3 * MODEL_HEIGHT * MODEL_WIDTH


def clean_split(split: Column) -> Column:
    """Split names trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(split))


def chw_is_complete(chw: Column, height: Column, width: Column) -> Column:
    """The planar array is present and holds exactly 3*height*width values."""
    return chw.isNotNull() & (F.size(chw) == 3 * height * width)


def chw_has_no_null(chw: Column) -> Column:
    return ~F.exists(chw, lambda v: v.isNull())


def chw_to_hwc(records: DataFrame, chw: str = "pixels_chw") -> DataFrame:
    """Complete planar rows reordered to HWC; values untouched, NULL elements move with their position."""
    c = F.col(chw)
    return records.where(chw_is_complete(c, F.col("height"), F.col("width"))).select(
        "image_id", "label", "height", "width",
        px.chw_to_hwc(c, F.col("height"), F.col("width")).alias("pixels"),
    )


def wrap_uint8(records: DataFrame, chw: str = "pixels_chw") -> DataFrame:
    """Every row with its pixel values wrapped to 0-255 (NULL elements and arrays stay NULL)."""
    return records.select("image_id", px.wrap_uint8(F.col(chw)).alias(chw))


def valid_images(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The image table behind every transform job.

    Keeps rows whose planar array is present, complete and free of NULLs,
    wraps values to bytes and reorders them to HWC. ``keep`` names extra
    columns to carry along (for instance ``split``).
    """
    c = F.col("pixels_chw")
    h, w = F.col("height"), F.col("width")
    return records.where(chw_is_complete(c, h, w) & chw_has_no_null(c)).select(
        "image_id", "label", "height", "width",
        px.chw_to_hwc(px.wrap_uint8(c), h, w).alias("pixels"),
        *keep,
    )


def random_flip(
    images: DataFrame,
    horizontal: bool = True,
    vertical: bool = False,
    p: float = 0.5,
    seed: int = DEFAULT_SEED,
    epoch: int | Column = 0,
    stage_h: str = "flip_h",
    stage_v: str = "flip_v",
) -> DataFrame:
    """Mirror each image left-right and/or top-bottom, each axis on its own keyed draw.

    Adds ``flipped_h`` and ``flipped_v``.
    """
    if not (horizontal or vertical):
        raise ValueError("random_flip needs at least one axis")
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    image_id = F.col("image_id")
    fh = (keyed_uniform(image_id, stage_h, seed, epoch) < p) if horizontal else F.lit(False)
    fv = (keyed_uniform(image_id, stage_v, seed, epoch) < p) if vertical else F.lit(False)
    flagged = images.withColumn("flipped_h", fh).withColumn("flipped_v", fv)
    return flagged.withColumn(
        "pixels",
        px.flip(F.col("pixels"), F.col("height"), F.col("width"), F.col("flipped_h"), F.col("flipped_v")),
    )


def color_shift(
    images: DataFrame,
    shift: Sequence[int],
    p: float = 0.5,
    seed: int = DEFAULT_SEED,
    epoch: int | Column = 0,
    stage: str = "color_shift",
) -> DataFrame:
    """With one keyed draw per image, roll red and blue vertically and green horizontally. Adds ``shifted``."""
    if len(shift) != 3:
        raise ValueError("shift takes three integers (red, green, blue)")
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    flagged = images.withColumn("shifted", keyed_uniform(F.col("image_id"), stage, seed, epoch) < p)
    moved = px.roll_channels(F.col("pixels"), F.col("height"), F.col("width"), shift)
    return flagged.withColumn("pixels", F.when(F.col("shifted"), moved).otherwise(F.col("pixels")))


def normalize(images: DataFrame, mean: Sequence[float] = DEFAULT_MEAN, std: Sequence[float] = DEFAULT_STD) -> DataFrame:
    """Scale to 0-1 and standardise each channel with the given constants (not fitted ones)."""
    if len(mean) != 3 or len(std) != 3:
        raise ValueError("mean and std take three values each")
    if any(float(s) == 0.0 for s in std):
        raise ValueError("std must not be zero")
    return images.withColumn("pixels", px.normalize(F.col("pixels"), mean, std))


def resize_bilinear(images: DataFrame, width: int, height: int) -> DataFrame:
    """Resample byte images to ``width`` x ``height`` with antialiased bilinear filtering."""
    if images.schema["pixels"].dataType.elementType.typeName() in ("double", "float"):
        raise ValueError("resize takes byte images; resize before normalising")
    if width < 1 or height < 1:
        raise ValueError("resize needs a width and height of at least 1")
    from pyspark import cloudpickle

    from tessera.operators import _arrow_images

    # executors may not have this package installed: ship its helpers by value
    cloudpickle.register_pickle_by_value(_arrow_images)
    sizes = {"height": F.col("height").cast("int"), "width": F.col("width").cast("int"), "pixels": F.col("pixels").cast("array<int>")}
    rows = images.withColumns(sizes)
    return rows.mapInArrow(_arrow_images.resize_mapper(int(width), int(height), px.RESAMPLE_ONE), rows.schema)


def standardize_geometry(images: DataFrame, width: int = MODEL_WIDTH, height: int = MODEL_HEIGHT) -> DataFrame:
    """Bring every image to ``width`` x ``height``; images already that size pass unchanged. Adds ``resized``."""
    same = (F.col("height") == height) & (F.col("width") == width)
    # a resize to its own size leaves an image as it is
    return resize_bilinear(images.withColumn("resized", ~same), width, height)


def default_augment(images: DataFrame, seed: int = DEFAULT_SEED, epoch: int | Column = 0) -> DataFrame:
    """The standard augmentation: horizontal flip with p=0.35, then the fixed normalisation. Adds ``flipped``."""
    flipped = random_flip(images, horizontal=True, vertical=False, p=DEFAULT_FLIP_P, seed=seed, epoch=epoch)
    return normalize(flipped.withColumnRenamed("flipped_h", "flipped").drop("flipped_v"))


def to_feature_vector(images: DataFrame, pixels: str = "pixels", out: str = "features") -> DataFrame:
    """Flatten HWC pixels, in order, into a dense ML vector (the pixel column is replaced)."""
    vector = images.withColumn(out, array_to_vector(F.col(pixels).cast("array<double>")))
    return vector.drop(pixels) if pixels != out else vector


def training_frame(records: DataFrame, split: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled 32x32 images, augmented by the default steps, as (image_id, label, features).

    With ``split``, only rows whose cleaned split equals it are kept.
    """
    rows = records
    if split is not None:
        rows = rows.where(clean_split(F.col("split")) == split)
    rows = rows.where(F.col("label").isNotNull() & (F.col("height") == MODEL_HEIGHT) & (F.col("width") == MODEL_WIDTH))
    augmented = default_augment(valid_images(rows), seed=seed)
    return to_feature_vector(augmented).select("image_id", "label", "features")


def augment_epochs(records: DataFrame, passes: int = 3, split: str = "train", seed: int = DEFAULT_SEED) -> DataFrame:
    """Several freshly augmented passes over the training images, one row per image and pass."""
    if passes < 1:
        raise ValueError("passes must be at least 1")
    rows = records.where(
        (clean_split(F.col("split")) == split)
        & F.col("label").isNotNull()
        & (F.col("height") == MODEL_HEIGHT)
        & (F.col("width") == MODEL_WIDTH)
    )
    repeated = valid_images(rows).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    augmented = default_augment(repeated, seed=seed, epoch=F.col("epoch"))
    return to_feature_vector(augmented).select("image_id", "epoch", "label", "flipped", "features")


# ---------------------------------------------------------------- composition


class Step:
    """One image step of a composition."""

    #: True when the step produces doubles (later byte-only steps are refused).
    makes_floats = False
    needs_bytes = False

    def apply(self, images: DataFrame, seed: int, epoch: int | Column) -> DataFrame:
        raise NotImplementedError


class RandomFlip(Step):
    def __init__(self, horizontal: bool = True, vertical: bool = False, p: float = 0.5, stage: str | None = None):
        if not (horizontal or vertical):
            raise ValueError("RandomFlip needs at least one axis")
        self.horizontal, self.vertical, self.p, self.stage = horizontal, vertical, p, stage

    def apply(self, images, seed, epoch):
        stage_h = self.stage or "flip_h"
        stage_v = (self.stage if not self.horizontal else f"{self.stage}_v") if self.stage else "flip_v"
        out = random_flip(images, self.horizontal, self.vertical, self.p, seed, epoch, stage_h, stage_v)
        return out.drop("flipped_h", "flipped_v")


class ColorShift(Step):
    def __init__(self, shift: Sequence[int], p: float = 0.5, stage: str | None = None):
        self.shift, self.p, self.stage = tuple(shift), p, stage

    def apply(self, images, seed, epoch):
        return color_shift(images, self.shift, self.p, seed, epoch, self.stage or "color_shift").drop("shifted")


class Normalize(Step):
    makes_floats = True

    def __init__(self, mean: Sequence[float] = DEFAULT_MEAN, std: Sequence[float] = DEFAULT_STD):
        if any(float(s) == 0.0 for s in std):
            raise ValueError("std must not be zero")
        self.mean, self.std = tuple(mean), tuple(std)

    def apply(self, images, seed, epoch):
        return normalize(images, self.mean, self.std)


class Resize(Step):
    needs_bytes = True

    def __init__(self, width: int, height: int):
        if width < 1 or height < 1:
            raise ValueError("Resize needs a width and height of at least 1")
        self.width, self.height = int(width), int(height)

    def apply(self, images, seed, epoch):
        return resize_bilinear(images, self.width, self.height)


class Custom(Step):
    """A user's own function of one H x W x 3 array, as in :func:`custom_transform`."""

    makes_floats = True

    def __init__(self, fn: Callable):
        self.fn = fn

    def apply(self, images, seed, epoch):
        return custom_transform(images, self.fn, [c for c in images.columns if c not in ("height", "width", "pixels")])


class Compose(Step):
    """Steps applied left to right; nested compositions flatten and an empty list is the identity."""

    def __init__(self, steps: Iterable[Step | Sequence]):
        self.steps = list(_flatten(steps))
        # steps of one stage share their draws: two flips would cancel out
        stages = [(type(step), step.stage) for step in self.steps if isinstance(step, (RandomFlip, ColorShift))]
        if len(set(stages)) < len(stages):
            raise ValueError("random steps of the same kind need different stage names")
        floats = False
        for step in self.steps:
            if step.needs_bytes and floats:
                raise ValueError("a byte-only step (resize) cannot follow normalisation")
            floats = floats or step.makes_floats
        self.makes_floats = floats
        self.needs_bytes = bool(self.steps) and self.steps[0].needs_bytes

    def apply(self, images, seed, epoch):
        for step in self.steps:
            images = step.apply(images, seed, epoch)
        return images


def _flatten(steps) -> Iterable[Step]:
    for step in steps:
        if isinstance(step, Compose):
            yield from step.steps
        elif isinstance(step, (list, tuple)):
            yield from _flatten(step)
        elif isinstance(step, Step):
            yield step
        elif callable(step):
            yield Custom(step)
        else:
            raise TypeError(f"not an image step: {step!r}")


def compose(images: DataFrame, steps: Iterable[Step | Sequence], seed: int = DEFAULT_SEED, epoch: int | Column = 0) -> DataFrame:
    """Apply ``steps`` left to right over an image table; output pixels are doubles.

    A step is one of the classes above, a user's own function of an image, or a list of steps.
    """
    out = Compose(steps).apply(images, seed, epoch)
    return out.withColumn("pixels", F.col("pixels").cast("array<double>"))


# ------------------------------------------------------------ custom function


def custom_transform(images: DataFrame, fn: Callable, keep: Sequence[str] = ("image_id", "label")) -> DataFrame:
    """Apply ``fn`` (an H x W x 3 array -> h x w x 3 array) to every image, recording the new geometry.

    Runs in Arrow batches on the executors. ``fn`` must be picklable; it sees
    one image at a time and its failure fails the job.
    """
    import sys

    from pyspark import cloudpickle

    from tessera.operators import _arrow_images

    # executors may not have this package installed: ship its helpers by value
    cloudpickle.register_pickle_by_value(_arrow_images)
    module = getattr(fn, "__module__", "") or ""
    if module.split(".")[0] == __name__.split(".")[0] and module in sys.modules:
        cloudpickle.register_pickle_by_value(sys.modules[module])

    schema = images.select(*keep).schema
    out_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    out_schema = f"{out_fields}, height int, width int, pixels array<double>"
    cols = list(keep) + ["height", "width", "pixels"]
    mapper = _arrow_images.image_mapper(fn, list(keep))
    return images.select(*cols).mapInArrow(mapper, out_schema)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over ``image_records``; tests compare the jobs above with
# them. Lists are 1-based in DuckDB; draws use the same md5 key as Spark.

_VALID_ROWS = (
    "pixels_chw IS NOT NULL AND len(pixels_chw) = 3 * height * width "
    "AND NOT list_bool_or(list_transform(pixels_chw, lambda v: v IS NULL))"
)


def _draw_sql(stage: str, seed: int = DEFAULT_SEED, epoch: int = 0) -> str:
    return f"('0x' || substr(md5('{seed}:{stage}:{epoch}:' || image_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"


_HWC_SQL = f"""
valid AS (
  SELECT image_id, label, height, width,
         list_transform(range(3 * height * width), lambda i:
             ((pixels_chw[(i % 3) * height * width + i // 3 + 1] % 256) + 256) % 256) AS px
  FROM image_records WHERE {_VALID_ROWS})
"""

CHW_TO_HWC_SQL = """
SELECT image_id, label, height, width,
       list_transform(range(3 * height * width), lambda i: pixels_chw[(i % 3) * height * width + i // 3 + 1]) AS pixels
FROM image_records WHERE pixels_chw IS NOT NULL AND len(pixels_chw) = 3 * height * width"""

WRAP_UINT8_SQL = """
SELECT image_id, list_transform(pixels_chw, lambda v: ((v % 256) + 256) % 256) AS pixels_chw FROM image_records"""

RANDOM_FLIP_SQL = f"""WITH {_HWC_SQL}
SELECT image_id, label, height, width,
       CASE WHEN {_draw_sql('flip_h')} < 0.5
            THEN list_transform(range(len(px)), lambda i:
                 px[((i // 3) // width * width + width - 1 - (i // 3) % width) * 3 + i % 3 + 1])
            ELSE px END AS pixels,
       {_draw_sql('flip_h')} < 0.5 AS flipped_h, false AS flipped_v
FROM valid"""

COLOR_SHIFT_SQL = f"""WITH {_HWC_SQL}
SELECT image_id, label, height, width,
       CASE WHEN {_draw_sql('color_shift')} < 0.5
            THEN list_transform(range(len(px)), lambda i: px[
                 ((CASE WHEN i % 3 = 0 THEN ((((i // 3) // width - 2) % height) + height) % height
                        WHEN i % 3 = 2 THEN ((((i // 3) // width - 3) % height) + height) % height
                        ELSE (i // 3) // width END) * width
                  + (CASE WHEN i % 3 = 1 THEN ((((i // 3) % width + 1) % width) + width) % width
                          ELSE (i // 3) % width END)) * 3 + i % 3 + 1])
            ELSE px END AS pixels,
       {_draw_sql('color_shift')} < 0.5 AS shifted
FROM valid"""

_NORMALIZED = (
    "list_transform(range(len(px)), lambda i: (px[i + 1] / 255 - "
    "CASE i % 3 WHEN 0 THEN 0.4914 WHEN 1 THEN 0.4822 ELSE 0.4465 END::DOUBLE) / "
    "CASE i % 3 WHEN 0 THEN 0.2470 WHEN 1 THEN 0.2435 ELSE 0.2616 END::DOUBLE)"
)

NORMALIZE_SQL = f"""WITH {_HWC_SQL}
SELECT image_id, label, height, width, {_NORMALIZED} AS pixels FROM valid"""

DEFAULT_AUGMENT_SQL = f"""WITH {_HWC_SQL},
flipped AS (
  SELECT image_id, label, height, width, {_draw_sql('flip_h')} < 0.35 AS flipped,
         CASE WHEN {_draw_sql('flip_h')} < 0.35
              THEN list_transform(range(len(px)), lambda i:
                   px[((i // 3) // width * width + width - 1 - (i // 3) % width) * 3 + i % 3 + 1])
              ELSE px END AS px
  FROM valid)
SELECT image_id, label, height, width, {_NORMALIZED} AS pixels, flipped FROM flipped"""

CUSTOM_TRANSFORM_SQL = f"""WITH {_HWC_SQL}
SELECT image_id, label, height, width, list_transform(px, lambda v: 255.0 - v) AS pixels FROM valid"""


def _resample_sql(src: str, n: str, m: str, o: str, tap: str) -> str:
    """One output byte of the one-axis resample, as a DuckDB expression (``tap`` maps ``j`` to a 1-based index)."""
    s = f"({n} / {m})"
    support = f"greatest({s}, 1.0)"
    centre = f"(({o}) + 0.5) * {s}"
    lo = f"greatest(0, floor({centre} - {support})::INTEGER)"
    hi = f"least({n} - 1, ceil({centre} + {support})::INTEGER)"
    weight = f"greatest(0.0, 1.0 - abs(j + 0.5 - {centre}) / {support})"
    total = f"list_reduce(list_transform(range({lo}, {hi} + 1), lambda j: {weight}), lambda a, b: a + b, 0.0)"
    acc = (f"list_reduce(list_transform(range({lo}, {hi} + 1), lambda j: "
           f"floor(0.5 + {float(px.RESAMPLE_ONE)} * {weight} / {total})::BIGINT * {src}[{tap}]), "
           f"lambda a, b: a + b, 0::BIGINT)")
    return f"least(255, floor(({acc} + {px.RESAMPLE_HALF}) / {float(px.RESAMPLE_ONE)}))::INTEGER"


def resize_rows_sql(src: str, height: str, width: str, new_width: int) -> str:
    """DuckDB expression resampling every row of HWC list ``src`` to ``new_width`` columns."""
    mw = int(new_width)
    return (f"list_transform(range({height} * {mw} * 3), lambda q: "
            + _resample_sql(src, width, str(mw), f"(q // 3) % {mw}", f"(((q // 3) // {mw}) * {width} + j) * 3 + q % 3 + 1")
            + ")")


def resize_columns_sql(src: str, height: str, width: int, new_height: int) -> str:
    """DuckDB expression resampling every column of HWC list ``src`` (``width`` columns) to ``new_height`` rows."""
    mw, mh = int(width), int(new_height)
    return (f"list_transform(range({mh} * {mw} * 3), lambda q: "
            + _resample_sql(src, height, str(mh), f"(q // 3) // {mw}", f"(j * {mw} + (q // 3) % {mw}) * 3 + q % 3 + 1")
            + ")")


RESIZE_BILINEAR_SQL = f"""WITH {_HWC_SQL},
wide AS (SELECT *, {resize_rows_sql('px', 'height', 'width', 16)} AS mid FROM valid)
SELECT image_id, label, 16 AS height, 16 AS width, {resize_columns_sql('mid', 'height', 16, 16)} AS pixels FROM wide"""

STANDARDIZE_GEOMETRY_SQL = f"""WITH {_HWC_SQL},
wide AS (SELECT *, CASE WHEN height = 32 AND width = 32 THEN px
                        ELSE {resize_rows_sql('px', 'height', 'width', 32)} END AS mid FROM valid)
SELECT image_id, label, 32 AS height, 32 AS width,
       CASE WHEN height = 32 AND width = 32 THEN px ELSE {resize_columns_sql('mid', 'height', 32, 32)} END AS pixels,
       NOT (height = 32 AND width = 32) AS resized
FROM wide"""

_FLIP_H = ("list_transform(range(len(px)), lambda i: "
           "px[((i // 3) // width * width + width - 1 - (i // 3) % width) * 3 + i % 3 + 1])")
_SHIFT_2_M1_3 = """list_transform(range(len(px)), lambda i: px[
                 ((CASE WHEN i % 3 = 0 THEN ((((i // 3) // width - 2) % height) + height) % height
                        WHEN i % 3 = 2 THEN ((((i // 3) // width - 3) % height) + height) % height
                        ELSE (i // 3) // width END) * width
                  + (CASE WHEN i % 3 = 1 THEN ((((i // 3) % width + 1) % width) + width) % width
                          ELSE (i // 3) % width END)) * 3 + i % 3 + 1])"""

COMPOSE_SQL = f"""WITH {_HWC_SQL},
flipped AS (
  SELECT image_id, label, height, width,
         CASE WHEN {_draw_sql('s1_h')} < 0.5 THEN {_FLIP_H} ELSE px END AS px FROM valid),
shifted AS (
  SELECT image_id, label, height, width,
         CASE WHEN {_draw_sql('s2')} < 0.5 THEN {_SHIFT_2_M1_3} ELSE px END AS px FROM flipped),
wide AS (SELECT *, {resize_rows_sql('px', 'height', 'width', 16)} AS mid FROM shifted),
resized AS (SELECT image_id, label, 16 AS height, 16 AS width, {resize_columns_sql('mid', 'height', 16, 16)} AS px FROM wide)
SELECT image_id, label, height, width, {_NORMALIZED} AS pixels FROM resized"""
