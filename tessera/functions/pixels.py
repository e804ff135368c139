"""Pixel layout and image transforms as Spark array expressions.

Images are flat integer arrays plus ``height`` and ``width`` columns. On the
wire and in shards they are planar (CHW: all red rows, then green, then
blue); inside the jobs they are interleaved (HWC: a pixel's three channels
together). For HWC index ``i``: ``c = i % 3``, ``x = (i div 3) % W`` and
``y = (i div 3) div W``.

Index maps read with ``get``, which gives NULL out of bounds: Catalyst may
evaluate a projection before the filter that excludes malformed rows, and
such rows must not fail the job.

Every transform here reads its input array by index inside a lambda. If the
input is itself a computed expression, Catalyst would inline it into the
lambda and recompute it for every element, so each transform first binds its
input once with :func:`bind`.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fixed-point precision of the resampling weights (2^22) and its rounding half (2^21).
RESAMPLE_ONE = 4194304
RESAMPLE_HALF = 2097152


def bind(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and hand the value to ``body``."""
    return F.transform(F.array(expr), body).getItem(0)


def idiv(a: Column, b) -> Column:
    """Integer division of non-negative values, as INT."""
    return F.floor(a / b).cast("int")


def hwc_source_of_chw(i: Column, height: Column, width: Column) -> Column:
    """Planar index holding the value for HWC index ``i``."""
    return (i % 3) * (height * width) + idiv(i, 3)


def chw_to_hwc(chw: Column, height: Column, width: Column) -> Column:
    """Reorder planar pixels to interleaved order; values are not changed."""
    return bind(chw, lambda a: F.transform(a, lambda _, i: F.get(a, hwc_source_of_chw(i, height, width))))


def hwc_to_chw(hwc: Column, height: Column, width: Column) -> Column:
    """Reorder interleaved pixels back to planar order."""
    hw = height * width
    return bind(hwc, lambda a: F.transform(a, lambda _, j: F.get(a, (j % hw) * 3 + idiv(j, hw))))


def wrap_uint8(values: Column) -> Column:
    """Wrap integers into 0-255 the way an unsigned-byte cast does (-1 -> 255, 256 -> 0)."""
    return F.transform(values, lambda v: F.pmod(v, F.lit(256)))


def flip(hwc: Column, height: Column, width: Column, horizontal: Column, vertical: Column) -> Column:
    """Mirror left-right when ``horizontal`` and top-bottom when ``vertical`` (boolean columns)."""

    def remap(a: Column) -> Column:
        def source(i: Column) -> Column:
            c = i % 3
            p = idiv(i, 3)
            x = p % width
            y = idiv(p, width)
            sx = F.when(horizontal, width - 1 - x).otherwise(x)
            sy = F.when(vertical, height - 1 - y).otherwise(y)
            return (sy * width + sx) * 3 + c

        return F.transform(a, lambda _, i: F.get(a, source(i)))

    return F.when(horizontal | vertical, bind(hwc, remap)).otherwise(hwc)


def roll_channels(hwc: Column, height: Column, width: Column, shift: Sequence[int]) -> Column:
    """Roll red and blue down by ``shift[0]`` and ``shift[2]`` rows and green right by ``shift[1]`` columns, with wrap-around."""
    r, g, b = (int(s) for s in shift)

    def remap(a: Column) -> Column:
        def source(i: Column) -> Column:
            c = i % 3
            p = idiv(i, 3)
            x = p % width
            y = idiv(p, width)
            sy = F.when(c == 0, F.pmod(y - r, height)).when(c == 2, F.pmod(y - b, height)).otherwise(y)
            sx = F.when(c == 1, F.pmod(x - g, width)).otherwise(x)
            return (sy * width + sx) * 3 + c

        return F.transform(a, lambda _, i: F.get(a, source(i)))

    return bind(hwc, remap)


def normalize(hwc: Column, mean: Sequence[float], std: Sequence[float]) -> Column:
    """(v / 255 - mean[c]) / std[c] per channel, as doubles."""
    m = [float(x) for x in mean]
    s = [float(x) for x in std]

    def channel(c: Column, values: Sequence[float]) -> Column:
        return F.when(c == 0, F.lit(values[0])).when(c == 1, F.lit(values[1])).otherwise(F.lit(values[2]))

    return F.transform(hwc, lambda v, i: (v / F.lit(255.0) - channel(i % 3, m)) / channel(i % 3, s))
