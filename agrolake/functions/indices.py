"""Vegetation indices from red (b4) and near-infrared (b8) reflectance.

Band values are float32 reflectances used unscaled; arithmetic is done in double.
Division follows IEEE 754: ``0/0`` and any NaN operand give NaN, a non-zero value
over zero gives an infinity with the sign of the numerator. Spark's ``/`` raises
on a zero divisor under ANSI mode and ``try_divide`` turns it into NULL, and NaN
compares greater than every number in Spark, so NaN is tested first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan() -> Column:
    return F.lit(float("nan"))


def infinity(sign: int = 1) -> Column:
    return F.lit(float("inf") if sign > 0 else float("-inf"))


# Soil-adjustment constant of SAVI and the near-infrared weight of WDRVI.
SAVI_L = 0.5
WDRVI_ALPHA = 0.1


def band(value: Column) -> Column:
    """A band value as double; a NULL cell counts as no data (NaN)."""
    return F.coalesce(value.cast("double"), nan())


def ieee_divide(num: Column, den: Column) -> Column:
    return (
        F.when(F.isnan(num) | F.isnan(den), nan())
        .when(den == 0, F.when(num == 0, nan()).when(num > 0, infinity(1)).otherwise(infinity(-1)))
        .otherwise(num / den)
    )


def ndvi(b4: Column, b8: Column) -> Column:
    return ieee_divide(b8 - b4, b8 + b4)


def savi(b4: Column, b8: Column) -> Column:
    return ieee_divide((b8 - b4) * F.lit(1.0 + SAVI_L), b8 + b4 + F.lit(SAVI_L))


def wdrvi(b4: Column, b8: Column) -> Column:
    return ieee_divide(F.lit(WDRVI_ALPHA) * b8 - b4, F.lit(WDRVI_ALPHA) * b8 + b4)


def no_nan(value: Column) -> Column:
    """NULL for NaN, so that aggregates skip it (Spark's min/max/avg would not)."""
    return F.when(~F.isnan(value), value)
