"""Ratios and rounding as the dashboard defines them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * n / d`` when ``d > 0``, else 0.

    A zero or NULL denominator gives 0, while a positive denominator over a
    NULL numerator stays NULL; ``coalesce(try_divide(...), 0)`` would differ.
    """
    value = numerator.cast("double") / denominator.cast("double")
    if scale != 1.0:
        value = F.lit(float(scale)) * value
    return F.when(denominator > 0, value).otherwise(F.lit(0.0))


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``n / d`` as a double, NULL when ``d`` is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def rounded_mean(total: Column, count: Column, digits: int = 2) -> Column:
    """Exact mean of integers rounded half up: decimal division, then ``round``.

    Dividing as decimals keeps 41 / 40 = 1.025 exact, so it rounds to 1.03.
    """
    mean = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.round(mean, digits).cast("double")
