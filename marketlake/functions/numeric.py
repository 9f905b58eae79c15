"""Numeric helpers for percentages and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 x numerator / denominator rounded half up; null when the denominator is 0 or null."""
    return F.round(F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double")), places)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator, unrounded; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def volume(col_high: str = "high_price_volume", col_low: str = "low_price_volume") -> Column:
    """Both sides' volume with a missing side counted as 0."""
    return F.coalesce(F.col(col_high), F.lit(0)) + F.coalesce(F.col(col_low), F.lit(0))
