"""Compute the six report measures in three steps so that minute rows are scanned only once.

Minute rows are aggregated to partial totals, which can be merged any number of times. Only the
final totals are divided and rounded. Sums use decimals, so results don't depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ADDITIVE_TOTALS = (
    "minutes",
    "rated_minutes",
    "audience_sum",
    "share_minutes",
    "share_sum",
)


def minute_totals() -> list[Column]:
    """Return expressions that aggregate minute rows into partial totals."""
    return [
        F.count("*").alias("minutes"),
        F.count("average_audience").alias("rated_minutes"),
        F.sum("average_audience").alias("audience_sum"),
        F.count("share").alias("share_minutes"),
        F.sum("share").alias("share_sum"),
        F.max("average_audience").alias("audience_max"),
    ]


def merged_totals() -> list[Column]:
    """Return expressions that roll up partial totals to a coarser grain."""
    sums = [F.sum(name).alias(name) for name in _ADDITIVE_TOTALS]
    return [*sums, F.max("audience_max").alias("audience_max")]


def round_ratio(
    numerator: Column, denominator: Column | int, digits: int = 18
) -> Column:
    """Divide and round half away from zero to two decimal places; null for a zero denominator."""
    # Spark reduces the scale to 6 when dividing a 38-digit sum, which would cause double rounding.
    quotient = F.try_divide(numerator.cast("decimal(28,4)"), F.lit(denominator))
    return quotient.cast(f"decimal({digits},2)")


def report_measures() -> list[Column]:
    """Compute the published measures from final totals. Partially aired minutes count in full."""
    rated_minutes = F.col("rated_minutes")
    audience_sum = F.col("audience_sum")
    return [
        round_ratio(F.col("minutes"), 60).alias("broadcast_hours"),
        round_ratio(audience_sum, rated_minutes).alias("audience_avg"),
        F.col("audience_max"),
        round_ratio(audience_sum, 60, digits=28).alias("viewer_hours"),
        round_ratio(F.nullifzero(rated_minutes), 60).alias("hours_with_audience"),
        round_ratio(F.col("share_sum"), F.col("share_minutes")).alias("share_avg"),
    ]


def viewer_hours(audience_sum: Column) -> Column:
    """Convert a sum of per-minute audiences to unrounded viewer hours, in thousands."""
    return audience_sum.cast("double") / 60


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null for a zero or null denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
