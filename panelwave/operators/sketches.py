"""Approximate aggregates for panels too large for exact answers to pay off.

Both are mergeable sketches computed as ordinary aggregates, so they combine
map-side and never hold a group's values in one place:
``percentile_approx`` (a Greenwald-Khanna summary with relative rank error
``1 / accuracy``) and ``approx_count_distinct`` (HyperLogLog++ with relative
standard deviation ``rsd``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_median(df: DataFrame, value: str, rank_error: float = 0.001) -> DataFrame:
    """One row: a median whose rank is within ``rank_error n`` of the middle, and the exact count ``n``.

    The middle rank ``(n + 1) / 2`` falls between two values when ``n`` is
    even, so the sketch is asked for two probabilities a tenth of the allowed
    error apart and their mean is returned: for small ``n`` the sketch is
    exact and this is the textbook median, for large ``n`` both values lie
    within ``rank_error n`` ranks of the middle and so does their mean.
    """
    accuracy = int(round(2.0 / rank_error))
    data = df.filter(F.col(value).isNotNull())
    probs = F.array(F.lit(0.5), F.lit(0.5 + rank_error / 10.0))
    return data.agg(
        F.percentile_approx(F.col(value).cast("double"), probs, F.lit(accuracy)).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    ).select(((F.col("_q")[0] + F.col("_q")[1]) / F.lit(2.0)).alias("median_income"), "n")


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.005) -> DataFrame:
    """Per group: estimated distinct ``value`` count (``persons``) and the exact row count."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd).alias("persons"), F.count(F.lit(1)).alias("rows")
    )
