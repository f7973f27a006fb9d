"""Descriptive aggregates: group profiles, histograms and level summaries.

All of them are ``groupBy`` aggregates, so Spark combines rows map-side
before the shuffle and only one row per group and map task crosses the
network; a group holding a third of all rows costs no more than a small one.
Where a whole-table constant is needed (histogram edges), it is a single
aggregate row read back as literals, never a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.operators.quantiles import exact_quantiles


def group_profile(
    df: DataFrame,
    keys: Sequence[str],
    outcome: str,
    mean_name: str,
    count_name: str | None = None,
) -> DataFrame:
    """Row count ``n``, mean of the non-null outcome and (optionally) its count per group.

    A null key is its own group; a group without any non-null outcome has a
    null mean.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.col(outcome).cast("double")).alias(mean_name)]
    if count_name:
        aggs.append(F.count(F.col(outcome)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def clip_points(df: DataFrame, x: str, y: str, x_limits, y_limits) -> DataFrame:
    """Rows whose ``x`` and ``y`` lie inside the inclusive limits (nulls leave)."""
    (x_lo, x_hi), (y_lo, y_hi) = x_limits, y_limits
    return df.filter(F.col(x).between(x_lo, x_hi) & F.col(y).between(y_lo, y_hi))


def entity_mean(df: DataFrame, entity: str, value: str, mean_name: str) -> DataFrame:
    """One row per entity: mean of the non-null values, row count and answer count."""
    return df.groupBy(entity).agg(
        F.avg(F.col(value).cast("double")).alias(mean_name),
        F.count(F.lit(1)).alias("n_waves"),
        F.count(F.col(value)).alias("n_answers"),
    )


def histogram(df: DataFrame, x: str, by: Sequence[str] = (), bins: int = 30) -> DataFrame:
    """Equal-width, right-closed bins shared by all facets of ``by``.

    Bin ``k`` (0-based) is centred on ``min + k w`` with ``w = (max - min) /
    (bins - 1)``, so the extremes sit in the middle of the first and last
    bins.  Every facet present gets every bin, empty ones with ``n = 0``; a
    zero range gives a single bin.  Returns ``(*by, bin, lower, upper, n)``.
    """
    data = df.select(*by, F.col(x).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    stats = data.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    schema = T.StructType(
        [df.schema[c] for c in by]
        + [
            T.StructField("bin", T.IntegerType()),
            T.StructField("lower", T.DoubleType()),
            T.StructField("upper", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
    )
    if stats is None or stats["lo"] is None:
        return df.sparkSession.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    rng = hi - lo
    n_bins = bins if rng > 0 else 1
    if rng > 0:
        raw = F.ceil((F.lit(2.0) * (F.col("_x") - F.lit(lo)) * F.lit(float(bins - 1)) - F.lit(rng)) / F.lit(2.0 * rng))
        bin_col = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    else:
        bin_col = F.lit(0)
    counts = data.groupBy(*by, bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    facets = data.select(*by).distinct() if by else df.sparkSession.range(1).select()
    grid = facets.select(*by, F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    cond = [grid[c].eqNullSafe(counts[c]) for c in by] + [grid["bin"] == counts["bin"]]
    joined = grid.join(counts, cond, "left")
    width = rng / (bins - 1) if rng > 0 else 0.0
    return joined.select(
        *[grid[c] for c in by],
        grid["bin"].cast("int").alias("bin"),
        (F.lit(lo) + (grid["bin"] - F.lit(0.5)) * F.lit(width)).alias("lower")
        if rng > 0
        else F.lit(lo).alias("lower"),
        (F.lit(lo) + (grid["bin"] + F.lit(0.5)) * F.lit(width)).alias("upper")
        if rng > 0
        else F.lit(lo).alias("upper"),
        F.coalesce(counts["n"], F.lit(0)).cast("long").alias("n"),
    )


def summarize_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and percentage of every level of ``cols``, plus one null-level row each.

    ``pct`` is the level's share of the variable's non-null rows, in percent;
    the null row carries the null count (0 if none) and a null ``pct``.
    Returns ``(variable, level, n, pct)``.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("level")) for c in cols])
        ).alias("_p")
    ).select("_p.variable", "_p.level")
    counts = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    zero_nulls = spark.createDataFrame(
        [(c, None, 0) for c in cols], "variable string, level string, n long"
    )
    merged = counts.unionByName(zero_nulls).groupBy("variable", "level").agg(F.sum("n").alias("n"))
    per_var = Window.partitionBy("variable")
    valid_total = F.sum(F.when(F.col("level").isNotNull(), F.col("n"))).over(per_var)
    return merged.select(
        "variable",
        "level",
        F.col("n").cast("long").alias("n"),
        F.when(F.col("level").isNotNull(), F.lit(100.0) * F.col("n") / valid_total).alias("pct"),
    )


def summarize_numeric(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """Missing count, mean, sample SD, extremes and quartiles of numeric columns.

    ``cols`` maps an output variable name to its column expression.
    Quartiles interpolate linearly between order statistics and are found by
    :func:`exact_quantiles`, which never gathers a variable into one buffer.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("variable"), c.cast("double").alias("value")) for name, c in cols.items()])
        ).alias("_p")
    ).select("_p.variable", "_p.value")
    # One aggregate gives the moments and each variable's count and extremes,
    # which the quantile search then reuses instead of a pass of its own.
    moments = long.groupBy("variable").agg(
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_missing"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ).collect()
    stats = {(r["variable"],): (r["n"], r["min"], r["max"]) for r in moments if r["n"] > 0}
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["variable"], stats=stats)
    rows = []
    for r in moments:
        quart = q.get((r["variable"],), {})
        sd = r["sd"] if r["sd"] is not None and not math.isnan(r["sd"]) else None
        rows.append(
            (r["variable"], r["n_missing"], r["mean"], sd, r["min"], quart.get(0.25), quart.get(0.5), quart.get(0.75), r["max"])
        )
    return df.sparkSession.createDataFrame(
        rows,
        "variable string, n_missing long, mean double, sd double, min double, q1 double, median double, q3 double, max double",
    )
