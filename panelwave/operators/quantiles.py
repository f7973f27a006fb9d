"""Exact quantiles without gathering a group into one buffer.

Spark's exact ``percentile``/``median`` keep every distinct value of a group
in a single aggregation buffer, which does not survive billions of incomes.
``exact_quantiles`` instead selects order statistics by refinement:

1. one aggregate gives each group's count, minimum and maximum;
2. each pass cuts the current value range of every wanted rank into buckets
   and counts rows per bucket (a partial aggregate, so the shuffle carries at
   most ``buckets`` rows per map task); the bucket holding the rank becomes the
   new range, tightened to the bucket's own minimum and maximum;
3. a rank is found once its range holds a single value.

Every pass is a Spark job over the data; only bucket counts reach the driver.
The first pass uses one scale for all groups, so no row is compared with any
range.  While a range spans orders of magnitude its buckets are then equal on a
signed logarithmic scale, later on a linear one.  The two ends of a range never share
a bucket, so every pass narrows it and the search ends for any data, and a
value repeated in a third of all rows costs nothing extra.
Infinite values and NaN, which counts as larger than all others, are counted
apart and never enter the search.  Quantiles use linear interpolation between
order statistics: the p-quantile of n sorted values sits at 1-based position
``1 + p (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OFFSET = 1100.0  # more than the binary order of magnitude of the smallest double


@dataclass
class _Target:
    tid: int
    group: tuple
    rank: int  # 0-based rank within the whole group
    lo: float
    hi: float
    below: int  # rows of the group strictly below ``lo`` (rank offset)
    size: int  # rows of the group inside [lo, hi]
    value: float | None = None


def _group_match(by: Sequence[str], group: tuple):
    cond = F.lit(True)
    for name, value in zip(by, group):
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return cond


def _in_range(t: _Target):
    return (F.col("_v") >= F.lit(t.lo)) & (F.col("_v") <= F.lit(t.hi))


def _tagged(data: DataFrame, targets: list[_Target], by: Sequence[str], bucket_expr) -> DataFrame:
    """Rows ``(t, _v)`` whose value lies in the range of a target of their group, ``t`` = (tid, bucket).

    The ranges of one group must not overlap, so that no row belongs to two
    targets and rows are neither multiplied nor compared again.
    """
    conds = [_group_match(by, t.group) & _in_range(t) for t in targets]
    bucket = F.coalesce(*[
        F.when(cond, F.struct(F.lit(t.tid).alias("tid"), bucket_expr(t).alias("b"))) for cond, t in zip(conds, targets)
    ])
    # After the first pass the ranges are narrow: drop the rows outside all
    # of them with plain comparisons before anything is built per row.
    inside = conds[0]
    for cond in conds[1:]:
        inside = inside | cond
    return data.filter(inside).select(bucket.alias("t"), "_v")


def _is_wide(lo: float, hi: float) -> bool:
    """Whether equal buckets from ``lo`` to ``hi`` would be far too wide for the smaller values."""
    return lo <= 0 <= hi or max(lo / hi, hi / lo) > 2


def _signed_log(c: Column) -> Column:
    """A scale that grows with the value and with its order of magnitude, on either side of zero."""
    return F.when(c == 0, 0.0).otherwise(F.signum(c) * (F.log2(F.abs(c)) + _OFFSET))


def _place(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    """The bucket of ``v`` among equal ones from ``lo`` to ``hi``."""
    scaled = F.floor((v - lo) / (hi - lo) * F.lit(float(buckets)))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1)).cast("long")


def _bucket(buckets: int):
    def expr(t: _Target) -> Column:
        if t.hi <= t.lo:
            return F.lit(0).cast("long")
        v, lo, hi = F.col("_v"), F.lit(t.lo), F.lit(t.hi)
        if _is_wide(t.lo, t.hi):
            v, lo, hi = _signed_log(v), _signed_log(lo), _signed_log(hi)
        return _place(v, lo, hi, buckets)

    return expr


def _narrow(t: _Target, counts: list) -> None:
    """Make the bucket that holds the wanted rank the new range; ``counts`` are in order."""
    acc = t.below
    for r in counts:
        if acc + r["n"] > t.rank:
            t.below, t.size, t.lo, t.hi = acc, r["n"], r["lo"], r["hi"]
            if t.lo == t.hi:
                t.value = t.lo
            break
        acc += r["n"]


def _survey(data: DataFrame, by: Sequence[str], targets: list[_Target], buckets: int) -> None:
    """Narrow the whole ranges of all groups on one scale.

    It resolves the twenty binary orders of magnitude below the largest value on
    either side of zero, where nearly all values lie.
    """
    lo, hi = min(t.lo for t in targets), max(t.hi for t in targets)
    unit = max(abs(lo), abs(hi)) / 2**20
    if not unit:
        return

    def scale(c: Column) -> Column:
        return F.signum(c) * F.log2(F.abs(c) / unit + 1) if _is_wide(lo, hi) else c

    per_group = max(2, buckets // len({t.group for t in targets}))
    place = _place(scale(F.col("_v")), scale(F.lit(lo)), scale(F.lit(hi)), per_group)
    rows = (
        data.groupBy(*by, place.alias("_b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
        .collect()
    )
    counts: dict[tuple, list] = {}
    for r in sorted(rows, key=lambda r: r["_b"]):
        counts.setdefault(tuple(r[c] for c in by), []).append(r)
    for t in targets:
        _narrow(t, counts[t.group])


def _probes(targets: list[_Target]) -> list[tuple[_Target, list[_Target]]]:
    """Targets of one group with the same value range share one probe of the data.

    The first pass looks at every group's whole range, so all quantiles of a
    group (and both neighbours of an interpolated rank) read one set of
    bucket counts instead of one set each.  Later ranges come from different
    buckets, so the ranges of a group are either the same or apart.
    """
    shared: dict[tuple, list[_Target]] = {}
    for t in targets:
        shared.setdefault((t.group, t.lo, t.hi), []).append(t)
    return [
        (_Target(pid, group, 0, lo, hi, 0, 0), members) for pid, ((group, lo, hi), members) in enumerate(shared.items())
    ]


def _refine(data: DataFrame, by: Sequence[str], targets: list[_Target], buckets: int) -> None:
    probes = _probes(targets)
    # Bucket counts of all probes together stay within ``buckets`` rows.
    per_probe = max(2, buckets // len(probes))
    rows = (
        _tagged(data, [p for p, _ in probes], by, _bucket(per_probe))
        .groupBy(F.col("t.tid").alias("tid"), F.col("t.b").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
        .collect()
    )
    per_probe_rows: dict[int, list] = {}
    for r in rows:
        per_probe_rows.setdefault(r["tid"], []).append(r)
    for probe, members in probes:
        counts = sorted(per_probe_rows.get(probe.tid, []), key=lambda r: r["b"])
        for t in members:
            _narrow(t, counts)


def _extent(data: DataFrame, by: Sequence[str]) -> dict[tuple, tuple[int, float, float]]:
    """Count, minimum and maximum of ``_v`` per group."""
    rows = data.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).collect()
    return {tuple(r[c] for c in by): (r["_n"], r["_lo"], r["_hi"]) for r in rows}


def order_statistics(
    df: DataFrame,
    value: str,
    ranks: dict[tuple, Sequence[int]],
    by: Sequence[str] = (),
    stats: dict[tuple, tuple[int, float, float]] | None = None,
    buckets: int = 4096,
) -> dict[tuple[tuple, int], float]:
    """Exact 0-based order statistics of ``value`` per group.

    ``ranks`` maps a group key tuple (values of ``by``) to the ranks wanted.
    ``stats`` may pass each group's ``(count, min, max)`` when already known.
    Nulls are ignored.  ``by`` should have few groups: their keys and counts
    are handled on the driver.
    """
    data = df.select(*by, F.col(value).cast(T.DoubleType()).alias("_v")).filter(F.col("_v").isNotNull())
    stats = stats or _extent(data, by)
    below: dict[tuple, int] = {}
    found: dict[tuple[tuple, int], float] = {}
    if not all(math.isfinite(x) for _, lo, hi in stats.values() for x in (lo, hi)):
        finite = F.abs("_v") < math.inf
        rows = data.groupBy(*by).agg(
            F.count_if(F.col("_v") == -math.inf).alias("_low"), F.count_if(finite).alias("_n"), F.count_if(F.col("_v") == math.inf).alias("_high"),
            F.min(F.when(finite, F.col("_v"))).alias("_lo"), F.max(F.when(finite, F.col("_v"))).alias("_hi"),
        ).collect()
        stats = {}
        for r in rows:
            group = tuple(r[c] for c in by)
            below[group], stats[group] = r["_low"], (r["_n"], r["_lo"], r["_hi"])
            for k in ranks.get(group, ()):
                if k < r["_low"]:
                    found[group, k] = -math.inf
                elif k >= r["_low"] + r["_n"]:
                    found[group, k] = math.inf if k < r["_low"] + r["_n"] + r["_high"] else math.nan
        data = data.filter(finite)
    targets: list[_Target] = []
    for group, wanted in ranks.items():
        if group not in stats:
            continue
        n, lo, hi = stats[group]
        for k in sorted({k - below.get(group, 0) for k in wanted}):
            if 0 <= k < n:
                t = _Target(len(targets), group, k, lo, hi, 0, n)
                if lo == hi:
                    t.value = lo
                targets.append(t)
    ranked = [(t, t.rank + below.get(t.group, 0)) for t in targets]
    if wide := [t for t in targets if t.value is None]:
        _survey(data, by, wide, buckets)
    while open_targets := [t for t in targets if t.value is None]:
        _refine(data, by, open_targets, buckets)
    return found | {(t.group, rank): t.value for t, rank in ranked}


def quantile_ranks(n: int, p: float) -> tuple[int, int, float]:
    """0-based ranks and weight of the linear-interpolation p-quantile of n values."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    buckets: int = 4096,
    counts: dict[tuple, int] | None = None,
    stats: dict[tuple, tuple[int, float, float]] | None = None,
) -> dict[tuple, dict[float, float | None]]:
    """Linear-interpolation quantiles of ``value`` per group of ``by``.

    Returns ``{group: {p: quantile}}``; a group with no non-null value is absent.
    When ``counts`` is given it receives each group's number of non-null values.
    ``stats`` may pass each group's ``(count, min, max)`` of the non-null
    values when the caller has them already, saving one pass.
    """
    data = df.select(*by, F.col(value).cast(T.DoubleType()).alias("_v")).filter(F.col("_v").isNotNull())
    stats = stats or _extent(data, by)
    if counts is not None:
        counts.update({g: s[0] for g, s in stats.items()})
    ranks: dict[tuple, list[int]] = {}
    for group, (n, _, _) in stats.items():
        for p in probs:
            lo, hi, _ = quantile_ranks(n, p)
            ranks.setdefault(group, []).extend([lo, hi])
    values = order_statistics(data, "_v", ranks, by, stats, buckets)
    out: dict[tuple, dict[float, float | None]] = {}
    for group, (n, _, _) in stats.items():
        out[group] = {}
        for p in probs:
            lo, hi, w = quantile_ranks(n, p)
            a, b = values[(group, lo)], values[(group, hi)]
            out[group][p] = a if w == 0 else (1 - w) * a + w * b
    return out


def exact_median(df: DataFrame, value: str, **kwargs) -> tuple[float | None, int]:
    """Pooled median of the non-null values (mean of the two middle values) and their count."""
    counts: dict[tuple, int] = {}
    q = exact_quantiles(df, value, [0.5], counts=counts, **kwargs)
    if () not in q:
        return None, 0
    return q[()][0.5], counts[()]
