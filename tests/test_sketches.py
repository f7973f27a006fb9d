"""Approximate aggregates against exact answers computed from the same panel."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from panelwave.operators.quantiles import _survey, _Target, exact_quantiles
from panelwave.plans import panel_queries as pq
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def incomes(spark, base):
    panel = pq.apply_corrections(spark, base)
    return sorted(r[0] for r in panel.select("iptotni").filter(F.col("iptotni").isNotNull()).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_median_rank_error(spark, folder):
    base = data_dir(folder)
    values = incomes(spark, base)
    (row,) = pq.approx_income_median(spark, base).collect()
    n = len(values)
    assert row["n"] == n
    m = row["median_income"]
    lowest, highest = bisect.bisect_left(values, m) + 1, bisect.bisect_right(values, m)
    middle = (n + 1) / 2
    if lowest <= highest:
        # A data value: distance from the middle rank to the ranks it occupies.
        distance = max(lowest - middle, 0.0, middle - highest)
    else:
        # Between two neighbouring values: its rank lies halfway between theirs.
        distance = abs(highest + 0.5 - middle)
    assert distance <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_split_differs_only_between_the_medians(spark, folder):
    base = data_dir(folder)
    values = incomes(spark, base)
    (exact,) = pq.global_income_median(spark, base).collect()
    (approx,) = pq.approx_income_median(spark, base).collect()
    lo, hi = sorted([exact["median_income"], approx["median_income"]])
    want = {(r["idpers"], r["year"]): (r["iptotni"], r["income_level"]) for r in pq.income_median_split(spark, base).collect()}
    got = {(r["idpers"], r["year"]): r["income_level"] for r in pq.approx_income_split(spark, base).collect()}
    assert set(got) == set(want)
    differing = 0
    for key, (income, label) in want.items():
        if got[key] != label:
            differing += 1
            assert income is not None and lo <= income <= hi
    assert differing <= 0.001 * len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_persons(spark, folder):
    base = data_dir(folder)
    panel = pq.current_panel(spark, base)
    exact = {
        (r["canton"], r["year"]): (r["persons"], r["rows"])
        for r in panel.groupBy("canton", "year")
        .agg(F.count_distinct("idpers").alias("persons"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    got = {(r["canton"], r["year"]): (r["persons"], r["rows"]) for r in pq.approx_persons_by_canton_year(spark, base).collect()}
    assert set(got) == set(exact)
    misses = 0
    for key, (persons, rows) in exact.items():
        assert got[key][1] == rows
        misses += abs(got[key][0] - persons) > 0.02 * persons
    # The bound holds per group with probability 0.95; a rare register collision may miss it.
    assert misses <= 0.05 * len(exact)


def test_exact_quantiles_with_a_hot_value(spark):
    # A third of the rows share one value; the rest spread out, with nulls and repeats.
    values = [7.0] * 400 + [float(v % 97) * 1.5 for v in range(800)] + [None] * 25 + [1e12, -3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    clean = sorted(v for v in values if v is not None)
    n = len(clean)

    def linear(p):
        pos = p * (n - 1)
        i = int(pos)
        j = min(i + 1, n - 1)
        return clean[i] + (pos - i) * (clean[j] - clean[i])

    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    # Tiny buckets and collect limit force several refinement passes.
    got = exact_quantiles(df, "v", probs, buckets=4)[()]
    for p in probs:
        assert got[p] == pytest.approx(linear(p), rel=1e-12, abs=1e-12), p


def test_exact_quantiles_of_values_of_every_magnitude(spark):
    near = [1.0 + k * 2.0**-52 for k in range(60)]
    values = [s * 10.0**e for e in range(-300, 301, 12) for s in (-1, 1)] + near + [0.0] * 5 + [5e-324, -5e-324]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.6, 0.75, 1.0]
    got = exact_quantiles(df, "v", probs, buckets=64)[()]
    ordered = sorted(values)
    for p in probs:
        k, w = int(p * (len(values) - 1)), p * (len(values) - 1) % 1
        a, b = ordered[k], ordered[min(k + 1, len(values) - 1)]
        assert got[p] == (a if w == 0 else (1 - w) * a + w * b)


def test_one_pass_narrows_the_ranges_of_all_groups(spark):
    """Values on both sides of zero, as residuals are, need no pass that only tells them by sign and magnitude."""
    data = spark.range(-5000, 5001).select((F.col("id") % 2 == 0).alias("g"), (F.col("id") / 1000.0).alias("_v"))
    extent = {True: (5001, -5.0, 5.0), False: (5000, -4.999, 4.999)}
    targets = [_Target(k, (g,), n * 3 // 4, lo, hi, 0, n) for k, (g, (n, lo, hi)) in enumerate(extent.items())]
    _survey(data, ["g"], targets, 1024)
    for t in targets:
        assert t.lo <= 2.5 <= t.hi + 0.01 and t.hi / t.lo < 1.1 and t.below <= t.rank < t.below + t.size
