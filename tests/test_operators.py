"""Operators on small hand-built rows, odd rows included, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from panelwave.functions.recode import classify, harmonize_item, median_split, sentinel_to_null
from panelwave.operators.columns import all_of, drop_columns, ends_with, matches, patch_cells, resolve, select_columns, starts_with
from panelwave.operators.describe import histogram
from panelwave.operators.panel import apply_corrections, build_histories, latest_per_key
from panelwave.operators.quantiles import order_statistics

T0 = dt.datetime(2020, 1, 1)


def test_latest_per_key_resolves_ties_and_collapses_copies(spark):
    rows = [
        # (id, year, delivered_at, delivery_id, value)
        (1, 2000, T0, 10, 5),
        (1, 2000, T0, 10, 5),  # exact copy
        (1, 2000, T0 + dt.timedelta(days=1), 11, 7),  # later delivery wins
        (2, 2000, T0, 12, 3),
        (2, 2000, T0, 13, 4),  # same time, higher delivery id wins
        (3, 2001, T0, 14, None),  # null value kept as it is
    ]
    # A hot key: one person-year delivered many times over.
    rows += [(4, 2002, T0 + dt.timedelta(hours=h), 100 + h, h) for h in range(300)]
    df = spark.createDataFrame(rows, "id long, year int, delivered_at timestamp, delivery_id long, value int")
    got = {(r["id"], r["year"]): (r["delivery_id"], r["value"]) for r in latest_per_key(df, ["id", "year"], ["delivered_at", "delivery_id"]).collect()}
    assert got == {(1, 2000): (11, 7), (2, 2000): (13, 4), (3, 2001): (14, None), (4, 2002): (399, 299)}


def brute_force_history(rows, min_rows=3):
    """Plain-Python person history: fills, running sum, flag, parenthood and event year."""
    by_person: dict[int, list] = {}
    for r in rows:
        by_person.setdefault(r[0], []).append(r)
    out = {}
    for pid, prs in by_person.items():
        if len(prs) < min_rows:
            continue
        prs.sort(key=lambda r: r[1])
        last = None
        kept = []
        for _, year, ownkid, nbb in prs:
            if ownkid is not None and ownkid >= 0:
                last = ownkid
            if last is not None:
                kept.append((year, last, nbb))
        total = 0
        flags = []
        for year, filled, nbb in kept:
            total += filled
            flag = 1 if total == 1 and nbb == 1 else (None if total == 1 and nbb is None else 0)
            flags.append((year, filled, total, flag, "has_children" if total >= 1 else "no_children"))
        flagged_years = [f[0] for f in flags if f[3] == 1]
        for year, filled, total, flag, state in flags:
            after = [y for y in flagged_years if y >= year]
            before = [y for y in flagged_years if y < year]
            event = min(after) if after else (max(before) if before else None)
            out[(pid, year)] = (filled, total, flag, state, event, None if event is None else year - event)
    return out


def test_histories_match_a_plain_python_walk(spark):
    rows = [
        # (idpers, year, ownkid, nbb_)
        (1, 2000, 0, 0), (1, 2001, 0, 0), (1, 2003, 1, 1), (1, 2004, 1, 0), (1, 2005, 2, 1),  # gap, then a child
        (2, 2000, -1, None), (2, 2001, 0, 0), (2, 2002, 2, 1), (2, 2003, 2, 0),  # leading unknown, 0 to 2 jump
        (3, 2000, 1, 1), (3, 2001, 0, 0), (3, 2002, 0, 0), (3, 2003, 0, 1),  # counts 1, 0, 0 keep the sum at 1
        (4, 2000, 0, 0), (4, 2001, 1, None), (4, 2002, 1, 0),  # confirmation unknown
        (5, 2000, 0, 0), (5, 2001, 1, 1),  # too few rows
        (6, 2000, None, 0), (6, 2001, -3, 0), (6, 2002, None, 1),  # never a known count
    ]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "idpers long, year int, ownkid int, nbb_ int").repartition(3)
    hist = build_histories(df, "idpers", "year", 3)
    got = {
        (r["idpers"], r["year"]): (r["ownkid_new"], r["running_sum"], r["first_child"], r["parenthood"], r["event_year"], r["years_since_first_child"])
        for r in hist.collect()
    }
    assert got == brute_force_history(rows)


def test_corrections_latest_entry_wins_by_year_age_or_all_years(spark):
    panel = spark.createDataFrame(
        [(1, 2000, 30, 1, 0), (1, 2001, 31, 1, 0), (1, 2002, 32, 1, 1), (2, 2000, 24, 2, 0), (2, 2001, 25, 2, 0)],
        "idpers long, year int, age int, sex int, ownkid int",
    )
    fixes = spark.createDataFrame(
        [
            (1, 1, None, None, "sex", 2, T0),  # all of person 1's rows
            (2, 1, None, None, "sex", 1, T0 + dt.timedelta(days=1)),  # entered again later: wins
            (3, 2, None, 24, "ownkid", 1, T0),  # person 2 at age 24 only
            (4, 2, 2001, None, "ownkid", 3, T0),  # person 2 in 2001 only
            (5, 9, 2000, None, "sex", 2, T0),  # names a person-year that has no row
            (6, 1, 2002, None, "civsta", 5, T0),  # a variable that is not corrected here
        ],
        "correction_id long, idpers long, year int, age int, variable string, new_value int, entered_at timestamp",
    )
    got = {(r["idpers"], r["year"]): (r["sex"], r["ownkid"], r["n_corrected"]) for r in apply_corrections(panel, fixes, ["sex", "ownkid"]).collect()}
    assert got == {
        (1, 2000): (1, 0, 1),
        (1, 2001): (1, 0, 1),
        (1, 2002): (1, 1, 1),
        (2, 2000): (2, 1, 1),
        (2, 2001): (2, 3, 1),
    }


def test_histogram_bins_and_totals(spark):
    values = [1.0, 2.0, 2.0, 3.5, 10.0, None]
    df = spark.createDataFrame([(v, "a" if i % 2 else "b") for i, v in enumerate(values)], "x double, g string")
    out = histogram(df, "x", ["g"], bins=30).collect()
    lo, hi = 1.0, 10.0
    w = (hi - lo) / 29
    assert len(out) == 60
    assert sum(r["n"] for r in out) == 5
    for r in out:
        assert r["lower"] == pytest.approx(lo + (r["bin"] - 0.5) * w)
        assert r["upper"] == pytest.approx(lo + (r["bin"] + 0.5) * w)
    for v in [x for x in values if x is not None]:
        k = math.ceil((2 * (v - lo) * 29 - (hi - lo)) / (2 * (hi - lo)))
        assert any(r["bin"] == k and r["lower"] < v <= r["upper"] + 1e-12 for r in out)
    single = histogram(spark.createDataFrame([(4.0,), (4.0,)], "x double"), "x").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["n"]) for r in single] == [(0, 4.0, 4.0, 2)]


def test_recodes_keep_missing_tests_missing(spark):
    df = spark.createDataFrame(
        [(1999, 1, None), (2002, None, 3), (2002, -2, 3), (2003, 3, 2), (2010, 1, 1), (2010, None, None), (2010, 2, 3)],
        "year int, old int, new int",
    )
    sleep = [r[0] for r in df.select(harmonize_item(F.col("year"), F.col("old"), F.col("new"), 1999, 2004)).collect()]
    assert sleep == ["yes", None, None, "yes", "no", None, "yes"]
    values = spark.createDataFrame([(6,), (5,), (0,), (-1,), (None,)], "p int")
    ideology = classify(
        [(F.col("p") > 5, "right_wing"), ((F.col("p") < 5) & (F.col("p") >= 0), "left_wing"), (F.col("p") == 5, "Neutral")]
    )
    assert [r[0] for r in values.select(ideology).collect()] == ["right_wing", "Neutral", "left_wing", None, None]
    assert [r[0] for r in values.select(sentinel_to_null(F.col("p"))).collect()] == [6, 5, 0, None, None]
    assert [r[0] for r in values.select(median_split(F.col("p"), 5.0)).collect()] == ["above", "below", "below", "below", None]


def test_column_selectors_and_cell_patches(spark):
    df = spark.createDataFrame(
        [(63186101, 2004, 2, 24, 0), (63186102, 2004, 1, 24, -1), (63186102, 2005, 1, None, 0)],
        "idpers long, year int, SEX04 int, age04 int, ownkid04 int",
    )
    assert resolve(df.columns, ends_with("04")) == ["SEX04", "age04", "ownkid04"]
    assert resolve(df.columns, "year", matches("^sex"), "idpers") == ["year", "SEX04", "idpers"]
    assert select_columns(df, starts_with("AGE"), "idpers").columns == ["age04", "idpers"]
    assert drop_columns(df, matches("kid|sex")).columns == ["idpers", "year", "age04"]
    with pytest.raises(ValueError):
        drop_columns(df, all_of(["year", "p04c06"]))
    patched = patch_cells(df, "SEX04", F.col("idpers") == 63186101, 1)
    patched = patch_cells(patched, "ownkid04", (F.col("idpers") == 63186102) & (F.col("age04") == 24), 1)
    got = [(r["idpers"], r["year"], r["SEX04"], r["ownkid04"]) for r in patched.orderBy("idpers", "year").collect()]
    # The unknown age of the last row leaves it unpatched.
    assert got == [(63186101, 2004, 1, 0), (63186102, 2004, 1, 1), (63186102, 2005, 1, 0)]


@pytest.mark.parametrize("odd", [[], [math.inf], [-math.inf, math.nan], [math.inf, math.inf, -math.inf, math.nan, math.nan]])
def test_order_statistics_with_infinite_values_and_nan(spark, odd):
    values = [3.0, -1.5, 1e300, 0.0, 7.25, -1e-300, *odd]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    found = order_statistics(frame, "v", {(): range(len(values))})
    expected = sorted(values, key=lambda v: (math.isnan(v), v))
    assert [repr(found[(), k]) for k in range(len(values))] == [repr(v) for v in expected]
