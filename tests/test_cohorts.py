"""Models around the first child against NumPy, and laws of filling unknown predictors."""

from __future__ import annotations

import numpy as np
import pytest

from panelwave.plans import cohort_queries as q
from panelwave.plans import panel_queries
from panelwave.plans.study import study_for
from tests.conftest import canonical, data_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def histories(spark, base):
    columns = ["idpers", "year", "sex_fct", "first_child", "years_since_first_child", "hpyprtnr_depvar"]
    return [r.asDict() for r in study_for(spark, base).histories(income=False).select(*columns).collect()]


def ols(columns, y):
    """Estimates and standard errors, leaving out columns that depend on earlier ones."""
    kept, rank = [], 0
    for k in range(columns.shape[1]):
        if np.linalg.matrix_rank(columns[:, [*kept, k]]) > rank:
            kept, rank = [*kept, k], rank + 1
    x = columns[:, kept]
    beta, inverse = np.linalg.lstsq(x, y, rcond=None)[0], np.linalg.pinv(x.T @ x)
    df = len(y) - rank
    error = np.sqrt(np.diag(inverse) * np.sum((y - x @ beta) ** 2) / df) if df else [None] * rank
    return {k: (b, e) for k, b, e in zip(kept, beta, error, strict=True)}


def same(row, want):
    estimate, error = want or (None, None)
    assert (row["estimate"] is None) == (estimate is None), (row, want)
    if estimate is not None:
        assert row["estimate"] == pytest.approx(estimate, abs=1e-7)
    if error is not None and error > 1e-6:
        assert row["std_error"] == pytest.approx(error, rel=1e-6)
        assert row["statistic"] == pytest.approx(estimate / error, rel=1e-5, abs=1e-6) and 0 <= row["p_value"] <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fixed_effects_equal_a_fit_with_a_column_per_person(spark, folder):
    base = data_dir(folder)
    found = {(r["sex_fct"], r["years_since_first_child"]): r for r in q.happiness_fixed_effects(spark, base).collect()}
    wanted = 0
    for sex in ("man", "woman"):
        rows = [
            r for r in histories(spark, base)
            if r["sex_fct"] == sex and r["hpyprtnr_depvar"] is not None and r["years_since_first_child"] in range(-5, 10)
        ]
        persons, t = np.array([r["idpers"] for r in rows]), np.array([r["years_since_first_child"] for r in rows])
        times, who = [k for k in sorted(set(t.tolist())) if k != -1], np.unique(persons)
        x = np.hstack([persons[:, None] == who, t[:, None] == np.array(times)]).astype(float)
        want = ols(x, np.array([r["hpyprtnr_depvar"] for r in rows], float))
        wanted += len(times)
        for k, time in enumerate(times, len(who)):
            assert found[sex, time]["n"] == (t == time).sum()
            same(found[sex, time], want.get(k))
    assert len(found) == wanted > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_models_equal_plain_fits(spark, folder):
    base = data_dir(folder)
    rows = histories(spark, base)
    flag = {(r["idpers"], r["year"]): r["first_child"] for r in rows}
    found = {(r["model_id"], r["term"]): r for r in q.happiness_lag_models(spark, base).collect()}
    assert len(found) == sum(k + 2 for k in range(10))
    for last in range(10):
        data = [[r["hpyprtnr_depvar"], 1, *[flag.get((r["idpers"], r["year"] - k)) for k in range(last + 1)]] for r in rows]
        data = np.array([d for d in data if None not in d], float).reshape(-1, last + 3)
        want = ols(data[:, 1:], data[:, 0]) if len(data) else {}
        for k, term in enumerate(["(Intercept)", *[f"first_child_lag_{k}" for k in range(last + 1)]]):
            assert found[f"lag_{last}", term]["n"] == len(data)
            same(found[f"lag_{last}", term], want.get(k))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filled_predictors(spark, folder):
    base = data_dir(folder)
    before = {(r["idpers"], r["year"]): r for r in panel_queries.analysis_table(spark, base).collect()}
    after = panel_queries.impute_predictors(spark, base).collect()
    assert len(after) == len(before)
    fills = {c: float(np.median([r[c] for r in before.values() if r[c] is not None])) for c in panel_queries.IMPUTED_NUMBERS}
    for factor, order in panel_queries.IMPUTED_FACTORS.items():
        known = [r[factor] for r in before.values() if r[factor] is not None]
        fills[factor] = max(order, key=known.count)
    for r in after:
        old = before[r["idpers"], r["year"]].asDict()
        want = {c: fills[c] if v is None and c in fills else v for c, v in old.items()}
        assert {c: r[c] for c in old} == want
        assert r["n_imputed"] == sum(old[c] is None for c in fills)


def test_disjoint_waves_add_up(spark):
    base = data_dir("odd")
    parts = panel_queries.scan_waves(spark, base, [1999, 2005]).union(panel_queries.scan_waves(spark, base, range(2006, 2010)))
    both = panel_queries.scan_waves(spark, base, [1999, *range(2005, 2010), 1900])
    assert canonical(parts.collect()) == canonical(both.collect())
