"""LOESS curves and bands against a brute-force NumPy version.

The profile points come from the profile queries (checked against SQL
elsewhere); here each curve is recomputed point by point with a plain
weighted least-squares solve and compared with the Spark job.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Row

from panelwave.functions.distributions import f_upper_p, t_quantile, t_two_sided_p
from panelwave.operators.smooth import loess_curve
from panelwave.plans import codebook as cb
from panelwave.plans import profile_queries as pq
from tests.conftest import data_dir

CURVE_QUERIES = {
    "happiness_by_age": pq.happiness_by_age_curve,
    "happiness_by_sleep": pq.happiness_by_sleep_curve,
    "happiness_by_housework": pq.happiness_by_housework_curve,
    "happiness_by_support": pq.happiness_by_support_curve,
    "happiness_event_study": pq.happiness_event_study_curve,
    "satisfaction_by_age": pq.satisfaction_by_age_curve,
    "satisfaction_event_study": pq.satisfaction_event_study_curve,
}
BAND_QUERIES = {
    "happiness_by_age": pq.happiness_by_age_band,
    "happiness_by_sleep": pq.happiness_by_sleep_band,
    "satisfaction_by_age": pq.satisfaction_by_age_band,
}


def local_fit_row(xs: np.ndarray, x0: float, q: int):
    """Weights l with fit(x0) = l @ y, by an explicit weighted least-squares solve; None if undefined."""
    d = np.abs(xs - x0)
    h = np.sort(d)[q - 1]
    if h <= 0:
        return None
    w = np.array([(1 - (di / h) ** 3) ** 3 if di < h else 0.0 for di in d])
    if len(np.unique(xs[w > 0])) < 3:
        return None
    design = np.column_stack([np.ones_like(xs), xs - x0, (xs - x0) ** 2])
    sw = np.sqrt(w)
    # Least-squares solution operator of the weighted system; its first row gives the intercept.
    pinv = np.linalg.pinv(design * sw[:, None])
    return pinv[0] * sw


def brute_force_curve(xs, ys, band: bool):
    order = np.argsort(xs)
    xs, ys = np.asarray(xs, float)[order], np.asarray(ys, float)[order]
    n = len(xs)
    grid = xs.min() + np.arange(cb.LOESS_POINTS) * (xs.max() - xs.min()) / (cb.LOESS_POINTS - 1)
    out = {i: {"x": grid[i], "fit": None, "se": None, "lower": None, "upper": None} for i in range(cb.LOESS_POINTS)}
    q = math.floor(cb.LOESS_SPAN * n)
    if len(np.unique(xs)) < 3:
        return out
    rows = [local_fit_row(xs, g, q) for g in grid]
    for i, l in enumerate(rows):
        if l is not None:
            out[i]["fit"] = float(l @ ys)
    if band:
        smoother = np.vstack([local_fit_row(xs, x, q) for x in xs])
        m = np.eye(n) - smoother
        b = m.T @ m
        s = math.sqrt(float(np.sum((ys - smoother @ ys) ** 2)) / np.trace(b))
        t = t_quantile(0.975, np.trace(b) ** 2 / np.trace(b @ b))
        for i, l in enumerate(rows):
            if l is not None:
                se = s * float(np.linalg.norm(l))
                out[i].update(se=se, lower=out[i]["fit"] - t * se, upper=out[i]["fit"] + t * se)
    return out


def profile_points(spark, base, name):
    query, x, y, series = pq.CURVES[name]
    (xlo, xhi), (ylo, yhi) = cb.CURVE_LIMITS[name]
    points: dict[tuple, list[tuple[float, float]]] = {}
    for r in query(spark, base).collect():
        xv, yv = r[x], r[y]
        if xv is None or yv is None or not (xlo <= xv <= xhi) or not (ylo <= yv <= yhi):
            continue
        points.setdefault(tuple(r[s] for s in series), []).append((float(xv), float(yv)))
    return points, series


def close(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def check_curve(spark, base, name, fn, band):
    points, series = profile_points(spark, base, name)
    got = fn(spark, base).collect()
    got_series = {tuple(r[s] for s in series) for r in got}
    assert got_series == set(points)
    expected = {k: brute_force_curve([p[0] for p in v], [p[1] for p in v], band) for k, v in points.items()}
    assert len(got) == cb.LOESS_POINTS * len(points)
    for r in got:
        want = expected[tuple(r[s] for s in series)][r["grid_index"]]
        assert close(r["x"], want["x"]), (name, r)
        assert close(r["fit"], want["fit"]), (name, r, want)
        if band:
            for k in ("se", "lower", "upper"):
                assert close(r[k], want[k]), (name, k, r, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CURVE_QUERIES))
def test_curve_matches_brute_force(spark, folder, name):
    check_curve(spark, data_dir(folder), name, CURVE_QUERIES[name], band=False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BAND_QUERIES))
def test_band_matches_brute_force(spark, folder, name):
    check_curve(spark, data_dir(folder), name, BAND_QUERIES[name], band=True)


def test_loess_reproduces_a_quadratic(spark):
    xs = [float(v) for v in range(-6, 12)]
    rows = [Row(g="a", x=x, y=2.0 - 0.5 * x + 0.25 * x * x) for x in xs]
    # Odd rows: a null y, a null x and a series with two points only.
    rows += [Row(g="a", x=3.5, y=None), Row(g="a", x=None, y=1.0), Row(g="b", x=1.0, y=1.0), Row(g="b", x=2.0, y=2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = {(r["g"], r["grid_index"]): r for r in loess_curve(df, "x", "y", ["g"], band=True).collect()}
    for i in range(cb.LOESS_POINTS):
        r = out[("a", i)]
        assert close(r["fit"], 2.0 - 0.5 * r["x"] + 0.25 * r["x"] ** 2, 1e-9)
        assert abs(r["se"]) < 1e-6
        b = out[("b", i)]
        assert b["fit"] is None and b["se"] is None
    assert out[("b", 0)]["x"] == 1.0 and out[("b", cb.LOESS_POINTS - 1)]["x"] == 2.0


@pytest.mark.parametrize(
    "p, df, want",
    [
        (0.975, 1, 12.706204736174707),
        (0.975, 2, 4.302652729749464),
        (0.975, 10, 2.2281388519862744),
        (0.975, 30, 2.0422724563012378),
        (0.975, 1e6, 1.9599664),
    ],
)
def test_t_quantile(p, df, want):
    assert abs(t_quantile(p, df) - want) < 1e-6 * max(1, want)


def test_t_and_f_tails():
    assert abs(t_two_sided_p(2.2281388519862744, 10) - 0.05) < 1e-10
    assert abs(t_two_sided_p(0.0, 7) - 1.0) < 1e-12
    # F(1, d) is the square of t(d).
    assert abs(f_upper_p(2.2281388519862744**2, 1, 10) - 0.05) < 1e-10
    # Upper 5% point of F(3, 20).
    assert abs(f_upper_p(3.0983912121407795, 3, 20) - 0.05) < 1e-9
