"""Local quadratic regression (LOESS) of profile curves, with confidence bands.

The smoother runs on *profile points*: the cell means of a group profile,
one point per series and x value.  A series therefore holds at most one
point per distinct x (ages, or years around an event), a size bound that
does not grow with the panel.  Each series is fitted in its own task with
``groupBy(series).applyInPandas``: the local fits are small dense linear
algebra, which NumPy does in one vectorised pass per series.

Definition (Cleveland 1979; Cleveland and Devlin 1988): with ``n`` points
and ``q = floor(span n)``, at each of ``points`` evenly spaced ``x0`` from
the series' smallest to largest x, ``h`` is the distance to the q-th nearest
point, weights are ``(1 - (d/h)^3)^3`` for ``d < h``, and the fit is the
intercept of the weighted least-squares quadratic in ``x - x0``.  A series
with fewer than three distinct x, or a grid point where fewer than three
points carry weight, gets a null fit.

The band: with ``l(x0)`` the linear weights of the fit and ``L`` the matrix
of ``l`` at the points' own x, ``B = (I - L)^T (I - L)``,
``s^2 = RSS / tr(B)``, ``se = s |l(x0)|`` and the band is
``fit -/+ t se`` with Student's t on ``tr(B)^2 / tr(B^2)`` degrees of freedom.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.functions.distributions import t_quantile
from panelwave.session import ship_by_value


def _local_weights(xs: np.ndarray, x0: float, q: int) -> np.ndarray | None:
    """Row vector l with fit(x0) = l @ y, or None where the local fit is undefined."""
    d = np.abs(xs - x0)
    h = np.sort(d)[q - 1]
    if not h > 0:
        return None
    u = d / h
    w = np.where(u < 1.0, (1.0 - u**3) ** 3, 0.0)
    if np.count_nonzero(w > 0) < 3:
        return None
    z = xs - x0
    design = np.column_stack([np.ones_like(z), z, z * z])
    xtw = design.T * w
    gram = xtw @ design
    try:
        inv_row = np.linalg.solve(gram, np.array([1.0, 0.0, 0.0]))
    except np.linalg.LinAlgError:
        return None
    if not np.all(np.isfinite(inv_row)):
        return None
    return inv_row @ xtw


def fit_series(
    xs: np.ndarray,
    ys: np.ndarray,
    span: float,
    points: int,
    band: bool,
    level: float,
) -> dict[str, np.ndarray]:
    """LOESS fit (and band) of one series at ``points`` grid positions."""
    out = {
        "grid_index": np.arange(points, dtype=np.int32),
        "x": np.full(points, np.nan),
        "fit": np.full(points, np.nan),
    }
    if band:
        for k in ("se", "lower", "upper"):
            out[k] = np.full(points, np.nan)
    n = len(xs)
    if n == 0:
        return out
    lo, hi = float(xs.min()), float(xs.max())
    grid = lo + np.arange(points) * ((hi - lo) / (points - 1))
    out["x"] = grid
    q = int(math.floor(span * n))
    if len(np.unique(xs)) < 3 or q < 1:
        return out
    rows = [_local_weights(xs, g, q) for g in grid]
    for i, l in enumerate(rows):
        if l is not None:
            out["fit"][i] = float(l @ ys)
    if not band:
        return out
    own = [_local_weights(xs, x, q) for x in xs]
    if any(l is None for l in own):
        return out
    smoother = np.vstack(own)
    resid_op = np.eye(n) - smoother
    b = resid_op.T @ resid_op
    tr_b = float(np.trace(b))
    tr_b2 = float(np.trace(b @ b))
    if not tr_b > 0 or not tr_b2 > 0:
        return out
    rss = float(np.sum((ys - smoother @ ys) ** 2))
    s = math.sqrt(rss / tr_b)
    t = t_quantile(0.5 + level / 2.0, tr_b * tr_b / tr_b2)
    for i, l in enumerate(rows):
        if l is not None and t is not None:
            se = s * float(np.linalg.norm(l))
            out["se"][i] = se
            out["lower"][i] = out["fit"][i] - t * se
            out["upper"][i] = out["fit"][i] + t * se
    return out


def loess_curve(
    points_df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    span: float = 0.75,
    points: int = 80,
    band: bool = False,
    level: float = 0.95,
) -> DataFrame:
    """Smoothed curve of every series of ``by`` through the points ``(x, y)``.

    Returns ``(*by, grid_index, x, fit)`` and, with ``band``, ``se``,
    ``lower`` and ``upper``.  Points with a null x or y are ignored.
    """
    by = list(by)
    value_fields = [
        T.StructField("grid_index", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
    ]
    if band:
        value_fields += [T.StructField(k, T.DoubleType()) for k in ("se", "lower", "upper")]
    schema = T.StructType([points_df.schema[c] for c in by] + value_fields)
    data = points_df.select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    ).filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())

    def per_series(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(pdf["_x"].to_numpy(), kind="stable")
        xs = pdf["_x"].to_numpy(dtype=float)[order]
        ys = pdf["_y"].to_numpy(dtype=float)[order]
        res = fit_series(xs, ys, span, points, band, level)
        frame = pd.DataFrame(res)
        for name, value in zip(by, key):
            frame.insert(len([c for c in frame.columns if c in by]), name, value)
        cols = by + [f.name for f in value_fields]
        frame = frame[cols]
        for k in [f.name for f in value_fields if f.name != "grid_index"]:
            frame[k] = frame[k].astype("float64")
        return frame

    ship_by_value(__name__, "panelwave.functions.distributions")
    fitted = data.groupBy(*by).applyInPandas(per_series, schema)
    return fitted.select(
        *by,
        "grid_index",
        "x",
        *[F.when(~F.isnan(k), F.col(k)).alias(k) for k in [f.name for f in value_fields][2:]],
    )
