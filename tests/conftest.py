"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from panelwave.session import build_session

TABLES = ["person_waves", "households", "corrections", "deliveries", "wave_variables", "code_labels"]
TABLES += [f"wave_{year}" for year in range(1999, 2009)]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="panelwave-test-")
    session = build_session(
        app_name="panelwave-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the survey tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def canonical(rows, digits: int = 9):
    """Rows as sortable tuples with floats rounded to ``digits`` significant digits."""

    def norm(v):
        if isinstance(v, float):
            if v != v:
                return ("nan",)
            return float(f"{v:.{digits}g}")
        if hasattr(v, "isoformat"):
            return v.replace(tzinfo=None).isoformat()
        return v

    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
