"""Column selection by name patterns, and patching single cells.

Survey tables are wide and their names follow conventions (a wave suffix, an
item prefix), so analyses keep or drop columns by pattern rather than by
listing every name.  The selectors resolve against ``df.columns`` on the
driver (names only, never data) and end in a plain ``select``, so column
pruning still reaches the scan.

Selectors:

* a plain string: that exact column;
* :func:`matches`, :func:`starts_with`, :func:`ends_with`: every column whose
  name fits, ignoring case, in table order;
* :func:`all_of`: the listed names in the listed order; an unknown name is an
  error (``DataFrame.drop`` would silently ignore it).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Selector:
    pick: Callable[[list[str]], list[str]]


def matches(pattern: str) -> Selector:
    """Columns whose name contains a match of the regular expression (case ignored)."""
    rx = re.compile(pattern, re.IGNORECASE)
    return Selector(lambda cols: [c for c in cols if rx.search(c)])


def starts_with(prefix: str) -> Selector:
    """Columns whose name starts with ``prefix`` (case ignored)."""
    return Selector(lambda cols: [c for c in cols if c.lower().startswith(prefix.lower())])


def ends_with(suffix: str) -> Selector:
    """Columns whose name ends with ``suffix`` (case ignored)."""
    return Selector(lambda cols: [c for c in cols if c.lower().endswith(suffix.lower())])


def all_of(names: Sequence[str]) -> Selector:
    """Exactly ``names``, in order; fails on a name the table lacks."""

    def pick(cols: list[str]) -> list[str]:
        missing = [n for n in names if n not in cols]
        if missing:
            raise ValueError(f"columns not in the table: {missing}")
        return list(names)

    return Selector(pick)


def resolve(columns: Sequence[str], *selectors: str | Selector) -> list[str]:
    """Names picked by ``selectors``, each name once, in the order first picked."""
    cols = list(columns)
    out: list[str] = []
    for sel in selectors:
        picked = all_of([sel]).pick(cols) if isinstance(sel, str) else sel.pick(cols)
        out += [c for c in picked if c not in out]
    return out


def select_columns(df: DataFrame, *selectors: str | Selector) -> DataFrame:
    """Keep (and order) the columns the selectors pick."""
    return df.select(*resolve(df.columns, *selectors))


def drop_columns(df: DataFrame, *selectors: str | Selector) -> DataFrame:
    """Drop the columns the selectors pick; plain names must exist."""
    return df.drop(*resolve(df.columns, *selectors))


def patch_cells(df: DataFrame, column: str, where: Column, value: object) -> DataFrame:
    """Overwrite ``column`` with ``value`` on rows where ``where`` is true.

    Rows where the test is false or unknown keep their value, as with an
    indexed assignment on the rows a test selects.
    """
    target = df.schema[column].dataType
    patched = F.when(F.coalesce(where, F.lit(False)), F.lit(value).cast(target)).otherwise(F.col(column))
    return df.withColumn(column, patched)
