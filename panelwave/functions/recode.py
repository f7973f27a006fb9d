"""Column-level recodes of survey answers.

All functions take and return ``Column`` expressions built from
``pyspark.sql.functions``, so Catalyst sees through them and they run inside
whole-stage code generation.  Missing values follow the survey's rules rather
than Spark's defaults where the two differ:

* a missing test ends a chain of conditions with a missing result
  (``classify``), whereas ``when`` would silently move on to the next branch;
* negative survey codes mean non-response and become ``NULL``
  (``sentinel_to_null``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentinel_to_null(c: Column, below: int = 0) -> Column:
    """Keep values ``>= below``; negative non-response codes and nulls become null."""
    return F.when(c >= below, c)


def classify(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Nested if-else where the first true test wins and a missing test gives null.

    ``branches`` are ``(test, value)`` pairs tried in order.  Unlike a plain
    ``when`` chain, a test that evaluates to null stops the chain with a null
    result instead of falling through to the next branch.
    """
    result = F.lit(default)
    for test, value in reversed(list(branches)):
        value_col = value if isinstance(value, Column) else F.lit(value)
        result = F.when(test.isNull(), F.lit(None)).when(test, value_col).otherwise(result)
    return result


def decode_labels(c: Column, labels: Mapping[int, str]) -> Column:
    """Map codes to labels; codes without a label (and nulls) become null."""
    pairs: list[Column] = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), c)


def band_scale(c: Column, bands: Sequence[tuple[str, Sequence[int]]]) -> Column:
    """Cut a cleaned 0-10 scale into named bands.

    Negative codes and nulls give null; a non-negative value outside every band
    (such as an out-of-range 11) becomes its own level, written as decimal text.
    """
    clean = sentinel_to_null(c)
    result = clean.cast("string")
    for label, values in reversed(list(bands)):
        result = F.when(clean.isin(list(values)), F.lit(label)).otherwise(result)
    return result


def flag_membership(
    c: Column, codes: Sequence[int], valid_from: int, yes: str, no: str
) -> Column:
    """Labelled yes/no flag: ``yes`` for listed codes, ``no`` for other codes
    ``>= valid_from``, null for lower codes and nulls."""
    return F.when(c.isin(list(codes)), F.lit(yes)).when(c >= valid_from, F.lit(no))


def harmonize_item(
    time: Column,
    old: Column,
    new: Column,
    old_from: int,
    old_to: int,
) -> Column:
    """Merge a yes/no item asked in ``[old_from, old_to]`` with its three-level successor.

    In the old item's years: 1 is ``yes``, 2 is ``no``, a code below 1 or a
    missing answer is null whatever the new item holds, and codes above 2
    fall through to the new item.  Elsewhere: new item above 1 is ``yes``,
    exactly 1 is ``no``, anything else null.  A missing old answer therefore
    never falls back to the new item, which is why this is not a ``coalesce``.
    """
    in_old = time.between(old_from, old_to)
    from_new = F.when(new > 1, F.lit("yes")).when(new == 1, F.lit("no"))
    return (
        F.when(in_old & (old == 1), F.lit("yes"))
        .when(in_old & (old == 2), F.lit("no"))
        .when(in_old & (old.isNull() | (old < 1)), F.lit(None))
        .otherwise(from_new)
    )


def median_split(c: Column, median: float, above: str = "above", below: str = "below") -> Column:
    """``above`` when the value exceeds ``median``, ``below`` when it does not, null when missing."""
    m = F.lit(float(median))
    return F.when(c > m, F.lit(above)).when(c <= m, F.lit(below))
