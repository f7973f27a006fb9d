"""Panel operators: one current row per key, corrections, and person histories.

Shuffle plan of the history chain
---------------------------------
``latest_per_key`` is an aggregate, so repeated copies of a row collapse in
the map-side partial aggregation before anything is shuffled; a hot key or a
file delivered many times never lands whole in one task.  After it,
``(idpers, year)`` is unique and a person has at most one row per wave, so
every per-person window below works on groups with a proven size bound (the
number of waves).  All windows share ``partitionBy(entity)``, so the whole
chain from the row count to the event time plans as a single exchange with
local sorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns.

    Rows tied on ``order`` are resolved by comparing the remaining columns, so
    the choice is deterministic and exact repeats collapse to one row.  Written
    as ``max`` over a struct, it is a partial aggregate: copies are combined
    before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def row_versions(df: DataFrame, keys: Sequence[str], since: str, tie: str) -> DataFrame:
    """Every version of each key with its number (``version``) and when the next one replaced it (``replaced_at``).

    Rows of one key and moment are one version: the one with the greatest ``tie``.
    """
    history = Window.partitionBy(*keys).orderBy(since)
    return latest_per_key(df, [*keys, since], [tie]).select(
        *df.columns, F.row_number().over(history).alias("version"), F.lead(since).over(history).alias("replaced_at")
    )


def apply_corrections(
    panel: DataFrame,
    corrections: DataFrame,
    variables: Sequence[str],
    entity: str = "idpers",
    time: str = "year",
    age: str = "age",
) -> DataFrame:
    """Overwrite panel cells with hand-entered corrections.

    A correction names a person and optionally a year and/or the (uncorrected)
    age at which it applies; with neither it applies to all the person's rows.
    When several corrections hit one cell the latest ``entered_at`` wins, ties
    broken by the highest ``correction_id``.  Adds ``n_corrected``, the number
    of cells a correction wrote in the row.

    Each person's corrections travel as one short array, joined on the person:
    Spark broadcasts them while they are small, and else shuffles the panel the
    way the person histories need it anyway.
    """
    entry = F.struct(
        "entered_at", "correction_id", "new_value", F.col(time).alias("at_time"), F.col(age).alias("at_age"), "variable"
    )
    fixes = (
        corrections.filter(F.col("variable").isin(list(variables)))
        .groupBy(entity)
        .agg(F.collect_list(entry).alias("_fixes"))
    )

    def applies(x: Column) -> Column:
        return (x["at_time"].isNull() | (x["at_time"] == F.col(time))) & (x["at_age"].isNull() | (x["at_age"] == F.col(age)))

    def winner(variable: str) -> Column:
        return F.when(F.size("_fixes") > 0, F.array_max(F.filter("_fixes", lambda x: x["variable"] == variable)))

    joined = panel.join(fixes, entity, "left").withColumn("_fixes", F.filter("_fixes", applies))
    joined = joined.withColumns({f"_new_{v}": winner(v) for v in variables})
    out = [
        F.coalesce(F.col(f"_new_{c}.new_value"), F.col(c)).cast(panel.schema[c].dataType).alias(c)
        if c in variables
        else F.col(c)
        for c in panel.columns
    ]
    written = [F.col(f"_new_{v}").isNotNull().cast("int") for v in variables]
    return joined.select(*out, reduce(add, written).alias("n_corrected"))


def audit_corrections(
    panel: DataFrame,
    corrections: DataFrame,
    variables: Sequence[str],
    entity: str = "idpers",
    time: str = "year",
    age: str = "age",
) -> DataFrame:
    """What became of each correction under the rules of :func:`apply_corrections`.

    Per correction: the panel rows it applies to, those of them where it sets
    the value, those where that changes it (a null differs), and a status.
    """
    fix = corrections.select(
        "correction_id", "entered_at", "variable", "new_value", entity, F.col(time).alias("_time"), F.col(age).alias("_age")
    ).filter(F.col("variable").isin(list(variables)))
    old = F.coalesce(*[F.when(F.col("variable") == v, F.col(v)) for v in variables])
    hits = (
        fix.join(panel.select(*dict.fromkeys([entity, time, age, *variables])), entity)
        .filter((F.col("_time").isNull() | (F.col("_time") == F.col(time))) & (F.col("_age").isNull() | (F.col("_age") == F.col(age))))
        .select(entity, time, "variable", "entered_at", "correction_id", (~old.eqNullSafe(F.col("new_value"))).alias("changes"))
    )
    won = hits.groupBy(entity, time, "variable").agg(F.max(F.struct("entered_at", "correction_id", "changes")).alias("w"))
    counts = (
        hits.select("correction_id", F.lit(1).alias("hit"), F.lit(0).alias("won"), F.lit(0).alias("changed"))
        .union(won.select("w.correction_id", F.lit(0), F.lit(1), F.col("w.changes").cast("int")))
        .groupBy("correction_id")
        .agg(*[F.sum(c).alias(n) for c, n in (("hit", "rows_matched"), ("won", "rows_won"), ("changed", "rows_changed"))])
    )
    status = F.when(F.col("rows_matched") == 0, "unmatched").when(F.col("rows_won") == 0, "overruled").otherwise("applied")
    return (
        corrections.select("correction_id", entity, "variable")
        .join(counts, "correction_id", "left")
        .fillna(0, ["rows_matched", "rows_won", "rows_changed"])
        .withColumn("status", status)
    )


def person_window(entity: str = "idpers") -> Window:
    return Window.partitionBy(entity)


def past(entity: str, time: str) -> Window:
    """Frame from a person's first row up to the current row, in time order."""
    return (
        Window.partitionBy(entity)
        .orderBy(F.col(time).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def future(entity: str, time: str) -> Window:
    """Frame from a person's last row back to the current row (reverse time order).

    Running a growing frame in reverse keeps a backward fill linear per person;
    a frame from the current row to the end would be quadratic.
    """
    return (
        Window.partitionBy(entity)
        .orderBy(F.col(time).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def count_per_entity(df: DataFrame, entity: str = "idpers", name: str = "n_rows", time: str | None = None) -> DataFrame:
    """Add each entity's row count to its rows.

    With ``time`` the count runs over the whole time-ordered frame, so it
    shares one sort with the time-ordered windows that follow it.
    """
    window = person_window(entity)
    if time is not None:
        window = window.orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn(name, F.count(F.lit(1)).over(window))


def keep_min_observations(
    df: DataFrame, entity: str = "idpers", n: int = 3, count_col: str = "n_rows", time: str | None = None
) -> DataFrame:
    """Keep entities with at least ``n`` rows; adds the row count as ``count_col``.

    This is a semi-join of the rows on the qualifying keys, written as a
    window count so it shares the per-entity partitioning (and, with
    ``time``, the sort) with later windows.
    """
    return count_per_entity(df, entity, count_col, time).filter(F.col(count_col) >= n)


def fill_forward(c: Column, entity: str, time: str) -> Column:
    """Carry the last known value forward in time; leading gaps stay null."""
    return F.last(c, ignorenulls=True).over(past(entity, time))


def fill_backward(c: Column, entity: str, time: str) -> Column:
    """Take the next known value at or after the current row."""
    return F.last(c, ignorenulls=True).over(future(entity, time))


def fill_up_down(c: Column, entity: str, time: str) -> Column:
    """Fill from the next known value first, then from the previous one."""
    return F.coalesce(fill_backward(c, entity, time), fill_forward(c, entity, time))


def running_sum(c: Column, entity: str, time: str) -> Column:
    """Cumulative sum in time order; null from the first null value on."""
    w = past(entity, time)
    return F.when(F.sum(F.when(c.isNull(), 1).otherwise(0)).over(w) == 0, F.sum(c).over(w))


def observation_index(entity: str, time: str) -> Column:
    """1-based position of each row among its entity's rows in time order."""
    return F.row_number().over(Window.partitionBy(entity).orderBy(F.col(time).asc()))


def first_event_flag(stock: Column, confirm: Column) -> Column:
    """1 where the running total is exactly 1 and the event is confirmed.

    Null when the total is 1 but the confirmation is missing, 0 otherwise
    (including non-response codes of the confirmation).
    """
    at_one = stock == 1
    return F.when(at_one & (confirm == 1), 1).when(at_one & confirm.isNull(), None).otherwise(0)


def event_time(flag: Column, entity: str, time: str) -> tuple[Column, Column]:
    """Time relative to a flagged event, as ``(event_time_value, time - event)``.

    The event of a row is the earliest flagged row at or after it, else the
    latest flagged row before it; persons without a flag get null.  Gaps count
    in time units, not rows.
    """
    flagged = F.when(flag == 1, F.col(time))
    event = fill_up_down(flagged, entity, time)
    return event, F.col(time) - event


def build_histories(
    corrected: DataFrame,
    entity: str = "idpers",
    time: str = "year",
    min_rows: int = 3,
) -> DataFrame:
    """Person histories around the first child.

    Keeps persons with at least ``min_rows`` rows (counted before any row is
    dropped), cleans and forward-fills the cumulative child count, drops rows
    whose count is still unknown, and derives:

    * ``running_sum``: running total of the filled count,
    * ``first_child``: see :func:`first_event_flag`,
    * ``parenthood``: ``no_children`` until the total reaches 1, then ``has_children``,
    * ``event_year`` / ``years_since_first_child``: see :func:`event_time`,
    * ``obs_index``: position among the kept rows.
    """
    kept = keep_min_observations(corrected, entity, min_rows, time=time)
    filled = kept.withColumn(
        "ownkid_new", fill_forward(F.when(F.col("ownkid") >= 0, F.col("ownkid")), entity, time)
    ).filter(F.col("ownkid_new").isNotNull())
    rs = filled.withColumn("running_sum", F.sum(F.col("ownkid_new").cast("long")).over(past(entity, time)))
    flagged = rs.withColumn("first_child", first_event_flag(F.col("running_sum"), F.col("nbb_"))).withColumn(
        "parenthood",
        F.when(F.col("running_sum") >= 1, F.lit("has_children")).otherwise(F.lit("no_children")),
    )
    event, _ = event_time(F.col("first_child"), entity, time)
    # The offset reads the stored event year, so the two fills run once.
    return (
        flagged.withColumn("event_year", event)
        .withColumn("years_since_first_child", F.col(time) - F.col("event_year"))
        .withColumn("obs_index", observation_index(entity, time))
    )
