"""Data-quality checks of deliveries, codes and joins.

Every check first aggregates the large side down to one row per checked key
(map-side combined), and only then joins with the small reference tables
(manifests, value labels).  No join carries a broadcast hint: Spark
broadcasts a side only when its measured size is under the session's
threshold (from file statistics when planning, from the shuffle output with
adaptive execution) and shuffles both sides otherwise, so a reference table
that grows cannot overflow executor memory.  No check gathers rows on the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, variables: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``variables`` into ``(*keys, variable, value)`` rows, one per input row and variable."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("int").alias("value")) for v in variables])
    return df.select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.variable", "_p.value")


def unique_labels(code_labels: DataFrame) -> DataFrame:
    """One label row per (variable, code); repeated copies collapse."""
    return code_labels.groupBy("variable", "code").agg(
        F.min("label").alias("label"), F.min("level_order").alias("level_order")
    )


def offending_values(
    df: DataFrame,
    coded: Sequence[str],
    code_labels: DataFrame,
    scales: Sequence[str],
    scale_range: tuple[int, int],
    nonresponse: Sequence[int],
) -> DataFrame:
    """Non-null values that are neither listed codes (coded variables) nor
    in-range or non-response values (scales), with their row counts."""
    counts = long_values(df, list(coded) + list(scales)).filter(F.col("value").isNotNull())
    counts = counts.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    lo, hi = scale_range
    allowed_codes = unique_labels(code_labels).filter(F.col("variable").isin(list(coded))).select(
        "variable", F.col("code").alias("value")
    )
    coded_bad = counts.filter(F.col("variable").isin(list(coded))).join(
        allowed_codes, ["variable", "value"], "left_anti"
    )
    scale_bad = counts.filter(
        F.col("variable").isin(list(scales)) & ~(F.col("value").between(lo, hi) | F.col("value").isin(list(nonresponse)))
    )
    return coded_bad.unionByName(scale_bad).select("variable", "value", F.col("n").cast("long"))


def decode_with_labels(df: DataFrame, variables: Sequence[str], code_labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every value of ``variables`` with its label, level order and status."""
    long = long_values(df, variables, keys).withColumnRenamed("value", "code")
    labels = unique_labels(code_labels)
    joined = long.join(labels, ["variable", "code"], "left")
    status = (
        F.when(F.col("code").isNull(), F.lit("missing"))
        .when(F.col("label").isNull(), F.lit("unlisted"))
        .when(F.col("level_order").isNull(), F.lit("nonresponse"))
        .otherwise(F.lit("valid"))
    )
    return joined.select(*keys, "variable", "code", "label", "level_order", status.alias("status"))


def item_coverage(df: DataFrame, items: Sequence[str], time: str = "year") -> DataFrame:
    """Per wave and item: rows, valid (>= 0), non-response (< 0) and missing counts."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, item in enumerate(items):
        c = F.col(item)
        aggs += [
            F.count(F.when(c >= 0, 1)).alias(f"v{i}"),
            F.count(F.when(c < 0, 1)).alias(f"r{i}"),
            F.count(F.when(c.isNull(), 1)).alias(f"m{i}"),
        ]
    per_year = df.groupBy(time).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(item).alias("item"),
                    F.col(f"v{i}").alias("valid"),
                    F.col(f"r{i}").alias("nonresponse"),
                    F.col(f"m{i}").alias("missing"),
                )
                for i, item in enumerate(items)
            ]
        )
    ).alias("_i")
    return per_year.select(time, "rows", stacked).select("_i.item", time, "rows", "_i.valid", "_i.nonresponse", "_i.missing")


def delivery_reconciliation(person_waves: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Manifest row counts against the rows and distinct person-years that arrived."""
    per_pair = person_waves.groupBy("delivery_id", "idpers", "year").agg(F.count(F.lit(1)).alias("_k"))
    found = per_pair.groupBy("delivery_id").agg(
        F.sum("_k").alias("rows_found"), F.count(F.lit(1)).alias("distinct_pairs")
    )
    manifest = deliveries.select("delivery_id", "year", "kind", F.col("row_count").alias("expected"))
    joined = manifest.join(found, "delivery_id", "full_outer")
    rows_found = F.coalesce(F.col("rows_found"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("kind").isNull() & F.col("expected").isNull() & F.col("year").isNull(), F.lit("unknown_delivery"))
        .when(rows_found == F.col("expected"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "delivery_id",
        "year",
        "kind",
        F.col("expected").cast("long"),
        rows_found.alias("rows_found"),
        F.coalesce(F.col("distinct_pairs"), F.lit(0)).cast("long").alias("distinct_pairs"),
        status.alias("status"),
    )


def late_and_resent(person_waves: DataFrame, deliveries: DataFrame, ignore: Sequence[str]) -> DataFrame:
    """Per wave: rows, rows not from the wave's own delivery, re-sent and changed person-years.

    Rows are first counted per ``(year, delivery_id)`` (a partial aggregate
    that shrinks the panel to one row per delivery and wave) before meeting
    the wave deliveries, so no list of delivery ids is shipped to the rows.
    A person-year is re-sent when its smallest and largest ``delivery_id``
    differ, and changed when its smallest and largest content (all columns
    but the ignored ones) differ: min and max combine map-side, so the pairs
    need a single shuffle and no copy of a row is kept per pair.
    """
    own = deliveries.filter(F.col("kind") == "wave").select("year", "delivery_id").distinct().withColumn(
        "_own", F.lit(True)
    )
    per_delivery = person_waves.groupBy("year", "delivery_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = (
        per_delivery.join(own, ["year", "delivery_id"], "left")
        .groupBy("year")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_own").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("late_rows"),
        )
    )
    content = F.struct(*[c for c in person_waves.columns if c not in set(ignore) | {"idpers", "year"}])
    per_pair = person_waves.groupBy("idpers", "year").agg(
        F.min("delivery_id").alias("_d_lo"),
        F.max("delivery_id").alias("_d_hi"),
        F.min(content).alias("_v_lo"),
        F.max(content).alias("_v_hi"),
    )
    pairs = per_pair.filter(F.col("_d_lo") != F.col("_d_hi")).groupBy("year").agg(
        F.count(F.lit(1)).alias("resent_pairs"),
        F.count(F.when(~F.col("_v_lo").eqNullSafe(F.col("_v_hi")), 1)).alias("changed_pairs"),
    )
    return rows.join(pairs, "year", "left").select(
        "year",
        F.col("rows").cast("long"),
        F.col("late_rows").cast("long"),
        F.coalesce("resent_pairs", F.lit(0)).cast("long").alias("resent_pairs"),
        F.coalesce("changed_pairs", F.lit(0)).cast("long").alias("changed_pairs"),
    )


def join_cardinality(left: DataFrame, right: DataFrame, on: Sequence[str], left_keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` matching zero or several rows of ``right`` on ``on``, with the match count."""
    per_key = right.groupBy(*on).agg(F.count(F.lit(1)).alias("matches"))
    joined = left.select(*left_keys, *[c for c in on if c not in left_keys]).join(per_key, list(on), "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return joined.select(*left_keys, *[c for c in on if c not in left_keys], matches.alias("matches")).filter(
        F.col("matches") != 1
    )


def attach_one(left: DataFrame, right: DataFrame, on: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
    """Left join of ``right`` facts (renamed by ``columns``) onto ``left``.

    Exact repeats on the right collapse first; a key that still holds two
    different rows stops the job with an error instead of multiplying rows.
    """
    facts = F.struct(*[F.col(src).alias(dst) for src, dst in columns.items()])
    per_key = right.groupBy(*on).agg(F.min(facts).alias("_lo"), F.max(facts).alias("_hi"))
    checked = per_key.select(
        *on,
        F.when(
            F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo")
        ).otherwise(F.raise_error(F.lit("a key matches several different rows on the right side"))).alias("_f"),
    )
    return left.join(checked, list(on), "left").select(*left.columns, *[F.col(f"_f.{dst}").alias(dst) for dst in columns.values()])


def contradicting_answers(panel: DataFrame, entity: str = "idpers", time: str = "year") -> DataFrame:
    """Answers that contradict the same person's other answers, one row each with its ``variable`` and ``value``.

    - ``sex``: another one than the person's most frequent; all of them if several are equally frequent
    - ``age``: the year of birth that follows differs by more than a year from the person's median
    - ``ownkid``: fewer children born than in an earlier year
    - ``nbb_``: a new baby, but no child born so far

    Negative codes and null are neither judged nor used as evidence.
    """
    person = Window.partitionBy(entity)
    earlier = person.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    born = F.when(F.col("age") >= 0, F.col(time) - F.col("age"))
    counts = [F.count_if(F.col("sex") == code).over(person) for code in (1, 2, 3)]
    children = F.when(F.col("ownkid") >= 0, F.col("ownkid"))
    judged = panel.select(
        entity, time, "sex", "age", "ownkid", "nbb_", F.array(*counts).alias("_sexes"), born.alias("_born"),
        F.median(born).over(person).alias("_median"), F.max(children).over(earlier).alias("_most"),
    )
    most = F.array_max("_sexes")
    usual = (F.get("_sexes", F.col("sex") - 1) == most) & (F.size(F.filter("_sexes", lambda n: n == most)) == 1)
    suspect = {
        "sex": F.col("sex").between(1, 3) & ~usual,
        "age": F.abs(F.col("_born") - F.col("_median")) > 1,
        "ownkid": (F.col("ownkid") >= 0) & (F.col("ownkid") < F.col("_most")),
        "nbb_": (F.col("nbb_") == 1) & (F.col("ownkid") == 0),
    }
    found = F.array(*[F.when(wrong, F.struct(F.lit(c).alias("variable"), F.col(c).alias("value"))) for c, wrong in suspect.items()])
    return judged.select(entity, time, F.explode(F.array_compact(found)).alias("_found")).select(entity, time, "_found.*")
