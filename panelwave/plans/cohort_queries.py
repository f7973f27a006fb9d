"""How persons change around their first child, and who stays in the panel.

The plain event-study profile compares different persons at different times.
The queries here separate the change within persons from that: a balanced
group, childless persons of the same sex, age and year, an intercept per
person, and distributed lags.  All groups are per person (one row per wave at
most) or small tables of years.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwave.functions.distributions import t_two_sided_p
from panelwave.functions.recode import sentinel_to_null
from panelwave.operators.describe import group_profile
from panelwave.operators.regression import ModelSpec, coefficient_table, fit_model_set
from panelwave.plans.profile_queries import HAPPY, known_sex
from panelwave.plans.study import study_for

BALANCED_SPAN = (-2, 5)
EVENT_SPAN = (-5, 9)
BASELINE_YEAR = -1
LAGS = 9


def _histories(spark: SparkSession, base_dir: str) -> DataFrame:
    return study_for(spark, base_dir).histories(income=False)


def panel_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entry cohort and later wave: persons interviewed, persons not yet lost, and how happy those were at entry.

    A person counts as retained until the last wave with an answer, so a
    skipped wave is no loss.
    """
    persons = (
        study_for(spark, base_dir)
        .current_panel()
        .groupBy("idpers")
        .agg(
            F.min("year").alias("entry_year"),
            F.max("year").alias("last"),
            F.collect_set("year").alias("years"),
            F.min_by(sentinel_to_null(F.col("p_f54")), "year").alias("happy"),
        )
    )
    # From here on the tables have at most one row per pair of years.
    spans = persons.groupBy("entry_year", "last").agg(
        F.count("*").alias("n"), F.sum("happy").alias("happy"), F.count("happy").alias("n_happy")
    )
    interviewed = persons.select("entry_year", F.explode("years").alias("year")).groupBy("entry_year", "year").agg(
        F.count("*").alias("interviewed")
    )
    cohorts = spans.groupBy("entry_year").agg(
        F.sum("n").alias("entered"), F.collect_list(F.struct("last", "n", "happy", "n_happy")).alias("spans")
    )
    end = persons.agg(F.max("last")).first()[0]
    grid = cohorts.select("*", F.explode(F.sequence("entry_year", F.lit(end).cast("int"))).alias("year"))
    stayed = grid.select("entry_year", "year", "entered", F.explode("spans").alias("s")).groupBy("entry_year", "year", "entered").agg(
        *[F.sum(F.when(F.col("s.last") >= F.col("year"), F.col(f"s.{c}"))).alias(c) for c in ("n", "happy", "n_happy")]
    )
    retained = F.coalesce("n", F.lit(0)).cast("long")
    return stayed.join(interviewed, ["entry_year", "year"], "left").select(
        "entry_year",
        "year",
        "entered",
        F.coalesce("interviewed", F.lit(0)).cast("long").alias("interviewed"),
        retained.alias("retained"),
        (retained / F.col("entered")).alias("retention"),
        F.when(F.col("n_happy") > 0, F.col("happy") / F.col("n_happy")).alias("entry_happiness"),
    )


def happiness_event_study_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event-study profile of persons interviewed in every year from two before to five after the first child."""
    first, last = BALANCED_SPAN
    rows = _histories(spark, base_dir).filter(known_sex())
    seen = rows.filter(F.col("years_since_first_child").between(first, last)).groupBy("idpers")
    complete = seen.agg(F.collect_set("years_since_first_child").alias("seen")).filter(F.size("seen") == last - first + 1)
    return group_profile(
        rows.join(complete.select("idpers"), "idpers", "left_semi"),
        ["years_since_first_child", "sex_fct"], HAPPY, "mean_hpyprtnr", "n_non_missing_hpyprtnr",
    )


def parents_vs_childless(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parents' happiness around the first child against childless persons of the same sex, age and year.

    Both sides are summed up per sex, age and year before they meet.
    """
    cell = ["sex_fct", "age", "year"]
    ever = F.max(F.col("parenthood") == "has_children").over(Window.partitionBy("idpers"))
    rows = _histories(spark, base_dir).select(
        "idpers", *cell, "parenthood", "years_since_first_child", F.col(HAPPY).alias("happy")
    )
    rows = rows.withColumn("parent", ever).filter(F.col("happy").isNotNull())
    childless = rows.filter(~F.col("parent") & (F.col("age") >= 0)).groupBy(*cell).agg(F.avg("happy").alias("childless"))
    parents = (
        rows.filter(F.col("years_since_first_child").isNotNull() & F.col("sex_fct").isin("man", "woman"))
        .groupBy("years_since_first_child", *cell)
        .agg(F.count("*").alias("rows"), F.sum("happy").alias("happy"))
    )
    matched = F.col("childless").isNotNull()
    sums = parents.join(childless, cell, "left").groupBy("years_since_first_child", "sex_fct").agg(
        F.sum("rows").alias("n"),
        F.sum(F.when(matched, F.col("rows")).otherwise(0)).alias("n_matched"),
        F.sum(F.when(matched, F.col("happy"))).alias("happy"),
        F.sum(F.col("childless") * F.col("rows")).alias("childless"),
    )
    means = sums.select(
        "years_since_first_child", "sex_fct", "n", "n_matched",
        *[F.when(F.col("n_matched") > 0, F.col(c) / F.col("n_matched")).alias(m) for c, m in
          (("happy", "mean_parents"), ("childless", "mean_childless"))],
    )
    return means.withColumn("difference", F.col("mean_parents") - F.col("mean_childless"))


def happiness_fixed_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of each year around the first child on happiness, with an intercept for every person.

    The intercepts are removed by taking each person's means off the outcome
    and off the year indicators, so the fit stays as small as the number of
    years, however many persons there are.
    """
    first, last = EVENT_SPAN
    rows = _histories(spark, base_dir).filter(
        F.col("years_since_first_child").between(first, last) & F.col("sex_fct").isin("man", "woman") & F.col(HAPPY).isNotNull()
    ).select("idpers", "sex_fct", F.col("years_since_first_child").alias("t"), F.col(HAPPY).cast("double").alias("y"))
    person = Window.partitionBy("idpers", "sex_fct")
    times = [t for t in range(first, last + 1) if t != BASELINE_YEAR]
    is_at = {f"at_{t}": (F.col("t") == t).cast("double") for t in times}
    centred = rows.select(
        "idpers", "sex_fct", "t", (F.col("y") - F.avg("y").over(person)).alias("y"),
        *[(c - F.avg(c).over(person)).alias(name) for name, c in is_at.items()],
        *[F.when(F.col("sex_fct") == sex, 1).alias(f"is_{sex}") for sex in ("man", "woman")],
    )
    counts = {(r["sex_fct"], r["t"]): r["n"] for r in rows.groupBy("sex_fct", "t").agg(F.count("*").alias("n")).collect()}
    persons = {r["sex_fct"]: r["n"] for r in rows.select("sex_fct", "idpers").distinct().groupBy("sex_fct").agg(F.count("*").alias("n")).collect()}
    present = {sex: [t for t in times if (sex, t) in counts] for sex in persons}
    specs = [ModelSpec(sex, tuple(f"at_{t}" for t in present[sex]), (f"is_{sex}",)) for sex in sorted(persons)]
    fits = fit_model_set(centred, "y", specs, {name: F.col(name) for name in is_at}) if specs else {}
    out = []
    for sex, fit in fits.items():
        # the fit knows of one intercept, not of one per person
        df = fit.n - persons[sex] - fit.df_model
        for t in present[sex]:
            estimate, error = fit.estimate[f"at_{t}"], fit.std_error[f"at_{t}"]
            error = error * math.sqrt(fit.df_residual / df) if error is not None and df > 0 else None
            statistic = estimate / error if error else None
            p = t_two_sided_p(statistic, df) if statistic is not None else None
            out.append((sex, t, counts[sex, t], estimate, error, statistic, p))
    return spark.createDataFrame(
        out,
        "sex_fct string, years_since_first_child int, n long, estimate double, std_error double, statistic double, p_value double",
    )


def happiness_lag_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Happiness explained by a first child in the same year and up to nine years earlier, one model per number of lags."""
    by_year = Window.partitionBy("idpers").orderBy("year")
    names = [f"first_child_lag_{k}" for k in range(LAGS + 1)]
    lagged = _histories(spark, base_dir).select(
        HAPPY, *[F.max("first_child").over(by_year.rangeBetween(-k, -k)).alias(name) for k, name in enumerate(names)]
    )
    specs = [ModelSpec(f"lag_{k}", tuple(names[: k + 1]), tuple(names[: k + 1])) for k in range(LAGS + 1)]
    fits = fit_model_set(lagged, HAPPY, specs, {name: F.col(name) for name in names})
    n = F.create_map(*[F.lit(x) for fit in fits.values() for x in (fit.model_id, fit.n)])
    return coefficient_table(spark, fits).withColumn("n", n[F.col("model_id")].cast("long"))


def childless_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each sex still childless at each age, from the steps between two interviews.

    Persons count only while they are observed without a child, so those who
    join late, drop out or never have a child are weighed rightly.
    """
    history = Window.partitionBy("idpers").orderBy("year")
    steps = _histories(spark, base_dir).withColumn("before", F.lag("parenthood").over(history))
    per_age = (
        steps.filter("before = 'no_children' and age >= 0 and sex_fct in ('man', 'woman')")
        .groupBy("sex_fct", "age")
        .agg(F.count("*").alias("at_risk"), F.count_if(F.col("parenthood") == "has_children").alias("first_children"))
        .withColumn("rate", F.col("first_children") / F.col("at_risk"))
    )
    up_to_age = Window.partitionBy("sex_fct").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return per_age.withColumn("still_childless", F.product(1 - F.col("rate")).over(up_to_age))


def couple_happiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How happy both partners of a couple are with each other, by years since their first child.

    A couple is a man and a woman of one household who are both married or in
    a registered partnership, and the only ones there who are.
    """
    partners = _histories(spark, base_dir).filter(F.col("civsta").isin(2, 6))
    man, woman = (F.col("sex_fct") == sex for sex in ("man", "woman"))
    couples = (
        partners.groupBy("idhous", "year")
        .agg(
            F.count("*").alias("n"), F.count_if(man).alias("men"), F.count_if(woman).alias("women"),
            F.max("years_since_first_child").alias("years_since_first_child"),
            F.max(F.when(man, F.col(HAPPY))).alias("man"), F.max(F.when(woman, F.col(HAPPY))).alias("woman"),
        )
        .filter("n = 2 and men = 1 and women = 1")
    )
    answered = F.col("man").isNotNull() & F.col("woman").isNotNull()
    return couples.groupBy("years_since_first_child").agg(
        F.count("*").alias("couples"), F.count_if(answered).alias("answered"),
        F.avg(F.when(answered, F.col("man"))).alias("mean_man"), F.avg(F.when(answered, F.col("woman"))).alias("mean_woman"),
        F.avg(F.abs(F.col("man") - F.col("woman"))).alias("mean_gap"),
    )
