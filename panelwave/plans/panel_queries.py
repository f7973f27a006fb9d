"""Queries over the person panel: loading, corrections, histories and recodes.

Every function takes ``(spark, base_dir)``, where ``base_dir`` is the folder
holding one Parquet dataset per survey table, and returns a DataFrame.  The
shared stages (current panel, corrected panel, histories, income median) come
from :class:`panelwave.plans.study.PanelStudy`, so several queries in one
session compute them once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwave.operators.columns import all_of, drop_columns, select_columns
from panelwave.operators.features import ordered_levels
from panelwave.operators.panel import (
    audit_corrections,
    count_per_entity,
    fill_forward,
    fill_up_down,
    observation_index as obs_index_col,
    row_versions,
)
from panelwave.functions.recode import median_split
from panelwave.operators.quantiles import exact_median
from panelwave.operators.sketches import approx_distinct, approx_median
from panelwave.plans import codebook as cb
from panelwave.plans.study import DELIVERY_ORDER, PANEL_KEY, in_panel_years, study_for, wave_file_panel
from panelwave.session import materialize, small_splits

OLD_SLEEP_ITEM_WAVES = range(cb.SLEEP_OLD_ITEM_YEARS[0], cb.SLEEP_OLD_ITEM_YEARS[1] + 1)


def current_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per person and wave of 1999-2022, the latest delivered answer winning."""
    return study_for(spark, base_dir).current_panel()


def scan_waves(spark: SparkSession, base_dir: str, years: Iterable[int] = OLD_SLEEP_ITEM_WAVES) -> DataFrame:
    """The current panel of some waves; the stored panel has a folder per year, so no other wave is read."""
    return study_for(spark, base_dir).current_panel().filter(F.col("year").isin(list(years)))


def apply_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current panel with hand-entered corrections applied, plus ``n_corrected``."""
    return study_for(spark, base_dir).corrected_panel()


def correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each hand-entered correction took effect, was overruled by a later one, or matches no answer."""
    study = study_for(spark, base_dir)
    return audit_corrections(study.current_panel(), study.table("corrections"), cb.CORRECTABLE)


def keep_min_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of persons with at least three corrected-panel rows, plus their count ``n_rows``."""
    corrected = study_for(spark, base_dir).corrected_panel()
    return count_per_entity(corrected, "idpers", "n_rows").filter(F.col("n_rows") >= cb.MIN_OBSERVATIONS)


def person_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons with at least three rows: count, first and last wave, and waves missed between."""
    corrected = study_for(spark, base_dir).corrected_panel()
    per_person = corrected.groupBy("idpers").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_person.filter(F.col("n") >= cb.MIN_OBSERVATIONS).select(
        "idpers",
        "n",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n")).cast("long").alias("gap_waves"),
    )


def fill_child_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned child count carried forward per person; rows with a leading gap stay (null)."""
    kept = keep_min_observations(spark, base_dir)
    clean = F.when(F.col("ownkid") >= 0, F.col("ownkid"))
    return kept.select(
        "idpers", "year", "ownkid", fill_forward(clean, "idpers", "year").cast("int").alias("ownkid_new")
    )


def observation_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """1-based position of every corrected-panel row among its person's waves."""
    corrected = study_for(spark, base_dir).corrected_panel()
    return corrected.select("idpers", "year", obs_index_col("idpers", "year").cast("int").alias("obs_index"))


def _histories(spark: SparkSession, base_dir: str, income: bool = False) -> DataFrame:
    return study_for(spark, base_dir).histories(income=income)


def running_child_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of the filled child count over each person's kept waves."""
    return _histories(spark, base_dir).select("idpers", "year", "ownkid_new", "running_sum")


def first_child_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-child flag: running total 1 and a reported new baby (null when unknown)."""
    return _histories(spark, base_dir).select("idpers", "year", "running_sum", "nbb_", "first_child")


def parenthood_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """``no_children`` until the running child total reaches 1, then ``has_children``."""
    return _histories(spark, base_dir).select("idpers", "year", "parenthood")


def years_since_first_child(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event year (next flagged wave, else the last earlier one) and the offset from it."""
    return _histories(spark, base_dir).select("idpers", "year", "event_year", "years_since_first_child")


def fill_canton_updown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unknown cantons filled from the person's next known wave, else the previous one."""
    corrected = study_for(spark, base_dir).corrected_panel()
    clean = F.when(F.col("canton").between(1, 26), F.col("canton"))
    return corrected.select(
        "idpers", "year", "canton", fill_up_down(clean, "idpers", "year").cast("int").alias("canton_filled")
    )


HISTORY_EXTRA = ["ownkid_new", "parenthood", "first_child", "years_since_first_child", "obs_index"]


def panel_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person histories: corrected-panel columns plus the event columns."""
    study = study_for(spark, base_dir)
    return study.histories(income=False).select(*study.current_panel().columns, "n_corrected", *HISTORY_EXTRA)


ANALYSIS_COLUMNS = (
    "idpers", "idhous", "year", "age", "sex_fct", "edyear", "income_level", "polideology", "langregion",
    "commune_type", "marriage", "separation", "parenthood", "first_child", "years_since_first_child", "ownkid_new",
    "partner_support", "relatives_support", "sleep_problems", "housework_satisfaction", "hpyprtnr_depvar",
    "lifesat_depvar",
)


def analysis_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decoded person-years that every analysis starts from."""
    rows = drop_columns(study_for(spark, base_dir).histories(), "edyear").withColumnRenamed("edyear_clean", "edyear")
    return select_columns(rows, all_of(ANALYSIS_COLUMNS))


IMPUTED_NUMBERS = ("age", "edyear")
IMPUTED_FACTORS = {
    "sleep_problems": cb.SLEEP_LEVELS,
    "housework_satisfaction": cb.BAND_LEVELS,
    "relatives_support": cb.BAND_LEVELS,
    "marriage": cb.MARRIAGE_LEVELS,
    "separation": cb.SEPARATION_LEVELS,
    "sex_fct": cb.SEX_LEVELS,
    "income_level": cb.INCOME_LEVELS,
}


def impute_predictors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analysis table with unknown predictors filled by the median or the most frequent level, and their number."""
    rows = analysis_table(spark, base_dir)
    fills = {c: exact_median(rows, c)[0] for c in IMPUTED_NUMBERS}
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in IMPUTED_FACTORS]))
    counts = rows.select(levels.alias("l")).filter("l.level is not null").groupBy("l.factor", "l.level").count().collect()
    for factor, preferred in IMPUTED_FACTORS.items():
        n = {r["level"]: r["count"] for r in counts if r["factor"] == factor}
        # the first of equally frequent levels
        fills[factor] = max(ordered_levels(list(n), preferred), key=n.get, default=None)
    known = {c: v for c, v in fills.items() if v is not None}
    filled = sum((F.col(c).isNull().cast("int") for c in known), F.lit(0))
    numbers = {c: F.col(c).cast("double") for c in IMPUTED_NUMBERS}
    values = numbers | {c: F.coalesce(numbers.get(c, F.col(c)), F.lit(v)) for c, v in known.items()}
    return rows.select(*[values[c].alias(c) if c in values else F.col(c) for c in rows.columns], filled.alias("n_imputed"))


def decode_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled sex, marriage, separation and language region of every history row."""
    return _histories(spark, base_dir).select(
        "idpers", "year", "sex_fct", "marriage", "separation", "langregion", "commune_type"
    )


def polideology_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left wing, Neutral or right wing from the 0-10 political position."""
    return _histories(spark, base_dir).select("idpers", "year", "p_p10", "polideology")


def support_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Low, moderate and high bands of the support and housework scales."""
    return _histories(spark, base_dir).select(
        "idpers", "year", "partner_support", "relatives_support", "housework_satisfaction"
    )


def sleep_problems_harmonize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sleep_problems variable from the old and new sleep items, chosen by wave."""
    return _histories(spark, base_dir).select("idpers", "year", "p_c06", "p_c06a", "sleep_problems")


def global_income_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact pooled median of total income over the corrected panel, and its count."""
    study = study_for(spark, base_dir)
    median, n = study.income_median()
    return spark.createDataFrame([(median, n)], "median_income double, n long")


def income_median_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """``above`` / ``below`` the pooled income median for every history row."""
    return _histories(spark, base_dir, income=True).select("idpers", "year", "iptotni", "income_level")


def clean_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Education years and both outcomes with non-response codes turned into nulls."""
    return _histories(spark, base_dir).select(
        "idpers", "year", F.col("edyear_clean").alias("edyear"), "hpyprtnr_depvar", "lifesat_depvar"
    )


def infer_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct levels of the coded scales and the income label, ranked in their own order."""
    hist = _histories(spark, base_dir, income=True)
    scales = [("p_n04", "p_n04"), ("p_n14", "p_n14"), ("p_f04", "p_f04")]
    items = [
        F.struct(
            F.lit(name).alias("variable"),
            F.when(F.col(c) >= 0, F.col(c)).cast("double").alias("num"),
            F.when(F.col(c) >= 0, F.col(c)).cast("string").alias("level"),
        )
        for name, c in scales
    ] + [
        F.struct(
            F.lit("income_level").alias("variable"),
            F.lit(None).cast("double").alias("num"),
            F.col("income_level").alias("level"),
        )
    ]
    long = hist.select(F.explode(F.array(*items)).alias("_p")).select("_p.*").filter(F.col("level").isNotNull())
    levels = long.groupBy("variable", "level").agg(F.first("num").alias("num"))
    rank = Window.partitionBy("variable").orderBy(F.col("num").asc_nulls_last(), F.col("level"))
    return levels.select("variable", "level", F.row_number().over(rank).cast("int").alias("position"))


def parent_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-person sum of the raw child counts over history rows, and a parent label."""
    hist = _histories(spark, base_dir)
    total = F.sum(F.coalesce(F.col("ownkid"), F.lit(0)).cast("long")).over(Window.partitionBy("idpers"))
    return hist.select("idpers", "year", total.alias("child_total")).select(
        "idpers",
        "year",
        "child_total",
        F.when(F.col("child_total") > 0, F.lit("parent")).otherwise(F.lit("non_parent")).alias("parent"),
    )


def approx_income_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled income median from a mergeable quantile sketch (rank error at most 0.001 n)."""
    return approx_median(study_for(spark, base_dir).corrected_panel(), "iptotni", 0.001)


def approx_income_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """``above`` / ``below`` labels of the history rows against the approximate median."""
    median = approx_income_median(spark, base_dir).first()["median_income"]
    hist = _histories(spark, base_dir)
    label = median_split(F.col("iptotni"), median) if median is not None else F.lit(None).cast("string")
    return hist.select("idpers", "year", label.alias("income_level"))


def approx_persons_by_canton_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct persons (2% error at 95%) and exact rows per recorded canton and wave."""
    return approx_distinct(study_for(spark, base_dir).current_panel(), ["canton", "year"], "idpers", 0.005)


def panel_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every answer a person-year ever had, and the time it was the current one."""
    rows = study_for(spark, base_dir).table("person_waves")
    with small_splits(spark):
        return materialize(row_versions(rows.filter(in_panel_years(rows)), PANEL_KEY, *DELIVERY_ORDER), "panel_versions")


def merge_wave_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten original wave files, each with its own column names and types, as one long panel."""
    return wave_file_panel(spark, base_dir)
