"""Descriptive queries over the person histories: profiles, curves, histograms, summaries.

A *profile* is the mean outcome per group of the histories (one aggregate,
combined map-side).  A *curve* clips a profile to its plotted axis limits and
smooths each series with LOESS; a *band* adds the pointwise confidence band.
Histograms share one set of edges across facets; summaries count levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.operators.describe import (
    clip_points,
    entity_mean,
    group_profile,
    histogram,
    summarize_categorical,
    summarize_numeric,
)
from panelwave.operators.smooth import loess_curve
from panelwave.plans import codebook as cb
from panelwave.plans.study import study_for
from panelwave.session import materialize

HAPPY, SATISFIED = "hpyprtnr_depvar", "lifesat_depvar"


def known_sex() -> F.Column:
    """Sex is man or woman (a null comparison drops unknown sex too)."""
    return F.col("sex_fct") != F.lit("other")


def _hist(spark: SparkSession, base_dir: str, income: bool = False) -> DataFrame:
    return study_for(spark, base_dir).histories(income=income)


# --- profiles ---------------------------------------------------------------


def happiness_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean happiness with partner by years since the first child and sex (man, woman)."""
    rows = _hist(spark, base_dir).filter(known_sex())
    return group_profile(rows, ["years_since_first_child", "sex_fct"], HAPPY, "mean_hpyprtnr", "n_non_missing_hpyprtnr")


def happiness_event_study_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship event-study profile split further by language region."""
    rows = _hist(spark, base_dir).filter(known_sex())
    return group_profile(
        rows, ["years_since_first_child", "sex_fct", "langregion"], HAPPY, "mean_hpyprtnr", "n_non_missing_hpyprtnr"
    )


def happiness_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean happiness with partner by parenthood and age."""
    return group_profile(_hist(spark, base_dir), ["parenthood", "age"], HAPPY, "mean_hpyprtnr", "n_non_missing_hpyprtnr")


def _by_known(spark: SparkSession, base_dir: str, factor: str) -> DataFrame:
    prof = group_profile(
        _hist(spark, base_dir), ["parenthood", factor, "age"], HAPPY, "mean_hpyprtnr", "n_non_missing_hpyprtnr"
    )
    return prof.filter(F.col(factor).isNotNull())


def happiness_by_sleep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean happiness with partner by parenthood, known sleep problems and age."""
    return _by_known(spark, base_dir, "sleep_problems")


def happiness_by_housework(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean happiness with partner by parenthood, known housework satisfaction and age."""
    return _by_known(spark, base_dir, "housework_satisfaction")


def happiness_by_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean happiness with partner by parenthood, known partner support and age."""
    return _by_known(spark, base_dir, "partner_support")


def satisfaction_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean life satisfaction by parenthood and age, for ages above 16."""
    rows = _hist(spark, base_dir).filter(F.col("age") > 16)
    return group_profile(rows, ["parenthood", "age"], SATISFIED, "mean_lifesat")


def satisfaction_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean life satisfaction by years since the first child and sex, all sexes kept."""
    return group_profile(
        _hist(spark, base_dir), ["years_since_first_child", "sex_fct"], SATISFIED, "mean_lifesat", "n_non_missing_lifesat"
    )


def censored_event_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship profile rows inside the plotted axis limits (those entering its curve)."""
    x_lim, y_lim = cb.CURVE_LIMITS["happiness_event_study"]
    return clip_points(happiness_event_study(spark, base_dir), "years_since_first_child", "mean_hpyprtnr", x_lim, y_lim)


# --- curves and bands -------------------------------------------------------

# profile name -> (profile query, x column, y column, series columns)
CURVES = {
    "happiness_by_age": (happiness_by_age, "age", "mean_hpyprtnr", ["parenthood"]),
    "happiness_by_sleep": (happiness_by_sleep, "age", "mean_hpyprtnr", ["parenthood", "sleep_problems"]),
    "happiness_by_housework": (
        happiness_by_housework, "age", "mean_hpyprtnr", ["parenthood", "housework_satisfaction"]
    ),
    "happiness_by_support": (happiness_by_support, "age", "mean_hpyprtnr", ["parenthood", "partner_support"]),
    "happiness_event_study": (happiness_event_study, "years_since_first_child", "mean_hpyprtnr", ["sex_fct"]),
    "satisfaction_by_age": (satisfaction_by_age, "age", "mean_lifesat", ["parenthood"]),
    "satisfaction_event_study": (satisfaction_event_study, "years_since_first_child", "mean_lifesat", ["sex_fct"]),
}


def profile_curve(spark: SparkSession, base_dir: str, name: str, band: bool = False) -> DataFrame:
    """LOESS curve (and optionally band) of the named profile after clipping to its limits."""
    query, x, y, series = CURVES[name]
    x_lim, y_lim = cb.CURVE_LIMITS[name]
    points = clip_points(query(spark, base_dir), x, y, x_lim, y_lim)
    return loess_curve(points, x, y, series, cb.LOESS_SPAN, cb.LOESS_POINTS, band=band)


def happiness_by_age_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed happiness-by-age trend per parenthood state."""
    return profile_curve(spark, base_dir, "happiness_by_age")


def happiness_by_sleep_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed happiness-by-age trend per parenthood state and sleep problems."""
    return profile_curve(spark, base_dir, "happiness_by_sleep")


def happiness_by_housework_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed happiness-by-age trend per parenthood state and housework satisfaction."""
    return profile_curve(spark, base_dir, "happiness_by_housework")


def happiness_by_support_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed happiness-by-age trend per parenthood state and partner support."""
    return profile_curve(spark, base_dir, "happiness_by_support")


def happiness_event_study_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed flagship trend over years since the first child, per sex."""
    return profile_curve(spark, base_dir, "happiness_event_study")


def satisfaction_by_age_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed life-satisfaction-by-age trend per parenthood state."""
    return profile_curve(spark, base_dir, "satisfaction_by_age")


def satisfaction_event_study_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoothed life-satisfaction trend over years since the first child, per sex."""
    return profile_curve(spark, base_dir, "satisfaction_event_study")


def happiness_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Happiness-by-age curve with standard error and 95% pointwise band."""
    return profile_curve(spark, base_dir, "happiness_by_age", band=True)


def happiness_by_sleep_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Happiness curves by parenthood and sleep problems with 95% pointwise bands."""
    return profile_curve(spark, base_dir, "happiness_by_sleep", band=True)


def satisfaction_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Life-satisfaction-by-age curves with 95% pointwise bands."""
    return profile_curve(spark, base_dir, "satisfaction_by_age", band=True)


# --- histograms and summaries -----------------------------------------------


def age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age histogram of person-years by parenthood and sex (man, woman)."""
    rows = _hist(spark, base_dir).filter(known_sex())
    return histogram(rows, "age", ["parenthood", "sex_fct"])


def age_at_first_child(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of age at the flagged first-child waves, by sex."""
    rows = _hist(spark, base_dir).filter(F.col("first_child") == 1)
    return histogram(rows, "age", ["sex_fct"])


def person_mean_happiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's mean happiness with partner, waves and answers."""
    return entity_mean(_hist(spark, base_dir), "idpers", HAPPY, "mean_hpyprtnr")


def happiness_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of per-person mean happiness, every person counted once."""
    # Stored, since the histogram reads the means twice: for its edges and for its counts.
    means = materialize(person_mean_happiness(spark, base_dir).select("mean_hpyprtnr"), "person_means")
    return histogram(means, "mean_hpyprtnr")


def support_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level counts and shares of partner support, relatives' support and housework satisfaction."""
    return summarize_categorical(
        _hist(spark, base_dir), ["partner_support", "relatives_support", "housework_satisfaction"]
    )


def demographic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level counts and shares of the decoded demographic factors."""
    return summarize_categorical(
        _hist(spark, base_dir, income=True), ["sex_fct", "marriage", "separation", "langregion", "parenthood", "income_level"]
    )


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count, mean, SD, extremes and quartiles of the numeric analysis variables."""
    return summarize_numeric(
        _hist(spark, base_dir),
        {
            "age": F.col("age"),
            "edyear": F.col("edyear_clean"),
            "iptotni": F.col("iptotni"),
            "hpyprtnr_depvar": F.col(HAPPY),
            "lifesat_depvar": F.col(SATISFIED),
        },
    )
