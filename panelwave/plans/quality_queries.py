"""Checks of the raw deliveries, the survey codes and the household link.

These queries guard the inputs of every analysis: manifests against arrived
rows, late and re-sent answers, coded values against the value labels, item
coverage per wave, the questionnaire templates, and the person-to-household
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.operators import quality
from panelwave.plans import codebook as cb
from panelwave.plans.study import study_for
from panelwave.sources import waves

DELIVERY_COLUMNS = ["delivery_id", "delivered_at"]

# Household facts attached to person-years: household column -> output name.
HOUSEHOLD_FACTS = {
    "canton": "hh_canton",
    "com2_": "hh_com2",
    "nbpers": "hh_size",
    "h_h01": "hh_tenure",
    "ihtyni": "hh_income",
}


def code_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of coded variables and 0-10 scales that no label or range allows, with counts."""
    study = study_for(spark, base_dir)
    return quality.offending_values(
        study.current_panel(),
        cb.CODED_VARIABLES,
        study.table("code_labels"),
        cb.SCALE_VARIABLES,
        (0, 10),
        cb.NONRESPONSE_CODES,
    )


def decode_codes_from_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every coded answer of the current panel with its label, level order and status."""
    study = study_for(spark, base_dir)
    return quality.decode_with_labels(
        study.current_panel(), cb.CODED_VARIABLES, study.table("code_labels"), ["idpers", "year"]
    )


def _item_template(item: str) -> str:
    if item.startswith("p_"):
        return "p" + waves.YEAR_MARK + item[2:]
    return item + waves.YEAR_MARK


def wave_item_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave and item: valid, non-response and missing answer counts, and whether it was asked."""
    study = study_for(spark, base_dir)
    coverage = quality.item_coverage(study.current_panel(), cb.COVERAGE_ITEMS)
    mapping = spark.createDataFrame(
        [(item, _item_template(item)) for item in cb.COVERAGE_ITEMS], "item string, template string"
    )
    asked = (
        study.table("wave_variables")
        .groupBy("template", "year")
        .agg(F.first("present").alias("asked"))
        .join(mapping, "template")
        .select("item", "year", "asked")
    )
    return coverage.join(asked, ["item", "year"], "left").select(
        "item", "year", "rows", "valid", "nonresponse", "missing", "asked"
    )


def delivery_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivery's manifest row count against the rows that arrived for it."""
    study = study_for(spark, base_dir)
    return quality.delivery_reconciliation(study.table("person_waves"), study.table("deliveries"))


def late_and_resent_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wave: rows, rows not from the wave's own delivery, re-sent and changed person-years."""
    study = study_for(spark, base_dir)
    return quality.late_and_resent(study.table("person_waves"), study.table("deliveries"), DELIVERY_COLUMNS)


def household_join_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person-years matching zero or several household-years, with the match count."""
    study = study_for(spark, base_dir)
    return quality.join_cardinality(
        study.current_panel(), study.table("households"), ["idhous", "year"], ["idpers", "year"]
    ).select("idpers", "year", "idhous", "matches")


def household_join_check_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`household_join_check`, but fails when any person-year is returned."""
    bad = household_join_check(spark, base_dir)
    if bad.limit(1).count() > 0:
        raise ValueError("person-years without exactly one household-year; see household_join_check")
    return bad


def household_attach(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corrected panel with its household's wave facts and a canton mismatch flag."""
    study = study_for(spark, base_dir)
    attached = quality.attach_one(
        study.corrected_panel(), study.table("households"), ["idhous", "year"], HOUSEHOLD_FACTS
    )
    differs = F.when(
        F.col("canton").isNotNull() & F.col("hh_canton").isNotNull(), F.col("canton") != F.col("hh_canton")
    )
    return attached.withColumn("canton_differs", differs)


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wave-independent names of the questionnaire templates and how many waves asked each."""
    return waves.normalize_names(study_for(spark, base_dir).table("wave_variables"))


def resolve_wave_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every template resolved to each wave's column name, checked against the recorded one."""
    return waves.resolve_wave_columns(study_for(spark, base_dir).table("wave_variables"))


def suspect_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers of the corrected panel that contradict the same person's other answers."""
    return quality.contradicting_answers(study_for(spark, base_dir).corrected_panel())
