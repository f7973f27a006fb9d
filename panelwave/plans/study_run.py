"""The whole study in one job: from the original wave files to every result it reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelwave.plans import model_queries, panel_queries, profile_queries
from panelwave.plans.study import WaveFileStudy, register_study
from panelwave.session import work_dir

PROFILES = [
    "happiness_by_age", "happiness_by_sleep", "happiness_by_housework", "happiness_by_support", "happiness_event_study",
    "satisfaction_by_age", "satisfaction_event_study",
]
BANDS = ["happiness_by_age_band", "happiness_by_sleep_band", "satisfaction_by_age_band"]
SUMMARIES = ["age_distribution", "age_at_first_child", "support_summary", "happiness_distribution"]
MODELS = ["happiness_models", "happiness_model_fit"]
RESULTS = {
    "analysis_table": panel_queries.analysis_table,
    **{name: getattr(profile_queries, name) for name in [*SUMMARIES, *PROFILES, *[f"{p}_curve" for p in PROFILES], *BANDS]},
    **{name: getattr(model_queries, name) for name in MODELS},
}


def write_study(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Write every result of the study as a table below ``folder``; gives each result's number of rows.

    The corrections are applied to the panel of the wave files.  ``folder``
    must not hold results yet: tables are never added to or replaced.
    """
    study = f"wave-files-{uuid.uuid4().hex}"
    register_study(study, WaveFileStudy(spark, base_dir))
    rows = []
    for name, query in RESULTS.items():
        path = f"{folder}/{name}"
        query(spark, study).write.parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "result string, rows long")


def study_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the study into a new folder below the session's work folder."""
    return write_study(spark, base_dir, f"{work_dir(spark)}/study/{uuid.uuid4().hex}")
