"""Incremental and streaming loads of the panel, and the live flagship profile.

Their state (the stored panel, contributions, stream offsets) lives below
the library's work folder (:func:`panelwave.session.work_dir`), in a folder
derived from the input folder, so running a query again resumes from its
saved progress instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from panelwave.plans.study import study_for
from panelwave.session import work_dir
from panelwave.sources.tables import PERSON_WAVES, table_path
from panelwave.streaming.ingest import ingest_stream, upsert_deliveries
from panelwave.streaming.profile import stream_event_study

PANEL_COLUMNS = PERSON_WAVES.fieldNames()


def state_dir(spark: SparkSession, base_dir: str, job: str) -> str:
    """Stable state folder of ``job`` over the input folder ``base_dir``."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/state/{job}/{digest}"


def incremental_panel_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored panel after merging every delivery in order (restartable)."""
    study = study_for(spark, base_dir)
    panel = upsert_deliveries(
        spark, study.table("person_waves"), study.table("deliveries"), state_dir(spark, base_dir, "upsert")
    )
    return panel.select(*PANEL_COLUMNS, "merged_delivery_id")


def streaming_panel_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current panel maintained from ``person_waves`` read as a stream."""
    path = table_path(base_dir, "person_waves")
    return ingest_stream(spark, path, state_dir(spark, base_dir, "ingest")).select(*PANEL_COLUMNS)


def streaming_event_study_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship event-study profile maintained while ``person_waves`` streams in."""
    path = table_path(base_dir, "person_waves")
    corrections = study_for(spark, base_dir).table("corrections")
    return stream_event_study(spark, path, corrections, state_dir(spark, base_dir, "event_profile"))
