"""Incremental loading of deliveries into the current panel, in batch and as a stream.

Both paths merge one source at a time into a :class:`VersionedStore` of the
panel, split into parts by wave year:

* :func:`upsert_deliveries` writes the rows of all new deliveries in one pass,
  each delivery apart, and then merges one delivery after the other in
  ``delivered_at`` order (ties by ``delivery_id``);
* :func:`ingest_stream` reads the files of ``person_waves`` as a Structured
  Streaming source and merges each micro-batch in ``foreachBatch``.  A file that
  was replaced or removed makes the stored panel stale: the whole table is
  then read again into an empty store.

A merge adds the source's rows to the years they belong to, and every run ends
by settling the years that have grown: the latest delivered row per
person-year stays (later ``delivered_at`` wins, ties by higher ``delivery_id``;
exact repeats collapse).  So a run rewrites a year at most once, however many
of its sources touch it.  Rows arriving years late simply land in their
year's part: lateness drops nothing.  Sources already in the store's log are skipped, and the stream's
own checkpoint keeps its offsets, so a restart resumes without duplicates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.operators.panel import latest_per_key
from panelwave.plans import codebook as cb
from panelwave.sources.tables import PERSON_WAVES
from panelwave.streaming.store import VersionedStore, completed_folders

PANEL_KEY = ("idpers", "year")
DELIVERY_ORDER = ("delivered_at", "delivery_id")


def panel_store(spark: SparkSession, path: str) -> VersionedStore:
    return VersionedStore(spark, path, PERSON_WAVES, "year")


def merge_source(store: VersionedStore, source_id: str, rows: DataFrame) -> list[int]:
    """Add one source's rows to the panel store; returns the years it touched, which :func:`settle` brings up to date.

    Does nothing (and returns an empty list) if the source was merged before.
    """
    if source_id in store.merged_sources():
        return []
    rows = rows.filter(F.col("year").between(cb.FIRST_WAVE, cb.LAST_WAVE)).select(*PERSON_WAVES.fieldNames())
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    store.commit(source_id, rows, [str(y) for y in years], adds=True)
    return years


def settle(store: VersionedStore) -> DataFrame:
    """Leave only the latest row per person-year in the years that have grown, and return the panel.

    A run that stopped before this is settled by the next one.
    """
    if grown := store.grown_parts():
        latest = latest_per_key(store.read_parts(grown), PANEL_KEY, DELIVERY_ORDER)
        store.commit(f"settled-{store.next_sequence()}", latest, grown)
    return store.read()


def upsert_deliveries(
    spark: SparkSession,
    person_waves: DataFrame,
    deliveries: DataFrame,
    store_path: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge every delivery into the stored panel, oldest first, and return the panel.

    Rows of a delivery that the manifest lacks are merged too, by the time of
    their first row.
    ``stop_after`` merges at most that many new deliveries in this call (to
    spread a backlog over several runs); a later call continues.  The result
    adds ``merged_delivery_id``, the delivery whose row is current.
    """
    store = panel_store(spark, store_path)
    done = store.merged_sources()
    wave = F.when(F.col("year").between(cb.FIRST_WAVE, cb.LAST_WAVE), F.col("year"))
    found = person_waves.groupBy("delivery_id").agg(F.min("delivered_at").alias("delivered_at"), F.collect_set(wave).alias("years"))
    years = {r["delivery_id"]: (r["delivered_at"], sorted(r["years"])) for r in found.collect()}
    manifest = {r["delivery_id"]: r["delivered_at"] for r in deliveries.select("delivery_id", "delivered_at").collect()}
    manifest = {delivery: at for delivery, (at, _) in years.items()} | manifest
    order = sorted(manifest, key=lambda d: [(x is not None, x) for x in (manifest[d], d)])
    new = [d for d in order if f"delivery-{d}" not in done][:stop_after]
    if new:
        run = uuid.uuid4().hex
        wanted = F.coalesce(F.col("delivery_id").isin([d for d in new if d is not None]), F.lit(None in new))
        delivery = F.coalesce(F.col("delivery_id").cast("string"), F.lit("None"))
        store.write(person_waves.filter(wave.isNotNull() & wanted), F.concat(F.lit(f"{run}-"), delivery))
        for d in new:
            store.record(f"delivery-{d}", years[d][1] if d in years else [], f"{run}-{d}", adds=True)
    return settle(store).withColumn("merged_delivery_id", F.col("delivery_id"))


def stream_person_waves(spark: SparkSession, path: str, max_files: int | None = 64) -> DataFrame:
    """The ``person_waves`` table at ``path``, one file or a folder of files, as a streaming DataFrame.

    A batch holds at most ``max_files`` files, or all new ones if that is None.
    """
    # as a pattern, since a plain path would have to be a folder
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(PERSON_WAVES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def input_generation(spark: SparkSession, path: str, state_path: str) -> int:
    """How often files that were read before have been replaced or removed; to be asked once before each run.

    A stream remembers files by name only, and what was stored may hold rows
    that are gone, so a new generation needs progress and stores of its own.
    """
    now = spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
    runs = completed_folders(spark, f"{state_path}/_inputs/*")
    generation = int(runs[-1].rsplit("/", 1)[1].split("-")[0]) if runs else 0
    if runs:
        before = spark.read.parquet(runs[-1]).toDF("path", "old_time", "old_length")
        same = F.col("old_time").eqNullSafe(F.col("modificationTime")) & F.col("old_length").eqNullSafe(F.col("length"))
        generation += not before.join(now, "path", "left").filter(~same).isEmpty()
    now.write.parquet(f"{state_path}/_inputs/{generation:06d}-{len(runs):06d}")
    return generation


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    timeout_s: float | None = None,
    mode: str = "append",
) -> None:
    """Process everything available in ``stream`` with ``handle_batch``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, path: str, store_path: str) -> DataFrame:
    """Bring the stored current panel up to date with the ``person_waves`` table at ``path``."""
    generation = input_generation(spark, path, store_path)
    store = panel_store(spark, f"{store_path}/panel/{generation}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_source(store, f"batch-{generation}-{batch_id}", batch)

    run_stream(stream_person_waves(spark, path), f"{store_path}/_stream/{generation}", handle)
    return settle(store)
