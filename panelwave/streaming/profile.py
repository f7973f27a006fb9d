"""The flagship event-study profile, kept up to date while deliveries stream in.

A late or re-sent row can change a person's whole history (filled child
counts, first-child flag, event time), so the profile cannot be updated by
adding the new rows alone.  Spark's state store therefore keeps all different
answers and corrections of every person, each with the time of the batch that
brought it.  Each micro-batch

1. gets from it those persons whom its rows touch, and reads nobody else;
2. tells what was known of them before from what is known now, and builds both
   histories with the same operators as the batch query; and
3. stores by how much each cell of the profile changes, a few hundred rows.

The profile is the sum of these changes.  Changed corrections reach the
persons as a second stream.  A batch that is repeated after a stop starts from
the same state, keeps its time, and counts once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.functions.recode import decode_labels, sentinel_to_null
from panelwave.operators.panel import apply_corrections, build_histories
from panelwave.plans import codebook as cb
from panelwave.session import materialize, small_splits
from panelwave.sources.tables import PERSON_WAVES
from panelwave.streaming.ingest import input_generation, run_stream, stream_person_waves
from panelwave.streaming.store import completed_folders

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: The profile needs no column after the outcome, and ties between deliveries are settled in this order.
ANSWERED = [c for c in PERSON_WAVES.fieldNames() if c not in ("idpers", "year")]
ANSWERED = ANSWERED[: ANSWERED.index("p_f54") + 1]
#: What the histories and the profile read of an answer.
PROFILED = ["year", *cb.CORRECTABLE, "nbb_", "p_f54"]
FIX = "entered_at long, correction_id long, year int, age int, variable string, new_value int"
PERSON_FIXES = f"idpers long, fixes array<struct<{FIX.replace(' ', ':').replace(',:', ', ')}>>, noted_at long"
CHANGES = "years_since_first_child int, sex_fct string, n long, sum_y long, cnt_y long"


def micros(moment: str) -> Column:
    return F.unix_micros(F.col(moment).cast("timestamp"))


def profile_changes(persons: DataFrame) -> DataFrame:
    """By how much the profile's cells change if persons with ``sign`` -1 leave it and those with 1 enter."""
    who = F.struct("idpers", "sign").alias("idpers")
    answers = persons.select(who, F.inline("answers"))
    fixes = persons.select(who, F.inline("fixes"))
    hist = build_histories(apply_corrections(answers, fixes, cb.CORRECTABLE), "idpers", "year", cb.MIN_OBSERVATIONS)
    rows = hist.select(
        "years_since_first_child",
        decode_labels(F.col("sex"), cb.SEX_LABELS).alias("sex_fct"),
        F.col("idpers.sign").alias("sign"),
        sentinel_to_null(F.col("p_f54")).alias("y"),
    ).filter(F.col("sex_fct") != F.lit("other"))
    return rows.groupBy("years_since_first_child", "sex_fct").agg(
        F.sum("sign").cast("long").alias("n"),
        F.coalesce(F.sum(F.col("sign") * F.col("y")), F.lit(0)).cast("long").alias("sum_y"),
        F.coalesce(F.sum(F.when(F.col("y").isNotNull(), F.col("sign"))), F.lit(0)).cast("long").alias("cnt_y"),
    )


def profile_from_changes(changes: DataFrame) -> DataFrame:
    """The event-study profile from all changes so far."""
    cells = changes.groupBy("years_since_first_child", "sex_fct").agg(*[F.sum(c).alias(c) for c in ("n", "sum_y", "cnt_y")])
    return cells.filter("n > 0").select(
        "years_since_first_child",
        "sex_fct",
        "n",
        F.when(F.col("cnt_y") > 0, F.col("sum_y") / F.col("cnt_y")).alias("mean_hpyprtnr"),
        F.col("cnt_y").alias("n_non_missing_hpyprtnr"),
    )


def note_corrections(spark: SparkSession, corrections: DataFrame, folder: str) -> None:
    """Add to ``folder`` all corrections of every person for whom they differ from those noted there last."""
    entry = F.struct(micros("entered_at").alias("entered_at"), "correction_id", "year", "age", "variable", "new_value")
    now = corrections.groupBy("idpers").agg(F.sort_array(F.collect_list(entry)).alias("fixes"))
    if completed_folders(spark, f"{folder}/*"):
        noted = spark.read.schema(PERSON_FIXES).option("recursiveFileLookup", True).parquet(folder)
        before = noted.groupBy("idpers").agg(F.max_by("fixes", "noted_at").alias("old"))
        none = F.array().cast(now.schema["fixes"].dataType)
        now = (
            now.join(before, "idpers", "full")
            .select("idpers", F.coalesce("fixes", none).alias("fixes"), F.coalesce("old", none).alias("old"))
            .filter("fixes != old")
            .drop("old")
        )
    now.withColumn("noted_at", F.lit(time.time_ns() // 1000)).write.parquet(f"{folder}/{uuid.uuid4().hex}")


def latest_answers(answers: Column) -> Column:
    """Of a person's sorted ``answers``, the last one of each wave, with the columns that the profile reads."""
    last = F.filter(answers, lambda a, i: F.coalesce(F.get(answers, i + 1)["year"] != a["year"], F.lit(True)))
    return F.transform(last, lambda a: F.struct(*[a[c].alias(c) for c in PROFILED]))


def before_and_now(known: DataFrame) -> DataFrame:
    """Every person of ``known`` as they were before the batch of time ``now`` (``sign`` -1) and as they are since (1).

    ``answers`` and ``notes`` hold all that was ever ``seen`` of the person.
    Persons of whom nothing was known before come once.
    """
    states = F.array(*[
        F.struct(
            F.lit(sign).alias("sign"),
            F.sort_array(F.transform(F.filter("answers", held), lambda a: a["answer"])).alias("answers"),
            F.array_max(F.filter("notes", held))["fixes"].alias("fixes"),
        )
        for sign, held in ((-1, lambda x: x["seen"] != F.col("now")), (1, lambda x: F.lit(True)))
    ])
    persons = known.select("idpers", F.inline(states)).filter(F.size("answers") > 0)
    return persons.withColumn("answers", latest_answers(F.col("answers")))


def known_persons(spark: SparkSession, path: str, fixes: str) -> DataFrame:
    """All that is known of the persons whom new rows at ``path`` or in the noted corrections touch, as a stream."""
    # all new files make one batch, so a person is read and stored once however many files they are in
    waves = stream_person_waves(spark, path, None).filter(F.col("year").between(cb.FIRST_WAVE, cb.LAST_WAVE))
    answer = F.struct("year", micros("delivered_at").alias("delivered"), "delivery_id", *ANSWERED)
    noted = spark.readStream.schema(PERSON_FIXES).option("recursiveFileLookup", True).parquet(fixes)
    news = waves.select("idpers", answer.alias("answer")).unionByName(noted, allowMissingColumns=True)
    news = news.withColumn("seen", F.current_timestamp())
    return (
        news.groupBy("idpers")
        .agg(
            F.collect_set(F.when(F.col("answer").isNotNull(), F.struct("seen", "answer"))).alias("answers"),
            F.collect_set(F.when(F.col("fixes").isNotNull(), F.struct("noted_at", "seen", "fixes"))).alias("notes"),
        )
        .withColumn("now", F.current_timestamp())
    )


def stream_event_study(spark: SparkSession, path: str, corrections: DataFrame, state_path: str) -> DataFrame:
    """Read what is new in the ``person_waves`` table at ``path`` and return the current profile.

    If files that were read before have been replaced or removed, the profile is built afresh.
    """
    generation = input_generation(spark, path, state_path)
    note_corrections(spark, corrections, f"{state_path}/_corrections")
    folder = f"{state_path}/cells/{generation}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        persons = materialize(before_and_now(batch), "changed-persons")
        profile_changes(persons).write.parquet(f"{folder}/{batch_id}/{uuid.uuid4().hex}")

    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        with small_splits(spark):
            known = known_persons(spark, path, f"{state_path}/_corrections")
            run_stream(known, f"{state_path}/_persons/{generation}", handle, mode="update")
    finally:
        spark.conf.set(STATE_STORE, provider)
    once = {run.rsplit("/", 2)[1]: run for run in completed_folders(spark, f"{folder}/*/*")}
    changes = spark.read.schema(CHANGES).parquet(*once.values()) if once else spark.createDataFrame([], CHANGES)
    return profile_from_changes(changes)
