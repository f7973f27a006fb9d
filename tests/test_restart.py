"""Restartable loads: a stopped merge or stream resumes from its saved progress.

The delivered rows are split into two arrivals written as separate files;
the stream runs on the first, stops, and is started again from its saved
state once the second has arrived.  The final tables must equal the batch
answers over all rows, with nothing counted twice.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.plans import panel_queries, profile_queries, stream_queries
from panelwave.plans.study import reset_studies
from panelwave.sources.tables import PERSON_WAVES, read_table
from panelwave.streaming.ingest import ingest_stream, merge_source, panel_store, upsert_deliveries
from panelwave.streaming.person_state import PersonState
from panelwave.streaming.profile import ANSWERED, before_and_now, known_persons, stream_event_study
from tests.conftest import canonical, data_dir


def write_arrival(df, path: str) -> None:
    """One Parquet file holding ``df``'s rows with the declared schema."""
    pq.write_table(df.select(*PERSON_WAVES.fieldNames()).toArrow(), path)


def arrivals(spark, base):
    rows = read_table(spark, base, "person_waves")
    cut = rows.agg(F.percentile_approx(F.col("delivery_id"), 0.5)).first()[0]
    return rows.filter(F.col("delivery_id") <= cut), rows.filter(F.col("delivery_id") > cut)


def test_stream_ingest_resumes_without_duplicates(spark):
    base = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-restart-")
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    first, second = arrivals(spark, base)
    write_arrival(first, os.path.join(inbox, "a.parquet"))
    ingest_stream(spark, inbox, os.path.join(work, "panel")).count()
    write_arrival(second, os.path.join(inbox, "b.parquet"))
    panel = ingest_stream(spark, inbox, os.path.join(work, "panel"))
    want = panel_queries.current_panel(spark, base)
    cols = want.columns
    assert canonical([tuple(r) for r in panel.select(*cols).collect()]) == canonical([tuple(r) for r in want.collect()])


def test_stream_profile_resumes_without_double_counting(spark):
    base = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-restart-")
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    first, second = arrivals(spark, base)
    corrections = read_table(spark, base, "corrections")
    # The late half arrives first: revisions must still reach the profile.
    write_arrival(second, os.path.join(inbox, "a.parquet"))
    stream_event_study(spark, inbox, corrections, os.path.join(work, "state")).count()
    write_arrival(first, os.path.join(inbox, "b.parquet"))
    got = stream_event_study(spark, inbox, corrections, os.path.join(work, "state"))
    want = profile_queries.happiness_event_study(spark, base)
    cols = want.columns
    assert canonical([tuple(r) for r in got.select(*cols).collect()]) == canonical([tuple(r) for r in want.collect()])


def test_delivery_merge_stopped_half_way_resumes(spark):
    base = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-restart-")
    person_waves = read_table(spark, base, "person_waves")
    deliveries = read_table(spark, base, "deliveries")
    store = os.path.join(work, "store")
    upsert_deliveries(spark, person_waves, deliveries, store, stop_after=5).count()
    merged = upsert_deliveries(spark, person_waves, deliveries, store)
    again = upsert_deliveries(spark, person_waves, deliveries, store)
    want = panel_queries.current_panel(spark, base)
    cols = want.columns
    expected = canonical([tuple(r) for r in want.collect()])
    assert canonical([tuple(r) for r in merged.select(*cols).collect()]) == expected
    assert canonical([tuple(r) for r in again.select(*cols).collect()]) == expected
    assert merged.filter(F.col("merged_delivery_id") != F.col("delivery_id")).count() == 0


def test_delivery_merge_picks_up_deliveries_that_arrive_later(spark):
    base = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-restart-")
    person_waves = read_table(spark, base, "person_waves")
    deliveries = read_table(spark, base, "deliveries")
    store = os.path.join(work, "store")
    cut = deliveries.agg(F.percentile_approx(F.col("delivered_at"), 0.5)).first()[0]
    early = deliveries.filter(F.col("delivered_at") <= F.lit(cut))
    early_rows = person_waves.join(early.select("delivery_id"), "delivery_id", "left_semi")
    upsert_deliveries(spark, early_rows, early, store).count()
    # The rest of the deliveries arrive after the first run finished.
    merged = upsert_deliveries(spark, person_waves, deliveries, store)
    want = panel_queries.current_panel(spark, base)
    cols = want.columns
    assert canonical([tuple(r) for r in merged.select(*cols).collect()]) == canonical([tuple(r) for r in want.collect()])


def test_stream_queries_follow_a_table_as_it_changes(spark):
    """Several part files, later, replaced and removed files and changed corrections all reach the answers."""
    source, base = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-table-")
    table = os.path.join(base, "person_waves.parquet")
    os.makedirs(table)
    first, second = arrivals(spark, source)
    corrections = read_table(spark, source, "corrections")
    fixed = os.path.join(base, "corrections.parquet")

    def check() -> None:
        reset_studies()
        for streamed, batch in (
            (stream_queries.streaming_panel_ingest, panel_queries.current_panel),
            (stream_queries.streaming_event_study_profile, profile_queries.happiness_event_study),
        ):
            want = batch(spark, base)
            got = streamed(spark, base).select(*want.columns)
            assert canonical([tuple(r) for r in got.collect()]) == canonical([tuple(r) for r in want.collect()])

    pq.write_table(corrections.filter("correction_id % 2 = 0").toArrow(), fixed)
    write_arrival(second.filter("idpers % 2 = 0"), os.path.join(table, "part-0.parquet"))
    write_arrival(second.filter("idpers % 2 = 1").limit(50), os.path.join(table, "part-1.parquet"))
    check()
    write_arrival(first, os.path.join(table, "part-2.parquet"))
    write_arrival(second.filter("idpers % 2 = 1"), os.path.join(table, "part-1.parquet"))
    pq.write_table(corrections.toArrow(), fixed)
    check()

    # fewer persons and other answers under an old name, and one file less
    changed = first.filter("idpers % 3 = 0").withColumn("p_f54", F.when(F.col("p_f54") > 4, 1).otherwise(F.col("p_f54")))
    write_arrival(changed, os.path.join(table, "part-2.parquet"))
    pq.write_table(corrections.filter("correction_id % 3 > 0").toArrow(), fixed)
    check()
    os.rename(os.path.join(table, "part-0.parquet"), os.path.join(base, "removed.parquet"))
    check()


class Remembered:
    """One person's state, as a handle gives it."""

    value = None

    def getValueState(self, name, schema):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_a_person_returns_only_when_something_changed():
    schema = "answers array<struct<year int, delivery int, y int>>, fixes array<struct<variable string, value int>>, noted_at long"
    person = PersonState(T.StructType.fromDDL(schema))
    person.init(Remembered())

    def told(*rows):
        named = [
            Row(
                answer=a and dict(zip(("year", "delivery", "y"), a)),
                fixes=None if f is None else [dict(zip(("variable", "value"), x)) for x in f],
                noted_at=at,
            )
            for a, f, at in rows
        ]
        found = person.handleInputRows((7,), iter(named), None)
        return [(r.sign, *[[tuple(x.values()) for x in held] for held in (r.answers, r.fixes)]) for r in found]

    # wave, delivery, answer
    first, resent = (2001, 1, None), (2001, 1, 5)
    assert told((first, None, None), (first, None, None)) == [(1, [first], [])]
    assert told((first, None, None)) == []
    assert told((resent, None, None), (first, None, None)) == [(-1, [first], []), (1, [resent], [])]
    assert told(((2001, 0, 9), None, None)) == []
    assert told((None, [("sex", 1)], 3), (None, [("sex", 2)], 2)) == [(-1, [resent], []), (1, [resent], [("sex", 1)])]
    assert told((None, [], 4)) == [(-1, [resent], [("sex", 1)]), (1, [resent], [])]


def test_the_profile_tells_persons_before_a_batch_from_now(spark):
    def answer(seen: int, year: int, delivered: int, y: int):
        rest = [F.lit(y if c == "p_f54" else None).cast(PERSON_WAVES[c].dataType).alias(c) for c in ANSWERED]
        order = [F.lit(v).alias(n) for n, v in (("year", year), ("delivered", delivered), ("delivery_id", 1))]
        return F.struct(F.lit(seen).alias("seen"), F.struct(*order, *rest).alias("answer"))

    def note(at: int, seen: int, *fixes: str):
        return F.struct(F.lit(at).alias("noted_at"), F.lit(seen).alias("seen"), F.array(*map(F.lit, fixes)).alias("fixes"))

    # batch 3 brings a newer and an older answer for known waves, a new wave and a correction
    told = [answer(1, 2001, 5, 7), answer(2, 2000, 5, 6), answer(3, 2001, 9, 8), answer(3, 2000, 4, 1), answer(3, 2002, 1, 2)]
    known = spark.range(1).select(
        F.lit(3).alias("now"), F.col("id").alias("idpers"), F.array(*told).alias("answers"), F.array(note(1, 1, "a"), note(2, 3)).alias("notes")
    )
    found = {r["sign"]: ([(a["year"], a["p_f54"]) for a in r["answers"]], r["fixes"]) for r in before_and_now(known).collect()}
    assert found == {-1: ([(2000, 6), (2001, 7)], ["a"]), 1: ([(2000, 6), (2001, 8), (2002, 2)], [])}
    assert [r["sign"] for r in before_and_now(known.withColumn("answers", F.array(told[4]))).collect()] == [1]


def test_the_profile_keeps_persons_without_a_python_call_each(spark):
    folder = tempfile.mkdtemp(prefix="run-restart-")
    plan = known_persons(spark, os.path.join(data_dir("sf0.001"), "person_waves.parquet"), folder)._jdf.queryExecution().analyzed().toString()
    assert "collect_set" in plan and "Python" not in plan and "TransformWithState" not in plan


def test_deliveries_that_share_waves_rewrite_them_once(spark):
    """However many deliveries touch a wave, a run stores it again only once, and settles what a stopped run left."""
    day = datetime.datetime(2005, 1, 1)
    rows = [(person, 2001 + person % 2, d, day + datetime.timedelta(d), d) for d in range(1, 5) for person in range(6)]
    names = "idpers long, year int, delivery_id long, delivered_at timestamp_ntz, p_f54 int"
    known = spark.createDataFrame(rows, names)
    waves = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PERSON_WAVES])
    folder = os.path.join(tempfile.mkdtemp(prefix="run-restart-"), "store")
    panel = upsert_deliveries(spark, waves, waves.select("delivery_id", "delivered_at").distinct(), folder)
    assert sorted((r["idpers"], r["year"], r["p_f54"]) for r in panel.collect()) == [(p, 2001 + p % 2, 4) for p in range(6)]
    store = panel_store(spark, folder)
    assert sum(not r["adds"] for r in store.log()) == 2 and not store.grown_parts()

    late = waves.filter("delivery_id = 4").withColumns({"delivered_at": F.lit(day + datetime.timedelta(9)).cast("timestamp_ntz"), "p_f54": F.lit(9)})
    assert merge_source(store, "late", late) == [2001, 2002] and store.grown_parts() == ["2001", "2002"]
    again = upsert_deliveries(spark, waves, waves.select("delivery_id", "delivered_at").distinct(), folder)
    assert [r["p_f54"] for r in again.collect()] == [9] * 6
