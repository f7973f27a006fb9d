"""Physical plans: shuffles, pruning and pushdown of the main stages."""

from __future__ import annotations

import re

from pyarrow import parquet

from panelwave import session
from panelwave.operators.panel import build_histories
from panelwave.operators.quantiles import _bucket, _tagged, _Target
from panelwave.plans import codebook as cb
from panelwave.plans import profile_queries as pq
from panelwave.plans.study import PanelStudy, corrected_panel, current_panel, quarantined_rows, study_for
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_chain_is_one_exchange(spark):
    corrected = study_for(spark, data_dir("sf0.001")).corrected_panel()
    hist = build_histories(corrected, "idpers", "year", cb.MIN_OBSERVATIONS)
    text = plan_text(hist)
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1, text
    assert "idpers" in re.search(r"Exchange hashpartitioning\(([^)]*)\)", text).group(1)
    assert "EvalPython" not in text


def test_flagship_profile_reads_only_its_columns(spark):
    df = pq.happiness_event_study(spark, data_dir("sf0.001"))
    text = plan_text(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    read = {field.split(":")[0] for field in schema.split(",")}
    assert read == {"years_since_first_child", "sex_fct", "hpyprtnr_depvar"}, read
    assert "PushedFilters: [IsNotNull(sex_fct)" in text
    assert "EvalPython" not in text


def test_current_panel_combines_copies_before_the_shuffle(spark):
    person_waves = study_for(spark, data_dir("sf0.001")).table("person_waves")
    text = plan_text(current_panel(person_waves))
    # A partial aggregate sits below the only exchange.
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    below = text.split("Exchange hashpartitioning", 1)[1]
    assert "partial_max" in below


def test_corrections_leave_the_wide_panel_in_place(spark):
    study = study_for(spark, data_dir("sf0.001"))
    text = plan_text(corrected_panel(study.current_panel(), study.table("corrections")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 1 and "year" not in exchanges[0], text  # the corrections of each person
    assert "BroadcastHashJoin" in text


def test_a_wave_is_read_from_its_own_files(spark):
    panel = study_for(spark, data_dir("sf0.001")).current_panel()
    assert re.search(r"PartitionFilters: \[[^]]*year[^]]*2005", plan_text(panel.filter("year = 2005")))


def test_panel_and_quarantine_account_for_every_key(spark):
    rows = study_for(spark, data_dir("sf0.001")).table("person_waves").limit(40)
    moved = rows.unionByName(rows.selectExpr(*[f"{v} as year" if c == "year" else c for c in rows.columns for v in ["1900"]]))
    moved = moved.unionByName(rows.selectExpr(*["cast(null as int) as year" if c == "year" else c for c in rows.columns]))
    assert quarantined_rows(moved).count() == 80
    assert current_panel(moved).count() == rows.select("idpers", "year").distinct().count()


def test_whole_rows_are_sorted_in_small_pieces(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows.parquet")
    parquet.write_table(spark.range(4000, numPartitions=1).toArrow(), path, row_group_size=1000)
    monkeypatch.setattr(session, "SMALL_SPLIT", 5000)
    assert spark.read.parquet(path).rdd.getNumPartitions() == 1
    with session.small_splits(spark):
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    assert spark.read.parquet(path).rdd.getNumPartitions() == 1


def test_histories_and_income_median_do_not_store_the_corrected_panel(spark):
    study = PanelStudy(spark, data_dir("sf0.001"))
    study.histories()
    assert "current" in study._cache and "corrected" not in study._cache


def test_quantile_search_does_not_multiply_rows(spark):
    rows = spark.range(100).selectExpr("id % 2 as g", "cast(id as double) as _v")
    targets = [_Target(i, (g,), 0, lo, lo + 20.0, 0, 0) for i, (g, lo) in enumerate([(0, 0.0), (0, 50.0), (1, 10.0)])]
    found = _tagged(rows, targets, ["g"], _bucket(4))
    assert "Generate" not in plan_text(found)
    assert {r["tid"]: r["count"] for r in found.groupBy("t.tid").count().collect()} == {0: 11, 1: 11, 2: 10}


def test_person_means_are_computed_once_for_their_histogram(spark):
    assert "idpers" not in plan_text(pq.happiness_distribution(spark, data_dir("sf0.001")))


def test_model_histories_hold_only_the_columns_asked_for(spark):
    wanted = ["idpers", "year", "parenthood", "income_level"]
    study = PanelStudy(spark, data_dir("sf0.001"))
    some = study.histories(columns=wanted)
    assert some.columns == ["idpers", "year", "parenthood", "iptotni", "income_level"]
    everything = study.histories()
    assert set(some.columns) < set(everything.columns)
    assert some.exceptAll(everything.select(some.columns)).isEmpty() and some.count() == everything.count()
    assert study.base_histories(wanted[:2]).columns == study.base_histories().columns  # stored already
