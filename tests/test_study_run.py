"""The whole study on the original wave files."""

from __future__ import annotations

from panelwave.plans import profile_queries
from panelwave.plans.study import WaveFileStudy, register_study
from panelwave.plans.study_run import RESULTS, write_study
from panelwave.sources.waves import panel_name_in_wave
from tests.conftest import canonical, data_dir


def test_names_in_wave_files():
    names = {("p04c06a", 2004): "p_c06a", ("h99h01", 1999): "h_h01", ("com2_04", 2004): "com2_", ("idhous00", 2000): "idhous", ("iwyni", 2000): "iwyni", ("p04c04", 2004): "p_c04"}
    assert {k: panel_name_in_wave(*k) for k in names} == names


def test_every_result_is_written_as_its_query_gives_it(spark, tmp_path):
    base = data_dir("sf0.001")
    rows = {r["result"]: r["rows"] for r in write_study(spark, base, f"{tmp_path}/first").collect()}
    assert rows.keys() == RESULTS.keys() and len(rows) == 24 and all(rows.values())
    register_study("again", WaveFileStudy(spark, base))
    for name in ("happiness_event_study", "satisfaction_by_age_curve"):
        written = spark.read.parquet(f"{tmp_path}/first/{name}").collect()
        assert len(written) == rows[name]
        assert canonical(written) == canonical(getattr(profile_queries, name)(spark, "again").collect())
