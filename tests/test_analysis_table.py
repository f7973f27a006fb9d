"""The analysis table holds what the single queries return, column by column."""

from __future__ import annotations

import pytest

from panelwave.plans import panel_queries as q
from tests.conftest import canonical, data_dir

PARTS = {
    "decode_demographics": ["sex_fct", "langregion", "commune_type", "marriage", "separation"],
    "polideology_classify": ["polideology"],
    "support_bands": ["partner_support", "relatives_support", "housework_satisfaction"],
    "sleep_problems_harmonize": ["sleep_problems"],
    "panel_histories": ["idhous", "age", "parenthood", "first_child", "years_since_first_child", "ownkid_new"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_columns_equal_those_of_the_single_queries(spark, folder):
    base = data_dir(folder)
    table = q.analysis_table(spark, base)
    assert len(table.columns) == 22 and table.columns[:6] == ["idpers", "idhous", "year", "age", "sex_fct", "edyear"]
    assert table.filter("edyear < 0 or hpyprtnr_depvar < 0 or lifesat_depvar < 0").isEmpty()
    for name, columns in PARTS.items():
        keyed = ["idpers", "year", *columns]
        want = getattr(q, name)(spark, base).select(*keyed).collect()
        assert canonical(table.select(*keyed).collect()) == canonical(want), name
