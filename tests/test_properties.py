"""Property tests: person histories on random panels equal a plain-Python walk."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelwave.operators.panel import build_histories
from tests.test_operators import brute_force_history

person = st.tuples(
    st.lists(st.integers(1999, 2012), min_size=1, max_size=7, unique=True),
    st.lists(st.sampled_from([None, -3, -1, 0, 0, 1, 1, 2]), min_size=7, max_size=7),
    st.lists(st.sampled_from([None, -1, 0, 1]), min_size=7, max_size=7),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(people=st.lists(person, min_size=1, max_size=6), seed=st.integers(0, 1000), parts=st.integers(1, 4))
def test_histories_equal_a_plain_walk(spark, people, seed, parts):
    rows = [
        (pid, year, kids[i], nbb[i])
        for pid, (years, kids, nbb) in enumerate(people, start=1)
        for i, year in enumerate(years)
    ]
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "idpers long, year int, ownkid int, nbb_ int").repartition(parts)
    got = {
        (r["idpers"], r["year"]): (r["ownkid_new"], r["running_sum"], r["first_child"], r["parenthood"], r["event_year"], r["years_since_first_child"])
        for r in build_histories(df, "idpers", "year", 3).collect()
    }
    assert got == brute_force_history(rows)
    # Parenthood never reverts within a person.
    by_person: dict[int, list] = {}
    for (pid, year), value in sorted(got.items()):
        by_person.setdefault(pid, []).append(value[3])
    for states in by_person.values():
        assert states == sorted(states, key=lambda s: s == "has_children")
