"""The manifest against one that is built from whole lists of rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelwave.llm import manifest
from panelwave.llm.manifest import prove_rows
from tests.llm.rows import odd_texts

COLUMNS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, lang string, n_chars long, text string, leaf int, tree string, position int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_text(values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def neighbours(levels, at):
    found = []
    for level in levels[:-1]:
        found += level[at ^ 1 : (at ^ 1) + 1]
        at >>= 1
    return found


def whole_lists(rows):
    """doc_id -> leaf, subroot, root and proof digest."""
    trees = defaultdict(list)
    for r in sorted(rows):
        trees[r[1]].append((r[0], digest(row_text(r[:4]))))
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    levels = {g: levels_of([leaf for _, leaf in trees[g]]) for g in names}
    top = levels_of([levels[g][-1][0] for g in names])
    return {
        doc_id: (leaf, levels[g][-1][0], top[-1][0], digest(*neighbours(levels[g], k), *neighbours(top, names.index(g))))
        for g in names
        for k, (doc_id, leaf) in enumerate(trees[g])
    }


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_equals_whole_lists(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = [None, "", "en", "é", "z", "en", "en"]
    rows = [(k * 3, langs[k % 7] if k < 90 else "en", None if k % 5 == 0 else k, t, k, "x", 1) for k, t in enumerate(odd_texts())]
    rows.append((1000, "alone", 1, "a", 0, None, None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    found = {r["doc_id"]: r for r in prove_rows(docs, COLUMNS, "lang", received={"n_chars": changed}).collect()}
    expected = whole_lists([r[:4] for r in rows])
    assert found.keys() == expected.keys()
    for doc_id, _, n_chars, *_ in rows:
        r = found[doc_id]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == expected[doc_id]
        assert r["verified"] == (r["folded_root"] == r["root"]) == (doc_id % 2 == 1 or n_chars is None)


def test_repeated_and_missing_ids(spark):
    rows = [(None, "en", 1, "a"), (None, None, 1, "b"), (4, "en", 1, "a"), (4, "en", 1, "a"), (4, "en", 2, None)]
    found = [
        sorted(map(tuple, prove_rows(spark.createDataFrame(own, "doc_id long, lang string, n_chars long, text string").repartition(n), COLUMNS, "lang").collect()), key=str)
        for own, n in ((rows, 1), (rows[::-1], 4))
    ]
    assert found[0] == found[1]
    assert len(found[0]) == 5 and all(r[-1] for r in found[0])


def test_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA), COLUMNS, "lang").collect() == []
