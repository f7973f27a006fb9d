"""Exact deduplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from panelwave.llm.exact_dedup import exact_groups
from tests.llm.rows import by_id, frame, odd_texts


def test_groups_equal_a_plain_grouping(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(k)
    found = by_id(exact_groups(frame(spark, texts)))
    assert len(found) == len(texts)
    for body, ids in groups.items():
        keep = min(ids, key=lambda k: (-len(texts[k] or ""), k))
        for k in ids:
            r = found[k]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(ids), k == keep)
            assert r["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()


def test_a_text_that_fills_partitions_stays_one_group(spark):
    texts = ["same text"] * 3000 + [f"other {k}" for k in range(50)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_groups(frame(spark, texts)).filter("group_size > 1")
        assert found.select("keep_id", "group_size").distinct().collect() == [(0, 3000)]
        assert found.count() == 3000 and found.filter("kept").count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_rows_that_repeat_with_their_id_leave_one(spark):
    rows = spark.createDataFrame([(7, "a b"), (7, "a b"), (None, "ab"), (None, None)], "doc_id long, text string")
    found = exact_groups(rows)
    assert found.count() == 4
    assert found.filter("kept").count() == 2
    assert exact_groups(rows.limit(0)).count() == 0
