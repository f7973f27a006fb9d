"""Shards of equal bytes."""

from __future__ import annotations

import zlib

from panelwave.llm.sharding import RANGES_PER_SHARD, shard_by_bytes
from tests.llm.rows import frame, odd_texts, words


def test_shards_are_nearly_equal_and_without_gaps(spark):
    texts = [words(k, 20 + k % 90) for k in range(4000)] + ["one text with very many copies " * 5] * 2000
    rows = shard_by_bytes(frame(spark, texts), 8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(6000))
    held = [[r for r in rows if r["shard"] == k] for k in range(8)]
    sizes = [sum(r["size"] for r in h) for h in held]
    assert max(sizes) < 1.05 * sum(sizes) / 8
    assert min(sizes) > 0.95 * sum(sizes) / 8
    for h in held:
        assert sorted(r["slot"] for r in h) == list(range(len(h)))


def test_odd_rows_have_their_size_and_digest(spark):
    texts = odd_texts()
    rows = shard_by_bytes(frame(spark, texts), 3).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    assert {r["shard"] for r in rows} <= {0, 1, 2}


def test_empty_and_repeated_rows(spark):
    assert shard_by_bytes(frame(spark, ["a"]).limit(0), 4).count() == 0
    same = spark.createDataFrame([(None, None)] * 9, "doc_id long, text string")
    assert sorted(r["slot"] for r in shard_by_bytes(same, 1).collect()) == list(range(9))


def test_only_texts_larger_than_a_range_are_split(spark):
    texts = odd_texts() + [words(k // 3, 30 + k // 3 % 90) for k in range(900)] + [words(7, 400)] * 300
    shards, held = 6, {}
    total = sum(len((t or "").encode()) + 8 for t in texts)
    for r in shard_by_bytes(frame(spark, texts), shards).collect():
        size, found = held.get(texts[r["doc_id"]] or "", (0, set()))
        held[texts[r["doc_id"]] or ""] = size + r["size"], found | {r["shard"]}
    limit = total / (shards * RANGES_PER_SHARD)
    assert max(len(found) for size, found in held.values() if size > limit) > 1
    assert {len(found) for size, found in held.values() if size <= limit} == {1}
