"""The corpus pipeline on a small table.  All texts are made up."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.llm.rows import words


def test_each_stage_does_its_work(spark, tmp_path):
    passage = words(500, 40)
    near = words(1, 200)
    texts = {
        0: None, 1: "123 !!", 2: near, 3: near + " and some more", 4: near.replace(" ", "  "), 5: passage + " " + words(2, 50),
        6: words(3, 100), 7: words(4, 3000), 8: passage + " " + words(5, 3000),
    }
    rows = [(k, t, "en", "x", k, k) for k, t in texts.items()] + [(6, texts[6], None, None, None, None), (None, words(9, 30), "en", None, 1, 1)]
    schema = "doc_id long, text string, lang string, source string, row_number long, whole_row int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, docs, str(tmp_path))
        assert found.schema == docs.schema
        found.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append(sorted((r["doc_id"] for r in docs.collect()), key=str))
    # 4 is the longest of its exact copies, 2 the smallest id of what is nearly the same
    assert kept == [[2, 3, 4, 5, 6, 6, 7, 8, None], [3, 4, 5, 6, 7, 8, None], [3, 5, 6, 7, 8, None], [3, 6, 7, 8, None]]
    packed = defaultdict(int)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed[r["doc_id"]] += r["length"]
    assert sorted(packed, key=str) == kept[-1]


def test_decisions_reach_their_rows_when_cores_come_or_go(spark, tmp_path):
    passage = words(500, 40)
    texts = [words(k, 60) for k in range(20)] + [words(3, 60), words(7, 60), passage]
    rows = list(enumerate(texts))
    for k in range(6):
        spark.createDataFrame(rows[k::6], "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {corpus_pipeline.drop_exact_copies: {20, 21}, corpus_pipeline.drop_near_duplicates: {20, 21}, corpus_pipeline.drop_contaminated: {22}}
    for stage, dropped in gone.items():
        found = stage(spark, docs, str(tmp_path))
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 1)  # tables are split otherwise from here on
        try:
            assert {r["doc_id"] for r in found.collect()} == set(range(23)) - dropped
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
