"""From raw documents to training sequences.

Five stages, each over all that the one before has kept: texts without a
recognisable language go, then exact copies, near-duplicates but for one of
each class, and documents with benchmark passages; what remains is packed into
sequences.  Every stage is stored, so a lost executor never costs more than
the stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.llm.decontamination import find_contamination
from panelwave.llm.exact_dedup import exact_groups
from panelwave.llm.frames import free_name, numbered
from panelwave.llm.language import UNDETERMINED, identify_languages, learn_languages
from panelwave.llm.near_dedup import near_duplicates
from panelwave.llm.packing import pack_documents
from panelwave.llm.queries import tokenizer_file
from panelwave.session import work_dir
from panelwave.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts whose language can't be told: null ones and those without a letter."""
    whole = free_name(docs, "whole_row")
    found = identify_languages(docs.withColumn(whole, F.struct(*[F.col(f"`{c}`") for c in docs.columns])), learn_languages(docs), whole)
    return found.filter(F.col("lang_pred") != UNDETERMINED).select(f"{whole}.*")


def _keep(docs: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows of numbered ``docs`` whose number is in ``kept``."""
    return docs.join(kept.select(F.col("number").alias(row)), row, "left_semi").drop(row)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the longest text of those that are the same but for white space, then the one with the smallest id."""
    rows, row = numbered(docs)
    groups = exact_groups(rows.select("text", F.struct("doc_id", row).alias("id")), "id")
    return _keep(rows, row, groups.filter("kept").select(F.col("doc_id")[row].alias("number")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    rows, row = numbered(docs)
    classes = near_duplicates(rows.select("text", F.struct("doc_id", row).alias("id")), "id")
    return _keep(rows, row, classes.filter("kept").select(F.col("doc_id")[row].alias("number")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    rows, row = numbered(docs)
    found = find_contamination(rows, spark.read.parquet(table_path(base_dir, "benchmark")), row)
    return _keep(rows, row, found.filter("not contaminated").select(F.col("doc_id").alias("number")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them: one row per piece, with its sequence and place."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``base_dir``; each is written as Parquet and read again."""
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for k, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
