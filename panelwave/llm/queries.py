"""The corpus operators as queries over the tables in one folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwave.llm.alignment import align_tokenizers
from panelwave.llm.decontamination import find_contamination
from panelwave.llm.exact_dedup import exact_groups
from panelwave.llm.language import identify_languages, learn_languages
from panelwave.llm.near_dedup import near_duplicates
from panelwave.llm.ngram_join import join_by_ngrams
from panelwave.llm.packing import pack_documents
from panelwave.llm.quality import learn_quality, score_quality
from panelwave.llm.samples import held_out
from panelwave.llm.secret_scan import scan_secrets
from panelwave.llm.sharding import shard_by_bytes
from panelwave.llm.surrogates import replace_personal_data
from panelwave.llm.url_filter import filter_urls
from panelwave.sources.tables import table_path

SHARDS = 24
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def tokenizer_file() -> str:
    """The vocabulary that sequences are packed for, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are the same but for white space, and which of them stays."""
    return exact_groups(_read(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(_read(spark, base_dir, "documents"), tokenizer_file())


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each web page's url is allowed, and by which rule."""
    return filter_urls(_read(spark, base_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of each document, shards being of nearly equal bytes."""
    return shard_by_bytes(_read(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document, as spans and counts."""
    found = scan_secrets(_read(spark, base_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that each document is a good text, from a model trained on the labelled ones."""
    docs = _read(spark, base_dir, "documents")
    model = learn_quality(docs, _read(spark, base_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document."""
    docs = _read(spark, base_dir, "documents")
    found = identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def anonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data.

    The environment variable ``SURROGATE_KEY`` holds the key; with the same one
    later runs give the same surrogates.  Without it they fit this run alone.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_personal_data(_read(spark, base_dir, "documents"), key)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    found = find_contamination(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(_read(spark, base_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the ids of a byte-level tokenizer and of a piece model line up in each document."""
    docs = _read(spark, base_dir, "documents")
    return align_tokenizers(docs, _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents share nine tenths of their three-word phrases, directly or through others."""
    return join_by_ngrams(_read(spark, base_dir, "documents"))
