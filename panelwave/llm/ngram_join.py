"""All documents whose sets of word n-grams are alike: a blocked sparse matrix product.

Documents are the rows of a matrix with a column per n-gram.  Its product with
itself counts the n-grams that two documents share, and two documents are
linked if that count reaches a bound that follows from their sizes.

The same bound says in how many columns two linked rows may differ.  The
columns are dealt into more blocks than that, so linked rows are equal
throughout at least one block of columns.  Only rows that are equal in a block,
directly or through others, are multiplied.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.crowds import link_crowds, node_of
from panelwave.llm.frames import filled, map_arrow
from panelwave.llm.words import mixed, words_of
from panelwave.session import materialize

NGRAM_WORDS = 3
PERCENT = 90

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Words are what white space separates; A-Z count as a-z.
_FOLD = np.arange(1, 257, dtype=np.uint16).astype(np.uint8)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[[0x20, *range(0x09, 0x0E)]] = 0


def ngram_sets(texts: pa.Array, words: int = NGRAM_WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams; a text of fewer words is one n-gram, without words it has none."""
    for w in words_of(texts, _FOLD):
        ends = np.cumsum(w.counts)
        for first, end in zip((ends - w.counts).tolist(), ends.tolist(), strict=True):
            own = w.hashes[first:end]
            n, found = max(len(own) - words + 1, min(len(own), 1)), np.zeros(1, np.uint64)
            for k in range(min(words, len(own))):
                found = mixed(found * _STEP + own[k : k + n])
            yield np.unique(found[:n])


def size_windows(largest: int, percent: int) -> list[tuple[int, int, int, int]]:
    """Windows of set sizes such that linked sets share one: first and last size, column blocks, blocks that may be empty.

    Two sets with ``percent`` of their union in common differ in at most (200 - 2 percent) / (100 + percent)
    of the sum of their sizes, halved.  Windows whose sets may not differ at all are left out.
    """
    found, first = [], 1
    while first <= largest:
        following = max(first + 1, math.ceil(first * 1.4))
        last = (following - 1) * 100 // percent
        differences = (following - 1 + last) * (100 - percent) // (100 + percent)
        if differences:
            empty = (differences + 1) * math.exp(-first / (differences + 1))
            spare = 2 + int(2 * empty + 5 * math.sqrt(empty))
            found.append((first, last, differences + 1 + spare, spare))
        first = following
    return found


def block_keys(ngrams: np.ndarray, windows: list[tuple[int, int, int, int]]) -> np.ndarray:
    """A key for the content of each block of columns, in each window that the set's size falls into.

    Linked sets have a key in common: they are equal in more blocks than may
    be empty.  Sets with more empty blocks than that share one more key.
    """
    keys = [np.zeros(0, np.uint64)]
    for first, last, blocks, spare in windows:
        if first <= len(ngrams) <= last:
            block = (ngrams % np.uint64(blocks)).astype(np.int64)
            sums, filled_blocks = np.zeros(blocks, np.uint64), np.zeros(blocks, bool)
            np.add.at(sums, block, mixed(ngrams + np.uint64(first)))
            filled_blocks[block] = True
            own = mixed(sums + np.arange(blocks, dtype=np.uint64) * _STEP)[filled_blocks]
            keys.append(own if blocks - len(own) <= spare else np.append(own, mixed(np.array([first], np.uint64))))
    return np.concatenate(keys)


def join_by_ngrams(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = NGRAM_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Link the documents that share at least ``percent`` of the n-grams that either of them has.

    Returns one row per row of ``docs``: the id column as ``doc_id``,
    ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest id
    that is reached by links.  Texts with the same n-grams are linked, repeated
    rows too; null texts and texts without words are linked with nothing.
    N-grams and sets of them are told apart by 64-bit hashes.  Other columns
    are not read.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text"))
    longest = texts.agg(F.max(F.octet_length("text"))).first()[0] or 0
    windows = size_windows(longest // 2 + 1, percent)
    id_field = T.StructField("doc_id", docs.schema[id_col].dataType)
    schema = T.StructType(
        [id_field, T.StructField("node", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))]
    )

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(ngram_sets(batch.column(1), words))
            keys = [block_keys(s, windows) for s in sets]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                names=schema.names,
            )

    outlines = materialize(map_arrow(texts, outline, schema), "outlines")
    roots = link_crowds(outlines, texts, lambda column: ngram_sets(column, words), percent)
    placed = outlines.select("doc_id", "node", "n_shingles").join(roots.withColumnRenamed("row", "node"), "node", "left")
    placed = materialize(placed.select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "placed")
    smallest = placed.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select("doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
