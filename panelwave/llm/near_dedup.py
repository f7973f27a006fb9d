"""Near-duplicates by MinHash signatures from hashed darts.

A document is its set of shingles, five words in a row each.  Every shingle
owns a region as wide as its weight; hashes throw darts into the regions, each
dart with a coordinate of the signature and a rank, and every coordinate keeps
its earliest dart.  Two documents agree in a coordinate with a chance equal to
their (weighted) Jaccard similarity, yet a document needs only about as many
darts as it has shingles, not one hash per shingle and coordinate.

Documents that agree in all coordinates of a band stand together.  Among those
the exact similarity of the shingle sets decides, and linked documents form a
class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.crowds import link_crowds, node_of
from panelwave.llm.frames import filled, map_arrow
from panelwave.llm.words import mixed, words_of
from panelwave.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at the threshold is missed with a chance of 1 in 20,000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of texts whose words follow each other, and their number per text.

    A text of fewer words is one shingle; without words it has none.
    """
    n = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), n)
    first = np.cumsum(counts) - counts
    at = np.arange(len(owner)) - (np.cumsum(n) - n)[owner] + first[owner]
    found, left = np.zeros(len(owner), np.uint64), counts[owner]
    for k in range(SHINGLE_WORDS):
        word = hashes[np.minimum(at + k, max(len(hashes) - 1, 0))] if len(hashes) else found
        found = np.where(k < left, mixed(found * _STEP + word), found)
    return found, n


def dart_signatures(elements: np.ndarray, owner: np.ndarray, sets: int, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``size`` coordinates for ``sets`` sets; element k belongs to set ``owner[k]``.

    Weights are whole numbers, 1 by default.  One dart falls into each unit of
    weight and rank; rounds go on, over later ranks, for the sets that still
    have an empty coordinate.  A set without elements keeps empty ones.
    """
    if weights is not None:
        unit = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        elements, owner = mixed(np.repeat(elements, weights) + unit.astype(np.uint64) * _STEP), np.repeat(owner, weights)
    empty = np.uint64(2**64 - 1)
    found = np.full(sets * size, empty)
    layer, layers = 0, 1
    while len(elements):
        for k in range(layer, layer + layers):
            dart = mixed(elements + np.uint64((k + 1) * int(_STEP) % 2**64))
            place = owner * size + (dart >> np.uint64(40)).astype(np.int64) % size
            np.minimum.at(found, place, np.uint64(k) << np.uint64(48) | mixed(dart) >> np.uint64(16))
        layer += layers
        open_sets = (found.reshape(sets, size) == empty).any(axis=1)
        more = open_sets[owner]
        elements, owner = elements[more], owner[more]
        layers = min(2 * layers, 64)
    return found.reshape(sets, size)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for w in words_of(texts):
        elements, sizes = shingles(w.hashes, w.counts)
        yield from map(np.unique, np.split(elements, np.cumsum(sizes)[:-1]))


def _outlines(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document: a row number, a number for its set of shingles (null without words), and its band keys."""
    schema = T.StructType(
        [
            T.StructField("at", T.LongType()),
            texts.schema["doc_id"],
            T.StructField("node", T.LongType()),
            T.StructField("keys", T.ArrayType(T.LongType())),
        ]
    )

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 36
        for batch in batches:
            for w in words_of(batch.column(1)):
                n = len(w.counts)
                elements, sizes = shingles(w.hashes, w.counts)
                signature = dart_signatures(elements, np.repeat(np.arange(n), sizes), n, bands * rows)
                keys = np.zeros((n, bands), np.uint64) + np.arange(bands, dtype=np.uint64) * _STEP
                for k in range(rows):
                    keys = mixed(keys * _STEP + signature[:, k::rows])
                sets = np.split(elements, np.cumsum(sizes)[:-1])
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(at, at + n)),
                        batch.column(0).slice(w.first_text, n),
                        pa.array([node_of(np.unique(s)) if len(s) else None for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[sizes > 0].view(np.int64).ravel())),
                    ],
                    names=schema.names,
                )
                at += n

    return map_arrow(texts, outline, schema)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest
    id in its class), ``class_size`` and ``kept``, true for one row of each
    class.  Classes are closed: a document like one of two documents joins
    them.  Texts without words, null ones included, are like no other.
    Repeated rows are alike.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text"))
    outlines = materialize(_outlines(texts, bands, rows), "outlines")
    roots = link_crowds(outlines, texts, shingle_sets, round(100 * similarity))
    # texts without words are like no other
    root = F.coalesce("root", "node", F.col("at"))
    owned = outlines.join(roots.withColumnRenamed("row", "node"), "node", "left").select(
        "at", "doc_id", F.struct(F.col("node").isNull().alias("blank"), root.alias("root")).alias("root")
    )
    owned = materialize(owned, "near-classes")
    classes = owned.groupBy("root").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("class_size"))
    return owned.join(classes, "root").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("at") == F.col("first.at")).alias("kept"),
    )
