"""Finding benchmark passages in documents with a prefix-filtered join.

A benchmark item is contained in a document where 13 of its words in a row
(all of them, if it has fewer) stand there in a row.  All words of such a
window must occur, so it is enough to look for the one that is rarest in the
documents: this is the necessary prefix of the window when its words are
ordered by rarity.  Only occurrences of these words are joined with the
windows, the position tells where the window would have to lie, and then all
of its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import filled, map_arrow
from panelwave.llm.words import words_of
from panelwave.session import materialize

WINDOW_WORDS = 13
LEAST_SHARE = 20  # a document is contaminated from one word in so many on
COUNTER_BITS = 20
FILTER_BITS = 22
SALTS = 8  # parts of the documents that hold one passage


def _bits(numbers: np.ndarray, bits: int) -> np.ndarray:
    return (numbers.astype(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _members(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2**bits`` flags: whether a hash with these first bits is in ``hashes``.  Its size is fixed."""
    first = F.shiftrightunsigned("hash", 64 - bits)
    found = hashes.select(first.alias("k")).distinct().collect()
    flags = np.zeros(1 << bits, bool)
    flags[[r["k"] for r in found]] = True
    return flags


def _item_windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Each window's words and their hashes."""
    schema = T.StructType(
        [
            T.StructField("item", T.StringType()),
            T.StructField("words", T.ArrayType(T.StringType())),
            T.StructField("hashes", T.ArrayType(T.LongType())),
        ]
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for w in words_of(batch.column(1)):
                ends = np.cumsum(w.counts)
                for k, end in enumerate(ends.tolist()):
                    start = end - int(w.counts[k])
                    text, hashes = w.strings(start, end), w.hashes[start:end].view(np.int64).tolist()
                    item = batch.column(0)[w.first_text + k].as_py()
                    for at in range(max(1, len(text) - WINDOW_WORDS + 1) if text else 0):
                        rows.append((item, text[at : at + WINDOW_WORDS], hashes[at : at + WINDOW_WORDS]))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())), strict=True)],
                names=schema.names,
            )

    texts = items.select(F.col(f"`{item_col}`").cast("string").alias("item"), filled(text_col).alias("text"))
    return map_arrow(texts, split, schema)


def _count_words(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """How often words with ``wanted`` first bits occur in all texts, by these bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for w in words_of(batch.column(0)):
                total += np.bincount(_bits(w.hashes, COUNTER_BITS), minlength=len(total))
        found = np.flatnonzero((total > 0) & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["counter", "n"])

    schema = T.StructType([T.StructField("counter", T.LongType()), T.StructField("n", T.LongType())])
    return map_arrow(texts, count, schema).groupBy("counter").agg(F.sum("n").alias("n"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Count the words of every document that lie in a passage of an item.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside an occurring window), ``items`` (ids of the items with one,
    as sorted strings) and ``contaminated``: a twentieth of the words or more.
    Null and empty texts have no words; items without words occur nowhere.
    """
    text = filled(text_col).alias("text")
    windows = materialize(_item_windows(items, item_col, item_text_col), "item-windows")
    item_words = windows.select(F.explode("hashes").alias("hash")).distinct()
    counted = _count_words(docs.select(text), _members(item_words, COUNTER_BITS))
    order = Window.partitionBy("window").orderBy(F.coalesce("n", F.lit(0)), "hash", "place")
    rarest = (
        windows.distinct()
        .select("item", "words", F.xxhash64("item", "words").alias("window"), F.posexplode("hashes").alias("place", "hash"))
        .withColumn("counter", F.shiftrightunsigned("hash", 64 - COUNTER_BITS))
        .join(counted, "counter", "left")
        .withColumn("nth", F.row_number().over(order))
        .filter("nth = 1")
        .select("item", "words", "place", "hash")
    )
    rarest = materialize(rarest, "rarest-words")
    probes = _members(rarest.select("hash"), FILTER_BITS)

    id_type = docs.schema[id_col].dataType
    place = T.StructType(
        [
            T.StructField("hash", T.LongType()),
            T.StructField("at", T.IntegerType()),
            T.StructField("first", T.IntegerType()),
            T.StructField("near", T.ArrayType(T.StringType())),
        ]
    )
    schema = T.StructType(
        [
            T.StructField("row", T.LongType()),
            T.StructField("doc_id", id_type),
            T.StructField("n_words", T.LongType()),
            T.StructField("places", T.ArrayType(place)),
        ]
    )
    arrow_places = pa.list_(
        pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("near", pa.list_(pa.string()))])
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for w in words_of(batch.column(1)):
                ends = np.cumsum(w.counts)
                places: list[list[dict]] = [[] for _ in ends]
                hits = np.flatnonzero(probes[_bits(w.hashes, FILTER_BITS)])
                for k, t in zip(hits.tolist(), np.searchsorted(ends, hits, "right").tolist(), strict=True):
                    start = int(ends[t] - w.counts[t])
                    first, end = max(start, k - WINDOW_WORDS + 1), min(int(ends[t]), k + WINDOW_WORDS)
                    places[t].append(
                        {"hash": int(w.hashes[k].view(np.int64)), "at": k - start, "first": first - start, "near": w.strings(first, end)}
                    )
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + n)),
                        batch.column(0).slice(w.first_text, n),
                        pa.array(w.counts.astype(np.int64)),
                        pa.array(places, arrow_places),
                    ],
                    names=schema.names,
                )
                row += n

    found = materialize(map_arrow(docs.select(F.col(f"`{id_col}`").alias("doc_id"), text), probe, schema), "rare-places")
    # Documents with one common passage are dealt over several parts of each key.
    places = found.select("row", F.explode("places").alias("p")).select(
        "row", "p.*", F.pmod(F.xxhash64("row"), F.lit(SALTS)).alias("salt")
    )
    salted = rarest.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    start = F.col("at") - F.col("place")
    hits = (
        places.join(salted, ["hash", "salt"])
        .filter(start >= F.col("first"))
        .filter(F.slice("near", start - F.col("first") + 1, F.size("words")) == F.col("words"))
        .select("row", "item", start.alias("start"), (start + F.size("words")).alias("end"))
    )
    before = F.max("end").over(
        Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = (
        hits.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return found.select("row", "doc_id", "n_words").join(covered, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * LEAST_SHARE >= F.col("n_words"))).alias("contaminated"),
    )
