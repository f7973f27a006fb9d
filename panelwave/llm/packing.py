"""Packing tokenised documents into sequences of fixed length.

Every text is tokenised once.  Documents longer than a sequence are cut into
whole sequences and a rest.  What is packed is not the documents but the
histogram of piece lengths: longest lengths first, each into the packs that
are shortest so far, so the plan has a few thousand lines however many
documents there are.  Pieces of one length are interchangeable, so the plan
is joined back to them by their rank among the pieces of that length.
"""

from __future__ import annotations

import json
import re
import sys
import types
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import filled, map_arrow
from panelwave.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
WORD_CACHE = 400_000  # words a Python worker remembers, about 100 MB
TEXTS_AT_ONCE = 4_000
PIECES_PER_RANKING = 10_000

_MARK_AFTER_WORD = r"([\pL\pN])([.,]) "
_LETTERS_AND_MARKS = re.compile(r"[^\W\d_]+([!-/:-@\[-`{-~]+)")


class WordEncoder:
    """Token ids of whole texts, remembering the ids of words seen before.

    For tokenizers that drop white space, fold case and never merge across
    white space; there the ids of a text are those of its words in a row.
    ``encode`` gives them as little-endian unsigned 32-bit integers.  It looks
    up each different word of many texts once, and Arrow puts the ids in place.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, models, normalizers

        self._whole = Tokenizer.from_str(definition)
        self._special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.normalizer = normalizers.Sequence([])
        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        suffix = model["end_of_word_suffix"]
        # the tokenizer's own cache only costs time behind this one
        self._tokenizer.model = models.BPE(
            vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix, cache_capacity=0
        )
        self._ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
        self._ends_word[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
        self._known: dict[str, bytes] = {}

    def _normalised(self, text: str) -> str | None:
        """The text as the tokenizer normalises it, or None if it has special tokens.

        These are told from other spellings before case is folded, so a text with either is not taken apart.
        """
        folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ")
        return None if any(t in text or t.lower() in folded for t in self._special) else folded

    def _learn(self, words: list[str]) -> None:
        """Encode new words: those of letters, with or without marks behind them, many at once."""
        plain, parts, rest = [], [], []
        for word in words:
            if word.isalpha():
                plain.append(word)
                parts.append(1)
            elif (found := _LETTERS_AND_MARKS.fullmatch(word)) and word[: found.start(1)].isalpha():
                plain.append(word)
                parts.append(2)
            else:
                rest.append(word)
        if plain:
            some = [" ".join(plain[k : k + 500]) for k in range(0, len(plain), 500)]
            found = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            ids = np.array(list(chain.from_iterable(x.ids for x in found)), "<u4")
            ends = (np.flatnonzero(self._ends_word[ids]) + 1) * 4
            if len(ends) == sum(parts):
                data, start = ids.tobytes(), 0
                for word, end in zip(plain, ends[np.cumsum(parts) - 1].tolist(), strict=True):
                    self._known[word] = data[start:end]
                    start = end
            else:  # letters newer than the tokenizer, which takes them for marks
                rest = words
        for word, found in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self._known[word] = np.array(found.ids, "<u4").tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of different words.  When too many are known, only these stay."""
        self._learn([w for w in words if w not in self._known])
        ids = [self._known[w] for w in words]
        if len(self._known) > WORD_CACHE:
            self._known = dict(zip(words, ids, strict=True)) if len(words) <= WORD_CACHE else {}
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; words are looked up for all texts at once."""
        folded = [self._normalised(text) for text in texts]
        # marks in a row make one token, so only a mark right after a letter or number is set apart
        spaced = pc.replace_substring_regex(
            pa.array([f or "" for f in folded], pa.large_string()), _MARK_AFTER_WORD, r"\1 \2 "
        )
        split = pc.split_pattern(spaced, " ")
        words = split.values.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(different), pa.large_binary()).take(words.indices)
        _, starts, data = ids.buffers()
        data = data or pa.py_buffer(b"")
        bounds = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()].tolist()
        for k, text in enumerate(texts):
            if folded[k] is None:
                yield np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield data[bounds[k] : bounds[k + 1]].to_pybytes()


def _encoder(definition: str) -> WordEncoder:
    """The worker's encoder.  Functions reach a worker by value, so what should
    outlive a task is kept in a module that the worker makes for it."""
    store = sys.modules.setdefault("panelwave_worker_store", types.ModuleType("panelwave_worker_store"))
    key = zlib.crc32(definition.encode())
    if getattr(store, "encoder_key", None) != key:
        store.encoder, store.encoder_key = WordEncoder(definition), key
    return store.encoder


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces that fit a sequence.

    Returns one row per piece: the id column, ``start`` (ids before it),
    ``length``, ``ids_crc32`` of its ids as little-endian 32-bit integers and
    ``doc_tokens``.  A null or empty text is the closing id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")],
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        width = sequence_tokens * 4
        for batch in batches:
            rows = []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.column(1).slice(first, TEXTS_AT_ONCE).to_pylist()
                for k, ids in enumerate(encoder.encode(texts), first):
                    ids += end
                    for at in range(0, len(ids), width):
                        piece = ids[at : at + width]
                        rows.append((k, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            found = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(found[:, 0])), *[pa.array(found[:, c]) for c in range(1, 5)]],
                names=schema.names,
            )

    return map_arrow(docs.select(F.col(f"`{id_col}`"), filled(text_col).alias("text")), cut, schema)


@dataclass
class Slot:
    """Where the pieces of one length go: those ranked from ``first_rank`` on, ``copies`` to a sequence."""

    length: int
    first_rank: int
    pieces: int
    copies: int
    first_sequence: int
    offset: int


def pack_histogram(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Shortest-pack-first packing of ``counts[length]`` pieces of each length.

    Packs with the same content are one pattern with a count.  The longest
    length is placed first, each time into the pattern with most room, as
    often as it fits; a pattern of which only some packs are needed splits.
    A length changes every pattern at most once, and adds at most three.
    """
    room: dict[int, list[tuple[int, list[tuple[int, int, int]]]]] = {capacity: []}
    done: list[tuple[int, list[tuple[int, int, int]]]] = []

    def keep(free: int, packs: int, placed: list[tuple[int, int, int]]) -> None:
        if packs:
            (room.setdefault(free, []) if free else done).append((packs, placed))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        later = []
        while left:
            free = max((r for r, patterns in room.items() if patterns and r >= length), default=0)
            packs, placed = room[free].pop() if free else (left, [])
            free = free or capacity
            copies = min(free // length, left)
            used = min(packs, left // copies)
            later.append((free - copies * length, used, [*placed, (length, copies, capacity - free)]))
            left -= used * copies
            if placed:
                keep(free, packs - used, placed)
        for pattern in later:
            keep(*pattern)

    slots, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for packs, placed in [*done, *(p for patterns in room.values() for p in patterns)]:
        for length, copies, offset in placed:
            slots.append(Slot(length, ranks[length], packs * copies, copies, sequence, offset))
            ranks[length] += packs * copies
        sequence += packs
    return slots


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``sequence_tokens``.

    Sequences hold their pieces without gaps; what is left over is padding.
    ``pieces`` should be a stored table, as it is read several times.  Null
    lengths are no pieces and go.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    rows = pieces.filter(F.col("length").isNotNull())
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = [
        (s.length, s.first_rank, s.first_rank + s.pieces, s.copies, s.first_sequence, s.offset)
        for s in pack_histogram(counts, sequence_tokens)
    ]
    plan = spark.createDataFrame(
        slots, "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"
    )
    # Ranks are counted in parts of a bounded size, as one length may have a third of all pieces.
    parts = 1 + sum(counts.values()) // PIECES_PER_RANKING
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)))
    before = (
        dealt.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
        .drop("n")
    )
    order = Window.partitionBy("length", "part").orderBy(*[c for c in pieces.columns if c != "length"])
    ranked = (
        dealt.withColumn("place", F.row_number().over(order) - 1)
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("place"))
    )
    # The plan has a few lines per length, and lengths are at most ``sequence_tokens``.
    placed = ranked.join(F.broadcast(plan), "length").filter("rank >= first_rank and rank < end_rank")
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("copies") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece, see :func:`token_pieces` and :func:`pack`."""
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, sequence_tokens, end_id)
    return pack(materialize(pieces, "token-pieces"), sequence_tokens)
