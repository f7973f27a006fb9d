"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text (with a space before it) into tokens.
Where tokens of both end at the same byte, the two id lists are cut into
groups that cover the same bytes; within a group, ids whose bytes overlap are
linked.  How often two ids are linked across a corpus tells which id of one
vocabulary stands for which of the other.

Neither tokenizer lets a token reach from a character into a space after it.
So a text falls into words, each with groups of its own, and what is aligned is
a list of words that a worker hasn't seen yet.  Documents are worked on in blocks: a block lists its linked id pairs once,
fetches their corpus-wide counts once, and sums them up for its documents, so
nothing needs to fit into every worker's memory.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import filled, map_arrow
from panelwave.session import materialize

BLOCK_CHARS = 4 << 20  # a block closes after this much text, so a long text is a block of its own
CHUNK_CHARS = 1 << 18  # of text whose words are held at a time
CACHE_CHARS = 1 << 20  # in words that a task remembers, under 100 MB
TEXTS_AT_ONCE = 100  # that are searched for new words together
WORDS_AT_ONCE = 2_000  # that are tokenised as one text

# A word goes on to the next space that follows a character.
_WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")
_CUT = re.compile(r"(?<=\S)(?= )")
# How byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others are numbered from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """The bytes of a tokenizer's ids, and the ids as text with each separator that may follow."""

    def __init__(self, token_bytes: list[bytes], separators: bytes):
        self.token_bytes = token_bytes
        self.lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.names = [b"%d%c" % (i, mark) for mark in separators for i in range(len(token_bytes))]


class Aligner:
    """Both tokenizers, and the alignment of the ids that they give for one text."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model, alphabet = json.loads(byte_level)["model"], byte_alphabet()
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ranks = [model["vocab"][token] for token in merged]
        if ranks != sorted(ranks):
            raise ValueError("the vocabulary isn't numbered in the order of its merges")
        special = {t["content"] for t in json.loads(byte_level)["added_tokens"]}
        plain = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        first = [b""] * (max(plain.values()) + 1)
        for token, i in plain.items():
            first[i] = token
        # without special tokens their strings in a text are ordinary text
        self._first = Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=plain, special_tokens={})
        self._second = SentencePieceProcessor(model_proto=pieces)
        names = self._second.id_to_piece(list(range(self._second.vocab_size())))
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece reaches across a space, so texts can't be aligned word by word")
        self._space = self._second.piece_to_id("▁")
        second = [
            bytes([int(name[3:5], 16)]) if self._second.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.a, self.b = Vocabulary(first, b",|"), Vocabulary(second, b",;")
        self._names = self.a.names + self.b.names
        self._name_lengths = np.array([len(name) for name in self._names])
        self._known: dict[str, tuple[bytes, bytes, int] | None] = {}
        self._size = 0

    def align(self, text: str, word_ends: np.ndarray) -> Iterator[tuple[bytes, bytes, int]] | None:
        """Align a text that begins with a space, and cut the result where words end (in bytes).

        Gives for each word its groups as text, every link, and the number of a
        ids; ``None`` if the ids of either side don't give back the text.
        """
        # the second tokenizer puts a space before every text itself
        a = self._first.encode_ordinary(text)
        b = self._second.encode(text[1:]) if len(text) > 1 else [self._space]
        whole = text.encode("utf-8", "replace")
        if any(b"".join(map(v.token_bytes.__getitem__, ids)) != whole for v, ids in ((self.a, a), (self.b, b))):
            return None
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        a_index = dict(zip(a_ends.tolist(), range(1, len(a) + 1), strict=True))
        b_index = dict(zip(b_ends.tolist(), range(1, len(b) + 1), strict=True))
        common = sorted(a_index.keys() & b_index.keys())
        a_cut = np.array([0, *map(a_index.__getitem__, common)])
        b_cut = np.array([0, *map(b_index.__getitem__, common)])
        # In the written form a group's a ids stand behind the b ids of the groups before it.
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[a_cut[1:] - 1], last_b[b_cut[1:] - 1] = len(self.a.token_bytes), len(self.b.token_bytes)
        order[np.arange(len(a)) + np.repeat(b_cut[:-1], np.diff(a_cut))] = a + last_a
        order[np.arange(len(b)) + np.repeat(a_cut[1:], np.diff(b_cut))] = b + last_b + len(self.a.names)
        groups = b"".join(map(self._names.__getitem__, order.tolist()))
        # Within a slice every stretch between two ends, of either side, is shared by one a id and one b id.
        ends = np.union1d(a_ends, b_ends)
        links = (a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]).tobytes()
        group = np.searchsorted(common, word_ends, "right")
        written = np.cumsum(self._name_lengths[order])[a_cut[group] + b_cut[group] - 1].tolist()
        linked = (np.searchsorted(ends, word_ends, "right") * 8).tolist()
        return zip(
            [groups[x : y - 1] for x, y in pairwise([0, *written])],
            [links[x:y] for x, y in pairwise([0, *linked])],
            np.diff(a_cut[group], prepend=0).tolist(),
            strict=True,
        )

    def learn(self, words: list[str]) -> None:
        """Align the words among these that are new."""
        new = set(words).difference(self._known)
        self._size += sum(map(len, new))
        if self._size > CACHE_CHARS:
            self._known.clear()
            new = set(words)
            self._size = sum(map(len, new))
        # what ends in white space can't stand before another word
        plain = [w for w in new if not w[-1].isspace()]
        for k in range(0, len(plain), WORDS_AT_ONCE):
            self._align_words(plain[k : k + WORDS_AT_ONCE])
        for word in new:
            if word[-1].isspace():
                self._align_words([word])

    def _align_words(self, words: list[str]) -> None:
        if not words:
            return
        ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
        found = self.align("".join(words), ends)
        if found is not None:
            self._known.update(zip(words, found, strict=True))
        elif len(words) == 1:
            self._known[words[0]] = None
        else:
            self._align_words(words[: len(words) // 2])
            self._align_words(words[len(words) // 2 :])

    def words(self, words: list[str]) -> list[tuple[bytes, bytes, int] | None]:
        """The groups, links and number of a ids of each word; ``None`` for those that can't be given back."""
        try:
            return list(map(self._known.__getitem__, words))
        except KeyError:
            self.learn(words)
            return list(map(self._known.__getitem__, words))


def words_of_text(text: str) -> Iterator[list[str]]:
    """The words of the text with a space before it, those of a long text in several lists."""
    if not text:
        return
    text, start = " " + text, 0
    while len(text) - start > CHUNK_CHARS:
        cut = _CUT.search(text, start + CHUNK_CHARS)
        if not cut:
            break
        yield _WORD.findall(text, start, cut.start())
        start = cut.start()
    yield _WORD.findall(text, start)


def align_text(aligner: Aligner, text: Iterable[list[str]]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
    """Of a text's words: numbers of a ids, b ids and groups, the groups' digest, the linked pairs and how often each is linked."""
    digest, n_a, n_groups, pairs, times = hashlib.sha256(), 0, 0, [], []
    for words in text:
        found = aligner.words(words)
        if None in found:
            pairs = []
            break
        groups, links, counts = zip(*found, strict=True)
        written = b";".join(groups)
        digest.update(b";" + written if pairs else written)
        n_a, n_groups = n_a + sum(counts), n_groups + written.count(b"|")
        own, n = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        pairs.append(own)
        times.append(n)
    if not pairs:
        return 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(pairs) > 1:
        own, at = np.unique(np.concatenate(pairs), return_inverse=True)
        pairs, times = [own], [np.bincount(at, np.concatenate(times)).astype(np.int64)]
    # a group of m and n ids has m + n - 1 links
    return n_a, int(times[0].sum()) + n_groups - n_a, n_groups, digest.hexdigest(), pairs[0], times[0]


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the ids of a byte-level tokenizer (a) with those of a piece model (b) in every text of ``docs``.

    Returns one row per row of ``docs``: the id column as ``doc_id``, ``n_a``
    and ``n_b`` ids, ``n_groups``, ``n_links``, ``groups_sha256`` of the groups
    written as ``a1,a2|b1;a3|b2``, ``n_best`` (links to the partner that the
    first id is linked with in most documents of the corpus, ties included)
    and ``count_sum`` (over the links, the number of documents with that link).
    Null and empty texts, and texts that either tokenizer can't give back byte
    by byte, have no ids: zeros and an empty digest.  Repeated rows count each.
    Other columns are not read.
    """
    with open(byte_level_file, encoding="utf-8") as f:
        byte_level = f.read()
    with open(piece_file, "rb") as f:
        pieces = f.read()
    sums = ["n_a", "n_b", "n_groups", "n_links"]
    longs = T.ArrayType(T.LongType())
    id_field = T.StructField("doc_id", docs.schema[id_col].dataType)
    # pairs and holders stand in a block's first row: all its linked pairs, and in how many of its documents they are
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()), id_field, *[T.StructField(c, T.LongType()) for c in sums],
            T.StructField("groups_sha256", T.StringType()), T.StructField("place", T.ArrayType(T.IntegerType())),
            T.StructField("times", T.ArrayType(T.IntegerType())), T.StructField("pairs", longs), T.StructField("holders", longs),
        ]
    )

    def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
        ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), kind))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        block = TaskContext.get().partitionId() << 32
        held, ids, size = [], [], 0

        def closed() -> pa.RecordBatch:
            pairs, place, holders = np.unique(np.concatenate([x[4] for x in held]), return_inverse=True, return_counts=True)
            ends = np.cumsum([len(x[4]) for x in held])[:-1]
            none = [np.zeros(0, np.int64)] * (len(held) - 1)
            columns = [
                pa.array(np.full(len(held), block)), pa.concat_arrays(ids),
                *[pa.array([x[k] for x in held], pa.int64()) for k in range(3)],
                pa.array([int(x[5].sum()) for x in held], pa.int64()), pa.array([x[3] for x in held]),
                lists(np.split(place, ends), pa.int32()), lists([x[5] for x in held], pa.int32()),
                lists([pairs, *none], pa.int64()), lists([holders, *none], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.column(1).slice(first, TEXTS_AT_ONCE).to_pylist()
                split = [list(words_of_text(t)) if len(t) < CHUNK_CHARS else words_of_text(t) for t in texts]
                aligner.learn([w for own in split if isinstance(own, list) for words in own for w in words])
                for k, (text, words) in enumerate(zip(texts, split, strict=True), first):
                    held.append(align_text(aligner, words))
                    ids.append(batch.column(0).slice(k, 1))
                    size += len(text)
                    if size >= BLOCK_CHARS:
                        yield closed()
                        block, held, ids, size = block + 1, [], [], 0
        if held:
            yield closed()

    aligned = materialize(
        map_arrow(docs.select(F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text")), align, schema), "aligned"
    )
    listed = aligned.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "of")).select(
        "block", "place", F.col("of.pairs").alias("pair"), F.col("of.holders").alias("holders")
    )
    counts = materialize(listed.groupBy("pair").agg(F.sum("holders").alias("n")), "link-counts")
    first_id = F.shiftright("pair", 32)
    highest = counts.groupBy(first_id.alias("a")).agg(F.max("n").alias("most"))
    weighed = counts.join(highest, first_id == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    fetched = listed.join(weighed, "pair").select(F.col("block").alias("for_block"), "place", "n", "best")
    result = T.StructType([id_field, *[T.StructField(c, T.LongType()) for c in [*sums, "n_best", "count_sum"]], schema["groups_sha256"]])

    def total(documents: pa.Table, known: pa.Table) -> pa.Table:
        at = known["place"].to_numpy()
        n, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        n[at], best[at] = known["n"].to_numpy(), known["best"].to_numpy()
        place, times = (documents[c].combine_chunks() for c in ("place", "times"))
        times_flat, place_flat = times.flatten().to_numpy(), place.flatten().to_numpy()
        ends = np.cumsum(pc.list_value_length(place).to_numpy())

        def per_document(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])]), pa.int64())

        out = {"doc_id": documents["doc_id"]} | {c: documents[c] for c in sums}
        out |= {"n_best": per_document(times_flat * best[place_flat]), "count_sum": per_document(times_flat * n[place_flat])}
        return pa.table(out | {"groups_sha256": documents["groups_sha256"]})

    rows = aligned.select("block", "doc_id", *sums, "groups_sha256", "place", "times")
    return rows.groupBy("block").cogroup(fetched.groupBy("for_block")).applyInArrow(total, result)
