"""Packing: an exact round trip of token ids, and nearly full sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelwave.llm.packing import WordEncoder, pack_documents, pack_histogram
from tests.llm.rows import frame, odd_texts, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = [t or "" for t in odd_texts()] + [
        "It's THE end.. , . a,b (c). x!!, y", "ΑΣ Σ ὈΔΥΣΣΕΎΣ", "J̌ é İ ﬁ ²", "a\x1cb c d\r\n", "<|endoftext|> a", "don't, we'll.",
    ]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:80]


def test_ids_of_random_texts_with_marks_and_special_tokens(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    draw = random.Random(8)
    parts = ["see", "_this_", "_", "__", ".", ",", ". ", ", ", " ", "  ", "\n", "\t", "\u00a0", "my_var_", "It's", "!", "(", "<|ENDOFTEXT|>", "<|endoftext|>", "É", "漢", "7", "x2"]
    texts = ["see _this_. Then", "call my_var_, then", *["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(5_000)]]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_in_use_stay_known_when_too_many_are(monkeypatch):
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    monkeypatch.setattr("panelwave.llm.packing.WORD_CACHE", 8)
    for text in ("one two three four", "five six seven eight", "one two nine"):
        list(encoder.encode([text]))
    learn, learned = encoder._learn, []
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.extend(words), learn(words)))
    list(encoder.encode(["nine two one ten"]))
    assert learned == ["ten"]


def test_texts_without_words(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    assert [bytes(ids) for ids in encoder.encode(["", " ", "\n"])] == [b"", b"", b""]


def test_every_id_lies_in_one_place(spark, tokenizer):
    texts = odd_texts() + [words(k, 3 * k) for k in range(400)]
    pieces = pack_documents(frame(spark, texts), FILE, sequence_tokens=256).collect()
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
        own = ids[p["doc_id"]]
        assert p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(own[p["start"] : p["start"] + p["length"]].tobytes())
    for k, own in enumerate(ids):
        at = 0
        for p in sorted(by_doc[k], key=lambda p: p["start"]):
            assert p["start"] == at
            at += p["length"]
        assert at == len(own)
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256
    assert sum(map(len, ids)) > 0.97 * 256 * len(by_sequence)


def test_histogram_plans_place_every_piece():
    for counts in ({5: 1}, {1: 1000}, {10: 7, 3: 9, 1: 2}, {6: 100, 5: 100, 4: 3}, {}):
        slots = pack_histogram(counts, 10)
        placed = defaultdict(int)
        for s in slots:
            placed[s.length] += s.pieces
        assert dict(placed) == counts
    assert pack_histogram({1: 1000}, 10)[0].copies == 10


def test_an_empty_table_stays_empty(spark):
    assert pack_documents(frame(spark, ["a"]).limit(0), FILE).count() == 0
