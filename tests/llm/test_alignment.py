"""Alignment of two tokenizers against one that compares every two tokens of whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelwave.llm import alignment
from panelwave.llm.alignment import align_tokenizers
from tests.llm.rows import by_id, frame, odd_texts, words

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
EMPTY = (0, 0, 0, 0, 0, 0, "")


def whole_text_alignments(texts):
    """The expected row of each text, from its tokens as a whole."""
    first, second = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    alphabet = alignment.byte_alphabet()
    links, shapes = [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(map(alphabet.__getitem__, t)) for t in a.tokens]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, map(second.id_to_piece, b), strict=True)
        ]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            links.append([])
            shapes.append(None)
            continue
        spans = []
        for parts in (a_bytes, b_bytes):
            at, own = 0, []
            for part in parts:
                own.append((at, at + len(part)))
                at += len(part)
            spans.append(own)
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, start = [], 0
        for end in common:
            ids = [",".join(str(i) for i, (_, e) in zip(x, own, strict=True) if start < e <= end) for x, own in zip((a.ids, b), spans, strict=True)]
            groups.append("|".join(ids))
            start = end
        links.append(
            [(i, j) for i, (p, q) in zip(a.ids, spans[0], strict=True) for j, (r, s) in zip(b, spans[1], strict=True) if p < s and r < q]
        )
        shapes.append((len(a.ids), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    return [
        EMPTY if s is None else (*s[:3], len(own), sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own), s[3])
        for own, s in zip(links, shapes, strict=True)
    ]


def row(r):
    return tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def test_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 2_000)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 300)
    draw = random.Random(5)
    marks = ["a", "The", "x1", "é", "漢", " ", "  ", "\n", "\t", "\x1c", " ", ".", "'s", "<s>", "<|endoftext|>", "\x00", "🙂", "é"]
    texts = [t for t in odd_texts() if t is None or len(t) < 3_000]
    texts += ["a▁b", " ", "  ", "end ", "a\n\n  b", "tab \t x", "one  two", "a \n b\n c", words(7, 300)]
    texts += ["".join(draw.choices(marks, k=draw.randint(1, 40))) for _ in range(400)]
    found = by_id(align_tokenizers(frame(spark, texts), BYTE_LEVEL, PIECES))
    for k, expected in enumerate(whole_text_alignments(texts)):
        assert row(found[k]) == expected, repr(texts[k])


def test_ids_may_repeat_or_be_null(spark):
    rows = [(None, "one text"), (None, "one text"), (3, None), (3, "one text")]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id int, text string"), BYTE_LEVEL, PIECES).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"] > 0) for r in found) == [(0, True), (0, True), (3, False), (3, True)]
    assert {r["count_sum"] for r in found if r["n_links"]} == {3 * max(r["n_links"] for r in found)}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_without_tokens(spark, texts):
    found = align_tokenizers(frame(spark, texts), BYTE_LEVEL, PIECES).collect()
    assert [row(r) for r in found] == [EMPTY] * len(texts)
