"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from panelwave.llm import crowds
from panelwave.llm.crowds import overlaps
from panelwave.llm.ngram_join import block_keys, join_by_ngrams, size_windows
from tests.llm.rows import by_id, frame, odd_texts, words


def ngrams(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[k : k + 3]) for k in range(max(len(own) - 2, 1))} if own else set()


def all_pairs(texts):
    sets, root = [ngrams(t) for t in texts], list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, x in enumerate(sets):
        for j, y in enumerate(sets[:k]):
            if x and y and 100 * len(x & y) >= 90 * len(x | y):
                a, b = sorted((find(k), find(j)))
                root[b] = a
    return [(len(s), find(k)) for k, s in enumerate(sets)]


def edited(text, seed, most):
    draw, own = random.Random(seed), text.split(" ")
    for _ in range(draw.randint(0, most)):
        own[draw.randrange(len(own))] = f"new{draw.randrange(40)}"
    return " ".join(own)


@pytest.mark.parametrize("tile_rows", [1024, 20])
def test_equals_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(crowds, "TILE_ROWS", tile_rows)
    base, long = words(11, 120), words(12, 900)
    texts = odd_texts() + [edited(base, k, 5) for k in range(250)] + [edited(long, k, 40) for k in range(80)]
    texts += ["a b c", "A  b\tc", "a b", "b a", "a b ", *[" ".join(words(13, 60).split(" ")[: 40 + k]) for k in range(20)]]
    found = by_id(join_by_ngrams(frame(spark, texts)))
    assert [(found[k]["n_shingles"], found[k]["component_id"]) for k in range(len(texts))] == all_pairs(texts)


def test_linked_sets_have_a_key_in_common():
    draw, windows = np.random.default_rng(3), size_windows(5_000, 90)
    for _ in range(1_500):
        n = int(draw.integers(10, 60)) if draw.random() < 0.7 else int(draw.integers(60, 4_000))
        x = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        most = n // 10  # differences that still leave 90 % in common
        removed = int(draw.integers(0, most + 1))
        y = np.unique(np.concatenate([x[removed:], draw.integers(0, 2**63, (most - removed) * 9 // 10).astype(np.uint64)]))
        common = len(np.intersect1d(x, y))
        if 100 * common >= 90 * (len(x) + len(y) - common) and len(x) != common:
            assert len(np.intersect1d(block_keys(x, windows), block_keys(y, windows)))


def test_overlaps_are_those_of_sets():
    draw = np.random.default_rng(4)
    x, y = ([np.unique(draw.zipf(1.3, n).astype(np.uint64)) for n in draw.integers(1, 300, 60)] for _ in range(2))
    assert overlaps(x, y).tolist() == [[len(np.intersect1d(a, b)) for b in y] for a in x]


def test_repeated_and_missing_ids(spark):
    rows = [(None, "a b c d"), (None, None), (2, "a b c d"), (2, "a b c d"), (2, None), (5, "e")]
    found = join_by_ngrams(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 2), (None, 0, None), (2, 2, 2), (2, 2, 2), (2, 0, 2), (5, 1, 5)], key=str)


def test_no_rows(spark):
    assert join_by_ngrams(frame(spark, [])).collect() == []
