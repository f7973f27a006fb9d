"""Near-duplicate classes against comparing all pairs.  All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from panelwave.llm.crowds import connected
from panelwave.llm.near_dedup import dart_signatures, near_duplicates
from panelwave.llm.words import words_of
from tests.llm.rows import by_id, frame, odd_texts, words
from tests.llm.test_decontamination import split


def edited(text: str, seed: int, edits: int) -> str:
    draw, parts = random.Random(seed), text.split()
    for _ in range(edits):
        parts[draw.randrange(len(parts))] = f"edit{draw.randrange(10**6)}"
    return " ".join(parts)


def sets_of(text):
    w = split(text)
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_classes_equal_those_of_all_pairs(spark):
    texts = odd_texts()[:30] + [words(k, 60) for k in range(20)]
    for k in range(12):
        base = words(100 + k, 200)
        texts += [base] + [edited(base, 10 * k + e, e) for e in range(1, 7)] + [base.upper() + "!"]
    hot = words(77, 300)
    texts += [hot] + [edited(hot, 500 + k, 5) for k in range(80)]  # like the first, but often not like each other
    crowd = words(88, 400).split()
    for k in range(40):  # pairs that share three quarters with all others, but are like each other only
        own = crowd[:300] + words(900 + k, 60).split()
        texts += [" ".join(own), " ".join([*own[:-2], "last", "words"])]
    sets = [sets_of(t) for t in texts]
    root = list(range(len(texts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    found = by_id(near_duplicates(frame(spark, texts)))
    classes = [find(k) for k in range(len(texts))]
    assert [found[k]["class_id"] for k in range(len(texts))] == classes
    assert all(found[k]["class_size"] == classes.count(c) and found[k]["kept"] == (k == c) for k, c in enumerate(classes))


def test_signatures_agree_as_often_as_sets_are_alike():
    draw = np.random.default_rng(3)
    e = draw.integers(0, 2**63, 900).astype(np.uint64)
    a, b = e[:700], e[200:]  # 500 of 900
    s = dart_signatures(np.concatenate([a, b]), np.repeat([0, 1], [700, 700]), 2, 4000)
    assert abs((s[0] == s[1]).mean() - 5 / 9) < 0.03
    w = dart_signatures(np.tile(e[:2], 2), np.repeat([0, 1], 2), 2, 4000, np.array([1, 3, 3, 1]))  # 2 of 6
    assert abs((w[0] == w[1]).mean() - 1 / 3) < 0.03
    assert len({tuple(x) for x in dart_signatures(e[:1], np.array([1]), 2, 50)}) == 2


def test_words_have_one_hash_wherever_they_stand():
    texts = ["", "one two", "x" * 3_000_000 + " two", "ONE", "é,one", "...", "one"]
    seen = {}
    for w in words_of(pa.array(texts).slice(1)):
        at = 0
        for k, n in enumerate(w.counts.tolist(), w.first_text + 1):
            assert w.strings(at, at + n) == split(texts[k])
            for word, h in zip(w.strings(at, at + n), w.hashes[at : at + n].tolist(), strict=True):
                assert seen.setdefault(word, h) == h
            at += n
    assert len(set(seen.values())) == len(seen) == 4


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r["row"]: r["root"] for r in connected(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_empty_table(spark):
    assert near_duplicates(frame(spark, ["a"]).limit(0)).count() == 0
