"""Benchmark passages against comparing every window with every place.  All texts are made up."""

from __future__ import annotations

import re

from panelwave.llm.decontamination import find_contamination
from tests.llm.rows import by_id, frame, odd_texts, words


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    own, hit, found = split(text), set(), set()
    for item, content in items:
        w = split(content)
        for at in range(max(1, len(w) - 12) if w else 0):
            part = w[at : at + 13]
            for k in range(len(own) - len(part) + 1):
                if own[k : k + len(part)] == part:
                    hit.update(range(k, k + len(part)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_hits_equal_those_of_trying_every_place(spark):
    passages = [words(900 + k, 30) for k in range(6)]
    items = [(k, p) for k, p in enumerate(passages)] + [(50, "Rare Short item"), (51, None), (52, "..."), (53, "漢字"), (50, passages[0])]
    w = passages[0].split()
    texts = [
        passages[0], words(5, 50) + " " + passages[1].upper() + ", " + words(6, 600), " ".join(w[:13]) + " x " + " ".join(w[5:18]),
        " ".join(w[:12]), "a rare, short\nitem", " ".join(w[3:20] + w[3:20]), passages[2] + " " + passages[3], "xx" + passages[4],
        *[passages[5] + f" copy {k}" for k in range(60)], *odd_texts()[:30],
    ]
    found = by_id(find_contamination(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")))
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == expected(text, items), k


def test_empty_tables(spark):
    docs, none = frame(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).first()["n_hit"] == 0
    assert find_contamination(docs.limit(0), none).count() == 0
