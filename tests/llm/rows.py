"""Small tables for the corpus tests; all of their texts, urls and credentials are made up."""

from __future__ import annotations

import random

SYLLABLES = ["the", "ing", "and", "ou", "er", "tion", "sh", "ble", "re", "an", "st", "ly"]


def words(seed: int, n: int) -> str:
    """Invented prose of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, very long and repeated texts."""
    hot = words(1, 40)
    return [
        None, "", " \n\t", "a", "A a", "ünïcödé 漢字 🙂 text", "0123 456", "...!!!", words(2, 30_000), "x" * 50_000,
        *[words(k, 5 + k) for k in range(60)], *[hot] * 40, hot.replace(" ", "\n"), hot + "  ",
    ]


def frame(spark, texts, first_id: int = 0):
    """A table with ids, the texts, and columns whose names clash with those that operators use."""
    rows = [(first_id + k, t, "x", k % 3, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, body string, rank int, kept boolean").repartition(5)


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out
