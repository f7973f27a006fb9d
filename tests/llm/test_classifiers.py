"""Language and quality models by their accuracy on texts they were not trained on.  All texts are invented."""

from __future__ import annotations

import random

import numpy as np

from panelwave.llm.language import LanguageModel, fit_languages, identify_languages, learn_languages
from panelwave.llm.quality import fit_quality, learn_quality, score_quality
from panelwave.llm.samples import held_out
from tests.llm.rows import by_id, frame, odd_texts, words

PARTS = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ung", "ei", "tz"], "cc": ["eau", "ée", "oi", "nt"]}


def invented(language: str, seed: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(PARTS[language], k=3)) for _ in range(draw.randint(5, 300)))


def test_languages_of_held_out_texts(spark):
    rows = [(k, invented(lang, k), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = identify_languages(docs, learn_languages(docs)).join(docs, "doc_id").filter(held_out())
    assert found.count() > 60
    assert found.filter("lang_pred = lang").count() > 0.97 * found.count()
    assert found.filter("score < 0 or score > 1").count() == 0


def test_texts_without_letters_and_models_without_languages(spark):
    texts = odd_texts()
    model = fit_languages([invented(x, 1) for x in PARTS], list(PARTS))
    found = by_id(identify_languages(frame(spark, texts), model))
    for k, t in enumerate(texts):
        assert (found[k]["lang_pred"] == "und") == (not any(c.isalpha() for c in t or ""))
    unlabelled = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    empty = learn_languages(unlabelled)
    assert identify_languages(unlabelled, empty).first()["lang_pred"] == "und"
    assert identify_languages(unlabelled.limit(0), empty).count() == 0


def test_folded_weights_equal_the_kernel(spark):
    """Scores are linear in the kernel with the landmarks."""
    model = fit_languages([invented(x, k) for x in PARTS for k in range(9)], [x for x in PARTS for _ in range(9)])
    assert isinstance(model, LanguageModel)
    one = model.scores([invented("bb", 99)])
    both = model.scores([invented("aa", 98), invented("bb", 99)])
    assert np.allclose(one[0], both[1], atol=1e-5)


def noisy(seed: int) -> str:
    return " ".join(w.upper() + "!!" for w in words(seed, 120).split())


def test_quality_of_held_out_texts(spark):
    rows = [(k, noisy(k) if k % 4 == 0 else words(k, 120), int(k % 4 > 0)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(docs.drop("quality"), docs.drop("text"))
    found = score_quality(docs, model).join(docs, "doc_id").filter(held_out())
    assert found.filter("predicted = quality").count() > 0.95 * found.count()


def test_a_score_depends_on_the_text_alone(spark):
    model = fit_quality([noisy(k) if k % 2 else words(k, 90) for k in range(60)], [1 - k % 2 for k in range(60)], epochs=3)
    texts = odd_texts()
    found = by_id(score_quality(frame(spark, texts), model))
    alone = by_id(score_quality(frame(spark, texts[8:12], 8), model))
    assert all(abs(found[k]["score"] - alone[k]["score"]) < 1e-5 for k in alone)
    assert abs(found[0]["score"] - found[1]["score"]) < 1e-5
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert score_quality(frame(spark, ["a"]).limit(0), model).count() == 0


def test_missing_labels_give_no_opinion(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in score_quality(docs, learn_quality(docs, labels)).collect()} == {0.5}
