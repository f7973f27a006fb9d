"""Surrogates keep form and identity.  All personal data here is made up for the test."""

from __future__ import annotations

import re

from panelwave.llm.surrogates import GIVEN_NAMES, Surrogates, colliding_surrogates, luhn, replace_personal_data
from tests.llm.rows import by_id, frame, odd_texts


def test_numbers_are_permuted_without_fixed_points():
    s = Surrogates("k")
    for size in (2, 3, 10, 97, 1000):
        new = [s.permuted(x, size, "a") for x in range(size)]
        assert sorted(new) == list(range(size))
        assert all(a != b for a, b in enumerate(new))


def test_each_kind_keeps_its_form(spark):
    s = Surrogates("k")
    assert re.fullmatch(r"[a-z]{4}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", s.value("email", "anna.72@mail3.example.com"))
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", s.value("phone", "+1 (017) 555-7713"))
    assert luhn(re.sub(r"\D", "", s.value("card", "4111 1111 1111 1111")))
    assert s.value("email", "Bo@x.org").lower() == s.value("email", "bo@x.org")
    values = [("card", f"4{k:015d}") for k in range(1500)] + [("ip", f"10.0.{k % 9}.{k % 250}") for k in range(1500)]
    values += [("surname", a + b + c) for a in "BCDFGA" for b in "aeiou" for c in "bcdfg"] + [("given", n) for g in GIVEN_NAMES.values() for x in g for n in x]
    pairs = spark.createDataFrame([("name" if k in ("given", "surname") else k, v, s.value(k, v)) for k, v in values], "kind string, value string, surrogate string")
    assert colliding_surrogates(pairs).isEmpty()
    assert pairs.filter("value = surrogate").isEmpty()


def test_phone_numbers_keep_only_their_country_code():
    s = Surrogates("k")
    numbers = {"+15551234567": "1", "+49176 1234567": "49", "+4917612345678": "49", "+353861234567": "353", "+7 (495) 123-45-67": "7"}
    for number, code in numbers.items():
        text, counts = s.replace(f"call {number}.")
        new = text[5:-1]
        assert counts["phone"] == 1 and new.startswith(f"+{code}") and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)
        old_digits, new_digits = (re.sub(r"\D", "", x)[len(code) :] for x in (number, new))
        assert sum(a != b for a, b in zip(old_digits, new_digits, strict=True)) > len(old_digits) // 2, (number, new)
    assert re.sub(r"\D", "", s.value("phone", "+1 (555) 123-4567")) == s.value("phone", "+15551234567")[1:]


def test_people_stay_the_same_person_of_the_same_gender():
    text, counts = Surrogates("k").replace("Mrs. Anna Keller met Dr. Ivo Stern. Keller, Anna said: Иван Петров wrote. Anna Keller left.")
    words = text.split()
    assert words[1] in GIVEN_NAMES["f"][0] and words[1] != "Anna"
    surname = words[2]
    assert surname != "Keller" and text.count(surname) == 3 and text.count(words[1]) == 3
    assert any(n in text for n in GIVEN_NAMES["m"][1])
    assert counts["name"] == 10


def test_given_names_after_a_title_tell_names_in_other_texts(spark):
    texts = [
        "Mr. Robert Jones called.", "Then Robert Miller left.", "Today Robert J. Stone and Robert Paul Woods met.",
        "He lives at 5 Elm Dr. The House is old, the garden too.", "The Garden of the House",
    ]
    found = by_id(replace_personal_data(frame(spark, texts), "k"))
    assert not any(n in r["text"] for r in found.values() for n in ("Robert", "Jones", "Miller", "Stone", "Woods"))
    assert [found[k]["n_name"] for k in (0, 1, 2, 4)] == [2, 2, 5, 0]
    assert found[1]["text"].startswith("Then ") and found[4]["text"] == texts[4]


def test_texts_without_personal_data_stay(spark):
    texts = odd_texts() + ["mail a.b@mail1.example.org or 10.1.2.3, 4381893557741609, +1 (803) 555-5351 and 123-45-6789.", "v1.2.3.4.5 in 2020-01-02 (487)"]
    found = by_id(replace_personal_data(frame(spark, texts), "k"))
    changed = len(texts) - 2
    for k, t in enumerate(texts):
        assert (found[k]["text"] == t) == (k != changed), k
    r = found[changed]
    assert [r[f"n_{k}"] for k in ("email", "ip", "card", "phone", "ssn", "name")] == [1, 1, 1, 1, 1, 0]
    assert not any(x in r["text"] for x in ("a.b@", "10.1.2.3", "4381893557741609", "555-5351", "123-45"))
    assert replace_personal_data(frame(spark, ["a"]).limit(0), "k").count() == 0
