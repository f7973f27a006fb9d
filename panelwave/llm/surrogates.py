"""Replacing personal data by surrogates of the same kind.

Every replacement is a keyed permutation of all values of one form, so it
needs no table of what was replaced: the same value gets the same surrogate in
every document, different values get different ones, and none stays as it is.
The form is kept: digits stay digits, vowels vowels, capitals capitals, in the
script of the original; check digits are right where they were right; given
names stay within their gender.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import filled, map_arrow
from panelwave.session import materialize

#: Characters that stand in for each other.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
]
#: Common given names by gender and script, as examples to draw from and to tell names by.
GIVEN_NAMES = {
    "f": [
        ["Alice", "Anna", "Carmen", "Claire", "Elena", "Emma", "Ingrid", "Julia", "Laura", "Maria", "Nina", "Sophie"],
        ["Анна", "Дарья", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана"],
    ],
    "m": [
        ["Carlos", "Daniel", "David", "Henri", "James", "John", "Karl", "Lukas", "Michael", "Paul", "Peter", "Thomas"],
        ["Алексей", "Дмитрий", "Иван", "Михаил", "Николай", "Олег", "Павел", "Сергей"],
    ],
}
TITLES = [
    "Dr", "Frau", "Herr", "Madame", "Miss", "Mme", "Monsieur", "Mr", "Mrs", "Ms", "Prof", "Señor", "Señora", "Sr", "Sra",
    "Господин", "Госпожа",
]
_LISTS = [names for lists in GIVEN_NAMES.values() for names in lists]
_GIVEN = {name: names for names in _LISTS for name in names}
_CLASS = {c: a for a in ALPHABETS for c in a}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERN = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    rf"|(?P<ip>(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?:[ -]?\d{1,3})?(?!\w))"
)
#: Country codes of telephone numbers; those not listed by their beginning have three digits.
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
_NAME = r"[^\W\d_a-zа-яα-ω][^\W\d_]+"
TITLED = re.compile(rf"\b(?:{'|'.join(TITLES)})\b\.? ({_NAME}(?: {_NAME}){{0,2}})")
#: A word that may be a given name, and the next one; an initial may stand between them.
PAIR = re.compile(rf"\b({_NAME}+)(?= (?:[^\W\d_]\. )?({_NAME}))")
#: The given name in a title with a full name, for Spark.
TITLED_GIVEN = (
    rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(TITLES)})\.? (\p{{Lu}}\p{{L}}++)(?= (?:\p{{Lu}}\. )?\p{{Lu}}\p{{L}})"
)
KINDS = ("email", "ip", "phone", "ssn", "card", "name")


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


class Surrogates:
    """The replacements under one key.  Names are told by the listed given names and those in ``given``."""

    def __init__(self, key: str, given: Iterable[str] = ()):
        self._key = hashlib.blake2b(key.encode()).digest()
        self._known = {*_GIVEN, *given}
        self.value = lru_cache(100_000)(self._value)

    def _noise(self, *about: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(about).encode(), key=self._key, digest_size=32).digest())

    def _shuffle(self, x: int, size: int, about: str, back: bool = False) -> int:
        """A permutation of the numbers below ``size``, or its inverse: a Feistel network, repeated until it is in range."""
        low = isqrt(size - 1) + 1
        while True:
            left, right = divmod(x, low)
            for k in reversed(range(6)) if back else range(6):
                sign = -1 if back else 1
                if k % 2:
                    left = (left + sign * self._noise(about, size, k, right)) % low
                else:
                    right = (right + sign * self._noise(about, size, k, left)) % low
            x = left * low + right
            if x < size:
                return x

    def permuted(self, x: int, size: int, about: str) -> int:
        """Another number below ``size``, a different one for each ``x``."""
        return self._shuffle((self._shuffle(x, size, about) + 1) % size, size, about, back=True)

    def respelled(self, text: str, about: str, fits: Callable[[str], bool] = lambda _: True) -> str:
        """Replace the characters within their alphabets, and again until the result ``fits`` as the original does."""
        folded = text.lower() if len(text.lower()) == len(text) else text
        places = [k for k, c in enumerate(folded) if c in _CLASS]
        sizes = [len(_CLASS[folded[k]]) for k in places]
        form = about + "".join(_CLASS[c][0] if c in _CLASS else c for c in folded)
        number = 0
        for k, size in zip(places, sizes, strict=True):
            number = number * size + _CLASS[folded[k]].index(folded[k])
        while places:
            number = rest = self.permuted(number, prod(sizes), form)
            out = list(text)
            for k, size in zip(reversed(places), reversed(sizes), strict=True):
                rest, at = divmod(rest, size)
                c = _CLASS[folded[k]][at]
                out[k] = c.upper() if text[k] != folded[k] else c
            if fits("".join(out)):
                return "".join(out)
        return text

    def _value(self, kind: str, text: str) -> str:
        if kind == "email":
            local, _, domain = text.rpartition("@")
            name, dot, top = domain.rpartition(".")
            return f"{self.respelled(local, 'local')}@{self.respelled(name, 'domain')}{dot}{top}"
        if kind == "ip":
            number = int.from_bytes(bytes(map(int, text.split("."))))
            return ".".join(map(str, self.permuted(number, 1 << 32, "ip").to_bytes(4)))
        if kind == "given" and text in _GIVEN:
            names = _GIVEN[text]
            return names[self.permuted(names.index(text), len(names), "given" + names[0])]
        if kind in ("given", "surname"):
            return self.respelled(text, "name", lambda new: new not in _GIVEN)
        digits = re.sub(r"\D", "", text)
        kept = len(COUNTRY_CODE.match(digits)[0]) if text[0] == "+" else int(kind == "card")  # country, card network
        valid = kind == "card" and luhn(digits)
        new = self.respelled(digits[kept : len(digits) - valid], kind + digits[:kept], lambda d: kind != "card" or valid or not luhn(digits[:kept] + d))
        new = digits[:kept] + new
        new += next(c for c in "0123456789" if luhn(new + c)) if valid else ""
        source = iter(new)
        return re.sub(r"\d", lambda _: next(source), text)

    def name(self, name: str) -> Iterator[tuple[str, str]]:
        """The words of a name and what replaces them.  Titles stay, so they go on telling the gender of unlisted names."""
        *given, surname = name.split(" ")
        for word in given:
            yield word, self.value("given", word)
        yield surname, self.value("given" if surname in _GIVEN else "surname", surname)

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with surrogates, and how many values of each kind were replaced."""
        counts = dict.fromkeys(KINDS, 0)

        def swap(m: re.Match) -> str:
            counts[m.lastgroup] += 1
            return self.value(m.lastgroup, m[0])

        words: dict[str, str] = {}
        for m in TITLED.finditer(text):
            words.update(self.name(m[1]))
        for m in PAIR.finditer(text):
            if m[1] in self._known:
                words.update(self.name(f"{m[1]} {m[2]}"))
        text = PATTERN.sub(swap, text)
        if words:  # also where a person is named again without title or in part

            def rename(m: re.Match) -> str:
                counts["name"] += m[0] in words
                return words.get(m[0], m[0])

            text = re.sub(rf"(?<![\w@.]){_NAME}(?![\w@])", rename, text)
        return text, counts


def gather_given_names(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Given names that stand between a title and a surname anywhere in the texts.

    What follows a title can also be any word ("Elm Dr. The house"), so those
    that are common in lower case are left out: a name is capitalised in more
    than twice as many texts as it is not.
    """
    texts = docs.select(filled(text_col).alias("text"))
    titled = F.explode(F.regexp_extract_all("text", F.lit(TITLED_GIVEN), F.lit(1)))
    names = materialize(texts.select(titled.alias("name")).distinct(), "titled-names")
    if names.isEmpty():
        return []
    words = texts.select(F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+"))).alias("word"))
    used = words.join(names, F.col("word").isin(F.col("name"), F.lower("name")) & (F.lower("word") == F.lower("name")))
    n_lower, n_name = F.count_if(F.col("word") != F.col("name")), F.count_if(F.col("word") == F.col("name"))
    return [r["name"] for r in used.groupBy("name").agg((n_name > 2 * n_lower).alias("keep")).filter("keep").collect()]


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and social security numbers and names in every whole text.

    Returns the id column, ``text`` and ``n_email``, ``n_ip``, ``n_phone``,
    ``n_ssn``, ``n_card`` and ``n_name``, how many values were replaced.  Null
    stays null; texts without personal data stay as they are.  Names are found
    after a title, and without one if their given name is listed or stands
    after a title in any of the texts.
    """
    given = gather_given_names(docs, text_col)
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("text", T.StringType()),
            *[T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS],
        ]
    )

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, given)
        for batch in batches:
            found = [surrogates.replace(t.as_py() or "") for t in batch.column(1)]
            texts = [f[0] if t.is_valid else None for f, t in zip(found, batch.column(1), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), *[pa.array([f[1][k] for f in found], pa.int64()) for k in KINDS]],
                names=schema.names,
            )

    return map_arrow(docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string").alias("text")), replace, schema)


def colliding_surrogates(pairs: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one value, of a table with ``kind``, ``value`` and ``surrogate``; none are expected."""
    return pairs.distinct().groupBy("kind", "surrogate").agg(F.count("*").alias("n")).filter("n > 1")
