"""Language identification with a string kernel.

Two texts are alike as far as they share n-grams: the kernel is the number of
1- to 4-byte n-grams present in both, over the geometric mean of what each
has.  The Nyström method stands in for the kernel matrix with that of a few
landmark texts, and one ridge regression per language is fitted on it.  As the
kernel is a scalar product of presence vectors, the landmarks and weights fold
into one matrix, and a batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwave.llm.frames import filled, map_arrow
from panelwave.llm.samples import held_out, labelled_sample

UNDETERMINED = "und"
LONGEST_GRAM = 4
GRAM_BITS = 15
WINDOW_BYTES = 4096  # long texts are scored window by window, so that presence keeps its meaning
WINDOWS_AT_ONCE = 128
SAMPLE_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-2


def windows(text: str) -> list[np.ndarray]:
    """The lower-case UTF-8 bytes of a whole text, in windows."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    return [data[k : k + WINDOW_BYTES] for k in range(0, len(data), WINDOW_BYTES)] or [data]


def presence(texts: list[np.ndarray]) -> np.ndarray:
    """Which hashed n-grams each window has, scaled to length 1."""
    found = np.zeros((len(texts), 1 << GRAM_BITS), np.float32)
    for row, data in zip(found, texts, strict=True):
        grams = np.zeros(len(data), np.uint32)
        for n in range(min(LONGEST_GRAM, len(data))):
            grams = (grams[: len(data) - n] * np.uint32(0x01000193)) ^ (data[n:] + np.uint32(1 + 256 * n))
            row[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-grams by languages: landmarks and regression in one

    def scores(self, texts: list[str]) -> np.ndarray:
        """For each text, how well each language fits: about 1 for its own and 0 for others."""
        parts = [windows(t) for t in texts]
        flat = [w for p in parts for w in p]
        each = np.concatenate(
            [presence(flat[k : k + WINDOWS_AT_ONCE]) @ self.weights for k in range(0, len(flat), WINDOWS_AT_ONCE)]
        )
        sizes = np.array([max(len(w), 1) for w in flat], np.float64)[:, None]
        first = np.cumsum([0, *map(len, parts[:-1])])
        return np.add.reduceat(each * sizes, first) / np.add.reduceat(sizes, first)


def fit_languages(texts: list[str], labels: list[str], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Fit the one-versus-rest kernel ridge regressions on all windows of the texts; every text counts alike."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32))
    parts = [windows(t) for t in texts]
    sizes = np.array([len(p) for p in parts])
    flat = [w for p in parts for w in p]
    text_owner = np.array([languages.index(x) for x in labels])
    owner, share = np.repeat(text_owner, sizes), np.repeat(1 / sizes, sizes)
    own = [np.flatnonzero(owner == c) for c in range(len(languages))]
    spread = [k[np.unique(np.linspace(0, len(k) - 1, landmarks_per_language).astype(int))] for k in own]
    landmarks = presence([flat[k] for k in np.concatenate(spread)])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = np.concatenate(
        [presence(flat[k : k + WINDOWS_AT_ONCE]) @ landmarks.T @ root for k in range(0, len(flat), WINDOWS_AT_ONCE)]
    )
    target = np.eye(len(languages))[owner]
    weight = (share * len(texts) / np.bincount(text_owner)[owner] / len(languages))[:, None]  # every language counts alike
    inner = mapped.T @ (mapped * weight) + RIDGE * len(texts) / len(mapped.T) * np.eye(mapped.shape[1])
    fitted = np.linalg.solve(inner, mapped.T @ (target * weight))
    return LanguageModel(languages, (landmarks.T @ (root @ fitted)).astype(np.float32))


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on about ``per_language`` documents of each language, none of them held out."""
    rows = docs.filter(~held_out(id_col)).select(
        F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text"), F.col(f"`{label_col}`").alias("label")
    )
    sample = sorted(labelled_sample(rows, per_language)[0].collect(), key=lambda r: (str(r["doc_id"]), r["text"]))
    return fit_languages([r["text"] for r in sample], [r["label"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id column, ``lang_pred`` and ``score`` (0 to 1).  A text that
    is null or has no letter gets ``und`` and 0, and so does every text if the
    model has learned no language.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), WINDOWS_AT_ONCE):
                batch = whole.slice(at, WINDOWS_AT_ONCE)
                texts = batch.column(1).to_pylist()
                names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                lettered = [k for k, t in enumerate(texts) if any(map(str.isalpha, t))] if model.languages else []
                if lettered:
                    found = model.scores([texts[k] for k in lettered])
                    best = found.argmax(axis=1)
                    scores[lettered] = np.clip(found[np.arange(len(best)), best], 0, 1)
                    for k, b in zip(lettered, best.tolist(), strict=True):
                        names[k] = model.languages[b]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=schema.names
                )

    return map_arrow(docs.select(F.col(f"`{id_col}`"), filled(text_col).alias("text")), predict, schema)
