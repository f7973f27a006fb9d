"""Text quality from a small convolutional network over bytes.

The network sees the bits of the UTF-8 bytes.  Its filters span eight bytes
and move by four; each keeps its largest response per overlapping chunk of the
text.  A hidden layer looks at every chunk, and its mean and largest values
over the whole document give one probability.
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

STEP_BYTES = 4
HALF_CHUNK_BYTES = 512  # a chunk is two halves, and chunks overlap by one
FILTERS = 32
HIDDEN = 24
BYTES_AT_ONCE = 1 << 19
SAMPLE_PER_LABEL = 800
EPOCHS = 14
BATCH_DOCUMENTS = 16
LEARNING_RATE = 4e-3


@dataclass
class QualityModel:
    """Weights: two halves of the filters, the hidden layer, and the output over means and maxima."""

    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = 7) -> QualityModel:
        draw = np.random.default_rng(seed)
        bits = STEP_BYTES * 8

        def normal(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        def zeros(n: int) -> np.ndarray:
            return np.zeros(n, np.float32)

        return cls(normal(bits, FILTERS), normal(bits, FILTERS), zeros(FILTERS), normal(FILTERS, HIDDEN), zeros(HIDDEN), normal(2 * HIDDEN, 1)[:, 0], zeros(1))

    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each step of all texts, each text filled up to whole halves, and each text's number of halves."""
    halves = np.array([max(1, -(-len(t) // HALF_CHUNK_BYTES)) for t in texts])
    joined = b"".join(t.ljust(n * HALF_CHUNK_BYTES, b"\0") for t, n in zip(texts, halves.tolist(), strict=True))
    bits = np.unpackbits(np.frombuffer(joined, np.uint8)).reshape(-1, STEP_BYTES * 8)
    return bits.astype(np.float32), halves


def _forward(model: QualityModel, texts: list[bytes]) -> dict[str, np.ndarray]:
    blocks, halves = _blocks(texts)
    steps = HALF_CHUNK_BYTES // STEP_BYTES
    last = np.cumsum(halves)
    response = blocks @ model.first
    response[:-1] += blocks[1:] @ model.second
    ends = last[:-1] * steps - 1  # a filter doesn't reach into the next text
    response[ends] -= blocks[ends + 1] @ model.second
    response = response.reshape(-1, steps, FILTERS)
    at = response.argmax(axis=1)
    half = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
    # a chunk is a half and the one after it; the last half of a text goes with the one before
    other = np.arange(1, len(half) + 1)
    starts = last - halves
    other[last - 1] = np.maximum(last - 2, starts)
    second = half[other] > half
    pooled = np.maximum(np.where(second, half[other], half) + model.bias, 0)
    hidden = np.maximum(pooled @ model.hidden + model.hidden_bias, 0)
    mean = np.add.reduceat(hidden, starts) / halves[:, None]
    most = np.maximum.reduceat(hidden, starts)
    logit = np.concatenate([mean, most], axis=1) @ model.output + model.output_bias
    return locals()


def _gradients(model: QualityModel, f: dict[str, np.ndarray], error: np.ndarray) -> list[np.ndarray]:
    """Of the summed loss, by parameter; ``error`` is the loss's derivative by each logit."""
    halves, hidden, starts = f["halves"], f["hidden"], f["starts"]
    owner = np.repeat(np.arange(len(halves)), halves)
    top = np.concatenate([f["mean"], f["most"]], axis=1)
    to_mean, to_most = model.output[:HIDDEN], model.output[HIDDEN:]
    is_most = (hidden == f["most"][owner]) & (hidden > 0)
    shared = np.add.reduceat(is_most.astype(np.float32), starts)[owner]
    d_hidden = error[owner, None] * (to_mean / halves[owner, None] + to_most * is_most / np.maximum(shared, 1))
    d_hidden *= hidden > 0
    d_pooled = (d_hidden @ model.hidden.T) * (f["pooled"] > 0)
    row = np.where(f["second"], f["other"][:, None], np.arange(len(hidden))[:, None])
    step = row * (HALF_CHUNK_BYTES // STEP_BYTES) + np.take_along_axis(f["at"], row, axis=0)
    d_first, d_second = np.empty_like(model.first), np.empty_like(model.second)
    after = np.minimum(step + 1, len(f["blocks"]) - 1)
    for k in range(FILTERS):
        d_first[:, k] = d_pooled[:, k] @ f["blocks"][step[:, k]]
        d_second[:, k] = d_pooled[:, k] @ f["blocks"][after[:, k]]
    return [d_first, d_second, d_pooled.sum(0), f["pooled"].T @ d_hidden, d_hidden.sum(0), error @ top, error.sum(keepdims=True)]


def fit_quality(texts: list[str], labels: list[int], share_of_good: float | None = None, epochs: int = EPOCHS) -> QualityModel:
    """Train on whole texts, both labels weighing alike, then shift to the true share of good texts."""
    model = QualityModel.start()
    good = np.array(labels, np.float32)
    if not 0 < good.mean() < 1 if len(good) else True:  # nothing to tell apart
        model.output[:] = 0
        model.output_bias[:] = 0 if not len(good) else 6 * (2 * good[0] - 1)
        return model
    data = [t.encode("utf-8", "replace") for t in texts]
    weight = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    draw = np.random.default_rng(11)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    steps = epochs * -(-len(data) // BATCH_DOCUMENTS)
    done = 0
    for _ in range(epochs):
        order = draw.permutation(len(data))
        for k in range(0, len(order), BATCH_DOCUMENTS):
            some = order[k : k + BATCH_DOCUMENTS]
            f = _forward(model, [data[i] for i in some])
            error = ((_chance(f["logit"]) - good[some]) * weight[some] / len(some)).astype(np.float32)
            done += 1
            rate = LEARNING_RATE * (1 - done / (steps + 1))
            for p, g, (m, v) in zip(model.parameters(), _gradients(model, f, error), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-6)
    if share_of_good is not None:
        model.output_bias += np.float32(np.log(share_of_good / (1 - share_of_good)))
    return model


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -40, 40)))


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", per_label: int = SAMPLE_PER_LABEL
) -> QualityModel:
    """Train on about ``per_label`` labelled documents of each label, none of them held out."""
    known = labels.filter(~held_out(id_col)).select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{label_col}`").alias("label"))
    chosen, counts = labelled_sample(known, per_label)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), filled(text_col).alias("text"))
    # the sample has about ``per_label`` rows of either label
    sample = sorted(texts.join(F.broadcast(chosen), "doc_id").collect(), key=lambda r: (str(r["doc_id"]), r["text"]))
    good = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_quality([r["text"] for r in sample], [r["label"] for r in sample], good if 0 < good < 1 else None)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, ``score`` (chance that it is good) and ``predicted``, 1 from 0.5 on.

    A null text counts as empty; an empty text has the score of no evidence.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("score", T.DoubleType()),
            T.StructField("predicted", T.IntegerType()),
        ]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "replace") for t in batch.column(1).to_pylist()]
            chances, start = [], 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= BYTES_AT_ONCE):
                    size += len(texts[end]) + HALF_CHUNK_BYTES
                    end += 1
                chances.append(_chance(_forward(model, texts[start:end])["logit"]))
                start = end
            # rounded, as a sum may differ in its last digits with the texts beside it
            found = np.round(np.concatenate(chances), 6) if chances else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], names=schema.names
            )

    return map_arrow(docs.select(F.col(f"`{id_col}`"), filled(text_col).alias("text")), score, schema)
