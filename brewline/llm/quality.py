"""Quality of documents by a generalised additive model with pairwise interactions.

Each text is described by a few measures.  Boosting takes them in turn, again and
again, and each time adds a small tree to that measure's lookup table; then pairs of
measures whose joint trees explain most of what is left get tables of their own.
Scoring adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewline.llm.samples import labelled_sample
from brewline.llm.words import hash_words, split_words, text_slices

SAMPLE_PER_LABEL = 5_000
BINS = 32
PAIR_BINS = 8
ROUNDS = 150
PAIRS = 4
PAIR_ROUNDS = 60
RATE = 0.15
LEAST_ROWS = 15

MEASURES = ["words", "word_bytes", "repeated", "repeated_near", "symbols", "digits", "capitals", "symbol_ends", "bare_symbols", "line_words", "long_words"]

_KIND = np.zeros((4, 256), np.uint8)  # symbols, digits, capitals, line ends
_KIND[0, [c for c in range(33, 127) if not chr(c).isalnum()]] = 1
_KIND[1, 48:58] = 1
_KIND[2, 65:91] = 1
_KIND[3, 10] = 1


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``MEASURES`` for each text; all zero for a text without words."""
    begins, ends, bounds = split_words(data, offsets)
    count = np.diff(bounds)
    out = np.zeros((len(count), len(MEASURES)))
    if not len(begins):
        return out
    hashes, length, text = hash_words(data, begins, ends), ends - begins, np.repeat(np.arange(len(count)), count)

    def words(value: np.ndarray) -> np.ndarray:
        return np.bincount(text, value, len(count)) / np.maximum(count, 1)

    sums = [np.r_[0, np.cumsum(kind[data], dtype=np.int64)] for kind in _KIND]
    size = np.maximum(np.diff(offsets), 1)
    same = [np.r_[np.zeros(k, bool), (hashes[k:] == hashes[:-k]) & (text[k:] == text[:-k])] if len(hashes) > k else np.zeros(len(hashes), bool) for k in (1, 2, 3, 4)]
    symbols = sums[0][ends] - sums[0][begins]
    tail = symbols - (sums[0][np.maximum(ends - 2, begins)] - sums[0][begins])
    columns = [
        np.log1p(count), words(length), words(same[0]), words(same[0] | same[1] | same[2] | same[3]),
        *((s[offsets[1:]] - s[offsets[:-1]]) / size for s in sums[:3]),
        words(tail > 1), words(symbols == length), count / (1 + sums[3][offsets[1:]] - sums[3][offsets[:-1]]), words(length > 20),
    ]
    return np.where(count[:, None] > 0, np.stack(columns, 1), 0)


def _best_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Leaf values, per bin, of the best tree with up to three leaves over ordered bins."""
    edges = [0, len(rows)]
    for _ in range(2):
        best = (1e-12, None)
        for low, high in zip(edges[:-1], edges[1:]):
            g, h, n = (np.cumsum(x[low:high]) for x in (gradient, weight, rows))
            if high - low < 2:
                continue
            gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
            gain = np.where((n[:-1] >= LEAST_ROWS) & (n[-1] - n[:-1] >= LEAST_ROWS), gain, 0)
            best = max(best, (gain.max(), low + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    value = np.zeros(len(rows))
    for low, high in zip(edges[:-1], edges[1:]):
        value[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + 1)
    return value


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Cell values and gain of the best tree that splits a grid once along each side."""
    g, h, n = (np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight, rows))

    def quarters(x: np.ndarray) -> np.ndarray:
        a, b, c, d = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        return np.stack([a, b - a, c - a, d - b - c + a])

    g, h, n = quarters(g), quarters(h), quarters(n)
    gain = np.where(n.min(0) >= LEAST_ROWS, (g**2 / (h + 1)).sum(0), 0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = np.zeros(gradient.shape)
    if gain[i, j] > 0:
        leaf = (g / (h + 1))[:, i, j]
        value[: i + 1, : j + 1], value[: i + 1, j + 1 :], value[i + 1 :, : j + 1], value[i + 1 :, j + 1 :] = leaf
    return value, float(gain[i, j])


@dataclass
class Model:
    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, values: np.ndarray) -> np.ndarray:
        logit = np.full(len(values), self.bias)
        for k, table in enumerate(self.tables):
            logit += table[np.searchsorted(self.cuts[k], values[:, k], "right")]
        for (i, j), table in self.pairs.items():
            logit += table[np.searchsorted(self.coarse[i], values[:, i], "right"), np.searchsorted(self.coarse[j], values[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def fit(values: np.ndarray, good: np.ndarray) -> Model:
    """Cyclic boosting on the measures of labelled texts."""

    def cuts(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(v, np.arange(1, bins) / bins)) for v in values.T]

    rate = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.5
    if not len(good):
        return Model([np.zeros(0)] * len(MEASURES), [np.zeros(0)] * len(MEASURES), [np.zeros(1)] * len(MEASURES))
    model = Model(cuts(BINS), cuts(PAIR_BINS), [], bias=float(np.log(rate / (1 - rate))))
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    fine = [np.searchsorted(c, v, "right") for c, v in zip(model.cuts, values.T)]
    coarse = [np.searchsorted(c, v, "right") for c, v in zip(model.coarse, values.T)]
    logit = np.full(len(good), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return good - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = RATE * _best_tree(*(np.bincount(fine[k], x, len(table)) for x in (g, h, np.ones(len(g)))))
            table += step
            logit += step[fine[k]]

    def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        cell = coarse[i] * shape[1] + coarse[j]
        g, h = slopes()
        return _pair_tree(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, h, np.ones(len(g)))))

    able = [k for k, c in enumerate(model.coarse) if len(c)]
    chosen = sorted(combinations(able, 2), key=lambda p: -pair_tree(*p)[1])[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)) for i, j in chosen}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * pair_tree(i, j)[0]
            table += step
            logit += step[coarse[i], coarse[j]]
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            rows = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1) * len(MEASURES), pa.int32()), pa.array(measures(data, offsets).ravel()))
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), rows], ["doc_id", "quality", "measures"])


def _score(batches: Iterator[pa.RecordBatch], model, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            score = model.value.score(measures(data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit on a bounded sample of the documents that ``labels`` (doc_id, quality) marks."""
    rows = labelled_sample(docs, labels, "quality", per_label).select("doc_id", "text", "quality")
    sample = rows.mapInArrow(_measure, "doc_id long, quality int, measures array<double>").toPandas().sort_values("doc_id", kind="stable")
    values = np.stack(sample["measures"].tolist()) if len(sample) else np.zeros((0, len(MEASURES)))
    return fit(values, sample["quality"].to_numpy(np.float64))


def score_documents(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of each document; a text that is null or blank has measures of 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(partial(_score, model=shared, threshold=threshold), "doc_id long, score double, predicted int")
