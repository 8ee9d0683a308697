"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, once in each direction, and
gives every byte a probability for each language; a document's probabilities are the
mean over all its bytes.  It is trained in numpy by backpropagation through time on
windows of a bounded sample.  All windows of a slice run side by side, so each of the
few steps in time is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.samples import balanced_sample
from brewline.llm.memory import frees_memory, in_small_batches
from brewline.llm.words import text_slices

UNDETERMINED = "und"
WINDOW = 48
HIDDEN = 8
SAMPLE_PER_LANGUAGE = 800
SAMPLE_CHARS = 240
STEPS = 300
BATCH = 256
RATE = 0.02
ROWS = 4096

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _cell(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One step of all windows: the new state, the gates, the candidate and its recurrent part."""
    k = h.shape[1]
    inner = h @ u
    gates = x[:, : 2 * k] + inner[:, : 2 * k]
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    new = gates[:, k:] * inner[:, 2 * k :]
    new += x[:, 2 * k :]
    np.tanh(new, out=new)
    state = new - h
    state *= gates[:, :k]
    state += h
    return state, gates, new, inner[:, 2 * k :]


@dataclass
class Model:
    """Weights by name: input table and recurrent matrix of each direction, output matrix and bias."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def read(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """States after every byte (window, byte, 2 * hidden); with ``keep``, also each step's values."""
        count, length = windows.shape
        k = self.weights["u0"].shape[0]
        states, steps = np.empty((length, count, 2 * k), np.float32), {}
        columns = np.ascontiguousarray(windows.T)
        for side in (0, 1):
            h, table, u = np.zeros((count, k), np.float32), self.weights[f"x{side}"], self.weights[f"u{side}"]
            for t in range(length) if side == 0 else reversed(range(length)):
                new, *values = _cell(table.take(columns[t], 0), h, u)
                if keep:
                    steps[side, t] = (h, *values)
                h = states[t, :, side * k : side * k + k] = new
        return states, steps

    def label(self, states: np.ndarray) -> np.ndarray:
        """The probability of each language at every byte."""
        logit = states @ self.weights["out"] + self.weights["bias"]
        np.exp(np.clip(logit, -60, 60, out=logit), out=logit)
        logit /= logit @ np.ones((logit.shape[-1], 1), np.float32)
        return logit


def _gradients(model: Model, windows: np.ndarray, language: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over all real bytes."""
    states, steps = model.read(windows, keep=True)
    k = states.shape[2] // 2
    slope = model.label(states)
    slope[:, np.arange(len(windows)), language] -= 1
    slope *= (real.T / max(1, real.sum()))[:, :, None]
    out = {"out": np.einsum("tbh,tbl->hl", states, slope), "bias": slope.sum((0, 1))}
    back = slope @ model.weights["out"].T
    for side in (0, 1):
        u = model.weights[f"u{side}"]
        gu, gx, dh = np.zeros_like(u), np.zeros_like(model.weights[f"x{side}"]), np.zeros((len(windows), k), np.float32)
        for t in reversed(range(windows.shape[1])) if side == 0 else range(windows.shape[1]):
            h, gates, new, inner = steps[side, t]
            dh = dh + back[t, :, side * k : side * k + k]
            z, r = gates[:, :k], gates[:, k:]
            dnew = dh * z * (1 - new**2)
            dgates = np.concatenate([dh * (new - h), dnew * inner], 1) * 2 * gates * (1 - gates)  # of tanh, halved
            dinner = np.concatenate([dgates, dnew * r], 1)
            gu += h.T @ dinner
            np.add.at(gx, windows[:, t], np.concatenate([dgates, dnew], 1))
            dh = dh * (1 - z) + dinner @ u.T
        out |= {f"u{side}": gu, f"x{side}": gx}
    return out


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of lower-cased bytes, which of their bytes are real, and each window's text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW + offsets[:-1][text]
    place = start[:, None] + np.arange(WINDOW)
    real = place < offsets[1:][text][:, None]
    windows = _LOWER[data[np.minimum(place, len(data) - 1)]] if len(data) else np.zeros(place.shape, np.uint8)
    return np.where(real, windows, 32).astype(np.uint8), real, text


def fit(texts: list[str], languages: list[str]) -> Model:
    """Train on texts of known languages by stochastic steps with adaptive moments."""
    names = sorted(set(languages))
    random = np.random.default_rng(7)
    draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"out": draw(2 * HIDDEN, len(names)), "bias": np.zeros(len(names), np.float32)}
    for side in (0, 1):
        weights |= {f"x{side}": draw(256, 3 * HIDDEN), f"u{side}": draw(HIDDEN, 3 * HIDDEN)}
    model = Model(names, weights)
    data = [t.encode() for t in texts]
    windows, real, text = cut_windows(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    if not len(windows) or len(names) < 2:
        return model
    label = np.array([names.index(x) for x in languages])[text]
    first = {k: np.zeros_like(w) for k, w in weights.items()}
    second = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(windows), BATCH)
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for k, g in _gradients(model, windows[chosen], label[chosen], real[chosen]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def document_probabilities(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probabilities over all bytes of each text; zeros for an empty one."""
    windows, real, text = cut_windows(data, offsets)
    total = np.zeros((len(offsets) - 1, len(model.languages)))
    for low in range(0, len(windows), ROWS):
        part = slice(low, low + ROWS)
        labels = model.label(model.read(windows[part])[0])
        sums = np.einsum("tbl,bt->bl", labels, real[part].astype(np.float32))
        for k in range(sums.shape[1]):
            total[:, k] += np.bincount(text[part], sums[:, k], len(total))
    return total / np.maximum(np.diff(offsets), 1)[:, None]


def _judge(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with each text's language (as its number; one more for none) and score."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            part = batch.slice(first, last - first)
            readable = part.column("readable").to_numpy(zero_copy_only=False).astype(bool)
            chances = document_probabilities(model, data, offsets)
            yield part, np.where(readable, chances.argmax(1), len(model.languages)), np.where(readable, np.clip(chances.max(1), 0, 1), 0.0)


@frees_memory
def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.value.languages, UNDETERMINED])
    for part, best, score in _judge(batches, model.value):
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])


@frees_memory
def _keep(batches: Iterator[pa.RecordBatch], model, least: float) -> Iterator[pa.RecordBatch]:
    for part, _, score in _judge(batches, model.value):
        kept = part.filter(pa.array(score >= least))
        yield kept.select([n for n in part.schema.names if n != "readable"])


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit on a bounded sample of documents with known ``lang``: a passage from anywhere in each.

    None, if no document with letters states its language, as in an empty table.
    """
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int")
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = balanced_sample(rows.select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("passage")), "lang", per_language).toPandas().sort_values("doc_id", kind="stable")
    if not len(sample):
        return None
    return fit(sample["passage"].tolist(), sample["lang"].tolist())


def _readable() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of each document, over its whole text.

    A text that is null or has no letter is ``und`` with score 0.  Each row is judged on its own.
    Without a model every text is ``und``.  Further columns of ``docs`` are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return in_small_batches(docs.select("doc_id", "text", _readable())).mapInArrow(partial(_predict, model=shared), "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model | None, least: float = 0.3) -> DataFrame:
    """The documents whose language is known with a score of at least ``least``; columns stay as they are.

    Without a model nothing speaks against a text with letters, so all of those stay.
    """
    if model is None:
        return docs.where(_readable())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return in_small_batches(docs.select("*", _readable())).mapInArrow(partial(_keep, model=shared, least=least), docs.schema)
