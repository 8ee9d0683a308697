"""Toxicity of documents and their sentences, learned from document labels alone.

Multiple-instance learning: a sentence's score is logistic in its words, and a
document is toxic if any of its sentences is (noisy-or), so its label teaches the
sentence scores.  The words that decide get weights; an L1 penalty keeps the
others at zero, so that long clean documents don't add up to toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewline.llm.samples import labelled_sample
from brewline.llm.words import hash_words, split_words, text_slices

SAMPLE_PER_LABEL = 2_000
FEATURES = 1 << 18
STEM_BYTES = 4  # a word's beginning, which its inflected forms share
SENTENCE_PRIOR = -9.0  # logit of a sentence without telling words: a thousand of them stay clean
STEPS = 80
RATE = 2.0
PENALTY = 2e-4
OFFENDING = 0.5

_letters = np.zeros(256, bool)
_letters[48:58] = _letters[65:91] = _letters[97:123] = _letters[128:] = True
_SEPARATORS = ~_letters
_END = np.zeros(256, bool)
_END[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Words of some texts as feature numbers, grouped into sentences, and these into texts."""

    words: np.ndarray  # features of each sentence: its distinct words and their stems
    starts: np.ndarray  # first word of each sentence
    texts: np.ndarray  # text of each sentence
    spans: np.ndarray  # first and last byte of each sentence's words, within its text


def sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    begins, ends, bounds = split_words(data, offsets, _SEPARATORS)
    whole = hash_words(data, begins, ends, lower=True) % np.uint64(FEATURES)
    stems = (hash_words(data, begins, np.minimum(ends, begins + STEM_BYTES), lower=True) >> np.uint64(20)) % np.uint64(FEATURES)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    stop = np.cumsum(_END[data])[begins] if len(begins) else begins
    starts = np.flatnonzero(np.r_[True, (stop[1:] != stop[:-1]) | (text[1:] != text[:-1])]) if len(begins) else np.zeros(0, np.int64)
    last = np.r_[starts[1:], len(begins)] - 1 if len(starts) else starts
    texts = text[starts]
    owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(begins)]))
    # Saying a word ten times tells no more than once.
    keys = np.unique(np.concatenate([owner * FEATURES + x.astype(np.int64) for x in (whole, stems)]))
    return Sentences((keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(len(starts)) * FEATURES), texts, np.stack([begins[starts], ends[last]], 1) - offsets[texts][:, None])


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, s: Sentences, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score and each sentence's."""
        logit = self.bias + (np.add.reduceat(self.weights[s.words], s.starts) if len(s.starts) else np.zeros(0))
        clean = np.bincount(s.texts, np.logaddexp(0, logit), texts)
        return -np.expm1(-clean), 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit on labelled texts by full-batch adaptive gradient steps."""
    data = [t.encode() for t in texts]
    s = sentences(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    owner = np.repeat(np.arange(len(s.starts)), np.diff(np.r_[s.starts, len(s.words)]))
    model, seen = Model(np.zeros(FEATURES), SENTENCE_PRIOR), np.full(FEATURES, 1e-8)
    toxic = toxic.astype(bool)
    if not len(s.starts):
        return model
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for _ in range(STEPS):
        document, sentence = model.score(s, len(texts))
        slope = np.where(toxic, -(1 - document) / np.maximum(document, 1e-9), 1.0) * weight
        slope = slope[s.texts] * sentence
        gradient = np.bincount(s.words, slope[owner], FEATURES)
        seen += gradient**2
        step = RATE / np.sqrt(seen)
        # Words can only add to the suspicion: no sentence is excused by what else it says.
        model.weights = np.maximum(model.weights - step * (gradient + PENALTY), 0)
    return model


def _score(batches: Iterator[pa.RecordBatch], model, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            s = sentences(data, offsets)
            document, sentence = model.value.score(s, last - first)
            bad = np.flatnonzero(sentence >= OFFENDING)
            counts = np.bincount(s.texts[bad], minlength=last - first)
            spans = pa.StructArray.from_arrays([pa.array(s.spans[bad, 0], pa.int64()), pa.array(s.spans[bad, 1], pa.int64()), pa.array(sentence[bad])], ["start", "end", "score"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:last], pa.array(document), pa.array((document >= threshold).astype(np.int32)), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), spans)],
                ["doc_id", "score", "predicted", "sentences"],
            )


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit on a bounded sample of the documents that ``labels`` (doc_id, toxic) marks."""
    sample = labelled_sample(docs, labels, "toxic", per_label).toPandas().sort_values("doc_id", kind="stable")
    return fit(sample["text"].tolist(), sample["toxic"].to_numpy(np.int64) == 1)


def score_documents(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and the offending ``sentences`` of each document.

    Sentences are given as byte offsets in the UTF-8 text, with their own scores.  A
    text that is null or has no word scores 0.  Each row is scored on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score, model=shared, threshold=threshold), "doc_id long, score double, predicted int, sentences array<struct<start: long, end: long, score: double>>"
    )
