"""Alignment of two tokenizers' tokens, and how often their tokens go together.

Both tokenizers cut the same bytes.  Offsets where a token of each ends divide a text
into groups, the smallest stretches that both encode by themselves.

Most groups hold one token of each, so the two arrays of token ends mostly agree at a
fixed index shift.  ``shared_ends`` runs along that diagonal: it compares stretches of
1, 2, 4, ... ends and jumps over them while they are equal.  Where they differ, it
steps through the one irregular group and goes on at the new shift.

The last tokens of a group's two sides are a link.  Counted over the whole corpus,
links tell which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.bpe import byte_characters
from brewline.llm.byte_bpe import TextEncoder, text_groups
from brewline.llm.components import saved
from brewline.llm.memory import frees_memory, in_small_batches
from brewline.llm.splitting import parts_between_gaps

KNOWN_PARTS = 600_000
BROADCAST_PAIRS = 1_000_000

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Tokens by their bytes, from a byte-level tokenizer file whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    byte = byte_characters()
    return {bytes(map(byte.__getitem__, t)): k for t, k in vocabulary.items() if all(c in byte for c in t)}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece of a sentencepiece model stands for."""
    texts = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(t[1:-1], 16)]) if model.is_byte(k) else t.replace("▁", " ").encode() for k, t in enumerate(texts)]


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of ``a`` and of ``b`` that end at an offset where both end one.

    ``a`` and ``b`` are the rising end offsets of two tokenizations of the same bytes.
    """
    last, i, j = len(a), 0, 0
    a, b = [*a, -1], [*b, -2]  # no run goes beyond the end
    starts, shifts, lengths = [], [], []
    while i < last:
        while (x := a[i]) != (y := b[j]):  # an irregular group: up to the next shared end
            if x < y:
                i += 1
            else:
                j += 1
        start, width = i, 1
        while a[i : i + width] == b[j : j + width]:
            i, j, width = i + width, j + width, 2 * width
        while width > 1:  # the run ends within this stretch
            width >>= 1
            if a[i : i + width] == b[j : j + width]:
                i, j = i + width, j + width
        starts.append(start)
        shifts.append(j - i)
        lengths.append(i - start)
    ends = np.cumsum(lengths)
    at_a = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
    return at_a, at_a + np.repeat(shifts, lengths)


class Aligner:
    """Encodes texts by two tokenizers and aligns them; keeps the ids of the parts that it has met."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first = TextEncoder(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = piece_bytes(self.second)
        # A word gap is a border of the second tokenizer's pieces if none goes on with a space.
        self.gaps = not any(b" " in p.lstrip(b" ") for p in self.pieces)
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.first.tree.tokens, self.pieces)]
        self.labels = [b"%d%c" % (k, c) for n, ends in zip(map(len, self.sizes), (b",|", b",;")) for k in range(n) for c in ends]
        self._forget()

    def _forget(self) -> None:
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.changed: set[str] = set()

    def _parts(self, text: str) -> list[str]:
        """The parts of `` text``, without the space that each begins with."""
        if not self.gaps:
            return [text]
        head, *parts = parts_between_gaps(" " + text)
        return [head[1:], *parts] if head else parts

    def _learn(self, parts: list[str]) -> None:
        first, second = self.known
        for part, ids in zip(parts, self.second.encode(parts, num_threads=1)):
            spaced = " " + part
            if b"".join(map(self.pieces.__getitem__, ids)) != spaced.encode():
                self.changed.add(part)
            first[part], second[part] = self.first.encode_part(spaced), array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text with a space before it; none where either changes its bytes."""
        if len(self.known[0]) > KNOWN_PARTS:
            self._forget()
        split = [self._parts(text) if text else [] for text in texts]
        self._learn(list(set(chain.from_iterable(split)).difference(self.known[0])))
        for parts in split:
            if not self.changed.isdisjoint(parts):
                parts = []
            yield tuple(np.frombuffer(b"".join(map(ids.__getitem__, parts)), "<u4").astype(np.int64) for ids in self.known)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The groups as text, ``a1,a2|b1;a3|b2``, and each link as one number."""
        if not len(a):
            return b"", np.zeros(0, np.int64)
        ends = [np.cumsum(size[ids]).tolist() for size, ids in zip(self.sizes, (a, b))]
        at_a, at_b = shared_ends(*ends)
        labels = np.empty(len(a) + len(b), np.int64)
        code_a, code_b = 2 * a, 2 * (b + len(self.sizes[0]))
        code_a[at_a] += 1
        code_b[at_b] += 1
        before_a, before_b = np.r_[0, at_b[:-1] + 1], at_a + 1  # tokens of the other side that come first
        labels[np.arange(len(a)) + np.repeat(before_a, np.diff(at_a, prepend=-1))] = code_a
        labels[np.arange(len(b)) + np.repeat(before_b, np.diff(at_b, prepend=-1))] = code_b
        return b"".join(map(self.labels.__getitem__, labels.tolist()))[:-1], (a[at_a] << 32) | b[at_b]


@frees_memory
def _aligned(batches: Iterator[pa.RecordBatch], ranks, model, digest: bool) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(ranks.value, model.value)
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"]
    for batch in batches:
        for rows, texts in text_groups(batch):
            sizes, groups, pairs, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b in aligner.encode(texts):
                text, links = aligner.align(a, b)
                different, count = np.unique(links, return_counts=True)
                sizes.append((len(a), len(b), len(links), len(different)))
                groups.append(hashlib.sha256(text).hexdigest() if digest and text else text.decode())
                pairs.append(different)
                times.append(count)
            n = np.array(sizes, np.int64).reshape(-1, 4)
            offsets = pa.array(np.r_[0, np.cumsum(n[:, 3])], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(n[:, k]) for k in range(3)), pa.array(groups, pa.string()), *lists], names)


def align_documents(docs: DataFrame, tokenizer: str, model: str, digest: bool = False) -> DataFrame:
    """Align the byte-level ``tokenizer`` file with the sentencepiece ``model`` over ``docs``.

    Returns for each row ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, the
    numbers of tokens, groups and links; ``groups``, the ids as in ``a1,a2|b1;a3|b2``
    (or their SHA-256 with ``digest``); ``n_best``, the links whose pair is the commonest of
    its second token in the whole corpus, ties included; and ``count_sum``, how often the
    pairs of its links occur in the corpus, summed over the links.

    Texts that are null, empty or not kept byte by byte have no tokens: zeros and ''.
    Rows that repeat, or have no doc_id, keep a row each and count each; an empty table gives
    no rows; further columns of ``docs`` are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(model, "rb") as file:
        shared = {"ranks": context.broadcast(byte_level_ranks(tokenizer)), "model": context.broadcast(file.read())}
    aligned = in_small_batches(docs.select("doc_id", "text")).mapInArrow(partial(_aligned, **shared, digest=digest), _ALIGNED)
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")

    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "n"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    counts = saved(links.groupBy("pair").agg(F.sum("n").alias("count")), "link-counts")
    highest = counts.groupBy(second.alias("b")).agg(F.max("count").alias("highest"))
    scores = counts.join(highest, second == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    if counts.count() <= BROADCAST_PAIRS:
        scores = F.broadcast(scores)
    sums = links.join(scores, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("n")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups",
    )
