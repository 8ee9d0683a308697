"""Byte-pair encoding as a deterministic automaton, compiled from a tokenizer file.

A sequence of tokens is what byte-pair merging makes of a word exactly if the
automaton accepts it.  Its states are the last token read and its arcs the
tokens that may follow.  It starts with the single bytes, any of which may follow
any other, and each merge (u, v) -> w, in order of rank, adds a gadget:

* an arc w leaves every state that an arc u leaves,
* the state after w is a copy of the state after v,
* the arc v no longer leaves the state after u.

States with equal arcs, and arcs that leave the same states, are then united,
which leaves a small table of bits.  Encoding follows the arcs through a word
from every position reached; one path ends at the word's end.  Decoding emits
the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from brewline.llm.memory import frees_memory, in_small_batches
from brewline.llm.splitting import piece_finder

WORD_CACHE = 250_000
CELLS = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(44)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _sums(rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A 64-bit value for each row; different rows have different ones."""
    weights = random.integers(1, 2**63, rows.shape[1], dtype=np.uint64)
    out = np.zeros(len(rows), np.uint64)
    for low in range(0, rows.shape[1], 64):
        out += (rows[:, low : low + 64] * weights[low : low + 64]).sum(1, dtype=np.uint64)
    return out


class Automaton:
    """Tables of one tokenizer: labels by their bytes, and which label may follow which."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.labels = [""] * (1 + max(chain(vocab.values(), self.special.values())))
        for token, k in chain(vocab.items(), self.special.items()):
            self.labels[k] = token
        splits = [s["pattern"]["Regex"] for s in tokenizer["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.split_pattern = splits[0]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._compile(vocab, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        self._index_labels(vocab)

    def _compile(self, vocab: dict[str, int], merges: list[tuple[int, int, int]]) -> None:
        final = np.zeros(len(self.labels), bool)
        final[[k for t, k in vocab.items() if t.endswith(self.suffix)]] = True
        state = np.full(len(self.labels), -1)
        state[~final] = np.arange((~final).sum())  # nothing follows the last token of a word
        # may[s, label] has a bit for each of eight states that the label may leave.
        may = np.zeros(((~final).sum() // 8 + 1, len(self.labels)), np.uint8)
        merged = {w for _, _, w in merges}
        bytes_only = [k for k in vocab.values() if k not in merged]
        for k in state[bytes_only][state[bytes_only] >= 0]:
            may[k >> 3, bytes_only] |= np.uint8(1 << (k & 7))
        for u, v, w in merges:
            after_u, after_v, after_w = int(state[u]), int(state[v]), int(state[w])
            if not may[after_u >> 3, v] >> (after_u & 7) & 1:
                continue
            may[:, w] = may[:, u]
            if after_w >= 0:
                may[after_w >> 3] |= (may[after_v >> 3] >> np.uint8(after_v & 7) & np.uint8(1)) << np.uint8(after_w & 7)
            closed = np.uint8(255 ^ (1 << (after_u & 7)))
            may[after_u >> 3, v] &= closed
            if u == v:  # the pairs of a run are merged from its left
                may[after_u >> 3, w] &= closed
        # Labels that leave the same states are one kind of arc; states with the same arcs are one state.
        random = np.random.default_rng(3)
        _, first, self.arc = np.unique(_sums(may.T, random), return_index=True, return_inverse=True)
        packed, count = may[:, first], int((~final).sum())
        del may  # the largest table by far
        sums = [_sums(np.unpackbits(packed[k : k + 64], axis=0, bitorder="little"), np.random.default_rng(4)) for k in range(0, len(packed), 64)]
        _, first, kinds = np.unique(np.concatenate(sums)[:count], return_index=True, return_inverse=True)
        self.state = np.full(len(self.labels) + 1, len(first), np.int32)  # the last: the start of a word
        self.state[:-1][~final] = kinds
        rows = packed[first >> 3] >> (first & 7).astype(np.uint8)[:, None] & np.uint8(1)
        table = np.packbits(np.vstack([rows, np.ones((1, rows.shape[1]), np.uint8)]), axis=1, bitorder="little")
        self.follows, self.row_bytes = table.ravel(), table.shape[1]

    def _may_follow(self, last: np.ndarray, label: np.ndarray) -> np.ndarray:
        arc = self.arc[label]
        return (self.follows[self.state[last] * self.row_bytes + (arc >> 3)] >> (arc & 7).astype(np.uint8) & 1).astype(bool)

    def _index_labels(self, vocab: dict[str, int]) -> None:
        byte = byte_characters()
        spelled: dict[int, list[int]] = {}
        self.byte = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
        table = self.byte.tolist()
        for token, k in vocab.items():
            ends = token.endswith(self.suffix)
            key, power = 0, 1
            for c in token.removesuffix(self.suffix) if ends else token:
                key, power = (key + table[byte[c]] * power) % 2**64, power * int(_BASE) % 2**64
            spelled.setdefault(key, [-1, -1])[ends] = k
        self.keys = np.array(sorted(spelled), np.uint64)
        self.ids = np.array([spelled[k] for k in sorted(spelled)], np.int32)
        self.first = np.searchsorted(self.keys >> _SHIFT, np.arange(2**20 + 1, dtype=np.uint64)).astype(np.int32)
        self.run = int(np.diff(self.first).max())

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` spell a label, and their places in the index."""
        low = self.first[keys >> _SHIFT]
        some = np.flatnonzero(self.first[(keys >> _SHIFT) + np.uint64(1)] > low)
        wanted, low = keys[some], low[some]
        place = np.full(len(some), -1)
        for step in range(self.run):
            at = np.minimum(low + step, len(self.keys) - 1)
            place = np.where(self.keys[at] == wanted, at, place)
        return some[place >= 0], place[place >= 0]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers; words of one length go together."""
        if not words:
            return []
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        bounds = np.flatnonzero(np.r_[True, np.diff(sizes[order]) > 0, True])
        for a, b in zip(bounds[:-1], bounds[1:]):
            size = int(sizes[order[a]])
            step = max(1, CELLS // (size or 1))
            for low in range(a, b if size else a, step):
                chosen = order[low : min(b, low + step)]
                text = np.frombuffer(b"".join([words[k] for k in chosen]), np.uint8).reshape(len(chosen), size)
                for k, ids in zip(chosen, self._paths(text)):
                    out[k] = ids
        return out

    def _paths(self, text: np.ndarray) -> list[bytes]:
        count, size = text.shape
        power = np.full(size + 1, _BASE)
        power[0] = 1
        power = np.multiply.accumulate(power)
        inverse = np.full(size + 1, pow(int(_BASE), -1, 2**64), np.uint64)
        inverse[0] = 1
        inverse = np.multiply.accumulate(inverse)
        sums = np.zeros((count, size + 1), np.uint64)
        np.cumsum(self.byte[text] * power[:-1], axis=1, out=sums[:, 1:])
        last = np.full((count, size + 1), -1, np.int32)
        last[:, 0] = len(self.labels)
        came = np.zeros((count, size + 1), np.int32)
        longest = self.longest
        for at in range(size):
            rows = np.flatnonzero(last[:, at] >= 0)
            stop = min(size, at + longest)
            keys = ((sums[rows, at + 1 : stop + 1] - sums[rows, at : at + 1]) * inverse[at]).ravel()
            found, place = self._find(keys)
            row, to = rows[found // (stop - at)], at + 1 + found % (stop - at)
            label = self.ids[place, (to == size).astype(np.int8)]
            ok = (label >= 0) & self._may_follow(last[row, at], label)
            last[row[ok], to[ok]], came[row[ok], to[ok]] = label[ok], at
        ids = np.full((count, size), -1, np.int32)
        at, rows, column = np.full(count, size), np.arange(count), size
        while len(rows):
            column -= 1
            ids[rows, column] = last[rows, at[rows]]
            at[rows] = came[rows, at[rows]]
            rows = rows[at[rows] > 0]
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @property
    def longest(self) -> int:
        """Bytes of the longest label."""
        if not hasattr(self, "_longest"):
            self._longest = max(len(t.removesuffix(self.suffix)) for t in self.labels)
        return self._longest


class Codec:
    """Encodes and decodes texts with one automaton; keeps the words it has met."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton
        self.words = piece_finder(automaton.split_pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, automaton.special)) + ")") if automaton.special else None
        self.known: dict[str, bytes] = {s: np.array([k], "<u4").tobytes() for s, k in automaton.special.items()}

    def _chunks(self, text: str) -> list[str]:
        """The text's pieces between spaces and line ends; no word reaches beyond one."""
        if self.specials and "<|" in text:
            parts = self.specials.split(text)
            return list(chain.from_iterable([p] if k % 2 else self._plain_chunks(p) for k, p in enumerate(parts)))
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        # A capital sigma becomes the same letter wherever it stands.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ").split(" ")

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text has none."""
        if len(self.known) > WORD_CACHE:
            self.known = {s: self.known[s] for s in self.automaton.special}
        split = [self._chunks(t or "") for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        words = [self.words(chunk) for chunk in new]
        distinct = list(set(chain.from_iterable(words)))
        ids = dict(zip(distinct, self.automaton.encode_words([w.encode("utf-8", "surrogatepass") for w in distinct])))
        self.known.update((c, ids[w[0]] if len(w) == 1 else b"".join([ids[x] for x in w])) for c, w in zip(new, words))
        for chunks in split:
            yield b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The labels of ``ids``, joined by spaces."""
        return " ".join(map(self.automaton.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@frees_memory
def _encoded(batches: Iterator[pa.RecordBatch], automaton, digests: bool) -> Iterator[pa.RecordBatch]:
    codec = Codec(automaton.value)  # of this task alone: the worker lives on, and its next task may need the memory
    for batch in batches:
        at = 0
        while at < len(batch):  # a few texts at a time, or one long text
            part, size = batch.slice(at, 256), 0
            texts = part.column("text").to_pylist()
            for count, text in enumerate(texts, 1):
                size += len(text or "")
                if size > 2_000_000:
                    break
            ids = list(codec.encode(texts[:count]))
            part = part.slice(0, count)
            at += count
            sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
            if digests:
                rest = [pa.array([hashlib.sha256(i).hexdigest() for i in ids]), pa.array([hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, *rest], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(i) // 4 for i in ids)]), pa.int32()), values)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, lists], ["doc_id", "n_tokens", "ids"])


_made: dict[str, Automaton] = {}


def load_automaton(path: str) -> Automaton:
    """Compile a tokenizer file (byte-level pairs with word ends); kept for the next call."""
    with open(path, encoding="utf-8") as f:
        content = f.read()
    key = hashlib.sha256(content.encode()).hexdigest()
    if key not in _made:
        _made[key] = Automaton(json.loads(content))
    return _made[key]


def _run(docs: DataFrame, tokenizer: str, digests: bool, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(load_automaton(tokenizer))
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(partial(_encoded, automaton=shared, digests=digests), schema)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document; null and empty texts have no ids."""
    return _run(docs, tokenizer, False, "doc_id long, n_tokens long, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the ids and of the text decoded from them."""
    return _run(docs, tokenizer, True, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
