"""Byte-level byte-pair encoding as a reduction over a tree.

Token sequences form a monoid: ``join`` makes the encoding of two neighbouring
stretches of bytes from the encodings of each.  A piece of text is halved until
each part is a token, and the parts are joined up the tree.

Where two encodings meet, only tokens near the border can change.  ``join``
encodes a window of tokens around the border anew and looks at the tokens outside:
a sequence is the encoding of its bytes exactly if every two neighbours are the
encoding of theirs, so once the window's first and last token stand like that
beside the ones outside, nothing further out can change.  Until then the window
grows.

Decoding concatenates the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brewline.llm.memory import frees_memory, in_small_batches
from brewline.llm.splitting import parts_between_gaps, piece_finder

# How texts are split before encoding: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KNOWN_PARTS = 500_000
KNOWN_PAIRS = 500_000
KNOWN_STRETCHES = 500_000
STRETCH_BYTES = 12
TEXTS_AT_ONCE = 256
CHARACTERS_AT_ONCE = 2_000_000
DECODED_AT_ONCE = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one a line, base64 and rank, which is also the id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeEncoder:
    """Encodes pieces of text by one table of ranks.

    Every token must be the encoding of its own bytes, as it is in trained tables.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._pairs: dict[tuple[int, int], tuple[int, ...]] = {}
        self._stretches: dict[bytes, tuple[int, ...]] = {}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a window: of all neighbours that make a token, those of the lowest rank merge first."""
        size, rank_of = len(data), self.ranks.get
        end = [*range(1, size + 1), 0]  # of the part that starts here; 0 where none does any more
        before = [*range(-1, size)]
        waiting = [(r, k, k + 2) for k in range(size - 1) if (r := rank_of(data[k : k + 2])) is not None]
        heapify(waiting)
        while waiting:
            _, start, stop = heappop(waiting)
            middle = end[start]
            if not middle or middle == size or end[middle] != stop:
                continue  # one of the two has merged with another part since
            end[start], end[middle], before[stop] = stop, 0, start
            for a, b in ((before[start], stop), (start, end[stop])):
                if a >= 0 and b and (r := rank_of(data[a:b])) is not None:
                    heappush(waiting, (r, a, b))
        return tuple(self.ranks[data[k:stop]] for k, stop in enumerate(end) if stop)

    def _pair(self, u: int, v: int) -> tuple[int, ...]:
        """The encoding of two tokens' bytes."""
        found = self._pairs.get((u, v))
        if found is None:
            if len(self._pairs) >= KNOWN_PAIRS:
                self._pairs.clear()
            found = self._pairs[u, v] = self.merge(self.tokens[u] + self.tokens[v])
        return found

    def _stable(self, u: int, v: int) -> bool:
        return self._pair(u, v) == (u, v)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring stretches from the encodings of both."""
        if not left or not right:
            return left or right
        border = left[-1], right[0]
        window, i, j = self._pairs.get(border) or self._pair(*border), 1, 1
        if window == border:
            return left + right
        while True:
            left_holds = i == len(left) or self._stable(left[-i - 1], window[0])
            right_holds = j == len(right) or self._stable(window[-1], right[j])
            if left_holds and right_holds:
                return left[: len(left) - i] + window + right[j:]
            i = i if left_holds else min(2 * i, len(left))
            j = j if right_holds else min(2 * j, len(right))
            window = self.merge(self.decode(left[len(left) - i :] + right[:j]))

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece of text; those of short stretches are kept, as words have many in common."""
        found = self._stretches.get(piece)
        if found is not None:
            return found
        whole = self.ranks.get(piece)
        if whole is not None:
            found = (whole,)
        elif not piece:
            return ()
        else:
            half = len(piece) // 2
            found = self.join(self.encode(piece[:half]), self.encode(piece[half:]))
        if len(piece) <= STRETCH_BYTES:
            if len(self._stretches) >= KNOWN_STRETCHES:
                self._stretches.clear()
            self._stretches[piece] = found
        return found

    def decode(self, ids) -> bytes:
        """The bytes of any sequence of ids."""
        if len(ids) <= DECODED_AT_ONCE:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


class TextEncoder:
    """Encodes texts; keeps the ids of the parts that it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.tree = TreeEncoder(ranks)
        self._pieces = piece_finder(pattern)
        self._known: dict[str, bytes] = {}

    def encode_part(self, part: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        ids = array("I")
        for piece in self._pieces(part):
            ids.extend(self.tree.encode(piece.encode()))
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self._known) > KNOWN_PARTS:
            self._known = {}
        split = [parts_between_gaps(text) for text in texts]
        for part in {p for parts in split for p in parts[1:]}.difference(self._known):
            self._known[part] = self.encode_part(" " + part)
        ids_of = self._known.__getitem__
        return [self.encode_part(parts[0]) + b"".join(map(ids_of, parts[1:])) for parts in split]


def text_groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """A few rows at a time, or one long text, with their texts; a null text is empty."""
    at = 0
    while at < len(batch):
        part, size, count = batch.slice(at, TEXTS_AT_ONCE), 0, 0
        texts = [t or "" for t in part.column("text").to_pylist()]
        while count < len(texts) and (not count or size + len(texts[count]) <= CHARACTERS_AT_ONCE):
            size += len(texts[count])
            count += 1
        yield part.slice(0, count), texts[:count]
        at += count


@frees_memory
def _encoded(batches: Iterator[pa.RecordBatch], ranks, digests: bool) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(ranks.value)
    for batch in batches:
        for rows, texts in text_groups(batch):
            ids = encoder.encode(texts)
            sizes = [len(i) // 4 for i in ids]
            out = [rows.column("doc_id"), pa.array(sizes, pa.int64())]
            if digests:
                decoded = [encoder.tree.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]
                out += [pa.array([hashlib.sha256(x).hexdigest() for x in column], pa.string()) for column in (ids, decoded)]
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
                out.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"))))
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "n_tokens", "ids"])


def _run(docs: DataFrame, ranks_file: str, digests: bool, schema: str) -> DataFrame:
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(partial(_encoded, ranks=ranks, digests=digests), schema)


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each row of ``docs``.

    Null and empty texts have no ids.  Rows that repeat, or have no doc_id, keep a row
    each; an empty table gives no rows; further columns of ``docs`` are ignored.
    """
    return _run(docs, ranks_file, False, "doc_id long, n_tokens long, ids array<int>")


def round_trip_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Like :func:`encode_documents`, with SHA-256 digests of the ids and of the bytes decoded from them.

    The ids are digested as little-endian 32-bit integers.
    """
    return _run(docs, ranks_file, True, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
