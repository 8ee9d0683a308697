"""Remove word sequences that an earlier document already has.

A window of ``n`` words is a repeat if its sequence also starts in a document with
a smaller doc_id; every word that a repeated window covers goes.

1. *Anchors.*  Each document is an index of non-overlapping blocks, short enough
   that every window holds a whole one ((n + 1) // 2 words).  Every rolling window
   of that length, of every document, probes the index.  Most texts share no block
   and are done.
2. *Extension.*  Around the hits, the full windows are compared by 64-bit hashes.
   Those that an earlier document has are joined into maximal repeats.

Both steps meet in buckets by hash.  The windows of up to 65,536 words travel as
one row per bucket, with a few bytes for each window, and a bucket answers with
the positions that it found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.components import saved
from brewline.llm.memory import free_unused, frees_memory, in_small_batches
from brewline.llm.words import gram_hashes, hash_words, mix, split_words, text_slices, whole_grams

WINDOW_WORDS = 13
BLOCK = 1 << 16
BROADCAST_BYTES = 64 << 20

_RUNS = "doc_id long, content int, runs array<int>"
_FOUND = "share int, ids binary, contents binary, counts binary, places binary"
_SENT = "bucket int, ids binary, contents binary, starts binary, places binary, keys binary"


def _in_runs(runs: pa.Array, bounds: np.ndarray, before: int) -> np.ndarray:
    """Positions from ``before`` ahead of each run to its end; runs: pairs of word numbers per text."""
    change = np.zeros(int(bounds[-1]) + 1, np.int32)
    flat = runs.flatten().to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) // 2)
    np.add.at(change, np.maximum(flat[0::2] - before, 0) + bounds[text], 1)
    np.add.at(change, np.minimum(flat[1::2] + bounds[text], bounds[text + 1]), -1)
    return np.cumsum(change[:-1]) > 0


@frees_memory
def _send(batches: Iterator[pa.RecordBatch], words: int, key_bytes: int, buckets: int, before: int | None) -> Iterator[pa.RecordBatch]:
    """Windows of ``words`` words, by bucket; with ``before``, only those around each text's runs."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            begins, ends, bounds = split_words(data, offsets)
            keys = gram_hashes(hash_words(data, begins, ends), words)
            wanted = whole_grams(bounds, words)
            part = batch.slice(first, last - first)
            if before is not None:
                wanted &= _in_runs(part.column("runs"), bounds, before)[: len(wanted)]
            ids, contents = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "content"))
            out: list[list] = [[], [], [], [], [], []]
            for low in range(0, len(keys), BLOCK):
                at = np.flatnonzero(wanted[low : low + BLOCK])
                if not len(at):
                    continue
                key = keys[low + at]
                bucket = (key % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                a, b = np.searchsorted(bounds, (low + at[0], low + at[-1]), "right") - 1
                head = [ids[a : b + 1].tobytes(), contents[a : b + 1].tobytes(), (bounds[a : b + 1] - low).astype(np.int32).tobytes()]
                places = at[order].astype(np.uint16)
                key = np.ascontiguousarray((key[order] // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :key_bytes])
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[k], cuts[k + 1])
                    for column, value in zip(out, (k, *head, places[own].tobytes(), key[own].tobytes())):
                        column.append(value)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), *(pa.array(c, pa.binary()) for c in out[1:])], ["bucket", "ids", "contents", "starts", "places", "keys"])


def _meet(table: pa.Table, key_bytes: int, anchor: int, shares: int) -> pa.Table:
    """Positions of one bucket's windows that matter, as one row for each share of the documents.

    anchor > 0: windows that hit a block of an earlier document, and the blocks
    that a later document hits.  Otherwise: windows that an earlier document has.
    """
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for _, ids, contents, starts, places, keys in zip(*(c.to_pylist() for c in table.columns)):
        ids, contents, starts = np.frombuffer(ids, np.int64), np.frombuffer(contents, np.int32), np.frombuffer(starts, np.int32)
        places = np.frombuffer(places, np.uint16).astype(np.int64)
        text = np.searchsorted(starts, places, "right") - 1
        wide = np.zeros((len(places), 8), np.uint8)
        wide[:, :key_bytes] = np.frombuffer(keys, np.uint8).reshape(-1, key_bytes)
        for column, value in zip(columns, (wide.view(np.uint64).ravel(), ids[text], contents[text], (places - starts[text]).astype(np.int32))):
            column.append(value)
    key, doc, content, place = (np.concatenate(c) for c in columns)
    columns.clear()
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(key)]))
    doc, place = doc[order], place[order]
    if anchor:
        block = place % anchor == 0
        earliest = np.minimum.reduceat(np.where(block, doc, np.iinfo(np.int64).max), starts)
        found = (doc > earliest[group]) | (block & (doc < np.maximum.reduceat(doc, starts)[group]))
    else:
        found = doc > np.minimum.reduceat(doc, starts)[group]
    doc, content, place = doc[found], content[order][found], place[found]
    share = (mix(doc.view(np.uint64)) % np.uint64(shares)).astype(np.int64)
    order = np.lexsort((content, doc, share))
    doc, content, place, share = doc[order], content[order], place[order], share[order]
    cuts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (content[1:] != content[:-1])]) if len(doc) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[cuts, len(doc)]).astype(np.int32)
    rows = []
    for k in np.unique(share).tolist():
        a, b = np.searchsorted(share, (k, k + 1))
        own = slice(*np.searchsorted(cuts, (a, b)))
        rows.append((k, doc[cuts[own]].tobytes(), content[cuts[own]].tobytes(), counts[own].tobytes(), place[a:b].tobytes()))
    types = [pa.int32()] + [pa.binary()] * 4
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["share", "ids", "contents", "counts", "places"])


def _join_runs(table: pa.Table, words: int) -> pa.Table:
    """Windows of a share of the documents as pairs of word numbers: start and end of each stretch they cover."""
    doc, content, count, place = (np.concatenate([np.frombuffer(x, t) for x in table.column(c).to_pylist()]) for c, t in (("ids", np.int64), ("contents", np.int32), ("counts", np.int32), ("places", np.int32)))
    doc, content, place = np.repeat(doc, count), np.repeat(content, count), place.astype(np.int64)
    order = np.lexsort((place, content, doc))
    doc, content, place = doc[order], content[order], place[order]
    text = np.r_[True, (doc[1:] != doc[:-1]) | (content[1:] != content[:-1])][: len(doc)]
    starts = np.flatnonzero(text | np.r_[True, place[1:] > place[:-1] + words][: len(doc)])
    pairs = np.stack([place[starts], place[np.r_[starts[1:], len(place)] - 1] + words], 1).ravel().astype(np.int32)
    first = np.flatnonzero(text[starts])
    runs = pa.ListArray.from_arrays(pa.array(np.r_[first, len(starts)] * 2, pa.int32()), pa.array(pairs))
    return pa.Table.from_arrays([pa.array(doc[starts[first]]), pa.array(content[starts[first]]), runs], ["doc_id", "content", "runs"])


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join a document's runs to it; runs of few bytes are sent to every task instead of moving the texts."""
    size = runs.agg(F.sum(F.size("runs") * F.lit(4).cast("long") + 32)).first()[0] or 0
    small = size <= BROADCAST_BYTES
    return docs.join(F.broadcast(runs) if small else runs, ["doc_id", "content"], how)


def repeated_runs(docs: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Maximal repeats of earlier documents: ``doc_id``, ``content`` (hash of the text) and ``runs``."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(8, buckets // 4)
    block = (n + 1) // 2

    def found(rows: DataFrame, words: int, key_bytes: int, anchor: int, before: int | None) -> DataFrame:
        def meet(table: pa.Table) -> pa.Table:
            try:
                return _meet(table, key_bytes, anchor, shares)
            finally:
                free_unused()

        def join_runs(table: pa.Table) -> pa.Table:
            return _join_runs(table, words)

        sent = rows.mapInArrow(partial(_send, words=words, key_bytes=key_bytes, buckets=buckets, before=before), _SENT)
        return saved(sent.groupBy("bucket").applyInArrow(meet, _FOUND).groupBy("share").applyInArrow(join_runs, _RUNS), "runs")

    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    hits = found(docs, block, 4, block, None)
    return found(_with_runs(docs, hits, "inner"), n, 8, 0, n - block)


@frees_memory
def _cut(batches: Iterator[pa.RecordBatch], digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            data = (text.as_py() or "").encode()
            words = data.split() if digest else None
            if digest:
                total = len(words)
                for a, b in reversed(list(zip((runs or [])[0::2], (runs or [])[1::2]))):
                    del words[a:b]
                left = len(words)
                kept.append(hashlib.sha256(b" ".join(words)).hexdigest())
            else:
                begins, _, _ = split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                total = left = len(begins)
                begins = np.r_[begins, len(data)]
                for a, b in reversed(list(zip((runs or [])[0::2], (runs or [])[1::2]))):
                    data = data[: begins[a]] + data[begins[b] :]
                    left -= b - a
                kept.append(data.decode() if text.is_valid else None)
            counts.append(total)
            removed.append(total - left)
        rest = [batch.column(c) for c in batch.schema.names if c not in ("text", "content", "runs")]
        names = [c for c in batch.schema.names if c not in ("text", "content", "runs")]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], [*names, "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, n: int = WINDOW_WORDS, digest: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the text without its repeats, or its digest.

    Words are separated by ASCII white space and compared as they are.  Windows
    are judged on the texts as given, not on what is left.  ``kept`` keeps the white
    space between its words; the digest is the SHA-256 of the words joined by one
    space.  A null text has no words (``kept`` stays null).  A null doc_id is neither
    earlier nor later than others, so its text stays whole.  Rows that repeat a
    doc_id don't count as earlier than each other.  Of further columns, those in ``carry``
    come along after doc_id and the others are ignored.
    """
    rows = in_small_batches(docs.select("doc_id", *carry, "text", F.hash("text").alias("content")))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name not in ("text", "content"))
    joined = _with_runs(rows, repeated_runs(rows, n), "left").select("doc_id", *carry, "text", "content", "runs")
    return joined.mapInArrow(partial(_cut, digest=digest), f"{schema}, n_words long, n_removed long, kept string")
