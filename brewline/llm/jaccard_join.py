"""Exact near-duplicate join of documents in the metric space of Jaccard distance.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of at least ``similarity``.  The join goes from coarse to fine:

1. *Neighbourhoods.*  Every shingle is the pivot of a small region: the
   documents that have it among their rarest shingles.  A linked pair must share
   several of those, so pairs that share too few are ruled out, and what is left
   falls into neighbourhoods.  No document meets one outside its own.  A large
   region only brings together documents that have several shingles with large
   regions, so a common phrase connects no unrelated texts.  Pairs from small
   regions are compared by profile, the numbers of shingles in each part of the
   hash space: these bound what two sets have in common.  Otherwise chance pairs,
   which grow faster than the table, would chain a large one into one neighbourhood.
2. *Voronoi regions.*  A neighbourhood too large for one task is divided by
   pivot documents.  Each document goes to its nearest pivot, and also to every
   pivot that is at most twice the link distance further away: by the triangle
   inequality its partners live nowhere else.  Regions are divided again until
   they fit.
3. *Regions* are joined exactly, by counting common shingles.

Copies with equal sets stand for one another, so that groups of copies of any
size cost one row.  Sets are kept as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.components import connected_components, saved
from brewline.llm.memory import frees_memory, in_small_batches
from brewline.llm.words import mix, shingle_sets, text_slices

SHINGLE_WORDS = 5
PAIRED_MEMBERS = 32
PROFILE_BITS = 7
REGION_ROWS = 2_000
REGION_SHINGLES = 4_000_000
PIVOTS = 8
DIVISIONS = 6
DIVIDED_SHARE = 0.6
FREQUENT_SHINGLES = 500_000
GROUP_SHINGLES = 3_000_000
BROADCAST_ROWS = 1_000_000


def _fingerprint(grams: np.ndarray) -> int:
    """One signed 64-bit value for a set of shingles."""
    return int(mix(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _profile(grams: np.ndarray) -> bytes | None:
    """How many shingles lie in each part of the hash space, a byte each; None for a set too large for bytes."""
    counts = np.bincount((grams >> np.uint64(64 - PROFILE_BITS)).astype(np.int64), minlength=1 << PROFILE_BITS)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            yield batch.column("doc_id")[first:last], shingle_sets(data, offsets, n)


@frees_memory
def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _sets(batches, SHINGLE_WORDS):
        sizes = pa.array([len(s) for s in sets], pa.int64())
        contents = pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([ids, sizes, contents, pa.array([_profile(s) for s in sets], pa.binary())], ["doc_id", "n_shingles", "content", "profile"])


def _summary(docs: DataFrame) -> DataFrame:
    return saved(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, content long, profile binary"), "summaries")


@frees_memory
def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several distinct texts of a group have, with their number."""

    def counted(distinct: dict[int, np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct.values()]), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    group: dict[int, np.ndarray] = {}
    size = 0
    for _, sets in _sets(batches, SHINGLE_WORDS):
        group.update((_fingerprint(s), s) for s in sets)
        size += sum(map(len, sets))
        if size > GROUP_SHINGLES:
            yield counted(group)
            group, size = {}, 0
    yield counted(group)


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and their counts, as far as groups of texts show them.

    Among N texts, groups of g texts show a shingle that about sqrt(N / g) have.
    They only set the order in which a document's shingles are compared; any
    order gives the same links, so this bounded list needs no exact counts.
    """
    counts = docs.mapInArrow(_repeats, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where("n >= 8")
    counts = saved(counts.withColumn("level", F.floor(8 * F.log2("n"))), "shingle-counts")
    least, total = None, 0
    for level, size in sorted(counts.groupBy("level").count().collect(), reverse=True):  # a few hundred levels at most
        total += size
        if total > FREQUENT_SHINGLES:
            break
        least = level
    rows = counts.where(F.col("level") >= F.lit(least)).select("shingle", "n").toPandas()
    grams = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], rows["n"].to_numpy(np.int64)[order]


def _needed(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """How many of its rarest shingles a set of each size shares with any linked one that is no smaller."""
    return np.minimum(3 + sizes // 20, np.ceil(similarity * sizes - 1e-9).astype(np.int64))


@frees_memory
def _rare_shingles(batches: Iterator[pa.RecordBatch], similarity: float, frequent) -> Iterator[pa.RecordBatch]:
    """Each distinct set's rarest shingles, with its size: :func:`_needed` of them are common to any linked pair.

    With |x & y| >= similarity * |x|, the k first common shingles lie among the
    first |x| - ceil(similarity * |x|) + k of x, in any order shared by all sets.
    """
    known, counts = frequent.value
    for _, sets in _sets(batches, SHINGLE_WORDS):
        out: tuple[list, list, list] = ([], [], [])
        for content, grams in {_fingerprint(s): s for s in sets if len(s)}.items():
            overlap = int(np.ceil(similarity * len(grams) - 1e-9))
            size = len(grams)
            if len(known):
                at = np.searchsorted(known, grams).clip(max=len(known) - 1)
                grams = grams[np.argsort(np.where(known[at] == grams, counts[at], 0), kind="stable")]
            rare = grams[: size - overlap + int(_needed(np.array(size), similarity))]
            out[0].append(rare)
            out[1].append(np.full(len(rare), content, np.int64))
            out[2].append(np.full(len(rare), size, np.int32))
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out[0]).view(np.int64)), pa.array(np.concatenate(out[1])), pa.array(np.concatenate(out[2]))], ["shingle", "content", "size"])


@frees_memory
def _pairs(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) within each shingle's region, which arrives in order; a large region gives its members instead.

    Of the shingles that a linked pair must share, either half have small regions,
    and the pair comes up ``need`` times here; or more than half have large ones, and
    both sets are among the members (a: the set, b: the shingle, shared: 0) of at least
    ``need`` large regions.  Sets of too different sizes can't link and are no pair.
    Memory stays at one batch and ``PAIRED_MEMBERS`` rows, however large a region is.
    """
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    star = None

    def found(a, b, need, shared):
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(need.astype(np.int32)), pa.array(np.full(len(a), shared, np.int64))], ["a", "b", "need", "shared"])

    def members(shingle, content, size):
        least = np.ceil(similarity * size - 1e-9).astype(np.int64)  # the smallest set that can link
        return found(content, shingle, _needed(least, similarity) // 2 + 1, 0)

    def inner(shingle, content, size):
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        sizes = np.diff(np.r_[starts, len(shingle)])
        of = np.repeat(np.arange(len(starts)), sizes)
        large = sizes[of] > PAIRED_MEMBERS
        if large.any():
            yield members(shingle[large], content[large], size[large])
        left, of = np.flatnonzero(~large), of[~large]
        for step in range(1, PAIRED_MEMBERS):
            same = np.flatnonzero(of[step:] == of[:-step]) if len(of) > step else of[:0]
            if not len(same):
                break
            a, b = left[same], left[same + step]
            small, big = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
            alike = small >= similarity * big - 1e-9
            a, b = content[a[alike]], content[b[alike]]
            yield found(np.minimum(a, b), np.maximum(a, b), (_needed(small[alike].astype(np.int64), similarity) + 1) // 2, 1)

    for batch in batches:
        rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        new = np.r_[True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])] if len(rows[0]) else np.zeros(0, bool)
        rows = [r[new] for r in rows]
        if star is not None:
            more = rows[0] == star
            if more.any():
                yield members(*(r[more] for r in rows))
            rows = [r[~more] for r in rows]
        if not len(rows[0]):
            held = rows
            continue
        tail = int(np.searchsorted(rows[0], rows[0][-1]))
        if len(rows[0]) - tail > PAIRED_MEMBERS:
            star, tail = rows[0][-1], len(rows[0])
        held = [r[tail:] for r in rows]
        if tail:
            yield from inner(*(r[:tail] for r in rows))
    if len(held[0]):
        yield from inner(*held)


def _alike(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that can link by their profiles; those without a profile stay."""
    for batch in batches:
        profiles = [batch.column(name) for name in ("profile_a", "profile_b")]
        unknown = pc.or_(*(p.is_null() for p in profiles)).to_numpy(zero_copy_only=False)
        a, b = (np.frombuffer(b"".join(p.fill_null(bytes(1 << PROFILE_BITS)).to_pylist()), np.uint8).reshape(-1, 1 << PROFILE_BITS) for p in profiles)
        common = np.minimum(a, b).sum(1, dtype=np.int64)  # at most so many
        union = a.sum(1, dtype=np.int64) + b.sum(1, dtype=np.int64) - common
        yield batch.select(["a", "b"]).filter(pa.array(unknown | (common >= similarity * union - 1e-9)))


@frees_memory
def _wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            part = batch.slice(first, last - first)
            sets = shingle_sets(data, offsets, SHINGLE_WORDS)
            keep = pa.array([len(s) > 0 and _fingerprint(s) == c for s, c in zip(sets, part.column("content").to_pylist())], pa.bool_())
            grams = pa.array([s.tobytes() for s in sets], pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("region"), part.column("content"), sizes, grams], ["region", "content", "size", "grams"]).filter(keep)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(grams), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, len(shared), width):
        a, b = np.searchsorted(column, (low, low + width))
        has = np.zeros((len(sets), min(width, len(shared) - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def _join_region(rows: pd.DataFrame, percent: float) -> pd.DataFrame:
    """Links within one region as a star for each group that they connect."""
    rows = rows.drop_duplicates("content").sort_values("content")
    ids, sets = rows["content"].to_numpy(), [np.frombuffer(g, np.uint64) for g in rows["grams"]]
    common, sizes = common_counts(sets).astype(np.float64), np.array([len(s) for s in sets])
    union = sizes[:, None] + sizes[None] - common
    linked = 100.0 * common >= percent * union
    root = np.full(len(ids), -1)
    for i in range(len(ids)):
        if root[i] >= 0:
            continue
        reached = front = np.arange(len(ids)) == i
        while front.any():
            front = linked[front].any(0) & ~reached
            reached = reached | front
        root[reached] = i
    moved = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[root[moved]], "b": ids[moved]})


def _assign(batches: Iterator[pd.DataFrame], reach: float) -> Iterator[pd.DataFrame]:
    """Each document's regions: its nearest pivot's, and all within ``reach`` of that distance."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.pivots is None:  # none was drawn: the region stays whole
                out.append((row.region, 0, row.content, row.size, row.grams))
                continue
            own = np.frombuffer(row.grams, np.uint64)
            for_pivots = [np.frombuffer(p["grams"], np.uint64) for p in row.pivots]
            common = np.array([len(np.intersect1d(own, p, assume_unique=True)) for p in for_pivots])
            far = 1 - common / (len(own) + np.array([len(p) for p in for_pivots]) - common)
            out += [(row.region, row.pivots[k]["content"], row.content, row.size, row.grams) for k in np.flatnonzero(far <= far.min() + reach + 1e-9)]
        yield pd.DataFrame(out, columns=["parent", "pivot", "content", "size", "grams"])


def _region_blocks(large: DataFrame, sizes: DataFrame, region_rows: int, region_shingles: int) -> DataFrame:
    """Regions that pivots don't divide: every two of their blocks meet in one task."""
    half = F.greatest(F.ceil(F.col("rows") * 2 / region_rows), F.ceil(F.col("shingles") * 2 / region_shingles), F.lit(2))
    rows = large.join(sizes.select("region", half.cast("int").alias("blocks")), "region").withColumn("own", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "content", "size", "grams")


def region_links(members: DataFrame, percent: float = 80, region_rows: int = REGION_ROWS, region_shingles: int = REGION_SHINGLES, pivots: int = PIVOTS) -> DataFrame:
    """Join each region of ``members`` (region, content, size, grams) exactly.

    Returns edges (a, b) that connect the same sets as all links of at least
    ``percent`` similarity between members of a region.
    """
    links: list[DataFrame] = []

    def join(rows: DataFrame) -> None:
        links.append(rows.groupBy("region").applyInPandas(partial(_join_region, percent=percent), "a long, b long"))

    for depth in range(DIVISIONS + 1):
        sizes = members.groupBy("region").agg(F.count("*").alias("rows"), F.sum("size").alias("shingles"))
        large = saved(sizes.where(f"(rows > {region_rows} OR shingles > {region_shingles}) AND rows > 1"), "large-regions")
        if large.isEmpty():
            join(members)
            break
        join(members.join(large, "region", "left_anti"))
        members = members.join(large.select("region"), "region", "left_semi")
        if depth == DIVISIONS:
            join(_region_blocks(members, large, region_rows, region_shingles))
            break
        chosen = (
            members.join(large.select("region", "rows"), "region")
            .where(F.pmod(F.xxhash64("content", F.lit(depth)), F.lit(1_000_000)) < F.lit(1_000_000.0 * pivots) / F.col("rows"))
            .groupBy("region").agg(F.collect_list(F.struct("content", "grams")).alias("pivots"))
        )
        divided = saved(
            members.join(chosen, "region", "left")
            .mapInPandas(partial(_assign, reach=2 * (1 - percent / 100)), "parent long, pivot long, content long, size long, grams binary")
            .withColumn("region", F.xxhash64("parent", "pivot")),
            "regions",
        )
        # Where most documents are near every pivot, dividing again would only copy them.
        largest = divided.groupBy("parent", "region").count().groupBy("parent").agg(F.max("count").alias("largest"))
        dense = large.join(largest.withColumnRenamed("parent", "region"), "region").where(f"largest > {DIVIDED_SHARE} * rows").drop("largest")
        dense = saved(dense, "dense-regions")
        join(_region_blocks(members.join(dense.select("region"), "region", "left_semi"), dense, region_rows, region_shingles))
        members = divided.join(dense.select(F.col("region").alias("parent")), "parent", "left_anti").select("region", "content", "size", "grams")
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def neighbourhoods(docs: DataFrame, similarity: float = 0.8, summary: DataFrame | None = None) -> DataFrame:
    """``content``, ``region``: the distinct sets that may link with others, and which may link with one another.

    summary: ``content`` and ``profile`` of the sets of ``docs``, if they are known already.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs))
    rare = docs.where("doc_id IS NOT NULL").mapInArrow(partial(_rare_shingles, similarity=similarity, frequent=frequent), "shingle long, content long, size int")
    found = saved(
        rare.repartition("shingle").sortWithinPartitions("shingle", "content")
        .mapInArrow(partial(_pairs, similarity=similarity), "a long, b long, need int, shared long")
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("need").alias("need"))
        .where("shared = 0 OR shared >= need"),
        "pairs",
    )
    large = found.where("shared = 0")
    often = large.groupBy("a").agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need").select("a")
    members = saved(large.join(often, "a").select("a", "b"), "large-shingle-regions")
    stars = members.join(members.groupBy("b").agg(F.min("a").alias("least")), "b").select("a", F.col("least").alias("b"))
    profiles = (_summary(docs) if summary is None else summary).select("content", "profile").where("content IS NOT NULL").dropDuplicates(["content"])
    pairs = found.where("shared > 0").select("a", "b")
    for end in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("content").alias(end), F.col("profile").alias(f"profile_{end}")), end)
    links = pairs.mapInArrow(partial(_alike, similarity=similarity), "a long, b long").union(stars)
    return connected_components(links).select(F.col("node").alias("content"), F.col("component").alias("region"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` of each document.

    Words are lower-cased (A-Z) and split at ASCII white space.  ``component_id``
    is the smallest doc_id reachable by links, the document's own included.  A
    null, empty or blank text has no shingles and links with nothing; a document
    without an id is in no component (null), as nothing could name it.  Rows that
    repeat an id keep a row each.  An empty table gives no rows.  Further columns
    of ``docs`` are ignored.
    """
    docs = in_small_batches(docs.select("doc_id", "text"))
    summary = _summary(docs)
    copies = summary.where("doc_id IS NOT NULL AND content IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("doc_id"))

    regions = saved(neighbourhoods(docs, similarity, summary), "neighbourhoods")
    wanted = regions.join(copies, "content")
    if regions.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    members = saved(docs.join(wanted, "doc_id").mapInArrow(_wanted_sets, "region long, content long, size long, grams binary"), "members")
    linked = connected_components(region_links(members, 100 * similarity))

    classes = copies.join(linked.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_content = classes.join(smallest, "component").select("content", "component_id")
    return summary.join(by_content, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
