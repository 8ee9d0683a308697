"""Hard negatives for contrastive training: vectors of other labels that score almost as high as a positive.

Anchors are searched against all vectors, block by block.  Within a group of anchors, a
minimum spanning tree leads from each anchor to its children.  A candidate's score with
a child differs from that with its parent by at most the length of the tree's edge times
the candidate's norm, so the parent's scores bound the child's.  Only candidates whose
bounds overlap the range of scores that still matters are scored again; for the others the
bounds pass down the tree, each edge wider.

A first search finds each anchor's positives, whose scores set the ranges of the second.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.components import saved

LEAST_BLOCKS = 12
BLOCK_ROWS = 50_000
GROUP_ANCHORS = 1_000
ROWS_AT_ONCE = 4_096

_PACK = "block int, group int, ids binary, labels binary, vectors binary, positives binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_NAMES = [c.split()[0] for c in _PACK.split(", ")]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    ends = column.offsets.to_numpy()
    sizes, flat = np.diff(ends), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], sizes)] = flat
    return out


def _one_row_each(ids: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Rows by rising id; of several with one id, that with the smallest label and vector."""
    keys = [column for array in others for column in (array.T if array.ndim > 1 else [array])]
    order = np.lexsort((*keys[::-1], ids))
    kept = order[np.r_[True, np.diff(ids[order]) > 0]] if len(ids) else order
    return [array[kept] for array in (ids, *others)]


def _pack_candidates(batches: Iterator[pa.RecordBatch], width: int, stored: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = batch.column("block").to_numpy()
        columns = [batch.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label")]
        columns.append(_matrix(batch.column("vector"), width).astype(stored))
        parts = [(int(b), block == b) for b in np.unique(block)]
        packs = [[b, -1, *(c[rows].tobytes() for c in columns), None] for b, rows in parts]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packs), _TYPES)], _NAMES)


_TYPES = [pa.int32(), pa.int32(), *[pa.binary()] * 4]


def _pack_anchors(table: pa.Table, width: int, stored: str, positives: int) -> pa.Table:
    """A group of anchors as one row, with the ids and scores of their positives, if known."""
    table = table.combine_chunks()
    known = np.zeros((len(table), positives, 2), np.int64)
    counts = np.zeros(len(table), np.int64)
    for row, found in enumerate(table.column("positives").to_pylist()):
        counts[row] = len(found or ())
        for k, one in enumerate(found or ()):
            known[row, k] = one["vec_id"], one["score"]
    vectors = _matrix(table.column("vector").chunk(0), width).astype(stored)
    ids, labels, vectors, rest = _one_row_each(
        table.column("vec_id").to_numpy(), table.column("label").to_numpy().astype(np.int64), vectors, np.c_[counts, known.reshape(len(table), -1)]
    )
    group = table.column("group")[0].as_py()
    return pa.Table.from_arrays([pa.array([v], t) for v, t in zip((0, group, *(x.tobytes() for x in (ids, labels, vectors, rest))), _TYPES)], _NAMES)


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Minimum spanning tree of the rows of ``points``: child, parent and edge length, parents first.

    The first row is the root, its own parent.  Children follow their parent as closely as possible.
    """
    parent, reach = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    children: list[list[tuple[int, float]]] = [[] for _ in points]
    left, at = np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        left[at] = False
        far = np.sqrt(((points - points[at]) ** 2).sum(1))
        nearer = left & (far < reach)
        parent[nearer], reach[nearer] = at, far[nearer]
        at = int(np.where(left, reach, np.inf).argmin())
        children[parent[at]].append((at, float(reach[at])))
    order, waiting = [], [(0, 0, 0.0)]
    while waiting:
        order.append(waiting.pop())
        waiting += [(child, order[-1][0], edge) for child, edge in children[order[-1][0]]]
    return order


class _Best:
    """The ``k`` highest scores within a range, ties by smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def expect(self, low: np.ndarray, high: np.ndarray) -> None:
        """Raise the range's lower end to what ``k`` candidates reach for certain, by their bounds."""
        certain = low[(low >= self.low) & (high <= self.high)]
        if len(certain) >= self.k:
            self.low = max(self.low, np.partition(certain, -self.k)[-self.k])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            scores, ids = np.r_[self.scores, scores[fits].astype(np.int64)], np.r_[self.ids, ids[fits]]
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.low = max(self.low, self.scores[-1])


def search_group(anchors: np.ndarray, rows: np.ndarray, fits: list[np.ndarray], ids: np.ndarray, wanted: list[list[_Best]]) -> int:
    """Fill each anchor's ``wanted`` from the candidates that its ``fits`` marks; returns how many products it took."""
    tree, products = spanning_tree(anchors.astype(np.float64)), 0
    last_child = {parent: k for k, (_, parent, _) in enumerate(tree)}
    for at in range(0, len(rows), ROWS_AT_ONCE):
        part = rows[at : at + ROWS_AT_ONCE]
        norms = np.sqrt((part.astype(np.float64) ** 2).sum(1)) * (1 + 1e-9)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for k, (child, parent, edge) in enumerate(tree):
            fitting = np.flatnonzero(fits[child][at : at + ROWS_AT_ONCE])
            if k:
                middle, slack = bounds[parent]
                middle, slack = middle.copy(), slack + (edge * norms + 1e-6)
                lower, upper = middle[fitting] - slack[fitting], middle[fitting] + slack[fitting]
                for best in wanted[child]:
                    best.expect(lower, upper)
                low, high = min((b.low for b in wanted[child]), default=np.inf), max((b.high for b in wanted[child]), default=-np.inf)
                again = valid = fitting[(upper >= low) & (lower <= high)]
                scores = part[again] @ anchors[child]
            else:  # the root's scores are the start of all bounds
                middle, slack = np.zeros(len(part)), np.zeros(len(part))
                again, valid = np.arange(len(part)), fitting
                scores = part @ anchors[child]
            products += len(again)
            middle[again], slack[again] = scores, np.abs(scores) * 1e-15  # a large integer is rounded here
            bounds[child] = middle, slack
            for best in wanted[child]:
                best.add(scores if k else scores[valid], ids[at + valid])
            for done in {parent, child}:
                if last_child.get(done, -1) <= k:
                    bounds.pop(done, None)
    return products


def _search(batches: Iterator[pa.RecordBatch], width: int, stored: str, exact: str, positives: int, negatives: int, percent: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Meet each block's candidates, which come first, with its groups of anchors."""
    block, packs, held = None, [], None

    def arrays(row):
        return [np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"], stored).reshape(-1, width)]

    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
            if row["block"] != block:
                block, packs, held = row["block"], [], None
            if row["group"] < 0:
                packs.append(arrays(row))
                continue
            if not packs:
                continue
            if held is None:
                held = _one_row_each(*map(np.concatenate, zip(*packs)))
                held[2] = held[2].astype(exact)
            ids, labels, rows = held
            own, own_labels, anchors = arrays(row)
            known = np.frombuffer(row["positives"], np.int64).reshape(len(own), -1)
            if negatives:
                found = [[(int(i), int(s)) for i, s in k[1:].reshape(-1, 2)[: k[0]]] for k in known]
                wanted = [[_Best(negatives, -(-percent[0] * s // 100), percent[1] * s // 100) for _, s in f] for f in found]
                fits = [labels != label for label in own_labels]
            else:
                found = [[(0, 0)] for _ in own]
                wanted = [[_Best(positives)] for _ in own]
                fits = [(labels == label) & (ids != i) for i, label in zip(own, own_labels)]
            search_group(anchors.astype(exact), rows, fits, ids, wanted)
            out = [(a, p, s, i, n) for a, f, w in zip(own.tolist(), found, wanted) for (p, s), b in zip(f, w) for i, n in zip(b.ids.tolist(), b.scores.tolist())]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], [c.split()[0] for c in _FOUND.split(", ")])


def hard_negatives(
    vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: float = 256
) -> DataFrame:
    """The hardest negatives of each anchor and positive among ``vectors`` (vec_id, embedding, label).

    Each component x counts as floor(scale * x), and scores are inner products of those
    integers.  Anchors are the rows whose vec_id is divisible by ``anchor_every``.  An
    anchor's positives are its ``positives`` highest-scoring other rows of the same label;
    for each, the ``negatives`` highest-scoring rows of other labels are returned whose scores
    lie within ``percent`` of the positive's.  Ties go to the smaller vec_id; ``rank`` counts
    from 1.

    Rows take no part if their vec_id, label, vector or any component is null or not
    finite.  Shorter vectors end in zeros.  Of rows that repeat a vec_id, the one with the
    smallest label and vector counts.  An empty table gives no rows; further columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = saved(usable.select(F.col("vec_id").cast("long"), "label", whole.alias("vector")), "vectors")
    is_anchor = F.col("vec_id") % anchor_every == 0
    largest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    count, anchors, width, largest = rows.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("vector")), largest).first()
    if not anchors:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

    width, largest = max(width, 1), largest or 0
    stored = next(t for t in ("int16", "int32", "int64") if largest <= np.iinfo(t).max)
    shape = {"width": width, "stored": stored}
    exact = "float64" if width * largest**2 < 2**53 else "int64"
    blocks, groups = max(LEAST_BLOCKS, math.ceil(count / BLOCK_ROWS)), math.ceil(anchors / GROUP_ANCHORS)

    def place(parts: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    candidates = saved(rows.withColumn("block", place(blocks)).mapInArrow(partial(_pack_candidates, **shape), _PACK), "candidates")
    grouped = rows.where(is_anchor).withColumn("group", place(groups))

    def search(known: DataFrame, wanted: int) -> DataFrame:
        def pack(group: pa.Table) -> pa.Table:
            return _pack_anchors(group, **shape, positives=positives)

        packs = known.groupBy("group").applyInArrow(pack, _PACK)
        everywhere = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        together = candidates.unionByName(everywhere).repartition(blocks, "block").sortWithinPartitions("block", "group")
        return together.mapInArrow(partial(_search, **shape, exact=exact, positives=positives, negatives=wanted, percent=percent), _FOUND)

    found = search(grouped.withColumn("positives", F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>")), 0)
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    first = found.withColumn("place", best).where(F.col("place") <= positives)
    lists = saved(first.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")

    known = grouped.join(lists, grouped.vec_id == lists.anchor_id).drop("anchor_id")
    hardest = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return search(known, negatives).withColumn("rank", hardest).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
