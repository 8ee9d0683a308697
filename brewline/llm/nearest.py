"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects the vectors on random directions and cuts every projection into
cells of equal width; a vector's bucket is its cells.  A query also visits the buckets
beside its own, in the order in which they are likely to hold a near vector: by how
close the query lies to the walls it has to cross.  Distances are computed exactly
where query and bucket meet, and the tables' finds are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewline.llm.components import saved
from brewline.llm.words import mix

DIRECTIONS = 5
TABLES = 8
PROBES = 14
SAMPLE_VECTORS = 2_000
PART_ROWS = 4_000


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id and a vector that is finite, not zero, and as long as most."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("embedding") == (usual["size"] if usual else 0))


def probe_sequence(place: np.ndarray, probes: int) -> Iterator[dict[int, int]]:
    """Perturbations of a bucket, likeliest first; place: where in its cells (0 to 1) the query lies.

    A perturbation crosses some walls; its cost is the sum of the squared distances to them.
    """
    walls = sorted([(x * x, k, -1) for k, x in enumerate(place)] + [((1 - x) ** 2, k, 1) for k, x in enumerate(place)])
    yield {}
    heap = [(walls[0][0], (0,))]
    made = 1
    while heap and made < probes:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < len(walls):
            heapq.heappush(heap, (cost + walls[last + 1][0], (*chosen, last + 1)))
            heapq.heappush(heap, (cost - walls[last][0] + walls[last + 1][0], (*chosen[:-1], last + 1)))
        steps = {walls[w][1]: walls[w][2] for w in chosen}
        if len(steps) == len(chosen):  # not both walls of one cell
            made += 1
            yield steps


def _bucket(cells: np.ndarray, table: int) -> np.ndarray:
    weights = np.random.default_rng(table + 100).integers(1, 2**63, cells.shape[1], dtype=np.uint64) | np.uint64(1)
    return mix((cells.astype(np.int64).view(np.uint64) * weights).sum(1, dtype=np.uint64) + np.uint64(table)).view(np.int64)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _place(batches: Iterator[pa.RecordBatch], hashes: list[tuple[np.ndarray, np.ndarray]], probes: int) -> Iterator[pa.RecordBatch]:
    """Each vector's bucket in every table; with ``probes`` > 1, its neighbouring buckets too."""
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column("embedding"))
        for table, (directions, shift) in enumerate(hashes):
            at = vectors @ directions + shift
            cells, owner = np.floor(at), np.arange(len(batch))
            if probes > 1:
                visited, owner = [], []
                for k, (cell, place) in enumerate(zip(cells, at - cells)):
                    for steps in probe_sequence(place, probes):
                        other = cell.copy()
                        for axis, step in steps.items():
                            other[axis] += step
                        visited.append(other)
                        owner.append(k)
                cells = np.array(visited)
            rows = batch.take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(_bucket(cells, table)), rows.column("vector"), rows.column("embedding")], ["bucket", "vector", "embedding"])


def _nearest_in_part(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest vectors (more, where distances tie) of one part of a bucket."""
    out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(rows):
        ids, vectors = rows.column("vector").to_numpy(), _matrix(rows.column("embedding"))
        for query, vector in zip(queries.column("vector").to_pylist(), _matrix(queries.column("embedding"))):
            far = np.sqrt(((vectors - vector) ** 2).sum(1))
            best = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1]) if len(far) > k else np.arange(len(far))
            out.append((np.full(len(best), query), ids[best], far[best]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query", "vector", "score"])


def _search(probed: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Meet queries and vectors bucket by bucket; large buckets are divided, and queries visit all parts."""
    sizes = index.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    vectors = index.join(sizes, "bucket").withColumn("part", F.pmod("vector", "parts").cast("int"))
    visited = sizes.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("visited"))
    queries = probed.join(visited, "bucket").withColumnRenamed("visited", "part")

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _nearest_in_part(queries, rows, k)

    return queries.groupBy("bucket", "part").cogroup(vectors.groupBy("bucket", "part")).applyInArrow(search, "query long, vector long, score double").distinct()


def _ranked(queries: DataFrame, found: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vec_ids of each query, its own left out."""
    pairs = queries.join(found, "query").join(ids.select("vector", "vec_id"), "vector").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(rows: DataFrame, query_every: int, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each row whose vec_id is divisible by ``query_every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance in
    double precision); equal distances go to the smaller vec_id.  Every vec_id but the
    query's own is a candidate; if there are ``k`` or fewer, all are returned.  Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those of
    another length than most, or without a vec_id.  Repeated rows count once.

    Equal vectors are indexed once, with their ``k + 1`` smallest ids: no query needs more.
    A query that finds fewer than ``k`` is compared with all vectors.
    """
    usable = saved(usable_vectors(rows).withColumn("vector", F.xxhash64("embedding")), "vectors")
    order = Window.partitionBy("vector").orderBy("vec_id")
    ids = saved(usable.select("vector", "vec_id").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1), "vector-ids")
    distinct = usable.join(ids.where("n = 1"), ["vector", "vec_id"]).dropDuplicates(["vector"]).select("vector", "embedding")
    queries = usable.where(F.col("vec_id") % query_every == 0).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).distinct()

    def asked(of: DataFrame) -> DataFrame:
        return distinct.join(of.select(F.col("query").alias("vector")).distinct(), "vector", "left_semi")

    sample = distinct.orderBy("vector").limit(SAMPLE_VECTORS).toArrow()
    size = _matrix(sample.column("embedding")).shape[1] if len(sample) else 1
    random = np.random.default_rng(11)
    spread = float(np.std(_matrix(sample.column("embedding")) @ random.standard_normal((size, 64)), axis=0).mean()) if len(sample) else 0.0
    # A cell is twice as wide as the projections' spread.
    hashes = [(random.standard_normal((size, DIRECTIONS)) / (2 * spread or 1.0), random.random(DIRECTIONS)) for _ in range(TABLES)]

    kind = dict(distinct.dtypes)["embedding"]
    schema = f"bucket long, vector long, embedding {kind}"
    index = saved(distinct.mapInArrow(partial(_place, hashes=hashes, probes=1), schema), "buckets")
    probed = asked(queries).mapInArrow(partial(_place, hashes=hashes, probes=PROBES), schema)
    best = saved(_ranked(queries, _search(probed, index, k + 1), ids, k), "nearest")

    possible = min(k, usable.select("vec_id").distinct().limit(k + 1).count() - 1)
    short = saved(queries.join(best.groupBy("query_id").count(), "query_id", "left").where(F.coalesce("count", F.lit(0)) < possible).select("query_id", "query"), "short-queries")
    if short.isEmpty():
        return best
    whole = F.lit(0).cast("long").alias("bucket")
    everything = saved(distinct.select(whole, "vector", "embedding"), "all-vectors")
    rest = _ranked(short, _search(asked(short).select(whole, "vector", "embedding"), everything, k + 1), ids, k)
    return best.join(short, "query_id", "left_anti").union(rest)
