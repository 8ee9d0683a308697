"""Recall and exact distances against a full search, on made-up vectors."""

import math

import numpy as np

from brewline.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, vector string, score int"


def exact(rows: list[tuple], every: int, k: int) -> dict[int, list[tuple[float, int]]]:
    good = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8]
    out = {}
    for q, x in good:
        if q % every == 0:
            far: dict[int, float] = {}
            for i, v in good:
                if i != q:
                    far[i] = min(far.get(i, math.inf), float(np.sqrt(((v - x) ** 2).sum())))
            out[q] = sorted((d, i) for i, d in far.items())[:k]
    return out


def test_recall_and_distances(spark):
    random = np.random.default_rng(1)
    vectors = random.standard_normal((1500, 8)).round(3)
    vectors[200:500] = vectors[200]  # one vector many times
    vectors[0] *= 50  # far from all others
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(vectors)]
    rows += [(1600, None, "x", 1), (1700, [0.0] * 8, "x", 1), (1800, [math.nan] * 8, "x", 1), (1900, [None] * 8, "x", 1), (2000, [1.0], "x", 1), (None, [1.0] * 8, "x", 1), rows[3], (2100, [], "x", 1)]
    found: dict[int, list] = {}
    for r in sorted(nearest(spark.createDataFrame(rows, SCHEMA), 20).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    wanted = exact(rows, 20, 10)
    assert found.keys() == wanted.keys() and all(len(v) == 10 and v == sorted(v) for v in found.values())
    hits = [len({i for _, i in found[q]} & {i for _, i in wanted[q]}) / 10 for q in wanted]
    assert np.mean(hits) > 0.9
    assert [i for _, i in found[240]] == [i for _, i in wanted[240]] and found[0] == wanted[0]


def test_few_vectors(spark):
    rows = [(0, [1.0] * 8, "x", 1), (1, [2.0] * 8, "x", 1), (2, [-900.0] * 8, "x", 1)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(spark.createDataFrame(rows, SCHEMA), 2).orderBy("query_id", "rank").collect()] == [(0, 1, 1), (0, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert nearest(spark.createDataFrame([], SCHEMA), 2).collect() == []
