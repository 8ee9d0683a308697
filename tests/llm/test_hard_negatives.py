"""Hard-negative mining against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from brewline.llm import hard_negatives as module
from brewline.llm.hard_negatives import _Best, hard_negatives, search_group, spanning_tree

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def every_pair(rows, every=5):
    """The same rows by scoring every pair."""
    known = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = set()
    for anchor, own, label in known:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other == label) for i, v, other in known if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 1e6])
@pytest.mark.parametrize("small_blocks", [False, True])
def test_same_rows_as_every_pair(spark, monkeypatch, small_blocks, scale):
    if small_blocks:
        monkeypatch.setattr(module, "BLOCK_ROWS", 20)
        monkeypatch.setattr(module, "GROUP_ANCHORS", 7)
    random = np.random.default_rng(1)
    rows = [(k, (scale * (random.normal(size=4) + [2, 0, 0, 0])).tolist(), int(random.integers(3)), "x") for k in range(300)]
    rows += [(300 + k, [scale, 0.0, 0.0, 0.0], k % 3, None) for k in range(40)]  # ties
    rows += [(None, [1.0] * 4, 1, None), (1000, None, 1, None), (1005, [1.0, None, 1.0, 1.0], 1, None), (1010, [float("nan")] * 4, 1, None), (1015, [float("inf")] * 4, 1, None), (1020, [3.0] * 4, None, None)]
    rows += [(1025, [2.0 * scale], 1, None), (1030, [], 2, None)]  # shorter vectors
    want = every_pair([(i, v if v is None else [*v, *[0.0] * (4 - len(v))], label, s) for i, v, label, s in rows])
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=5).collect()
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0, 0.0], 0, None), (0, [1.0, 0.0], 0, None), (1, [1.0, 0.0], 0, None), (2, [0.9, 0.0], 1, None), (2, [0.8, 0.0], 1, None), (2, [0.7, 0.0], 2, None)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 52224)]


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)).collect() == []


def test_bounds_spare_most_products_where_anchors_are_alike():
    random = np.random.default_rng(2)
    centres = random.normal(size=(5, 16)) * 1000
    rows, anchors = (np.floor(centres[random.integers(5, size=n)] + random.normal(size=(n, 16)) * 10) for n in (3000, 60))
    wanted = [[_Best(3)] for _ in anchors]
    ids = np.arange(len(rows))
    products = search_group(anchors, rows, [np.ones(len(rows), bool)] * len(anchors), ids, wanted)
    assert products < 0.5 * len(rows) * len(anchors)
    for anchor, (best,) in zip(anchors, wanted):
        assert best.scores.tolist() == sorted((rows @ anchor).astype(int).tolist(), reverse=True)[:3]


def test_spanning_tree_is_the_shortest():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [5.0]])
    tree = spanning_tree(points)
    assert tree[0] == (0, 0, 0.0) and sum(edge for _, _, edge in tree) == 11
