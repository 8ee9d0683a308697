"""The near-duplicate join against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from brewline.llm import jaccard_join
from brewline.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, region string, content int"


def texts(seed: int) -> list[str | None]:
    """Made-up texts: bases, edited copies, exact copies, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    out: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "é a b", "five words are one shingle", "x " * 5000]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([6, 30, 60, 200]))
        out += [" ".join(base), " ".join(base).upper()]
        for _ in range(rng.choice([1, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append("\n".join(copy))
    return out


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("paired", [64, 2])
def test_same_components_as_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(jaccard_join, "PAIRED_MEMBERS", paired)
    rows = [(3 * k + 1, t, "x", 1) for k, t in enumerate(texts(1))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute(rows)


def test_a_common_phrase_connects_no_unrelated_texts(spark, monkeypatch):
    """Made-up texts that have a phrase in common, too rarely to be known as frequent."""
    monkeypatch.setattr(jaccard_join, "PAIRED_MEMBERS", 4)
    monkeypatch.setattr(jaccard_join, "_frequent", lambda docs: (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    rng = random.Random(3)
    rows = [(k, " ".join(["as everyone in this town knows", *(f"w{rng.randrange(10**6)}" for _ in range(150))])) for k in range(40)]
    rows += [(100 + k, f"{rows[0][1]} end{k}") for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert jaccard_join.neighbourhoods(docs).count() == 9
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {k: 0 if k >= 100 else k for k, _ in rows}


def test_texts_that_share_a_part_form_no_chain(spark):
    """Made-up texts, each of which ends with the words that the next one begins with."""
    rng = random.Random(4)
    parts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(61)]
    rows = [(k, f"{parts[k]} {parts[k + 1]}") for k in range(60)]
    rows += [(100, f"{rows[7][1]} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert jaccard_join.neighbourhoods(docs).count() == 2
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {k: 7 if k == 100 else k for k, _ in rows}


def test_profiles_never_understate_what_sets_share():
    rng = np.random.default_rng(5)
    pairs = []
    for size in (1, 5, 40, 400, 4_000, 60_000):
        for changed in (0, size // 10, size // 9, size):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            b = np.unique(np.r_[a[changed:], rng.integers(0, 2**64, changed, np.uint64)])
            common = len(np.intersect1d(a, b))
            pairs.append((common >= 0.8 * (len(a) + len(b) - common), size, changed, jaccard_join._profile(a), jaccard_join._profile(b)))
    linked, sizes, changed, a, b = zip(*pairs)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(pairs))), pa.array(sizes), pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b", "profile_a", "profile_b"])
    kept = set(next(jaccard_join._alike(iter([batch]), 0.8)).column("a").to_pylist())
    assert {k for k, yes in enumerate(linked) if yes} <= kept
    assert not kept & {k for k in range(len(pairs)) if changed[k] == sizes[k] and 5 <= sizes[k] <= 400}
    assert a[-1] is None and len(pairs) - 1 in kept


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, "a b c d e f", None, 1), (5, "a b c d e f", None, 1), (None, "a b c d e f", None, 1), (9, "A b c d e f", None, 1)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 2, 0), (5, 2, 5), (5, 2, 5), (9, 2, 5)]


def test_no_documents(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("rows_per_region", [10, 40, 10_000])
def test_divided_regions_lose_no_link(spark, rows_per_region):
    rows = [(k, t) for k, t in enumerate(texts(2)) if shingles(t)]
    data = [t.encode() for _, t in rows]
    sets = shingle_sets(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), 5)
    members = spark.createDataFrame([(7, k, len(s), s.tobytes()) for (k, _), s in zip(rows, sets)], "region long, content long, size long, grams binary")
    links = jaccard_join.region_links(members, 80, region_rows=rows_per_region, pivots=3)
    linked = {r.node: r.component for r in jaccard_join.connected_components(links).collect()}
    assert {k: linked.get(k, k) for k, _ in rows} == {k: c for k, (_, c) in brute(rows).items()}
