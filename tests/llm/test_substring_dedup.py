"""Repeat removal against a plain search of all windows, on made-up texts."""

import hashlib
import random
import re

import pytest

from brewline.llm import substring_dedup
from brewline.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, runs string, content int"


def rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    passages = [rng.choices(words, k=k) for k in (12, 13, 14, 20, 60)]
    texts: list[str | None] = [None, "", " \t ", "a " * 40, "a " * 30, "é" * 9]
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randrange(30)) for _ in range(3)]
        texts.append("\n ".join(" ".join(p + rng.choice(passages)) for p in parts))
    texts += [texts[10], texts[10], " ".join(rng.choices(words, k=70_000)) + " " + texts[11]]
    out = [(k - 4, t, "x", 1) for k, t in enumerate(texts)]
    rng.shuffle(out)
    return out + [(None, texts[12], "x", 1), (20, "other " + texts[13], "x", 1), out[3]]


def brute(docs: list[tuple], n: int) -> list[tuple]:
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in docs]
    first: dict[tuple, int] = {}
    for i, words in split:
        for k in range(len(words) - n + 1) if i is not None else ():
            key = tuple(words[k : k + n])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - n + 1) if i is not None and first[tuple(words[k : k + n])] < i for j in range(n)}
        out.append((i, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    return out


@pytest.mark.parametrize("n, limit", [(13, 64 << 20), (6, 64 << 20), (13, 0)])
def test_same_words_go(spark, monkeypatch, n, limit):
    """With a limit of 0 bytes nothing is broadcast by hint."""
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", limit)
    data = rows(n)
    docs = spark.createDataFrame(data, SCHEMA)
    key = lambda r: tuple((x is not None, x) for x in r)
    found = sorted(map(tuple, remove_repeats(docs, n, digest=True).collect()), key=key)
    assert found == sorted(((i, a, b, hashlib.sha256(" ".join(w).encode()).hexdigest()) for i, a, b, w in brute(data, n)), key=key)
    texts = [(r.doc_id, r.n_words, r.n_removed, (r.kept or "").split()) for r in remove_repeats(docs, n).collect()]
    assert sorted(texts, key=str) == sorted(brute(data, n), key=str)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
