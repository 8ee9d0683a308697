"""Tokenizer alignment against the two libraries and a plain count of all links."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from brewline.llm import token_alignment
from brewline.llm.token_alignment import align_documents, byte_level_ranks, piece_bytes, shared_ends

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "The quick brown fox", "  leading and  double   spaces \n\n", "Übergrößenträger naïve 中文",
    "▁ is the sign for a space", "<|endoftext|> <s> <unk>", "tab\there", "a", " ", "zzzzzzzz" * 40, "", None,
]


def expected(texts):
    """Per text its two token lists and groups, encoded and aligned the plain way."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    spelled = {k: t for t, k in byte_level_ranks(FIRST).items()}, piece_bytes(second)
    out = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if b"".join(spelled[1][k] for k in b) != b" " + (text or "").encode():
            a, b = [], []
        ends = [list(accumulate(len(names[k]) for k in ids)) for names, ids in zip(spelled, (a, b))]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[i:p], b[j:q]))
            i, j = p, q
        out.append((a, b, groups))
    return out


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 0])
def test_same_groups_and_counts_as_a_plain_count(spark, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, pair string")
    plain = expected(TEXTS)
    counts = Counter((a[-1], b[-1]) for _, _, groups in plain for a, b in groups)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(highest.get(b, 0), n)
    want = {}
    for k, (a, b, groups) in enumerate(plain):
        links = [counts[x[-1], y[-1]] for x, y in groups]
        best = sum(n == highest[y[-1]] for n, (_, y) in zip(links, groups))
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want[k] = (len(a), len(b), len(groups), len(groups), best, sum(links), text)
    assert {r.doc_id: tuple(r)[1:] for r in align_documents(docs, FIRST, SECOND).collect()} == want


def test_shared_ends_are_the_common_offsets():
    random = np.random.default_rng(7)
    for size in (1, 2, 30, 3000):
        for share in (0.02, 0.5, 0.98):
            a, b = (np.flatnonzero(random.random(size) < share) + 1 for _ in range(2))
            a, b = (np.union1d(x, [*np.intersect1d(a, b), size]).tolist() for x in (a, b))
            at_a, at_b = shared_ends(a, b)
            common = sorted(set(a) & set(b))
            assert [a[k] for k in at_a] == common == [b[k] for k in at_b]


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "one")], "doc_id long, text string")
    assert [tuple(r)[1:7] for r in align_documents(docs, FIRST, SECOND).collect()] == [(1, 1, 1, 1, 1, 3)] * 3
    assert align_documents(docs.limit(0), FIRST, SECOND).collect() == []
