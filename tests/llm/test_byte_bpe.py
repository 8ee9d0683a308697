"""Byte-level encoding against the tiktoken library."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brewline.llm.byte_bpe import SPLIT_PATTERN, TextEncoder, TreeEncoder, encode_documents, read_ranks

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
RANKS = read_ranks(RANKS_FILE)
LIBRARY = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
WHOLE = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=RANKS, special_tokens={})

TEXTS = [
    "", " ", "a", "  two  spaces   three\n\n \t end  ", "it's we'll DON'T", "x" * 5000, "ab" * 3000, "é é 中文 \U0001f600\U0001f600",
    "\x00\x1c\x85 ", "1234567 12,5", "Ѐ퟿", " \n" * 50, "\U0001e6c0a letter newer than the library's tables",
]


def test_same_ids_as_the_library():
    encoder = TextEncoder(RANKS)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)]
    assert got == [LIBRARY.encode_ordinary(t) for t in TEXTS]
    assert [encoder.tree.decode(ids).decode() for ids in got] == TEXTS


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("ab ", max_size=200), st.lists(st.sampled_from(list(RANKS)), max_size=8).map(lambda t: b"".join(t).decode("utf-8", "ignore"))))
def test_joined_halves_are_the_encoding_of_the_whole(text):
    data, encoder = text.encode(), TreeEncoder(RANKS)
    assert encoder.encode(data) == encoder.merge(data) == tuple(WHOLE.encode_ordinary(text))
    for cut in {0, len(data) // 3, len(data)}:
        assert encoder.join(encoder.merge(data[:cut]), encoder.merge(data[cut:])) == encoder.merge(data)


def test_documents_with_nulls_repeats_and_more_columns(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, "one", None), (2, None, None), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sorted((r.doc_id or 0, r.n_tokens, r.ids) for r in encode_documents(docs, RANKS_FILE).collect())
    assert got == [(0, 1, [505]), (1, 2, [505, 734]), (1, 2, [505, 734]), (2, 0, []), (3, 0, [])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, RANKS_FILE).collect() == []
