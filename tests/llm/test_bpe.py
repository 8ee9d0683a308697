"""The automaton against the tokenizers library, on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from brewline.llm.bpe import encode_documents, round_trip_digests


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str | None]:
    rng = random.Random(3)
    odd = [None, "", " \n\t", "aaaaaaa aaa", "<|endoftext|>Hi <|start <|startoftext|>", "ΑΣ ΣΑΣ İ ǅ", "a\x1cb\x85c\u3000d\ufeff!\x1c!", "don't WE'LL 12½ ²", "日本語 🎉🎉 e\u0301", "x" * 4000]
    return odd + ["".join(rng.choices("aabcdeéñ '1!\n", k=rng.randrange(1, 300))) for _ in range(300)]


def test_same_ids_and_text_as_the_library(spark, path):
    rows = [(k, t, 0, "ids") for k, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    library = Tokenizer.from_file(path)
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in texts()]
    assert {r.doc_id: r.ids for r in encode_documents(docs, path).collect()} == dict(enumerate(wanted))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    digests = {tuple(r) for r in round_trip_digests(docs, path).collect()}
    assert digests == {(k, len(i), sha(np.array(i, "<u4").tobytes()), sha(library.decode(i, skip_special_tokens=False).encode())) for k, i in enumerate(wanted)}
    assert encode_documents(docs.limit(0), path).collect() == []


@pytest.mark.parametrize("text", [None, "", "the same words again"])
def test_batches_without_a_new_word(spark, path, text):
    docs = spark.createDataFrame([(k, text) for k in range(600)], "doc_id long, text string").coalesce(1)
    wanted = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    assert [r.ids for r in encode_documents(docs, path).collect()] == [wanted] * 600
