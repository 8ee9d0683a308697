"""Benchmark items planted in made-up documents, against a search of all windows."""

import random
from collections import Counter

from brewline.llm.decontamination import find_leaks

DOCS, ITEMS = "doc_id long, text string, item_id int, grams string", "item_id long, text string, length int"


def grams(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute(docs: list[tuple], items: list[tuple]) -> set[tuple[int, int]]:
    out = set()
    for d, text, *_ in docs:
        words = (text or "").lower().split()
        for i, item, *_ in items:
            own = (item or "").lower().split()
            wanted = grams(own)
            for k in range(max(0, len(words) - 4)) if wanted and d is not None and i is not None else ():
                window = grams(words[k : k + len(own)])
                if sum((window & wanted).values()) >= 0.8 * sum((window | wanted).values()):
                    out.add((d, i))
    return out


def test_planted_items_are_found(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(200)]
    items = [(k, " ".join(rng.choices(words, k=rng.randrange(14, 60))), 1) for k in range(30)]
    docs = []
    for k in range(80):
        item = rng.choice(items)[1].split()
        if k % 4 == 1:
            item[rng.randrange(len(item))] = "edit"
        if k % 4 == 2:
            item = item[: len(item) // 2]
        parts = [rng.choices(words, k=rng.randrange(80)), item if k % 4 < 3 else [], rng.choices(words, k=rng.randrange(20))]
        docs.append((k, "\n".join(" ".join(p).upper() for p in parts), 1, "x"))
    repeated = " ".join(["so"] * 20)
    docs += [(100, None, 1, "x"), (101, "", 1, "x"), (102, "a b", 1, "x"), (None, items[0][1], 1, "x"), docs[0], (103, "y " * 2_000 + items[3][1], 1, "x"), (104, "a " + repeated, 1, "x"), (0, items[5][1], 1, "x")]
    items += [(50, None, 1), (51, "w1 w2", 1), (None, items[1][1], 1), items[2], (52, repeated, 1)]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    pairs = [(r.doc_id, r.item_id) for r in found]
    assert len(pairs) == len(set(pairs)) and set(pairs) == brute(docs, items)
    assert {(r.start, r.words) for r in found if r.doc_id == 103} == {(2_000, len(items[3][1].split()))}


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([], ITEMS)
    assert find_leaks(docs, items).collect() == []
    assert find_leaks(docs.limit(0), spark.createDataFrame([(1, "a b c d e f", 1)], ITEMS)).collect() == []
