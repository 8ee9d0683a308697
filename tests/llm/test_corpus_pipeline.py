"""The whole pipeline on a small made-up corpus: what each stage has to take out, and what stays."""

import random

import pytest
from pyspark.sql import functions as F


def test_stages(spark, tmp_path):
    from corpus_pipeline import STAGES, run

    rng = random.Random(2)
    english, french = ([p + s for p in first for s in last] for first, last in ((("th", "wh", "str"), ("ing", "and", "ould", "ight")), (("é", "qu", "où"), ("elle", "eau", "été", "ç"))))
    text = lambda words, k: [f"{rng.choice(words)}{rng.choice(words)}" for _ in range(k)]
    docs = [(k, " ".join(text(english, 90)), "en", "a", 0) for k in range(40)] + [(k, " ".join(text(french, 90)), "fr", "b", 0) for k in range(40, 80)]
    passage, item = " ".join(text(english, 60)), " ".join(text(english, 30))
    docs += [
        (100, "1 2 3 ...", None, None, 0), (101, None, "en", "a", 0), (102, "", "en", "a", 0),
        (103, docs[0][1], "en", "a", 0), (104, docs[1][1] + " more", "en", "a", 0),
        (105, " ".join(text(english, 80)) + " " + passage, "en", "a", 0), (106, " ".join(text(english, 80)) + " " + passage, "en", "a", 0),
        (107, " ".join(text(english, 80)) + " " + item, "en", "a", 0), docs[5],
    ]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for k, (name, stage) in enumerate(STAGES):
        columns = rows.columns
        stage(spark, rows, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        rows = spark.read.parquet(f"{tmp_path}/{k}")
        assert k == len(STAGES) - 1 or rows.columns == columns
        kept[name] = sorted(r.doc_id for r in rows.select("doc_id").collect())
    clean = list(range(80))
    assert kept["language_id"] == sorted([*clean, 5, *range(103, 108)])
    assert kept["ngram_jaccard_join"] == [*clean, 105, 106, 107]
    assert kept["substring_dedup"] == kept["ngram_jaccard_join"]
    assert spark.read.parquet(f"{tmp_path}/2").where("doc_id = 106").select(F.size(F.split("text", r"\s+"))).first()[0] == pytest.approx(80, abs=1)
    assert kept["benchmark_decontamination"] == kept["bpe_encoding"] == [*clean, 105, 106]
    assert run(spark, str(tmp_path)).count() == 82


def test_no_documents(spark, tmp_path):
    from corpus_pipeline import run

    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).collect() == []
