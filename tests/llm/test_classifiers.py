"""Held-out accuracy of the learned scores, and their results for odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewline.llm import language_id, quality, queries, toxicity

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "?! 12 ..."), (5, "é"), (None, "word"), (7, "so " * 60_000), (7, "so " * 60_000)]


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "lang", 0.5, 1) for i, t in ODD], "doc_id long, text string, lang_pred string, score double, readable int")


def test_toxicity(spark, sf001, odd_docs):
    found = queries.toxicity_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.6 and rates[0] < 0.05
    text = "a clean line. an awful line!\nanother clean line"
    model = toxicity.fit([text] * 30 + ["a clean line. another line"] * 30, np.array([1] * 30 + [0] * 30))
    row = toxicity.score_documents(spark.createDataFrame([(1, "é. " + text)], "doc_id long, text string"), model).first()
    assert [("é. " + text).encode()[s.start : s.end] for s in row.sentences] == [b"an awful line"]
    rows = toxicity.score_documents(odd_docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id: r.score for r in rows}[1] == 0


def test_quality(spark, sf001, odd_docs):
    found = queries.quality_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    rates = {r.quality: r.rate for r in found.groupBy("quality").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.3
    model = quality.fit(np.zeros((0, len(quality.MEASURES))), np.zeros(0))
    rows = quality.score_documents(odd_docs, model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_languages(spark, sf001, odd_docs):
    found = queries.languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    model = language_id.fit(["so so so"] * 5 + ["été été"] * 5, ["en"] * 5 + ["fr"] * 5)
    rows = language_id.identify(odd_docs, model).collect()
    assert len(rows) == len(ODD) and not any(math.isnan(r.score) for r in rows)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id} == {1: "und", 2: "und", 3: "und", 4: "und", 5: "fr", 7: "en"}


def test_no_documents(odd_docs):
    none = odd_docs.limit(0)
    model = language_id.train(none.withColumn("lang", F.lit("en")))
    assert language_id.identify(none, model).collect() == []
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd_docs, model).collect()} == {("und", 0.0)}
    assert sorted(r.doc_id or 0 for r in language_id.keep_identified(odd_docs, model).collect()) == [0, 5, 7, 7]
    assert quality.train(none, none.select("doc_id", F.lit(1).alias("quality"))).score(np.zeros((1, len(quality.MEASURES)))) == 0.5
