"""One function of (spark, folder) per operator, over the tables in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.llm import (
    bpe, byte_bpe, decontamination, hard_negatives, jaccard_join, language_id, nearest, quality,
    substring_dedup, token_alignment, toxicity, url_filter, warc,
)
from brewline.llm.url_filter import Rule

URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by a checksum of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False)).alias("held_out")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~held_out(3, 1)))
    scores = toxicity.score_documents(docs, model, threshold=0.7)
    return scores.select("doc_id", held_out(3, 1), "score", "predicted", "sentences")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state it."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out(4, 2)))
    return language_id.identify(docs, model).select("doc_id", held_out(4, 2), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~held_out(5, 0)))
    return quality.score_documents(docs, model, threshold=0.3).select("doc_id", held_out(5, 0), "score", "predicted")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(table(spark, folder, "embeddings"), query_every=100, k=10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl keeps, by their URLs."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def substring_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh one has its label moved by one, as a share of wrong labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(table(spark, folder, "embeddings").withColumn("label", moved))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    docs = table(spark, folder, "documents")
    aligned = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
