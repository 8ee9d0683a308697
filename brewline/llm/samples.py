"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def balanced_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), chosen by a hash of ``key``.

    The same rows are chosen however the table is partitioned.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    share = counts.select(label, (F.lit(float(_STEPS * per_label)) / F.col("count")).alias("share"))
    return rows.join(F.broadcast(share), label).where(F.pmod(F.xxhash64(key), F.lit(_STEPS)) < F.col("share")).drop("share")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a balanced sample.

    It is drawn from the labels, so what is sent to the documents is bounded by
    ``per_label``, and no text moves but those chosen.
    """
    chosen = balanced_sample(labels.select("doc_id", F.col(label).cast("int").alias(label)).distinct(), label, per_label)
    return docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
