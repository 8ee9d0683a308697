"""Connected components of an edge table, by repeated joins in Spark.

Both steps of a round start from each node's smallest neighbour.  That is a
plain aggregate, combined before the shuffle, so a node with very many edges is
no task of its own; and the joins on nodes can be split where they are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.session import new_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """The rows as a Parquet table in the shared work folder: lineage ends there, and lost executors cost nothing."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(rows: DataFrame, ids: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``rows`` whose doc_id isn't among ``ids``; few enough ids are sent to every task instead of moving the rows."""
    ids = saved(ids.select("doc_id").distinct(), "left-out")
    return rows.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, "doc_id", "left_anti").select(rows.columns)


def _link_larger(edges: DataFrame) -> DataFrame:
    """Move each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("a < b").join(least, "a").select(F.least("a", "least").alias("a"), "b").distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Move each node and its smaller neighbours to the smallest of those."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    return edges.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node that each node of ``edges`` (a, b) can reach.

    Nodes without an edge to another node are left out.
    """
    edges = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "edges")
    while True:
        # Done when every node points at one root, and no root points further.
        parents = edges.groupBy("b").agg(F.min("a").alias("a"), F.count("*").alias("n"))
        many = parents.where("n > 1").limit(1)
        chained = edges.select("a").distinct().join(edges.select(F.col("b").alias("a")), "a", "left_semi").limit(1)
        if many.isEmpty() and chained.isEmpty():
            break
        edges = saved(_link_smaller(_link_larger(edges)), "edges")
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
