"""Readers for the sales inputs: landed till log lines and the structured field feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from brewline.config import RECORD_FIELDS

# One row per landed log line.
SALES_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The ten sale fields as text, from the structured feed.
SALES_RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RECORD_FIELDS])


def read_sales_log(spark: SparkSession, path: str) -> DataFrame:
    """Landed log lines stored as a Parquet table, read with the declared schema."""
    return spark.read.schema(SALES_LOG_SCHEMA).parquet(path)


def read_sales_raw(spark: SparkSession, path: str) -> DataFrame:
    """The structured field feed stored as a Parquet table, read with the declared schema."""
    return spark.read.schema(SALES_RAW_SCHEMA).parquet(path)


def till_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Raw till files as log lines, from a batch or a stream reader.

    A line ends at ``\\n``, ``\\r`` or ``\\r\\n``; blank lines stay, and a final line
    end starts no further line.  The landing time is the file's modification
    time.  Large files are split among tasks, so ``line_no`` is null;
    :mod:`brewline.sources.landed_text` numbers the lines of stored files.
    """
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )


def spread_over_cores(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over the cluster's cores when the scan has fewer splits.

    Parquet splits at row groups, so a small table written as one row group is
    read by a single task and every per-row parse behind it runs on one core.
    Below ``min_partitions`` (default: the session's default parallelism) the
    rows are repartitioned; a large input, whose scan already has at least
    that many splits, is returned unchanged and never shuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
