"""Land raw till text files as a log table whose lines keep their numbers.

A large text file is read by several tasks, and none of them knows how many lines lie
before its part.  So the lines are stored once, each with its part of the file and its
place among the rows read.  A second, small table then says where each part starts: it has
one row per part, however many lines there are, and is all that has to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from brewline.sources.runs import read_latest_runs, write_run_folder

LINES_SCHEMA = "file_name string, file_path string, part bigint, place bigint, landed_at timestamp, value string"
PARTS_SCHEMA = "file_path string, part bigint, first_line bigint, first_place bigint"


def land_text_files(
    spark: SparkSession, reader: DataFrameReader, path: str, folder: str, file_name: Column | None = None
) -> None:
    """Store the lines of the text files at ``path`` as one run in ``folder``, replacing earlier ones.

    Lines end at ``\\n``, ``\\r`` or ``\\r\\n``.  ``file_name`` names each line's file by
    default by its full path; partition columns of ``path`` may be used instead.
    """
    lines = reader.text(path).select(
        (F.col("_metadata.file_path") if file_name is None else file_name).alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )

    def write(run: str) -> None:
        lines.write.parquet(f"{run}/lines")
        stored = spark.read.schema(LINES_SCHEMA).parquet(f"{run}/lines")
        parts = stored.groupBy("file_path", "part").agg(F.count("*").alias("n"), F.min("place").alias("first_place"))
        earlier = Window.partitionBy("file_path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        first_line = F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1
        parts.select("file_path", "part", first_line.alias("first_line"), "first_place").write.parquet(f"{run}/parts")

    write_run_folder(spark, folder, write)


def read_landed_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines stored by :func:`land_text_files`, with the columns of the log table; line numbers start at 1."""
    lines = read_latest_runs(spark, folder, LINES_SCHEMA, "lines")
    parts = read_latest_runs(spark, folder, PARTS_SCHEMA, "parts")
    line_no = F.col("first_line") + F.col("place") - F.col("first_place")
    return lines.join(parts, ["file_path", "part"]).select("file_name", line_no.alias("line_no"), "landed_at", "value")
