"""A table kept by day, of which a change rewrites only the days that it touches.

Every change writes the whole new content of its days into a run folder of its own (see
:mod:`brewline.sources.runs`) together with a list of these days.  Readers take each day
from the latest complete run that lists it, so a change shows all at once, a failed one
changes nothing, and all other days keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewline.sources.runs import complete_runs, write_run_folder

DAY = "sale_date"


def write_days(spark: SparkSession, folder: str, rows: DataFrame, days: Collection[dt.date]) -> None:
    """Make ``rows`` the whole content of ``days``; a day without rows becomes empty.

    A day with very many rows is shared out among tasks and files.
    """
    listed = spark.createDataFrame([(day,) for day in days], f"{DAY} date")

    def write(run: str) -> None:
        parts = rows.withColumn("day", F.col(DAY)).hint("rebalance", F.col("day"))
        parts.write.partitionBy("day").parquet(f"{run}/rows")
        written = spark.read.schema(T.StructType([*rows.schema, T.StructField("day", T.DateType())])).parquet(f"{run}/rows")
        sizes = written.groupBy(F.col("day").alias(DAY)).agg(F.count("*").alias("n"))
        listed.join(sizes, DAY, "left").coalesce(1).write.parquet(f"{run}/days")

    write_run_folder(spark, folder, write)


def _places(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """The folder of each day that has rows: one entry per calendar day, however large the table."""
    places: dict[dt.date, str] = {}
    for run in complete_runs(spark, folder):
        for day, n in spark.read.schema(f"{DAY} date, n bigint").parquet(f"{run}/days").collect():
            places[day] = f"{run}/rows/day={day}" if n else ""
    return {day: place for day, place in places.items() if place}


def read_days(spark: SparkSession, folder: str, schema: str, only: Collection[dt.date] | None = None) -> DataFrame:
    """The table as it stands, or ``only`` some of its days; other days' files aren't opened."""
    found = [place for day, place in _places(spark, folder).items() if only is None or day in only]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*found)
