"""Spells in which a till stayed silent, kept up to date while till files land.

Each micro-batch stores the sales that it brings for the first time, and each till's first and
last sale of every day.  Two successive sales over 24 hours apart never lie on the
same day, so these day rows are all that the silent spells need: they are few,
and a late sale only moves the ends of its day.  The spells are then written anew as one
run, which replaces the former ones at once.

A batch that is replayed after a crash overwrites its own folders, so restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brewline.plans.log_queries import timed_sales
from brewline.plans.sold_once import LINE_ORDER
from brewline.sources.runs import read_latest_runs, write_run_folder
from brewline.streaming.sales_stream import read_landed_stream

LONGEST_PAUSE = 24 * 3600  # seconds
SEEN_SCHEMA = "uuid string, till string, local_ts timestamp_ntz, batch bigint"
DAYS_SCHEMA = "till string, day date, first timestamp_ntz, last timestamp_ntz, batch bigint"
SPELLS_SCHEMA = "till string, silent_from timestamp_ntz, silent_until timestamp_ntz, silent_seconds bigint"


def till_of(file_name: str) -> Column:
    """The till that wrote a file: its name without the folder and without what follows the last hyphen."""
    return F.regexp_replace(F.substring_index(file_name, "/", -1), r"-[^-]*\z", "")


def silent_spells(till_days: DataFrame) -> DataFrame:
    """Pauses of over 24 hours between a till's successive sales; ``till_days`` may list a day several times."""
    days = till_days.groupBy("till", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("till").orderBy("day"))
    pauses = days.select("till", before.alias("silent_from"), F.col("first").alias("silent_until"))
    seconds = F.expr("timestampdiff(SECOND, silent_from, silent_until)")
    return pauses.withColumn("silent_seconds", seconds).where(F.col("silent_seconds") > LONGEST_PAUSE)


def start_outage_stream(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start watching ``landing_dir``; files are taken as they land, so a re-sent sale counts where it landed first.

    With ``available_now`` the query takes every file present and stops.
    """
    for name, schema in (("seen", SEEN_SCHEMA), ("days", DAYS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch").parquet(f"{output_dir}/{name}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        table = lambda name, schema: session.read.schema(schema).parquet(f"{output_dir}/{name}")
        earlier = table("seen", SEEN_SCHEMA).where(F.col("batch") < batch_id)
        first = timed_sales(batch, LINE_ORDER).groupBy("uuid").agg(F.min(F.struct(*LINE_ORDER, "local_ts")).alias("line"))
        new = first.join(earlier.select("uuid"), "uuid", "left_anti")
        place = f"{output_dir}/seen/batch={batch_id}"
        new.select("uuid", till_of("line.file_name").alias("till"), "line.local_ts").write.mode("overwrite").parquet(place)
        session.read.schema(SEEN_SCHEMA).parquet(place).groupBy("till", F.to_date("local_ts").alias("day")).agg(
            F.min("local_ts").alias("first"), F.max("local_ts").alias("last")
        ).write.mode("overwrite").parquet(f"{output_dir}/days/batch={batch_id}")
        days = table("days", DAYS_SCHEMA).where(F.col("batch") <= batch_id)
        write_run_folder(session, f"{output_dir}/spells", silent_spells(days).write.parquet)

    writer = read_landed_stream(spark, landing_dir).writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_outages(spark: SparkSession, output_dir: str) -> DataFrame:
    """The silent spells as of the last finished micro-batch."""
    return read_latest_runs(spark, f"{output_dir}/spells", SPELLS_SCHEMA)
