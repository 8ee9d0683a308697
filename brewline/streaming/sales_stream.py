"""The sales feature job run continuously on till log files as they land.

Landed files are read with Structured Streaming's file source, oldest first.
Every line is processed once, however late it lands: the job is row-local,
so it keeps no state, needs no watermark and drops nothing for lateness.
Each micro-batch is classified against the static dimensions (loaded whole
at start) and written with :func:`brewline.plans.sales_job.write_run` under
``batch=<id>``.  The file source's offsets live in the checkpoint, and a
batch replayed after a crash overwrites its own folder, so a stopped and
restarted job neither loses nor repeats lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.plans.inputs import SalesInputs, load_dimensions
from brewline.plans.sales_job import classify, log_fields, read_run_features, read_run_rejects, write_run
from brewline.sources.sales import SALES_LOG_SCHEMA, till_text_lines


def read_landed_stream(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed log files as a stream of lines with file_name, line_no, landed_at and value.

    ``parquet`` files hold lines with the log schema already; ``text`` files
    are raw till files (see :func:`brewline.sources.sales.till_text_lines`).
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_format == "parquet":
        return reader.schema(SALES_LOG_SCHEMA).parquet(landing_dir)
    if file_format != "text":
        raise ValueError(f"unsupported landing format: {file_format}")
    return till_text_lines(reader, landing_dir)


def start_sales_feature_stream(
    spark: SparkSession,
    landing_dir: str,
    dimension_inputs: SalesInputs,
    output_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rules: SalesRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start the continuous job; returns the running query.

    With ``available_now`` the query processes every file present at start
    (in as many micro-batches as ``max_files_per_trigger`` makes) and stops;
    otherwise it keeps polling the landing folder.  Read results with
    :func:`read_stream_features` and :func:`read_stream_rejects`.
    """
    dims = load_dimensions(spark, dimension_inputs, None, rules)
    lines = read_landed_stream(spark, landing_dir, file_format, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify(log_fields(batch), dims, rules)
        write_run(classified, f"{output_dir}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """All feature rows the stream has written so far."""
    return read_run_features(spark, output_dir, parts="batch")


def read_stream_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rejected rows, with their reasons, that the stream has written so far."""
    return read_run_rejects(spark, output_dir, parts="batch")
