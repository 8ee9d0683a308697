"""Queries of the whole feature job: feature table, quarantine, modes, reconciliation, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.operators.lookups import attach_currency, attach_fx_rate, attach_location, attach_weather
from brewline.operators.quality import passes
from brewline.operators.standardize import add_city_key, add_local_timestamp
from brewline.plans.inputs import SalesInputs, load_dimensions
from brewline.plans.log_queries import FIRST_THREE_CHECKS
from brewline.plans.sales_job import (
    classify_field_feed,
    classify_lines,
    classify_log,
    feature_rows,
    lost_lines,
    read_run_features,
    read_run_key_report,
    read_run_rejects,
    record_text,
    run_sales_feature_job,
    stage_counts,
    write_run,
)
from brewline.operators.cleaning import clean_log_lines
from brewline.session import new_folder
from brewline.sources.landed_text import read_landed_text
from brewline.sources.sales import spread_over_cores, till_text_lines
from brewline.sources.sinks import write_text_records

# Month used by the monthly run when none is given.
DEFAULT_MONTH = "2024-04"


def _run_folder(spark: SparkSession, output: str | None) -> str:
    # A run writes into ``output``, or into a new folder under the shared work folder.
    return output or new_folder(spark, "sales-run")


def sales_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The feature table of the whole log: cleaned, validated, standardized, enriched, encoded.

    Runs the batch job (see :func:`run_sales_feature_job`): the key report,
    the feature rows and, beside them, the rejects with their reasons are
    written under ``output``, and the feature table is returned as written.
    """
    out = _run_folder(spark, output)
    run_sales_feature_job(spark, SalesInputs.in_folder(data_dir), out)
    return read_run_features(spark, f"{out}/sales")


def sales_rejects(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The quarantine of the feature job: each rejected sale with its first failing check.

    Runs the batch job like :func:`sales_features` and returns the rejects as
    written beside the feature rows.
    """
    out = _run_folder(spark, output)
    run_sales_feature_job(spark, SalesInputs.in_folder(data_dir), out)
    return read_run_rejects(spark, f"{out}/sales")


def sales_feature_job_output(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every row of the three tables that one run of the batch job stores, for inspection.

    ``output`` names the table.  The raw time, type and size of rejects stand in columns of
    their own, since the feature table has encoded ones under the same names.
    """
    out = _run_folder(spark, output)
    run_sales_feature_job(spark, SalesInputs.in_folder(data_dir), out)
    features = read_run_features(spark, f"{out}/sales")
    rejects = read_run_rejects(spark, f"{out}/sales").withColumnsRenamed(
        {name: f"raw_{name}" for name in ("timestamp", "type", "size")}
    )
    keys = read_run_key_report(spark, f"{out}/sales")
    every = features.withColumn("output", F.lit("features"))
    for name, table in (("rejects", rejects), ("dimension_keys", keys)):
        every = every.unionByName(table.withColumn("output", F.lit(name)), allowMissingColumns=True)
    return every.select(
        "output", "file_name", "line_no", *features.columns,
        "raw_timestamp", "raw_type", "raw_size", "reject_reason", *keys.columns,
    )


def sales_features_strict(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The feature table, but any rejected sale fails the whole run (the original error mode).

    The run raises at the first rejected sale and commits no feature table;
    when every sale passes, the feature table is returned as written.
    """
    out = _run_folder(spark, output)
    run_sales_feature_job(spark, SalesInputs.in_folder(data_dir), out, strict=True)
    return read_run_features(spark, f"{out}/sales")


def monthly_sales_features(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, output: str | None = None
) -> DataFrame:
    """The feature job with rates, weather and scaling bounds limited to one month.

    The month's rows go under ``month=<YYYY-MM>`` of ``output``; a rerun for
    the same month replaces all of that month's earlier output, and no other.
    """
    out = _run_folder(spark, output)
    run_sales_feature_job(spark, SalesInputs.in_folder(data_dir), out, month=month)
    return read_run_features(spark, f"{out}/sales", month)


def sales_features_from_fields(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """The feature job fed by the structured field feed instead of log lines.

    Feature rows and rejects are written under ``output`` as by the log job
    (the feed has no file or line keys); the feature table is returned as written.
    With ``strict`` the first rejected sale fails the run.
    """
    out = _run_folder(spark, output)
    classified = classify_field_feed(spark, SalesInputs.in_folder(data_dir))
    write_run(classified, f"{out}/sales", keep=(), strict=strict)
    return read_run_features(spark, f"{out}/sales")


def sales_features_from_fields_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """The feature table of the field feed; any rejected sale fails the run, which then writes nothing."""
    return sales_features_from_fields(spark, data_dir, output, strict=True)


def sales_features_from_text(
    spark: SparkSession, landing_dir: str, data_dir: str, **reader_options: str
) -> DataFrame:
    """The feature table built from raw till text files instead of the landed-lines table.

    ``landing_dir`` holds the till files as the tills write them, one sale per
    line (see :func:`brewline.sources.sales.till_text_lines`);
    ``reader_options`` go to the text reader.  Rates, weather and code lists come from
    ``data_dir``.  A till file that landed twice gives its sales twice: the
    job never de-duplicates.
    """
    lines = spread_over_cores(till_text_lines(spark.read.options(**reader_options), landing_dir))
    return feature_rows(classify_lines(spark, lines, SalesInputs.in_folder(data_dir)))


def lost_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the log table that gave no feature row, with its file, number and reason."""
    inputs = SalesInputs.in_folder(data_dir)
    return lost_lines(inputs.log(spark), load_dimensions(spark, inputs))


def lost_text_lines(spark: SparkSession, landed: str, data_dir: str) -> DataFrame:
    """The same for raw text files, stored in ``landed`` by :func:`brewline.sources.landed_text.land_text_files`.

    Rates, weather and code lists come from ``data_dir``.
    """
    lines = spread_over_cores(read_landed_text(spark, landed))
    return lost_lines(lines, load_dimensions(spark, SalesInputs.in_folder(data_dir)))


def sales_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, dropped by the grammar and the promotion rule, rejected per reason, and out."""
    return stage_counts(spark, SalesInputs.in_folder(data_dir))


def format_record_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row rendered as the text record the original job writes; nothing is written."""
    return record_text(feature_rows(classify_log(spark, SalesInputs.in_folder(data_dir))))


def sink_text_single_file(
    spark: SparkSession, data_dir: str, folder: str | None = None, shards: int = 1
) -> DataFrame:
    """Write the text records into one file of a new folder and read the lines back.

    Without ``folder``, a new folder under the session's shared work folder is used.
    """
    target = folder or new_folder(spark, "sales-records")
    write_text_records(format_record_map(spark, data_dir), target, shards)
    return spark.read.text(target)


def sales_features_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original job end to end: log in, one text file of feature records out, read back."""
    return sink_text_single_file(spark, data_dir)


def _gap_rows(spark: SparkSession, data_dir: str, rules: SalesRules = DEFAULT_RULES):
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs, None, rules)
    timed = add_local_timestamp(clean_log_lines(inputs.log(spark)), rules)
    return timed.filter(passes(FIRST_THREE_CHECKS, rules)), dims


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and currencies that logged sales need but the loaded rates lack, and sales blocked."""
    valid, dims = _gap_rows(spark, data_dir)
    rated = attach_fx_rate(attach_currency(valid, dims.lookup("currencies")), dims.lookup("rates"))
    base = dims.rules.base_currency
    missing = rated.filter(
        ~F.coalesce(F.col("currency") == F.lit(base), F.lit(False)) & F.col("fx_rate_row").isNull()
    )
    return _count_gaps(missing, "currency", "fx_day_known", "missing_fx_day", "missing_fx_currency")


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and locations that logged sales need but the loaded weather lacks, and sales blocked."""
    valid, dims = _gap_rows(spark, data_dir)
    located = attach_location(add_city_key(valid), dims.lookup("locations")).filter(
        F.col("location").isNotNull()
    )
    missing = attach_weather(located, dims.lookup("weather")).filter(F.col("temperature").isNull())
    return _count_gaps(
        missing, "location", "weather_day_known", "missing_weather_day", "missing_weather_location"
    )


def _count_gaps(missing: DataFrame, code: str, day_known: str, day_reason: str, key_reason: str) -> DataFrame:
    # Partial aggregation: each task sends one row per gap, however many sales it blocks.
    per_gap = missing.groupBy("sale_date", code).agg(
        F.count(F.lit(1)).alias("sales"), F.max(day_known).alias("day_known")
    )
    return per_gap.select(
        "sale_date",
        code,
        F.when(F.col("day_known"), F.lit(key_reason)).otherwise(F.lit(day_reason)).alias("reason"),
        "sales",
    )
