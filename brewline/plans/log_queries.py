"""Queries over the landed till log: scanning, grammar, field split, cleaning, local times.

Each query takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.cleaning import (
    clean_log_lines,
    drop_record_lines,
    keep_record_lines,
    split_record_fields,
)
from brewline.operators.quality import passes
from brewline.operators.standardize import add_iso_timestamp, add_local_timestamp
from brewline.plans.inputs import SalesInputs

FIRST_THREE_CHECKS = ("invalid_user_id", "unknown_country", "invalid_timestamp")


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed log line with its file and landing time, unchanged."""
    return SalesInputs.in_folder(data_dir).log(spark, spread=False)


def filter_regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that fit the sale record grammar in full; all others dropped silently."""
    return keep_record_lines(SalesInputs.in_folder(data_dir).log(spark))


def unparsed_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log lines the grammar drops, for inspection of what the job discards."""
    return drop_record_lines(SalesInputs.in_folder(data_dir).log(spark))


def extract_named_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grammar-valid line split into its ten named text fields."""
    return split_record_fields(SalesInputs.in_folder(data_dir).log(spark))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grammar-valid lines as fields, promotions normalized, promotion rule applied."""
    return clean_log_lines(SalesInputs.in_folder(data_dir).log(spark))


def timed_sales(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Cleaned sales of ``lines`` that pass the user, country and time checks, with ``local_ts``."""
    return add_local_timestamp(clean_log_lines(lines, keep)).filter(passes(FIRST_THREE_CHECKS))


def local_sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales passing the user, country and time checks, with their local time.

    Needs no dimension table: the first three checks look at the sale alone.
    """
    return add_iso_timestamp(timed_sales(SalesInputs.in_folder(data_dir).log(spark))).select(
        "file_name", "line_no", "uuid", "country", "local_ts", "iso_timestamp"
    )
