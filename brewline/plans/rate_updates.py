"""A stored feature table that follows corrected and late exchange rates.

The table is kept by local sale day.  Beside the feature rows it keeps the log lines that
were rejected only for want of a rate, or for that before anything else.  When rates
arrive, sales of their days are priced anew and waiting lines are tried again; only days
whose rows change are written.  The log itself isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.functions.prices import converted_price
from brewline.operators.lookups import broadcast_checked
from brewline.plans.inputs import Dimensions
from brewline.plans.sales_job import FEATURE_COLUMNS, classify, log_fields
from brewline.plans.sold_once import LINE_ORDER, STORED_SCHEMA, sold_once
from brewline.session import new_folder
from brewline.sources.day_versions import read_days, write_days

NO_RATE = ("missing_fx_day", "missing_fx_currency")
PRICING = ("landed_at", "amount", "currency", "sale_date")
SALES_SCHEMA = f"{STORED_SCHEMA}, landed_at timestamp, amount decimal(19,2), currency string, sale_date date"
WAITING_SCHEMA = "file_name string, line_no bigint, landed_at timestamp, value string, sale_date date, currency string"


def read_sales(spark: SparkSession, store: str) -> DataFrame:
    """The stored feature table: each sale once, from its earliest good line."""
    names = ["file_name", "line_no", *[name for name, _ in FEATURE_COLUMNS]]
    return read_days(spark, f"{store}/sales", SALES_SCHEMA).select(*names)


def _waiting(spark: SparkSession, store: str) -> DataFrame:
    spark.createDataFrame([], WAITING_SCHEMA).write.mode("ignore").parquet(f"{store}/waiting")
    return spark.read.schema(WAITING_SCHEMA).parquet(f"{store}/waiting")


def add_lines(lines: DataFrame, dims: Dimensions, store: str) -> None:
    """Take log lines into ``store``; lines taken before change nothing, in whatever order they come."""
    spark = lines.sparkSession
    late = classify(log_fields(lines, (*LINE_ORDER, "value")), dims).where(F.col("reject_reason").isin(*NO_RATE))
    known = _waiting(spark, store).select("file_name", "line_no")
    late.join(known, ["file_name", "line_no"], "left_anti").select(
        "file_name", "line_no", "landed_at", "value", "sale_date", "currency"
    ).write.mode("append").parquet(f"{store}/waiting")
    _merge(spark, store, sold_once(lines, dims, PRICING))


def apply_rates(rates: DataFrame, dims: Dimensions, store: str) -> None:
    """Bring ``store`` up to date with new ``rates`` (date, currency, rate), one row per day and currency.

    They replace or complete the rates used so far; rates not named stay as they were.
    Applying the same rates again writes nothing.
    """
    spark = rates.sparkSession
    path = new_folder(spark, "new-rates")
    rates.where("rate IS NOT NULL").select("date", "currency", "rate").write.parquet(path)
    new = spark.read.parquet(path)
    keys = new.select(F.col("date").alias("sale_date"), "currency")
    released = _waiting(spark, store).join(keys, ["sale_date", "currency"], "left_semi")
    _merge(spark, store, sold_once(released.select(*LINE_ORDER, "value"), dims.with_rates(new), PRICING), new, dims)


def _merge(
    spark: SparkSession, store: str, fresh: DataFrame, rates: DataFrame | None = None, dims: Dimensions | None = None
) -> None:
    """Add ``fresh`` sales that are new or earlier than the stored ones, price by ``rates``, write changed days."""
    table = f"{store}/sales"
    stored = read_days(spark, table, SALES_SCHEMA)
    line = F.struct(*LINE_ORDER)
    old = stored.select("uuid", line.alias("old_line"), F.col("sale_date").alias("old_day"))
    path = new_folder(spark, "new-sales")
    fresh.join(old, "uuid", "left").where(F.col("old_line").isNull() | (line < F.col("old_line"))).drop(
        "old_line"
    ).write.parquet(path)
    wins = spark.read.parquet(path)
    changed = wins.select("sale_date").union(wins.select("old_day"))

    if rates is not None:
        by_key = rates.select(F.col("date").alias("sale_date"), "currency", F.col("rate").alias("new_rate"))
        by_key = broadcast_checked({"rates": (by_key, None)}, dims.rules.max_broadcast_rows)["rates"]
        new_price = converted_price("amount", "new_rate")
        priced = stored.select("sale_date", "currency", "amount", "price_base").join(by_key, ["sale_date", "currency"])
        changed = changed.union(priced.where(new_price != F.col("price_base")).select("sale_date"))
    days = {row[0] for row in changed.distinct().collect()} - {None}  # calendar days, so never many
    if not days:
        return
    kept = read_days(spark, table, SALES_SCHEMA, days).join(wins.select("uuid"), "uuid", "left_anti")
    if rates is not None:
        kept = kept.join(by_key, ["sale_date", "currency"], "left").withColumn(
            "price_base", F.coalesce(new_price, "price_base")
        )
    columns = wins.drop("old_day").columns
    write_days(spark, table, kept.select(*columns).union(wins.select(*columns)), days)
