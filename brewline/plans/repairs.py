"""Recovering quarantined sales whose day lacks only a rate or an observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES
from brewline.functions.prices import RATE_TYPE, converted_price
from brewline.operators.features import scale_temperature
from brewline.operators.lookups import broadcast_checked
from brewline.operators.quality import failed_checks, first_failure
from brewline.plans.inputs import SalesInputs, load_dimensions
from brewline.plans.sales_job import FEATURE_COLUMNS, LOG_KEYS, classify, log_fields

REPAIRABLE = ("missing_fx_day", "missing_fx_currency", "missing_weather_day", "missing_weather_location")


def _until_next(table: DataFrame, code: str, value: str, found: str, day: str) -> DataFrame:
    """Each value of a daily table with the days on which it is the last one known."""
    later = F.lead("date").over(Window.partitionBy(code).orderBy("date"))
    return table.select(
        F.col(code).alias(f"{day}_code"), F.col(value).alias(found), F.col("date").alias(day), later.alias(f"{day}_end")
    )


def _last_known(sales: DataFrame, values: DataFrame, code: str, day: str) -> DataFrame:
    in_force = (F.col("sale_date") >= F.col(day)) & (
        F.col(f"{day}_end").isNull() | (F.col("sale_date") < F.col(f"{day}_end"))
    )
    return sales.join(values, (F.col(code) == F.col(f"{day}_code")) & in_force, "left")


def repair_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of rejects that pass every check with the last earlier rate or observation.

    ``rate_date`` and ``weather_date`` tell whose values are used; sales in the base
    currency have no ``rate_date``.  Later days are never used.
    """
    inputs, rules = SalesInputs.in_folder(data_dir), DEFAULT_RULES
    dims = load_dimensions(spark, inputs, None, rules)
    rates = _until_next(dims.rates.table, "currency", "rate", "fx_rate_row", "rate_date")
    weather = _until_next(dims.weather.table, "location", "temperature", "temperature", "weather_date")
    known = broadcast_checked(
        {"rates": (rates, dims.rates.table), "weather": (weather, dims.weather.table)}, rules.max_broadcast_rows
    )
    rejects = classify(log_fields(inputs.log(spark)), dims, rules).where(
        (F.col("outcome") == "rejected") & F.col("reject_reason").isin(*REPAIRABLE)
    )
    bare = rejects.drop("rate", "fx_rate_row", "temperature", "temperature_scaled", "price_base", "reject_reason")
    found = _last_known(_last_known(bare, known["rates"], "currency", "rate_date"), known["weather"], "location", "weather_date")
    is_base = F.col("currency") == rules.base_currency
    priced = found.withColumns(
        {
            "rate": F.when(is_base, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("fx_rate_row")),
            "fx_day_known": F.col("fx_rate_row").isNotNull(),
            "weather_day_known": F.col("weather_date").isNotNull(),
            "rate_date": F.when(~is_base, F.col("rate_date")),
        }
    ).withColumn("price_base", converted_price("amount", "rate"))
    good = scale_temperature(priced, dims.bounds).where(first_failure(failed_checks(rules)).isNull())
    return good.select(
        *LOG_KEYS, *[F.col(source).alias(name) for name, source in FEATURE_COLUMNS], "rate_date", "weather_date"
    )
