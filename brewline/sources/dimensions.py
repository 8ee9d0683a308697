"""Readers and loaders for the dimension tables: daily rates, daily weather, code lists.

The feeds for rates and weather are not clean: rows repeat and a few keys are
stated twice with different values.  Loading keeps one row per key and rejects
keys the feed states inconsistently, so that a lookup never multiplies sales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FX_RATES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate", T.DecimalType(18, 8)),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
    ]
)

CURRENCIES_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("currency_name", T.StringType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("city_key", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("station_code", T.StringType()),
    ]
)

WEATHER_MEASURES = ("temperature", "precipitation", "pressure")


@dataclass(frozen=True)
class LoadedDimension:
    """A loaded dimension: one row per key, plus the keys that loading rejected."""

    table: DataFrame
    rejected_keys: DataFrame


def month_filter(month: str | None) -> Column | None:
    """Predicate keeping dates of one ``YYYY-MM`` month, or None for no limit.

    Written as a date range so that it reaches the Parquet scan as a pushed filter.
    """
    if month is None:
        return None
    first = F.to_date(F.lit(f"{month}-01"))
    return (F.col("date") >= first) & (F.col("date") <= F.last_day(first))


def _read(spark: SparkSession, path: str, schema: T.StructType, month: str | None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    cond = month_filter(month)
    return df if cond is None else df.filter(cond)


def read_fx_rates(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Daily rates as stored (pounds sterling per unit of ``currency``), optionally one month."""
    return _read(spark, path, FX_RATES_SCHEMA, month)


def read_weather(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """Daily observations as stored, optionally one month."""
    return _read(spark, path, WEATHER_SCHEMA, month)


def read_currencies(spark: SparkSession, path: str) -> DataFrame:
    """Country code list with ``currency_label`` = ``NAME - CODE``."""
    df = spark.read.schema(CURRENCIES_SCHEMA).parquet(path)
    return df.withColumn("currency_label", F.concat_ws(" - ", "currency_name", "currency"))


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """City code list: folded city name to weather location and station."""
    return spark.read.schema(LOCATIONS_SCHEMA).parquet(path)


def load_fx_rates(rates: DataFrame) -> LoadedDimension:
    """One rate per (date, currency).

    Repeated rows count once and null rates are dropped; a key that still has
    two different rates is rejected whole.  A single aggregation does all
    three, since a key is consistent exactly when its lowest and highest
    non-null rates agree.
    """
    per_key = (
        rates.filter(F.col("rate").isNotNull())
        .groupBy("date", "currency")
        .agg(F.min("rate").alias("low"), F.max("rate").alias("high"))
    )
    table = per_key.filter(F.col("low") == F.col("high")).select(
        "date", "currency", F.col("low").alias("rate")
    )
    rejected = per_key.filter(F.col("low") != F.col("high")).select(
        "date",
        F.col("currency").alias("code"),
        F.lit("conflicting_rates").alias("reason"),
    )
    return LoadedDimension(table, rejected)


def load_weather(observations: DataFrame) -> LoadedDimension:
    """One observation per (date, location).

    Repeated rows (nulls equal) count once; a key that still has two different
    rows is rejected whole.  Null precipitation or pressure stays null.  Struct
    ordering puts nulls first, so a key is consistent exactly when its lowest
    and highest measure tuples are equal (null-safe).
    """
    measures = F.struct(*WEATHER_MEASURES)
    per_key = observations.groupBy("date", "location").agg(
        F.min(measures).alias("low"), F.max(measures).alias("high")
    )
    consistent = F.col("low").eqNullSafe(F.col("high"))
    table = per_key.filter(consistent).select(
        "date", "location", *[F.col(f"low.{m}").alias(m) for m in WEATHER_MEASURES]
    )
    rejected = per_key.filter(~consistent).select(
        "date",
        F.col("location").alias("code"),
        F.lit("conflicting_observations").alias("reason"),
    )
    return LoadedDimension(table, rejected)


def _key_report(
    raw: DataFrame, loaded: DataFrame, table_name: str, code: str, value_cols: list[str], flag: Column
) -> DataFrame:
    # Two aggregations instead of a distinct count: group by the whole row first
    # (nulls group together, so two nulls are equal), then by the key.
    rows = raw.groupBy("date", code, *value_cols).agg(
        F.count(F.lit(1)).alias("n"), F.max(flag).alias("flagged")
    )
    per_key = rows.groupBy("date", code).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("flagged").alias("flagged"),
    )
    kept = loaded.select("date", code, F.lit(True).alias("kept"))
    return (
        per_key.filter((F.col("row_count") > 1) | F.col("flagged"))
        .join(kept, ["date", code], "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "date",
            F.col(code).alias("code"),
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            F.coalesce(F.col("kept"), F.lit(False)).alias("kept"),
        )
    )


def dimension_key_report(
    rates: DataFrame,
    observations: DataFrame,
    loaded_rates: DataFrame,
    loaded_weather: DataFrame,
) -> DataFrame:
    """Keys that occur more than once, or (rates only) carry a null rate.

    One row per such key: how many rows state it, how many of those differ, and
    whether loading keeps it.
    """
    fx = _key_report(
        rates, loaded_rates, "fx_rates", "currency", ["rate"], F.col("rate").isNull()
    )
    wx = _key_report(
        observations, loaded_weather, "weather", "location", list(WEATHER_MEASURES), F.lit(False)
    )
    return fx.unionByName(wx)
