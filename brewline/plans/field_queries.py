"""Queries over the structured field feed: each standardization, lookup and check on its own.

Each query takes a session and the folder holding the input tables and
returns a lazy DataFrame.  Row-local steps add columns in one stage; lookups
join broadcast dimensions; none shuffles the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.config import RECORD_FIELDS
from brewline.functions.encoding import vector_text
from brewline.functions.prices import converted_price
from brewline.functions.records import sale_log_line
from brewline.functions.text import parse_long
from brewline.operators.cleaning import clean_field_rows, normalize_promotions
from brewline.operators.features import scale_temperature
from brewline.operators.lookups import (
    attach_currency,
    attach_fx_rate,
    attach_location,
    attach_weather,
)
from brewline.operators.quality import fail_on_reject, passes
from brewline.operators.standardize import (
    add_amount,
    add_city_key,
    add_iso_timestamp,
    add_local_timestamp,
    add_size_vector,
    add_type_vector,
)
from brewline.plans.inputs import SalesInputs, load_dimensions
from brewline.plans.sales_job import classify, feature_rows


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs.in_folder(data_dir).raw(spark)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, blank or literal-null offers and discounts become null; all else unchanged."""
    return normalize_promotions(_raw(spark, data_dir))


def filter_promo_requires_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized sales without promoted sales of user id 0 or below."""
    return clean_field_rows(_raw(spark, data_dir))


def parse_local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale time parsed from the country's own notation into a zone-free timestamp."""
    return add_local_timestamp(_raw(spark, data_dir)).select("uuid", "country", "timestamp", "local_ts")


def format_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sale time written as ISO local date-time text, seconds always shown."""
    timed = add_iso_timestamp(add_local_timestamp(_raw(spark, data_dir)))
    return timed.select("uuid", "country", "timestamp", "iso_timestamp")


def extract_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local calendar date of each sale, the key of its rate and weather lookups."""
    return add_local_timestamp(_raw(spark, data_dir)).select("uuid", "country", "local_ts", "sale_date")


def parse_local_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price checked against its country's notation, with the exact amount."""
    return add_amount(_raw(spark, data_dir)).select("uuid", "country", "price", "amount")


def fold_city_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """City folded to an upper-case, accent-free key; the city itself unchanged."""
    return add_city_key(_raw(spark, data_dir)).select("uuid", "city", "city_key")


def one_hot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coffee type as a one-hot vector of four slots, and its text form."""
    encoded = add_type_vector(_raw(spark, data_dir))
    return encoded.select("uuid", "type", "type_vector", vector_text("type_vector").alias("type_text"))


def one_hot_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cup size as a one-hot vector of four slots, and its text form."""
    encoded = add_size_vector(_raw(spark, data_dir))
    return encoded.select("uuid", "size", "size_vector", vector_text("size_vector").alias("size_text"))


def format_sale_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each field row written back as the till log line the parser reads."""
    return _raw(spark, data_dir).select("uuid", sale_log_line(RECORD_FIELDS).alias("line"))


def lookup_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's currency, currency name and 'NAME - CODE' label by exact country."""
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    joined = attach_currency(inputs.raw(spark), dims.lookup("currencies"))
    return joined.select("uuid", "country", "currency", "currency_name", "currency_label")


def lookup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's weather location and station by folded city, whatever its country."""
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    joined = attach_location(add_city_key(inputs.raw(spark)), dims.lookup("locations"))
    return joined.select("uuid", "city", "city_key", "location", "station_code")


def _with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales of a known country with a parsed time, their currency and rate."""
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    timed = add_local_timestamp(clean_field_rows(inputs.raw(spark)))
    priced = attach_currency(timed, dims.lookup("currencies")).filter(
        F.col("currency").isNotNull() & F.col("local_ts").isNotNull()
    )
    return attach_fx_rate(priced, dims.lookup("rates"))


def join_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's rate for each sale by local date and currency; the base currency is 1."""
    return _with_rates(spark, data_dir).select("uuid", "country", "sale_date", "currency", "rate")


def convert_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local price converted into pounds sterling at the day's rate, exact and unrounded."""
    rated = add_amount(_with_rates(spark, data_dir))
    return rated.select(
        "uuid",
        "country",
        "price",
        "amount",
        "rate",
        converted_price("amount", "rate").alias("price_base"),
    )


def sales_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales passing the first six checks, priced in pounds sterling."""
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    timed = add_amount(add_local_timestamp(clean_field_rows(inputs.raw(spark))))
    rated = attach_fx_rate(attach_currency(timed, dims.lookup("currencies")), dims.lookup("rates"))
    names = (
        "invalid_user_id",
        "unknown_country",
        "invalid_timestamp",
        "missing_fx_day",
        "missing_fx_currency",
        "invalid_price",
    )
    return rated.filter(passes(names)).select(
        "uuid",
        "country",
        "currency_label",
        "sale_date",
        "amount",
        "rate",
        converted_price("amount", "rate").alias("price_base"),
    )


def _with_weather(spark: SparkSession, data_dir: str, rows: DataFrame | None = None):
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    sales = inputs.raw(spark) if rows is None else rows
    located = attach_location(add_city_key(add_local_timestamp(sales)), dims.lookup("locations"))
    return attach_weather(located, dims.lookup("weather")), dims


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's temperature at each sale's weather location, by local date and location."""
    weathered, _ = _with_weather(spark, data_dir)
    return weathered.filter(
        F.col("local_ts").isNotNull() & F.col("location").isNotNull()
    ).select("uuid", "sale_date", "location", "temperature")


def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's temperature scaled to the unit range by the weather table's bounds."""
    weathered, dims = _with_weather(spark, data_dir)
    found = weathered.filter(
        F.col("local_ts").isNotNull()
        & F.col("location").isNotNull()
        & F.col("temperature").isNotNull()
    )
    return scale_temperature(found, dims.bounds).select("uuid", "temperature", "temperature_scaled")


def sales_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales passing the user, country, time, city and weather checks, with scaled temperature."""
    cleaned = clean_field_rows(_raw(spark, data_dir))
    weathered, dims = _with_weather(spark, data_dir, cleaned)
    names = (
        "invalid_user_id",
        "unknown_country",
        "invalid_timestamp",
        "unknown_city",
        "missing_weather_day",
        "missing_weather_location",
    )
    return scale_temperature(weathered.filter(passes(names)), dims.bounds).select(
        "uuid", "city", "location", "station_code", "sale_date", "temperature", "temperature_scaled"
    )


def validate_rows(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each failing row of the cleaned field feed, with the first check it fails.

    With ``strict`` the first of them fails the query, naming its reason.
    """
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    classified = classify(clean_field_rows(inputs.raw(spark)), dims)
    if strict:
        classified = fail_on_reject(classified, F.col("reject_reason").isNotNull())
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        *RECORD_FIELDS, "reject_reason"
    )


def to_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid field-feed sales as typed records: time, vectors, price in pounds, numeric user id."""
    inputs = SalesInputs.in_folder(data_dir)
    dims = load_dimensions(spark, inputs)
    features = feature_rows(classify(normalize_promotions(inputs.raw(spark)), dims))
    return features.select(
        "uuid",
        "timestamp",
        "type",
        "size",
        F.col("price_base").cast("double").alias("price"),
        "offer",
        "discount",
        "country",
        "city",
        parse_long("user_id").alias("user_id"),
    )


__all__ = [
    "convert_price",
    "extract_date_key",
    "filter_promo_requires_user",
    "fold_city_name",
    "format_iso_timestamp",
    "format_sale_record",
    "join_fx_rate",
    "join_weather",
    "lookup_currency",
    "lookup_location",
    "normalize_nulls",
    "one_hot_size",
    "one_hot_type",
    "parse_local_price",
    "parse_local_timestamp",
    "sales_in_base_currency",
    "sales_with_weather",
    "scale_min_max",
    "to_typed_sales",
    "validate_rows",
]
