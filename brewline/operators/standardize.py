"""Row-local standardization: local time, calendar day, amount, city key, one-hot vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.functions.cities import fold_city
from brewline.functions.encoding import one_hot
from brewline.functions.prices import local_amount
from brewline.operators.once import add_columns_once
from brewline.functions.timestamps import (
    iso_local_text,
    local_date,
    local_time_fields,
    local_timestamp_from_parts,
    time_parts,
)


def _assemble_local_timestamp(
    staged: DataFrame, rules: SalesRules, extra: dict[str, Column] | None = None
) -> DataFrame:
    parts = staged.withColumn("_time_parts", time_parts("_time_fields"))
    local_ts = local_timestamp_from_parts("_time_parts", "_time_fields", "timestamp", "country", rules)
    timed = parts.withColumns({"local_ts": local_ts, **(extra or {})})
    return timed.withColumn("sale_date", local_date("local_ts")).drop("_time_fields", "_time_parts")


def add_local_timestamp(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Add ``local_ts`` (timestamp_ntz) and ``sale_date`` parsed from ``timestamp`` by ``country``.

    The country's notation is matched once per row into an intermediate
    column (see :func:`add_columns_once`), then checked and assembled.
    """
    staged = add_columns_once(
        sales, {"_time_fields": local_time_fields("timestamp", "country", rules)}
    )
    return _assemble_local_timestamp(staged, rules)


def add_iso_timestamp(sales: DataFrame, source: str = "local_ts") -> DataFrame:
    """Add ``iso_timestamp``: the local time as ``yyyy-MM-ddTHH:mm:ss``."""
    return sales.withColumn("iso_timestamp", iso_local_text(source))


def add_amount(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Add ``amount`` (decimal(19,2)) parsed from ``price`` by ``country``, once per row."""
    return add_columns_once(sales, {"amount": local_amount("price", "country", rules)})


def add_city_key(sales: DataFrame) -> DataFrame:
    """Add ``city_key``: the upper-case, accent-free city for the location lookup."""
    return sales.withColumn("city_key", fold_city("city"))


def add_type_vector(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Add ``type_vector``, the one-hot coffee type (null outside the vocabulary)."""
    return sales.withColumn("type_vector", one_hot("type", rules.type_slots))


def add_size_vector(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Add ``size_vector``, the one-hot cup size (null outside the vocabulary)."""
    return sales.withColumn("size_vector", one_hot("size", rules.size_slots))


def standardize_sales(sales: DataFrame, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """All row-local standardization steps, before any lookup.

    The regex-based parses (time, price) and the city fold run together in one
    once-per-row stage; the rest are cheap column expressions.
    """
    staged = add_columns_once(
        sales,
        {
            "_time_fields": local_time_fields("timestamp", "country", rules),
            "amount": local_amount("price", "country", rules),
            "city_key": fold_city("city"),
        },
    )
    vectors = {
        "type_vector": one_hot("type", rules.type_slots),
        "size_vector": one_hot("size", rules.size_slots),
    }
    return _assemble_local_timestamp(staged, rules, vectors)
