"""Many-to-one lookups of sales against the dimension tables.

Every lookup is a left join, so a sale without a match keeps its row with
nulls and the quality checks can name the miss; an inner join would hide it.
No lookup falls back to another day.

The dimensions are small and of fixed size (code lists, one row per day and
currency or location), so they are broadcast and the sales never shuffle.
Each broadcast sits behind a row count: a dimension larger than the limit is
joined without the hint, and Spark plans a shuffle join for it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.functions.prices import RATE_TYPE


def broadcast_checked(
    dims: dict[str, tuple[DataFrame, DataFrame | None]], max_rows: int
) -> dict[str, DataFrame]:
    """Each table with a broadcast hint if it provably holds at most ``max_rows`` rows.

    ``dims`` maps a name to (table, bound): ``bound`` is a table with at least
    as many rows (e.g. the feed the table is deduplicated from), or None to
    count the table itself.  One Spark job counts all bounds; a table over the
    limit is returned without the hint, so Spark plans a shuffle join for it
    instead of shipping it to every executor.
    """
    tagged = [
        (bound if bound is not None else df).select(F.lit(name).alias("table_name"))
        for name, (df, bound) in dims.items()
    ]
    union = tagged[0]
    for part in tagged[1:]:
        union = union.unionByName(part)
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")).collect()
    sizes = {row["table_name"]: row["rows"] for row in counted}
    return {
        name: F.broadcast(df) if sizes.get(name, 0) <= max_rows else df
        for name, (df, _) in dims.items()
    }


def attach_currency(sales: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add currency, currency_name and currency_label by exact country; nulls when unknown."""
    codes = currencies.select("country", "currency", "currency_name", "currency_label")
    return sales.join(codes, "country", "left")


def attach_fx_rate(
    sales: DataFrame, rates: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``rate`` for (sale_date, currency) and ``fx_day_known``.

    The base currency needs no rate row: its rate is exactly 1.  ``fx_rate_row``
    holds the looked-up rate itself (null on a miss) and ``fx_day_known`` tells a
    day without any rate from a day that lacks only this currency.
    """
    by_key = rates.select(
        F.col("date").alias("sale_date"), "currency", F.col("rate").alias("fx_rate_row")
    )
    days = rates.select(F.col("date").alias("sale_date")).distinct().withColumn(
        "fx_day_known", F.lit(True)
    )
    joined = sales.join(by_key, ["sale_date", "currency"], "left").join(days, "sale_date", "left")
    is_base = F.coalesce(F.col("currency") == F.lit(rules.base_currency), F.lit(False))
    return joined.withColumns(
        {
            "rate": F.when(is_base, F.lit(1).cast(RATE_TYPE)).otherwise(F.col("fx_rate_row")),
            "fx_day_known": F.coalesce(F.col("fx_day_known"), F.lit(False)),
        }
    )


def attach_location(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Add location and station_code by exact ``city_key``; the sale's country plays no part."""
    return sales.join(locations.select("city_key", "location", "station_code"), "city_key", "left")


def attach_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``temperature`` for (sale_date, location) and ``weather_day_known``."""
    by_key = weather.select(F.col("date").alias("sale_date"), "location", "temperature")
    days = weather.select(F.col("date").alias("sale_date")).distinct().withColumn(
        "weather_day_known", F.lit(True)
    )
    joined = sales.join(by_key, ["sale_date", "location"], "left").join(days, "sale_date", "left")
    return joined.withColumn(
        "weather_day_known", F.coalesce(F.col("weather_day_known"), F.lit(False))
    )
