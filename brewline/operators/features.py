"""Temperature bounds and min-max scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.config import EMPTY_WEATHER_BOUNDS


def temperature_bounds(
    weather: DataFrame, empty: tuple[float, float] = EMPTY_WEATHER_BOUNDS
) -> DataFrame:
    """One row: lowest and highest temperature of the loaded weather, and their span.

    A global aggregate (partial per task, one final row), so it scales with the
    weather table.  With no rows the bounds fall back to ``empty``.
    """
    lo = F.coalesce(F.min("temperature"), F.lit(empty[0]))
    hi = F.coalesce(F.max("temperature"), F.lit(empty[1]))
    return weather.agg(lo.alias("min_temperature"), hi.alias("max_temperature")).withColumn(
        "span", F.col("max_temperature") - F.col("min_temperature")
    )


def scale_temperature(
    sales: DataFrame, bounds: DataFrame, source: str = "temperature", target: str = "temperature_scaled"
) -> DataFrame:
    """Add ``(t - min) / (max - min)``, unclipped; null when max equals min.

    The bounds enter as one scalar subquery, computed once per query and shipped
    to the tasks as a constant, so the sales are not joined against them.
    """
    b = bounds.select(F.struct("min_temperature", "max_temperature").alias("b")).scalar()
    lo, hi = b.getField("min_temperature"), b.getField("max_temperature")
    t = F.col(source)
    return sales.withColumn(target, F.when(hi != lo, (t - lo) / (hi - lo)))
