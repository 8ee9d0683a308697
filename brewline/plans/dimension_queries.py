"""Queries over the dimension tables: loading, key checks and scaling bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.features import temperature_bounds
from brewline.sources.dimensions import (
    dimension_key_report,
    load_fx_rates,
    load_weather,
    read_fx_rates,
    read_weather,
)
from brewline.plans.inputs import SalesInputs


def load_fx_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per day and currency; keys stated with two different rates are rejected."""
    inputs = SalesInputs.in_folder(data_dir)
    return load_fx_rates(read_fx_rates(spark, inputs.fx_rates)).table


def load_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per day and location; keys stated with two different rows are rejected."""
    inputs = SalesInputs.in_folder(data_dir)
    return load_weather(read_weather(spark, inputs.weather)).table


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and weather keys that repeat or carry a null rate, and whether loading keeps them."""
    inputs = SalesInputs.in_folder(data_dir)
    rates = read_fx_rates(spark, inputs.fx_rates)
    weather = read_weather(spark, inputs.weather)
    return dimension_key_report(
        rates, weather, load_fx_rates(rates).table, load_weather(weather).table
    )


def agg_temperature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest temperature of the loaded weather, and the span between them."""
    inputs = SalesInputs.in_folder(data_dir)
    return temperature_bounds(load_weather(read_weather(spark, inputs.weather)).table)
