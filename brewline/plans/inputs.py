"""Where the job's tables live, and the dimension tables prepared for the lookups."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.operators.features import temperature_bounds
from brewline.operators.lookups import broadcast_checked
from brewline.sources.dimensions import (
    LoadedDimension,
    load_fx_rates,
    load_weather,
    read_currencies,
    read_fx_rates,
    read_locations,
    read_weather,
)
from brewline.sources.sales import read_sales_log, read_sales_raw, spread_over_cores

TABLES = ("sales_log", "sales_raw", "fx_rates", "weather", "currencies", "locations")


@dataclass(frozen=True)
class SalesInputs:
    """Paths of the input tables."""

    sales_log: str
    sales_raw: str
    fx_rates: str
    weather: str
    currencies: str
    locations: str

    @classmethod
    def in_folder(cls, folder: str) -> SalesInputs:
        """Tables stored as ``<folder>/<table>.parquet``."""
        base = folder.rstrip("/")
        return cls(**{name: f"{base}/{name}.parquet" for name in TABLES})

    def log(self, spark: SparkSession, spread: bool = True) -> DataFrame:
        """The landed log lines; see :func:`spread_over_cores` for ``spread``."""
        lines = read_sales_log(spark, self.sales_log)
        return spread_over_cores(lines) if spread else lines

    def raw(self, spark: SparkSession, spread: bool = True) -> DataFrame:
        """The structured field feed; see :func:`spread_over_cores` for ``spread``."""
        rows = read_sales_raw(spark, self.sales_raw)
        return spread_over_cores(rows) if spread else rows


class Dimensions:
    """Dimensions of one run, ready for the lookups.

    ``rates`` and ``weather`` are the loaded tables with their rejected keys.  A
    table is opened when something first asks for it, so a query needs only the
    tables that it looks up.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: SalesInputs,
        month: str | None = None,
        rules: SalesRules = DEFAULT_RULES,
    ) -> None:
        self.rules = rules
        self._spark, self._inputs, self._month = spark, inputs, month
        self._checked: dict[str, DataFrame] = {}

    @cached_property
    def _raw_rates(self) -> DataFrame:
        return read_fx_rates(self._spark, self._inputs.fx_rates, self._month)

    @cached_property
    def _raw_weather(self) -> DataFrame:
        return read_weather(self._spark, self._inputs.weather, self._month)

    @cached_property
    def rates(self) -> LoadedDimension:
        return load_fx_rates(self._raw_rates)

    @cached_property
    def weather(self) -> LoadedDimension:
        return load_weather(self._raw_weather)

    @cached_property
    def bounds(self) -> DataFrame:
        return temperature_bounds(self.weather.table, self.rules.empty_weather_bounds)

    def with_rates(self, rates: DataFrame) -> Dimensions:
        """The same dimensions with ``rates`` (date, currency, rate) in place of the loaded ones."""
        other = Dimensions(self._spark, self._inputs, self._month, self.rules)
        other.rates, other._raw_rates = LoadedDimension(rates, rates.limit(0)), rates
        return other

    def _table(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        """A lookup table and, where loading can only drop rows, the feed that bounds it."""
        if name == "currencies":
            return read_currencies(self._spark, self._inputs.currencies), None
        if name == "locations":
            return read_locations(self._spark, self._inputs.locations), None
        if name == "rates":
            return self.rates.table, self._raw_rates
        return self.weather.table, self._raw_weather

    def check(self, *names: str) -> None:
        """Check the size of the named lookup tables, all in one Spark job."""
        new = {name: self._table(name) for name in names if name not in self._checked}
        if new:
            self._checked |= broadcast_checked(new, self.rules.max_broadcast_rows)

    def lookup(self, name: str) -> DataFrame:
        """The named lookup table (currencies, locations, rates or weather), size-checked."""
        self.check(name)
        return self._checked[name]


def load_dimensions(
    spark: SparkSession,
    inputs: SalesInputs,
    month: str | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> Dimensions:
    """Read, key-check and load rates and weather (optionally one month) and the code lists.

    The scaling bounds come from the same loaded weather.
    """
    return Dimensions(spark, inputs, month, rules)
