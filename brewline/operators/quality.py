"""The eleven data-quality checks and the classification of each sale.

Each check is a boolean column that is true when the sale fails it.  A
rejected sale carries the first failing check in the order of
:data:`brewline.config.REJECT_REASONS`.  Nulls fail their checks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES, REJECT_REASONS, SalesRules
from brewline.functions.text import parse_long
from brewline.operators.cleaning import has_promotion, promotion_without_user


def _not(c: Column) -> Column:
    """Null-safe negation: null counts as failing."""
    return ~F.coalesce(c, F.lit(False))


def failed_checks(rules: SalesRules = DEFAULT_RULES) -> dict[str, Column]:
    """Check name -> column that is true when the sale fails it.

    Expects the columns added by standardization and the lookups: local_ts,
    currency, fx_rate_row, fx_day_known, amount, location, weather_day_known,
    temperature, type_vector, size_vector.
    """
    non_base = _not(F.col("currency") == F.lit(rules.base_currency))
    checks = {
        "invalid_user_id": has_promotion() & parse_long("user_id").isNull(),
        "unknown_country": _not(F.col("country").isin(list(rules.countries))),
        "invalid_timestamp": F.col("local_ts").isNull(),
        "missing_fx_day": non_base & _not(F.col("fx_day_known")),
        "missing_fx_currency": non_base & F.col("fx_rate_row").isNull(),
        "invalid_price": F.col("amount").isNull(),
        "unknown_city": F.col("location").isNull(),
        "missing_weather_day": _not(F.col("weather_day_known")),
        "missing_weather_location": F.col("temperature").isNull(),
        "invalid_type": F.col("type_vector").isNull(),
        "invalid_size": F.col("size_vector").isNull(),
    }
    assert tuple(checks) == REJECT_REASONS
    return checks


def first_failure(checks: dict[str, Column], names: Iterable[str] | None = None) -> Column:
    """Name of the first failing check among ``names`` (all by default), else null."""
    chosen = list(checks) if names is None else list(names)
    out = None
    for name in chosen:
        out = F.when(checks[name], F.lit(name)) if out is None else out.when(checks[name], F.lit(name))
    return out if out is not None else F.lit(None).cast("string")


def passes(names: Iterable[str], rules: SalesRules = DEFAULT_RULES) -> Column:
    """True where the sale passes every named check (checks are never null)."""
    checks = failed_checks(rules)
    failed = F.lit(False)
    for name in names:
        failed = failed | checks[name]
    return ~failed


def outcome(reason: Column, silent_drop: Column | None = None) -> Column:
    """``dropped_promotion``, ``rejected`` or ``feature`` for each row."""
    base = F.when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("feature"))
    if silent_drop is None:
        return base
    return F.when(silent_drop, F.lit("dropped_promotion")).otherwise(base)


def fail_on_reject(
    classified: DataFrame,
    keep: Column,
    outcome_col: str = "outcome",
    reason: str = "reject_reason",
) -> DataFrame:
    """Rows where ``keep`` holds; raise, naming the reason, at the first rejected row.

    The check and the selection form one predicate
    (``CASE WHEN rejected THEN raise_error(...) ELSE keep END``), so Spark can
    neither prune the check away nor evaluate a narrower filter first and
    skip it.  Rows that other steps drop silently never raise.  Used for the
    strict error mode.
    """
    message = F.concat(F.lit("rejected sale: "), F.col(reason))
    guarded = F.when(
        F.col(outcome_col) == F.lit("rejected"), F.raise_error(message).cast("boolean")
    ).otherwise(keep)
    return classified.filter(guarded)
