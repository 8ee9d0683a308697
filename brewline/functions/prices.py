"""Column builders for prices written in each country's local notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.functions.common import as_column
from brewline.functions.grammar import whole_text

AMOUNT_TYPE = "decimal(19,2)"
RATE_TYPE = "decimal(18,8)"


def local_amount(
    price: Column | str, country: Column | str, rules: SalesRules = DEFAULT_RULES
) -> Column:
    """Exact ``decimal(19,2)`` amount of a price in its country's notation.

    The whole text must fit the notation (currency sign, ASCII digits, the
    allowed decimals; no sign, space, grouping or decimal comma).  Null when it
    does not, for another country, or when the value does not fit decimal(19,2).
    One regex pass per row.
    """
    price, country = as_column(price), as_column(country)
    branches = None
    for name, fmt in rules.countries.items():
        digits = F.regexp_extract(price, whole_text(fmt.price_pattern), 1)
        cond = country == F.lit(name)
        branches = F.when(cond, digits) if branches is None else branches.when(cond, digits)
    if branches is None:
        return F.lit(None).cast(AMOUNT_TYPE)
    # regexp_extract gives '' when the text does not fit, which try_cast turns into null.
    return branches.try_cast(AMOUNT_TYPE)


def converted_price(amount: Column | str, rate: Column | str) -> Column:
    """Amount times rate, exact and unrounded: decimal(19,2) x decimal(18,8) = decimal(38,10)."""
    return as_column(amount).cast(AMOUNT_TYPE) * as_column(rate).cast(RATE_TYPE)
