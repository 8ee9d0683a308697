"""Cleaning of till log lines into sale fields.

Order of steps, as in the original job: keep grammar-valid lines, split them
into the ten fields, normalize missing promotions, drop promotions that name
no user.  Every step is row-local, so the whole chain runs inside the scan
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.config import RECORD_FIELDS, RECORD_PATTERN
from brewline.functions.grammar import matches_record, parts_fit, record_parts
from brewline.functions.text import normalize_missing, parse_long
from brewline.operators.once import add_columns_once

PROMOTION_FIELDS = ("offer", "discount")


def keep_record_lines(lines: DataFrame, pattern: str = RECORD_PATTERN) -> DataFrame:
    """Lines that fit the record grammar over their whole length; others are dropped silently."""
    return lines.filter(matches_record("value", pattern))


def drop_record_lines(lines: DataFrame, pattern: str = RECORD_PATTERN) -> DataFrame:
    """The complement of :func:`keep_record_lines`: the lines the grammar rejects."""
    return lines.filter(~F.coalesce(matches_record("value", pattern), F.lit(False)))


def split_record_fields(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), pattern: str = RECORD_PATTERN
) -> DataFrame:
    """Grammar-valid lines as their ten named text fields; other lines are dropped.

    One regex pass per line both tests the grammar and takes out the groups
    (see :func:`record_parts`), computed once per line (see
    :func:`add_columns_once`) and then named.
    """
    parts = add_columns_once(lines.select(*keep, "value"), {"_fields": record_parts("value", pattern)})
    return parts.filter(parts_fit("_fields")).select(
        *keep, *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(RECORD_FIELDS)]
    )


def normalize_promotions(sales: DataFrame, columns: tuple[str, ...] = PROMOTION_FIELDS) -> DataFrame:
    """Offer and discount become null when null, blank or the text ``null``; nothing else changes."""
    return sales.withColumns({c: normalize_missing(c) for c in columns})


def has_promotion() -> Column:
    """True where the sale carries an offer or a discount (after normalization)."""
    return F.col("offer").isNotNull() | F.col("discount").isNotNull()


def promotion_without_user() -> Column:
    """True where a promoted sale names user id 0 or below (parsed as a 64-bit integer).

    Ids that do not parse are not caught here; the quality checks reject them.
    """
    return has_promotion() & F.coalesce(parse_long("user_id") <= 0, F.lit(False))


def drop_promotions_without_user(sales: DataFrame) -> DataFrame:
    """Drop promoted sales of an anonymous user (id 0 or below), silently."""
    return sales.filter(~promotion_without_user())


def clean_log_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Grammar filter, field split, promotion normalization and promotion rule, in that order."""
    fields = split_record_fields(lines, keep)
    return drop_promotions_without_user(normalize_promotions(fields))


def clean_field_rows(sales: DataFrame) -> DataFrame:
    """The structured feed's version of :func:`clean_log_lines`: no grammar step."""
    return drop_promotions_without_user(normalize_promotions(sales))
