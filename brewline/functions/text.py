"""Column builders for missing values and integer ids held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.functions.common import as_column

# Whole text made only of white space as Java's Character.isWhitespace defines it:
# space, line and paragraph separators except no-break spaces, plus tab, LF, VT,
# FF, CR and U+001C to U+001F.  The empty text matches too.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"

# A base-10 integer as written: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_missing_text(c: Column | str) -> Column:
    """True where a text value stands for "nothing": null, blank, or the word ``null``."""
    col = as_column(c)
    return col.isNull() | col.rlike(BLANK_PATTERN) | (col == F.lit("null"))


def normalize_missing(c: Column | str) -> Column:
    """Null for missing text (see :func:`is_missing_text`); any other value unchanged."""
    col = as_column(c)
    return F.when(~is_missing_text(col), col)


def parse_long(c: Column | str) -> Column:
    """Signed 64-bit integer written in base 10; null for anything else.

    Leading zeros are allowed; spaces, other digit scripts, fractions and values
    outside the 64-bit range give null.  Safe in ANSI and non-ANSI sessions.
    """
    col = as_column(c)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))
