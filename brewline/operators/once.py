"""Adding expensive columns that are computed exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each expression evaluated once per row.

    When a later filter refers to a projected column, Catalyst pushes the filter
    below the projection and substitutes the column's expression into it, once
    per reference.  For a regex parse whose parts several predicates read,
    that repeats the dominant cost of the job and can bloat the generated code
    past the JVM method limit.  Producing the columns through a one-element
    ``inline`` (a Generate node) keeps such filters above it, so the parse
    runs once and predicates read plain columns.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))
