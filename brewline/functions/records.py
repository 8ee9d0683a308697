"""Column builders that render rows as text records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.config import RECORD_FIELDS, RECORD_KEYS
from brewline.functions.common import as_column

# Fields written without quotes in a till log line.
UNQUOTED_LOG_FIELDS = ("userId", "city")


def key_value_record(pairs: Sequence[tuple[str, Column | str]]) -> Column:
    """``{k1=v1, k2=v2}``: pairs in the given order, unquoted and unescaped.

    A pair whose value is null is left out, as in Java's ``Map.toString``.
    """
    rendered = [F.concat(F.lit(f"{key}="), as_column(value)) for key, value in pairs]
    return F.concat(F.lit("{"), F.concat_ws(", ", *rendered), F.lit("}"))


def sale_log_line(
    fields: Sequence[Column | str] | None = None,
    keys: Sequence[str] = RECORD_KEYS,
    unquoted: Sequence[str] = UNQUOTED_LOG_FIELDS,
) -> Column:
    """The till log line of a sale held as ten text fields.

    ``SaleTransaction{uuid='U',timestamp='T',...,userId=N,country='C',city=Z}``:
    every value quoted except ``userId`` and ``city``, nothing escaped, and a
    null written as the text ``null``.  Lines whose values hold no quote or line
    break and fit the grammar parse back to the same fields.
    """
    cols = [as_column(c) for c in (fields if fields is not None else RECORD_FIELDS)]
    pieces: list[Column] = [F.lit("SaleTransaction{")]
    for i, (key, col) in enumerate(zip(keys, cols, strict=True)):
        quote = "" if key in unquoted else "'"
        sep = "," if i else ""
        pieces.append(F.lit(f"{sep}{key}={quote}"))
        pieces.append(F.coalesce(col, F.lit("null")))
        if quote:
            pieces.append(F.lit(quote))
    pieces.append(F.lit("}"))
    return F.concat(*pieces)
