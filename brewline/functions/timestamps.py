"""Column builders for local sale times written in each country's own notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES, SalesRules
from brewline.functions.common import as_column
from brewline.functions.grammar import whole_text

# Separator between the six time fields once a country's text is rewritten.
# None of the accepted notations contains it, so a rewritten text always differs
# from its input and an unmatched text comes back unchanged.
_FIELD_SEP = ","


def local_time_fields(
    ts: Column | str, country: Column | str, rules: SalesRules = DEFAULT_RULES
) -> Column:
    """The sale time rewritten as ``year,month,day,hour,minute,second`` text.

    The country picks its notation by exact name; one regex pass per row.  A
    text that does not fit its notation comes back unchanged, and another
    country gives null.  Feed the result to :func:`local_timestamp_from_parts`
    together with the original text.
    """
    ts, country = as_column(ts), as_column(country)
    branches = None
    for name, fmt in rules.countries.items():
        order = _FIELD_SEP.join(f"${g}" for g in fmt.time_groups)
        value = F.regexp_replace(ts, whole_text(fmt.time_pattern), order)
        cond = country == F.lit(name)
        branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    return branches if branches is not None else F.lit(None).cast("string")


def time_parts(fields: Column | str) -> Column:
    """The six parts of :func:`local_time_fields` output, as ``array<string>``."""
    return F.split(as_column(fields), _FIELD_SEP, -1)


def local_timestamp_from_parts(
    parts: Column | str,
    fields: Column | str,
    ts: Column | str,
    country: Column | str,
    rules: SalesRules = DEFAULT_RULES,
) -> Column:
    """Wall-clock ``timestamp_ntz`` from :func:`local_time_fields` and its :func:`time_parts`.

    Null unless the text fitted its notation and names a real date with a time
    of day from 00:00:00 to 23:59:59.  No time zone is involved, so the value is
    the same in every session zone, daylight-saving gaps included.
    """
    parts, fields, ts, country = (as_column(c) for c in (parts, fields, ts, country))
    # try_element_at: an unmatched text splits into fewer parts, which must give null.
    texts = [F.try_element_at(parts, F.lit(i)) for i in range(1, 7)]
    year, day, hour, minute, second = (texts[i].try_cast("int") for i in (0, 2, 3, 4, 5))
    month = texts[1].try_cast("int")
    for name, fmt in rules.countries.items():
        if fmt.month_names:
            names = F.create_map(*[F.lit(x) for kv in fmt.month_names.items() for x in kv])
            month = F.when(country == F.lit(name), F.try_element_at(names, texts[1])).otherwise(month)
    in_range = (
        (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    # Every accepted notation lacks the separator, so a rewritten text differs
    # from its input while an unmatched one comes back equal to it.
    return F.when(
        (fields != ts) & in_range,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def iso_local_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a ``timestamp_ntz``, seconds always shown.

    Casting a zone-free timestamp to text involves no session time zone.
    """
    col = as_column(ts)
    return F.translate(col.cast("timestamp_ntz").cast("string"), " ", "T")


def local_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    return as_column(ts).cast("date")
