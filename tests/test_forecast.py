"""The daily forecast: what it may know, and how it does beside last week's value."""

from __future__ import annotations

import datetime as dt
import random

from brewline.plans import forecast as S
from brewline.plans import reference_sql as R
from helpers import as_bag, duckdb_rows

SCHEMA = "location string, sale_date date, sales bigint"


def test_counts_match_reference_sql_and_forecast_beats_last_week(spark, sf001):
    rows = S.daily_sales_forecast(spark, sf001).collect()
    assert as_bag(tuple(r)[:4] for r in rows) == as_bag(duckdb_rows(sf001, R.DAILY_SALES_BY_LOCATION_SQL))
    assert all(r.forecast >= 0 for r in rows)
    assert sum((r.forecast - r.sales) ** 2 for r in rows) < sum((r.last_week_sales - r.sales) ** 2 for r in rows)


def test_later_sales_never_change_a_forecast(spark):
    """Made-up counts of two locations, one of which opens late; then the last ten days but one are altered."""
    draw, start = random.Random(1), dt.date(2024, 1, 1)
    days = [(where, start + dt.timedelta(k), draw.randrange(1, 40)) for where, opens in (("GB", 0), ("IT", 95)) for k in range(opens, 120)]
    changed = start + dt.timedelta(110)
    other = [(w, d, 500 if changed <= d < days[-1][1] else n) for w, d, n in days]
    a, b = ({(r.location, r.sale_date): r.forecast for r in S.forecast_sales(spark.createDataFrame(x, SCHEMA)).collect()} for x in (days, other))
    assert len(a) == 168 and a.keys() == b.keys()
    known = changed + dt.timedelta(7)
    assert all(a[key] == b[key] for key in a if key[1] < known) and any(a[key] != b[key] for key in a if key[1] >= known)
    assert S.forecast_sales(spark.createDataFrame([], SCHEMA)).collect() == []
