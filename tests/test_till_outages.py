"""Silent tills, from made-up sales that land in several steps."""

from __future__ import annotations

import datetime as dt
import tempfile

from brewline.sources.sales import SALES_LOG_SCHEMA
from brewline.streaming.till_outages import read_outages, start_outage_stream

LINE = (
    "SaleTransaction{{uuid='{uuid}',timestamp='{day}/3/2024 {time}',type='espresso',size='M',price='€2.50',"
    "offer='null',discount='null',userId=7,country='ITALY',city='Turin'}}"
)


def _line(landed: int, file: str, uuid: str, day: int, time: str = "10:00:00"):
    return (f"inbox/{file}", int(uuid, 16), dt.datetime(2024, 4, 1, landed), LINE.format(uuid=uuid * 32, day=day, time=time))


def test_late_sales_split_and_remove_stored_spells(spark):
    work = tempfile.mkdtemp(prefix="brewline-test-")

    def land(*rows):
        if rows:
            spark.createDataFrame(rows, SALES_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        start_outage_stream(spark, f"{work}/landing", f"{work}/output", f"{work}/checkpoint").awaitTermination()
        return sorted((r.till, r.silent_from.day, r.silent_until.day, r.silent_seconds) for r in read_outages(spark, f"{work}/output").collect())

    day = 86400
    first = land(
        _line(1, "it-till1-a", "1", 1), _line(1, "it-till1-a", "2", 9), _line(1, "it-till2-a", "3", 4),
        _line(1, "it-till2-a", "4", 5), _line(1, "it-till2-a", "5", 6, "10:00:01"),
    )
    assert first == [("it-till1", 1, 9, 8 * day), ("it-till2", 5, 6, day + 1)]
    assert land() == first
    # A late sale splits one spell; a sale sent again from another till closes none.
    split = land(_line(2, "it-till1-b", "6", 5), _line(2, "it-till2-b", "1", 5, "23:00:00"))
    assert split == [("it-till1", 1, 5, 4 * day), ("it-till1", 5, 9, 4 * day), ("it-till2", 5, 6, day + 1)]
    assert land(_line(3, "it-till2-c", "7", 5, "12:00:00")) == split[:2]
