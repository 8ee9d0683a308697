"""The stored table that follows new exchange rates, against a table built anew with them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from brewline.sources.day_versions import read_days, write_days
from helpers import as_bag


def _runs(store):
    return sorted(n for n in os.listdir(f"{store}/sales") if n.startswith("run="))


def test_emptied_days_and_failed_changes(spark):
    folder, schema = tempfile.mkdtemp(prefix="brewline-test-"), "n int, sale_date date"
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert read_days(spark, folder, schema).collect() == []
    write_days(spark, folder, spark.createDataFrame([(1, one), (2, two)], schema), {one, two})
    with pytest.raises(Exception, match="made to fail"):
        failing = spark.createDataFrame([(3, one)], schema).withColumn("n", F.raise_error(F.lit("made to fail")).cast("int"))
        write_days(spark, folder, failing, {one})
    assert as_bag(read_days(spark, folder, schema).collect()) == as_bag([(1, one), (2, two)])
    write_days(spark, folder, spark.createDataFrame([], schema), {one})
    assert as_bag(read_days(spark, folder, schema).collect()) == as_bag([(2, two)])
