"""Job-level behaviour: dimension loading, error modes, writers, raw files and the stream.

Dimension rows and till files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
import os
import tempfile
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from brewline.config import DEFAULT_RULES
from brewline.operators.features import temperature_bounds
from brewline.plans import feature_queries as FQ
from brewline.plans.inputs import SalesInputs
from brewline.plans.sales_job import (
    classify_lines,
    classify_log,
    feature_rows,
    read_run_features,
    read_run_key_report,
    read_run_rejects,
    write_run,
)
from brewline.sources.dimensions import (
    FX_RATES_SCHEMA,
    WEATHER_SCHEMA,
    dimension_key_report,
    load_fx_rates,
    load_weather,
)
from brewline.sources import sinks
from brewline.sources.landed_text import land_text_files, read_landed_text
from brewline.sources.sales import read_sales_log, spread_over_cores, till_text_lines
from brewline.sources.sinks import write_text_records
from brewline.streaming.sales_stream import read_stream_features, start_sales_feature_stream

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="brewline-test-")


def test_load_fx_rates_rejects_conflicting_keys(spark):
    rows = [
        (D1, "EUR", Decimal("0.85")),
        (D1, "EUR", Decimal("0.85")),
        (D1, "JPY", Decimal("0.006")),
        (D1, "JPY", Decimal("0.007")),
        (D2, "EUR", None),
        (D2, "EUR", Decimal("0.86")),
        (D3, "CAD", None),
    ]
    raw = spark.createDataFrame(rows, FX_RATES_SCHEMA)
    loaded = load_fx_rates(raw)
    got = {(r.date, r.currency): r.rate for r in loaded.table.collect()}
    assert got == {(D1, "EUR"): Decimal("0.85"), (D2, "EUR"): Decimal("0.86")}
    assert [(r.date, r.code) for r in loaded.rejected_keys.collect()] == [(D1, "JPY")]


def test_load_weather_counts_null_equal_rows_once(spark):
    rows = [
        (D1, "GB", 9.5, None, 1000.0),
        (D1, "GB", 9.5, None, 1000.0),
        (D1, "IT", 10.0, 0.5, None),
        (D1, "IT", 10.0, 0.7, None),
        (D2, "JP", 12.0, None, None),
    ]
    raw = spark.createDataFrame(rows, WEATHER_SCHEMA)
    loaded = load_weather(raw)
    got = {(r.date, r.location): (r.temperature, r.precipitation, r.pressure) for r in loaded.table.collect()}
    assert got == {(D1, "GB"): (9.5, None, 1000.0), (D2, "JP"): (12.0, None, None)}

    report = dimension_key_report(
        spark.createDataFrame([(D1, "EUR", Decimal("1")), (D2, "EUR", None)], FX_RATES_SCHEMA),
        raw,
        load_fx_rates(spark.createDataFrame([(D1, "EUR", Decimal("1"))], FX_RATES_SCHEMA)).table,
        loaded.table,
    )
    rows_out = {(r.table_name, r.date, r.code): (r.row_count, r.distinct_rows, r.kept) for r in report.collect()}
    assert rows_out == {
        ("fx_rates", D2, "EUR"): (1, 1, False),
        ("weather", D1, "GB"): (2, 1, True),
        ("weather", D1, "IT"): (2, 2, False),
    }


def test_empty_weather_gives_default_bounds(spark):
    empty = spark.createDataFrame([], WEATHER_SCHEMA)
    row = temperature_bounds(empty).collect()[0]
    assert (row.min_temperature, row.max_temperature, row.span) == (-75.0, 75.0, 150.0)


def test_strict_mode_fails_naming_a_reason(spark, sf001):
    with pytest.raises(PySparkException) as err:
        FQ.sales_features_strict(spark, sf001).collect()
    assert "rejected sale: " in str(err.value)


def test_strict_mode_passes_when_only_drops(spark, sf001):
    # A copy of the log without its rejected lines; grammar and promotion drops stay.
    folder = fresh_dir()
    rejected = FQ.sales_rejects(spark, sf001).select("file_name", "line_no")
    log = read_sales_log(spark, f"{sf001}/sales_log.parquet")
    log.join(rejected, ["file_name", "line_no"], "left_anti").write.parquet(f"{folder}/sales_log.parquet")
    for table in ("sales_raw", "fx_rates", "weather", "currencies", "locations"):
        os.symlink(f"{sf001}/{table}.parquet", f"{folder}/{table}.parquet")
    strict = FQ.sales_features_strict(spark, folder).count()
    assert strict == FQ.sales_features(spark, folder).count() == FQ.sales_features(spark, sf001).count()


def test_stage_counts_reconcile(spark, sf001):
    counts = {(r.stage, r.reason): r.rows for r in FQ.sales_stage_counts(spark, sf001).collect()}
    assert len(counts) == 15
    others = sum(v for k, v in counts.items() if k != ("input", ""))
    assert counts[("input", "")] == others
    assert counts[("output", "")] == FQ.sales_features(spark, sf001).count()


def test_monthly_rerun_replaces_only_its_month(spark, sf001):
    out = fresh_dir() + "/monthly"
    inputs = SalesInputs.in_folder(sf001)
    for month in ("2024-04", "2024-05", "2024-04"):
        write_run(classify_log(spark, inputs, month), out, month=month)
    assert sorted(p for p in os.listdir(out) if p.startswith("month=")) == ["month=2024-04", "month=2024-05"]
    april = read_run_features(spark, out, month="2024-04").count()
    assert april == FQ.monthly_sales_features(spark, sf001).count()


def test_text_sink_writes_one_file(spark):
    folder = fresh_dir() + "/records"
    records = spark.createDataFrame([("{a=1}",), ("{b=2, c=x y}",), ("{a=1}",)], "record string")
    write_text_records(records.repartition(3), folder)
    data_files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(data_files) == 1
    assert sorted(r.value for r in spark.read.text(folder).collect()) == ["{a=1}", "{a=1}", "{b=2, c=x y}"]
    with pytest.raises(PySparkException):
        write_text_records(records, folder)


def test_many_tasks_write_the_single_file(spark, monkeypatch):
    monkeypatch.setattr(sinks, "RANGE_BYTES", 40_000, raising=False)
    folder = fresh_dir() + "/records"
    text = F.when(F.col("id") % 7 > 0, F.concat(F.lit(" {city=Zürich, n="), "id", F.lit("}\t")))
    records = spark.range(20_000, numPartitions=4).select(text.alias("a.record"))
    spark.sparkContext.setJobGroup("single-file", "single-file")
    try:
        write_text_records(records, folder)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup("single-file")]
    assert min(status.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds) > 1
    assert sorted(f.split("-")[0] for f in os.listdir(folder) if not f.startswith(".")) == ["_SUCCESS", "part"]
    assert os.listdir(os.path.dirname(folder)) == ["records"]
    want = Counter(f" {{city=Zürich, n={n}}}\t" if n % 7 else "" for n in range(20_000))
    assert Counter(r.value for r in spark.read.text(folder).collect()) == want


def test_many_tasks_write_the_text_export(spark, sf001, monkeypatch):
    monkeypatch.setattr(sinks, "RANGE_BYTES", 100_000, raising=False)
    spark.sparkContext.setJobGroup("text-export", "text-export")
    try:
        lines = FQ.sales_features_text_export(spark, sf001)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    writing = status.getJobInfo(max(status.getJobIdsForGroup("text-export")))
    assert status.getStageInfo(max(writing.stageIds)).numTasks > 1
    assert len(lines.inputFiles()) == 1
    assert Counter(lines.collect()) == Counter(FQ.format_record_map(spark, sf001).collect())


def test_text_sink_without_records(spark):
    folder = fresh_dir() + "/records"
    write_text_records(spark.createDataFrame([], "record string"), folder)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
    assert spark.read.text(folder).count() == 0


def test_failed_text_write_leaves_nothing(spark):
    folder = fresh_dir() + "/records"
    records = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("made up"))).otherwise("a").alias("r"))
    with pytest.raises(PySparkException):
        write_text_records(records, folder)
    assert os.listdir(os.path.dirname(folder)) == []


def _write_till_file(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


# Made-up till lines: one sale per country and one junk line.
TILL_LINES = [
    "SaleTransaction{uuid='a1',timestamp='1st Jan 2024 09:05:07',type='espresso',size='XL',price='£3.50',"
    "offer='null',discount='null',userId=0,country='UK',city=London}",
    "junk line",
    "SaleTransaction{uuid=b2,timestamp='2/1/2024 10:00:00',type=brazilian,size=G,price=€2.5,offer=2for1,"
    "discount=,userId=7,country=ITALY,city=Turin}",
]


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_till_files_are_read_line_by_line(spark, end):
    folder = fresh_dir()
    lines = ["", *TILL_LINES, "", " kept as it is \t", ""]
    with open(f"{folder}/uk-till01.dat", "w", newline="") as f:
        f.write("".join(line + end for line in lines))
    land_text_files(spark, spark.read, folder, landed := fresh_dir())
    numbered = read_landed_text(spark, landed).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in numbered] == list(enumerate(lines, start=1))
    plain = till_text_lines(spark.read, folder).collect()
    assert Counter(r.value for r in plain) == Counter(lines)
    assert all(r.file_name.endswith("uk-till01.dat") and r.landed_at and r.line_no is None for r in plain)


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_several_tasks_read_one_large_till_file(spark, end):
    folder = fresh_dir()
    lines = [f"line {k}" if k % 7 else "" for k in range(20_000)]
    with open(f"{folder}/large.dat", "w", newline="") as f:
        f.write(end.join([*lines, "last"]))
    with open(f"{folder}/small.dat", "w", newline="") as f:
        f.write("only")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20001")
    try:
        rows = till_text_lines(spark.read, folder)
        assert rows.rdd.getNumPartitions() > 4
        assert sorted(r.value for r in rows.collect()) == sorted([*lines, "last", "only"])
        land_text_files(spark, spark.read, folder, landed := fresh_dir())
        numbered = read_landed_text(spark, landed).orderBy("file_name", "line_no").collect()
        wanted = [*enumerate([*lines, "last"], start=1), (1, "only")]
        assert [(r.line_no, r.value) for r in numbered] == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_plans_for_small_and_large_inputs_give_the_same_rows(spark, sf001):
    inputs = SalesInputs.in_folder(sf001)
    bag = lambda df: Counter(map(str, df.collect()))
    wanted = bag(feature_rows(classify_log(spark, inputs)))
    large_lookups = replace(DEFAULT_RULES, max_broadcast_rows=0)
    assert bag(feature_rows(classify_log(spark, inputs, rules=large_lookups))) == wanted
    for spread in (False, True):
        assert bag(feature_rows(classify_lines(spark, inputs.log(spark, spread=spread), inputs))) == wanted
    log = inputs.log(spark, spread=False)
    assert spread_over_cores(log, 1) is log and spread_over_cores(log, 5).rdd.getNumPartitions() == 5


def test_features_from_text_files_keep_repeated_files(spark, sf001):
    folder = fresh_dir()
    _write_till_file(folder, "till-a.dat", TILL_LINES)
    once = FQ.sales_features_from_text(spark, folder, sf001).collect()
    _write_till_file(folder, "till-a-again.dat", TILL_LINES)
    twice = FQ.sales_features_from_text(spark, folder, sf001).collect()
    # The UK line names user 0 with no promotion, so it stays; the junk line drops.
    assert sorted(r.uuid for r in once) == ["a1", "b2"]
    assert Counter(str(r) for r in twice) == Counter(str(r) for r in once + once)


def test_stream_survives_restart_without_loss_or_repeats(spark, sf001):
    work = fresh_dir()
    landing, output, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/cp"
    os.makedirs(landing)
    inputs = SalesInputs.in_folder(sf001)
    _write_till_file(landing, "till-1.dat", TILL_LINES)
    start_sales_feature_stream(spark, landing, inputs, output, checkpoint, file_format="text").awaitTermination()
    first = read_stream_features(spark, output).count()
    # A second file lands while the job is stopped; the restart picks up only it.
    _write_till_file(landing, "till-2.dat", TILL_LINES)
    start_sales_feature_stream(spark, landing, inputs, output, checkpoint, file_format="text").awaitTermination()
    start_sales_feature_stream(spark, landing, inputs, output, checkpoint, file_format="text").awaitTermination()
    total = read_stream_features(spark, output).count()
    assert first >= 1 and total == 2 * first


def test_batch_job_writes_its_tables(spark, sf001):
    from brewline.plans.sales_job import run_sales_feature_job

    out = fresh_dir() + "/job"
    run_sales_feature_job(spark, SalesInputs.in_folder(sf001), out)
    assert read_run_features(spark, f"{out}/sales").count() == FQ.sales_features(spark, sf001).count()
    assert read_run_key_report(spark, f"{out}/sales").count() > 0
    strict_out = fresh_dir() + "/strict"
    with pytest.raises(PySparkException):
        run_sales_feature_job(spark, SalesInputs.in_folder(sf001), strict_out, strict=True)
    assert not [name for _, _, names in os.walk(strict_out) for name in names]


def test_monthly_query_rerun_replaces_its_month(spark, sf001):
    out = fresh_dir() + "/monthly-query"
    first = FQ.monthly_sales_features(spark, sf001, output=out).count()
    again = FQ.monthly_sales_features(spark, sf001, output=out).count()
    assert first == again > 0


def _tables(spark, source: str, lines: list[str], names=("sales_raw", "fx_rates", "weather", "currencies", "locations")) -> str:
    """A folder with a made-up log of ``lines`` and links to the named tables."""
    folder = fresh_dir()
    rows = [("till.dat", k, dt.datetime(2024, 1, 3), line) for k, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, value string").write.parquet(f"{folder}/sales_log.parquet")
    for table in names:
        os.symlink(f"{source}/{table}.parquet", f"{folder}/{table}.parquet")
    return folder


BAD_SIZE = TILL_LINES[0].replace("size='XL'", "size='Lg'")


def test_whole_and_monthly_runs_in_one_folder_never_mix(spark, sf001):
    good, one, out = _tables(spark, sf001, TILL_LINES), _tables(spark, sf001, [TILL_LINES[0], BAD_SIZE]), fresh_dir()
    assert FQ.sales_features(spark, good, output=out).count() == 2
    assert FQ.monthly_sales_features(spark, good, "2024-01", out).count() == 2
    assert FQ.sales_features(spark, one, output=out).count() == 1
    assert read_run_rejects(spark, f"{out}/sales").count() == 1
    assert read_run_features(spark, f"{out}/sales", "2024-01").count() == 2


def test_failed_strict_run_changes_nothing(spark, sf001):
    good, bad, out = _tables(spark, sf001, TILL_LINES), _tables(spark, sf001, [BAD_SIZE]), fresh_dir()
    before = FQ.sales_features_strict(spark, good, output=out)
    files = sorted(name for _, _, names in os.walk(out) for name in names)
    with pytest.raises(PySparkException):
        FQ.sales_features_strict(spark, bad, output=out)
    assert sorted(name for _, _, names in os.walk(out) for name in names) == files and before.count() == 2
    with pytest.raises(PySparkException):
        FQ.sales_features_from_fields(spark, sf001, strict=True)


@pytest.mark.parametrize("query, tables", [("lookup_currency", ["currencies"]), ("lookup_location", ["locations"]), ("join_fx_rate", ["currencies", "fx_rates"]), ("join_weather", ["locations", "weather"])])
def test_lookups_read_only_their_tables(spark, sf001, query, tables):
    from brewline.plans import field_queries

    folder = _tables(spark, sf001, TILL_LINES, ("sales_raw", *tables))
    assert getattr(field_queries, query)(spark, folder).count() > 0
