"""Operators on small hand-built rows: golden records, edge cases and laws.

All sale rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewline.config import RECORD_FIELDS, RECORD_GUARD, RECORD_PATTERN
from brewline.functions.cities import fold_city
from brewline.functions.grammar import matches_record, passes_guard, whole_text
from brewline.functions.records import sale_log_line
from brewline.functions.text import normalize_missing, parse_long
from brewline.operators.cleaning import clean_log_lines, drop_record_lines, keep_record_lines, split_record_fields
from brewline.operators.standardize import add_amount, add_iso_timestamp, add_local_timestamp, standardize_sales
from brewline.sources.sales import SALES_LOG_SCHEMA, SALES_RAW_SCHEMA, read_sales_log

LANDED = dt.datetime(2024, 1, 5, 12, 0, 0)

# Made-up log lines in the till format, with varied quoting.
GOLDEN_LINES = [
    "SaleTransaction{uuid='a1',timestamp='1st Jan 2024 09:05:07',type='espresso',size='XL',price='£3.50',"
    "offer='null',discount='null',userId=0,country='UK',city=London}",
    "SaleTransaction{uuid=b2,timestamp='2/1/2024 10:00:00',type=brazilian,size=G,price=€2.5,offer=2for1,"
    "discount=,userId=7,country=ITALY,city=Turin}",
    "SaleTransaction{uuid='c3',timestamp='2024年1月3日 23時59分59秒',type='コロンビア',size='中',price='¥450',"
    "offer=' ',discount='10%',userId=8,country='JAPAN',city='Tōkyō'}",
    "SaleTransaction{uuid='d4',timestamp='1/11/2024 00:00:00',type='blend',size='P',price='CAD$4.25',"
    "offer='',discount='',userId=,country='CANADA',city=Montréal}",
]


def log_frame(spark, lines):
    rows = [("till.dat", i + 1, LANDED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SALES_LOG_SCHEMA)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, SALES_RAW_SCHEMA)


def raw_row(**overrides):
    row = {name: None for name in RECORD_FIELDS}
    row.update(overrides)
    return tuple(row[name] for name in RECORD_FIELDS)


def test_golden_lines_split_into_fields(spark):
    rows = split_record_fields(log_frame(spark, GOLDEN_LINES)).orderBy("line_no").collect()
    assert [r.uuid for r in rows] == ["a1", "b2", "c3", "d4"]
    assert rows[0].timestamp == "1st Jan 2024 09:05:07"
    assert rows[1].discount == "" and rows[1].offer == "2for1"
    assert rows[2].city == "Tōkyō" and rows[2].size == "中"
    assert rows[3].user_id == "" and rows[3].price == "CAD$4.25"


def test_grammar_drops_bad_lines_silently(spark):
    bad = [
        "",
        GOLDEN_LINES[1] + " trailing",
        "prefix " + GOLDEN_LINES[1],
        GOLDEN_LINES[1].replace("timestamp='2/1/2024 10:00:00'", "timestamp=2/1/2024 10:00:00"),
        GOLDEN_LINES[1].replace("uuid=b2", "uuid=xyz"),
        GOLDEN_LINES[1].replace("userId=7", "userId=-1"),
        GOLDEN_LINES[1].replace("size=G", "size=XXXL"),
        GOLDEN_LINES[1].replace(",type=", ", type="),
    ]
    lines = log_frame(spark, bad + [GOLDEN_LINES[1]])
    assert keep_record_lines(lines).count() == 1
    assert drop_record_lines(lines).count() == len(bad)
    assert split_record_fields(lines).count() == 1


def test_guard_never_rejects_a_fitting_line(spark, odd, sf001):
    # Near misses made up for the test: each fails the grammar late.
    near = [
        GOLDEN_LINES[1] + " #resent",
        GOLDEN_LINES[1].replace("userId=7", "userId=-1"),
        GOLDEN_LINES[1].replace("size=G", "size=GGGG"),
        GOLDEN_LINES[1][:-1],
    ]
    made = log_frame(spark, near + GOLDEN_LINES).select("value")
    tables = [read_sales_log(spark, f"{d}/sales_log.parquet").select("value") for d in (odd, sf001)]
    for lines in [made, *tables]:
        plain = F.coalesce(F.col("value").rlike(whole_text(RECORD_PATTERN)), F.lit(False))
        guarded = F.coalesce(matches_record("value"), F.lit(False))
        guard = F.coalesce(passes_guard("value", RECORD_GUARD), F.lit(False))
        assert lines.filter(plain & ~guard).count() == 0
        assert lines.filter(plain != guarded).count() == 0
    assert made.filter(matches_record("value")).count() == len(GOLDEN_LINES)


def test_grammar_edge_values(spark):
    lines = [
        GOLDEN_LINES[1].replace("size=G", "size=''"),
        GOLDEN_LINES[1].replace("offer=2for1", "offer='buy 1, get 1'"),
        # The separator character inside a line takes the group-by-group path.
        GOLDEN_LINES[1].replace("offer=2for1", "offer=a\u0000b"),
    ]
    rows = split_record_fields(log_frame(spark, lines)).orderBy("line_no").collect()
    assert rows[0].size == "'"
    assert rows[1].offer == "buy 1, get 1"
    assert rows[2].offer == "a\u0000b" and rows[2].country == "ITALY"


def test_normalize_missing_and_promotion_rule(spark):
    values = ["", " ", "\t", "　", "null", "NULL", "0", " 10%", " ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_missing("v")).collect()]
    assert got == [None, None, None, None, None, "NULL", "0", " 10%", " ", None]

    ids = ["0", "000", "-1", "+5", "12", "", "x", "99999999999999999999", " 1", None]
    parsed = [r[0] for r in spark.createDataFrame([(v,) for v in ids], "v string").select(parse_long("v")).collect()]
    assert parsed == [0, 0, -1, 5, 12, None, None, None, None, None]


def test_clean_log_lines_drops_anonymous_promotions(spark):
    lines = log_frame(spark, GOLDEN_LINES + [GOLDEN_LINES[1].replace("userId=7", "userId=000")])
    cleaned = clean_log_lines(lines)
    uuids = sorted(r.uuid for r in cleaned.collect())
    # a1 has no promotion; c3 and d4 keep theirs (user 8, and an empty id left for the checks).
    assert uuids == ["a1", "b2", "c3", "d4"]


def test_local_timestamps_by_country(spark):
    rows = [
        raw_row(uuid="1", country="UK", timestamp="1st Jan 2024 09:05:07"),
        raw_row(uuid="2", country="UK", timestamp="3th Sept 2024 10:00:00"),
        raw_row(uuid="3", country="UK", timestamp="3 Sep 2024 10:00:00"),
        raw_row(uuid="4", country="ITALY", timestamp="3/4/2024 10:00:00"),
        raw_row(uuid="5", country="CANADA", timestamp="3/4/2024 10:00:00"),
        raw_row(uuid="6", country="JAPAN", timestamp="2024年1月3日 23時59分59秒"),
        raw_row(uuid="7", country="ITALY", timestamp="31/4/2024 10:00:00"),
        raw_row(uuid="8", country="ITALY", timestamp="30/4/2024 24:00:00"),
        raw_row(uuid="9", country="ITALY", timestamp="3/4/2024 1:00:00"),
        raw_row(uuid="10", country="UK", timestamp="1 jan 2024 09:05:07"),
        raw_row(uuid="11", country="FRANCE", timestamp="3/4/2024 10:00:00"),
        raw_row(uuid="12", country="ITALY", timestamp=None),
        raw_row(uuid="13", country="ITALY", timestamp="3/4/20245 10:00:00"),
        raw_row(uuid="14", country="ITALY", timestamp="03/04/2024 10:00:60"),
    ]
    got = {
        r.uuid: (r.local_ts, r.iso_timestamp)
        for r in add_iso_timestamp(add_local_timestamp(raw_frame(spark, rows))).collect()
    }
    assert got["1"] == (dt.datetime(2024, 1, 1, 9, 5, 7), "2024-01-01T09:05:07")
    assert got["2"][0] == got["3"][0] == dt.datetime(2024, 9, 3, 10, 0, 0)
    assert got["4"][0] == dt.datetime(2024, 4, 3, 10, 0, 0)
    assert got["5"][0] == dt.datetime(2024, 3, 4, 10, 0, 0)
    assert got["6"] == (dt.datetime(2024, 1, 3, 23, 59, 59), "2024-01-03T23:59:59")
    for bad in ("7", "8", "9", "10", "11", "12", "13", "14"):
        assert got[bad] == (None, None), bad


def test_local_time_ignores_session_zone_and_dst_gap(spark):
    row = raw_row(uuid="gap", country="ITALY", timestamp="31/3/2024 02:30:00")
    df = add_iso_timestamp(add_local_timestamp(raw_frame(spark, [row])))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        got = df.collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.iso_timestamp == "2024-03-31T02:30:00"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_standardize_same_in_both_ansi_modes(spark, ansi):
    rows = [
        raw_row(uuid="1", country="UK", timestamp="yesterday", price="£3.5", city="Tokyo", type="Blend", size="XXL"),
        raw_row(uuid="2", country="ITALY", timestamp="2/1/2024 10:00:00", price="€2,50", city="montréal"),
        raw_row(uuid="3", country="JAPAN", timestamp="2024年1月3日 10時00分00秒", price="￥450", city="TŌKYŌ"),
        raw_row(uuid="4", country="CANADA", timestamp="1/2/2024 10:00:00", price="CAD$" + "9" * 30 + ".00"),
    ]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r.uuid: r for r in standardize_sales(raw_frame(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got["1"].local_ts is None and got["1"].amount is None
    assert got["1"].city_key == "TOKYO" and got["1"].type_vector is None and got["1"].size_vector is None
    assert got["2"].amount is None and got["2"].city_key == "MONTREAL"
    assert got["3"].amount is None and got["3"].city_key == "TOKYO"
    assert got["4"].amount is None


def test_prices_by_country(spark):
    rows = [
        raw_row(uuid="1", country="UK", price="£3.50"),
        raw_row(uuid="2", country="ITALY", price="€2"),
        raw_row(uuid="3", country="ITALY", price="€2.5"),
        raw_row(uuid="4", country="JAPAN", price="¥450"),
        raw_row(uuid="5", country="CANADA", price="CAD$4.25"),
        raw_row(uuid="6", country="UK", price="£-3.50"),
        raw_row(uuid="7", country="ITALY", price="€2."),
        raw_row(uuid="8", country="CANADA", price="$4.25"),
        raw_row(uuid="9", country="UK", price=None),
    ]
    got = {r.uuid: r.amount for r in add_amount(raw_frame(spark, rows)).collect()}
    assert got["1"] == Decimal("3.50") and got["2"] == Decimal("2") and got["3"] == Decimal("2.5")
    assert got["4"] == Decimal("450") and got["5"] == Decimal("4.25")
    assert got["6"] is None and got["7"] is None and got["8"] is None and got["9"] is None


def test_city_fold_composed_and_decomposed(spark):
    cities = ["Montréal", "Montréal", "MONTREAL", "montréal", "Tōkyō", " London", "서울", None]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    got = [r[0] for r in df.select(fold_city("city")).collect()]
    assert got[:4] == ["MONTREAL"] * 4
    assert got[4] == "TOKYO" and got[5] == " LONDON"
    # Hangul syllables decompose into their jamo, which are kept.
    assert got[6] == "서울"
    assert got[7] is None


def test_sale_log_line_round_trip(spark):
    rows = [
        raw_row(
            uuid="9f0e", timestamp="1/2/2024 10:00:00", type="blend", size="M", price="€2",
            offer="buy 1, get 1", discount=None, user_id="42", country="ITALY", city="Turin",
        ),
        raw_row(
            uuid="ab-CD", timestamp="2024年1月3日 10時00分00秒", type="ブレンド", size="小", price="¥450",
            offer="", discount="10%", user_id="", country="JAPAN", city="Tōkyō",
        ),
    ]
    df = raw_frame(spark, rows)
    lines = df.select(F.lit("f").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
                      sale_log_line().alias("value"))
    back = split_record_fields(lines).drop("file_name", "line_no").collect()
    expected = [tuple("null" if v is None else v for v in row) for row in rows]
    assert sorted(tuple(r) for r in back) == sorted(expected)


_FREE_TEXT = st.text(alphabet=st.sampled_from(list("ab1,'=}{ -")), max_size=6)


@settings(max_examples=300, deadline=None)
@given(
    uuid=st.text(alphabet=st.sampled_from(list("0aF-")), min_size=1, max_size=4),
    free=st.lists(_FREE_TEXT, min_size=7, max_size=7),
    size=st.text(alphabet=st.sampled_from(list("GM'")), min_size=1, max_size=3),
    user=st.text(alphabet=st.sampled_from(list("07")), max_size=3),
    quotes=st.lists(st.booleans(), min_size=7, max_size=7),
    tail=st.sampled_from(["", "", "}", " #resent"]),
)
def test_guard_holds_for_every_line_the_pattern_fits(uuid, free, size, user, quotes, tail):
    # Made-up records: random field texts with commas and quotes, each quoted or not.
    timestamp, kind, price, offer, discount, country, city = free
    optional = [
        ("type", kind), ("size", size), ("price", price), ("offer", offer),
        ("discount", discount), ("country", country), ("city", city),
    ]
    rendered = {key: f"'{v}'" if q else v for (key, v), q in zip(optional, quotes)}
    pairs = [f"uuid={uuid}", f"timestamp='{timestamp}'"]
    pairs += [f"{key}={rendered[key]}" for key in ("type", "size", "price", "offer", "discount")]
    pairs += [f"userId={user}", f"country={rendered['country']}", f"city={rendered['city']}"]
    line = "SaleTransaction{" + ",".join(pairs) + "}" + tail
    if re.fullmatch(RECORD_PATTERN, line):
        assert line.startswith(RECORD_GUARD.prefix) and line.endswith(RECORD_GUARD.suffix)
        assert all(re.search(p, line) for p in RECORD_GUARD.required_patterns)
