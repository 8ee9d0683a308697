"""Archives written and read back, on made-up pages, and damaged records."""

import base64
import hashlib
import io

import pytest
import zstandard

from brewline.llm.warc import archive_round_trip, build_record, parse_record, read_records, write_archives, write_dictionary

SCHEMA = "page_id long, html string, url string, winner string"


def test_round_trip(spark):
    pages = [(1, "<p>é</p>"), (2, None), (3, "<p>é</p>"), (4, ""), (5, "x" * 3_000_000), (3, "<p>é</p>"), (7, "a\r\n\r\nb"), (None, "<p>é</p>"), (None, "only")]
    rows = [(p, h, "http://a/\r\nX: y", "w") for p, h in pages]
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_round_trip(spark.createDataFrame(rows, SCHEMA)).collect()}
    wanted = set()
    for page, html in pages:
        body = (html or "").encode()
        winner = max((p for p, h in pages if (h or "") == (html or "") and p is not None), default=None)
        revisit = winner is not None and winner != page
        wanted.add((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if revisit else "response", winner if revisit else None))
    assert found == wanted


def test_small_payloads_are_all_responses(spark, tmp_path):
    from brewline.llm.warc import read_archives

    pages = spark.createDataFrame([(1, "ab", None), (2, "ab", None), (3, "abc", None), (4, "abc", None)], "page_id long, html string, url string")
    folder = f"file://{tmp_path}/archives"
    found = {r.page_id: r.refers_to for r in read_archives(write_archives(pages, folder, least_bytes=3), folder).collect()}
    assert found == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark):
    assert archive_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []


def test_damage_is_found():
    record = build_record(1, "http://a/", b"body", None, False)
    assert parse_record(record)[:2] == (1, 4)
    for bad in (record[:-1], record.replace(b"body", b"tody"), record.replace(b"WARC-Date", b"X-Date"), b"no header"):
        with pytest.raises(ValueError):
            parse_record(bad)
    archive = io.BytesIO()
    write_dictionary(archive, b"")
    archive.write(zstandard.compress(record) + zstandard.compress(record))
    assert list(read_records(io.BytesIO(archive.getvalue()))) == [record, record]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(archive.getvalue()[:-3])))
