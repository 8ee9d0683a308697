"""Zstandard-compressed WARC archives: a writer and a reader for web pages.

An archive starts with a skippable frame that holds its compression dictionary;
each record after it is one frame of its own, so a record can be read alone and
small records still compress well.  Pages with equal payloads are stored once,
as a ``response``; the others are ``revisit`` records that refer to it.

Archives are written and read through ``pyarrow.fs``, so the folder can be on any
store it knows (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.llm.components import saved
from brewline.session import new_folder

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
SAMPLE_BYTES = 4_000_000
ARCHIVE_BYTES = 256 << 20
DATE = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

_ID = re.compile(r"<urn:page:(-?\d+|none)>")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    if not (found := _ID.fullmatch(name)):
        raise ValueError(f"not a page record: {name!r}")
    return None if found[1] == "none" else int(found[1])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A response record with the payload, or a revisit record with only its HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _name(page_id)),
        ("WARC-Date", DATE),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url)))
    if revisit:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _name(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if line)
    return {k.decode().strip().lower(): v.decode("utf-8", "surrogatepass").strip() for k, _, v in pairs}


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None, str | None]:
    """The columns of ``READ_SCHEMA``; raises ValueError where headers, lengths or digests don't hold."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise ValueError(f"header without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes; its header says {length}")
    http, found, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("the payload doesn't fit its length or digest")
    refers_to = _page(fields["warc-refers-to"]) if kind == "revisit" else None
    return _page(fields["warc-record-id"]), size, digest, kind, refers_to, fields.get("warc-target-uri")


def write_dictionary(out, dictionary: bytes) -> None:
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)


def read_records(source) -> Iterator[bytes]:
    """The records of an archive one by one; memory stays at one record and a read buffer."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive has no dictionary frame")
    dictionary = source.read(size)
    if len(dictionary) != size:
        raise ValueError("the dictionary frame is cut short")
    if dictionary[:4] == struct.pack("<I", 0xFD2FB528):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    left = b""
    while left or (left := source.read(1 << 20)):
        frame, record = reader.decompressobj(), io.BytesIO()
        while not frame.eof:
            if not left and not (left := source.read(1 << 20)):
                raise ValueError("the last record is cut short")
            record.write(frame.decompress(left))
            left = frame.unused_data if frame.eof else b""
        yield record.getvalue()


def _write(batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes) -> Iterator[pa.RecordBatch]:
    """Write this task's pages and return the archives' names.

    Names are new for every attempt, and only those of the attempt that
    succeeds are ever read, so a task can be repeated at any time.
    """
    store, path = pa.fs.FileSystem.from_uri(folder)
    writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    out, name, names = None, "", []
    for batch in batches:
        for page_id, url, payload, winner in zip(*(c.to_pylist() for c in batch.columns)):
            if out is None or out.tell() > ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                name = f"{uuid.uuid4().hex}.warc.zst"
                names.append(name)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
                write_dictionary(out, dictionary)
            revisit = winner is not None and winner != page_id
            out.write(writer.compress(build_record(page_id, url, payload, winner, revisit)))
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = pa.fs.FileSystem.from_uri(folder)
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    for batch in batches:
        for name in batch.column(0).to_pylist():
            rows = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                for record in read_records(source):
                    rows.append(parse_record(record))
                    if len(rows) == 5_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a bounded sample of pages; it only affects the archives' size."""
    rows = pages.where("html IS NOT NULL").select(F.substring("html", 1, 4096).alias("html")).limit(SAMPLE_BYTES // 4096).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.html.encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:  # too few pages to learn from
        return b""


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns the archives' names.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is the response and the others are revisits of it; rows that
    repeat that very page_id are responses too.  A null html is an empty payload.
    Rows without a page_id revisit the others of their group, or are responses if
    there are none.
    """
    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    pages = pages.select("page_id", "url", "html")
    body = F.coalesce("html", F.lit(""))
    digest = F.when(F.octet_length(body) >= least_bytes, F.unhex(F.sha1(body.cast("binary")))).alias("digest")
    repeated = pages.select("page_id", digest).where("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("winner"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.select("*", digest).join(repeated, "digest", "left").select("page_id", "url", body.cast("binary").alias("payload"), "winner")
    return saved(rows.mapInArrow(partial(_write, folder=folder, dictionary=train_dictionary(pages)), "archive string"), "archive-names")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the named archives in ``folder``, each checked; one task per archive."""
    tasks = max(1, archives.count())
    return archives.repartition(tasks).mapInArrow(partial(_read, folder=folder), READ_SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read them back."""
    folder = new_folder(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(pages, folder), folder).drop("url")
