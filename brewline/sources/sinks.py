"""Writers for text records."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that one task adds to a shared file.  As a multiple of any page or block size it
# keeps two hosts from writing the same page, which network file systems may mix up.
RANGE_BYTES = 64 << 20
BUFFER_BYTES = 1 << 20


def write_text_records(records: DataFrame, folder: str, shards: int = 1) -> str:
    """Write a one-column text DataFrame as UTF-8 lines into ``folder``, which must be new.

    With ``shards=1`` the folder receives exactly one data file; line order is
    not defined.  The write is all-or-nothing: files are staged and only a
    finished write publishes them (with a ``_SUCCESS`` marker), and an existing
    folder is never overwritten.

    On file systems mounted as ``file:`` many tasks write the single file, each
    a range of its bytes.  Other stores take a file from one writer only, so
    there, and for each of several shards, one task writes the file; raise
    ``shards`` for large outputs.  ``repartition`` (a shuffle) rather than
    ``coalesce`` keeps the upstream work parallel.
    """
    if len(records.columns) != 1:
        raise ValueError(f"expected one text column, got {records.columns}")
    path = _mounted_path(records.sparkSession, folder)
    # Spark's writer also states what is wrong with an existing folder or a column that isn't text.
    if shards == 1 and path and not os.path.exists(path) and isinstance(records.schema[0].dataType, T.StringType):
        _write_one_file(records, path)
    else:
        records.repartition(shards).write.mode("errorifexists").text(folder)
    return folder


def _mounted_path(spark: SparkSession, folder: str) -> str | None:
    # The plain path of a folder on a mounted file system; None on any other store.
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_one_file(records: DataFrame, path: str) -> None:
    """Stage the lines as compressed pieces, then let each task write one range of the file from them."""
    parent, name = os.path.split(path)
    staged = f"{parent}/_{name}-{uuid.uuid4().hex}"
    pieces, done = f"{staged}/pieces", f"{staged}/done"
    os.makedirs(pieces)
    os.makedirs(done)
    try:
        lines = records.toDF("line").select(F.concat(F.coalesce("line", F.lit("")), F.lit("\n")).cast("binary"))
        written = lines.mapInArrow(partial(_write_pieces, folder=pieces, most=RANGE_BYTES), "piece string, size long")
        ranges = _ranges([tuple(row) for row in written.collect()], RANGE_BYTES)
        file = f"{done}/part-00000-{uuid.uuid4()}.txt"
        tasks = records.sparkSession.sparkContext.parallelize(ranges, len(ranges))
        tasks.foreach(partial(_write_range, folder=pieces, file=file))
        open(f"{done}/_SUCCESS", "x").close()
        os.rename(done, path)
    finally:
        shutil.rmtree(staged)


def _write_pieces(batches: Iterator[pa.RecordBatch], folder: str, most: int) -> Iterator[pa.RecordBatch]:
    """Write this task's lines and return the pieces' names and the bytes of text in each.

    Names are new for every attempt, and only those of the attempt that
    succeeds are ever read, so a task can be repeated at any time.
    """
    out, names, sizes = None, [], []
    for batch in batches:
        if out is None or sizes[-1] >= most:
            if out is not None:
                out.close()
            names.append(uuid.uuid4().hex)
            sizes.append(0)
            out = pa.output_stream(f"{folder}/{names[-1]}", compression="zstd")
        text = b"".join(batch.column(0).to_pylist())
        out.write(text)
        sizes[-1] += len(text)
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["piece", "size"])


def _ranges(pieces: list[tuple[str, int]], length: int) -> list[tuple[int, list[tuple[str, int, int]]]]:
    """The joined pieces in ranges of ``length`` bytes: where each starts, and (piece, bytes to skip, bytes to take)."""
    ranges, at = [(0, [])], 0
    for piece, size in pieces:
        skip = 0
        while skip < size:
            if at == ranges[-1][0] + length:
                ranges.append((at, []))
            take = min(size - skip, ranges[-1][0] + length - at)
            ranges[-1][1].append((piece, skip, take))
            skip, at = skip + take, at + take
    return ranges


def _write_range(part: tuple[int, list[tuple[str, int, int]]], folder: str, file: str) -> None:
    """Write one range at its place; a repeated task writes the same bytes again."""
    start, pieces = part
    with open(os.open(file, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
        out.seek(start)
        for piece, skip, take in pieces:
            with pa.input_stream(f"{folder}/{piece}", compression="zstd") as source:
                while skip or take:
                    text = source.read(min(skip or take, BUFFER_BYTES))
                    if not text:
                        raise EOFError(f"piece {piece} is cut short")
                    if skip:
                        skip -= len(text)
                    else:
                        take -= out.write(text)
