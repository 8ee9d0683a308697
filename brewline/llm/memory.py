"""Keeping the memory of executors low while Python tasks read long texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def free_unused() -> None:
    """Give memory that this process no longer uses back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def frees_memory(task: Callable) -> Callable:
    """A task over Arrow batches that gives its memory back when it ends.

    Python workers outlive their tasks, so what one of them leaves allocated is missing for
    all later stages on the executor.
    """

    @wraps(task)
    def run(*args, **options):
        try:
            yield from task(*args, **options)
        finally:
            free_unused()

    return run


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as they are, from now on handed to Python in batches of at most ``BATCH_BYTES``.

    The limit is a setting of the session; a lower one stays.  Executors hold each batch
    several times over: outside the heap, in the worker, and while it grows.
    """
    conf = texts.sparkSession.conf
    if int(str(conf.get(_SETTING)).lower().rstrip("b")) > BATCH_BYTES:
        conf.set(_SETTING, f"{BATCH_BYTES}b")
    return texts
