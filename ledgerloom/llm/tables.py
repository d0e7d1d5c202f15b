"""Intermediate tables that survive lost executors, and tasks that leave little memory behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.session import shared_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once to the cluster's shared folder and read them from there.

    Later steps then don't repeat the work, and a lost executor costs only its unfinished tasks.
    Shuffle files behind the rows go as soon as these are written, so disks hold those of one step only.
    """
    path = shared_dir(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    usual = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_heap() -> None:
    """Return freed memory of the C library's heap to the system, where that library (glibc) can do so."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A ``mapInArrow`` step that returns unused memory at its end, as its worker may wait long for the next task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        give_back_heap()

    return run
