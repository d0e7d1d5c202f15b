"""Connected components of a graph given as a table of links, by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import frugal, saved

ONE_TASK_LINKS = 2_000_000
PIECE_LINKS = 500_000


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the links, and the smallest id it is connected to."""
    ids, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat.reshape(2, -1)
    root = np.arange(len(ids))
    while True:
        x, y = root[left], root[right]
        if (x == y).all():
            return ids, ids[root]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a task's links by one from each id to its root, merging what it has as it grows."""
    a = b = np.zeros(0, dtype=np.int64)
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= PIECE_LINKS:
            a, b = _merged(a, b, waiting)
            waiting, held = [], 0
            if len(a) >= ONE_TASK_LINKS:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                a = b = np.zeros(0, dtype=np.int64)
    a, b = _merged(a, b, waiting)
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _merged(a: np.ndarray, b: np.ndarray, batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    columns = ([np.asarray(x.column(k)) for x in batches] for k in ("a", "b"))
    return roots(*(np.concatenate([old, *new]) for old, new in zip((a, b), columns, strict=True)))


def _star_step(links: DataFrame) -> DataFrame:
    """Link every neighbour of an id to the smallest id around it, first upwards, then downwards.

    Repeated, this turns each component into a star around its smallest id. Smallest ids come
    from partial aggregates, so an id with very many links doesn't gather them in one task.
    """
    both = links.union(links.select("b", "a")).filter("a != b")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.filter("a != b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a")
    return small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` for every id in the columns ``a`` and ``b`` (long, not null).

    ``root`` is the smallest id of the component. Each task first contracts its own links to a
    forest. When what is left fits one task's memory, one task finishes; otherwise star steps do,
    each saved to the shared folder, until a step changes nothing. No links give no rows.
    """
    left = saved(links.select("a", "b").mapInArrow(frugal(_contract), "a long, b long"), "links")
    before = None
    while left.count() > ONE_TASK_LINKS:
        left = saved(_star_step(left), "stars")
        now = left.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return left.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
    return left.coalesce(1).mapInArrow(frugal(_contract), "a long, b long").toDF("id", "root")
