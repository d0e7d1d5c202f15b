"""Candidate neighbours from sorted MinHash labels, shared by the document and line operators.

Each tree labels all items by consecutive minima, as a prefix trie does. The items that share a
prefix of a fixed depth form a node, and every two items of a node are compared. Nodes are known by
a hash of their prefix, and the items are ordered by it and dealt out by range. Small nodes give
their pairs at once. Crowded ones are compared block by block in separate tasks, which return links
that join the same items as all their pairs would, so rows don't grow with the square of a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import frugal, saved

NODE_ITEMS = 16  # a node with more items is crowded
BLOCK_ITEMS = 1024
LABEL_VALUE = np.dtype(">u2")  # big-endian, so that bytes sort as the values do


def match_depth(trees: int, depth: int, similarity: float, recall: float) -> int:
    """The longest prefix at which items of this similarity still meet with the target recall.

    Items of similarity s share a prefix of d minima in one tree with probability s**d.
    """
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def fixed_binary(values: np.ndarray) -> pa.Array:
    """The rows of a 2-d array as binary values."""
    n, width = values.shape[0], values.shape[1] * values.dtype.itemsize
    offsets = np.arange(n + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def binary_rows(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """The inverse of ``fixed_binary``, for a column that isn't empty."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(dtype).reshape(len(column), -1)


def tree_nodes(items: DataFrame, trees: int, length: int, depth: int) -> DataFrame:
    """``node`` and ``id`` of every item in each tree; a tree has ``length`` minima of the signature, its nodes ``depth``."""
    width = LABEL_VALUE.itemsize
    prefix = lambda tree: F.substring("signature", tree * length * width + 1, depth * width)
    return items.select(F.explode(F.array(*(F.xxhash64(F.lit(t), prefix(t)) for t in range(trees)))).alias("node"), "id")


def node_members(nodes: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of small nodes, and the members ``a`` of each crowded ``node``.

    Takes the rows of ``tree_nodes``. A node at the edge of a task may go on in the next one, so it
    counts as crowded. Rows may repeat.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, ids, crowd = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                nodes = np.concatenate([nodes, np.asarray(batch.column("node"))])
                ids = np.concatenate([ids, np.asarray(batch.column("id"))])
            elif batch is not None or not len(ids):
                continue
            starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            crowded = sizes > NODE_ITEMS
            crowded[0] |= crowd is None or nodes[0] == crowd
            crowded[-1] |= batch is None
            stop = len(ids) if crowded[-1] else starts[-1]
            crowd = nodes[stop - 1] if stop else crowd

            node, full = nodes[:stop], np.repeat(crowded, sizes)[:stop]
            pairs = [np.zeros((2, 0), np.int64)]
            for step in range(1, NODE_ITEMS):
                same = (node[step:] == node[:-step]) & ~full[step:]
                if not same.any():
                    break
                pairs.append(np.sort(np.stack([ids[: stop - step][same], ids[step:stop][same]]), axis=0))
            a, b = np.concatenate(pairs, axis=1)
            a, b = a[a != b], b[a != b]
            none = lambda n: pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none(len(a))], names=["a", "b", "node"])
            if full.any():
                members = [pa.array(ids[:stop][full]), none(int(full.sum())), pa.array(node[full])]
                yield pa.RecordBatch.from_arrays(members, names=["a", "b", "node"])
            nodes, ids = nodes[stop:], ids[stop:]

    ordered = nodes.repartitionByRange("node", "id").sortWithinPartitions("node")
    return ordered.mapInArrow(frugal(match), "a long, b long, node long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Ids, sides and signatures of each task's rows, which follow each other."""
    held: list[tuple[np.ndarray, ...]] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        tasks, ids, sides = (np.asarray(batch.column(k)) for k in ("task", "id", "side"))
        minima = binary_rows(batch.column("signature"), LABEL_VALUE).astype(np.uint16)
        cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if held and tasks[low] != last:
                yield [np.concatenate(x) for x in zip(*held, strict=True)]
                held = []
            held.append((ids[low:high], sides[low:high], minima[low:high]))
            last = tasks[low]
    if held:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def spanning_links(alike: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect the same ids as all true entries of a matrix of left and right ids."""
    waiting = alike.any(axis=1)
    found = [np.zeros((2, 0), np.int64)]
    for first in range(len(left)):
        if not waiting[first]:
            continue
        waiting[first] = False
        rows, reached, joined = np.array([first]), np.zeros(len(right), dtype=bool), []
        while len(rows):
            new = alike[rows].any(axis=0) & ~reached
            reached |= new
            rows = np.flatnonzero(waiting & alike[:, new].any(axis=1))
            waiting[rows] = False
            joined.append(left[rows])
        others = np.concatenate([*joined, right[reached]])
        others = others[others != left[first]]
        found.append(np.stack([np.full(len(others), left[first]), others]))
    a, b = np.concatenate(found, axis=1)
    return a, b


def look_alikes(items: DataFrame, trees: int, length: int, depth: int, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all items that share a node and whose signatures look alike.

    Takes distinct ``id`` and their ``signature`` of ``trees`` times ``length`` minima; nodes share the first ``depth``
    of a tree's. ``similarity`` is the least share of equal minima.
    """

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (binary_rows(batch.column(k), LABEL_VALUE) for k in ("sig_a", "sig_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= similarity))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sides, minima in _blocks(batches):
            left, right = sides <= 0, sides >= 0
            equal = np.zeros((left.sum(), right.sum()), dtype=np.uint16)
            for x in minima.T:
                equal += x[left][:, None] == x[right]
            a, b = spanning_links(equal >= similarity * minima.shape[1], ids[left], ids[right])
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    found = saved(node_members(tree_nodes(items, trees, length, depth)), "nodes")
    side = lambda k: items.select(F.col("id").alias(k), F.col("signature").alias(f"sig_{k}"))
    pairs = found.filter("node IS NULL").select("a", "b").distinct()
    near = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(frugal(compare_pairs), "a long, b long")

    crowds = found.filter("node IS NOT NULL").select("node", F.col("a").alias("id")).distinct()
    sizes = crowds.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_ITEMS).cast("int").alias("n")).filter("n > 1")
    members = crowds.join(F.broadcast(sizes), "node", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    spread = members.join(items, "id").withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    dealt = spread.select(
        F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "id", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"), "signature",
    ).repartition("task").sortWithinPartitions("task")
    return near.union(dealt.mapInArrow(frugal(compare_blocks), "a long, b long"))
