"""Exact similarities of all members of candidate groups, block by block in separate tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import roots
from ledgerloom.llm.minhash import jaccard
from ledgerloom.llm.tables import frugal
from ledgerloom.llm.text_arrays import text_slices

FEW_ITEMS = 16  # groups of up to so many items are compared together
Batches = Iterator[pa.RecordBatch]


def _whole_groups(batches: Batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows in parts that hold every ``group``, ``low`` and ``high`` whole, and where in a part each of these starts."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            rest.append(batch)
        if not rest:
            return
        rows = pa.Table.from_batches(rest).combine_chunks()
        keys = np.stack([rows.column(k).to_numpy() for k in ("group", "low", "high")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        if batch is None:
            yield rows, starts
        elif len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
            rest = rows.slice(starts[-1]).to_batches()


def similar_pairs(groups: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every two sets of one group with at least this Jaccard similarity; each set holds a hash once."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    # Equal hashes of one group stay equal and come to lie side by side.
    keys = np.concatenate(sets) + groups.astype(np.uint64)[owners] * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    shared = [np.zeros(0, np.int64)]
    for step in range(1, len(keys)):
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        shared.append(owners[same] * len(sets) + owners[same + step])
    pairs, counts = np.unique(np.concatenate(shared), return_counts=True)
    a, b = np.divmod(pairs, len(sets))
    alike = (groups[a] == groups[b]) & (counts / (sizes[a] + sizes[b] - counts) >= similarity)
    return a[alike], b[alike]


def compare_groups(items: DataFrame, similarity: float, shingle_sets: Callable[[Batches], Batches] = iter) -> DataFrame:
    """``id``, a ``root`` it is linked to and the copies behind its ``links``, once per block compared.

    Takes one row per ``id``: the ``root`` of its group, its ``copies``, the number of ``blocks`` to
    deal the group into, and its distinct ``shingles`` as 64-bit values. Members of one group whose
    sets have at least the given Jaccard similarity are linked. Items may have other columns instead of
    ``shingles``, such as a short text; ``shingle_sets`` then adds these where the items are compared.
    """

    def compare(batches: Batches) -> Batches:
        parts = (part for batch in shingle_sets(batches) for part in text_slices(batch, "shingles"))
        for rows, starts in _whole_groups(parts):
            ids, copies, block, low, high = (rows.column(k).to_numpy() for k in ("id", "copies", "block", "low", "high"))
            sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
            stops = np.append(starts[1:], len(ids))
            few = (stops - starts <= FEW_ITEMS) & (low[starts] == high[starts])
            links, pairs = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]

            at = np.flatnonzero(np.repeat(few, stops - starts))
            if len(at):
                groups = np.repeat(np.arange(len(starts)), stops - starts)[at]
                a, b = (at[x] for x in similar_pairs(groups, [sets[k] for k in at], similarity))
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                pairs.append(np.stack([a, b]))
            for start, stop in zip(starts[~few], stops[~few], strict=True):
                linked = jaccard(sets[start:stop]) >= similarity
                np.fill_diagonal(linked, False)
                if low[start] != high[start]:
                    linked &= block[start:stop, None] != block[None, start:stop]
                links[start:stop] = linked @ copies[start:stop]
                pairs.append(np.stack(np.nonzero(linked)) + start)

            a, b = np.concatenate(pairs, axis=1)
            known, root = roots(np.concatenate([ids, ids[a]]), np.concatenate([ids, ids[b]]))
            columns = [pa.array(x) for x in (ids, root[np.searchsorted(known, ids)], links)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "root", "links"])

    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = items.withColumns({"block": own, "other": others}).withColumnRenamed("root", "group").drop("blocks")
    tasks = spread.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    dealt = tasks.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")
    return dealt.mapInArrow(frugal(compare), "id long, root long, links long")
