import numpy as np
import pytest

from ledgerloom.llm import group_links


def made_sets():
    """Groups of one to forty sets; some differ from their neighbour in a few hashes, and one set is empty."""
    rng = np.random.default_rng(5)
    rows, n = [], 0
    for group, size in enumerate([1, 2, 3, 5, 16, 17, 40]):
        base = set(range(100))  # the same hashes in all groups
        for _ in range(size):
            base = {x if rng.random() < 0.93 else int(rng.integers(100, 2**60)) for x in base}
            rows.append((group, n, int(rng.integers(1, 4)), base if n != 4 else set()))
            n += 1
    return rows


@pytest.mark.parametrize("blocks", [1, 3])
def test_equal_to_comparing_every_two_members(spark, blocks):
    rows = made_sets()
    frame = [(g, i, c, blocks, bytearray(np.array(sorted(s), np.uint64).tobytes())) for g, i, c, s in rows]
    items = spark.createDataFrame(frame, "root long, id long, copies long, blocks int, shingles binary").repartition(3)
    found = group_links.compare_groups(items, 0.8).collect()

    links, near = {i: 0 for _, i, _, _ in rows}, {i: {i} for _, i, _, _ in rows}
    for g, i, _, s in rows:
        for h, j, copies, t in rows:
            if g == h and i != j and s | t and len(s & t) >= 0.8 * len(s | t):
                links[i] += copies
                near[i].add(j)
    assert sum(links.values()) > 0
    got = {i: sum(r.links for r in found if r.id == i) for i in links}
    assert got == links

    def reached(step):
        out = {}
        for i in links:
            seen, new = set(), {i}
            while new:
                seen |= new
                new = set().union(*(step[x] for x in new)) - seen
            out[i] = min(seen)
        return out

    joined = {i: {i} for i in links}
    for r in found:
        joined[r.id].add(r.root)
        joined[r.root].add(r.id)
    assert reached(joined) == reached(near)


def test_groups_are_whole_however_rows_are_batched(spark):
    rows = made_sets()
    frame = [(g, i, c, 1, bytearray(np.array(sorted(s), np.uint64).tobytes())) for g, i, c, s in rows]
    items = spark.createDataFrame(frame, "root long, id long, copies long, blocks int, shingles binary")
    answer = lambda: sorted(map(tuple, group_links.compare_groups(items, 0.8).select("id", "links").collect()))
    usual = answer()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert answer() == usual
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
