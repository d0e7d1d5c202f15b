import numpy as np

from ledgerloom.llm import components


def plain_roots(links):
    root = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def some_links():
    rng = np.random.default_rng(5)
    path = [(i, i + 1) for i in range(100, 160)]
    return path + [(900, int(x)) for x in rng.integers(901, 999, 50)] + [tuple(map(int, x)) for x in rng.integers(0, 99, (60, 2))]


def test_components_by_one_task_and_by_star_steps(spark, monkeypatch):
    links = some_links()
    df = spark.createDataFrame([*links, *links], "a long, b long").repartition(6)
    assert dict(map(tuple, components.connected(df).collect())) == plain_roots(links)
    monkeypatch.setattr(components, "ONE_TASK_LINKS", 20)
    monkeypatch.setattr(components, "PIECE_LINKS", 10)
    assert dict(map(tuple, components.connected(df).collect())) == plain_roots(links)


def test_no_links(spark):
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0
