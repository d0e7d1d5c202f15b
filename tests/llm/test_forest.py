import numpy as np

from ledgerloom.llm.forest import LABEL_VALUE, look_alikes, spanning_links


def test_all_items_of_a_crowded_node_are_compared(spark):
    """Every item shares each tree's first three minima; only partners share most of the others."""
    rng = np.random.default_rng(3)
    n, trees, length = 2400, 12, 8
    minima = rng.integers(0, 2**16, (n, trees, length))
    minima[:, :, :3] = minima[0, :, :3]
    minima[n // 2 :, :, 4:] = minima[: n // 2, :, 4:]
    rows = [(i, bytearray(x.astype(LABEL_VALUE).tobytes())) for i, x in enumerate(minima)]
    items = spark.createDataFrame(rows, "id long, signature binary").repartition(4)
    found = {(min(r), max(r)) for r in look_alikes(items, trees, length, 3, 0.637).collect()}
    assert found == {(i, i + n // 2) for i in range(n // 2)}


def test_spanning_links_join_what_the_matrix_joins():
    alike = np.array([[1, 0, 0, 0], [0, 1, 0, 1], [0, 0, 0, 0], [0, 0, 0, 1]], dtype=bool)
    a, b = spanning_links(alike, np.array([1, 2, 3, 4]), np.array([1, 5, 6, 7]))
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(2, 4), (2, 5), (2, 7)]
