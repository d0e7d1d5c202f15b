import numpy as np

from ledgerloom.llm import near_duplicates as nd


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    ids = sorted(texts)
    sets = {i: grams(texts[i]) for i in ids}
    links = {i: set() for i in ids}
    for i in ids:
        for j in ids:
            if i != j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i].add(j)
    group = {i: i for i in ids}
    for _ in ids:
        for i in ids:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    return {i: (group[i], len(links[i])) for i in ids}


def made_texts():
    """Made-up texts: copies, edited copies in a chain and around one text, and unrelated ones."""
    rng = np.random.default_rng(2)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 400, n)]
    texts = [" ".join(words(n)) for n in rng.integers(1, 200, 40)]
    base = words(120)
    for k in range(60):
        edited = list(base)
        edited[int(rng.integers(0, 120))] = f"new{k}"
        texts.append(" ".join(edited))
    chain = words(150)
    for k in range(10):
        texts.append(" ".join(chain[k * 6 :] + [f"c{x}" for x in range(k * 6)]))
    texts += [texts[3]] * 5 + [texts[50].upper()] * 4 + ["", None, " \n", "one two", "One  two\n"]
    order = rng.permutation(len(texts))
    return {int(i): texts[k] for k, i in enumerate(order)}


def test_groups_and_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", 16)
    texts = made_texts()
    rows = [(i, t, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, (None, "one two", "x")], "doc_id long, text string, root string").repartition(4)
    got = {r.doc_id: (r.group_id, r.n_links) for r in nd.near_duplicates(docs).collect()}
    assert got == brute_force(texts)
    kept = nd.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *(i for i, (g, _) in got.items() if i == g)}


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
