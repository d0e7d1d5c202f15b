from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import best_fit_packing as packing
from ledgerloom.llm.bin_groups import best_fit, evolve, least_sequences
from ledgerloom.llm.token_ids import default_tokenizer


def threes(n, capacity, rng):
    """Pieces that fill n sequences exactly, three to each, which best fit alone doesn't find."""
    a = rng.integers(capacity * 26 // 100, capacity * 48 // 100, n)
    b = (capacity - a) * rng.integers(42, 50, n) // 100
    return np.concatenate([a, b, capacity - a - b])


def valid(assigned, sizes, capacity):
    return len(assigned) == len(sizes) and np.bincount(assigned, sizes).max() <= capacity


def test_evolution_saves_sequences_where_best_fit_wastes_them():
    saved = 0
    for seed in range(6):
        rng = np.random.default_rng(seed)
        sizes = threes(12, 4096, rng)
        greedy = int(best_fit(np.sort(sizes)[::-1].tolist(), 4096).max()) + 1
        population = evolve(sizes, 4096, [], 60, rng)
        assert all(valid(x, sizes, 4096) for x in population)
        assert 12 <= population[0].max() + 1 <= greedy
        saved += greedy - int(population[0].max()) - 1
    assert saved >= 3


def test_no_packing_beats_the_least_number():
    def fewest(sizes, rooms):  # every way to pack
        if not sizes:
            return len(rooms)
        tried = {r for r in rooms if r >= sizes[0]}
        ways = []
        for r in tried:
            rest = list(rooms)
            rest[rest.index(r)] -= sizes[0]
            ways.append(fewest(sizes[1:], rest))
        return min([*ways, fewest(sizes[1:], [*rooms, 12 - sizes[0]])])

    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes = rng.integers(1, 13, 6)
        assert least_sequences(sizes, 12) <= fewest(sizes.tolist(), [])


@pytest.mark.parametrize("instance_pieces", [1000, 12])
def test_every_document_is_packed_whole(spark, monkeypatch, instance_pieces):
    monkeypatch.setattr(packing, "INSTANCE_PIECES", instance_pieces)
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["lorem", "ipsum", "dolor", "xyz12"], n)) for n in rng.integers(10, 60, 90)]
    texts += [None, "", "long " * 300, "fits " * 99, "fits " * 100, texts[0]]
    rows = [(i if i != 5 else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    pieces = [r.asDict() for r in packing.pack_whole_documents(docs, default_tokenizer(), sequence_tokens=100).collect()]
    model, by_doc, by_sequence = Tokenizer.from_file(default_tokenizer()), defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for doc_id, text, _ in rows:
        want = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        parts = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [i for r in parts for i in np.frombuffer(r["ids"], "<u4").tolist()] == want
        assert [(r["piece"], r["start"]) for r in parts] == [(k, k * 100) for k in range(-(-len(want) // 100))]
        assert all(len(r["ids"]) == r["length"] * 4 for r in parts)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 100
    total = sum(r["length"] for r in pieces)
    assert len(by_sequence) <= total / 100 * 1.12 + 1


def test_no_documents_no_pieces(spark):
    assert packing.pack_whole_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
