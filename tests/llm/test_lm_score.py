import math
import re
import zlib
from collections import Counter

import numpy as np

from ledgerloom.llm import gru, lm_score


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    model = gru.ClassGRU(rng.integers(1, 50, gru.FREQUENT + gru.TAILS).astype(float))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    tokens = rng.integers(0, gru.FREQUENT + gru.TAILS, (6, 3))
    last, h = rng.random((6, 3)) < 0.2, rng.normal(size=(3, gru.STATE))
    grad, _, _ = model.window_gradient(h, tokens, last)
    for name in model.p:
        at = np.unravel_index(np.abs(grad[name]).argmax(), grad[name].shape)
        values = []
        for change in (1e-5, -2e-5):
            model.p[name][at] += change
            values.append(-model.window_gradient(h, tokens, last)[2])
        model.p[name][at] += 1e-5
        assert math.isclose((values[0] - values[1]) / 2e-5, grad[name][at], rel_tol=1e-4)


def test_base_is_exact_and_model_beats_it_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "TABLE_WORDS", 60)
    rng = np.random.default_rng(3)
    texts = {i: " ".join(f"{'ab'[i % 2]}{x}" for x in rng.zipf(1.6, 80) if x < 500) for i in range(800)}
    texts |= {900: None, 901: "", 902: "Never seen WORDS", 903: "A1 a1\x0bA1\n"}
    rows = [(i, t, 1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a1 zz", 1)], "doc_id long, text string, n long").repartition(4)
    got = lm_score.score_documents(docs).collect()
    assert len(got) == len(rows) + 2
    tokens = lambda t: [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["<end>"]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t, _ in [*rows, rows[0], (None, "a1 zz", 1)] if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for r in got:
        words = tokens(texts.get(r.doc_id, "a1 zz"))
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words)
    new = [r for r in got if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_end_counts_where_it_is_rare_and_every_text_is_learned_from(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "TABLE_WORDS", 4)
    rows = [(i, "a b c d e f " * 40) for i in (0, 2, 4)] + [(7, "a b")]
    got = {r.doc_id: r for r in lm_score.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].n_known == got[0].n_tokens == 241 and got[7].n_known == 3
    n = got[0].train_tokens
    ends = sum(not r.held_out for r in got.values())
    counts = [sum(t.split().count(w) for i, t in rows if not got[i].held_out) for w in "ab"]
    want = sum(math.log10((c + 0.5) / (n + 0.5 * 8)) for c in [*counts, ends])
    assert math.isclose(got[7].base_score, want, rel_tol=1e-9)


def test_empty_table(spark):
    assert lm_score.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
