import re
from collections import Counter, defaultdict

import numpy as np

from ledgerloom.llm import source_divergence as audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, lang string, source string, text string, term string, rank int"


def brute_force(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text, *_ in rows:
        lang, source, terms = lang or "", source or "", [t.translate(lower) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        sources[lang].add(source)
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in names - {s}]
            terms = [(every[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_equals_brute_force_over_uneven_sources(spark):
    rng = np.random.default_rng(5)
    words = ["the", "The", "THE", "été", "İx", "don't", "a1b", "naïve", " ", "语言", "x_y", "end.", "kelvinK", "\x85z"]
    rows = []
    for i in range(400):
        weights = rng.dirichlet(np.ones(len(words)) * 0.4)
        source = "hot" if i % 3 else f"s{i % 7}"
        rows.append((i, "en" if i % 4 else "fr", source, " ".join(rng.choice(words, rng.integers(0, 60), p=weights)), "x", 1))
    rows += [(900, None, None, None, None, None), (901, "en", None, "", None, None), (902, None, "b", "rare words", "", 2)]
    rows += [rows[5]] * 20
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = audit.source_divergence(docs, least_documents=12, top_terms=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    want = brute_force(rows, 12, 4)
    assert sorted(map(tuple, got.collect())) == want
    assert ("", "", "pair", "b", 0, 1) in want


def test_long_texts_and_full_buffers_change_nothing(spark, monkeypatch):
    text = "Ab cd é " * 5000 + "q" * 3000
    whole = audit.document_terms(text.encode())
    monkeypatch.setattr(audit, "PIECE_BYTES", 1000)
    assert audit.document_terms(text.encode()) == whole == {b"ab": 5000, b"cd": 5000, "é".encode(): 5000, b"q" * 3000: 1}


def test_shares_stay_exact_for_counts_beyond_a_double(spark):
    count, total, terms = 2**62 + 1, 2**62 + 12345, 7
    row = spark.range(1).select(audit._share(*(audit.F.lit(x) for x in (count, total, terms)))).first()
    assert row[0] == 1 + 10**9 * (count + 5) // (total + 35)


def test_no_documents_no_rows(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
