import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import decontaminate as dc


def edited(rng, text, edits):
    """The text with this many random single-character edits."""
    chars = list(text)
    for _ in range(edits):
        at = int(rng.integers(0, len(chars)))
        kind = rng.integers(0, 3)
        chars[at : at + (kind != 0)] = [] if kind == 1 else ["#"]
    return "".join(chars)


@pytest.fixture(scope="module")
def made():
    """Made-up items and documents: passages whole, partial, edited, and near misses."""
    rng = np.random.default_rng(8)
    prose = lambda n: " ".join("".join(rng.choice(list("abdeiklmnorstuéß"), rng.integers(2, 9))) for _ in range(n))
    items = {i: prose(40) for i in range(12)} | {50: prose(60)[:45], 51: "too short", 52: None, 53: "Nine whole old boats"}
    docs, want = {}, {}
    for d in range(60):
        item = d % 12
        part = {0: items[item], 1: items[item][30:112], 2: items[item][30:80], 3: edited(rng, items[item][20:105], 4)}[d % 4]
        docs[d] = prose(200) + " " + part.replace(" ", "\n", 3) + " " + prose(30)
        want[d] = set() if d % 4 == 2 else {item}
    docs |= {100: None, 101: "", 102: "".join(c.upper() if c.isascii() else c for c in items[50]), 103: "x" * 50_000, 104: items[0] + items[1], 105: prose(900),
             106: "We saw nine\nwhole old boats.", 107: "We saw nine whole cold boats."}
    return items, docs, want | {100: set(), 101: set(), 102: {50}, 103: set(), 104: {0, 1}, 105: set(), 106: {53}, 107: set()}


@pytest.mark.parametrize("block_chars", [4_000_000, 900])
def test_finds_planted_passages_only(spark, made, monkeypatch, block_chars):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block_chars)
    items, docs, want = made
    benchmark = spark.createDataFrame([*items.items(), (None, None)], "item_id long, text string")
    documents = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, score int")
    found = {d: set() for d in docs}
    for r in dc.benchmark_passages(documents, benchmark).collect():
        found[r.doc_id].add(r.item_id)
    assert found == want
    kept = dc.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, x in want.items() if not x}


def fewest_edits(stretch, text):
    """Edits that turn the stretch into some part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(stretch, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_equals_full_table():
    rng = np.random.default_rng(1)
    found = 0
    for _ in range(150):
        item, text = (rng.integers(0, 3, n).astype(np.uint32) for n in (25, 40))
        want = min(fewest_edits(item[a : a + 14], text) for a in range(12)) <= 3
        assert (dc.align(text, item, -25, 66, 14, 3) is not None) == want
        found += want
    assert 10 < found < 140


@pytest.mark.parametrize(("shared", "matches"), [(62, False), (74, False), (80, True)])
def test_a_passage_must_be_whole(shared, matches):
    """Made-up text around the first characters of a made-up item."""
    rng = np.random.default_rng(4)
    letters = lambda n, kinds: "".join(rng.choice(list(kinds), n))
    item = letters(200, "abcdefgh")
    text = letters(300, "rstuvw") + item[:shared] + letters(300, "rstuvw")
    assert bool(dc.find_passages(pa.array([text]), dc.ItemIndex.build([(1, item)]))) == matches


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a passage that is long enough to look for")], "item_id long, text string")
    assert dc.benchmark_passages(nothing, items).count() == 0
    assert dc.benchmark_passages(nothing.union(nothing), items.limit(0)).count() == 0
