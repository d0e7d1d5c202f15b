import numpy as np

from ledgerloom.llm.fuzzy_lines import clean_repeated_lines, drop_repeated_lines


def shingles(line):
    line = line.lower()
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def brute_force(texts):
    """Each text without lines that are linked, however indirectly, to an earlier line."""
    lines = [(d, k, x) for d in sorted(texts) for k, x in enumerate((texts[d] or "").split("\n")) if any(map(str.isalnum, x))]
    fuzzy = [len(x.encode()) >= 20 for _, _, x in lines]
    sets = [shingles(x) for _, _, x in lines]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            near = fuzzy[i] and fuzzy[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
            if near or lines[i][2].lower() == lines[j][2].lower():
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    gone = {lines[i][:2] for i in range(len(lines)) if group[i] != i}
    return {
        d: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone)
        for d, t in texts.items()
    }


def made_texts():
    """Made-up texts whose lines repeat exactly, with small edits, or not at all."""
    rng = np.random.default_rng(4)
    line = lambda: " ".join(f"wört{x}" for x in rng.integers(0, 5000, 12))
    stock = [line() for _ in range(6)]
    texts = {0: None, 1: "", 2: "short\nSHORT\n\n}\n}\n", 3: "\n".join([stock[0]] * 3)}
    for d in range(4, 50):
        parts = [line() for _ in range(3)]
        parts.insert(int(rng.integers(0, 4)), stock[d % 6] if d % 3 else stock[d % 6].upper().replace("Ö", "ö"))
        parts.append(f"Printed on page {d} of the harbour chronicle, which is kept in the northern archive of the town")
        texts[d] = "\n".join(parts)
    return texts


def test_equal_to_brute_force(spark):
    texts = made_texts()
    rows = [(i, t, 0, "de") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, id string").repartition(4)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    want = brute_force(texts)
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_lines == (0 if texts[i] is None else texts[i].count("\n") + 1) for i, r in got.items())
    assert got[3].n_repeated == 2 and got[1].n_repeated == 0
    assert got[2].text == "short\n\n}\n}\n"


def test_rows_that_share_a_doc_id_keep_their_own_lines(spark):
    a, b = "the harbour froze in the first week", "a ship left port on the second day"
    rows = [(3, a, "x"), (5, a, "y"), (5, b, "z"), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _repeats string").repartition(3)
    got = sorted(map(tuple, drop_repeated_lines(docs).select("doc_id", "_repeats", "text").collect()))
    assert got == [(3, "x", a), (5, "y", ""), (5, "z", b), (6, None, None)]


def test_columns_stay_and_rows_without_id_too(spark):
    rows = [(None, "a line that is long enough", 3), (1, "a line that is long enough", 3), (1, "a line that is long enough", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    cleaned = clean_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert [r.n_chars for r in cleaned.collect()] == [26, 26, 26]
    assert clean_repeated_lines(docs.limit(0)).count() == 0


def test_near_copies_among_thousands_of_lines_of_one_template(spark):
    """Made-up lines that share two thirds of their text; every tenth has one near copy."""
    rng = np.random.default_rng(7)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    draw = lambda n: "".join(rng.choice(letters, n))
    template = draw(160)
    lines = [template + draw(40) for _ in range(4000)]
    copies = [x[:-10] + draw(10) for x in lines[::10]]
    rows = list(enumerate(lines + copies))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    gone = {r.doc_id for r in drop_repeated_lines(docs).filter("n_repeated > 0").collect()}
    assert not any(i < len(lines) for i in gone)
    assert len(gone) >= 0.99 * len(copies)
