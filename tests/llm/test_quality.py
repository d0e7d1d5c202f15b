import re
from collections import Counter

from ledgerloom.llm.quality import clean_documents, judge_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    """The same counts by plain loops."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 50 or 100 * len(covered) > 50 * len(words),
    }


PROSE = "\n".join(f"Boat{i} left harbour{i} with {i + 3} sailors before storm{i} reached the cape." for i in range(9))
MENU = "\n".join(" | ".join(f"item{i}x{k}" for k in range(12)) for i in range(9))
TEXTS = [
    None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x y x y x y x", PROSE, MENU,
    PROSE + "\n" + PROSE, "é\x0bü\x0cñ\r\nà  b c", "same line here\n" * 40, "a b " * 30_000,
    PROSE + "\nHome | About | News | Contact\nAll rights reserved.", "w " * 49, "*** ### $$$ " * 60,
]


def test_counts_match_plain_loops(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    got = judge_lines(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        want = counts(TEXTS[r.doc_id])
        assert {k: r[k] for k in want} == want, r.doc_id


def test_menus_and_notices_go_and_prose_stays(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)]
    kept = {r.doc_id: r for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert TEXTS.index(PROSE) in kept and TEXTS.index(MENU) not in kept
    mixed = kept[14]
    assert mixed.text == PROSE and mixed.n_chars == len(PROSE)


def test_lines_are_judged_by_what_they_say(spark):
    """Made-up lines, each alone in its text."""
    good = [
        "Sales rose 5%", "# Introduction", "### More on boats", "* Buy fresh milk", "AT&T won the case",
        "The senate passed a new privacy policy bill on Monday.", "Cookies are small files that a browser keeps for a site.",
        "El barco salió del puerto con nueve marineros antes de la tormenta.", "a wrapped sentence of more than eight words that\ngoes on in the next line.",
        "We studied how sites word their notices. " * 20 + "One said: this site uses cookies.",
    ]
    bad = [
        "a line that ends without a full stop and says nothing", "This site uses cookies.", "Read our privacy policy", "Privacy Policy",
        "Please enable JavaScript to view this page.", "buy### now$$$ cheap%%%", "Home | News | Sport | Contact", "Skip to content",
        "We use cookies. " + "By staying here you accept all cookies and agree to our terms. " * 9,
    ]
    rows = [(i, text) for i, text in enumerate(good + bad)]
    got = {r.doc_id: r.clean_text for r in judge_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(good))] == good
    assert [rows[i][1] for i in range(len(good), len(rows)) if got[i]] == []


def test_clashing_columns_come_back_unchanged(spark):
    names = ["_words", "_lines", "n_words", "kept", "clean_text", "document", "original", "clean"]
    docs = spark.createDataFrame([(1, PROSE, *names), (1, PROSE, *names)], ", ".join(["doc_id long", "text string", *(f"{x} string" for x in names)]))
    assert clean_documents(docs).collect() == docs.collect()


def test_empty_table(spark):
    assert judge_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
