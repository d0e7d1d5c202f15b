import numpy as np

from ledgerloom.llm import html_content as hc
from ledgerloom.llm.boosting import BoostedTrees
from ledgerloom.llm.html_layouts import MARK, layout_page


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = BoostedTrees(40, 3).fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_held_out_pages():
    model, right, total = hc.content_model(), 0, 0
    for seed in range(10**6, 10**6 + 150):
        blocks, _ = hc.read_page(layout_page(seed))
        likely = model.predict(hc.features(blocks))
        likely[[i for i, b in enumerate(blocks) if b.node.tag in ("#document", "body")]] = 1
        kept = hc.choose(blocks, likely)
        marked = [b for b in blocks if MARK in b.node.attrs]
        right += all((b.node.attrs[MARK] == "1") == (id(b) in kept) for b in marked)
        total += 1
        assert all(b.parent is None or id(b.parent) in kept for b in blocks if id(b) in kept)
    assert right > 0.93 * total


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a>
</li></ul></nav><article><h1>Boats &amp; harbours</h1><p>The <b>old</b>
 harbour,&nbsp;with its boats, was quiet. Nobody came that day.<br>Then it rained.</p><p>On the next day, many came.
 They stayed for long.</p></article><footer>&copy; Town</footer></body></html>"""


def test_blocks_references_and_white_space(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (1, "u", PAGE, "x")]
    got = hc.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    want = "Boats & harbours\n\nThe old harbour, with its boats, was quiet. Nobody came that day. Then it rained.\n\n" \
        "On the next day, many came. They stayed for long."
    assert sorted((r.page_id, r.text, r.n_chars) for r in got) == [(1, want, len(want))] * 2 + [(2, "", 0), (3, "", 0)]


def test_an_article_shorter_than_its_footer():
    """Made-up pages with one line of text and much around it."""
    around = "Town paper and harbour news, written by the people of the town since the old days, with all their boats."
    for line in ("It rained.", "Closed today", "Nobody came to the harbour that day."):
        page = f"<body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><article><h1>{line}</h1><p>{line}</article>"
        assert hc.main_texts([f"{page}<footer>&copy; {around}</footer></body>"], hc.content_model()) == [f"{line}\n\n{line}"]


def test_equal_siblings_are_counted_by_element_name():
    blocks, _ = hc.read_page("<body>" + "<p>a</p>" * 70 + "<h2>b</h2></body>")
    alike = {b.node.tag: row[11] for b, row in zip(blocks, hc.features(blocks), strict=True)}
    assert (alike["p"], alike["h2"]) == (70, 1)
