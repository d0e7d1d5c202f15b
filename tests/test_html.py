"""Card splitting and field extraction on hand-written pages with decoys and broken markup."""

import pytest
from ledgerloom.sources.html_cards import cards_of_page, html_cards

CARD = """
<article>
  <a href="/topics/etl">etl</a> <a href="/acme/widget">widget</a>
  <p>Sign in to follow</p> <p>A small widget</p>
  <span itemprop="programmingLanguage">Go</span>
  <a href="/acme/widget/stargazers">1.2k</a>
  <relative-time datetime="2024-01-20T10:00:00Z">Jan 20</relative-time>
</article>
"""

# Made-up listing page for the test: decoy links in a script and a comment,
# navigation links, an unclosed card followed by a nested one, entity-encoded text.
PAGE = (
    "<html><head><script>var s = '<article><a href=\"/fake/repo\">x</a></article>';</script></head>"
    "<body><nav><a href='/marketplace/apps'>M</a></nav><!-- <article><a href='/hidden/r'>h</a></article> -->"
    "<main>" + CARD +
    "<article><a href='/acme/trending-ui'>t</a><a href='/sponsors/x'>s</a>"
    "<p>A <b>fast</b> tool &amp; more</p><a href='/sponsors/x/stargazers'>0</a>"
    "<a href='/sponsors/x/stargazers'>7</a><time datetime=''>Mar 3</time>"
    "<article class='inner'><a href='/collections/y'>c</a><p>Inner</p></article>"
    "</main></body></html>"
)


def test_fixture_card_fields():
    [(pos, links, paragraphs, languages, times)] = cards_of_page(CARD)
    assert pos == 0
    assert [l["href"] for l in links] == ["/topics/etl", "/acme/widget", "/acme/widget/stargazers"]
    assert paragraphs == ["Sign in to follow", "A small widget"]
    assert languages == ["Go"]
    assert times == [{"tag": "relative-time", "datetime": "2024-01-20T10:00:00Z", "text": "Jan 20"}]


def test_scripts_comments_and_nesting():
    cards = cards_of_page(PAGE)
    assert len(cards) == 3
    hrefs = [[l["href"] for l in c[1]] for c in cards]
    assert all("/fake/repo" not in h and "/hidden/r" not in h for h in hrefs)
    # The unclosed second card contains the third; the third is its own card too.
    assert "/collections/y" in hrefs[1] and hrefs[2] == ["/collections/y"]
    assert cards[1][2] == ["Afasttool & more", "Inner"]


@pytest.fixture()
def extracted(spark):
    pages = spark.createDataFrame(
        [(1, "https://repohub.example/explore", PAGE, "2024-03-08T01:00:00+00:00"),
         (2, "https://repohub.example/explore?page=2", CARD, "2024-03-08T02:00:00+00:00"),
         (3, "https://repohub.example/explore", "<p>no cards</p>", "2024-03-09T02:00:00+00:00")],
        "page_id long, url string, html string, fetched_at string",
    )
    return html_cards(pages), pages


def test_misnested_formatting_follows_the_standard():
    # Made-up fragments with mis-nested tags for the test.
    [(_, _, paragraphs, _, _)] = cards_of_page("<article><p>A <b>bold</p>tail</article>")
    assert paragraphs == ["Abold"]
    cards = cards_of_page("<article><a href='/a/b'>one<a href='/c/d'>two</a></article>")
    assert [(l["href"], l["text"]) for l in cards[0][1]] == [("/a/b", "one"), ("/c/d", "two")]
    # A link closed while a paragraph inside it is open: the paragraph moves out
    # of the link and gets its own copy of it (adoption agency).
    cards = cards_of_page("<article><a href='/x/y'>go<p>in</a>out</p></article>")
    assert [(l["href"], l["text"]) for l in cards[0][1]] == [("/x/y", "go"), ("/x/y", "in")]
    assert cards[0][2] == ["inout"]
