"""Extract the main text of web pages with boosted trees over the elements of the page.

Every block element gets features of its subtree (text, links, density), its attributes, its depth
and its siblings. The model says how likely it belongs to the article. Elements are then decided
together: an element can only be kept inside kept ones, so the most likely consistent choice for
the whole page is found from the leaves upwards.

The model is fitted on ``TRAINING_PAGES`` generated pages (see ``html_layouts``).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.boosting import BoostedTrees
from ledgerloom.llm.html_layouts import MARK, layout_page
from ledgerloom.llm.text_arrays import text_slices
from ledgerloom.sources.html_cards import Node, TreeBuilder
from ledgerloom.sources.tables import read_table

TRAINING_PAGES = 1200
PAGES_AT_ONCE = 64
DROP_COST = 0.5  # log odds that speak against dropping a block from within a kept one

SKIPPED = {
    "head", "script", "style", "noscript", "template", "textarea", "select", "button", "iframe", "svg",
    "object", "canvas", "audio", "video", "input", "title",
}
BLOCKS = (
    "body div section article main aside header footer nav form ul ol li dl dt dd p h1 h2 h3 h4 h5 h6 blockquote"
    " pre figure figcaption table tr td th caption thead tbody tfoot address details summary fieldset label hr ins"
).split()
CELLS = {"td", "th", "thead", "tbody", "tfoot", "ins", "label"}  # their text runs on within the block around them
TOKENS = (
    "nav navbar navigation menu breadcrumb breadcrumbs toc pagination pager",
    "header masthead topbar",
    "footer colophon copyright legal",
    "sidebar widget related recommended popular trending aside",
    "notice cookie consent alert popup modal disclaimer gdpr warning overlay",
    "ad ads advert advertisement sponsored promo banner adsense",
    "comment comments reply replies responses discussion disqus",
    "newsletter subscribe signup search login form",
    "share social toolbar buttons follow",
    "content article post entry story text main body",
)
GROUP = {word: k for k, words in enumerate(TOKENS) for word in words.split()}
# Yes-or-no features of a block, numbered: its attribute words, what lies around it, element names.
TRAITS = {
    trait: i
    for i, trait in enumerate(
        [(kind, k) for kind in ("word", "around") for k in range(len(TOKENS))]
        + [("tag", t) for t in BLOCKS] + [("around", t) for t in BLOCKS[1:10]] + [("parent", t) for t in BLOCKS[:10]]
    )
}


class Block:
    """A block element with what its subtree holds."""

    __slots__ = ("node", "parent", "inside", "depth", "chars", "links", "stops", "before", "groups", "around", "runs")

    def __init__(self, node: Node, parent: Block | None, before: int) -> None:
        self.node, self.parent, self.before = node, parent, before
        self.inside: list[Block] = []
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.links = self.stops = self.runs = 0
        names = " ".join(node.attrs.get(k) or "" for k in ("class", "id", "role")).lower()
        self.groups = {GROUP[x] for x in re.findall(r"[a-z]+", names) if x in GROUP} if names.strip() else set()
        self.around = parent.around | parent.groups | {parent.node.tag} if parent else set()


def read_page(html: str | None) -> tuple[list[Block], list[tuple[Block, str]]]:
    """The block elements in page order, and the texts between their edges with their blocks."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    top = Block(builder.root, None, 0)
    blocks, texts, run = [top], [], []
    seen = 0

    def close(block: Block) -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            texts.append((block, text))

    # Steps: a node with the block around it and whether it is in a link, or a block to leave.
    todo: list[tuple] = [(builder.root, top, False)]
    while todo:
        node, block, linked = todo.pop()
        if node is None:
            close(block) if block.node.tag not in CELLS else run.append(" ")
            continue
        if isinstance(node, str):
            run.append(node)
            size = len(node) - node.count(" ")
            seen += size
            block.chars += size
            block.links += size if linked else 0
            block.stops += node.count(". ") + node.count(", ") + node.endswith((".", "!", "?"))
            block.runs += size > 0
            continue
        if node.tag in SKIPPED:
            continue
        if node.tag == "br":
            run.append(" ")
        if node.tag in BLOCKS:
            close(block) if node.tag not in CELLS else run.append(" ")
            inner = Block(node, block, seen)
            block.inside.append(inner)
            blocks.append(inner)
            todo.append((None, inner, False))
            block = inner
        todo.extend((child, block, linked or node.tag == "a") for child in reversed(node.children))
    close(top)
    for block in reversed(blocks[1:]):
        for k in ("chars", "links", "stops", "runs"):
            setattr(block.parent, k, getattr(block.parent, k) + getattr(block, k))
    return blocks, texts


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: subtree, place, siblings, attribute words and element names."""
    page = max(1, blocks[0].chars)
    numbers, rows, columns = [], [], []
    tags = {id(b): Counter(x.node.tag for x in b.inside) for b in blocks if b.inside}
    for i, b in enumerate(blocks):
        up = b.parent or b
        siblings = up.inside or [b]
        alike = tags[id(up)][b.node.tag] if b.parent else 1
        size, around = max(1, b.chars), max(1, up.chars)
        numbers.append((
            b.chars + 1, size / max(1, b.runs), up.chars + 1, b.links / size, b.stops / size, b.chars / page,
            b.chars / around, up.links / around, b.depth, b.before / page, len(b.inside), alike, len(siblings),
            up.chars / page, up.stops / around, up.before / page,
        ))
        traits = [("word", k) for k in b.groups] + [("around", k) for k in b.around]
        marks = [TRAITS[x] for x in (*traits, ("tag", b.node.tag), ("parent", up.node.tag)) if x in TRAITS]
        rows += [i] * len(marks)
        columns += marks
    known = np.array(numbers)
    known[:, :3] = np.log(known[:, :3])
    table = np.zeros((len(blocks), known.shape[1] + len(TRAITS)), dtype=np.float32)
    table[:, : known.shape[1]] = known
    table[rows, np.array(columns, dtype=int) + known.shape[1]] = 1
    return table


def choose(blocks: list[Block], likely: np.ndarray) -> set[int]:
    """The most likely set of kept blocks in which every kept block lies in kept ones."""
    p = np.clip(likely, 1e-4, 1 - 1e-4)
    number = {id(b): i for i, b in enumerate(blocks)}
    drop, keep = np.log(1 - p), np.log(p)
    for i in range(len(blocks) - 1, 0, -1):  # inner blocks come after the ones around them
        up = number[id(blocks[i].parent)]
        drop[up] += drop[i]
        keep[up] += max(drop[i] - DROP_COST, keep[i])
    kept = {0}
    for i in range(1, len(blocks)):
        if number[id(blocks[i].parent)] in kept and keep[i] > drop[i] - DROP_COST:
            kept.add(i)
    return {id(blocks[i]) for i in kept}


@cache
def content_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """The model, fitted once in each process that asks for it."""
    x, y = [], []
    for seed in range(pages):
        blocks, _ = read_page(layout_page(seed))
        marked = [(i, b.node.attrs[MARK] == "1") for i, b in enumerate(blocks) if MARK in b.node.attrs]
        x.append(features(blocks)[[i for i, _ in marked]])
        y += [keep for _, keep in marked]
    return BoostedTrees().fit(np.concatenate(x), np.array(y, dtype=float))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page, its blocks separated by an empty line."""
    read = [read_page(html) for html in pages]
    tables = [features(blocks) for blocks, _ in read]
    likely = model.predict(np.concatenate(tables))
    out, at = [], 0
    for (blocks, texts), table in zip(read, tables, strict=True):
        part = likely[at : at + len(table)]
        part[[i for i, b in enumerate(blocks) if b.node.tag in ("#document", "body")]] = 1
        kept = choose(blocks, part)
        at += len(table)
        out.append("\n\n".join(text for block, text in texts if id(block) in kept))
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page; other columns are ignored.

    A null or empty page, and one without an article, gives an empty text. Repeated rows are each
    extracted. Text outside any element counts as part of the page's body.
    """
    model = pages.sparkSession.sparkContext.broadcast(content_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                for at in range(0, len(part), PAGES_AT_ONCE):
                    rows = part.slice(at, PAGES_AT_ONCE)
                    texts = main_texts(rows.column("html").to_pylist(), model.value)
                    columns = [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    schema = "page_id long, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def run_html_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
