"""Split stored HTML pages into article cards, on the executors.

Each page is tokenised with the standard library's ``html.parser`` (script and
style contents stay text, comments are dropped, character references are
decoded) and built into a tree following the HTML standard's "in body"
rules: implied ``</p>`` before block elements, end tags that close everything
opened inside them, stray end tags ignored, unclosed elements ending with their
parent or the document, reopened formatting elements and the adoption agency
algorithm for mis-nested ones. Every ``<article>``, nested ones included,
becomes one card row with its raw pieces; all field extraction after that is
Spark expressions.

The pages are processed with ``mapInPandas``: one Arrow batch of pages per call,
and memory bounded by the largest single page.
"""

from __future__ import annotations

import sys
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LINK = StructType([StructField("href", StringType()), StructField("text", StringType())])
TIME = StructType([
    StructField("tag", StringType()),
    StructField("datetime", StringType()),
    StructField("text", StringType()),
])
CARD_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("card_pos", IntegerType()),
    StructField("links", ArrayType(LINK)),
    StructField("paragraphs", ArrayType(StringType())),
    StructField("languages", ArrayType(StringType())),
    StructField("times", ArrayType(TIME)),
])

# Elements without content.
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr", "keygen",
}
# Start tags that close an open <p> first.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div",
    "dl", "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "main",
    "menu", "nav", "ol", "p", "pre", "listing", "search", "section", "summary", "table", "ul",
    "xmp", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dd", "dt", "plaintext",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that bound "in scope" lookups.
SCOPE_BOUNDARY = {"applet", "caption", "html", "table", "td", "th", "marquee", "object", "template"}
BUTTON_SCOPE_BOUNDARY = SCOPE_BOUNDARY | {"button"}
# Elements whose end tag may be implied by a later end tag.
IMPLIED_END = {"dd", "dt", "li", "optgroup", "option", "p", "rb", "rp", "rt", "rtc"}
FORMATTING = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}
# Elements an unmatched end tag may not cross.
SPECIAL = {
    "address", "applet", "area", "article", "aside", "base", "basefont", "bgsound", "blockquote",
    "body", "br", "button", "caption", "center", "col", "colgroup", "dd", "details", "dir", "div",
    "dl", "dt", "embed", "fieldset", "figcaption", "figure", "footer", "form", "frame", "frameset",
    "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "html", "iframe", "img",
    "input", "keygen", "li", "link", "listing", "main", "marquee", "menu", "meta", "nav",
    "noembed", "noframes", "noscript", "object", "ol", "p", "param", "plaintext", "pre", "script",
    "search", "section", "select", "source", "style", "summary", "table", "tbody", "td",
    "template", "textarea", "tfoot", "th", "thead", "title", "tr", "track", "ul", "wbr", "xmp",
}


# Elements whose content is text, not markup, though character references count in it.
TEXT_ONLY = {"textarea", "title"}
CELLS = {"td", "th"}
SECTIONS = {"tbody", "thead", "tfoot"}
# Open parts of a table that the start tag of another part ends.
ENDS_PARTS = {"td": CELLS, "th": CELLS, "tr": {"tr"}, "tbody": SECTIONS, "thead": SECTIONS, "tfoot": SECTIONS}
TABLE_BOUNDARY = {"table", "html", "template"}
CARDS_AT_ONCE = 500


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "outer_active")

    def __init__(self, tag, attrs):
        self.outer_active = None
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = None


def _append(parent, child):
    """Make ``child`` the last child of ``parent``, detaching it from any earlier parent."""
    if isinstance(child, Node):
        if child.parent is not None:
            siblings = child.parent.children
            for i, c in enumerate(siblings):
                if c is child:
                    del siblings[i]
                    break
        child.parent = parent
    parent.children.append(child)


def _index(items, node):
    for i, item in enumerate(items):
        if item is node:
            return i
    return -1


def _first_attrs(pairs):
    """Attribute map keeping the first of repeated names; a bare attribute is ``""``."""
    attrs = {}
    for key, value in pairs:
        if key not in attrs:
            attrs[key] = "" if value is None else value
    return attrs


# Start tags handled by the "in head" rules even inside the body; they never
# reopen formatting elements.
HEAD_TAGS = {"base", "basefont", "bgsound", "link", "meta", "noframes", "script", "style", "template", "title"}
# Documents have one html, head and body; repeated start tags add no element.
DOCUMENT_TAGS = {"html", "head", "body"}


class TreeBuilder(HTMLParser):
    """Builds an element tree following the HTML standard's "in body" rules.

    Covered: implied ``</p>`` before block elements, headings closing headings,
    list items, end tags closing whatever they contain, stray end tags ignored,
    the list of active formatting elements (reopened in front of later text
    and inline elements), and the adoption agency algorithm for mis-nested
    formatting end tags. In tables, an open cell, row or section ends where the
    next one starts. Forms and foreign content use no special insertion modes.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]
        self.active = []
        self.seen = set()

    # -- scope helpers
    def _in_scope(self, tag, boundary=SCOPE_BOUNDARY):
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in boundary:
                return False
        return False

    def _node_in_scope(self, target):
        for node in reversed(self.stack):
            if node is target:
                return True
            if node.tag in SCOPE_BOUNDARY:
                return False
        return False

    def _pop_until(self, tag):
        while len(self.stack) > 1:
            node = self.stack.pop()
            if node.outer_active is not None:  # formatting opened in a cell ends with it
                del self.active[node.outer_active:]
            if node.tag == tag:
                return

    def _close_table_part(self, tag):
        for node in reversed(self.stack):
            if node.tag in ENDS_PARTS[tag]:
                self._pop_until(node.tag)
                return
            if node.tag in TABLE_BOUNDARY:
                return

    def _close_p(self):
        if self._in_scope("p", BUTTON_SCOPE_BOUNDARY):
            self._pop_until("p")

    def _insert(self, tag, attrs, void=False):
        node = Node(tag, attrs)
        _append(self.stack[-1], node)
        if not void:
            self.stack.append(node)
        return node

    # -- active formatting elements
    def _reconstruct(self):
        if not self.active or _index(self.stack, self.active[-1]) >= 0:
            return
        i = len(self.active) - 1
        while i > 0 and _index(self.stack, self.active[i - 1]) < 0:
            i -= 1
        for j in range(i, len(self.active)):
            old = self.active[j]
            self.active[j] = self._insert(old.tag, dict(old.attrs))

    def _push_active(self, node):
        same = [e for e in self.active if e.tag == node.tag and e.attrs == node.attrs]
        if len(same) >= 3:
            del self.active[_index(self.active, same[0])]
        self.active.append(node)

    def _last_active(self, tag):
        for node in reversed(self.active):
            if node.tag == tag:
                return node
        return None

    def _adoption(self, tag):
        current = self.stack[-1]
        if current.tag == tag and _index(self.active, current) < 0:
            self.stack.pop()
            return
        for _ in range(8):
            fe = self._last_active(tag)
            if fe is None:
                self._other_end_tag(tag)
                return
            fe_pos = _index(self.stack, fe)
            if fe_pos < 0:
                del self.active[_index(self.active, fe)]
                return
            if not self._node_in_scope(fe):
                return
            furthest = next((n for n in self.stack[fe_pos + 1:] if n.tag in SPECIAL), None)
            if furthest is None:
                del self.stack[fe_pos:]
                del self.active[_index(self.active, fe)]
                return
            common = self.stack[fe_pos - 1]
            bookmark = _index(self.active, fe)
            last = furthest
            pos = _index(self.stack, furthest)
            inner = 0
            while True:
                inner += 1
                pos -= 1
                node = self.stack[pos]
                if node is fe:
                    break
                at = _index(self.active, node)
                if inner > 3 and at >= 0:
                    del self.active[at]
                    if at < bookmark:
                        bookmark -= 1
                    at = -1
                if at < 0:
                    del self.stack[pos]
                    continue
                clone = Node(node.tag, dict(node.attrs))
                self.active[at] = clone
                self.stack[pos] = clone
                if last is furthest:
                    bookmark = at + 1
                _append(clone, last)
                last = clone
            _append(common, last)
            clone = Node(fe.tag, dict(fe.attrs))
            for child in furthest.children:
                if isinstance(child, Node):
                    child.parent = clone
            clone.children, furthest.children = furthest.children, []
            _append(furthest, clone)
            at = _index(self.active, fe)
            del self.active[at]
            if at < bookmark:
                bookmark -= 1
            self.active.insert(bookmark, clone)
            del self.stack[_index(self.stack, fe)]
            self.stack.insert(_index(self.stack, furthest) + 1, clone)

    def _other_end_tag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                del self.stack[i:]
                return
            if node.tag in SPECIAL:
                return

    # -- tokens
    def handle_starttag(self, tag, attrs):
        attrs = _first_attrs(attrs)
        if tag in DOCUMENT_TAGS:
            if tag in self.seen:
                return
            self.seen.add(tag)
            if tag == "body" and any(n.tag == "head" for n in self.stack):
                self._pop_until("head")
            self._insert(tag, attrs)
            return
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if tag == "li":
            self._close_list_item({"li"})
        elif tag in ("dd", "dt"):
            self._close_list_item({"dd", "dt"})
        if tag == "a" and self._last_active("a") is not None:
            stale = self._last_active("a")
            self._adoption("a")
            at = _index(self.active, stale)
            if at >= 0:
                del self.active[at]
            at = _index(self.stack, stale)
            if at >= 0:
                del self.stack[at]
        if tag in ENDS_PARTS:
            self._close_table_part(tag)
        elif tag not in CLOSES_P and tag not in HEAD_TAGS:
            self._reconstruct()
        node = self._insert(tag, attrs, void=tag in VOID)
        if tag in CELLS:
            node.outer_active = len(self.active)
        if tag in TEXT_ONLY:
            self.set_cdata_mode(tag)
        if tag in FORMATTING:
            self._push_active(node)

    def _close_list_item(self, tags):
        for node in reversed(self.stack):
            if node.tag in tags:
                self._pop_until(node.tag)
                return
            if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                return

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # The slash ends an element in drawings and formulas alone; HTML elements stay open.
        if tag not in VOID and any(n.tag in ("svg", "math") for n in self.stack) and self.stack[-1].tag == tag:
            node = self.stack.pop()
            self.active = [n for n in self.active if n is not node]
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag == "p":
            if not self._in_scope("p", BUTTON_SCOPE_BOUNDARY):
                self._insert("p", {}, void=True)
                return
            self._pop_until("p")
            return
        if tag == "head" and any(n.tag == "head" for n in self.stack):
            self._pop_until("head")
            return
        if tag in VOID or tag in DOCUMENT_TAGS:
            return
        if tag in FORMATTING:
            self._adoption(tag)
            return
        if tag in SPECIAL:
            if self._in_scope(tag):
                self._pop_until(tag)
            return
        self._other_end_tag(tag)

    def handle_data(self, data):
        if self.stack[-1].tag in TEXT_ONLY:
            data = unescape(data)
        else:
            self._reconstruct()
        # Adjacent character data is one text node, even if the tokenizer splits it.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def element_text(node) -> str:
    """Descendant text nodes, each stripped, empty ones dropped, joined with no separator."""
    parts = []
    todo = [node]
    while todo:
        current = todo.pop()
        if isinstance(current, str):
            s = current.strip()
            if s:
                parts.append(s)
        else:
            todo.extend(reversed(current.children))
    return "".join(parts)


def _descendants(node):
    todo = list(reversed(node.children))
    while todo:
        current = todo.pop()
        if isinstance(current, Node):
            yield current
            todo.extend(reversed(current.children))


def cards_of_page(html: str):
    """Card tuples (card_pos, links, paragraphs, languages, times) of one page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    out = []
    for article in (n for n in _descendants(builder.root) if n.tag == "article"):
        links, paragraphs, languages, times = [], [], [], []
        for el in _descendants(article):
            if el.tag == "a":
                links.append({"href": el.attrs.get("href"), "text": element_text(el)})
            elif el.tag == "p":
                paragraphs.append(element_text(el))
            elif el.tag == "span" and el.attrs.get("itemprop") == "programmingLanguage":
                languages.append(element_text(el))
            elif el.tag in ("relative-time", "time"):
                times.append({"tag": el.tag, "datetime": el.attrs.get("datetime"), "text": element_text(el)})
        out.append((len(out), links, paragraphs, languages, times))
    return out


def _splitter(carried):
    def split(batches):
        import pandas as pd

        names = [f.name for f in CARD_SCHEMA.fields] + list(carried)
        for pdf in batches:
            rows = []
            extra = [pdf[c] for c in carried]
            for i, (page_id, html) in enumerate(zip(pdf["page_id"], pdf["html"])):
                kept = tuple(col.iloc[i] for col in extra)
                for pos, links, paragraphs, languages, times in cards_of_page(html):
                    rows.append((int(page_id), pos, links, paragraphs, languages, times) + kept)
                if len(rows) >= CARDS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    return split


def html_cards(pages: DataFrame, carry=()) -> DataFrame:
    """One row per article card of every page: page_id, card_pos, links, paragraphs,
    languages and times (see ``CARD_SCHEMA``).

    ``carry`` names page columns (such as ``url`` and ``fetched_at``) copied onto
    every card, so later steps need neither a second scan of the pages nor a join.
    """
    from pyspark import cloudpickle
    from pyspark.sql.types import StructType

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    carry = list(carry)
    schema = StructType(CARD_SCHEMA.fields + [pages.schema[c] for c in carry])
    return pages.select("page_id", "html", *carry).mapInPandas(_splitter(carry), schema)
