"""Visible text of web pages with the layout that a reader sees.

A tree builder keeps the stack of open elements: it closes what a new tag implies closed
(a paragraph before a block, a list item before the next, cells and rows of a table, the
head before anything that cannot stand in it) and ignores end tags of elements that are
not open. Elements that a browser does not show are left out with all they hold. Blocks are
set apart by line breaks, paragraphs and headings by an empty line, list items get a bullet
or number and are indented by depth, and the cells of a table are aligned in columns. A
table with long or many-lined cells lays out a page; its cells become blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas audio video datalist select".split())
# All that can stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = PARAGRAPHS | frozenset("address article aside body caption dd details dialog div dt fieldset figcaption footer form header hr "
                                "html legend li main menu nav option search section summary tbody td tfoot th thead tr".split())
# What a start tag closes when it is open, and the elements beyond which it does not look.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "thead": ({"tbody"}, {"table"}),
    "body": ({"head"}, set()),
}
TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SPACES = re.compile(r"[ \t\r\n\f]+")
#: A cell of more characters makes its table one that lays out a page.
LONG_CELL = 80


class _Flow:
    """Text written from top to bottom, with the breaks that are due before the next word."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.lead = 0, False, ""

    def need(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.parts.append(self.lead + text)
        self.breaks, self.space, self.lead = 0, False, ""


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hidden_from: int | None = None
        self.flows = [_Flow()]
        self.tables: list[list[list[str]]] = []
        self.lists: list[int | None] = []
        self.pre, self.pre_begins, self.paragraphs = 0, False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.open[-1:] == ["head"]:
            self._close()
        if tag in IMPLIED:
            self._imply(*IMPLIED[tag])
        elif tag in BLOCKS and self.paragraphs:
            self._imply({"p"}, {"td", "th", "li", "button", "table"})
        if tag in VOID:
            if self.hidden_from is None and tag in ("br", "hr"):
                self.flows[-1].need(1 if tag == "br" else 2)
            return
        self.open.append(tag)
        self.paragraphs += tag == "p"
        if self.hidden_from is not None:
            return
        given = dict(attrs)
        if tag in HIDDEN or "hidden" in given or _INVISIBLE.search(given.get("style") or ""):
            self.hidden_from = len(self.open)
            return
        if tag in BLOCKS and tag not in ("td", "th"):
            nested = tag in ("ul", "ol") and self.lists
            self.flows[-1].need(2 if tag in PARAGRAPHS and not nested else 1)
        if tag in ("ul", "ol", "menu"):
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li" and self.lists:
            number = self.lists[-1]
            self.flows[-1].lead = "  " * (len(self.lists) - 1) + (f"{number}. " if number else "- ")
            self.lists[-1] = number and number + 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.flows.append(_Flow())
        elif tag == "pre":
            self.pre, self.pre_begins = self.pre + 1, True

    def handle_endtag(self, tag: str) -> None:
        # No end tag reaches out of a table cell but those of the table and its parts.
        walls = {"table"} if tag in TABLE_PARTS else set() if tag == "table" else {"td", "th", "caption", "table"}
        for name in reversed(self.open):
            if name == tag:
                while self._close() != tag:
                    pass
                return
            if name in walls:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1:] == ["head"] and data.strip(" \t\r\n\f"):
            self._close()
        if self.hidden_from is not None:
            return
        flow = self.flows[-1]
        if self.pre:
            if self.pre_begins:
                data, self.pre_begins = data.removeprefix("\n"), False
            if text := data.strip("\n"):
                flow.breaks += len(data) - len(data.lstrip("\n"))
                flow.write(text)
                data = data[data.rindex(text[-1]) + 1 :]
            flow.breaks += len(data)
            return
        text = _SPACES.sub(" ", data)
        if words := text.strip(" "):
            flow.space |= text[0] == " "
            flow.write(words)
            flow.space = text[-1] == " "
        elif text:
            flow.space = True

    def text(self) -> str:
        while self.open:
            self._close()
        return "".join(self.flows[0].parts)

    def _imply(self, closed: set[str], beyond: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i] in beyond:
                return
            if self.open[i] in closed:
                while len(self.open) > i:
                    self._close()
                return

    def _close(self) -> str:
        tag = self.open.pop()
        self.paragraphs -= tag == "p"
        if self.hidden_from is not None:
            if len(self.open) < self.hidden_from:
                self.hidden_from = None
            return tag
        if tag in ("td", "th") and self.tables:
            cell = "".join(self.flows.pop().parts)
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append(cell)
        elif tag == "table":
            self._table(self.tables.pop())
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag == "pre":
            self.pre -= 1
            self.flows[-1].breaks = 0
        if tag in BLOCKS and tag not in ("td", "th"):
            self.flows[-1].need(2 if tag in PARAGRAPHS and not (tag in ("ul", "ol") and self.lists) else 1)
        return tag

    def _table(self, rows: list[list[str]]) -> None:
        flow = self.flows[-1]
        if any(len(cell) > LONG_CELL or "\n" in cell for row in rows for cell in row):
            for cell in (cell for row in rows for cell in row if cell):
                flow.need(1)
                flow.write(cell)
            return
        widths = [max(len(row[i]) for row in rows if len(row) > i) for i in range(max(map(len, rows), default=0))]
        for row in rows:
            if any(row):
                flow.need(1)
                flow.write("  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip())


def visible_text(html: str | None) -> str:
    """The visible text of one page; NULL and pages without any give an empty text."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return tree.text()


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, text, n_lines) for every row of pages (page_id, html). NULL and empty pages have an empty text."""

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": [visible_text(h) for h in batch["html"]]})

    kept = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("html").cast("string").alias("html"))
    lines = F.size(F.filter(F.split("text", "\n"), lambda x: x != ""))
    return kept.mapInPandas(render, "page_id long, text string").withColumn("n_lines", lines)
