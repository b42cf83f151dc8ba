"""The visible text of web pages, laid out as a browser would show it.

A tree builder supplies the end tags that HTML lets authors leave out and drops what a browser hides.
Each element is laid out when it ends: inline text flows together, blocks start new lines with the usual
space around them, list items get their bullet or number, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.words import unused_name

#: Elements by how they show.
HIDDEN = set("head script style template noscript title object iframe datalist".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
BLOCKS = SPACED | set(
    "html body div section article aside header footer nav main li dt dd tr td th thead tbody tfoot caption form "
    "fieldset address figcaption details summary hr option".split()
)
#: Start tags that end an open element, and the elements that this does not reach out of.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
ENDS |= {tag: ({"p"}, {"td", "th", "li", "table", "div", "button"}) for tag in BLOCKS if tag not in ENDS and tag != "html"}
#: What can stand in a head; any other start tag, or text, ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.I)
#: End tags that reach out of a table cell, and the elements that others do not leave.
OF_TABLES = set("tr table tbody thead tfoot body html".split())
CLOSED = set("td th table".split())
SPACE = re.compile(r"[ \t\n\r\f]+")
#: What stands between the columns of a table, and how many levels of lists and quotes are indented.
GAP = "  "
MOST_INDENTS = 20


@dataclass
class Block:
    """Finished lines; ``spaced`` blocks stand apart by an empty line."""

    lines: list[str]
    spaced: bool


@dataclass
class Cell:
    lines: list[str]
    columns: int


@dataclass
class Element:
    """``hidden`` elements are gone with all that is in them; in ``unseen`` ones, only text that is not made visible again."""

    tag: str
    depth: int = 0
    hidden: bool = False
    unseen: bool = False
    columns: int = 1
    content: list[str | Block] = field(default_factory=list)
    rows: list[list[Cell]] = field(default_factory=list)
    items: int = 0


def flow(content: list[str | Block], pre: bool = False) -> list[str]:
    """Lines of an element's content: runs of text between blocks, each block on lines of its own."""
    lines: list[str] = []
    run: list[str] = []
    gap = False

    def end_run() -> None:
        nonlocal gap
        text = "".join(run)
        run.clear()
        parts = text.split("\n") if pre else [SPACE.sub(" ", part).strip(" ") for part in text.split("\v")]
        if len(parts) > 1 and not parts[-1]:
            parts.pop()  # a line break at the end of a line shows nothing
        if any(part.strip() for part in parts):
            if gap:
                lines.append("")
            lines.extend(parts)
            gap = False

    for part in content:
        if isinstance(part, str):
            run.append(part)
            continue
        end_run()
        if part.lines:
            if lines and (gap or part.spaced):
                lines.append("")
            lines.extend(part.lines)
            gap = part.spaced
    end_run()
    return lines


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows with each column as wide as its widest cell; a cell keeps its lines and can span columns."""
    most = max(map(len, rows), default=0)
    widths: defaultdict[int, int] = defaultdict(int)
    placed = []
    for row in rows:
        at = 0
        for cell in row:
            cell.columns = min(cell.columns, max(1, most - at))  # beyond the last column there is nothing to span
            placed.append((cell, at))
            at += cell.columns

    def width(cell: Cell, at: int) -> int:
        return sum(widths[i] for i in range(at, at + cell.columns)) + len(GAP) * (cell.columns - 1)

    for cell, at in sorted(placed, key=lambda c: c[0].columns):
        missing = max(map(len, cell.lines), default=0) - width(cell, at)
        widths[at + cell.columns - 1] += max(missing, 0)
    lines, cells = [], iter(placed)
    for row in rows:
        own = [(cell.lines, width(cell, at)) for cell, at in islice(cells, len(row))]
        for i in range(max((len(part) for part, _ in own), default=0)):
            lines.append(GAP.join((part[i] if i < len(part) else "").ljust(size) for part, size in own).rstrip())
    return lines


class PageReader(HTMLParser):
    """Builds the tree of a page and lays out each element as it ends."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        #: The open elements of each tag, so that none has to be looked for among all open ones.
        self.by_tag: defaultdict[str, list[Element]] = defaultdict(list)

    def nearest(self, tags: Iterable[str]) -> Element | None:
        """The innermost open element with one of ``tags``."""
        return max((self.by_tag[tag][-1] for tag in tags if self.by_tag[tag]), key=lambda e: e.depth, default=None)

    def end_within(self, tags: Iterable[str], limits: Iterable[str]) -> None:
        """End the innermost open element with one of ``tags``, unless it lies outside of one of ``limits``."""
        element, limit = self.nearest(tags), self.nearest(limits)
        if element and not (limit and limit.depth > element.depth):
            self.end(element)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return  # browsers ignore a second one
            self.end(self.open[-1])
        if tag in ENDS:
            self.end_within(*ENDS[tag])
        if tag == "br":
            self.open[-1].content.append("\n" if self.by_tag["pre"] else "\v")
        if tag in VOID:
            if tag == "hr":
                self.open[-1].content.append(Block([], False))
            return
        given, parent = dict(attrs), self.open[-1]
        style = given.get("style") or ""
        gone = tag in HIDDEN or "hidden" in given or (tag == "dialog" and "open" not in given) or bool(NOT_SHOWN.search(style))
        visibility = VISIBILITY.search(style)
        unseen = visibility[1].lower() in ("hidden", "collapse") if visibility else parent.unseen
        columns = re.match(r"\s*(\d{1,4})", given.get("colspan") or "")
        element = Element(tag, parent.depth + 1, parent.hidden or gone, unseen, max(1, int(columns[1])) if columns else 1)
        self.open.append(element)
        self.by_tag[tag].append(element)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self.end(self.open[-1])
        if not (self.open[-1].hidden or self.open[-1].unseen):
            self.open[-1].content.append(data.replace("\v", " "))

    def handle_endtag(self, tag: str) -> None:
        self.end_within([tag], [] if tag in OF_TABLES else CLOSED - {tag})

    def end(self, element: Element) -> None:
        """End ``element`` and all that is still open in it."""
        while True:
            last = self.open.pop()
            self.by_tag[last.tag].pop()
            if not last.hidden:
                self.lay_out(last, self.open[-1])
            if last is element:
                return

    def lay_out(self, element: Element, parent: Element) -> None:
        tag = element.tag
        if tag not in BLOCKS:
            parent.content.extend(element.content)
            return
        lines = flow(element.content, pre=tag == "pre")
        table = self.nearest(["table"])
        if tag in ("td", "th") and table:
            row = self.nearest(["tr", "table"])
            row.rows = row.rows or [[]]
            row.rows[-1].append(Cell(lines, element.columns))
            return
        if tag == "tr" and table and element.rows:
            table.rows.extend(element.rows)
        if tag == "table" and element.rows:
            lines = [*lines, *aligned(element.rows)]
        # Lines are indented again at each level, so very deep levels stay where they are.
        indented = sum(len(self.by_tag[t]) for t in ("li", "dd", "blockquote")) < MOST_INDENTS
        if tag == "li" and lines:
            group = self.nearest(["ul", "ol"]) or parent
            group.items += 1
            mark = f"{group.items}. " if group.tag == "ol" else "- "
            rest = lines[1:]
            lines = [mark + lines[0], *(" " * len(mark) + line if line else "" for line in rest)] if indented else [mark + lines[0], *rest]
        if tag in ("dd", "blockquote") and indented:
            lines = ["  " + line if line else "" for line in lines]
        nested = tag in ("ul", "ol") and bool(self.by_tag["li"])
        parent.content.append(Block(lines, tag in SPACED and not nested))

    def text(self) -> str:
        self.close()
        if len(self.open) > 1:
            self.end(self.open[1])
        return "\n".join(flow(self.open[0].content))


def page_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty page."""
    reader = PageReader()
    reader.feed(html or "")
    return reader.text()


def extract_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages``, all rows and columns, with the visible text of column ``html`` in a new column.

    It is called ``name``, with underscores added if that is taken.  Null and empty pages have empty text.
    """

    @F.pandas_udf("string")
    def visible(page: pd.Series) -> pd.Series:
        return page.map(page_text)

    return pages.withColumn(unused_name(pages, name), visible(html))
