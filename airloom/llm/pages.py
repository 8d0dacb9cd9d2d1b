"""Layout-aware rendering of HTML pages to the text that a reader sees.

The parser's events drive a stack of open elements with HTML's implied end tags.
Hidden elements are left out; blocks, line breaks, list items, preformatted text and
table cells keep their place on the page, also cells that span rows or columns. The
time grows with the page's length, however deeply its elements are nested.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import read

#: Elements that show nothing.
UNSEEN = {"head", "script", "style", "template", "title", "noscript", "datalist", "iframe", "object", "svg", "audio", "video", "canvas", "select"}
#: Elements that can stand in a head. Anything else ends a head that is still open.
HEAD_CONTENT = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
BLOCKS = PARAGRAPHS | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer", "form", "header", "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "section", "summary", "tr"}
#: For each start tag: the open elements that it ends, and those that keep it from looking further out.
IMPLIED_ENDS = (
    {tag: ({"p"}, {"table", "td", "th", "button"}) for tag in BLOCKS - {"body", "html", "tr", "caption"}}
    | {"li": ({"li", "p"}, {"ul", "ol", "menu", "table"}), "dt": ({"dt", "dd", "p"}, {"dl", "table"}), "dd": ({"dt", "dd", "p"}, {"dl", "table"})}
    | {tag: ({"td", "th", "caption"}, {"tr", "table"}) for tag in ("td", "th")}
    | {tag: ({"tr", "td", "th", "caption"}, {"table"}) for tag in ("tr", "tbody", "thead", "tfoot")}
)
STYLES = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
PREFORMATTED = ("pre", "textarea")
LISTS = ("ul", "ol", "menu")
#: A column is as wide as its widest cell, but at most this many times its rows' mean length (plus 4), so that one long cell in a table
#: of many rows cannot multiply the text by blanks. A cell beyond that is shown whole and pushes only its own row.
WIDEST = 16
#: Blanks before one cell, and lists that an item is indented by: far more than real pages need, so that no page grows with its square.
MOST_BLANKS, MOST_INDENTS = 1000, 32
#: The largest spans that HTML allows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


@dataclass
class Flow:
    """Text of the page or of one table cell."""

    lines: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)  # of the current line
    mark: str = ""  # of a list item that has no text yet
    gap: bool = False  # a blank line is due before the next text
    space: bool = False

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            first, *rest = text.split("\n")
            self._put(first)
            for line in rest:
                self.lines.append("".join(self.parts))
                self.parts = []
                self._put(line)
            return
        words = SPACE.sub(" ", text)
        if body := words.strip(" "):
            lead = " " if (self.space or words[0] == " ") and self.parts else ""
            self._put(lead + body)
            self.space = words[-1] == " "
        else:
            self.space |= bool(words)

    def _put(self, text: str) -> None:
        if text:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.parts.append(self.mark + text)
            self.mark = ""

    def end_line(self, gap: bool = False) -> None:
        if self.parts:
            self.lines.append("".join(self.parts).rstrip())
            self.parts = []
        self.space = False
        self.gap |= gap and bool(self.lines)

    def end_item(self) -> None:
        """End a list item's line; an item without text shows its mark alone."""
        if self.mark:
            mark, self.mark = self.mark, ""
            self._put(mark)
        self.end_line()

    def text(self) -> str:
        self.end_item()
        return "\n".join(self.lines).strip("\n")


@dataclass
class Cell:
    flow: Flow
    columns: int = 1
    rows: int = 1
    first: int = 0  # column that it starts in
    end: int = 0  # column after it


@dataclass
class Element:
    tag: str
    gone: bool  # takes no room, and nothing inside it can be seen
    unseen: bool  # keeps its room, and elements inside it can be made visible again
    items: int = 0  # list items so far
    rows: list[list[Cell]] = field(default_factory=list)  # of a table
    is_cell: bool = False


def span(given: str | None, most: int) -> int:
    """The number that an attribute starts with, as a span of 1 to ``most``."""
    digits = re.match(r"\s*\+?([0-9]{1,9})", given or "")
    return min(max(int(digits[1]), 1), most) if digits else 1


def place_cells(rows: list[list[Cell]]) -> None:
    """Give each cell its columns: the next ones that no cell of an earlier row reaches down into."""
    held: list[tuple[int, int, int]] = []  # first column, column after it, last row
    for number, row in enumerate(rows):
        held = [h for h in held if h[2] >= number]
        column, k, deep = 0, 0, []
        for cell in row:
            while k < len(held) and held[k][0] <= column:
                column, k = max(column, held[k][1]), k + 1
            cell.first, cell.end = column, column + cell.columns
            if cell.rows > 1:
                last = min(number + cell.rows, len(rows)) - 1
                if deep and deep[-1][1:] == (column, last):
                    deep[-1] = (deep[-1][0], cell.end, last)
                else:
                    deep.append((column, cell.end, last))
            column = cell.end
        held = sorted(held + deep) if deep else held


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """Rows with their cells side by side; cells of one column start at the same place, also beside and below cells that span several."""
    place_cells(rows)
    columns = sorted({cell.first for row in rows for cell in row})
    lines: list[list[tuple[int, str]]] = []  # column and text of the cells that show something
    ending: list[list[tuple[int, int]]] = [[] for _ in range(len(columns) + 1)]  # column and length of the texts before each column
    reach = [0] * (len(columns) + 1)  # lines that show something in a column or after it
    for row in rows:
        shown = [(bisect_left(columns, c.first), bisect_left(columns, c.end), c.flow.text().split("\n")) for c in row]
        first = len(lines)
        lines += [[] for _ in range(max((len(text) for *_, text in shown), default=0))]
        for start, end, text in shown:
            for n, line in enumerate(text):
                if line:
                    lines[first + n].append((start, line))
                    ending[end].append((start, len(line)))
        for line in lines[first:]:
            if line:
                reach[line[-1][0]] += 1
    reach = list(accumulate(reversed(reach)))[::-1]
    places = [0] * len(columns)
    for k in range(1, len(columns)):
        widths = [places[start] + length - places[k - 1] for start, length in ending[k]]
        most = WIDEST * (sum(length for _, length in ending[k]) / max(reach[k], 1) + 4)
        places[k] = places[k - 1] + max([0, *(w for w in widths if w <= most)]) + 2
    out = []
    for line in lines:
        text, length = [], 0
        for start, part in line:
            blanks = min(max(places[start] - length, 2 if text else 0), MOST_BLANKS)
            text.append(" " * blanks + part)
            length += blanks + len(part)
        out.append("".join(text).rstrip())
    return [x for x in out if x]


class Renderer(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False)]
        self.at: defaultdict[str, list[int]] = defaultdict(list)  # places of the open elements of each tag
        self.flows = [Flow()]
        self.fresh = False  # whether preformatted text has just begun

    @property
    def flow(self) -> Flow:
        return self.flows[-1]

    def _innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, or 0."""
        return max((self.at[t][-1] for t in tags if self.at[t]), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_CONTENT:
            self._end_head()
        ends, walls = IMPLIED_ENDS.get(tag, ((), ()))
        wall = self._innermost(walls)
        ended = [self.at[t][k] for t in ends if (k := bisect_right(self.at[t], wall)) < len(self.at[t])]
        if ended:
            self._close_to(min(ended))
        given, around = dict(attrs), self.open[-1]
        styles = {name.lower(): value.lower() for name, value in STYLES.findall(given.get("style") or "")}
        gone = around.gone or tag in UNSEEN or styles.get("display") == "none" or ("hidden" in given and "display" not in styles)
        unseen = {"hidden": True, "collapse": True, "visible": False}.get(styles.get("visibility"), around.unseen)
        element = Element(tag, gone, unseen)
        if not gone:
            self._begin(element, given)
        self.fresh = tag in PREFORMATTED
        if tag not in VOID:
            self.at[tag].append(len(self.open))
            self.open.append(element)

    def _begin(self, element: Element, given: dict[str, str | None]) -> None:
        tag = element.tag
        if tag == "br":
            if not self.flow.parts and self.flow.lines:
                self.flow.gap = True
            self.flow.end_line()
        elif tag == "img":
            if given.get("alt") and not element.unseen:
                self.flow.write(given["alt"])
        elif tag == "input":
            if given.get("value") and not element.unseen and (given.get("type") or "text").lower() in ("text", "submit", "button", "reset"):
                self.flow.write(given["value"])
        elif tag in ("td", "th"):
            if self.at["table"]:
                rows = self.open[self.at["table"][-1]].rows
                if not rows:
                    rows.append([])
                deep = MOST_ROWS if (given.get("rowspan") or "").strip() == "0" else span(given.get("rowspan"), MOST_ROWS)
                rows[-1].append(Cell(Flow(), span(given.get("colspan"), MOST_COLUMNS), deep))
                self.flows.append(rows[-1][-1].flow)
                element.is_cell = True
        elif tag in BLOCKS:
            if tag == "li":
                self.flow.end_item()
            self.flow.end_line(tag in PARAGRAPHS and not self._inner_list(tag))
            if tag == "tr" and self.at["table"]:
                self.open[self.at["table"][-1]].rows.append([])
            elif tag == "li":
                mark = "- "
                if around := self._innermost(LISTS):
                    self.open[around].items += 1
                    mark = f"{self.open[around].items}. " if self.open[around].tag == "ol" else mark
                if not element.unseen:
                    self.flow.mark = "  " * min(sum(len(self.at[t]) for t in LISTS) - 1, MOST_INDENTS) + mark

    def _inner_list(self, tag: str) -> bool:
        return tag in ("ul", "ol") and bool(self.at["li"])

    def handle_endtag(self, tag: str) -> None:
        walls = () if tag in ("table", "body", "html") else ("table", "td", "th") if tag not in ("td", "th", "tr", "tbody", "thead", "tfoot") else ("table",)
        self.fresh = False
        if self.at[tag] and self.at[tag][-1] >= self._innermost(walls):
            self._close_to(self.at[tag][-1])

    def _end_head(self) -> None:
        if self.open[-1].tag == "head":
            self._close_to(len(self.open) - 1)

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.at[element.tag].pop()
            if element.gone:
                continue
            if element.is_cell:
                self.flows.pop()
            elif element.tag == "table":
                self.flow.end_line(True)
                for line in table_lines(element.rows):
                    self.flow._put(line)
                    self.flow.end_line()
                self.flow.end_line(True)
            elif element.tag == "li":
                self.flow.end_item()
            elif element.tag in BLOCKS:
                self.flow.end_line(element.tag in PARAGRAPHS and not self._inner_list(element.tag))

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        keep = any(self.at[t] for t in PREFORMATTED)
        if self.fresh:  # a line break right after the tag is no part of the text
            data, self.fresh = data.removeprefix("\r").removeprefix("\n"), False
        if not self.open[-1].gone and not self.open[-1].unseen:
            self.flow.write(data, keep)


def visible_text(html: str) -> str:
    """The text of a page as it is laid out: blocks on lines of their own, paragraphs apart, lists marked, table cells aligned."""
    page = Renderer()
    page.feed(html)
    page.close()
    page._close_to(1)
    return page.flows[0].text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the visible text; null for a null page, empty for one that shows nothing."""

    @F.pandas_udf("string")
    def render(documents: pd.Series) -> pd.Series:
        return documents.map(visible_text, na_action="ignore")

    return pages.withColumn("text", render(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every stored page."""
    return extract_text(read(spark, data_dir, "pages")).select("page_id", "url", "text")
