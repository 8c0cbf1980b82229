"""Text of HTML pages as a reader sees it.

A small tree builder follows the tags, with the end tags that HTML lets authors
leave out, and lays the text out as it goes: blocks start new lines, headings
and paragraphs keep a blank line, list items get markers and indentation, and
the cells of a table are aligned in columns. Text that a browser does not show
is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendmap.llm.textbatch import with_text_columns
from spendmap.sources.tables import load_table

# Comments, declarations and tags; one that is never closed reaches to the end of the page. In a tag, a quote opens a
# value only after an equals sign that follows a name; any other quote is part of a name or of an unquoted value.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"?|'[^']*+'?|[^\s>\"'][^\s>]*+)?+)?+)*+)(?:>|\Z)",
    re.DOTALL | re.ASCII,
)
ATTRIBUTE = re.compile(
    r"([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"?|'([^']*+)'?|([^\s>]*+)))?+", re.DOTALL | re.ASCII
)
NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Columns that one table cell can span.
MOST_COLUMNS = 1000
# A space that layout must keep, while a line is being put together.
HARD_SPACE = "\0"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_SHOWN = frozenset(
    "head title script style template noscript iframe object audio video canvas svg textarea datalist".split()
)
# Tags that leave an open head open; any other, and any text, ends it.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
# Elements whose content is plain characters up to their end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body details dd div dt fieldset figcaption footer form header hr html legend li main "
    "nav option section summary tr caption".split()
)
# Open elements that a start tag ends, and the elements beyond which it ends nothing.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tr", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "li", "dt", "dd", "tr", "option", "caption", "legend", "summary"}
PARAGRAPH_SCOPE = {"td", "th", "li", "table", "button", "caption"}


def attribute(attributes: str, name: str) -> str | None:
    """Value of a tag's attribute, empty if it has none; null if there is no such attribute."""
    if name not in attributes.lower():
        return None
    for found in ATTRIBUTE.finditer(attributes):
        if found[1].lower() == name:
            return unescape(found[2] or found[3] or found[4] or "")
    return None


def is_hidden(attributes: str) -> bool:
    """Whether a tag's attributes keep its element from being shown."""
    if attribute(attributes, "hidden") is not None:
        return True
    return bool(NOT_DISPLAYED.search(attribute(attributes, "style") or ""))


@dataclass
class Flow:
    """Finished lines and the line in progress of a page, list item or table cell."""

    lines: list[str] = field(default_factory=list)
    current: list[str] = field(default_factory=list)
    gap: bool = False

    def end_line(self, spaced: bool = False, forced: bool = False) -> None:
        line = "".join(self.current)
        for blank in "\t\n\r\f":
            line = line.replace(blank, " ")
        while "  " in line:
            line = line.replace("  ", " ")
        line = line.strip(" ").replace(HARD_SPACE, " ").rstrip()
        self.current.clear()
        if line or forced:
            self.add([line])
        self.gap = self.gap or spaced

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def finish(self) -> list[str]:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines


# Lines of a table cell, and the columns that it spans.
Cell = tuple[list[str], int]


@dataclass
class Element:
    """An open element; ``outer`` is the flow to return to where it has its own."""

    tag: str
    outer: Flow | None = None
    number: int | None = None
    rows: list[list[Cell]] | None = None
    columns: int = 1


class Page:
    """Builds and lays out one page."""

    def __init__(self) -> None:
        self.flow = Flow()
        self.open: list[Element] = []
        self.depth: dict[str, int] = {}
        # Places of each tag's open elements among all open ones, outermost first.
        self.places: dict[str, list[int]] = {}
        self.hidden = 0

    def render(self, html: str) -> str:
        position, end = 0, len(html)
        while position < end:
            match = TOKEN.search(html, position)
            self.text(html[position : match.start() if match else end])
            if not match:
                break
            position = match.end()
            closing, name, attributes = match.groups()
            if name is None:
                continue
            tag = name.lower()
            if closing:
                self.end(tag)
                continue
            self.start(tag, attributes)
            if tag in RAW and self.depth.get(tag):
                stop = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, position)
                position = stop.start() if stop else end
        while self.open:
            self.close()
        return "\n".join(self.flow.finish())

    def in_head(self) -> bool:
        """Whether what comes next stands directly in the page's head."""
        return bool(self.open) and self.open[-1].tag == "head"

    def text(self, text: str) -> None:
        if self.in_head() and unescape(text).strip(" \t\n\r\f"):
            self.close()
        if not text or self.hidden:
            return
        if "&" in text:
            text = unescape(text)
        text = text.replace("\xa0", HARD_SPACE)
        if not self.depth.get("pre"):
            self.flow.current.append(text)
            return
        first, *others = text.replace("\r\n", "\n").replace(" ", HARD_SPACE).expandtabs(8).split("\n")
        self.flow.current.append(first)
        for line in others:
            self.flow.end_line(forced=True)
            self.flow.current.append(line)

    def start(self, tag: str, attributes: str) -> None:
        if self.in_head() and tag not in IN_HEAD:
            if tag in ("html", "head"):  # a second one means nothing
                return
            self.close()
        if tag in ENDS_PARAGRAPH:
            self.end_open({"p"}, PARAGRAPH_SCOPE)
        if tag in ENDED_BY:
            self.end_open(*ENDED_BY[tag])
        if tag == "br":
            if not self.hidden:
                self.flow.end_line(forced=True)
            return
        if tag in BLOCKS and not self.hidden:
            self.flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.depth.get("li")))
        if tag in VOID:
            return
        element = Element(tag)
        if self.hidden or tag in NOT_SHOWN or (attributes and is_hidden(attributes)):
            self.hidden += 1
            element.number = -1
        elif tag in ("li", "td", "th"):
            element.outer, self.flow = self.flow, Flow()
            columns = attribute(attributes, "colspan") or ""
            element.columns = min(max(1, int(columns)), MOST_COLUMNS) if re.fullmatch("[0-9]{1,9}", columns) else 1
        elif tag == "ol":
            first = attribute(attributes, "start") or ""
            element.number = int(first) if re.fullmatch("[0-9]{1,9}", first) else 1
        elif tag == "table":
            element.rows = []
        elif tag == "tr" and (table := self.nearest("table")):
            table.rows.append([])
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        elif self.depth.get(tag):
            scope = {"table"} if tag not in ("table", "body", "html") else set()
            self.end_open({tag}, scope - {tag})

    def end_open(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element among ``tags``, with all inside it, unless ``scope`` is nearer."""
        while (place := self.innermost(tags)) > self.innermost(scope):
            while len(self.open) > place:
                self.close()
            if len(tags) == 1:
                return

    def innermost(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element among ``tags``, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def nearest(self, *tags: str) -> Element | None:
        place = self.innermost(tags)
        return None if place < 0 else self.open[place]

    def close(self) -> None:
        element = self.open.pop()
        tag = element.tag
        self.depth[tag] -= 1
        self.places[tag].pop()
        if self.hidden:
            self.hidden -= 1
            return
        if element.outer is not None:
            lines, self.flow = self.flow.finish(), element.outer
            if tag == "li":
                self.item(lines)
            elif (table := self.nearest("table")) is not None:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append((lines, element.columns))
            else:
                self.flow.add(lines)
        elif element.rows is not None:
            self.flow.end_line()
            self.flow.add(aligned(element.rows))
        if tag in BLOCKS:
            self.flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.depth.get("li")))

    def item(self, lines: list[str]) -> None:
        holder, marker = self.nearest("ul", "ol", "menu"), "- "
        if holder is not None and holder.tag == "ol":
            marker, holder.number = f"{holder.number}. ", holder.number + 1
        if lines:
            rest = [" " * len(marker) + line if line else "" for line in lines[1:]]
            self.flow.add([marker + lines[0], *rest])


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table whose columns start at the same place in every row."""
    widths: list[int] = []
    # Cells of one column first; a wider one then stretches the last of its columns if it has to.
    for spanning in (False, True):
        for row in rows:
            column = 0
            for cell, columns in row:
                widths += [0] * (column + columns - len(widths))
                if spanning == (columns > 1):
                    missing = max(map(len, cell), default=0) - _room(widths, column, columns)
                    widths[column + columns - 1] += max(0, missing)
                column += columns
    lines = []
    for row in rows:
        for k in range(max((len(cell) for cell, _ in row), default=0)):
            column, parts = 0, []
            for cell, columns in row:
                parts.append((cell[k] if k < len(cell) else "").ljust(_room(widths, column, columns)))
                column += columns
            lines.append("  ".join(parts).rstrip())
    return lines


def _room(widths: list[int], column: int, columns: int) -> int:
    """Width of neighbouring columns and the gaps between them."""
    return sum(widths[column : column + columns]) + 2 * (columns - 1)


def visible_text(html: str | None) -> str:
    """All text that a browser would show for the page, laid out in lines."""
    return Page().render(html) if html else ""


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the visible text of each page, and ``n_chars``, its length.

    A null or empty page gives an empty text; broken markup is read as browsers
    do, as far as text order goes. Repeated rows and an empty table need no
    special care, and columns with the names of new ones are replaced.
    """

    def compute(column: pa.Array) -> dict[str, object]:
        texts = [visible_text(page) for page in column.to_pylist()]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    return with_text_columns(pages, "text string, n_chars long", compute, html, keep)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every crawled page."""
    return extract_text(load_table(spark, folder, "pages"), keep=["page_id"])
