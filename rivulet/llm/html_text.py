"""Layout-aware text of HTML pages.

The markup is read into an element tree with the tags that authors leave out put in: a new
paragraph ends the one before, a cell ends its neighbour, and so on. The tree is walked as it grows,
so nothing depends on how deeply a page is nested. Invisible elements are skipped. Blocks go on lines of
their own, paragraphs and headings are set off by an empty line, list items get bullets or numbers and
their indent, and the cells of a table are padded to columns, also beside and below cells that span several.

The open elements are also listed by tag, so that a tag costs the same however many are open.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = {"head", "script", "style", "template", "noscript", "title", "iframe", "object", "datalist", "audio", "video"}
#: Parts of a drawing that are not drawn themselves.
UNDRAWN = {"defs", "desc", "metadata", "symbol"}
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure", "hr"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset",
                   "figcaption", "footer", "form", "header", "html", "legend", "li", "main", "menu", "nav", "option", "section",
                   "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: An opening tag ends the open elements named first, as far up as the nearest element named second.
CELLS = {"td", "th"}
ROWS = CELLS | {"tr"}
#: Tags that mean nothing outside a table.
PARTS = ROWS | {"tbody", "thead", "tfoot", "caption", "colgroup", "col"}
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": (ROWS | {"caption"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (ROWS | {"tbody", "thead", "tfoot", "caption"}, {"table"})),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
#: Elements that can stand in a head. Any other one ends it, and so does text.
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: Lines of cells that others follow are wrapped at this width.
MAX_COLUMN = 40

#: Quotes enclose a value only right after an equals sign; others are ordinary characters.
_VALUE = r"\s*+=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]+|[^\s/>][^\s/>=]*(?:{_VALUE})?)*+)>"
                    r"|</?[a-zA-Z][^>]*\Z|[^<]+|<", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Spaces, single ideographs and kana, and words: lines may be wrapped between them.
_PIECES = re.compile(r" +|[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\uff00-\uffef]|[^ \u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\uff00-\uffef]+").findall
_SPANS = re.compile(r"(?<![^\s\"'/])(col|row)span\s*=\s*[\"']?\s*(\d{1,5})", re.I)


class Flow:
    """Lines of text under construction: a page, or one table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank = False
        self.indent = self.label = ""

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text := text.lstrip(" ") if not self.line or self.line[-1][-1] == " " else text:
            self.line.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        line, self.line = "".join(self.line).rstrip(" "), []
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        if len(lines) > 1 and not self.indent:
            # The lines of a table have been trimmed. Tables within tables hand theirs up many times.
            self.lines += lines
            return
        for line in lines:
            self.lines.append((self.indent[:len(self.indent) - len(self.label)] + self.label + line).rstrip())
            self.label = ""


class Element:
    def __init__(self, tag: str, hidden: bool) -> None:
        self.tag, self.hidden = tag, hidden
        self.items = 0
        self.indent = ""
        self.rows: list[list[Cell]] = []
        self.spans = (1, 1)


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def _visible(tag: str, attributes: str) -> bool:
    if tag in HIDDEN:
        return False
    if tag == "dialog" and not any(k.lower() == "open" for k, _ in _ATTRIBUTE.findall(attributes)):
        return False
    if "hidden" not in attributes.lower() and "none" not in attributes.lower() and "collapse" not in attributes.lower():
        return True
    given = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    return "hidden" not in given and not _INVISIBLE.search(given.get("style", ""))


def _width(text: str) -> int:
    return sum(1 + (unicodedata.east_asian_width(c) in "WF") for c in text) if not text.isascii() else len(text)


def _wrapped(line: str) -> list[str]:
    if _width(line) <= MAX_COLUMN:
        return [line]
    out, used = [[]], 0
    for piece in _PIECES(line):
        width = _width(piece)
        if used and used + width > MAX_COLUMN:
            out.append([])
            used = 0
        if used or piece[0] != " ":
            out[-1].append(piece)
            used += width
    return ["".join(pieces).rstrip() for pieces in out]


def _grid(rows: list[list[Cell]]) -> list[dict[int, Cell]]:
    """The cells of each row by their column. Cells that reach down from earlier rows keep their columns."""
    out, held = [], []
    for r, row in enumerate(rows):
        held = [h for h in held if h[2] > r]
        placed, column, new, ahead = {}, 0, [], iter([*held, (1 << 40, 0, 0)])
        start, end, _ = next(ahead)
        for cell in row:
            while column + cell.columns > start:
                column = max(column, end)
                start, end, _ = next(ahead)
            placed[column] = cell
            if cell.rows > 1:
                new.append((column, column + cell.columns, min(r + cell.rows, len(rows))))
            column += cell.columns
        out.append(placed)
        # Neighbours that end in the same row are one.
        merged: list[tuple[int, int, int]] = []
        for h in sorted(held + new) if new else held:
            if merged and merged[-1][1] == h[0] and merged[-1][2] == h[2]:
                merged[-1] = (merged[-1][0], h[1], h[2])
            else:
                merged.append(h)
        held = merged
    return out


def _table(rows: list[list[Cell]]) -> list[str]:
    """Rows of cells with every column as wide as its widest cell. Only columns in which a cell starts count, and
    a cell that spans several is held against the last of them."""
    if all(len(row) < 2 and all(cell.rows == 1 for cell in row) for row in rows):
        return [line for row in rows for cell in row for line in cell.lines]
    grid = _grid(rows)
    starts = sorted({c for row in grid for c in row})
    number = {c: i for i, c in enumerate(starts)}
    last_column = len(starts) - 1
    widths, laid = [0] * len(starts), []
    for row in grid:
        cells = []
        for c, cell in row.items():
            last = bisect_left(starts, c + cell.columns) - 1
            cells.append((number[c], last, cell.lines if last == last_column else [w for x in cell.lines for w in _wrapped(x)]))
        laid.append(cells)
    for spanning in (False, True):
        for first, last, lines in (c for cells in laid for c in cells if (c[0] < c[1]) == spanning):
            if last < last_column:
                widest = max((w for w in map(_width, lines) if w <= MAX_COLUMN), default=0)
                widths[last] = max(widths[last], widest - sum(widths[first:last]) - 2 * (last - first))
    places = [0]
    for w in widths:
        places.append(places[-1] + w + 2)
    out = []
    for cells in laid:
        for k in range(max((len(lines) for _, _, lines in cells), default=0)):
            line, used = [], 0
            for first, _, lines in cells:
                if k < len(lines) and lines[k]:
                    gap = max(places[first] - used, 2 if used else 0)
                    line += [" " * gap, lines[k]]
                    used += gap + _width(lines[k])
            out.append("".join(line).rstrip())
    return out


class Page:
    """Builds the element tree and renders it; ``flows`` has the page and the cells now open."""

    def __init__(self) -> None:
        self.open = [Element("", False)]
        self.flows = [Flow()]
        #: Places in ``open`` of the elements of each tag, and of all blocks.
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0 if there is none."""
        return max((own[-1] for t in tags if (own := self.places.get(t))), default=0)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to(len(self.open) - 1)
        if tag in PARTS and self.table() is None:
            return
        if tag in IMPLIED:
            ended, within = IMPLIED[tag]
            around = self.nearest(within)
            while (k := self.nearest(ended)) > around:
                self.close_to(k)
        if tag in BLOCKS and self.blocks and self.open[self.blocks[-1]].tag == "p":
            self.close_to(self.blocks[-1])
        drawn = tag not in UNDRAWN or not self.places.get("svg")
        element = Element(tag, self.open[-1].hidden or not drawn or not _visible(tag, attributes))
        if tag in CELLS:
            given = {k.lower(): int(n) for k, n in _SPANS.findall(attributes)}
            # Zero rows mean all that are left.
            element.spans = (min(max(given.get("col", 1), 1), 1000), given.get("row", 1) or 65534)
        if not element.hidden:
            self.enter(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            if tag in BLOCKS:
                self.blocks.append(len(self.open))
            self.open.append(element)
        elif not element.hidden and tag in BLOCKS:
            self.flows[-1].blank = True

    def enter(self, element: Element) -> None:
        flow, tag = self.flows[-1], element.tag
        if tag == "br":
            flow.end_line(keep_empty=True)
        elif tag in CELLS:
            if (table := self.table()) is not None:
                if not table.rows:
                    table.rows.append([])
                self.flows.append(Flow())
        elif tag in BLOCKS:
            flow.end_line()
            flow.blank |= self.spaced(tag)
            element.indent = flow.indent
            if tag == "tr" and (table := self.table()) is not None:
                table.rows.append([])
            elif tag == "li":
                around = self.open[self.nearest(("ul", "ol", "menu"))]
                around.items += 1
                flow.label = f"{around.items}. " if around.tag == "ol" else "- "
                flow.indent += " " * len(flow.label)
            elif tag in ("blockquote", "dd"):
                flow.indent += "  "

    def spaced(self, tag: str) -> bool:
        """Whether empty lines set the element off: lists inside an item have none."""
        return tag in SPACED and not (tag in ("ul", "ol") and bool(self.places.get("li")))

    def table(self) -> Element | None:
        return self.open[self.places["table"][-1]] if self.places.get("table") else None

    def close_to(self, k: int) -> None:
        """End the open elements from the innermost one to number ``k``."""
        while len(self.open) > k:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.tag in BLOCKS:
                self.blocks.pop()
            if not element.hidden:
                self.leave(element)

    def leave(self, element: Element) -> None:
        flow, tag = self.flows[-1], element.tag
        if tag in CELLS and (table := self.table()) is not None:
            flow.end_line()
            self.flows.pop()
            table.rows[-1].append(Cell(flow.lines, *element.spans))
        elif tag in BLOCKS:
            flow.end_line()
            if tag == "table":
                if lines := _table(element.rows):
                    flow.add(lines)
            flow.indent = element.indent
            if tag == "li":
                flow.label = ""
            flow.blank |= self.spaced(tag)

    def end(self, tag: str) -> None:
        k = self.nearest((tag,))
        # An end tag does not reach out of its cell.
        if k and (tag == "table" or k >= self.nearest(CELLS | {"table"})):
            self.close_to(k)

    def data(self, text: str) -> None:
        if self.open[-1].tag == "head" and unescape(text).strip(" \t\n\r\f"):
            self.close_to(len(self.open) - 1)
        if self.open[-1].hidden:
            return
        text = unescape(text)
        if self.places.get("pre") or self.places.get("textarea"):
            first, *rest = text.replace("\r\n", "\n").split("\n")
            for line in [first, *rest]:
                if line is not first:
                    self.flows[-1].end_line(keep_empty=True)
                if line:
                    self.flows[-1].line.append(line)
        else:
            self.flows[-1].text(text)


def html_to_text(html: str) -> str:
    """The visible text of a page."""
    page, at = Page(), 0
    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        closing, tag, attributes = token.groups()
        if tag is None:
            if token[0] == "<" or token[0][0] != "<":
                page.data(token[0])
        elif closing:
            page.end(tag.lower())
        else:
            tag = tag.lower()
            page.start(tag, attributes)
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[\\s/>]", re.I).search(html, at)
                page.data(html[at:end.start() if end else len(html)])
                at = end.start() if end else len(html)
    page.close_to(1)
    page.flows[0].end_line()
    return "\n".join(page.flows[0].lines)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id`` and ``text`` of every row. NULL and empty pages give an empty text, repeated rows are
    repeated in the result, and other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [html_to_text(h.as_py() or "") for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(html_col).cast("string").alias("html")).mapInArrow(
        run, "page_id bigint, text string")
