"""Render web pages as plain text that keeps their layout.

A small tree is built from the tags, with the tags that authors leave out, and
without what a browser would not show. Walking the tree then writes blocks on
lines of their own, paragraphs between blank lines, list items with their
marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
import textwrap
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from talentgrid.llm.batches import chunks

UNSEEN = {"script", "style", "template", "noscript", "title", "iframe", "object", "video", "audio", "canvas",
          "datalist"}
# Drawings show the text of the first, except within the second.
DRAWN = {"text", "foreignobject"}
UNDRAWN = {"defs", "symbol", "clippath", "mask", "marker", "pattern", "metadata", "desc"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address",
                   "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "form", "fieldset",
                   "figcaption", "details", "summary", "center", "dialog", "option"}
# A start tag ends these open elements, unless one of the listed containers lies between.
_CELLS, _LISTS = {"td", "th", "caption"}, {"ul", "ol"}
_SCOPES = _CELLS | {"table", "foreignobject"}
ENDS = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", *_CELLS}, {"table"}), "td": (_CELLS, {"table", "tr"}), "th": (_CELLS, {"table", "tr"}),
        "thead": ({"tr", "thead", "tbody", "tfoot", *_CELLS}, {"table"}),
        "a": ({"a"}, _SCOPES), "button": ({"button"}, _SCOPES), "option": ({"option"}, _SCOPES)}
ENDS["tbody"] = ENDS["tfoot"] = ENDS["thead"]
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
# Browsers let a cell cross so many columns and rows at most.
MOST_ACROSS, MOST_DOWN = 1000, 65534
_SPACE = re.compile(r"[ \t\n\r\f]+")
# Cells with others beside them are wrapped at this width. Cells after a longer word start on the next line.
WIDEST_COLUMN = 40
# Tables of many columns get narrower ones, so that the space before their last cells stays in proportion.
WIDEST_TABLE = 4000


class Element:
    """A block, a drawing or its text, or an inline element that is not shown or lies in one of the same name.

    Other inline tags leave their text in the block. ``start`` is the first
    number of a list; a cell goes over ``across`` columns and ``down`` rows.
    Elements within one that is not ``seen`` may be seen again.
    """

    __slots__ = ("across", "children", "down", "seen", "start", "tag")

    def __init__(self, tag: str, seen: bool = True, start: int = 1, across: int = 1, down: int = 1):
        self.tag, self.seen, self.start, self.across, self.down = tag, seen, start, across, down
        self.children: list[Element | str] = []


def number(text: str | None, default: int = 1) -> int:
    """The whole number in an attribute."""
    return int(text) if re.fullmatch(r"\d{1,9}", text or "", re.A) else default


class TreeBuilder(HTMLParser):
    """Builds the tree of what is shown, adding end tags that are left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("body")
        self._open, self._count = [self.root], Counter()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def _close(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._count[element.tag] -= 1
        del self._open[depth:]

    def _close_nearest(self, tags: set[str], limits: set[str]) -> bool:
        """End the innermost open element of ``tags``, unless one of ``limits`` is further in."""
        if not any(self._count[t] for t in tags):
            return False
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close(depth)
                return True
            if self._open[depth].tag in limits:
                return False
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and tag != "option":
            self._close_nearest({"p"}, _SCOPES)
        if tag in ENDS:
            ends, limits = ENDS[tag]
            while self._close_nearest(ends, limits):
                pass
        given = dict(attrs)
        style, drawing = given.get("style") or "", self._count["svg"] > 0
        if drawing:
            style += f";display:{given.get('display') or ''};visibility:{given.get('visibility') or ''}"
        hidden = (tag in UNSEEN or "hidden" in given or bool(_NO_DISPLAY.search(style))
                  or (tag == "dialog" and "open" not in given) or (drawing and tag in UNDRAWN))
        visibility = _VISIBILITY.search(style)
        seen = visibility[1].lower() == "visible" if visibility else self._open[-1].seen
        if tag in VOID:
            if tag in ("br", "hr") and seen and not hidden:
                self._open[-1].children.append(Element(tag))
        elif hidden or visibility or tag in BLOCKS or tag == "svg" or (drawing and tag in DRAWN) or self._count[tag]:
            element = Element(tag, seen, number(given.get("start")))
            if tag in _CELLS:
                element.across = max(1, min(number(given.get("colspan")), MOST_ACROSS))
                # A cell over 0 rows goes on to the end.
                element.down = min(number(given.get("rowspan")) or MOST_DOWN, MOST_DOWN)
            if not hidden:
                self._open[-1].children.append(element)
            self._open.append(element)
            self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close_nearest({tag}, _SCOPES if tag not in _CELLS | {"table", "tr"} else set())

    def handle_data(self, data: str) -> None:
        if self._open[-1].seen and self._open[-1].tag != "svg":
            self._open[-1].children.append(data)


class Flow:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._gap = False

    def text(self, text: str, keep_space: bool) -> None:
        if keep_space:
            first, *rest = text.split("\n")
            self._line.append(first)
            for line in rest:
                self.end_line(keep=True)
                self._line.append(line)
            return
        text = _SPACE.sub(" ", text)
        if text.startswith(" ") and (not self._line or self._line[-1].endswith(" ")):
            text = text[1:]
        if text:
            self._line.append(text)

    def end_line(self, space: bool = False, keep: bool = False) -> None:
        line = "".join(self._line).rstrip()
        self._line = []
        if line or keep:
            self._write([line])
        self._gap |= space

    def _write(self, lines: list[str]) -> None:
        if self._gap and self.lines:
            self.lines.append("")
        self._gap = False
        self.lines += lines

    def insert(self, lines: list[str]) -> None:
        self.end_line()
        if lines:
            self._write(lines)


Cell = tuple[list[str], int, int]


def place_cells(rows: list[list[Cell]]) -> list[list[tuple[int, int, list[str]]]]:
    """First column, column after the last, and lines of each cell, past the cells that hang down from earlier rows."""
    placed: list[list[tuple[int, int, list[str]]]] = []
    hanging: list[tuple[int, int, int]] = []
    for r, row in enumerate(rows):
        hanging = [h for h in hanging if h[2] > r]
        column, passed, own = 0, 0, []
        placed.append([])
        for lines, across, down in row:
            while passed < len(hanging) and hanging[passed][0] <= column:
                column = max(column, hanging[passed][1])
                passed += 1
            placed[-1].append((column, column + across, lines))
            if down > 1:
                # Cells side by side that end in the same row hang as one.
                joined = own.pop()[0] if own and own[-1][1:] == (column, r + down) else column
                own.append((joined, column + across, r + down))
            column += across
        if own:
            hanging = sorted(hanging + own)
    return placed


def wrapped(line: str) -> list[str]:
    """``line`` cut between words to WIDEST_COLUMN; lines that an inner table or verbatim text has laid out stay whole."""
    text = line.lstrip(" ")
    if len(line) <= WIDEST_COLUMN or "  " in text:
        return [line]
    return textwrap.wrap(line, WIDEST_COLUMN, subsequent_indent=" " * (len(line) - len(text)), expand_tabs=False,
                         replace_whitespace=False, break_long_words=False, break_on_hyphens=False)


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """The cells of a table, given as lines, columns and rows, with those of a column one below the other."""
    placed = [[(first, end, lines if cell is row[-1] else [part for line in lines for part in wrapped(line)])
               for cell in row for first, end, lines in [cell]] for row in place_cells(rows)]
    # Only columns in which a cell begins matter.
    columns = sorted({first for row in placed for first, _, _ in row})
    widest = max(1, min(WIDEST_COLUMN, WIDEST_TABLE // max(1, len(columns))))
    ending: defaultdict[int, dict[int, int]] = defaultdict(dict)
    for row in placed:
        for first, end, lines in row:
            longest = min(max(map(len, lines), default=0), widest)
            widths = ending[bisect_left(columns, end)]
            widths[first] = max(widths.get(first, 0), longest + 2)
    starts: dict[int, int] = {}
    start = 0
    for k, column in enumerate(columns):
        start = max([start, *(starts[first] + width for first, width in ending[k].items())])
        starts[column] = start
    lines = []
    for row in placed:
        for k in range(max((len(cell) for _, _, cell in row), default=0)):
            line = ""
            for first, _, cell in row:
                if k < len(cell) and cell[k]:
                    if line and len(line) + 2 > starts[first]:
                        lines.append(line)
                        line = ""
                    line = line.ljust(starts[first]) + cell[k]
            lines.append(line)
    return lines


def render(root: Element) -> str:
    """The text of a tree. Works through a list of what is still to do, so deep pages need no deep calls."""
    flows, tables, numbers, verbatim = [Flow()], [], [], 0
    todo: list[tuple[Element | str, bool]] = [(root, True)]
    while todo:
        node, enter = todo.pop()
        if isinstance(node, str):
            flows[-1].text(node, verbatim > 0)
            continue
        tag = node.tag
        if tag == "br":
            flows[-1].end_line(keep=True)
            continue
        if tag == "svg":
            todo += [(child, True) for child in reversed(node.children)]
            continue
        if enter:
            flows[-1].end_line(space=tag in SPACED and not (tag in _LISTS and numbers) or tag == "hr")
            verbatim += tag == "pre"
            if tag in _LISTS:
                numbers.append(node.start if tag == "ol" else None)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            if tag in ("li", "td", "th", "dd", "blockquote"):
                flows.append(Flow())
            todo.append((node, False))
            todo += [(child, True) for child in reversed(node.children)]
            continue
        flows[-1].end_line()
        verbatim -= tag == "pre"
        if tag == "li":
            mark = "- "
            if numbers and numbers[-1] is not None:
                mark = f"{numbers[-1]}. "
                numbers[-1] += 1
            first, *rest = flows.pop().lines or [""]
            if node.seen or first or rest:
                flows[-1].insert([(mark + first).rstrip(), *((" " * len(mark) + line).rstrip() for line in rest)])
        elif tag in ("dd", "blockquote"):
            flows[-2].insert([("  " + line).rstrip() for line in flows.pop().lines])
        elif tag in ("td", "th"):
            lines = flows.pop().lines
            if tables:
                tables[-1] = tables[-1] or [[]]
                tables[-1][-1].append((lines, node.across, node.down))
            else:
                flows[-1].insert(lines)
        elif tag == "table":
            flows[-1].insert(table_lines(tables.pop()))
        if tag in _LISTS:
            numbers.pop()
        flows[-1].end_line(space=tag in SPACED and not (tag in _LISTS and numbers))
    return "\n".join(flows[0].lines).strip("\n")


def page_text(html: str | None) -> str:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, all text that the page in column ``html`` shows, to ``pages``.

    A column ``text`` is replaced. NULL and empty pages give an empty text;
    broken markup is read as far as browsers' rules for omitted tags go, and
    repeated rows stay repeated.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "html"):
            text = pa.array([page_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])

    return pages.mapInArrow(extract, StructType([*pages.schema, StructField("text", StringType())]))
