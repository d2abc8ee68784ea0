"""The visible text of web pages, laid out as a reader sees it.

Pages are parsed with the tags that HTML lets authors leave out.  Scripts,
styles, hidden elements and the head are left out.  Blocks stand on lines of
their own, paragraphs apart, list items after their mark, and table cells in
aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
# Parts of drawings and formulas that are not shown where they stand, and those that stand apart from their neighbours.
DRAWN = ("svg", "math")
UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split())
APART = frozenset("text mtd mfrac".split())
# Any other start tag or text ends the head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# Blank lines around a block: 1 for paragraphs and the like, 0 for a plain new line.
BLOCKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split(), 1) | dict.fromkeys(
    "html body div article section nav header footer main aside address form fieldset li dt dd tr td th caption details summary "
    "figcaption option legend thead tbody tfoot".split(), 0)
# A start tag ends open elements of these names, unless one of the second names lies between.
LISTS, TABLE = frozenset(["ul", "ol"]), frozenset(["table"])
ENDS = {"li": (frozenset(["li"]), LISTS), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
        "td": (frozenset(["td", "th"]), TABLE), "th": (frozenset(["td", "th"]), TABLE), "tr": (frozenset(["tr"]), TABLE),
        "thead": (frozenset(["thead", "tbody"]), TABLE), "tbody": (frozenset(["thead", "tbody"]), TABLE), "tfoot": (frozenset(["tbody"]), TABLE),
        "option": (frozenset(["option"]), frozenset(["select"])), "body": (frozenset(["head"]), frozenset())}
PARAGRAPH_LIMITS = frozenset("td th li button table caption foreignobject".split())
REMOVED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
# Style rules of the page that remove elements by tag, class or id, alone or in a list.
STYLE_RULE = re.compile(r"([^{}@;]+)\{([^{}]*)\}")
SIMPLE_SELECTOR = re.compile(r"([a-z][a-z0-9]*)?([.#][\w-]+)?", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Longer lines of a cell do not widen its column; the cells after them move to the next line.
USUAL_WIDTH = 60
# The most columns and rows that a cell may span in HTML.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


@dataclass
class Box:
    """Text laid out so far inside a page, list item or table cell."""

    lines: list[str] = field(default_factory=list)
    words: list[str] = field(default_factory=list)
    gap: int = 0

    def end_line(self, gap: int) -> None:
        """Finish the current line; at least ``gap`` blank lines follow before the next."""
        text = "".join(self.words)
        self.words = []
        if text.strip():
            self.add(text.strip("\n") if "\n" in text else text.strip())
        self.gap = max(self.gap, gap)

    def add(self, text: str) -> None:
        """Add a finished block of lines."""
        if self.lines:
            self.lines.extend([""] * self.gap)
        self.gap = 0
        self.lines.append(text)

    def text(self) -> str:
        """All lines."""
        self.end_line(0)
        return "\n".join(self.lines)


@dataclass
class Cell:
    """A table cell's text and the columns and rows it spans."""

    text: str
    columns: int = 1
    rows: int = 1


@dataclass
class Element:
    """An open element; ``box`` is set where its text is laid out apart, ``rows`` for tables.

    A hidden element hides all it holds; inside an unseen one, elements may be made visible again.
    """

    tag: str
    hidden: bool
    unseen: bool = False
    box: Box | None = None
    rows: list[list[Cell]] | None = None
    items: int = 0
    span: tuple[int, int] = (1, 1)


def placed(rows: list[list[Cell]]) -> list[dict[int, Cell]]:
    """The cells of each row by their first column, past those that reach down from rows above."""
    taken: dict[int, int] = {}
    out = []
    for row in rows:
        found, column, new = {}, 0, {}
        for cell in row:
            while taken.get(column, 0):
                column += 1
            found[column] = cell
            if cell.rows > 1:
                new |= dict.fromkeys(range(column, column + cell.columns), cell.rows)
            column += cell.columns
        taken = {k: n - 1 for k, n in (taken | new).items() if n > 1}
        out.append(found)
    return out


def aligned(rows: list[list[Cell]]) -> str:
    """Table rows as text in which every cell starts at its column.

    A column is as wide as its widest line of up to USUAL_WIDTH characters.  What
    follows a longer line stands on the next line, under its own column.
    """
    table = [{k: (cell.text.split("\n"), cell.columns) for k, cell in row.items()} for row in placed(rows) if any(cell.text for cell in row.values())]
    widths: dict[int, int] = {}
    for row in table:
        for k, (lines, columns) in row.items():
            width = max((len(x) for x in lines if len(x) <= USUAL_WIDTH), default=0) if columns == 1 else 0
            widths[k] = max(widths.get(k, 0), width)
    starts, at = {}, 0
    for k in sorted(widths):
        starts[k] = at
        at += widths[k] + 2
    out = []
    for row in table:
        for i in range(max(len(lines) for lines, _ in row.values())):
            line = ""
            for k, (lines, _) in row.items():
                if i < len(lines) and lines[i]:
                    if line and len(line) + 2 > starts[k]:
                        out.append(line)
                        line = ""
                    line = line.ljust(starts[k]) + lines[i].rstrip()
            out.append(line)
    return "\n".join(out)


def number(text: str | None, most: int) -> int:
    """A span given as an attribute, from 1 to ``most``."""
    return min(int(text), most) if re.fullmatch(r"\s*0*[1-9]\d{0,8}\s*", text or "", re.A) else 1


class Page(HTMLParser):
    """Lays out a page while it is parsed; open elements are kept in a list, so depth is no limit."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, box=Box())]
        self.names: Counter[str] = Counter()
        self.removed: set[tuple[str, str]] = set()
        self.boxes = [self.open[0].box]
        self.pre = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Close what the tag implies closed, then open the element."""
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(self.open.pop())
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in BLOCKS and tag not in ("html", "body"):
            self._end(frozenset(["p"]), PARAGRAPH_LIMITS)
        values, above = dict(attrs), self.open[-1]
        style = values.get("style") or ""
        hidden = (above.hidden or tag in UNSEEN or (tag in UNDRAWN and self._nearest(DRAWN) is not None) or "hidden" in values
                  or (tag == "dialog" and "open" not in values) or bool(REMOVED.search(style)) or self._removed_by_rule(tag, values))
        seen = VISIBILITY.search(style)
        unseen = seen[1].lower() != "visible" if seen else above.unseen
        if not hidden:
            if tag in BLOCKS:
                self.boxes[-1].end_line(self._gap(tag))
            elif tag == "br":
                self.boxes[-1].end_line(0)
            elif tag == "img" and not unseen:
                self.handle_data(values.get("alt") or "")
            elif (tag in APART or self.open[-1].tag == "mfrac") and self._nearest(DRAWN):
                self.handle_data(" ")
        if tag in VOID:
            return
        element = Element(tag, hidden, unseen)
        if not hidden and tag in ("li", "td", "th"):
            element.box = Box()
            self.boxes.append(element.box)
            element.span = number(values.get("colspan"), MOST_COLUMNS), number(values.get("rowspan"), MOST_ROWS)
        elif tag == "ol" and re.fullmatch(r"\s*-?\d{1,9}\s*", values.get("start") or "", re.A):
            element.items = int(values["start"]) - 1
        elif tag == "table":
            element.rows = []
        elif tag == "tr":
            table = self._nearest(("table",))
            if table:
                table.rows.append([])
        self.pre += tag in ("pre", "textarea")
        self.open.append(element)
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest open element of that name and all inside it; without one, ignore the tag."""
        limits = frozenset() if tag in ("table", "body", "html") else TABLE
        self._end(frozenset([tag]), limits)

    def handle_data(self, data: str) -> None:
        """Add visible text, white space collapsed outside preformatted elements."""
        if self.open[-1].tag == "head" and SPACE.sub("", data):
            self._close(self.open.pop())
        if self.open[-1].tag == "style":
            self._read_rules(data)
        if self.open[-1].hidden or self.open[-1].unseen or not data:
            return
        words = self.boxes[-1].words
        if not self.pre:
            data = SPACE.sub(" ", data)
            if data[0] == " " and (not words or words[-1].endswith(" ")):
                data = data[1:]
        if data:
            words.append(data)

    def _gap(self, tag: str) -> int:
        """Blank lines around a block; a list inside a list item follows it closely."""
        return 0 if tag in LISTS and self.names["li"] else BLOCKS[tag]

    def _nearest(self, tags: tuple[str, ...]) -> Element | None:
        return next((e for e in reversed(self.open) if e.tag in tags), None) if any(self.names[t] for t in tags) else None

    def _read_rules(self, css: str) -> None:
        """Remember which elements the page's own style rules remove; rules for some screens only do not count."""
        css = re.sub(r"@[^{;]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", "", re.sub(r"/\*.*?\*/", "", css, flags=re.S))
        for selectors, rule in STYLE_RULE.findall(css):
            if REMOVED.search(rule):
                found = (SIMPLE_SELECTOR.fullmatch(selector.strip()) for selector in selectors.split(","))
                self.removed |= {((m[1] or "").lower(), m[2] or "") for m in found if m and m[0]}

    def _removed_by_rule(self, tag: str, values: dict[str, str | None]) -> bool:
        """Whether such a rule names the element."""
        if not self.removed:
            return False
        marks = ["", *("." + c for c in (values.get("class") or "").split()), "#" + (values.get("id") or "")]
        return any((name, mark) in self.removed for name in ("", tag) for mark in marks)

    def _end(self, tags: frozenset[str], limits: frozenset[str]) -> None:
        """Close the nearest element named in ``tags`` unless one of ``limits`` comes first."""
        if not any(self.names[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                while len(self.open) > at:
                    self._close(self.open.pop())
                return
            if self.open[at].tag in limits:
                return

    def _close(self, element: Element) -> None:
        self.pre -= element.tag in ("pre", "textarea")
        self.names[element.tag] -= 1
        if element.hidden:
            return
        if element.box:
            self.boxes.pop()
            text = element.box.text()
            if element.tag == "li":
                outer = self._nearest(("ul", "ol"))
                if outer:
                    outer.items += 1
                mark = f"{outer.items}. " if outer and outer.tag == "ol" else "- "
                if text:
                    self.boxes[-1].add(mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(mark), text))
            else:
                table = self._nearest(("table",))
                if table:
                    if not table.rows:
                        table.rows.append([])
                    table.rows[-1].append(Cell(text, *element.span))
                elif text:
                    self.boxes[-1].add(text)
        elif element.rows is not None:
            text = aligned(element.rows)
            self.boxes[-1].end_line(1)
            if text:
                self.boxes[-1].add(text)
            self.boxes[-1].gap = 1
        elif element.tag in BLOCKS:
            self.boxes[-1].end_line(self._gap(element.tag))
        elif element.tag in APART and self._nearest(DRAWN):
            self.handle_data(" ")

    def text(self) -> str:
        """The page's text after the end of the input."""
        self.close()
        while len(self.open) > 1:
            self._close(self.open.pop())
        return self.boxes[0].text()


def visible_text(html: str | None) -> str:
    """The visible text of one page; null counts as empty."""
    page = Page()
    page.feed(html or "")
    return page.text()


@F.pandas_udf(T.StringType())
def visible_text_column(pages: pd.Series) -> pd.Series:
    """``visible_text`` of each page."""
    return pages.map(visible_text)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and its visible text; empty for null, empty or invisible pages."""
    return pages.select("page_id", "url", visible_text_column(F.coalesce("html", F.lit(""))).alias("text"))
