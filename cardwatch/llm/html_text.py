"""Renders HTML to the text a reader sees, with blocks, lists and tables laid out in plain characters."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.text import per_value

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist audio video canvas object iframe".split())
#: Hidden parts of drawings and formulas; elsewhere these names mean nothing.
HIDDEN_IN_DRAWINGS = frozenset("defs symbol desc metadata clippath mask pattern marker annotation annotation-xml".split())
#: Inside these, a drawing or formula holds ordinary page content.
_PAGE_CONTENT = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
#: Page elements that end a drawing or formula left open.
_NEVER_DRAWN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong "
    "strike sub sup table tt u ul var".split()
)
#: Parts of drawings and formulas that stand apart from their neighbours.
_APART = frozenset(("text", "mtd"))
#: Lines of margin above and below each block.
BLOCKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre figure table fieldset hr".split(), 1) | dict.fromkeys(
    "html body address article aside details dd div dt figcaption footer form header li main nav section summary tr caption legend center".split(), 0
)
#: An opening tag ends these open elements, up to the first element of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("select", "input", "textarea"), ({"select"}, {"table", "td", "th"})), "body": ({"head"}, {"html"}),
}
#: The parts of a table and where each belongs: directly in the nearest open one of these.
TABLE_PLACES = {
    "td": {"tr", "tbody", "thead", "tfoot", "table"}, "th": {"tr", "tbody", "thead", "tfoot", "table"}, "tr": {"tbody", "thead", "tfoot", "table"},
    "col": {"colgroup", "table"}, **dict.fromkeys(("tbody", "thead", "tfoot", "colgroup", "caption"), {"table"}),
}
#: Elements that hold only parts of a table; text and other elements in them are shown in front of the table.
_ONLY_PARTS = frozenset("table tbody thead tfoot tr colgroup".split())
#: Tables nested deeper than this are laid out as plain blocks.
DEEPEST_TABLE = 30
_HEAD = frozenset("base link meta script style template title noscript head".split())
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)

    @property
    def hidden(self) -> bool:
        a = self.attributes
        return self.tag in HIDDEN or "hidden" in a or (self.tag == "dialog" and "open" not in a) or bool(_HIDING_STYLE.search(a.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Builds elements from tags, adding the ends and starts that authors may leave out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        while tag in _NEVER_DRAWN and (drawing := self._drawing()):
            del self.open[drawing:]
        if tag in HIDDEN_IN_DRAWINGS and self._drawing():
            attrs = [*attrs, ("hidden", None)]
        if tag == "table" and sum(element.tag == "table" for element in self.open) >= DEEPEST_TABLE:
            tag = "div"
        if tag not in _HEAD:
            self._end({"head"}, set())
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "li", "div", "table", "blockquote", "section", "article"})
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag in TABLE_PLACES:
            place = next((depth for depth in range(len(self.open) - 1, 0, -1) if self.open[depth].tag in TABLE_PLACES[tag]), None)
            if place:
                del self.open[place + 1:]
        elif tag == "form" and self.open[-1].tag in _ONLY_PARTS:
            return  # such a form holds nothing: what follows belongs to the table
        if tag in ("td", "th") and self.open[-1].tag in ("table", "tbody", "thead", "tfoot"):
            self._start("tr", [])
        self._start(tag, attrs)
        if tag in VOID:
            self.open.pop()

    def _drawing(self) -> int:
        """The depth of the open drawing or formula whose own content comes next, or 0."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ("svg", "math"):
                return depth
            if self.open[depth].tag in _PAGE_CONTENT or self.open[depth].tag in _NEVER_DRAWN:
                return 0
        return 0

    def _start(self, tag: str, attrs) -> None:
        element = Element(tag, dict(attrs))
        self._put(element, tag in TABLE_PLACES)
        self.open.append(element)

    def _put(self, node: Element | str, fits: bool) -> None:
        """Adds ``node`` to the open element, or in front of the open table if it doesn't fit between the table's parts."""
        if not fits and self.open[-1].tag in _ONLY_PARTS:
            table = next((depth for depth in range(len(self.open) - 1, 0, -1) if self.open[depth].tag == "table"), None)
            if table:
                # An open table is the last child of the element around it.
                while self.open[table - 1].tag in _ONLY_PARTS:
                    table -= 1
                self.open[table - 1].children.insert(-1, node)
                return
        self.open[-1].children.append(node)

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Ends the outermost open element of ``tags`` inside the nearest one of ``limits``, with all in it."""
        at = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in limits:
                break
            if self.open[depth].tag in tags:
                at = depth
        if at:
            del self.open[at:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash ends void elements, drawings, formulas and the elements inside them; others stay open."""
        ends = tag in ("svg", "math") or (tag not in _NEVER_DRAWN and self._drawing() > 0)
        self.handle_starttag(tag, attrs)
        if ends and tag not in VOID and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return  # a stray end tag does not leave its cell

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._end({"head"}, set())
        self._put(data, not data.strip(" \t\n\r\f"))

    def unknown_decl(self, data: str) -> None:
        if data.startswith("CDATA[") and self._drawing():
            self.handle_data(data.removeprefix("CDATA["))


class Layout:
    """Lines of text; white space collapses and margins of neighbours overlap, as on a page."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.margin = 0
        self.space = False
        self.indent = ""
        self.marker = ""

    def text(self, data: str) -> None:
        shown = _SPACE.sub(" ", data)
        if shown.strip(" "):
            if self.line and (self.space or shown[0] == " "):
                self.line += " "
            self.line += shown.strip(" ")
            self.space = shown[-1] == " "
        elif shown:
            self.space = True

    def verbatim(self, data: str) -> None:
        first, *rest = data.expandtabs(8).replace("\r\n", "\n").split("\n")
        self.line += first
        for line in rest:
            self.end_line(True)
            self.line = line

    def end_line(self, even_empty: bool = False) -> None:
        if self.line or even_empty:
            if self.lines:
                self.lines += [""] * self.margin
            self.margin = 0
            self.lines.append((self.indent[:len(self.indent) - len(self.marker)] + self.marker + self.line).rstrip())
            self.marker = ""
        self.line, self.space = "", False

    def block(self, margin: int) -> None:
        self.end_line()
        self.margin = max(self.margin, margin)


def _options(select: Element) -> list[Element]:
    """What a closed menu shows, the option chosen last or else the first one, or all options of an open list."""
    options, todo = [], [(child, False) for child in reversed(select.children)]
    while todo:
        node, disabled = todo.pop()
        if isinstance(node, Element) and not node.hidden:
            disabled = disabled or "disabled" in node.attributes
            if node.tag == "option":
                options.append((node, disabled))
            else:
                todo += [(child, disabled) for child in reversed(node.children)]
    size = select.attributes.get("size") or ""
    if "multiple" in select.attributes or (size.isascii() and size.isdigit() and size.strip("0") not in ("", "1")):
        return [option for option, _ in options]
    chosen = [option for option, _ in options if "selected" in option.attributes]
    return chosen[-1:] or [option for option, disabled in options if not disabled][:1]


def _width(text: str) -> int:
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _rows(table: Element) -> list[list[Element]]:
    rows = []
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                rows.append([c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th") and not c.hidden])
            elif child.tag in ("thead", "tbody", "tfoot"):
                rows += _rows(child)
    return rows


def _span(cell: Element) -> int:
    value = cell.attributes.get("colspan") or ""
    return min(1000, max(1, int(value))) if value.isascii() and value.isdigit() and len(value) < 5 else 1


def _table(table: Element, out: Layout) -> None:
    """Cells side by side, each column as wide as its widest cell that spans no other."""
    for child in table.children:
        if not isinstance(child, Element) or child.tag not in ("tr", "thead", "tbody", "tfoot", "colgroup"):
            _render([child], out)  # captions, and whatever else lies between rows
    out.block(0)
    rows = [[(_span(cell), _lines(cell.children)) for cell in row] for row in _rows(table)]
    widths: dict[int, int] = {}
    for row in rows:
        at = 0
        for span, lines in row:
            if span == 1:
                widths[at] = max(widths.get(at, 0), *map(_width, lines), 0)
            at += span
    for row in rows:
        for number in range(max((len(lines) for _, lines in row), default=0)):
            line, at, due = "", 0, 0
            for span, lines in row:
                shown = lines[number] if number < len(lines) else ""
                if shown:
                    line += " " * (due - _width(line)) + shown
                due = max(due + sum(widths.get(c, 0) + 2 for c in range(at, at + span)), _width(line) + 2)
                at += span
            out.line = line
            out.end_line()


def _lines(nodes: list[Element | str]) -> list[str]:
    out = Layout()
    _render(nodes, out)
    out.end_line()
    return out.lines


def _render(nodes: list[Element | str], out: Layout, verbatim: bool = False) -> None:
    """Lays out visible nodes in order; a stack of its own lets pages nest as deep as they like."""
    todo: list = [(node, verbatim, None) for node in reversed(nodes)]
    counters: list[list[int] | None] = []
    while todo:
        node, plain, finish = todo.pop()
        if finish:
            finish()
        elif isinstance(node, str):
            (out.verbatim if plain else out.text)(node)
        elif node.hidden:
            continue
        elif node.tag == "br":
            out.end_line(True)
        elif node.tag == "img":
            out.text(node.attributes.get("alt") or "")
        elif node.tag == "select":
            shown = [[" ", *([label] if (label := option.attributes.get("label")) else option.children), " "] for option in _options(node)]
            todo += [(child, False, None) for option in reversed(shown) for child in reversed(option)]
        elif node.tag == "table":
            out.block(1)
            _table(node, out)
            out.block(1)
        else:
            margin, indent = BLOCKS.get(node.tag), out.indent
            if node.tag in ("ul", "ol") and counters:
                margin = 0
            if margin is not None:
                out.block(margin)
            if node.tag in ("ul", "ol"):
                start = node.attributes.get("start") or "1"
                counters.append([int(start) if start.isascii() and start.isdigit() else 1] if node.tag == "ol" else None)
            elif node.tag == "li":
                counter = counters[-1] if counters else None
                out.marker = f"{counter[0]}. " if counter else "- "
                if counter:
                    counter[0] += 1
                out.indent += " " * len(out.marker)
            elif node.tag in ("blockquote", "dd"):
                out.indent += "    "
            elif node.tag == "hr":
                out.line = "---"
            elif node.tag in _APART:
                out.text(" ")

            def end(node=node, margin=margin, indent=indent) -> None:
                if margin is not None:
                    out.block(margin)
                out.indent = indent
                if node.tag == "li":
                    out.marker = ""
                if node.tag in _APART:
                    out.text(" ")
                if node.tag in ("ul", "ol"):
                    counters.pop()

            todo.append((None, plain, end))
            todo += [(child, plain or node.tag in ("pre", "textarea", "listing"), None) for child in reversed(node.children)]


def html_to_text(html: str | None) -> str | None:
    """All visible text of a page; null for null."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines([builder.root])).strip("\n")


def render_pages(pages: DataFrame, *, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of each in the column ``into``, which is replaced if it exists.

    Nothing is shuffled.  Broken markup is read as far as it goes and never fails; null stays null, and a page
    without visible text gives an empty text.
    """
    return pages.withColumn(into, per_value(lambda: html_to_text, pa.string(), "string")(F.col(html)))
