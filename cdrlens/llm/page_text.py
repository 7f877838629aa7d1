"""The visible text of web pages, laid out as a browser would.

A page becomes a tree first: elements whose end tag may be left out are closed by what follows
them, and stray end tags are ignored. The text of every visible element is kept, with an empty
line between blocks, markers for list items and table cells aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Element groups of the HTML standard.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noframes iframe xmp".split())
UNSEEN = frozenset("head script style template noscript title iframe noframes object audio video canvas datalist select svg".split())
# All that may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table ul".split()
)
# Elements inside these follow XML rules, so "/>" closes them; inside those of the second group, HTML's rules hold again.
FOREIGN = frozenset("svg math".split())
EMBEDDING = frozenset("foreignobject desc mi mo mn ms mtext".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# An opening tag ends the open elements of its row, up to an element named after the bar.
CLOSED_BY = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th caption colgroup", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "tbody": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "tfoot": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "option": ("option", "select datalist"),
    "body": ("head", "html"),
} | {tag: ("p", "button table td th caption") for tag in BLOCKS - {"li", "dt", "dd", "body", "html"}}
CLOSED_BY = {tag: (frozenset(ends.split()), frozenset(limit.split())) for tag, (ends, limit) in CLOSED_BY.items()}

# A quote only counts after an equals sign. A tag or value left open goes on to the end of the page.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)"""
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
# A declaration of a style ends at a semicolon outside strings and brackets; what is left open ends with the style.
STRING = r"""(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))"""
DECLARATION = re.compile(rf"""(?<![-\w])([-\w]++)\s*+:((?:[^;"'(]|{STRING}|\((?:[^)"']|{STRING})*+(?:\)|\Z))*+)""")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
SPACE = re.compile(r"[ \t\n\r\f]+")


def read_attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; of a repeated attribute the first one counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape(value[1:-1] if value[:1] in ("'", '"') else value))
    return found


def style_shows(style: str) -> tuple[bool, bool | None]:
    """Whether the declarations in force leave an element out, and whether they say that it is visible.

    Visibility is null if they do not say so; then it is as for the element around.
    """
    force: dict[str, tuple[bool, str]] = {}
    for name, value in DECLARATION.findall(COMMENT.sub(" ", style)):
        value, mark, _ = value.lower().partition("!")
        if bool(mark) >= force.get(name.lower(), (False, ""))[0]:
            force[name.lower()] = bool(mark), value.strip()
    visibility = force.get("visibility", (False, ""))[1]
    return force.get("display", (False, ""))[1] == "none", {"hidden": False, "collapse": False, "visible": True}.get(visibility)


class Node:
    """An element with its children, which are nodes and texts."""

    __slots__ = ("tag", "children", "hidden", "visible", "start", "span")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag = tag
        self.children: list[Node | str] = []
        found = read_attributes(attributes) if attributes else {}
        left_out, self.visible = style_shows(found["style"]) if "style" in found else (False, None)
        self.hidden = tag in UNSEEN or "hidden" in found or left_out
        number = re.match(r"\s*(\d{1,9})", found.get("start", "")) if tag == "ol" else None
        self.start = int(number[1]) if number else 1
        columns = re.match(r"\s*(\d{1,9})", found.get("colspan", ""))
        self.span = min(max(int(columns[1]), 1), 1000) if columns else 1


class OpenElements:
    """The open elements from the root inwards, and the places of each tag name among them.

    The root has place 0, is never closed and stands for "none" in what the searches return.
    """

    def __init__(self, root: Node) -> None:
        self._nodes = [root]
        self._places: defaultdict[str, list[int]] = defaultdict(list)

    @property
    def current(self) -> Node:
        return self._nodes[-1]

    def push(self, node: Node) -> None:
        self._places[node.tag].append(len(self._nodes))
        self._nodes.append(node)

    def innermost(self, tags: Iterable[str]) -> int:
        return max((self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0)

    def outermost(self, tags: Iterable[str], inside: int) -> int:
        """The first place after ``inside`` that holds one of the tags."""
        found = [places[bisect_right(places, inside)] for tag in tags if (places := self._places.get(tag)) and places[-1] > inside]
        return min(found, default=0)

    def end_head(self) -> None:
        """Close the head if it is the current element."""
        if self.current.tag == "head":
            self.close(len(self._nodes) - 1)

    def add_text(self, text: str) -> None:
        if text.strip(" \t\n\r\f"):
            self.end_head()
        self.current.children.append(text)

    def close(self, place: int) -> None:
        """Close the element at a place and all inside it."""
        while place and len(self._nodes) > place:
            self._places[self._nodes.pop().tag].pop()


def parse(html: str) -> Node:
    """The element tree of a page; any text gives a tree."""
    root = Node("html")
    opened, at = OpenElements(root), 0
    while token := TOKEN.search(html, at):
        if token.start() > at:
            opened.add_text(unescape(html[at : token.start()]))
        at = token.end()
        if not token[2]:
            continue
        if not token[4]:
            return root  # browsers drop a tag that the page ends in
        tag = token[2].lower()
        if token[1]:
            opened.close(opened.innermost((tag,)))
            continue
        ends, limits = CLOSED_BY.get(tag, ((), ()))
        if opened.innermost(ends):
            opened.close(opened.outermost(ends, inside=opened.innermost(limits)))
        if tag == "html":
            continue
        if tag not in IN_HEAD:
            opened.end_head()
        node = Node(tag, token[3])
        opened.current.children.append(node)
        # A slash at the end of an unquoted value belongs to the value.
        if token[3].endswith("/") and ATTRIBUTE.sub("", token[3]).endswith("/"):
            if tag in FOREIGN or opened.innermost(FOREIGN) > opened.innermost(EMBEDDING):
                continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            node.children.append(html[at : close.start() if close else len(html)])
            at = close.end() if close else len(html)
        elif tag not in VOID:
            opened.push(node)
    if at < len(html):
        opened.add_text(unescape(html[at:]))
    return root


class Flow:
    """Text put together with the gaps that blocks ask for."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self._breaks = 0
        self._gap = False

    def break_lines(self, lines: int) -> None:
        if self.parts:
            self._breaks = max(self._breaks, lines)
        self._gap = False

    def end_line(self) -> None:
        if self.parts:
            self._breaks += 1
        self._gap = False

    def add(self, text: str, exact: bool = False) -> None:
        if not exact:
            plain = SPACE.sub(" ", text)
            self._gap |= plain[:1] == " "
            text = plain.strip(" ")
        if text:
            if self._breaks:
                self.parts.append("\n" * self._breaks)
            elif self._gap and self.parts and not self.parts[-1].endswith("\n"):
                self.parts.append(" ")
            self.parts.append(text)
            self._breaks, self._gap = 0, not exact and plain[-1:] == " "

    def text(self) -> str:
        return "".join(self.parts).strip("\n")


def align(rows: list[list[tuple[str, int]]]) -> str:
    """Cells in columns of equal width, each with the number of columns it spans.

    A cell of several lines is joined to one. Cells that span columns use the room of all of them.
    """
    flat = [[(SPACE.sub(" ", cell), span) for cell, span in row] for row in rows if any(cell for cell, _ in row)]
    widths = [0] * max((sum(span for _, span in row) for row in flat), default=0)
    for spanning in (False, True):
        for row in flat:
            at = 0
            for cell, span in row:
                if (span > 1) == spanning:
                    room = sum(widths[at : at + span]) + 2 * (span - 1)
                    widths[at + span - 1] += max(0, len(cell) - room)
                at += span
    lines = []
    for row in flat:
        parts, at = [], 0
        for cell, span in row:
            parts.append(cell.ljust(sum(widths[at : at + span]) + 2 * (span - 1)))
            at += span
        lines.append("  ".join(parts).rstrip())
    return "\n".join(lines)


def render(root: Node) -> str:
    """The visible text of a tree. Works through a list of steps, so depth is no limit."""
    page = Flow()
    flows, lists, tables, exact = [page], [], [], 0
    visible = [True]
    steps: list[tuple[str, Node | str]] = [("open", root)]
    while steps:
        step, node = steps.pop()
        if isinstance(node, str):
            if visible[-1]:
                flows[-1].add(node, exact=exact > 0)
            continue
        tag = node.tag
        space = 2 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > (step == "close")) else 1
        if step == "open":
            if node.hidden:
                continue
            if tag == "br":
                flows[-1].end_line()
                continue
            visible.append(visible[-1] if node.visible is None else node.visible)
            if tag in BLOCKS:
                flows[-1].break_lines(space)
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, node.start])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                if visible[-1]:
                    flows[-1].add("  " * max(0, len(lists) - 1) + (f"{kind[1]}. " if kind[0] == "ol" else "- "), exact=True)
                kind[1] += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th", "caption") and tables:
                flows.append(Flow())
            exact += tag == "pre"
            steps.append(("close", node))
            steps.extend(("open", child) for child in reversed(node.children))
            continue
        visible.pop()
        exact -= tag == "pre"
        if tag in ("ul", "ol", "menu"):
            lists.pop()
        elif tag in ("td", "th", "caption") and tables:
            cell = flows.pop().text()
            if tag == "caption" or not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append((cell, node.span))
        elif tag == "table":
            flows[-1].add(align(tables.pop()), exact=True)
        if tag in BLOCKS:
            flows[-1].break_lines(space)
    return page.text()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every row of ``page_id, html``; a null page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [render(parse(html)) if html else "" for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), pa.array(texts, pa.string())], ["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(run, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page of the folder."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
