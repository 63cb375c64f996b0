"""The visible text of web pages, laid out as a browser would.

The tags of a page are read into a tree; end tags that authors leave out are
implied, as in ``<li>one<li>two``. Parts that a browser does not show are skipped. Blocks stand on
lines of their own, paragraphs and headings apart by a blank line, list items
behind a mark or their number, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.tables import table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("audio canvas datalist head iframe noscript object script style template title video".split())
# What can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Parts of drawings and formulas that are not shown, and elements in them that hold a page's own elements.
UNSEEN = set("annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split())
HOLDS_PAGE = set("annotation-xml desc foreignobject mi mn mo ms mtext title".split())
# Tags that end an open drawing or formula.
ENDS_DRAWING = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
                   "ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
SPACED = set("article blockquote dl figure form h1 h2 h3 h4 h5 h6 hr ol p pre section table ul".split())
BLOCKS = SPACED | set("address aside body caption dd details dialog div dt fieldset figcaption footer header html legend li main nav "
                      "option search summary tbody tfoot thead tr".split())
# Opening one of these ends the open elements named, up to the nearest of the borders.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    **{x: ({"tr", "td", "th", "thead", "tbody", "tfoot"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
}
CLOSES_PARAGRAPH = BLOCKS - {"option", "caption", "tbody", "tfoot", "thead", "tr", "li", "dd", "dt"}
KEEPS_PARAGRAPH = {"button", "td", "th", "table", "li", "div", "caption", "object"}
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Table columns are padded to their widest cell, but no wider than this.
WIDEST = 40


class Node:
    __slots__ = ("tag", "hidden", "start", "children")

    def __init__(self, tag: str, hidden: bool = False, start: int = 1):
        self.tag, self.hidden, self.start, self.children = tag, hidden, start, []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, however badly its tags match."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open, self.count = [self.root], {}

    def _close(self, depth: int):
        for node in self.open[depth:]:
            self.count[node.tag] -= 1
        del self.open[depth:]

    def _imply(self, ended: set[str], borders: set[str]):
        if not any(self.count.get(x) for x in ended):
            return
        last = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in borders:
                break
            if self.open[depth].tag in ended:
                last = depth
        if last:
            self._close(last)

    def _drawing(self) -> int:
        """The depth of the drawing or formula whose own elements are being read, or 0."""
        if self.count.get("svg") or self.count.get("math"):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ("svg", "math"):
                    return depth
                if self.open[depth].tag in HOLDS_PAGE:
                    break
        return 0

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        drawing = self._drawing()
        if drawing and tag in ENDS_DRAWING:
            self._close(drawing)
            drawing = 0
        if tag in CLOSES_PARAGRAPH:
            self._imply({"p"}, KEEPS_PARAGRAPH)
        if tag in IMPLIED:
            self._imply(*IMPLIED[tag])
        found = dict(attrs)
        start = found.get("start") or ""
        node = Node(tag, tag in HIDDEN or bool(drawing) and tag in UNSEEN or "hidden" in found or bool(INVISIBLE.search(found.get("style") or "")),
                    int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        drawn = tag in ("svg", "math") or self._drawing() and tag not in ENDS_DRAWING
        self.handle_starttag(tag, attrs)
        if drawn and tag not in VOID:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag):
        if self.count.get(tag):
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


class Lines:
    """Text under construction: lines, and how much space must follow the last one."""

    def __init__(self):
        self.lines, self.line, self.gap, self.mark = [], [], 0, ""

    def end(self, gap: int):
        """End the line; at least ``gap - 1`` blank lines follow it if more text comes."""
        text = "".join(self.line).rstrip(" ")
        if text.strip():
            self.lines.append(text)
            self.gap = 0
        self.line = []
        self.gap = max(self.gap, gap)

    def add(self, text: str, as_is: bool = False):
        if not self.line and not as_is:
            text = text.lstrip(" ")
        if text:
            if not self.line:
                if self.lines and self.gap > 1:
                    self.lines.append("")
                self.gap = 0
                self.line.append(self.mark)
                self.mark = ""
            elif not as_is and self.line[-1].endswith(" "):
                text = text.lstrip(" ")
            self.line.append(text)

    def text(self) -> str:
        self.end(0)
        return "\n".join(self.lines)


def grid(rows: list[list[str]]) -> list[str]:
    """Table rows as lines, with the cells of a column below each other."""
    rows = [[" ".join(cell.split("\n")) for cell in row] for row in rows]
    widths = [max((len(row[i]) for row in rows if i < len(row) and len(row[i]) <= WIDEST), default=0)
              for i in range(max(map(len, rows), default=0))]
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows]


def render(root: Node) -> str:
    """The text of a tree. Elements wait on a stack, so depth is no limit."""
    out, tables, lists, plain = [Lines()], [], [], 0
    todo: list = [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            if plain:
                for i, line in enumerate(item.split("\n")):
                    if i:
                        out[-1].end(1)
                    out[-1].add(line, as_is=True)
            else:
                out[-1].add(SPACE.sub(" ", item))
        elif isinstance(item, Node):
            if item.hidden:
                continue
            tag = item.tag
            if tag == "br":
                out[-1].end(1)
            elif tag in ("td", "th") and tables:
                out.append(Lines())
            elif tag in BLOCKS:
                out[-1].end(2 if tag in SPACED and not (tag in ("ul", "ol") and lists) else 1)
            if tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("ul", "ol"):
                lists.append([tag, item.start])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                out[-1].mark = "  " * (len(lists) - 1) + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
                kind[1] += 1
            plain += tag == "pre"
            todo.append((tag,))
            todo.extend(reversed(item.children))
        else:
            tag = item[0]
            plain -= tag == "pre"
            if tag in ("td", "th") and tables:
                cell = out.pop().text()
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(cell)
            elif tag == "table":
                out[-1].end(1)
                for line in grid([row for row in tables.pop() if any(row)]):
                    out[-1].add(line, as_is=True)
                    out[-1].end(1)
                out[-1].end(2)
            elif tag in ("ul", "ol"):
                lists.pop()
                out[-1].end(1 if lists else 2)
            elif tag in BLOCKS:
                out[-1].end(2 if tag in SPACED else 1)
                if tag == "li":
                    out[-1].mark = ""
    return out[0].text()


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees; empty for a null or empty page."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def _texts(batches):
    for batch in batches:
        texts = [visible_text(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page; null and empty pages have an empty text.

    Rows that repeat are all returned; other columns are ignored.
    """
    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(_texts, "page_id bigint, url string, text string"))


def visible_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of all pages of a folder."""
    return page_texts(table(spark, tables_dir, "pages"))
