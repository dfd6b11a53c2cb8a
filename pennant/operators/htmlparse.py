"""One parse per captured page, run on the executors with ``mapInArrow``.

The standard library tokenizer feeds a small tree builder that closes table
cells and rows implicitly, as HTML5 parsers do, and skips script, style and
comment text. Each page becomes one row holding the raw material that the
Spark jobs in :mod:`pennant.operators.pages` clean and explode:

* ``title``   text of the first title element (NULL without one)
* ``tables``  per table element in document order: the raw text of every
  descendant th, the 8 elements whose start tags precede the table (nearest
  first) with their tag and text, and per descendant tr its th/td flags and
  raw cell texts
* ``anchors`` per a element with an href: the decoded href and its text
* ``text``    every visible text node joined with newlines

Only per-page work happens in Python; grouping, ranking and joining stay in
Spark.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need no installed copy
# of the package to run the parse.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIDDEN_TEXT = {"script", "style", "template"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
             "meta", "param", "source", "track", "wbr"}
CELL_TAGS = {"td", "th"}
SECTION_TAGS = {"thead", "tbody", "tfoot"}
TITLE_TAGS = {"h1", "h2", "h3", "h4", "strong", "caption"}
LOOKBACK = 8
PART_BYTES = 1 << 20    # page text that is parsed at once; its elements take many times that

PASS_THROUGH = ["capture_id", "url", "source", "fetched_at"]

PARSED_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StructType([
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("prev", T.ArrayType(T.StructType([
            T.StructField("tag", T.StringType()),
            T.StructField("text", T.StringType()),
        ]))),
        T.StructField("rows", T.ArrayType(T.StructType([
            T.StructField("has_th", T.BooleanType()),
            T.StructField("has_td", T.BooleanType()),
            T.StructField("cells", T.ArrayType(T.StringType())),
        ]))),
    ]))),
    T.StructField("anchors", T.ArrayType(T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("text", T.StringType()),
])


class _Node:
    __slots__ = ("tag", "attrs", "children", "order")

    def __init__(self, tag: str, attrs: dict, order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.order = order


class _TreeBuilder(HTMLParser):
    """Builds element nodes; text children are plain str, hidden text is dropped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, -1)
        self.stack = [self.root]
        self.elements: list[_Node] = []
        self.strings: list[str] = []
        self.joins = False

    def _pop_to(self, idx: int) -> None:
        del self.stack[idx:]

    def _open_index(self, names: set[str], stop: set[str]) -> int:
        """Index of the innermost open element in names, not crossing stop tags."""
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return i
            if tag in stop:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        if tag == "table":      # a table that is open outside any cell ends here
            i = self._open_index({"table"}, CELL_TAGS | {"caption"})
            if i > 0:
                self._pop_to(i)
        if tag in CELL_TAGS:
            i = self._open_index(CELL_TAGS, {"table", "tr"})
            if i > 0:
                self._pop_to(i)
        elif tag == "tr":
            i = self._open_index({"tr"}, {"table"})
            if i > 0:
                self._pop_to(i)
            else:
                i = self._open_index(CELL_TAGS, {"table"})
                if i > 0:
                    self._pop_to(i)
        elif tag in SECTION_TAGS:
            i = self._open_index(SECTION_TAGS | {"tr"} | CELL_TAGS, {"table"})
            if i > 0:
                self._pop_to(i)
        elif tag in ("p", "li", "option"):
            i = self._open_index({tag}, {"table", "ul", "ol", "div", "select", "td", "th"})
            if i > 0:
                self._pop_to(i)
        node = _Node(tag, dict(attrs), len(self.elements))
        self.elements.append(node)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, dict(attrs), len(self.elements))
        self.elements.append(node)
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if tag == "table":
            stop = set()
        elif tag in CELL_TAGS | {"tr"} | SECTION_TAGS:
            stop = {"table"}
        else:                   # a stray end tag closes nothing outside its cell
            stop = CELL_TAGS | {"table"}
        i = self._open_index({tag}, stop)
        if i > 0:
            self._pop_to(i)

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.tag in HIDDEN_TEXT:
            return
        if self.joins and parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data     # a text with a plain "<" arrives in pieces
            self.strings[-1] += data
        else:
            parent.children.append(data)
            self.strings.append(data)
        self.joins = True

    def handle_comment(self, data):
        self.joins = False


def _strings(node: _Node) -> Iterator[str]:
    todo = [iter(node.children)]
    while todo:
        child = next(todo[-1], None)
        if child is None:
            todo.pop()
        elif isinstance(child, str):
            yield child
        elif child.tag not in HIDDEN_TEXT:
            todo.append(iter(child.children))


def _text(node: _Node) -> str:
    """Stripped non-empty text nodes joined by one space."""
    return " ".join(s for s in (t.strip() for t in _strings(node)) if s)


def _descendants(node: _Node, names: set[str]) -> Iterator[_Node]:
    todo = [iter(node.children)]
    while todo:
        child = next(todo[-1], None)
        if child is None:
            todo.pop()
        elif not isinstance(child, str):
            if child.tag in names:
                yield child
            todo.append(iter(child.children))


def without_open_end(body: str) -> str:
    """The page without a tag or comment that its end cuts off."""
    start = body.rfind("<!--")
    if start >= 0 and "-->" not in body[start:] and "</script" not in body[start:].lower():
        body = body[:start]
    start = body.rfind("<")
    if start >= 0 and ">" not in body[start:] and re.match(r"<(/?$|[/!?a-zA-Z])", body[start:]):
        body = body[:start]
    return body


def parse_page(body: str) -> dict:
    """Parse one page into the PARSED_SCHEMA fields other than capture_id."""
    builder = _TreeBuilder()
    builder.feed(without_open_end(body))
    builder.close()
    elements = builder.elements
    title = next((_text(e) for e in elements if e.tag == "title"), None)
    tables = []
    for table in (e for e in elements if e.tag == "table"):
        headers = [_text(th) for th in _descendants(table, {"th"})]
        prev = [{"tag": e.tag, "text": _text(e) if e.tag in TITLE_TAGS else ""}
                for e in reversed(elements[max(0, table.order - LOOKBACK):table.order])]
        rows = []
        for tr in _descendants(table, {"tr"}):
            cells = list(_descendants(tr, CELL_TAGS))
            rows.append({
                "has_th": any(c.tag == "th" for c in cells),
                "has_td": any(c.tag == "td" for c in cells),
                "cells": [_text(c) for c in cells],
            })
        tables.append({"headers": headers, "prev": prev, "rows": rows})
    anchors = [{"href": e.attrs["href"] if e.attrs["href"] is not None else "",
                "text": _text(e)}
               for e in elements if e.tag == "a" and "href" in e.attrs]
    return {"title": title, "tables": tables, "anchors": anchors,
            "text": "\n".join(builder.strings)}


_ARROW_SCHEMA = None


def _arrow_schema() -> pa.Schema:
    global _ARROW_SCHEMA
    if _ARROW_SCHEMA is None:
        from pyspark.sql.pandas.types import to_arrow_schema
        _ARROW_SCHEMA = to_arrow_schema(PARSED_SCHEMA)
    return _ARROW_SCHEMA


def _small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``PART_BYTES`` of page text each, one page at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column("body")), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > PART_BYTES:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _arrow_schema()
    for batch in chain.from_iterable(map(_small_parts, batches)):
        parsed = {name: [] for name in schema.names if name not in PASS_THROUGH}
        for body in batch.column("body"):
            for key, value in parse_page(body.as_py() or "").items():
                parsed[key].append(value)
        arrays = []
        for field in schema:
            if field.name in PASS_THROUGH:
                arrays.append(batch.column(field.name).cast(field.type))
            else:
                arrays.append(pa.array(parsed[field.name], type=field.type))
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Captured pages -> one parsed row per page (see module docstring)."""
    return pages.select(*PASS_THROUGH, "body").mapInArrow(_parse_batches, PARSED_SCHEMA)
