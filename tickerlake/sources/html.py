"""HTML tables of saved pages as rows of cells.

Spark has no HTML reader, and its ``xpath`` functions need well-formed XML,
which these pages are not (``&nbsp;``, unclosed cells).  Pages are parsed in
Arrow batches with the standard library's ``html.parser`` inside
``mapInArrow``; everything downstream works on the resulting rows with
native expressions.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.batches import pieces

# Executors get the parser with the task itself, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTML_ROWS_SCHEMA = ("payload_id long, kind string, symbol string, table_pos int, row_pos int, "
                    "table_class string, is_header boolean, cells array<string>")
TABLE_ROW = ("struct<table_pos: int, row_pos: int, table_class: string, is_header: boolean, "
             "cells: array<string>>")
PAGE_COLUMNS = ("payload_id", "kind", "symbol", "body")
ARROW_TYPES = {"payload_id": pa.int64(), "kind": pa.string(), "symbol": pa.string(),
               "table_pos": pa.int32(), "row_pos": pa.int32(), "table_class": pa.string(),
               "is_header": pa.bool_(), "cells": pa.list_(pa.string())}


class _TableParser(HTMLParser):
    """Collects every <table> in document order with its rows and cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables = []   # [table_class, [(is_header, [cells])]]
        self.open = []     # stack of open tables: dict(index, in_thead, row, cell)

    def _close_cell(self, t):
        if t["cell"] is not None:
            t["row"][1].append("".join(t["cell"]).replace("\xa0", " ").strip())
            if not t["cell_is_th"]:
                t["row_all_th"] = False
            t["cell"] = None

    def _close_row(self, t):
        self._close_cell(t)
        if t["row"] is not None:
            cells = t["row"][1]
            is_header = t["row"][0] or (len(cells) > 0 and t["row_all_th"])
            self.tables[t["index"]][1].append((is_header, cells))
            t["row"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            cls = dict(attrs).get("class")
            self.tables.append([cls, []])
            self.open.append({"index": len(self.tables) - 1, "in_thead": False, "row": None,
                              "cell": None, "cell_is_th": False, "row_all_th": True})
            return
        if not self.open:
            return
        t = self.open[-1]
        if tag == "thead":
            t["in_thead"] = True
        elif tag in ("tbody", "tfoot"):
            self._close_row(t)
            t["in_thead"] = False
        elif tag == "tr":
            self._close_row(t)
            t["row"] = (t["in_thead"], [])
            t["row_all_th"] = True
        elif tag in ("td", "th"):
            if t["row"] is None:
                t["row"] = (t["in_thead"], [])
                t["row_all_th"] = True
            self._close_cell(t)
            t["cell"] = []
            t["cell_is_th"] = tag == "th"

    def handle_endtag(self, tag):
        if not self.open:
            return
        t = self.open[-1]
        if tag == "table":
            self._close_row(t)
            self.open.pop()
        elif tag in ("td", "th"):
            self._close_cell(t)
        elif tag == "tr":
            self._close_row(t)
        elif tag == "thead":
            self._close_row(t)
            t["in_thead"] = False

    def handle_data(self, data):
        if self.open and self.open[-1]["cell"] is not None:
            self.open[-1]["cell"].append(data)

    def finish(self):
        self.close()
        while self.open:
            self._close_row(self.open.pop())
        return self.tables


def parse_tables(body: str | None) -> list:
    """[(table_class, [(is_header, cells)])] for every table of one page."""
    if not body:
        return []
    parser = _TableParser()
    parser.feed(body)
    return parser.finish()


def _rows_of_batches(batches):
    for batch in pieces(batches):
        rows = [(pid, kind, symbol, tpos, rpos, cls, bool(is_header), cells)
                for pid, kind, symbol, body in zip(*(batch[c].to_pylist() for c in PAGE_COLUMNS))
                for tpos, (cls, table) in enumerate(parse_tables(body))
                for rpos, (is_header, cells) in enumerate(table)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, ARROW_TYPES[c]) for c, values in zip(ARROW_TYPES, zip(*rows))],
                list(ARROW_TYPES))


def parsed_tables(bodies: pa.Array) -> pa.Array:
    """The table rows of each page as one array of structs (:data:`TABLE_ROW`)."""
    kind = pa.list_(pa.struct({c: t for c, t in ARROW_TYPES.items() if c not in PAGE_COLUMNS}))
    return pa.array([[{"table_pos": tpos, "row_pos": rpos, "table_class": cls,
                       "is_header": bool(is_header), "cells": cells}
                      for tpos, (cls, table) in enumerate(parse_tables(body))
                      for rpos, (is_header, cells) in enumerate(table)]
                     for body in bodies.to_pylist()], kind)


def html_rows(pages: DataFrame) -> DataFrame:
    """One row per table row of each page, keeping table, row and cell order.

    ``pages`` needs payload_id, kind, symbol and body.  Cell text has
    entities decoded, tags removed and surrounding white space trimmed;
    ``&nbsp;`` counts as a space and empty cells stay as empty strings.  Pages
    without tables, or without a body, give no rows.  Prepared pages hold
    their rows in ``tables`` and are not parsed again.
    """
    if "tables" in pages.columns:
        return pages.select("payload_id", "kind", "symbol", F.inline("tables"))
    return pages.select(*PAGE_COLUMNS).mapInArrow(_rows_of_batches, HTML_ROWS_SCHEMA)


def page_rows(payloads: DataFrame, kind_filter) -> DataFrame:
    """HTML rows of every payload whose kind matches ``kind_filter`` (a Column)."""
    return html_rows(payloads.filter(kind_filter))


def html_tables(payloads: DataFrame) -> DataFrame:
    """HTML rows of every payload whose kind ends in ``_page``."""
    return page_rows(payloads, F.col("kind").endswith("_page"))
