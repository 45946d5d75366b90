"""The JSON state embedded in quote pages.

A quote page carries its data as ``root.App.main = {...};`` inside a script.
The quote-summary modules sit under ``context.dispatcher.stores.QuoteSummaryStore``;
numbers are wrapped as ``{"raw": ..., "fmt": ...}`` and missing ones are ``{}``.

:func:`quote_modules` gives the modules as delivered, with Spark's own JSON
functions.  Jobs that know the fields they want read them from there as
VARIANT.  Jobs that return whole documents need every value unwrapped at any
depth, which takes recursion; for those a small helper runs in Arrow batches
(``mapInArrow``) and emits compact, unwrapped JSON text.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.sources.batches import pieces
from tickerlake.sources.payloads import newest_payloads, of_kind

# Executors get these helpers with the task itself, so they need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STORE_MARKER = "root.App.main = "
STORE_PATH = ("context", "dispatcher", "stores", "QuoteSummaryStore")

MODULES_SCHEMA = "payload_id long, symbol string, module string, value_json string"
ENTRIES_SCHEMA = ("payload_id long, symbol string, module string, pos int, key string, "
                  "value_json string")
LEAVES_SCHEMA = "payload_id long, symbol string, path string, value_text string, value_num double"
ARROW_TYPES = {"payload_id": pa.int64(), "pos": pa.int32(), "value_num": pa.float64()}  # others are text


def load_store(body: str | None, **numbers):
    """The QuoteSummaryStore object of one page, or None when absent or unreadable.

    ``numbers`` holds the JSON decoder's own settings for numbers.
    """
    if not body:
        return None
    i = body.find(STORE_MARKER)
    if i < 0:
        return None
    try:
        doc, _ = json.JSONDecoder(**numbers).raw_decode(body, i + len(STORE_MARKER))
    except ValueError:
        return None
    for key in STORE_PATH:
        if not isinstance(doc, dict):
            return None
        doc = doc.get(key)
    return doc if isinstance(doc, dict) else None


def unwrap(value):
    """Replace every object holding ``raw`` by its raw value and every ``{}`` by None."""
    if isinstance(value, dict):
        if "raw" in value:
            return value["raw"]
        if not value:
            return None
        return {k: unwrap(v) for k, v in value.items()}
    if isinstance(value, list):
        return [unwrap(v) for v in value]
    return value


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


class _Written(float):
    """A JSON number that keeps its text."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _leaf(value):
    """(text, number) of a scalar: text as it is written in the document."""
    if isinstance(value, _Written):
        return value.text, float(value)
    if value is None or isinstance(value, str):
        return value, None
    return compact(value), None


def _leaves(value, path):
    """(path, value_text, value_num) for each scalar, wrapped value or ``{}`` below ``path``."""
    if isinstance(value, dict):
        if "raw" in value:
            yield path, *_leaf(value["raw"])
        elif not value:
            yield path, None, None
        else:
            for k, v in value.items():
                yield from _leaves(v, f"{path}.{k}" if path else k)
    elif isinstance(value, list):
        for i, v in enumerate(value):
            yield from _leaves(v, f"{path}.{i}" if path else str(i))
    else:
        yield path, *_leaf(value)


def _explode_store(batches, level: str):
    numbers = {"parse_float": _Written, "parse_int": _Written} if level == "leaves" else {}
    for batch in pieces(batches):
        rows = []
        for pid, symbol, body in zip(*(batch[c].to_pylist() for c in ("payload_id", "symbol", "body"))):
            store = load_store(body, **numbers)
            if store is None:
                continue
            if level == "leaves":
                for path, text, num in _leaves(store, ""):
                    rows.append((pid, symbol, path, text, num))
                continue
            for module, value in store.items():
                if level == "modules":
                    rows.append((pid, symbol, module, compact(unwrap(value))))
                elif isinstance(value, dict):
                    for pos, (key, v) in enumerate(value.items()):
                        rows.append((pid, symbol, module, pos, key, compact(unwrap(v))))
        cols = {"modules": ["payload_id", "symbol", "module", "value_json"],
                "entries": ["payload_id", "symbol", "module", "pos", "key", "value_json"],
                "leaves": ["payload_id", "symbol", "path", "value_text", "value_num"]}[level]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, ARROW_TYPES.get(c, pa.string())) for c, values in zip(cols, zip(*rows))], cols)


def _apply(pages: DataFrame, level: str, schema: str) -> DataFrame:
    pages = pages.filter(F.col("body").contains(STORE_MARKER))
    return pages.select("payload_id", "symbol", "body").mapInArrow(
        lambda it: _explode_store(it, level), schema)


def quote_modules(pages: DataFrame) -> DataFrame:
    """One row per quote-summary module of each page, its value as JSON text with wrapped numbers.

    The JSON reader stops at the end of the embedded object, so the script
    and markup after it do no harm.
    """
    start = F.instr("body", STORE_MARKER) + len(STORE_MARKER)
    store = F.get_json_object(F.substring(F.col("body"), start, F.length("body")),
                              "$." + ".".join(STORE_PATH))
    return pages.filter(F.col("body").contains(STORE_MARKER)).select(
        "payload_id", "symbol",
        F.explode(F.from_json(store, "map<string,string>")).alias("module", "value_json"))


def store_modules(pages: DataFrame) -> DataFrame:
    """One row per quote-summary module with its unwrapped value as compact JSON text."""
    return _apply(pages, "modules", MODULES_SCHEMA)


def store_entries(pages: DataFrame) -> DataFrame:
    """One row per key of each object module: position, key and unwrapped JSON value."""
    return _apply(pages, "entries", ENTRIES_SCHEMA)


def store_leaves(pages: DataFrame) -> DataFrame:
    """One row per leaf path of the store: scalars, wrapped values and ``{}``."""
    return _apply(pages, "leaves", LEAVES_SCHEMA)


def quote_pages(payloads: DataFrame) -> DataFrame:
    return of_kind(payloads, "quote_page")


def newest_quote_pages(payloads: DataFrame) -> DataFrame:
    """Per symbol the newest quote page that holds embedded state."""
    usable = F.col("usable") if "usable" in payloads.columns else F.col("body").contains(STORE_MARKER)
    return newest_payloads(payloads, "quote_page", usable)
