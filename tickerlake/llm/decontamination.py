"""Benchmark decontamination by an exact search for each item's shingles.

An item is found in a text where a window of the item's length holds enough of its five-word
shingles, by weight.  Items of fewer words are one shingle of their own length.  A text that is
shorter than the item is one window.

Shingles of the benchmark are looked up in every text.  Only items of which the whole text holds
enough are then searched window by window, so no window that would pass is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import owner, shingles, text_chunks, words

SHINGLE = 5


@dataclass
class BenchmarkIndex:
    """The shingles of a set of benchmark items, and which items hold each."""

    ids: list
    sizes: np.ndarray  # words of each item
    known: np.ndarray  # all shingles of the benchmark, sorted
    near: np.ndarray  # whether any known shingle starts with these 20 bits
    first: np.ndarray  # by known shingle: where its items start in the next two, and the end
    items: np.ndarray
    weights: np.ndarray  # share of the item's weight that the shingle has
    short: list[int]  # the sizes below SHINGLE that items have


def build_index(item_ids: list, texts: list[str | None]) -> BenchmarkIndex:
    """Index benchmark items; those without a word are left out.

    Shingles are weighted by how few items hold them, so that phrases common to the whole
    benchmark count for less.
    """
    hashes, bounds = words(pa.array(texts, pa.string()))
    grams, gram_bounds = shingles(hashes, bounds, SHINGLE)
    used = np.flatnonzero(np.diff(bounds))
    item = np.searchsorted(used, owner(gram_bounds))
    known, number = np.unique(grams, return_inverse=True)
    held, times = np.unique(number * max(len(used), 1) + item, return_counts=True)
    number, item = held // max(len(used), 1), held % max(len(used), 1)
    spread = np.bincount(number, minlength=len(known))
    weights = times * np.log1p(len(used) / np.maximum(spread, 1))[number]
    weights = weights / np.bincount(item, weights, len(used))[item]
    near = np.zeros(1 << 20, dtype=bool)
    near[(known >> np.uint64(44)).astype(np.int64)] = True
    sizes = np.diff(bounds)[used]
    return BenchmarkIndex([item_ids[k] for k in used], sizes, known, near, np.concatenate([[0], np.cumsum(spread)]),
                          item, weights, sorted(set(sizes[sizes < SHINGLE].tolist())))


def _hits(grams: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """Places of the benchmark's shingles among `grams`, and their numbers."""
    places = np.flatnonzero(index.near[(grams >> np.uint64(44)).astype(np.int64)])
    number = np.minimum(np.searchsorted(index.known, grams[places]), len(index.known) - 1)
    same = index.known[number] == grams[places]
    return places[same], number[same]


def _items(numbers: np.ndarray, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle number all its entries in the index: position in `numbers`, and entry."""
    times = index.first[numbers + 1] - index.first[numbers]
    row = np.repeat(np.arange(len(numbers)), times)
    return row, np.arange(len(row)) + np.repeat(index.first[numbers] - np.cumsum(times) + times, times)


def _best_window(places: list[int], numbers: list[int], weights: list[float], held: int) -> tuple[float, int]:
    """Largest weight of distinct shingles within `held` places, and where that window starts."""
    inside: dict[int, int] = {}
    best, start, share, oldest = 0.0, 0, 0.0, 0
    for place, number, weight in zip(places, numbers, weights):
        while places[oldest] <= place - held:
            inside[numbers[oldest]] -= 1
            if not inside[numbers[oldest]]:
                share -= weights[oldest]
            oldest += 1
        if not inside.get(number):
            share += weight
        inside[number] = inside.get(number, 0) + 1
        if share > best + 1e-9:
            best, start = share, max(place - held + 1, 0)
    return min(best, 1.0), start


def matches(places: np.ndarray, numbers: np.ndarray, index: BenchmarkIndex, similarity: float) -> list[tuple]:
    """Benchmark items in one text: (item number, similarity, first word of the best window)."""
    some = np.unique(numbers)
    row, entry = _items(some, index)
    total = np.bincount(index.items[entry], index.weights[entry], len(index.ids))
    enough = total >= similarity - 1e-9
    if not enough.any():
        return []
    wanted = enough[index.items[entry]]
    found = []
    order = np.argsort(numbers, kind="stable")
    edges = np.searchsorted(numbers[order], some, "left"), np.searchsorted(numbers[order], some, "right")
    row, entry = row[wanted], entry[wanted]
    for item in np.flatnonzero(enough).tolist():
        own = np.flatnonzero(index.items[entry] == item)
        at = np.concatenate([order[edges[0][k]:edges[1][k]] for k in row[own]])
        weight = np.repeat(index.weights[entry[own]], (edges[1] - edges[0])[row[own]])
        by_place = np.argsort(at)
        at, weight = at[by_place], weight[by_place]
        share, start = _best_window(places[at].tolist(), numbers[at].tolist(), weight.tolist(),
                                    max(int(index.sizes[item]) - SHINGLE, 0) + 1)
        if share >= similarity - 1e-9:
            found.append((item, share, start))
    return found


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                 items_per_pass: int = 20_000) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, similarity and first_word (where the best window starts).  Reads
    doc_id and text of `documents` and item_id and text of `benchmark`.  Documents and items
    that are null, empty or without words match nothing; an item that repeats is found under
    each of its ids.  The benchmark is held out data of bounded size: it is counted first, and
    more than `items_per_pass` items are worked off in several passes over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    passes = max(1, -(-items.count() // items_per_pass))
    out = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        rows = part.toArrow().sort_by("item_id")
        index = build_index(rows["item_id"].to_pylist(), rows["text"].to_pylist())
        found = _search(documents, index, similarity)
        out = found if out is None else out.unionByName(found)
    return out


def _search(documents: DataFrame, index: BenchmarkIndex, similarity: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)  # at most items_per_pass items

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for chunk in text_chunks(batches):
            if not index.ids:
                continue
            hashes, bounds = words(chunk["text"])
            grams, gram_bounds = shingles(hashes, bounds, SHINGLE)
            places, numbers = _hits(grams, index)
            text = np.searchsorted(gram_bounds, places, "right") - 1
            places = places - gram_bounds[text]
            for size in index.short:
                # A shorter item is one shingle, which is looked up among those of its size.
                short, short_bounds = shingles(hashes, bounds, size)
                at, number = _hits(short, index)
                whole = np.searchsorted(short_bounds, at, "right") - 1
                # Texts of no more words than this have the same shingle above.
                fits = np.diff(bounds)[whole] > size
                fits &= index.sizes[index.items[index.first[number]]] == size
                text, places, numbers = (np.concatenate(pair) for pair in (
                    (text, whole[fits]), (places, (at - short_bounds[whole])[fits]), (numbers, number[fits])))
            order = np.lexsort((places, text))
            text, places, numbers = text[order], places[order], numbers[order]
            rows = []
            cuts = np.flatnonzero(np.diff(text, prepend=-1, append=-1)) if len(text) else []
            for low, high in zip(cuts, cuts[1:]):
                rows += [(chunk["doc_id"][int(text[low])].as_py(), index.ids[item], share, start)
                         for item, share, start in matches(places[low:high], numbers[low:high], index, similarity)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    names=["doc_id", "item_id", "similarity", "first_word"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, similarity double, first_word long")
