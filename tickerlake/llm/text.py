"""Vectorised access to the texts of Arrow batches: bytes, words and their hashes.

The operators work on whole batches with numpy.  A word is a run of ASCII
letters, digits and non-ASCII bytes; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_WORD = np.zeros(256, dtype=bool)
_WORD[128:] = True
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _WORD[ord(_first):ord(_last) + 1] = True

_PRIME = np.uint64(0x100000001B3)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices holding about `limit` bytes of text, at least one row each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def joined_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a newline, and their n + 1 offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()),
                                        pa.scalar("\n", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every word."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = _WORD[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    power = np.full(int(lengths.max()), _PRIME, dtype=np.uint64)
    power = np.multiply.accumulate(power)
    values = raw[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(values * power[place], first) + lengths.astype(np.uint64))


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and the n + 1 offsets of each text's words."""
    raw, offsets = joined_bytes(texts)
    starts, ends = word_spans(raw)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words, and their offsets by text.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(offsets[:-1] - bounds[:-1], made) + np.arange(int(bounds[-1]))
    width = np.repeat(np.minimum(counts, size), made)
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        there = width > k
        out[there] = out[there] * _PRIME + hashes[first[there] + k] + np.uint64(k)
    return mix(out), bounds


def owner(offsets: np.ndarray) -> np.ndarray:
    """The text number of every element, from the offsets by text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
