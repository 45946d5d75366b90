"""Removal of repeated passages with a common-prefix interval tree.

A byte goes when a string of `length` bytes that covers it also starts earlier.  Equal strings
have to meet without sorting every suffix of the corpus, so the work is narrowed first:

1. Each window of `length` bytes belongs to the smallest 32-byte gram in it, and to the side of
   the gram on which it has more bytes.  Windows of one gram and side form a stretch, and all
   of them hold the same core of gram and neighbouring bytes.  Equal windows have equal cores.
2. Stretches with equal cores meet in one task.  Equal stretches are settled there: the earliest
   stays.  Most cores occur once and are done with.
3. The few cores with different stretches around them, at the edges of repeated passages, get
   their bytes back.  An enhanced suffix array of these is scanned with a stack of common-prefix
   intervals; an interval whose occurrences differ in the byte before them is a maximal repeat,
   given with all its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import written
from tickerlake.llm.text import mix, text_chunks

GRAM = 32
_BASE = 0x9E3779B97F4A7C15
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = 26  # bits of a position, so that the first of equal grams counts in texts up to 64 MB
# A task holds a few dozen bytes for each byte of a chunk, and for each stretch until it is sent on.
_CHUNK = 1 << 18
_HELD = 500_000
_PIECE = 1 << 14  # stretches in one row of the shuffle, so that rows stay under 1 MB
_BUCKET_BYTES = 8 << 20
_SCANNED = 1 << 18  # bytes in one suffix array, unless one core has more

_STRETCH = np.dtype([("core", "<u8"), ("all", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("windows", "<u1")])


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes that start at each position."""
    value, power, width = _VALUES[raw], _BASE, 1
    while width < GRAM:
        value = value[:-width] * np.uint64(power) + value[width:]
        power, width = power * power % (1 << 64), 2 * width
    return mix(value)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number modulo 2^64, from the zeroth on."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(texts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """All stretches of windows of `length` bytes in the texts."""
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if len(raw) < length:
        return np.zeros(0, _STRETCH)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    grams = _gram_hashes(raw)
    place = np.arange(len(grams), dtype=np.uint64) & np.uint64((1 << _PLACE) - 1)
    least = _sliding_minimum(grams >> np.uint64(_PLACE) << np.uint64(_PLACE) | place, length - GRAM + 1)
    window = np.arange(len(least))
    text = np.searchsorted(offsets, window, "right") - 1
    gram = window + ((least & np.uint64((1 << _PLACE) - 1)).astype(np.int64) - window) % (1 << _PLACE)
    before = (length - GRAM) // 2
    left = window <= gram - before
    side = gram * 2 + left
    inside = window + length <= offsets[text + 1]
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (side[1:] != side[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
    edges = np.flatnonzero(new)
    first, after = edges[:-1], edges[1:]
    first, after = first[inside[first]], after[inside[first]]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[raw] * _powers(_BASE, len(raw)))])
    back = _powers(pow(_BASE, -1, 1 << 64), len(raw) + 1)

    def content(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))

    out = np.empty(len(first), _STRETCH)
    at, on_left = gram[first], left[first]
    out["core"] = content(np.where(on_left, at - before, at), np.where(
        on_left, at + GRAM, at + length - before + 1)) ^ on_left.astype(np.uint64)
    out["all"] = content(first, after + length - 1)
    out["doc"] = docs[text[first]]
    out["start"] = first - offsets[text[first]]
    out["windows"] = after - first
    return out


def _settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split into the earliest stretch of each content, and later ones, which are repeats."""
    rows = rows[np.lexsort((rows["start"], rows["doc"], rows["all"], rows["core"]))]
    again = np.zeros(len(rows), bool)
    again[1:] = (rows["core"][1:] == rows["core"][:-1]) & (rows["all"][1:] == rows["all"][:-1])
    head = np.maximum.accumulate(np.where(again, 0, np.arange(len(rows))))
    itself = again & (rows["doc"] == rows["doc"][head]) & (rows["start"] == rows["start"][head])
    return rows[~again], rows[again & ~itself]


def suffix_array(raw: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Ranks of all suffixes by their first `depth` bytes at least, and ranks by 1, 2, 4 ... bytes."""
    levels, width = [raw + 1], 1
    while width < depth:
        low = np.zeros(len(raw), np.int64)
        low[:-width] = levels[-1][width:]
        _, rank = np.unique(levels[-1] * (len(raw) + 300) + low, return_inverse=True)
        levels.append(rank + 1)
        width *= 2
    return levels[-1], levels


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, up to twice the deepest level."""
    size, out = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + out, b + out
        there = (x < size) & (y < size)
        there[there] = levels[k][x[there]] == levels[k][y[there]]
        out[there] += 1 << k
    return out


def maximal_repeats(starts: np.ndarray, prefixes: np.ndarray, before: np.ndarray,
                    length: int) -> Iterator[tuple[int, list[int]]]:
    """Maximal repeats of at least `length` bytes as (size, all occurrences).

    `starts` are suffixes in sorted order, `prefixes` the common prefix of each with the one
    before it, and `before` the byte in front of each (-1 where there is none, which differs
    from everything).  The stack holds the open intervals: common prefix, occurrences, and the
    one byte in front of them, or None once they differ.
    """
    stack: list[list] = []
    for k in range(len(starts) + 1):
        prefix = int(prefixes[k]) if k < len(starts) else 0
        low: list | None = None
        if k:
            byte = int(before[k - 1])
            low = [0, [int(starts[k - 1])], byte if byte >= 0 else None]
        while stack and stack[-1][0] > prefix:
            top = stack.pop()
            top[1] += low[1]
            top[2] = top[2] if top[2] == low[2] else None
            if top[2] is None:
                yield top[0], list(top[1])
            low = top
        if prefix >= length:
            if stack and stack[-1][0] == prefix:
                stack[-1][1] += low[1]
                stack[-1][2] = stack[-1][2] if stack[-1][2] == low[2] else None
            else:
                stack.append([prefix, low[1], low[2]])


def repeated_spans(parts: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(doc, start, end) of what repeats an earlier part, for parts (doc, start, bytes).

    Each part is a stretch: `length` - 1 bytes follow the start of its last window.
    """
    parts = sorted(parts)
    sizes = np.array([len(p[2]) for p in parts])
    ends = np.cumsum(sizes + 1) - 1
    begin = ends - sizes
    # The end of a part sorts before every byte, so a part that ends comes before longer ones.
    raw = np.frombuffer(b"\0".join(p[2] for p in parts) + b"\0", np.uint8).astype(np.int64) + 1
    raw[ends] = 0
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    rank, levels = suffix_array(raw, 2 * length)
    own = np.arange(len(raw)) + length <= ends[owner]
    starts = np.flatnonzero(own)
    starts = starts[np.argsort(rank[starts], kind="stable")]
    left = ends[owner[starts]] - starts
    prefixes = np.zeros(len(starts), np.int64)
    prefixes[1:] = np.minimum(common_prefixes(levels, starts[:-1], starts[1:]), np.minimum(left[1:], left[:-1]))
    before = np.where(starts > begin[owner[starts]], raw[starts - 1], -1)
    for size, occurrences in maximal_repeats(starts, prefixes, before, length):
        earliest = min(occurrences)
        for at in occurrences:
            if at != earliest:
                part = parts[owner[at]]
                yield part[0], part[1] + at - int(begin[owner[at]]), part[1] + at - int(begin[owner[at]]) + size


def _spans(rows: np.ndarray, length: int, core: bool) -> pa.RecordBatch:
    start = rows["start"].astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["doc"]), pa.array(start), pa.array(start + rows["windows"] + length - 1),
         pa.array(rows["core"].view(np.int64) if core else None, pa.int64()) if core else pa.nulls(len(rows), pa.int64())],
        names=["doc_id", "start", "end", "core"])


_SPAN = "doc_id long, start long, end long, core long"


def packed_stretches(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Stretches of the texts in compressed pieces: the first of each content by bucket of its core, and repeats."""
    held, count = [], 0

    def packed() -> Iterator[tuple]:
        squeeze = zstandard.ZstdCompressor(level=1)
        first, again = _settle(np.concatenate(held))
        bucket = (first["core"] >> np.uint64(8)) % np.uint64(buckets)
        order = np.lexsort((first["start"], first["doc"], bucket))
        first, bucket = first[order], bucket[order]
        edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(edges)):
            for at in range(edges[k], edges[k + 1], _PIECE):
                yield (int(k), squeeze.compress(_columns(first[at:min(at + _PIECE, edges[k + 1])])), None)
        for at in range(0, len(again), _PIECE):
            yield (int(again["doc"][at]) % buckets, None, squeeze.compress(_columns(again[at:at + _PIECE])))

    def batch() -> pa.RecordBatch:
        rows = list(packed())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.binary(), pa.binary()))], names=["bucket", "first", "again"])

    for chunk in text_chunks(batches, limit=_CHUNK):
        found = stretches([t or b"" for t in chunk["text"].to_pylist()], chunk["doc_id"].to_numpy(), length)
        if len(found):
            held.append(found)
            count += len(found)
        if count > _HELD:
            yield batch()
            held, count = [], 0
    if held:
        yield batch()


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept_text.

    Texts are UTF-8 bytes, null counts as empty.  A string is earlier in a smaller doc_id or
    further up in the same document.  Strings are judged on the input.  kept_text is what
    remains, as bytes.  Documents with a null doc_id are left as they are and repeat nothing.
    A doc_id names one text: repeated rows are one document and each gets its result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    named = texts.where("doc_id is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // _BUCKET_BYTES))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, plain = [], None, zstandard.ZstdDecompressor()

        def finish() -> Iterator[pa.RecordBatch]:
            if held:
                first, again = _settle(np.concatenate(held))
                yield _spans(again, length, core=False)
                shared = np.zeros(len(first), bool)
                same = first["core"][1:] == first["core"][:-1]
                shared[1:] |= same
                shared[:-1] |= same
                yield _spans(first[shared], length, core=True)

        for rows in batches:
            for bucket, first, again in zip(*(rows[c].to_pylist() for c in ("bucket", "first", "again"))):
                if bucket != current:
                    yield from finish()
                    held, current = [], bucket
                if again is not None:
                    yield _spans(_rows(plain.decompress(again)), length, core=False)
                if first is not None:
                    held.append(_rows(plain.decompress(first)))
        yield from finish()

    spans = written(named.mapInArrow(lambda batches: packed_stretches(batches, length, buckets),
                                     "bucket long, first binary, again binary")
                  .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(settle, _SPAN), "repeat_spans")

    def with_text(found: DataFrame, how: str) -> DataFrame:
        """Spans of each document as one list beside its text, which travels compressed."""
        listed = found.groupBy("doc_id").agg(
            F.collect_list(F.col("start") * (1 << 32) + F.col("end")).alias("spans"), F.collect_list("core").alias("cores"))
        return texts.mapInArrow(_squeezed, "doc_id long, text binary").join(listed, "doc_id", how)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor()
        for batch in text_chunks(batches):
            rows = {"core": [], "doc_id": [], "start": [], "part": []}
            for doc_id, text, spans, cores in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans", "cores"))):
                text = plain.decompress(text)
                for span, core in zip(spans, cores):
                    start, end = divmod(span, 1 << 32)
                    rows["core"].append(core)
                    rows["doc_id"].append(doc_id)
                    rows["start"].append(start)
                    rows["part"].append(text[start:end])
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("core", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("part", pa.binary())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, last = set(), 0, None

        def finish() -> pa.RecordBatch:
            rows = list(repeated_spans(list(held), length))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(rows), pa.int64())],
                                              names=["doc_id", "start", "end", "core"])

        for batch in batches:
            for core, *part in zip(*(batch[c].to_pylist() for c in ("core", "doc_id", "start", "part"))):
                if core != last and count > _SCANNED:  # parts of one core stay together
                    yield finish()
                    held, count = set(), 0
                last = core
                held.add(tuple(part))
                count += len(part[2])
        if held:
            yield finish()

    edges = written(with_text(spans.where("core is not null"), "inner")
                  .mapInArrow(fetch, "core long, doc_id long, start long, part binary")
                  .repartition("core").sortWithinPartitions("core").mapInArrow(scan, _SPAN), "repeat_edges")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor()
        for batch in text_chunks(batches):
            rows = []
            for doc_id, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                text, at, kept, removed = plain.decompress(text), 0, [], 0
                for start, end in _merged(found or []):
                    kept.append(text[at:start])
                    at, removed = end, removed + 1
                rest = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(rest), removed, hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (*(pa.int64(),) * 4, pa.string(), pa.binary()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    repeats = spans.where("core is null").unionByName(edges)
    return with_text(repeats, "left").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text binary")


def _columns(rows: np.ndarray) -> bytes:
    """Rows stored column by column, which packs better."""
    return len(rows).to_bytes(8, "little") + b"".join(np.ascontiguousarray(rows[c]).tobytes() for c in _STRETCH.names)


def _rows(data: bytes) -> np.ndarray:
    n, at = int.from_bytes(data[:8], "little"), 8
    out = np.empty(n, _STRETCH)
    for name in _STRETCH.names:
        out[name] = np.frombuffer(data, _STRETCH[name], n, at)
        at += n * _STRETCH[name].itemsize
    return out


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in text_chunks(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([squeeze.compress(t or b"") for t in batch["text"].to_pylist()], pa.binary())],
            names=["doc_id", "text"])


def _merged(spans: list[int]) -> list[list[int]]:
    """Spans in order, with those that touch or overlap joined."""
    out: list[list[int]] = []
    for start, end in (divmod(span, 1 << 32) for span in sorted(spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out
