"""Exact deduplication over a cuckoo filter of live digests.

Texts are equal when their bytes agree after lower-casing A-Z only.  A cuckoo filter holds
a short fingerprint of every live digest; a hit is verified against the full digests kept in
buckets beside it.  The same index combines copies twice: within each scan task, where the
oldest digests leave the index (and the filter) once it is full, and after a shuffle on the
digest, where equal digests are adjacent, so that a text of any number of copies reaches the
second pass as at most a few rows per scan task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved
from tickerlake.llm.text import text_chunks

_SLOTS = 4
_KICKS = 100


class CuckooIndex:
    """Live digests with a record each: a filter of fingerprints and bucketed full digests."""

    def __init__(self, buckets: int = 1 << 10):
        """`buckets` is a power of two; the index doubles itself when it overflows."""
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints: list[list[int]] = [[] for _ in range(buckets)]
        self._content: list[dict[bytes, list]] = [{} for _ in range(buckets)]
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") + 1
        first = int.from_bytes(digest[2:8], "big") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 & self._mask)

    def get(self, digest: bytes) -> list | None:
        """The record of a live digest, or None."""
        mark, first, second = self._places(digest)
        if mark in self._prints[first] or mark in self._prints[second]:
            return self._content[first].get(digest)
        return None

    def insert(self, digest: bytes, record: list) -> None:
        """Add a digest that is not live yet."""
        self._content[self._places(digest)[1]][digest] = record
        self._size += 1
        if not self._store(digest):
            self._grow()

    def _store(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        for place in (first, second):
            if len(self._prints[place]) < _SLOTS:
                self._prints[place].append(mark)
                return True
        place = first
        for kick in range(_KICKS):
            slots = self._prints[place]
            mark, slots[kick % _SLOTS] = slots[kick % _SLOTS], mark
            place = self._other(place, mark)
            if len(self._prints[place]) < _SLOTS:
                self._prints[place].append(mark)
                return True
        return False

    def _grow(self) -> None:
        """Double the buckets and insert every stored digest again."""
        live = [item for bucket in self._content for item in bucket.items()]
        buckets = 2 * (self._mask + 1)
        while True:
            self._clear(buckets)
            for digest, record in live:
                self._content[self._places(digest)[1]][digest] = record
            self._size = len(live)
            if all(self._store(digest) for digest, _ in live):
                return
            buckets *= 2

    def delete(self, digest: bytes) -> list | None:
        """Remove a live digest and return its record."""
        mark, first, second = self._places(digest)
        record = self._content[first].pop(digest, None)
        if record is not None:
            self._size -= 1
            self._prints[first if mark in self._prints[first] else second].remove(mark)
        return record


def text_digest(text: bytes | None) -> bytes:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return hashlib.sha256((text or b"").lower()).digest()


_GROUP = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def combine(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digests: the largest id and the number of rows.

    At most `capacity` digests are live at a time; beyond that the oldest are passed on, so
    the result is complete where equal digests are adjacent and partial elsewhere.
    """
    index, order = CuckooIndex(), []

    def passed_on(digests: list[bytes]) -> pa.RecordBatch:
        records = [index.delete(digest) for digest in digests]
        return pa.RecordBatch.from_arrays(
            [pa.array(digests, pa.binary()), pa.array([r[0] for r in records], pa.int64()),
             pa.array([r[1] for r in records], pa.int64())], schema=_GROUP)

    for batch in batches:
        for digest, doc_id, rows in zip(*(batch[c].to_pylist() for c in _GROUP.names)):
            record = index.get(digest)
            if record is None:
                index.insert(digest, [doc_id, rows])
                order.append(digest)
            else:
                if doc_id is not None and (record[0] is None or doc_id > record[0]):
                    record[0] = doc_id
                record[1] += rows
        if len(order) > capacity:
            yield passed_on(order[:len(order) - capacity // 2])
            del order[:len(order) - capacity // 2]
    if order:
        yield passed_on(order)


def duplicate_groups(documents: DataFrame, capacity: int = 200_000) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id is kept.  Null and empty texts are equal.
    A null doc_id is smaller than any other.  Rows that repeat both text and doc_id count
    singly in group_size and share their `kept`.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = [text_digest(text.as_py()) for text in chunk["text"]]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(found, pa.binary())],
                                             names=["doc_id", "digest"])

    rows = saved(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
                 .mapInArrow(digests, "doc_id long, digest binary"))
    kind = "digest binary, keep_id long, group_size long"
    groups = (rows.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
              .mapInArrow(lambda batches: combine(batches, capacity), kind)
              .repartition("digest").sortWithinPartitions("digest")
              .mapInArrow(lambda batches: combine(batches, capacity), kind))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
