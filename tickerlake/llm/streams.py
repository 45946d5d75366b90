"""Passes over rows that a task reads in order, holding one group's running totals at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def group_bounds(keys: pa.Array) -> list[int]:
    """Where runs of equal neighbours start in `keys`, and its length at the end; nulls are equal."""
    if len(keys) < 2:
        return [0, len(keys)] if len(keys) else [0]
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(keys)]


def digest_groups(rows: DataFrame, key: str, piece: str, separator: str, digest: str,
                  sums: tuple[str, ...] = (), joined: str | None = None) -> DataFrame:
    """One row per run of equal `key`: the SHA-256 of its pieces, and sums of its number columns.

    The rows of a key must follow each other within one partition, in the order in which their
    pieces are hashed.  Pieces are joined by `separator`; null ones are left out.  `joined`
    names a column of short texts to be strung together.  Only running totals are held, so the
    length of a group does not matter.
    """
    fields = [rows.schema[key], *(rows.schema[c] for c in sums), *([rows.schema[joined]] if joined else [])]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + f", {digest} string"
    between = separator.encode()
    columns = [f.name for f in fields] + [digest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None  # key, sums, strings, hash, whether it holds a piece
        for batch in batches:
            if not batch.num_rows:
                continue
            bounds = group_bounds(batch[key])
            totals = [np.add.reduceat(batch[c].to_numpy(zero_copy_only=False), bounds[:-1]).tolist() for c in sums]
            names, texts = batch[key].take(pa.array(bounds[:-1])).to_pylist(), batch[piece].to_pylist()
            strings = batch[joined].to_pylist() if joined else None
            done = []
            for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                if state is None or state[0] != names[k]:
                    if state:
                        done.append(state)
                    state = [names[k], [0] * len(sums), [], hashlib.sha256(), False]
                state[1] = [a + t[k] for a, t in zip(state[1], totals)]
                if joined:
                    state[2].append("".join(strings[start:end]))
                found = [t.encode() for t in texts[start:end] if t is not None]
                if found:
                    state[3].update((between if state[4] else b"") + between.join(found))
                    state[4] = True
            if done:
                yield table(done)
        if state:
            yield table([state])

    def table(done: list) -> pa.RecordBatch:
        rows = [(s[0], *s[1], *(["".join(s[2])] if joined else []), s[3].hexdigest()) for s in done]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in fields] + [pa.string()]
    return rows.mapInArrow(run, schema)
