"""Mixes sources by weight: how many words of each document a training mix takes.

Every source gets a target number of words.  Its documents are put in random order by a hash
and taken from the start until the target is reached: whole passes first, where the target
exceeds the source, then a part of another pass, whose last document is cut to fit.

The order within a source is the order of the hashes, and a slice of their range is a unit of
work: sums over slices, added up along the range, tell each slice how many words precede it, so
a source of any size is cut exactly by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved
from tickerlake.llm.text import joined_bytes, text_chunks

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2
SLICE_BITS = 12  # slices of the hash range per source: 4096

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its number of words."""
    for batch in text_chunks(batches):
        raw, offsets = joined_bytes(batch["text"], lower=False)
        gap = _SPACE[raw]
        starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))  # texts end in a newline
        sizes = np.diff(np.searchsorted(starts, offsets))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c != "text"), pa.array(sizes, pa.int64())],
            [*(c for c in batch.schema.names if c != "text"), "size"])


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_PASSES) -> DataFrame:
    """Each source's target words, from one row per source with its words as `source_size`.

    Sources in the order of their names (null last) have the `weights` in turn and divide `share`
    of all words by them.  No target exceeds `most` times the source; what is over goes to the
    others by weight.  So a target is the lesser of that limit and the source's weight times one
    common level.  With the sources ordered by limit over weight, each has the level that would
    hold if those before it were full; the highest of these is the common one.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limits = totals.withColumns({"weight": weight, "limit": F.col("source_size") * F.lit(float(most))})
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / rest)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_PASSES, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and the words `taken` by the mix.

    `documents` has doc_id, source and text; a word is a run of characters other than ASCII white
    space, and null texts have none.  `taken` counts repeats and sums to the target's whole part
    in every source.  The order depends on doc_id, text and `seed` alone, so reruns agree; repeated
    rows are documents of their own.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = (documents.select("doc_id", "source", key.alias("key"), "text")
             .mapInArrow(_sizes, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, source string, "
                                 "key long, size long"))
    sized = saved(sized.withColumn("slice", F.shiftright("key", 64 - SLICE_BITS)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    along = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("words").over(along), F.lit(0)).alias("earlier"))
    slices = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("of"), F.col("slice").alias("at"), "earlier", "source_size", "target")
    within = (Window.partitionBy("source", "slice").orderBy("key", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = sized.withColumn("up_to", F.sum("size").over(within)).join(
        slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    part = budget - passes * F.col("source_size")
    start = F.col("earlier") + F.col("up_to") - F.col("size")
    cut = F.greatest(F.lit(0), F.least("size", part - start))
    return rows.select("doc_id", "size", "source_size", "target",
                       (passes * F.col("size") + cut).cast("long").alias("taken"))
