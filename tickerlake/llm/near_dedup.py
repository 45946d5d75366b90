"""Near-duplicate classes by consistent weighted sampling over TF-IDF shingles.

Each text is a weighted set of five-word shingles.  Improved consistent weighted sampling draws
samples that two texts share with a probability equal to their weighted Jaccard similarity;
samples are banded, texts that meet in a band are compared exactly, and linked texts form
classes.

Texts of the same words are one node from the start.  Within a band every text is first
compared with one leader, which links most copies of a large group without listing its pairs.
In bands that are still mixed, texts outside the largest class are compared with several leaders of
it, and only texts of classes that are still different then pair by pair, so no link depends on which
leaders were taken.  A profile of each text bounds what two texts can share, which
leaves out most pairs below the threshold before their texts are read.

Document frequencies of all texts are summed in a table of fixed size, which tells how common
a shingle is to within a small share of the corpus at any size.  A shingle counts for less only
where it is more common than its text's median shingle.  Boilerplate then weighs little, while
copies in a large group, whose shingles are all common, still weigh as much as any text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved, written
from tickerlake.llm.text import CHUNK_BYTES, mix, owner, shingles, text_chunks, words

SHINGLE = 5
SLOT_BITS = 17
PROFILE_SLOTS = 256
LEADERS = 8
LEADER_TURNS = 2
_GRAM_BITS = 44

_rng = np.random.default_rng(20)
# Draws of Gamma(2, 1), looked up by 16 bits of a shingle's hash.
_STEP = _rng.gamma(2, 1, 1 << 16).astype(np.float32)
_LEVEL = np.log(_rng.gamma(2, 1, 1 << 16)).astype(np.float32)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, how often each occurs, and offsets by text.

    A text without words has one shingle, its whole text, so that only equal ones match.
    """
    hashes, bounds = words(texts)
    grams, bounds = shingles(hashes, bounds, SHINGLE)
    empty = np.flatnonzero(np.diff(bounds) == 0)
    if len(empty):
        own = [int.from_bytes(hashlib.sha256((texts[int(k)].as_py() or "").encode()).digest()[:8], "big")
               for k in empty]
        grams = np.insert(grams, bounds[empty], np.array(own, dtype=np.uint64))
        bounds = bounds + np.concatenate([[0], np.cumsum(np.diff(bounds) == 0)])
    keys = owner(bounds).astype(np.uint64) << np.uint64(_GRAM_BITS) | grams >> np.uint64(64 - _GRAM_BITS)
    keys, times = np.unique(keys, return_counts=True)
    edges = np.searchsorted(keys, np.arange(len(bounds), dtype=np.uint64) << np.uint64(_GRAM_BITS))
    return keys & np.uint64((1 << _GRAM_BITS) - 1), times, edges


@dataclass
class Frequencies:
    """How many texts hold a shingle, by slot, with the mean of unrelated ones taken off."""

    texts: int
    held: np.ndarray

    def rarity(self, grams: np.ndarray) -> np.ndarray:
        held = self.held[(grams >> np.uint64(_GRAM_BITS - SLOT_BITS)).astype(np.int64)]
        return np.log((self.texts + 2) / (held + 1))


def document_frequencies(documents: DataFrame) -> Frequencies:
    """Count over all texts; the driver gets one number for each of the 2^17 slots."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(1 << SLOT_BITS, np.int64), 0
        for chunk in text_chunks(batches):
            grams, _, _ = shingle_counts(chunk["text"])
            held += np.bincount((grams >> np.uint64(_GRAM_BITS - SLOT_BITS)).astype(np.int64),
                                minlength=1 << SLOT_BITS)
            texts += chunk.num_rows
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(held[some], texts))],
                                         names=["slot", "n"])

    rows = (documents.select("text").mapInArrow(count, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    slots, n = rows["slot"].to_numpy(), rows["n"].to_numpy()
    held = np.zeros(1 << SLOT_BITS)
    held[slots[slots >= 0]] = n[slots >= 0]
    return Frequencies(int(n[slots < 0].sum()), np.maximum(held - held.sum() / len(held), 1))


def weigh(texts: pa.Array, frequencies: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their weights, and offsets by text."""
    grams, times, bounds = shingle_counts(texts)
    rarity = frequencies.rarity(grams)
    middle = np.array([np.partition(rarity[a:b], (b - a) // 2)[(b - a) // 2] for a, b in zip(bounds, bounds[1:])])
    usual = np.repeat(middle, np.diff(bounds))
    return grams, times * np.clip(rarity / usual, 0.02, 1), bounds


def sample(grams: np.ndarray, weights: np.ndarray, bounds: np.ndarray, draws: int) -> np.ndarray:
    """Consistent weighted samples: a row per text, a 32-bit value per draw."""
    out = np.empty((len(bounds) - 1, draws), np.uint64)
    level = np.log(weights).astype(np.float32)
    base, name = mix(grams), grams & np.uint64(0xFFFFFFFF)
    for k in range(draws):
        bits = base * np.uint64(2 * k + 0x9E3779B97F4A7C15)
        bits ^= bits >> np.uint64(29)
        step = _STEP[bits >> np.uint64(48)]
        shift = (bits >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(1 / 65536)
        tick = np.floor(level / step + shift)
        rank = _LEVEL[bits >> np.uint64(32) & np.uint64(0xFFFF)] - step * (tick - shift + 1)
        # Floats as integers of the same order, so one minimum finds both rank and sample.
        whole = rank.view(np.uint32)
        whole = whole ^ np.where(whole >> 31, np.uint32(0xFFFFFFFF), np.uint32(0x80000000))
        own = name + (tick.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat(whole.astype(np.uint64) << np.uint64(32) | own, bounds[:-1])
    return out & np.uint64(0xFFFFFFFF)


def similarities(first: pa.Array, second: pa.Array, frequencies: Frequencies) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    sides = []
    for texts in (first, second):
        grams, weights, bounds = weigh(texts, frequencies)
        sides.append((owner(bounds).astype(np.uint64) << np.uint64(_GRAM_BITS) | grams, weights))
    (a, a_weights), (b, b_weights) = sides
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    pair = (a >> np.uint64(_GRAM_BITS)).astype(np.int64)
    shared = np.bincount(pair[in_a], np.minimum(a_weights[in_a], b_weights[in_b]), len(first))
    total = np.bincount(pair, a_weights, len(first)) + np.bincount(
        (b >> np.uint64(_GRAM_BITS)).astype(np.int64), b_weights, len(first))
    return shared / (total - shared)


def profiles(texts: pa.Array, frequencies: Frequencies) -> np.ndarray:
    """A row per text: the weight of its shingles by slot of their hash.

    What two texts share in a slot is at most the lesser of their weights there, so the sum of
    those is never less than what they share.
    """
    grams, weights, bounds = weigh(texts, frequencies)
    slot = owner(bounds) * PROFILE_SLOTS + (grams % np.uint64(PROFILE_SLOTS)).astype(np.int64)
    return np.bincount(slot, weights, len(texts) * PROFILE_SLOTS).astype(np.float32).reshape(-1, PROFILE_SLOTS)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each node's connected component, for links (a, b).

    In every round each node joins its neighbour that comes first in some order, and links within
    what has joined disappear.  By turns that is the order of the nodes themselves, which settles
    the texts linked to one leader at once, and a random order, which halves a chain of links
    however long it is.  So the rounds grow with the logarithm of the longest chain.  Rounds are handed on as Parquet: what Spark knows about the values of a checkpoint
    would grow with every round.
    """
    links = links.select("a", "b")
    members = written(links.select(F.explode(F.array("a", "b")).alias("a")).distinct()
                      .withColumn("joined", F.col("a")), "members")
    links = written(links.where("a != b").distinct(), "links")
    step = 0
    while not links.isEmpty():
        place = lambda c: F.struct((F.xxhash64(F.lit(step), c) if step % 2 else F.col(c)).alias("order"),
                                   F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = written(both.groupBy("a").agg(F.min(place("b")).alias("next"))
                        .select("a", F.least("next", place("a"))["node"].alias("to")), "first")
        ends = first.select(F.col("a").alias("b"), F.col("to").alias("end"))
        links = written(links.join(first, "a").join(ends, "b").where("to != end")
                        .select(F.least("to", "end").alias("a"), F.greatest("to", "end").alias("b")).distinct(), "links")
        members = written(members.join(first.select(F.col("a").alias("joined"), "to"), "joined", "left")
                          .select("a", F.coalesce("to", "joined").alias("joined")), "members")
        step += 1
    smallest = members.groupBy("joined").agg(F.min("a").alias("label"))
    return members.join(smallest, "joined").select("a", "label")


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8, bands: int = 12,
                           rows: int = 4) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class) and kept.

    Texts are linked at a weighted similarity of `similarity` or more; with the default bands
    a pair at 0.8 meets with a probability of 0.998.  `kept` marks the document that stands for
    its class.  Null and empty texts are equal.  A null doc_id takes no part: it gets a null
    class and is kept.  Repeated rows share class and mark.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    frequencies = document_frequencies(documents)
    shared = documents.sparkSession.sparkContext.broadcast(frequencies)  # of fixed size

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            grams, weights, bounds = weigh(chunk["text"], shared.value)
            drawn = sample(grams, weights, bounds, bands * rows).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), drawn.shape[:2])
            for k in range(rows):
                keys = mix(keys * np.uint64(0x100000001B3) + drawn[:, :, k])
            _, times, _ = shingle_counts(chunk["text"])
            marks = [np.add.reduceat(mix(grams + np.uint64(seed)) * times.astype(np.uint64), bounds[:-1])
                     for seed in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], *(pa.array(m.view(np.int64)) for m in marks),
                 pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                          np.ascontiguousarray(keys).view(np.int64).ravel())],
                names=["doc_id", "mark", "mark_2", "keys"])

    signed = saved(documents.mapInArrow(sign, "doc_id long, mark long, mark_2 long, keys array<long>"))
    nodes = signed.where("doc_id is not null").groupBy("mark", "mark_2").agg(
        F.min("doc_id").alias("node"), F.min_by("keys", "doc_id").alias("keys"))
    nodes = saved(nodes)
    member = nodes.select("node", F.explode("keys").alias("key"))
    several = member.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    member = saved(member.join(several.select("key"), "key"))
    involved = documents.join(member.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    texts = saved(involved.mapInArrow(_squeezed, "doc_id long, text binary"))
    classes = _linked(member, texts, shared, similarity)
    by_node = nodes.join(classes, "node", "left").select(
        "mark", "mark_2", F.coalesce("class_id", "node").alias("class_id"))
    found = signed.select("doc_id", "mark", "mark_2").where("doc_id is not null").join(by_node, ["mark", "mark_2"])
    apart = signed.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id"))
    return found.select("doc_id", "class_id").unionByName(apart).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed, as they are shuffled for every comparison."""
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([squeeze.compress((t or "").encode()) for t in batch["text"].to_pylist()],
                                       pa.binary())], names=["doc_id", "text"])


def _linked(member: DataFrame, texts: DataFrame, shared, similarity: float) -> DataFrame:
    """Classes (node, class_id) of the nodes that have a link."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor()
        for chunk in text_chunks(batches, limit=CHUNK_BYTES // 4):
            sides = [pa.array([plain.decompress(text).decode() for text in chunk[side].to_pylist()], pa.string())
                     for side in ("text", "other")]
            alike = similarities(*sides, shared.value)
            yield pa.RecordBatch.from_arrays([chunk["a"], chunk["b"], pa.array(alike >= similarity)],
                                             names=["a", "b", "linked"])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor()
        for chunk in text_chunks(batches, limit=CHUNK_BYTES // 4):
            found = profiles(pa.array([plain.decompress(text).decode() for text in chunk["text"].to_pylist()], pa.string()),
                             shared.value)
            parts = pa.ListArray.from_arrays(np.arange(0, found.size + 1, PROFILE_SLOTS, dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(found.sum(axis=1, dtype=np.float64)), parts],
                                             names=["node", "weight", "parts"])

    def check(pairs: DataFrame) -> DataFrame:
        return saved(pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
                     .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
                     .select("a", "b", "text", "other").mapInArrow(compare, "a long, b long, linked boolean"))

    leaders = member.groupBy("key").agg(F.min("node").alias("leader"))
    tried = check(member.join(leaders, "key").where("node != leader")
                  .select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct())
    classes = _merged(member.select("node", F.col("node").alias("class_id")).distinct(), tried)
    known = member.join(classes, "node")
    mixed = known.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    mixed = saved(known.join(mixed.select("key"), "key").groupBy("node").agg(F.collect_set("key").alias("keys")))
    profiled = texts.join(mixed.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").mapInArrow(
        profile, "node long, weight double, parts array<float>")
    profiled = saved(mixed.join(profiled, "node"))

    most = F.aggregate(F.zip_with("one.parts", "other.parts", lambda a, b: F.least(a, b)), F.lit(0.0),
                       lambda total, part: total + part)
    needed = (F.col("one.weight") + F.col("other.weight")) * (similarity / (1 + similarity) * (1 - 1e-6))
    near = (F.least("one.weight", "other.weight") >= needed) & (most >= needed)

    for turn in range(LEADER_TURNS):
        listed = profiled.join(classes, "node").withColumn("key", F.explode("keys"))
        pairs = listed.alias("one").join(_band_leaders(listed, turn).alias("other"), F.expr(
            "one.key = other.key and one.class_id != other.class_id") & near
        ).select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()
        classes = _merged(classes, check(pairs.join(tried, ["a", "b"], "left_anti")))

    listed = profiled.join(classes, "node").withColumn("key", F.explode("keys"))
    # A pair is listed once, in the first band that it shares.
    pairs = listed.alias("one").join(listed.alias("other"), F.expr(
        "one.key = other.key and one.node > other.node and one.class_id != other.class_id"
        " and one.key = array_min(array_intersect(one.keys, other.keys))") & near
    ).select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))
    classes = _merged(classes, check(pairs.join(tried, ["a", "b"], "left_anti")))
    several = classes.where("node != class_id").select("class_id").distinct()
    return classes.join(several, "class_id", "left_semi").select("node", "class_id")


def _band_leaders(listed: DataFrame, turn: int) -> DataFrame:
    """Up to LEADERS rows of each band (key), from the class that has most texts there, others each turn.

    A text that is not like the first leader of a large group is like some of these, so it joins the
    group without being compared with all of it.
    """
    order = F.xxhash64(F.lit(turn), "key", "node")
    lots = listed.groupBy("key", "class_id", F.pmod(order, F.lit(LEADERS)).alias("lot")).agg(
        F.count("*").alias("n"), F.min_by("node", order).alias("leader"))
    largest = lots.groupBy("key", "class_id").agg(F.sum("n").alias("n"), F.collect_list("leader").alias("leaders")).groupBy(
        "key").agg(F.max_by("leaders", F.struct("n", "class_id")).alias("leaders"))
    return listed.join(largest.select("key", F.explode("leaders").alias("node")), ["key", "node"], "left_semi")


def _merged(classes: DataFrame, compared: DataFrame) -> DataFrame:
    """`classes` (node, class_id) after the links among `compared` pairs have joined some of them."""
    side = lambda c: classes.select(F.col("node").alias(c), F.col("class_id").alias(f"class_{c}"))
    links = compared.where("linked").join(side("a"), "a").join(side("b"), "b").select(
        F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    joined = connected(links).select(F.col("a").alias("class_id"), "label")
    return saved(classes.join(joined, "class_id", "left").select("node", F.coalesce("label", "class_id").alias("class_id")))
