"""Token sequences in training order, as binary shards of fixed stride.

Texts are laid end to end as ids of SentencePiece pieces and cut into sequences of equal length.  A
keyed Feistel permutation, walked until it lands inside the range, gives every sequence a global
slot: a reproducible shuffle of the whole corpus that needs no sort by random numbers and can be
inverted.  Each range of slots becomes one file in which slot s starts at a known offset, so
training reads sequentially and resumes at any step.

Ids are little-endian integers of 16 bits where the vocabulary allows, else of 32; the ending of a
shard's name says which.  The model's own end id closes each text.  Texts are encoded
once, into a stored table that is then counted and cut.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import saved
from tickerlake.llm.pieces import CHUNK_BYTES, compiled
from tickerlake.llm.text import mix, text_chunks

ID_TYPES = {"i16": np.dtype("<i2"), "i32": np.dtype("<i4")}  # by ending of the shard's name
PAD_ID = -1  # no piece: fills the last sequence of an input partition


class SlotPermutation:
    """A keyed one-to-one map of 0 .. size - 1 onto itself."""

    def __init__(self, size: int, key: str, rounds: int = 6):
        digest = hashlib.sha256(key.encode()).digest()
        self.size = size
        self._half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
        self._mask = (np.uint64(1) << self._half) - np.uint64(1)
        self._keys = mix(np.arange(rounds, dtype=np.uint64) + np.frombuffer(digest[:8], np.uint64))

    def _pass(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left, right = values >> self._half, values & self._mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & self._mask)
        return right << self._half | left

    def _walk(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Pass again whatever lands outside the range."""
        out = self._pass(np.asarray(values, dtype=np.uint64), keys)
        while (outside := out >= self.size).any():
            out[outside] = self._pass(out[outside], keys)
        return out.astype(np.int64)

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._keys)

    def numbers(self, slots: np.ndarray) -> np.ndarray:
        """The inverse of `slots`: the same passes with the keys in reverse."""
        return self._walk(slots, self._keys[::-1])


def _encoded(documents: DataFrame, model_path: str) -> tuple[DataFrame, str]:
    """doc_id and the ids of each text, closed by the end id, as a stored table; and the type of the ids."""
    with open(model_path, "rb") as file:
        model = file.read()
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    end = reader.eos_id()
    if end < 0:
        raise ValueError(f"{model_path} has no end id")
    kind = next(k for k, t in ID_TYPES.items() if reader.vocab_size() - 1 <= np.iinfo(t).max)
    stored = ID_TYPES[kind]
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(shared.value)
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            ids, bounds = machine.encode_all(chunk["text"].to_pylist())
            ids = [np.append(ids[a:b], end).astype(stored).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")
    return saved(rows), kind


def _pack(batches: Iterator[pa.RecordBatch], length: int, stored: np.dtype) -> Iterator[tuple[bytes, list]]:
    """Sequences of `length` ids with the ids of the documents that each one touches."""
    rest, touched, width = bytearray(), [], length * stored.itemsize
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            rest += ids.as_py()
            touched.append(doc_id)
            start = 0
            while len(rest) - start >= width:
                yield bytes(rest[start:start + width]), touched
                start += width
                touched = [doc_id] if len(rest) > start else []
            del rest[:start]
    if rest:
        yield bytes(rest) + np.full((width - len(rest)) // stored.itemsize, PAD_ID, stored).tobytes(), touched


def write_in_training_order(documents: DataFrame, folder: str, key: str, model_path: str,
                            length: int = 2048, per_shard: int = 8192) -> DataFrame:
    """Write all texts to `folder` as shards of `per_shard` sequences; return one row per sequence.

    Columns: slot, shard (file name), byte_offset, doc_ids (documents it touches, in order) and
    sequence_sha256.  The files are written when the result is computed, each under a temporary
    name and then renamed, so a repeated or second attempt leaves the same bytes.  `folder` is a
    URI that all executors reach.  `documents` (doc_id, text) is read once, and encoded with the
    SentencePiece model at `model_path`.
    A null text counts as empty and adds its end id alone.  An empty table gives no rows.
    """
    rows, kind = _encoded(documents, model_path)
    stored = ID_TYPES[kind]
    ids = F.sum(F.octet_length("ids").cast("long") / stored.itemsize).cast("long")
    counts = {row["part"]: -(-row["ids"] // length) for row in
              rows.groupBy(F.spark_partition_id().alias("part")).agg(ids.alias("ids")).collect()}
    first, total = {}, 0
    for part in sorted(counts):
        first[part], total = total, total + counts[part]
    order = SlotPermutation(total, key)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, squeeze = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1)
        made, packed, touched = 0, [], []

        def batch() -> pa.RecordBatch:
            slots = order.slots(first[part] + made - len(packed) + np.arange(len(packed)))
            return pa.RecordBatch.from_arrays(
                [pa.array(slots // per_shard), pa.array(slots), pa.array(touched, pa.list_(pa.int64())),
                 pa.array(packed, pa.binary())], names=["shard", "slot", "doc_ids", "ids"])

        for sequence, documents_in_it in _pack(batches, length, stored):
            made += 1
            packed.append(squeeze.compress(sequence))
            touched.append(documents_in_it)
            if len(packed) == 4096:
                yield batch()
                packed, touched = [], []
        if made != counts.get(part, 0):
            raise RuntimeError(f"partition {part} had {counts.get(part, 0)} sequences when counted, {made} now")
        if packed:
            yield batch()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        plain, shard, file, name, draft = zstandard.ZstdDecompressor(), None, None, "", ""

        def finish() -> None:
            if file is not None:
                file.close()
                store.move(draft, f"{root}/{name}")

        for batch in batches:
            names, digests = [], []
            for number, packed in zip(batch["shard"].to_pylist(), batch["ids"]):
                if number != shard:
                    finish()
                    shard, name = number, f"shard-{number:08d}.{kind}"
                    draft = f"{root}/.{name}.{uuid.uuid4().hex}"
                    file = store.open_output_stream(draft)
                sequence = plain.decompress(packed.as_py())
                file.write(sequence)
                names.append(name)
                digests.append(hashlib.sha256(sequence).hexdigest())
            slots = batch["slot"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch["slot"], pa.array(names), pa.array(slots % per_shard * length * stored.itemsize), batch["doc_ids"],
                 pa.array(digests)], names=["slot", "shard", "byte_offset", "doc_ids", "sequence_sha256"])
        finish()

    shards = max(1, -(-total // per_shard))
    return (rows.mapInArrow(sequences, "shard long, slot long, doc_ids array<long>, ids binary")
            .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
            .mapInArrow(write, "slot long, shard string, byte_offset long, doc_ids array<long>, "
                               "sequence_sha256 string"))


def read_slots(folder: str, start: int, count: int, length: int = 2048, per_shard: int = 8192) -> np.ndarray:
    """`count` sequences from slot `start` on, as rows of ids; fewer at the end of the corpus."""
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    found = (k for k in ID_TYPES if store.get_file_info(f"{root}/shard-{0:08d}.{k}").type == pyarrow.fs.FileType.File)
    kind = next(found, "i32")
    stored, parts, slot = ID_TYPES[kind], [], start
    while slot < start + count:
        name = f"{root}/shard-{slot // per_shard:08d}.{kind}"
        if store.get_file_info(name).type == pyarrow.fs.FileType.NotFound:
            break
        with store.open_input_file(name) as file:
            file.seek(slot % per_shard * length * stored.itemsize)
            data = file.read(min(start + count - slot, per_shard - slot % per_shard) * length * stored.itemsize)
        if not data:
            break
        parts.append(np.frombuffer(data, stored).reshape(-1, length))
        slot += len(parts[-1])
    return np.concatenate(parts) if parts else np.zeros((0, length), stored)
