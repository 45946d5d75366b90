"""SentencePiece encoding and decoding with a weighted finite-state transducer.

Three machines are composed with each input.  The normaliser puts a word mark before the text
and in place of every space.  The piece machine has an arc for every vocabulary piece, weighted
by its rank, and arcs that spell characters outside the vocabulary as byte pieces.  The pair
machine gives two neighbouring pieces an infinite weight when the vocabulary's merge order would
not leave them side by side.  In the tropical semiring the shortest path is then the encoding
that the merge order defines.

No piece continues past a space or a newline outside the vocabulary, so texts are composed word
by word and the path of a word seen before is reused.  The new words of many texts are composed
together, with an array for each place in a word.  The ids of a text are the paths of its words
laid end to end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.text import mix, text_chunks

MARK = "▁"
PACKED = np.dtype("<i4")
_LONG = 64  # characters; longer words are composed one by one
_BLOCK = 1 << 16  # characters composed together
CHUNK_BYTES = 1 << 20  # of text encoded together: the more, the fewer words are looked up again
_NONE = -2  # no path reaches this place
_START = -1  # before the first piece, and after a character spelled in bytes
_UNITS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")


def _spaced(text: str | None) -> str:
    """The words of a text, each with its mark, and its newlines, with spaces between them."""
    if not text:
        return ""
    if MARK in text:
        text = text.replace(MARK, " ")
    if "  " in text or text[0] == " ":
        return " ".join(_UNITS.findall(MARK + text.replace(" ", MARK)))
    return MARK + text.replace(" ", " " + MARK).replace("\n", " \n ")


class _Numbers:
    """Numbers by non-negative 64-bit key, looked up and added by whole arrays."""

    def __init__(self) -> None:
        self._count, self._keys, self._values = 0, np.full(1 << 16, -1), np.zeros(1 << 16, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where its search ends."""
        last = np.int64(len(self._keys) - 1)
        slots = (mix(keys) & np.uint64(last)).astype(np.int64)
        astray = np.flatnonzero((self._keys[slots] != keys) & (self._keys[slots] >= 0))
        while len(astray):
            slots[astray] = slots[astray] + 1 & last
            held = self._keys[slots[astray]]
            astray = astray[(held != keys[astray]) & (held >= 0)]
        return slots

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where there is none."""
        slots = self._slots(keys)
        return np.where(self._keys[slots] == keys, self._values[slots], np.int64(-1))

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are new and distinct."""
        self._count += len(keys)
        if 2 * self._count > len(self._keys):
            held = self._keys >= 0
            keys, values = np.append(self._keys[held], keys), np.append(self._values[held], values)
            size = 1 << (2 * self._count).bit_length()
            self._keys, self._values = np.full(size, -1), np.zeros(size, np.int32)
        while len(keys):  # of keys that meet in a free slot one stays, and the others search on
            slots = self._slots(keys)
            self._keys[slots] = keys
            stays = self._keys[slots] == keys
            self._values[slots[stays]] = values[stays]
            keys, values = keys[~stays], values[~stays]


class PieceTransducer:
    """Encodes and decodes with the vocabulary of a serialised SentencePiece BPE model."""

    def __init__(self, model: bytes, max_words: int = 400_000):
        """`max_words` bounds the paths that are remembered; when full, they start afresh."""
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [reader.id_to_piece(i) for i in range(reader.vocab_size())]
        self._bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if reader.is_byte(i)}
        self._pieces = {name: i for i, name in enumerate(names) if not (
            reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i))}
        self._rank = {name: -reader.get_score(i) for name, i in self._pieces.items()}
        self._joined = {a + b for name in self._pieces for a, b in zip(name, name[1:])}
        self._arcs: dict[str, list] = {}  # by character: the piece that ends here, further arcs
        for name, i in self._pieces.items():
            arcs = self._arcs
            for character in name:
                node = arcs.setdefault(character, [None, {}])
                arcs = node[1]
            node[0] = i
        self._tabulate()
        self._output = [name.replace(MARK, " ").encode() if name in self._pieces else b"" for name in names]
        for byte, i in self._bytes.items():
            self._output[i] = bytes([byte])
        self._length = np.array([*map(len, names), 1])  # the last one for _START
        self._names, self._apart, self._max_words = names, {}, max_words
        self._paths: dict[str, bytes] = {}
        self._pairs = _Numbers()  # 1 for neighbours of finite weight, 0 for others, as far as met

    def _tabulate(self) -> None:
        """The arcs as arrays: node by first character, next node by node << 21 | character."""
        self._first, self._ends, keys, nodes = np.full(0x110000, -1, np.int32), [], [], []
        open_arcs = [(-1, self._arcs)]
        for parent, arcs in open_arcs:
            for character, (piece, further) in arcs.items():
                node = len(self._ends)
                self._ends.append(_NONE if piece is None else piece)
                if parent < 0:
                    self._first[ord(character)] = node
                else:
                    keys.append(parent << 21 | ord(character))
                    nodes.append(node)
                open_arcs.append((node, further))
        self._ends, self._next = np.array(self._ends, np.int64), _Numbers()
        self._next.add(np.array(keys, np.int64), np.array(nodes, np.int64))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether joining neighbours in merge order, leftmost first on ties, leaves these two pieces."""
        rank, never = self._rank.get, math.inf
        parts, border = [*left, *right], len(left) - 1
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while (best := min(ranks)) < never:
            k = ranks.index(best)
            if k == border:
                return False
            border -= k < border
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], never)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], never)
        return len(parts) == 2

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the pair machine gives these neighbours a finite weight."""
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            known = self._apart[key] = self._stay_apart(self._names[left], self._names[right])
        return known

    def _shortest_path(self, word: str) -> tuple[int, ...]:
        """Relax the arcs of a word in order of position.

        The merge order encodes every start of the word in one way, so each position is reached
        by one path of finite weight and needs no comparison.
        """
        last, came = [None] * (len(word) + 1), [0] * (len(word) + 1)
        last[0] = _START
        allowed = self._apart
        for place, first in enumerate(word):
            before = last[place]
            if before is None:
                continue
            node = self._arcs.get(first)
            if node is None:
                last[place + 1], came[place + 1] = _START, place
                continue
            end = place
            while node is not None:
                end += 1
                piece = node[0]
                if piece is not None:
                    fits = before < 0 or allowed.get(before << 32 | piece)
                    if fits is None:
                        fits = self._may_follow(before, piece)
                    if fits:
                        last[end], came[end] = piece, place
                node = node[1].get(word[end]) if end < len(word) else None
        path: list[int] = []
        end = len(word)
        while end:
            piece, place = last[end], came[end]
            if piece is None:
                raise ValueError(f"the vocabulary has no path for {word!r}")
            if piece == _START:
                path += [self._bytes[b] for b in reversed(word[place].encode("utf-8", "replace"))]
            else:
                path.append(piece)
            end = place
        return tuple(reversed(path))

    def _new_path(self, word: str) -> tuple[int, ...]:
        """Compose a word not seen before, part by part where no piece joins two characters."""
        cuts = [k for k in range(1, len(word)) if word[k - 1:k + 1] not in self._joined]
        if not cuts:
            return self._shortest_path(word)
        path: tuple[int, ...] = ()
        for start, end in zip([0, *cuts], [*cuts, len(word)]):
            part = word[start:end]
            path += self._shortest_path(part)
        return path

    def _arcs_of(self, characters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every piece found in a row of words: where it starts, and its id.

        `left` says how many characters its word has from each one on.
        """
        start = np.arange(len(characters))
        node = self._first[characters].astype(np.int64)
        starts, found = [start[node < 0]], [np.full((node < 0).sum(), _START)]
        start, node, depth = start[node >= 0], node[node >= 0], 1
        while len(start):
            piece = self._ends[node]
            starts.append(start[piece >= 0])
            found.append(piece[piece >= 0])
            further = left[start] > depth
            start, node = start[further], node[further]
            node = self._next.get(node << 21 | characters[start + depth])
            start, node, depth = start[node >= 0], node[node >= 0], depth + 1
        return np.concatenate(starts), np.concatenate(found)

    def _follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`_may_follow` for many pairs."""
        pairs = left << 32 | right
        fits = self._pairs.get(pairs)
        new = np.unique(pairs[fits < 0])
        if len(new):
            self._pairs.add(new, np.array([self._stay_apart(
                self._names[pair >> 32], self._names[pair & 0xFFFFFFFF]) for pair in new.tolist()]))
            fits = self._pairs.get(pairs)
        return fits > 0

    def _compose(self, words: list[str]) -> None:
        """Relax the arcs of many words together, in order of position, and remember their paths."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        end = np.cumsum(sizes)
        start, piece = self._arcs_of(characters, end[word] - np.arange(len(word)))
        inside = (start - (end - sizes)[word[start]]).astype(np.uint8)
        order = np.argsort(inside, kind="stable")
        start, piece = start[order], piece[order]
        steps = np.searchsorted(inside[order], np.arange(sizes.max() + 1))
        # A word of n characters has n + 1 places, from before its first to after its last one.
        place = start + word[start]
        opening, closing = end - sizes + np.arange(len(words)), end + np.arange(len(words))
        last = np.full(len(characters) + len(words), _NONE)
        last[opening] = _START
        for a, b in zip(steps, steps[1:]):
            before, here, to = last[place[a:b]], piece[a:b], place[a:b] + self._length[piece[a:b]]
            fits = before != _NONE
            both = np.flatnonzero((before >= 0) & (here >= 0))
            fits[both] = self._follow(before[both], here[both])
            last[to[fits]] = here[fits]
        passed, at, first = np.zeros(len(last), bool), closing, opening
        while len(at):
            if (last[at] == _NONE).any():
                raise ValueError(f"the vocabulary has no path for {words[int(np.argmax(last[closing] == _NONE))]!r}")
            passed[at] = True
            at = at - self._length[last[at]]
            at, first = at[at > first], first[at > first]
        packed = last[passed].astype(PACKED).tobytes()
        ends = (np.cumsum(np.add.reduceat(passed, opening, dtype=np.int64)) * PACKED.itemsize).tolist()
        self._paths.update(zip(words, [packed[a:b] for a, b in zip([0, *ends], ends)]))
        for k in np.unique(word[start[piece == _START]]).tolist():  # characters to be spelled in bytes
            self._paths[words[k]] = np.array(self._new_path(words[k]), PACKED).tobytes()

    def _paths_of(self, words: list[str]) -> list[bytes]:
        """The paths of distinct words.  New ones are remembered; when there are too many, all start afresh."""
        paths = list(map(self._paths.get, words))
        new = [word for word, path in zip(words, paths) if path is None]
        if not new:
            return paths
        if len(self._paths) + len(new) > self._max_words:
            self._paths.clear()
            new = words
        block, size = [], 0
        for word in new:
            if not 0 < len(word) <= _LONG:
                self._paths[word] = np.array(self._new_path(word), PACKED).tobytes()
                continue
            block.append(word)
            size += len(word)
            if size > _BLOCK:
                self._compose(block)
                block, size = [], 0
        if block:
            self._compose(block)
        return [self._paths[word] if path is None else path for word, path in zip(words, paths)]

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the shortest paths of all texts in one array, and the n + 1 offsets of each text's ids.

        Null and empty texts have none.
        """
        units = pc.split_pattern(pa.array([_spaced(text) for text in texts], pa.large_string()), " ")
        coded = units.flatten().dictionary_encode()
        words, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        paths = self._paths_of(words)
        sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // PACKED.itemsize
        lists = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), np.frombuffer(b"".join(paths), PACKED))
        ends = np.append(0, np.cumsum(sizes[which]))
        return lists.take(coded.indices).flatten().to_numpy(), ends[units.offsets.to_numpy()]

    def encode(self, text: str | None) -> list[int]:
        """Ids of one text."""
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self._output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_COMPILED: dict[int, PieceTransducer] = {}


def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model, compiled once in each Python process."""
    key = hash(model)
    if key not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[key] = PieceTransducer(model)
    return _COMPILED[key]


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ids (array of int), n_tokens and round_trip to every row.

    round_trip says whether decoding the ids gives the text back (the word mark counts as a
    space).  A null text has no ids and counts as empty.  Columns named like the added ones
    are replaced.
    """
    with open(model_path, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary
    added = ("ids", "n_tokens", "round_trip")
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c not in added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(shared.value)
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            texts = chunk["text"].to_pylist()
            ids, bounds = machine.encode_all(texts)
            same = [machine.decode(ids[a:b].tolist()) == (text or "").replace(MARK, " ")
                    for text, a, b in zip(texts, bounds, bounds[1:])]
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, lists, pa.array(np.diff(bounds), pa.int32()), pa.array(same)],
                names=[*chunk.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(encode, f"{fields}, ids array<int>, n_tokens int, round_trip boolean")
