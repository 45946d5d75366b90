"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation holds turns of user and assistant in alternation, the user first and
the assistant last, after at most one system turn; or nothing.  Each turn is kept, given
another role or deleted, and empty turns are inserted, at the least total cost.

What a turn allows depends on its role and fault alone, so equal neighbours form a run.  The
cost of the rest of a conversation is a vector with one entry per state of the alternation,
and a turn advances it by a small min-plus matrix.  Turns are read twice in order:

1. from the last to the first: each run advances the vector by binary powers of its matrix;
2. from the first to the last: each turn takes the edit that the vector after it makes cheapest.

A conversation is read by one task, which holds one vector or state at a time, never its turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.streams import digest_groups, group_bounds

SPACES = " \t\n\x0b\f\r"
STOPS = ".!?"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3  # a truncated turn that stays

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that may follow each state, by the state that it leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost of ending in each state: an open pair is closed by inserted turns.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

# A turn's symbol: the state that its role leads to (START: none), times 3, plus its fault.
SOUND, TRUNCATED, UNUSABLE = range(3)
SYMBOLS = 12


def _reached(symbol: int, state: int) -> int | None:
    """The state after keeping a turn, or None where it may not be kept."""
    role, fault = divmod(symbol, 3)
    fits = role == NEXT[state] or (role == SYSTEM and state == START)
    return role if fits and fault != UNUSABLE else None


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn as (letter, cost, state reached), in the order of their letters."""
    stays = TRUNCATED_COST if symbol % 3 == TRUNCATED else 0
    yield DELETE, COSTS[DELETE], state
    if _reached(symbol, state) is not None:
        yield KEEP, COSTS[KEEP] + stays, _reached(symbol, state)
    if symbol % 3 != UNUSABLE:
        yield REROLE, COSTS[REROLE] + stays, NEXT[state]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The min-plus product."""
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> np.ndarray:
    """Least cost from state to state over 2**k turns of one symbol, with inserted turns before each."""
    if k:
        return _product(_power(symbol, k - 1), _power(symbol, k - 1))
    turn, insert = np.full((2, 4, 4), np.inf)
    np.fill_diagonal(insert, 0)
    for state in range(4):
        insert[state, NEXT[state]] = COSTS[INSERT]
        for _, cost, reached in _edits(symbol, state):
            turn[state, reached] = min(turn[state, reached], cost)
    return _product(_product(insert, insert), turn)


@lru_cache(maxsize=1 << 16)
def advanced(symbol: int, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before `length` equal turns, given the one after them; the least entry is 0.

    Entries differ by a few inserted turns at most, so few vectors occur.
    """
    vector, k = np.array(after, dtype=float), 0
    while length >> k:
        if length >> k & 1:
            vector = (_power(symbol, k) + vector).min(axis=1)
        k += 1
    return tuple(int(x) for x in vector - vector.min())


@lru_cache(maxsize=1 << 16)
def cheapest(symbol: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The letters up to and with a turn's own edit, and the state reached.

    Of equally cheap edits the one whose letters sort first is taken.
    """
    options = []
    letters, spent = "", 0
    for _ in range(3):  # more than two inserted turns only lead back
        options += [(spent + cost + after[reached], letters + letter, reached)
                    for letter, cost, reached in _edits(symbol, state)]
        letters, spent, state = letters + INSERT, spent + COSTS[INSERT], NEXT[state]
    return min(options)[1:]


def _judged(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, fault and symbol."""
    conversation = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    ended = F.rtrim(F.col("text"), F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(conversation)
    role = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT)
            .otherwise(START))
    fault = (F.when(ended == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(ended, -1, 1).isin(*STOPS), "truncated"))
    kind = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), UNUSABLE).otherwise(SOUND)
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
            .withColumns({"place": F.row_number().over(conversation),
                          "illegal": F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)),
                          "gap": F.greatest(F.coalesce(
                              F.try_subtract(F.col("turn"), F.lag("turn").over(conversation)), F.lit(1)) - 1,
                              F.lit(0))})
            .withColumn("fault", fault).withColumn("symbol", (role * 3 + kind).cast("int")))


def _with_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to turns, read from last to first, the vector after their run and how far it is."""
    known, after = False, END
    key = None
    for batch in batches:
        symbols = batch["symbol"].to_numpy()
        vectors, distances = [], np.zeros(len(symbols), np.int64)
        bounds = group_bounds(batch["conv_id"])
        for start, end in zip(bounds, bounds[1:]):
            name = batch["conv_id"][start].as_py()
            if not known or name != key:
                known, key, after = True, name, END
            cuts = [start, *(np.flatnonzero(np.diff(symbols[start:end])) + start + 1).tolist(), end]
            for first, last in zip(cuts, cuts[1:]):
                vectors += [bytes(after)] * (last - first)
                distances[first:last] = np.arange(last - first)
                after = advanced(int(symbols[first]), last - first, after)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors, pa.binary()), pa.array(distances)],
                                         [*batch.schema.names, "after", "distance"])


EDITS_SCHEMA = ("conv_id {key}, turn long, place int, edits string, role string, text string, fault string, "
                "illegal boolean, gap long, cost long, content string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose the edits of turns read from first to last."""
    known, key, state = False, None, START
    for batch in batches:
        rows = batch.select(["conv_id", "symbol", "after", "distance", "role", "text", "last"]).to_pydict()
        letters, roles, texts, costs, contents = [], [], [], [], []
        for name, symbol, after, distance, role, text, last in zip(*rows.values()):
            if not known or name != key:
                known, key, state = True, name, START
            chosen, reached = cheapest(symbol, advanced(symbol, distance, tuple(after)), state)
            lines = []
            for _ in chosen[:-1]:
                state = NEXT[state]
                lines.append(f"{ROLES[state]}:")
            state = reached
            kept = chosen[-1] != DELETE
            role = None if not kept else ROLES[state] if chosen[-1] == REROLE else role
            if kept:
                lines.append(f"{role}:{text}")
            while last and END[state]:
                state, chosen = NEXT[state], chosen + INSERT
                lines.append(f"{ROLES[state]}:")
            letters.append(chosen)
            roles.append(role)
            texts.append(text if kept else None)
            costs.append(sum(COSTS[c] for c in chosen) + (TRUNCATED_COST if kept and symbol % 3 == TRUNCATED else 0))
            contents.append("\n".join(lines) if lines else None)
        out = {"edits": letters, "role": roles, "text": texts, "cost": costs, "content": contents}
        types = {"cost": pa.int64()}
        names = ["conv_id", "turn", "place", "edits", "role", "text", "fault", "illegal", "gap", "cost", "content"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[c], types.get(c, pa.string())) if c in out else batch[c] for c in names], names)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and the edits that repair its conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored.  A conversation's turns
    are taken by turn (null first), then role and text; rows without a conv_id form one
    conversation.  Null roles and texts count as one space.  Roles are told by their initials
    s, u and a; any other role must change or go.

    Faults, the first that applies: blank (only white space), duplicate (role and text as in an
    earlier turn), truncated (the last character that is no white space is not one of . ! ?).
    Blank and duplicate turns are always deleted.

    `edits` is I for each empty turn inserted before this one, then K (kept), R (other role) or D
    (deleted), then I for turns inserted after the last one.  `role` and `text` are the repaired
    ones, null where deleted, and `content` holds all repaired turns of the row as role:text
    lines.  The rows of a conversation follow each other, in order, within one partition.
    """
    judged = _judged(turns)
    whole = Window.partitionBy("conv_id").orderBy("place")
    judged = judged.withColumn("last", F.lead("place").over(whole).isNull())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in judged.schema)
    costs = (judged.sortWithinPartitions("conv_id", F.desc("place"))
             .mapInArrow(_with_costs, f"{schema}, after binary, distance long"))
    key = judged.schema["conv_id"].dataType.simpleString()
    return costs.sortWithinPartitions("conv_id", "place").mapInArrow(_edited, EDITS_SCHEMA.format(key=key))


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and hash of its repair.

    `conversations` lists every conv_id, with or without turns.  `gaps` counts the turn numbers
    missing between the first and the last, `illegal` the neighbouring turns whose roles may not
    follow each other.  `audit` strings the edits together and `repaired_sha256` hashes the
    repaired turns as role:text lines.
    """
    count = lambda fault: F.coalesce(F.col("fault") == fault, F.lit(False)).cast("long").alias(fault)
    rows = repaired_turns(turns).select("conv_id", F.col("gap").alias("gaps"), count("blank"), count("duplicate"),
                                        count("truncated"), F.col("illegal").cast("long").alias("illegal"), "cost",
                                        F.col("edits").alias("audit"), "content")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = digest_groups(rows, "conv_id", "content", "\n", "repaired_sha256", numbers, "audit")
    known = conversations.select(F.col("conv_id").alias("known_id")).distinct()
    out = known.join(found, F.col("known_id").eqNullSafe(F.col("conv_id")), "left")
    return out.select(F.col("known_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
