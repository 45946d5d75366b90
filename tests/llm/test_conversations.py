"""Operators on conversations against brute force on small conversations made up for the tests."""

import hashlib
import itertools
import random
from functools import lru_cache

from tickerlake.llm import prefix_trie, turn_repair

TURNS = "conv_id long, turn long, role string, text string, edits string, place string"


def made_up_turns(seed, conversations=60):
    """Conversations with odd roles, missing values, repeated rows and gaps, made up for the tests."""
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(rng.randrange(9)):
            rows.append((c, rng.choice([turn, turn, turn + 2, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                         rng.choice(["Yes.", "No!", "cut sho", "", None, " \n", "Why? ", f"Number {rng.randrange(99)}."]),
                         "x", "y"))
    rows += [(None, k, "user", "No id.", "x", "y") for k in range(3)]
    rows += [(c, 500 + k, ("user", "assistant")[k % 2 if k < 40 else 0], f"Long {k}.", "x", "y")
             for c in (1, 2) for k in range(150)]
    return rows


def least_repair(turns):
    """The cheapest audit by trying every edit of every turn; ties to the letters that sort first."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(maxsize=None)
    def best(k, state, inserted):
        options = [(0, "", ())] if k == len(turns) and state in ("", "a") else []
        for role in "ua":
            if inserted < 3 and role in follows[state]:
                cost, letters, kept = best(k, role, inserted + 1)
                options.append((cost + 3, "I" + letters, (names[role] + ":", *kept)))
        if k < len(turns):
            role, text, fault = turns[k]
            cost, letters, kept = best(k + 1, state, 0)
            options.append((cost + 4, "D" + letters, kept))
            if fault in (None, "truncated"):
                more = 3 if fault else 0
                if role[:1] and role[:1] in follows[state]:
                    cost, letters, kept = best(k + 1, role[:1], 0)
                    options.append((cost + more, "K" + letters, (f"{role}:{text}", *kept)))
                for new in "ua":
                    if new in follows[state]:
                        cost, letters, kept = best(k + 1, new, 0)
                        options.append((cost + more + 3, "R" + letters, (f"{names[new]}:{text}", *kept)))
        return min(options, default=(10**9, "", ()))

    return best(0, "", 0)


def brute_summary(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows))
    judged, seen = [], set()
    for _, _, role, text in rows:
        fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                 else None if text.strip()[-1] in ".!?" else "truncated")
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, kept = least_repair(tuple(judged))
    numbers = {t for there, t, *_ in rows if there}
    pairs = [a[:1] + b[:1] for (a, *_), (b, *_) in itertools.pairwise(judged)]
    faults = [f for *_, f in judged]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_repairs_are_the_cheapest_and_first_by_letter(spark):
    rows = made_up_turns(5)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    known = spark.createDataFrame([(c,) for c in [*range(60), None]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_summary(turns, known).collect()}
    assert got == {c: brute_summary([r for r in rows if r[0] == c]) for c in [*range(60), None]}


def test_repair_does_not_depend_on_batches(spark):
    """A conversation cut into many Arrow batches is repaired as in one."""
    rows = made_up_turns(6, 12)
    turns = spark.createDataFrame(rows, TURNS)
    want = sorted(map(tuple, turn_repair.repaired_turns(turns).collect()), key=str)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert sorted(map(tuple, turn_repair.repaired_turns(turns).collect()), key=str) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_turns_need_no_repair(spark):
    none = spark.createDataFrame([], TURNS)
    assert turn_repair.repair_summary(none, none).count() == 0
    row = turn_repair.repair_summary(none, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def brute_trie(rows, known):
    """Every node of the trie by walking it."""
    members, ends = {}, {}
    for c in known:
        turns = sorted((t is not None, t or 0, r or "", x or "") for i, t, r, x, *_ in rows if i == c)
        sequence = tuple((r, x) for *_, r, x in turns)
        for depth in range(len(sequence) + 1):
            members.setdefault(sequence[:depth], []).append(c)
        ends.setdefault(sequence, []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), len(leaves), saved,
                 hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return out


def test_trie_equals_a_walk_over_it(spark, monkeypatch):
    """With and without nodes that count as hot; conversations without turns are members of the root."""
    rng = random.Random(3)
    texts = ["a", "b", "é\U0001f600", None, ""]
    rows = [(c * 40_000, k if k else None, rng.choice(["user", None, ""]) if k == 2 else "user", rng.choice(texts[:2 + k]), "x", "y")
            for c in range(90) for k in range(rng.randrange(6))]
    rows += [(None, 1, "user", "No id.", "x", "y")]
    known = [c * 40_000 for c in range(92)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(c, "x") for c in [*known, known[0], None]], "conv_id long, turn string")
    want = brute_trie(rows, known)
    for least in (prefix_trie.LEAST_HOT, 3):
        monkeypatch.setattr(prefix_trie, "LEAST_HOT", least)
        monkeypatch.setattr(prefix_trie, "MOST_HOT", 10**6)
        got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
        assert len(got) == len(want) and set(got) == want


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none, none).count() == 0
