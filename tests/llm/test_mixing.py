"""The mix of sources against an account kept source by source."""

import random
import re

import pytest

from tickerlake.llm import mixing

SCHEMA = "doc_id long, source string, text string, size long, key string, slice string, target string"


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by sharing again and again what is over the limits."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = {}
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        open_ones = [s for s in order if s not in full]
        got = {s: left * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
        over = {s: most * sizes[s] for s in open_ones if got[s] > most * sizes[s]}
        if not over:
            return full | got
        full |= over


@pytest.mark.parametrize("skew", [1, 400])
def test_every_source_meets_its_target(spark, skew):
    rng = random.Random(skew)
    names = ["a", "b", "é", "\U0001f600", "￮", "B", "", None]
    rows = [(rng.choice([k, k, None]), name, rng.choice(["", None, "one", " two\x0bwords\n", "w " * rng.randrange(90), "no break"]),
             1, "x", "y", "z") for name in names for k in range(skew if name == "b" else 40)]
    rows += rows[:25]
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(got) == len(rows)
    sizes = {name: 0 for name in names}
    for _, name, text, *_ in rows:
        sizes[name] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = sorted((sizes[s], round(t, 6)) for s, t in shared_out(sizes).items())
    assert sorted({(r.source_size, round(r.target, 6)) for r in got}) == sorted(set(want))
    for size, target in set(want):
        taken = sum(r.taken for r in got if (r.source_size, round(r.target, 6)) == (size, target))
        assert abs(taken - target * want.count((size, target))) < want.count((size, target))
    assert all(0 <= r.taken <= 2 * r.size for r in got)


def test_reruns_agree_and_seeds_differ(spark):
    docs = spark.createDataFrame([(k, "s", "some words " * (k % 9), 1, "x", "y", "z") for k in range(300)], SCHEMA)
    mix = lambda d, seed: sorted(map(tuple, mixing.mix_sources(d, share=0.5, seed=seed).collect()))
    assert mix(docs, 0) == mix(docs.repartition(5), 0) != mix(docs, 1)


def test_no_documents_and_no_words(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    only = mixing.mix_sources(spark.createDataFrame([(1, "s", None, 1, "x", "y", "z")], SCHEMA)).first()
    assert tuple(only) == (1, 0, 0, 0.0, 0)
