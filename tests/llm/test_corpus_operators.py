"""The corpus operators against brute force, reference encoders and held-out rows."""

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tickerlake.llm import (
    decontamination, exact_dedup, jobs, language_id, near_dedup, pieces, quality, repeats,
    training_order,
)
from tickerlake.llm.frames import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, core string"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", 1, "x", "y") for k, t in enumerate(texts)], SCHEMA)


def test_texts_without_letters_have_no_language(spark):
    texts = ["plain words here", "— … 😀 12", "", None, "日本語"]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.lang_pred, r.accepted) for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert {k for k, (lang, _) in got.items() if lang == language_id.UNKNOWN} == {1, 2, 3}
    assert not any(got[k][1] for k in (1, 2, 3))


def test_languages_do_not_depend_on_neighbouring_texts(spark, sf001):
    """Very short texts and a long one, in other orders and partitions."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    model = language_id.train(docs)
    cut = docs.selectExpr("doc_id", "substring(text, 1, 1 + doc_id % 12) as text").unionByName(
        docs.where("doc_id < 5").selectExpr("-1 - doc_id as doc_id", "repeat(text, 90) as text"))
    want = sorted(map(tuple, language_id.identify(cut, model).drop("text").collect()))
    for other in (cut.orderBy("text").coalesce(1), cut.repartition(40, "text")):
        assert sorted(map(tuple, language_id.identify(other, model).drop("text").collect())) == want


def test_exact_groups_keep_the_largest_id(spark):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.duplicate_groups(documents(spark, ["Ab", "aB", "É", "é", None, ""])).collect()}
    assert got == {0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True)}


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(2)
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    for k, digest in enumerate(digests):
        index.insert(digest, [k])
    assert [index.get(d) for d in digests] == [[k] for k in range(3000)]
    assert all(index.delete(d) for d in digests[::2]) and len(index) == 1500
    assert [index.get(d) is None for d in digests] == [k % 2 == 0 for k in range(3000)]


def brute_repeats(texts, length):
    seen, out = set(), {}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - length + 1):
            window = raw[p:p + length]
            if window in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(window)
        out[k] = bytes(c for c, g in zip(raw, gone) if not g)
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("ab é") for _ in range(260)) for _ in range(4)]
    texts = ["Ha " * 150, None, "ab" * 200]
    for _ in range(80):
        parts = [base[rng.randrange(4)][rng.randint(0, 150):][:rng.randint(20, 260)] + "ab"[rng.randrange(2)]
                 for _ in range(rng.randint(0, 4))]
        texts.append("".join(parts))
    got = {r.doc_id: bytes(r.kept_text) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert got == brute_repeats(texts, 100)


def test_stretches_take_little_memory_and_short_rows():
    """40,000 texts of made-up bytes: what a task holds must not grow with its share of the corpus."""
    draw = random.Random(5)
    texts = [draw.randbytes(300).hex() for _ in range(40_000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": [t.encode() for t in texts]})
    tracemalloc.start()
    longest = max(len(row.as_py() or b"") for out in repeats.packed_stretches(iter([batch]), 100, 1)
                  for column in ("first", "again") for row in out[column])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert longest < 1 << 20 and peak < 100 << 20


def test_near_duplicates_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sets = {}
    for row in docs.collect():
        found = re.findall(r"[^\W_]+", row.text.lower())
        sets[row.doc_id] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))}
    by_shingle = {}
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            by_shingle.setdefault(shingle, []).append(doc_id)
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    pairs = {(a, b) for ids in by_shingle.values() for a in ids[:50] for b in ids[:50] if a < b}
    alike = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b])]
    assert alike and all(classes[a] == classes[b] for a, b in alike)
    assert all(sets[a] & sets[b] for a, b in classes.items())


def test_components_of_chains_stars_and_pairs(spark):
    """A long chain in order, one in random order, a star, and links of a node to itself."""
    chain, mixed = list(range(100, 400)), random.Random(2).sample(range(1000, 1300), 300)
    links = [*zip(chain, chain[1:]), *zip(mixed, mixed[1:]), *((k, 7) for k in range(20, 60)), (5, 5), (7, 20)]
    got = {r.a: r.label for r in near_dedup.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {**dict.fromkeys(chain, 100), **dict.fromkeys(mixed, 1000), **dict.fromkeys([7, *range(20, 60)], 7), 5: 5}
    assert got == want


def test_near_duplicates_reach_their_recall_at_the_threshold(spark, sf001):
    """All pairs that share a shingle of fewer than 200 texts, compared by the operator's own weights."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    frequencies = near_dedup.document_frequencies(docs)
    rows = sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())
    grams, weights, bounds = near_dedup.weigh(pa.array([t for _, t in rows], pa.string()), frequencies)
    sets = [dict(zip(grams[a:b].tolist(), weights[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
    holders = {}
    for k, held in enumerate(sets):
        for gram in held:
            holders.setdefault(gram, []).append(k)
    pairs = {pair for held in holders.values() if len(held) < 200 for pair in itertools.combinations(held, 2)}

    def similarity(a, b):
        shared = sum(min(w, b[g]) for g, w in a.items() if g in b)
        return shared / (sum(a.values()) + sum(b.values()) - shared)

    alike = [(rows[a][0], rows[b][0]) for a, b in pairs if similarity(sets[a], sets[b]) >= 0.8]
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()}
    found = sum(classes[a] == classes[b] for a, b in alike)
    assert len(alike) > 50 and found >= 0.98 * len(alike)


def test_near_duplicates_in_a_band_of_one_template(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(8))
    template = " ".join(word() for _ in range(150))
    texts = [f"{template} {' '.join(word() for _ in range(40))}" for _ in range(60)]
    texts[41] = " ".join([*texts[40].split()[:-8], *(word() for _ in range(8))])
    docs = documents(spark, texts)
    member = docs.selectExpr("doc_id as node", "1L as key")
    shared = spark.sparkContext.broadcast(near_dedup.document_frequencies(docs))
    packed = docs.mapInArrow(near_dedup._squeezed, "doc_id long, text binary")
    shared_folder(spark)
    found = near_dedup._linked(member, packed, shared, 0.8).collect()
    assert {(r.node, r.class_id) for r in found} == {(40, 40), (41, 40)}


def test_a_group_unlike_its_first_text_is_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(9)
    template = [str(rng.random()) for _ in range(200)]

    def changed(run):
        at = rng.randrange(200 - run)
        return " ".join([*template[:at], *(str(rng.random()) for _ in range(run)), *template[at + run:]])

    docs = documents(spark, [changed(25), *(changed(4) for _ in range(60))])
    member = docs.selectExpr("doc_id as node", "1L as key")
    shared = spark.sparkContext.broadcast(near_dedup.document_frequencies(docs))
    packed = docs.mapInArrow(near_dedup._squeezed, "doc_id long, text binary")
    compared, save = [], near_dedup.saved

    def counted(rows):
        kept = save(rows)
        if "linked" in rows.columns:
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(near_dedup, "saved", counted)
    shared_folder(spark)
    found = {r.node: r.class_id for r in near_dedup._linked(member, packed, shared, 0.8).collect()}
    assert found == dict.fromkeys(range(1, 61), 1)
    assert sum(compared) < 4 * 61


def test_profiles_tell_texts_of_one_template_apart():
    """The bound never falls below what two texts share, and leaves out pairs well below the threshold."""
    rng = random.Random(8)
    template = [str(rng.random()) for _ in range(200)]
    texts = pa.array([" ".join(template[:170] + [str(rng.random()) for _ in range(30)]) for _ in range(30)]
                     + [" ".join(template[:199 - k]) for k in range(3)])
    even = near_dedup.Frequencies(1000, np.ones(1 << near_dedup.SLOT_BITS))
    grams, weights, bounds = near_dedup.weigh(texts, even)
    sets = [dict(zip(grams[a:b].tolist(), weights[a:b].tolist())) for a, b in zip(bounds, bounds[1:])]
    slots, left = near_dedup.profiles(texts, even), set()
    for a, b in itertools.combinations(range(len(texts)), 2):
        most = np.minimum(slots[a], slots[b]).sum()
        assert most >= sum(min(w, sets[b][g]) for g, w in sets[a].items() if g in sets[b]) - 1e-3
        if most >= (slots[a].sum() + slots[b].sum()) * 0.8 / 1.8:
            left.add((a, b))
    assert {(30, 31), (30, 32), (31, 32)} <= left and len(left) < 50


def test_benchmark_items_are_found_with_small_changes(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(2000)]
    items = [" ".join(rng.choices(words, k=n)) for n in (25, 40, 60)]
    changed = items[2].split()
    changed[30] = "other"
    noise = lambda: " ".join(rng.choices(words, k=200))
    texts = [noise(), f"{noise()} {items[0].upper()}. {noise()}", items[1], f"{noise()}\n{' '.join(changed)}", None]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2)}
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_when_cut_short_or_partly_replaced(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    items = [[word() for _ in range(60)] for _ in range(40)] + [[word() for _ in range(3)]]
    texts = [" ".join(items[0][:-1]), " ".join([word(), word(), *items[40], word(), word(), word()])]
    # A run of up to seven words replaced leaves at least 45 of an item's 56 shingles.
    for k in range(1, 40):
        at, run = 5 + k, k % 7 + 1
        texts.append(" ".join([word(), *items[k][:at], *(word() for _ in range(run)), *items[k][at + run:], word()]))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 40), *((k + 1, k) for k in range(1, 40))}
    assert {r.first_word for r in found if r.item_id == 40} == {2}


def test_piece_encoding_equals_the_reference_encoder():
    with open(jobs.piece_model(), "rb") as file:
        model = file.read()
    machine, reference = pieces.PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("  \n\tabcdeéßtheinr.,'0123😀Ａ▁日本\x00") for _ in range(rng.randint(0, 30)))
        ids = machine.encode(text)
        assert ids == reference.encode(text)
        assert machine.decode(ids) == text.replace("▁", " ")


def test_new_words_of_many_texts_are_composed_together(monkeypatch):
    """Short words in blocks, long ones by themselves, and fewer remembered than a call brings."""
    with open(jobs.piece_model(), "rb") as file:
        model = file.read()
    machine, reference = pieces.PieceTransducer(model, max_words=2000), sentencepiece.SentencePieceProcessor(model_proto=model)
    alone, one_by_one = [], machine._new_path
    monkeypatch.setattr(machine, "_new_path", lambda word: alone.append(word) or one_by_one(word))
    monkeypatch.setattr(pieces, "_BLOCK", 5000)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeéßtheinrstou.,") for _ in range(rng.choice([1, 5, 9, 14])))
    texts = [None, "", *(" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(300)), "ab" * 400, " \n \n"]
    for _ in range(2):
        ids, bounds = machine.encode_all(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [reference.encode(t or "") for t in texts]
    assert {len(w) for w in alone} <= {0, 1, 801}


def test_new_words_take_little_memory():
    """Made-up words, nearly all of them new: the arrays for composing them must stay small."""
    draw = random.Random(6)
    text = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(60_000))
    with open(jobs.piece_model(), "rb") as file:
        machine = pieces.PieceTransducer(file.read())
    tracemalloc.start()
    ids = machine.encode(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert machine.decode(ids) == text and peak < 70 << 20


def test_classifiers_on_held_out_rows(spark, sf001):
    data = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    good = jobs.document_quality(spark, data).join(labels, "doc_id").where("held_out")
    assert good.where("quality = predicted").count() > 0.95 * good.count()
    toxic = jobs.toxic_documents(spark, data).withColumnRenamed("toxic", "found").join(labels, "doc_id").where("held_out")
    assert toxic.where("found and toxic = 0").count() <= 0.01 * toxic.count()
    assert toxic.where("found and toxic = 1").count() > 0.75 * toxic.where("toxic = 1").count()
    known = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    named = jobs.document_languages(spark, data).join(known, "doc_id").where("held_out")
    assert named.where("lang = lang_pred").count() > 0.98 * named.count()


def test_training_order_is_a_permutation_that_loses_nothing(spark):
    texts = [None, "", *("t%d " % k * (k % 90) for k in range(300))]
    folder = f"{shared_folder(spark)}/shards"
    reference = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    rows = training_order.write_in_training_order(documents(spark, texts).repartition(3).checkpoint(), folder, "k",
                                                  jobs.piece_model(), 64, 50)
    rows = rows.orderBy("slot").collect()
    ids = training_order.read_slots(folder, 0, 10**6, 64, 50)
    assert [r.slot for r in rows] == list(range(len(ids)))
    assert [r.sequence_sha256 for r in rows] == [hashlib.sha256(s.tobytes()).hexdigest() for s in ids]
    assert np.array_equal(training_order.read_slots(folder, 47, 9, 64, 50), ids[47:56])
    everything = ids[ids != training_order.PAD_ID]
    assert (everything == reference.eos_id()).sum() == len(texts)
    assert len(everything) == sum(len(reference.encode(t or "")) + 1 for t in texts)
    order = training_order.SlotPermutation(len(ids), "k")
    unshuffled = ids[order.slots(np.arange(len(ids)))].ravel()
    unshuffled = unshuffled[unshuffled != training_order.PAD_ID]
    pieces_of = [part[part != reference.eos_id()].tolist() for part in
                 np.split(unshuffled, np.flatnonzero(unshuffled == reference.eos_id()) + 1)[:-1]]
    assert sorted(pieces_of) == sorted(reference.encode(t or "") for t in texts)
