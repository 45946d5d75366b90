"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole has a label.  Every passage is
encoded, a gated attention learns from the document labels which passages matter, and the
score comes from the weighted sum of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import label_sample
from tickerlake.llm.text import joined_bytes, span_hashes, text_chunks, word_spans

PASSAGE_WORDS = 64

# Kinds of characters whose shares describe a passage; the rest of ASCII is kind 0.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t",
          "!?", "|", ".,;:", "'\"()-", "#$%&*<>{}[]\\/@^_=~+`")
_KIND = np.zeros(256, dtype=np.int64)
for _k, _characters in enumerate(_KINDS, 1):
    _KIND[list(_characters.encode())] = _k
_KIND[128:192] = len(_KINDS) + 1  # bytes inside a non-ASCII letter
_KIND[192:] = len(_KINDS) + 2  # its first byte
_N_KINDS = len(_KINDS) + 3
N_FEATURES = _N_KINDS + 4


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the n + 1 offsets of each text's passages.

    A text has at least one passage, also when it is empty.
    """
    raw, offsets = joined_bytes(texts, lower=False)
    starts, ends = word_spans(raw)
    hashes = span_hashes(raw, starts, ends)
    by_text = np.searchsorted(starts, offsets)
    counts = np.diff(by_text)
    bags = np.concatenate([[0], np.cumsum(np.maximum(-(-counts // PASSAGE_WORDS), 1))])
    n = int(bags[-1])
    place = np.arange(n) - np.repeat(bags[:-1], np.diff(bags))
    first_word = np.repeat(by_text[:-1], np.diff(bags)) + place * PASSAGE_WORDS
    begin = np.repeat(offsets[:-1], np.diff(bags))
    later = place > 0
    begin[later] = starts[first_word[later]]
    sizes = np.diff(np.concatenate([begin, offsets[-1:]]))
    passage = np.repeat(np.arange(n), sizes)
    shares = np.bincount(passage * _N_KINDS + _KIND[raw], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
    word_passage = passage[starts]
    n_words = np.bincount(word_passage, minlength=n)

    def repeated(back: int) -> np.ndarray:
        same = np.zeros(len(hashes), dtype=bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (word_passage[back:] == word_passage[:-back])
        return np.bincount(word_passage, weights=same, minlength=n) / np.maximum(n_words, 1)

    letters = np.bincount(word_passage, weights=ends - starts, minlength=n) / np.maximum(n_words, 1)
    return np.column_stack([np.sqrt(shares / sizes[:, None]), repeated(1), repeated(2),
                            np.log1p(letters), np.log1p(n_words)]), bags


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _forward(x: np.ndarray, bags: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    sizes = np.diff(bags)
    hidden = np.tanh(x @ w["encode"] + w["encode_0"])
    signal, gate = np.tanh(hidden @ w["signal"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
    level = (signal * gate) @ w["attend"]
    level = np.exp(level - np.repeat(np.maximum.reduceat(level, bags[:-1]), sizes))
    attention = level / np.repeat(np.add.reduceat(level, bags[:-1]), sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, bags[:-1])
    score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_0"], -30, 30)))
    return {"hidden": hidden, "signal": signal, "gate": gate, "attention": attention,
            "pooled": pooled, "score": score}


def _gradients(x: np.ndarray, y: np.ndarray, bags: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    f, sizes = _forward(x, bags, w), np.diff(bags)
    error = (f["score"] - y) / len(y)
    to_pooled = np.repeat(error[:, None] * w["score"], sizes, axis=0)
    pull = (to_pooled * f["hidden"]).sum(axis=1)
    mean_pull = np.repeat(np.add.reduceat(f["attention"] * pull, bags[:-1]), sizes)
    to_level = f["attention"] * (pull - mean_pull)
    both = to_level[:, None] * w["attend"]
    to_signal = both * f["gate"] * (1 - f["signal"] ** 2)
    to_gate = both * f["signal"] * f["gate"] * (1 - f["gate"])
    to_hidden = f["attention"][:, None] * to_pooled + to_signal @ w["signal"].T + to_gate @ w["gate"].T
    to_encode = to_hidden * (1 - f["hidden"] ** 2)
    return {"encode": x.T @ to_encode, "encode_0": to_encode.sum(axis=0),
            "signal": f["hidden"].T @ to_signal, "gate": f["hidden"].T @ to_gate,
            "attend": (f["signal"] * f["gate"]).T @ to_level,
            "score": f["pooled"].T @ error, "score_0": error.sum(keepdims=True)}


def fit(x: np.ndarray, y: np.ndarray, bags: np.ndarray, epochs: int = 40, size: int = 16,
        rate: float = 0.01) -> QualityModel:
    """Train on passages `x` in `bags` with a 0/1 label for each bag (Adam, groups of 64 bags)."""
    rng = np.random.default_rng(11)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.05
    x = (x - mean) / scale
    shapes = {"encode": (x.shape[1], size), "encode_0": (size,), "signal": (size, 8), "gate": (size, 8),
              "attend": (8,), "score": (size,), "score_0": (1,)}
    w = {k: rng.normal(0, 0.3, s) if not k.endswith("_0") else np.zeros(s) for k, s in shapes.items()}
    slow, fast, step = {k: 0 * v for k, v in w.items()}, {k: 0 * v for k, v in w.items()}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(order), 64):
            group = np.sort(order[at:at + 64])
            rows = np.concatenate([np.arange(bags[i], bags[i + 1]) for i in group])
            own = np.concatenate([[0], np.cumsum(np.diff(bags)[group])])
            step += 1
            for k, g in _gradients(x[rows], y[group], own, w).items():
                g = g + 1e-4 * w[k]
                slow[k] = 0.9 * slow[k] + 0.1 * g
                fast[k] = 0.99 * fast[k] + 0.01 * g * g
                w[k] = w[k] - rate * (1 - epoch / epochs) * (slow[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(fast[k] / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(mean, scale, w)


def train(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Learn from `documents` (doc_id, text) labelled by `labels` (doc_id, quality 0/1).

    At most about `per_label` documents of each label teach the model.  The sample is drawn at
    a rate of its own for each label, so scores are set back to the labels' true shares.
    Without both labels every document scores one half.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    chosen = label_sample(known, "doc_id", "quality", per_label)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            x, bags = passage_features(chunk["text"])
            cells = [x[a:b].astype(np.float32).tobytes() for a, b in zip(bags, bags[1:])]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["quality"], pa.array(cells, pa.binary())],
                                             names=["doc_id", "quality", "passages"])

    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")  # about 2 x per_label rows at most
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(encode, "doc_id long, quality int, passages binary")
            .toArrow().sort_by("doc_id").to_pylist())
    y = np.array([row["quality"] for row in rows], dtype=float)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), {
            "encode": np.zeros((N_FEATURES, 1)), "encode_0": np.zeros(1), "signal": np.zeros((1, 1)),
            "gate": np.zeros((1, 1)), "attend": np.zeros(1), "score": np.zeros(1), "score_0": np.zeros(1)})
    cells = [np.frombuffer(row["passages"], np.float32).reshape(-1, N_FEATURES) for row in rows]
    bags = np.concatenate([[0], np.cumsum([len(c) for c in cells])])
    model = fit(np.concatenate(cells).astype(float), y, bags)
    true = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    model.weights["score_0"] = model.weights["score_0"] + np.log(
        true[1] / true[0] * (1 - y.mean()) / y.mean())
    return model


def score(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher is better) and predicted (0 or 1).

    Reads doc_id and text alone; a null text counts as empty and is scored like any other.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            x, bags = passage_features(chunk["text"])
            found = _forward((x - model.mean) / model.scale, bags, model.weights)["score"]
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, score double, predicted int")
