"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another.  Each model sees which telling words a text
holds and the probabilities of the categories before it.  In training those probabilities
come from models that did not see the text (out of fold), so that later models learn how far
earlier ones can be trusted.  The last link is the overall label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import label_sample
from tickerlake.llm.text import owner, text_chunks, words

# Words that mark a toxic text as belonging to a category.  Labelled texts carry only the
# overall label; these seeds split it for the first links of the chain.
CATEGORY_SEEDS = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("worthless", "pathetic", "trash", "scum", "disgusting"),
}


@dataclass
class ChainModel:
    categories: list[str]
    features: np.ndarray  # sorted word hashes
    weights: list[np.ndarray]  # per category: words, earlier categories, constant


def word_hash(word: str) -> np.uint64:
    return words(pa.array([word]))[0][0]


def _presence(hashes: np.ndarray, rows: np.ndarray, n: int, features: np.ndarray) -> np.ndarray:
    """A row per text that says which of the features it holds."""
    out = np.zeros((n, len(features)))
    if len(features):
        near = np.zeros(1 << 16, dtype=bool)  # most words fall out by their first bits
        near[(features >> np.uint64(48)).astype(np.int64)] = True
        some = np.flatnonzero(near[(hashes >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(features, hashes[some]), len(features) - 1)
        hit = features[place] == hashes[some]
        out[rows[some[hit]], place[hit]] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; the last column is constant."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge),
                               x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _inputs(x: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([x, *earlier, np.ones(len(x))])


def train(documents: DataFrame, labels: DataFrame, per_label: int = 3000, max_words: int = 300,
          folds: int = 5, penalty: float = 0.3) -> ChainModel:
    """Fit the chain on `documents` (doc_id, text) labelled by `labels` (doc_id, toxic 0/1).

    At most about `per_label` texts of each label are read.  `max_words` telling words are
    chosen by how strongly they go with the overall label.  Null labels and ids are left out.
    """
    chosen = label_sample(labels.select("doc_id", "toxic").where(F.col("doc_id").isNotNull()),
                          "doc_id", "toxic", per_label)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, bounds = words(chunk["text"])
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["toxic"], pa.array(sets, pa.binary())],
                                             names=["doc_id", "toxic", "words"])

    rows = (documents.select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")  # about 2 x per_label rows at most
            .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
            .mapInArrow(distinct_words, "doc_id long, toxic int, words binary")
            .toArrow().sort_by("doc_id").to_pylist())
    categories = [*CATEGORY_SEEDS, "toxic"]
    y = np.array([row["toxic"] for row in rows], dtype=float)
    if len(set(y)) < 2:
        return ChainModel(categories, np.zeros(0, np.uint64),
                          [np.array([0.0] * k + [-5.0]) for k in range(len(categories))])
    sets = [np.frombuffer(row["words"], np.uint64) for row in rows]
    vocabulary, found = np.unique(np.concatenate(sets), return_inverse=True)
    row_of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    inside = np.bincount(found, weights=y[row_of], minlength=len(vocabulary))
    outside = np.bincount(found, minlength=len(vocabulary)) - inside
    rate_in, rate_out = (inside + 0.5) / (y.sum() + 1), (outside + 0.5) / (len(y) - y.sum() + 1)
    strength = np.log(rate_in / rate_out) / np.sqrt(1 / (inside + 0.5) + 1 / (outside + 0.5))
    best = np.argsort(-strength, kind="stable")[:max_words]
    features = np.sort(vocabulary[best[strength[best] > 3]])
    x = _presence(vocabulary[found], row_of, len(sets), features)
    fold = np.arange(len(y)) % folds
    earlier, weights = [], []
    for category in categories:
        target = y
        if category in CATEGORY_SEEDS:
            seeds = np.array([word_hash(word) for word in CATEGORY_SEEDS[category]])
            target = y * np.array([np.isin(seeds, s).any() for s in sets])
        inputs = _inputs(x, earlier)
        weights.append(_logistic(inputs, target, penalty))
        apart = np.zeros(len(y))
        for k in range(folds):
            apart[fold == k] = _sigmoid(inputs[fold == k] @ _logistic(
                inputs[fold != k], target[fold != k], penalty))
        earlier.append(apart)
    return ChainModel(categories, features, weights)


def classify(documents: DataFrame, model: ChainModel, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, a probability per category, `score` (overall) and `toxic`.

    Reads doc_id and text alone.  A null or empty text holds no telling word and gets the
    model's base rate.
    """
    names = [f"p_{category}" for category in model.categories[:-1]]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, bounds = words(chunk["text"])
            x = _presence(hashes, owner(bounds), chunk.num_rows, model.features)
            chances = []
            for weights in model.weights:
                chances.append(_sigmoid(_inputs(x, chances) @ weights))
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], *map(pa.array, chances), pa.array(chances[-1] >= threshold)],
                names=["doc_id", *names, "score", "toxic"])

    fields = "".join(f"{name} double, " for name in names)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, f"doc_id long, {fields}score double, toxic boolean")
