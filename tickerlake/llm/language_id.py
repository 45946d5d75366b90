"""Language identification by averaged hashed subword embeddings.

Every text becomes the average of the embeddings of its hashed letter n-grams; a linear
softmax over that average gives the languages.  Embeddings and softmax are trained together
by stochastic gradient descent, and the probabilities are calibrated on texts kept out of
the training, which also sets the level below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.frames import label_sample
from tickerlake.llm.text import joined_bytes, text_chunks

GRAMS = (3, 4)
BUCKETS = 1 << 15
UNKNOWN = "und"
_GAP = 32
LONG_TEXT = 1 << 16  # bytes from which on a text's buckets are counted instead of looked up one by one

# Letters keep their byte, everything else in ASCII becomes a gap.
_LETTERS = np.full(256, _GAP, dtype=np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class LanguageModel:
    labels: list[str]
    embeddings: np.ndarray  # one row per bucket
    weights: np.ndarray  # embedding size x labels
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, each between gaps, and offsets by text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    gap = pa.scalar("\n", pa.large_string())
    raw, offsets = joined_bytes(pc.binary_join_element_wise(gap, texts, pa.scalar("", pa.large_string())))
    return _LETTERS[raw].astype(np.uint32), offsets


def _has_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script; dashes, digits and emoji are none."""
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def _hash(value: np.ndarray, size: int, letters: list[np.ndarray]) -> np.ndarray:
    for part in letters:
        value[:len(part)] = value[:len(part)] * np.uint32(0x01000193) ^ part
    value *= np.uint32(0x9E3779B1)
    return value >> np.uint32(32 - (BUCKETS.bit_length() - 1))


def _buckets(letters: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram starting at each letter; beyond the end of its text are gaps."""
    buckets = _hash(np.full(len(letters), size, np.uint32), size, [letters[k:] for k in range(size)])
    # The last letters of a text are hashed again, without the text that follows it.
    for back in range(1, size):
        last = offsets[1:] - back
        last = last[last >= offsets[:-1]]
        rest = [letters[last + k] if k < back else np.full(len(last), _GAP, np.uint32) for k in range(size)]
        buckets[last] = _hash(np.full(len(last), size, np.uint32), size, rest)
    return buckets


def _averages(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Average embedding of each text, which depends on that text alone."""
    letters, offsets = _grams(texts)
    sizes = np.diff(offsets)
    long = sizes > LONG_TEXT
    total = np.zeros((len(texts), embeddings.shape[1]), np.float64)
    for size in GRAMS:
        buckets = _buckets(letters, offsets, size)
        for k in np.flatnonzero(long):
            total[k] += np.bincount(buckets[offsets[k]:offsets[k + 1]], minlength=BUCKETS) @ embeddings
        if not long.all():
            short = buckets[np.repeat(~long, sizes)] if long.any() else buckets
            total[~long] += np.add.reduceat(embeddings[short], np.cumsum(sizes[~long]) - sizes[~long])
    return total / (len(GRAMS) * sizes)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def _sparse_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text with their share of its n-grams."""
    for chunk in text_chunks(batches):
        rows = {"key": [], "label": [], "buckets": [], "shares": []}
        taught = chunk.filter(pa.array(_has_letters(chunk["text"])))
        for key, label, text in zip(taught["key"], taught["label"], taught["text"]):
            letters, offsets = _grams(pa.array([text.as_py()], pa.string()))
            found = np.concatenate([_buckets(letters, offsets, size) for size in GRAMS])
            buckets, times = np.unique(found, return_counts=True)
            rows["key"].append(key.as_py())
            rows["label"].append(label.as_py())
            rows["buckets"].append(buckets.astype(np.int32).tobytes())
            rows["shares"].append((times / len(found)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
            ("key", pa.string()), ("label", pa.string()),
            ("buckets", pa.binary()), ("shares", pa.binary())]))


def _fit(labels: list[str], y: np.ndarray, features: list, size: int, epochs: int,
         rate: float) -> LanguageModel:
    """Stochastic gradient descent over small groups of texts."""
    rng = np.random.default_rng(7)
    n = len(labels)
    model = LanguageModel(labels, rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 0.1, (size, n)),
                          np.zeros(n))
    balance = len(y) / (n * np.maximum(np.bincount(y, minlength=n), 1))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(y))
        for at in range(0, len(order), 16):
            group = order[at:at + 16]
            x = np.zeros((len(group), BUCKETS), np.float32)
            for row, i in enumerate(group):
                x[row, features[i][0]] = features[i][1]
            hidden = x @ model.embeddings
            error = _softmax(hidden @ model.weights + model.bias)
            error[np.arange(len(group)), y[group]] -= 1
            error *= balance[y[group]][:, None] / len(group)
            back = error @ model.weights.T
            model.weights -= step * (hidden.T @ error)
            model.bias -= step * 0.1 * error.sum(axis=0)
            touched = np.unique(np.concatenate([features[i][0] for i in group]))
            # Averages make gradients of single buckets tiny, so embeddings take longer steps.
            model.embeddings[touched] -= 50 * step * (x[:, touched].T @ back)
    return model


def train(documents: DataFrame, per_label: int = 400, size: int = 8, epochs: int = 8,
          rate: float = 1.0, false_rejections: float = 0.001) -> LanguageModel:
    """Fit a model on (doc_id, text, lang) rows, at most about `per_label` texts per language.

    A fifth of the sample is kept out of the fit.  On it a temperature is chosen that makes
    the probabilities honest, and the rejection level is set so that about
    `false_rejections` of correct texts fall below it (never above one half).
    Rows with a null language or a text without letters teach nothing.
    """
    sample = label_sample(documents.select("doc_id", "text", "lang"), "doc_id", "lang", per_label)
    rows = (sample.select(F.col("doc_id").cast("string").alias("key"), F.col("lang").alias("label"), "text")
            .mapInArrow(_sparse_features, "key string, label string, buckets binary, shares binary")
            .toArrow().sort_by([("key", "ascending"), ("label", "ascending")]).to_pylist())
    labels = sorted({row["label"] for row in rows})
    if not labels:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, size)), np.zeros((size, 1)), np.zeros(1))
    y = np.array([labels.index(row["label"]) for row in rows])
    features = [(np.frombuffer(row["buckets"], np.int32), np.frombuffer(row["shares"], np.float32))
                for row in rows]
    aside = np.arange(len(rows)) % 5 == 4
    model = _fit(labels, y[~aside], [f for f, out in zip(features, aside) if not out], size, epochs, rate)
    if aside.any():
        logits = np.array([shares @ model.embeddings[buckets] for (buckets, shares), out
                           in zip(features, aside) if out]) @ model.weights + model.bias
        truth = (np.arange(len(logits)), y[aside])
        model.temperature = float(min(
            np.geomspace(0.1, 10, 41),
            key=lambda t: -np.log(_softmax(logits / t)[truth] + 1e-12).mean()))
        sure = _softmax(logits / model.temperature)
        right = sure[truth][sure.argmax(axis=1) == y[aside]]
        if len(right):
            model.threshold = float(min(0.5, np.quantile(right, false_rejections)))
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and accepted to every row, reading `text` alone.

    A null text or one without letters gets the language "und", score 0 and is not accepted.
    Other columns stay as they are, and columns named like the added ones are replaced.
    """
    added = ("lang_pred", "score", "accepted")
    kept = documents.select(*[F.col(f"`{c}`") for c in documents.columns if c not in added])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = model.embeddings.astype(np.float32)
        for chunk in text_chunks(batches):
            average, letters = _averages(chunk["text"], table), _has_letters(chunk["text"])
            chances = _softmax((average @ model.weights + model.bias) / model.temperature)
            best = chances.argmax(axis=1)
            # Rounded, as a matrix product's last bits depend on how many rows it has.
            score = np.where(letters, chances[np.arange(len(best)), best], 0.0).round(6)
            names = [model.labels[k] if known else UNKNOWN for k, known in zip(best, letters)]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns, pa.array(names, pa.string()), pa.array(score),
                 pa.array(letters & (score >= model.threshold))],
                names=[*chunk.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{fields}, lang_pred string, score double, accepted boolean")
