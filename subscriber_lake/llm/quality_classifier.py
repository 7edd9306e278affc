"""Text quality by random-indexing word vectors, pooled per document, and a small neural network."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.labelled import held_out, labelled_sample
from subscriber_lake.llm.text_batches import documents, per_text, slices

PER_CLASS = 2000
SIZE = 32
MAX_WORDS = 20_000
RARE = 1024
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def index_vectors(keys: list[bytes]) -> np.ndarray:
    """A fixed random vector for each key: six entries of equal size and random sign, the rest 0."""
    out = np.zeros((len(keys), SIZE), np.float32)
    for row, key in zip(out, keys, strict=True):
        rng = np.random.default_rng(zlib.crc32(key))
        row[rng.choice(SIZE, 6, replace=False)] = rng.choice([-1, 1], 6) / np.sqrt(6)
    return out


@dataclass
class WordVectors:
    """Rows of ``table``: the known words, then places that all other words share by their hash."""

    places: dict[bytes, int]
    table: np.ndarray

    def rows(self, tokens: list[bytes]) -> np.ndarray:
        known, first = self.places.get, len(self.places)
        return np.fromiter((p if (p := known(t)) is not None else first + zlib.crc32(t) % RARE for t in tokens),
                           np.int64, len(tokens))

    def pool(self, text: str) -> np.ndarray:
        """Mean word vector of the text, the length of its index half, and the number of words on a log scale.

        The more a text repeats few words, the longer the mean of their index vectors.
        """
        total, n = np.zeros(2 * SIZE), 0
        for piece in slices(text):
            tokens = Counter(TOKEN.findall(piece.encode()))
            counts = np.fromiter(tokens.values(), np.float32, len(tokens))
            total += counts @ self.table[self.rows(list(tokens))]
            n += int(counts.sum())
        mean = total / max(n, 1)
        return np.array([*mean, np.linalg.norm(mean[:SIZE]), np.log1p(n) / 10])


def learn_word_vectors(texts: list[str]) -> WordVectors:
    """Random indexing: a word's vector is its index vector beside the sum of its neighbours' index vectors."""
    split = [TOKEN.findall(t.encode()) for t in texts]
    counts = Counter()
    for tokens in split:
        counts.update(tokens)
    words = [w for w, n in counts.most_common(MAX_WORDS) if n >= 5]
    index = index_vectors(words + [b"\0%d" % i for i in range(RARE)])
    vectors = WordVectors({w: i for i, w in enumerate(words)}, index)
    context = np.zeros_like(index)
    for tokens in split:
        rows = vectors.rows(tokens)
        for step in (1, 2):
            np.add.at(context, rows[step:], index[rows[:-step]])
            np.add.at(context, rows[:-step], index[rows[step:]])
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    vectors.table = np.hstack([index, context])
    return vectors


@dataclass
class QualityModel:
    """Word vectors, the scaling of their pooled values, the network's two layers and its temperature."""

    vectors: WordVectors
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def score(self, text: str) -> float:
        logit = self.logits(self.vectors.pool(text)[None])[0] / self.temperature
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit_quality(sample: list[tuple[str, int]], class_weights: list[float], hidden: int = 24,
                steps: int = 600) -> QualityModel:
    """Train the network on four fifths of the sample and set its temperature on the rest."""
    vectors = learn_word_vectors([t for t, _ in sample])
    x = np.array([vectors.pool(t) for t, _ in sample]).reshape(-1, 2 * SIZE + 2)
    y = np.array([y for _, y in sample], float)
    weight = np.where(y == 1, class_weights[1], class_weights[0])
    weight = weight / max(weight.mean() if len(y) else 1.0, 1e-9)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(y) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
    model = QualityModel(vectors, mean, scale, layers)
    train = np.arange(len(y)) % 5 != 0
    if not train.any():
        return model
    inputs, target, share = (x[train] - mean) / scale, y[train], weight[train] / train.sum()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    for step in range(1, steps + 1):  # Adam on the whole sample
        w1, b1, w2, b2 = layers
        active = np.maximum(inputs @ w1 + b1, 0)
        error = share * (1 / (1 + np.exp(-np.clip(active @ w2 + b2[0], -30, 30))) - target)
        back = np.outer(error, w2) * (active > 0)
        slopes = [inputs.T @ back + 1e-3 * w1, back.sum(axis=0), active.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
        for p, slope, (first, second) in zip(layers, slopes, moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            p -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    logits, target, share = model.logits(x[~train]), y[~train], weight[~train]
    model.temperature = float(min(
        np.geomspace(0.5, 8, 40), key=lambda t: (share * np.logaddexp(0, (1 - 2 * target) * logits / t)).sum()))
    return model


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that each whole text is of good quality; a NULL text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    score = per_text(lambda: lambda text: (shared.value.score(text),), "score double")
    return df.withColumn(score_col, score(F.col(text_col))["score"])


def learn_quality(df: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, id_col: str = "doc_id",
                  text_col: str = "text") -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class, never on the held-out quarter."""
    known = labels.where(~held_out(id_col, 4, 2))
    return fit_quality(*labelled_sample(df, known, "quality", per_class, id_col, text_col))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: score, verdict at 0.7, and whether the document was held out from learning."""
    docs = documents(spark, folder)
    model = learn_quality(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
