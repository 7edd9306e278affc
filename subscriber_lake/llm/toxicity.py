"""Toxicity of texts by compression distance to a toxic and an ordinary dictionary."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_lake.llm.labelled import held_out, labelled_sample
from subscriber_lake.llm.text_batches import documents, per_text

PER_CLASS = 1500
LEVEL = 9
FOLDS = 5
MAX_CACHED = 400_000
PUNCTUATION = b".,;:!?\"'()*&%$#|"
# Bytes around each window that no text holds. Both dictionaries end with the first ones, so a window always
# compresses and its length shows what the word itself costs; the last ones keep the word off the window's end.
LEAD = bytes([*range(1, 9), *range(14, 22)])
TRAIL = bytes([21, 1, 20, 2, 19, 3, 18, 4, 17, 5])


def text_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(None, PUNCTUATION).split()


def beginnings(word: bytes) -> list[bytes]:
    """The word with its closing blank, and its first 4 to 7 characters."""
    text = word.decode()
    return [word + b" ", *(text[:n].encode() for n in range(4, min(8, len(text))))]


def context_counts(texts: list[str], seen: set[int]) -> Counter:
    """In how many contexts (words before it) not yet ``seen`` each word and beginning occurs, so copies count once."""
    counts = Counter()
    for text in texts:
        words = text_words(text)
        for pair in zip([b"", *words], words, strict=False):
            if (mark := hash(pair)) not in seen:
                seen.add(mark)
                counts.update(beginnings(pair[1]))
    return counts


def typical_passages(toxic: Counter, ordinary: Counter) -> list[bytes]:
    """Words and beginnings that toxic text uses significantly more than ordinary text, the rarest first."""
    all_toxic, all_ordinary = (sum(c for w, c in x.items() if w.endswith(b" ")) for x in (toxic, ordinary))
    share = all_toxic / max(1, all_toxic + all_ordinary)
    need = math.log(100 * max(1, len(toxic)))
    found = {}
    for word, n in toxic.items():
        other = ordinary[word]
        rate = n / (n + other)
        if len(word) >= 4 and rate > 0.9 and share < rate:
            gain = n * math.log(rate / share) + (other * math.log((1 - rate) / (1 - share)) if other else 0)
            if gain > need:
                found[word] = n
    # Of a word and its beginnings the longest one that is about as frequent stays.
    kept = [w for w, n in found.items()
            if not any(v != w and v.startswith(w) and m >= 0.8 * n or v != w and w.startswith(v) and n < 0.8 * m
                       for v, m in found.items())]
    return sorted(kept, key=lambda w: (found[w], w))


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries, and the weights that turn window lengths into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


class ToxicityScorer:
    """Scores texts by how much shorter their words compress with toxic text at hand than with ordinary text."""

    def __init__(self, model: ToxicityModel):
        self.weights = np.array(model.weights)
        self.toxic, self.ordinary = (self._compressor(d) for d in (model.toxic, model.ordinary))
        self.known: dict[bytes, int] = {}

    @staticmethod
    def _compressor(passages: bytes):
        dictionary = zstandard.ZstdCompressionDict(passages + LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                        write_checksum=False, write_dict_id=False).compress

    def gain(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves on the window of one word."""
        if (known := self.known.get(word)) is None:
            window = LEAD + b" " + word + b" " + TRAIL
            known = self.known[word] = len(self.ordinary(window)) - len(self.toxic(window))
        return known

    def features(self, text: str) -> list[float]:
        """How dense windows with some gain are among the text's different words, and the sum of the clear gains."""
        if len(self.known) > MAX_CACHED:
            self.known.clear()
        words = set(text_words(text))
        gains = [g for g in map(self.gain, words) if g >= 2]
        return [min(100 * len(gains) / (20 + len(words)), 6), min(sum(g - 2 for g in gains), 12) / 2]

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-float(self.weights @ [1.0, *self.features(text)])))


def build_dictionaries(toxic: Counter, ordinary: Counter) -> ToxicityModel:
    """Dictionaries of the passages typical of toxic text and of the words most frequent in ordinary text."""
    common = [w for w, _ in ordinary.most_common(8000) if w.endswith(b" ")][:3000]
    return ToxicityModel(b" " + b" ".join(typical_passages(toxic, ordinary)) + b" ", b" " + b"".join(common[::-1]))


def fit_toxicity(sample: list[tuple[str, int]], class_weights: list[float]) -> ToxicityModel:
    """Build both dictionaries from the whole sample.

    The score is calibrated on each fold of the sample with dictionaries of
    the other folds, so it is fitted to texts that the dictionaries have not
    seen.  Without toxic or without ordinary texts every score is the share of
    toxic ones.
    """
    folds = [sample[k::FOLDS] for k in range(FOLDS)]
    parts = []  # for toxic and for ordinary text, the counts of each fold
    for kind in (1, 0):
        seen: set[int] = set()
        parts.append([context_counts([t for t, y in fold if y == kind], seen) for fold in folds])
    totals = [sum(counts, Counter()) for counts in parts]
    x, check = [], []
    for k, fold in enumerate(folds):
        scorer = ToxicityScorer(build_dictionaries(*(t - p[k] for t, p in zip(totals, parts, strict=True))))
        x += [[1.0, *scorer.features(t)] for t, _ in fold]
        check += fold
    model, x = build_dictionaries(*totals), np.array(x).reshape(-1, 3)
    y = np.array([y for _, y in check], float)
    row_weights = np.where(y == 1, class_weights[1], class_weights[0])
    row_weights = row_weights / max(row_weights.mean() if len(y) else 1.0, 1e-9)
    weights = np.zeros(3)
    for _ in range(50):  # Newton's method for a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (row_weights * (y - p)) - 0.1 * weights
        curve = (x * (row_weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.weights = tuple(weights.tolist())
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the probability that each whole text is toxic; NULL and empty texts have no toxic words."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        scorer = ToxicityScorer(shared.value)
        return lambda text: (scorer.score(text),)

    return df.withColumn(score_col, per_text(make, "score double")(F.col(text_col))["score"])


def learn_toxicity(df: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, id_col: str = "doc_id",
                   text_col: str = "text") -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class, never on the held-out third."""
    known = labels.where(~held_out(id_col, 3, 1))
    return fit_toxicity(*labelled_sample(df, known, "toxic", per_class, id_col, text_col))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: score, verdict at 0.7, and whether the document was held out from learning."""
    docs = documents(spark, folder)
    model = learn_toxicity(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
