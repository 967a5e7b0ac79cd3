"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random vector that never changes,
and adds up those of a word's neighbours: words in like company get like
vectors. A document is the mean of its words' vectors. A network with one
hidden layer turns it into a probability, whose temperature is set on labelled
rows that the network has not learnt from.

Words that the fitting sample holds rarely share the vector of their shape
(case, digits, marks), and a word that repeats the one before it counts as a
word of its own kind, so shouting, symbols and stuttering have vectors too.

Vectors and network are fitted on a bounded sample: ``FIT_ROWS`` labelled rows
of each label, at most ``FIT_CHARS`` characters long. Every whole text is then
scored in the task that reads it, without a shuffle.

Null and empty texts score the share of label 1 among labelled rows, since
nothing speaks for or against them. Without two labels to tell apart, every
text does. Repeated rows get equal scores. Other columns are ignored.
"""

from __future__ import annotations

import operator
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.sampling import FIT_CHARS, fit_sample

FIT_ROWS = 2500
VOCABULARY = 2000
DIMENSIONS = 128
NONZERO = 8
REACH = 2
HIDDEN = 24
KNOWN_WORDS = 300_000
AGAIN, OTHER = "<again>", "<other>"


def shape(word: str) -> str:
    """``Aa.`` for ``The.``, ``A!!`` for ``THE!!``, ``9`` for ``12``: what a rare word looks like."""
    kind = lambda m: "9" if m[0].isdigit() else "a" if m[0].islower() else "Aa" if m[0][1:].islower() else "A"
    return re.sub(r"(.)\1{2,}", r"\1\1", re.sub(r"\d+|[^\W\d_]+", kind, word))[:8]


class WordIds(dict):
    """The vector number of any word: its own, or that of its shape."""

    def __init__(self, names: list[str]) -> None:
        self.names = {name: i for i, name in enumerate(names)}
        super().__init__(self.names)

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
            self.update(self.names)
        found = self[word] = self.names.get("~" + shape(word), self.names[OTHER])
        return found

    def read(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(words) > 1:
            ids[1:][np.fromiter(map(operator.eq, words[1:], words), bool, len(words) - 1)] = self.names[AGAIN]
        return ids


def vocabulary(texts: list[str]) -> list[str]:
    """The commonest words and word shapes of the texts; shapes start with ``~``."""
    words, shapes = Counter(), Counter()
    for text in texts:
        words.update(set(text.split()))
    for word, n in words.items():
        shapes["~" + shape(word)] += n
    common = lambda counts, n: [w for w, k in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n] if k >= 5]
    return [AGAIN, OTHER, *common(shapes, VOCABULARY // 4), *common(words, VOCABULARY * 3 // 4 - 2)]


def word_vectors(names: list[str], texts: list[np.ndarray]) -> np.ndarray:
    """Each word's own random vector plus the mean of its neighbours', at unit length."""
    own = np.zeros((len(names), DIMENSIONS))
    for i, name in enumerate(names):
        rng = np.random.default_rng(zlib.crc32(name.encode()))
        own[i, rng.choice(DIMENSIONS, NONZERO, replace=False)] = rng.choice([-1.0, 1.0], NONZERO)
    near = np.zeros(len(names) ** 2)
    for step in range(1, REACH + 1):
        for ids in texts:
            if len(ids) > step:
                np.add.at(near, ids[step:] * len(names) + ids[:-step], 1.0)
    near = near.reshape(len(names), -1)
    near += near.T
    context = (near / np.maximum(near.sum(axis=1, keepdims=True), 1)) @ own
    both = own / np.sqrt(NONZERO) + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    return both / np.linalg.norm(both, axis=1, keepdims=True)


class Network:
    """One hidden layer and a logistic output, trained by Adam on all rows at once."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.01, decay: float = 1e-4) -> None:
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        rng = np.random.default_rng(0)
        self.weights = [
            rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
            rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        self.temperature = 1.0
        z = (x - self.mean) / self.spread
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, rounds + 1):
            hidden = np.tanh(z @ self.weights[0] + self.weights[1])
            off = (1 / (1 + np.exp(-(hidden @ self.weights[2] + self.weights[3]))) - y) / len(y)
            back = np.outer(off, self.weights[2]) * (1 - hidden**2)
            slopes = [z.T @ back, back.sum(axis=0), hidden.T @ off, off.sum(keepdims=True)]
            for w, slope, m, v in zip(self.weights, slopes, first, second):
                slope = slope + decay * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.spread @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3]

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature under which the rows' labels are likeliest."""
        z = self.logits(x)
        loss = lambda t: np.logaddexp(0, np.where(y == 1, -z, z) / t).mean()
        self.temperature = min(np.geomspace(1, 16, 49), key=loss)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


class QualityModel:
    """Scores texts; made from labelled texts."""

    def __init__(self, texts: list[str], labels: np.ndarray, weights: np.ndarray) -> None:
        self.share = float((labels * weights).sum() / max(weights.sum(), 1e-9)) if len(labels) else 0.5
        self.network = None
        if len(set(labels.tolist())) < 2 or min(Counter(labels.tolist()).values()) < 5:
            return
        self.names = vocabulary(texts)
        ids = WordIds(self.names)
        read = [ids.read(t) for t in texts]
        self.vectors = word_vectors(self.names, read)
        x = np.array([self.pool(r) for r in read])
        held = np.arange(len(x)) % 5 == 0
        self.network = Network(x[~held], labels[~held])
        self.network.calibrate(x[held], labels[held])

    def pool(self, ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(self.names)) @ self.vectors / max(len(ids), 1)

    def scores(self, texts: pd.Series, ids: WordIds) -> np.ndarray:
        read = [ids.read(t) for t in texts]
        if not read:
            return np.zeros(0)
        found = self.network.probability(np.array([self.pool(r) for r in read]))
        return np.where([len(r) > 0 for r in read], found, self.share)


def fit_quality(df: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``."""
    chosen = fit_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"), "quality", rows)
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    texts = df.select("doc_id", "text").where(F.length("text") <= FIT_CHARS)
    # The sample's size is bounded, so its ids can go to every task.
    got = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toPandas()
    got = got.sort_values(["doc_id", "text"], key=lambda c: c.map(lambda v: zlib.crc32(str(v).encode()))).reset_index(drop=True)
    y = got["quality"].to_numpy(float)
    seen = Counter(y.tolist())
    return QualityModel(got["text"].tolist(), y, np.array([counts[int(v)] / seen[v] for v in y]))


def score_quality(df: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is of good quality, for every row."""
    model = fit_quality(df, labels, fit_rows)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds(model.names) if model.network else None
        for batch in batches:
            found = model.scores(batch["text"], ids) if model.network else model.share
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": found}, index=batch.index)

    return df.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_scores(df: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Every document's score and prediction; labels of held-out documents are never used."""
    scored = score_quality(df, labels.where(~held_out(5, 0)))
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
