"""Language of every word, and of a text, by a linear-chain conditional random field.

A word's score for a language comes from its affixes, its character n-grams and
whether it is one of the commonest words that the model learnt from; a learnt
matrix scores the change from one word's language to the next. The
forward-backward algorithm turns both into a probability of each language for
each word, so a foreign passage in a text is labelled as such, while a lone
doubtful word follows its neighbours. A text's language is the one with most
words; its score is that language's share of all words. Where a script has no
blanks between words, short pieces count as words, so that such text weighs by
its length.

The model is fitted on a bounded sample, ``FIT_TEXTS`` texts of each language of
at most ``FIT_CHARS`` characters, cut into short passages that are strung
together across languages so that changes can be learnt. Every whole text is
then labelled in the task that reads it, without a shuffle. Chains are
``CHAIN_WORDS`` words long, so memory doesn't depend on a text's length.

A null text or one without letters is ``UNKNOWN`` with score 0. If no row names
its language, every text is. Repeated rows get equal results. Other columns are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.quality_classifier import held_out
from bronzeline.llm.sampling import FIT_CHARS, fit_sample

FIT_TEXTS = 300
CHAIN_WORDS = 64
PASSAGE_WORDS = 16
#: Passages of each language in the training chains.
FIT_PASSAGES = 2000
COMMON_WORDS = 200
KNOWN_WORDS = 500_000
#: Texts labelled together.
GROUP = 256
UNKNOWN = "und"
LONGEST_WORD = 40
MARKS = ".,;:!?\"'()[]{}*#$%&|<>-–—"


#: Letters of scripts that are written without blanks: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
#: Runs that hold several words: of such scripts, or of more letters than a word has.
_RUN = re.compile(f"([{_UNSPACED}]+|[^\\W\\d_{_UNSPACED}]{{{LONGEST_WORD + 1},}})")


def split_words(text: str) -> list[str]:
    """The text's words; runs of letters that hold several words are cut into pieces, each of which counts as one.

    A piece reaches two letters into the next, so no n-gram is lost.
    """
    words = text.split()
    unspaced = _HAS_UNSPACED.search(text)
    if not unspaced and max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    found = []
    for word in words:
        if not unspaced and len(word) <= LONGEST_WORD:
            found.append(word)
            continue
        for k, part in enumerate(_RUN.split(word)):
            if k % 2:
                size = 3 if _HAS_UNSPACED.match(part) else 6
                found += [part[i : i + size + 2] for i in range(0, max(len(part) - 2, 1), size)]
            elif part:
                found.append(part)
    return found


def features(word: str) -> Iterator[str]:
    """Affixes of one to four letters, n-grams of two and three letters, and the word itself."""
    n = len(word)
    yield "=" + word
    for k in range(1, min(n, 4) + 1):
        yield "^" + word[:k]
        yield "$" + word[-k:]
    for k in (2, 3):
        for i in range(n - k + 1):
            yield word[i : i + k]


def stem(word: str) -> str:
    """The word as features see it; empty if it has no letters."""
    word = word.strip(MARKS).lower()
    return word if any(map(str.isalpha, word)) else ""


def marginals(scores: np.ndarray, real: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` is chains x words x languages, ``real`` marks words (chains are
    filled up at their end). Gives each word's probabilities, and the expected
    number of changes between languages.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(change)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    scale = np.empty(emit.shape[:2])
    for t in range(emit.shape[1]):
        now = emit[:, t] if t == 0 else (forward[:, t - 1] @ step) * emit[:, t]
        scale[:, t] = now.sum(axis=1)
        forward[:, t] = now / scale[:, t, None]
    moves = np.zeros_like(step)
    for t in range(emit.shape[1] - 2, -1, -1):
        ahead = np.where(real[:, t + 1, None], emit[:, t + 1] * backward[:, t + 1] / scale[:, t + 1, None], 0)
        moves += forward[:, t].T @ ahead
        backward[:, t] = np.where(real[:, t + 1, None], ahead @ step.T, 1)
    found = forward * backward * real[:, :, None]
    return found / np.maximum(found.sum(axis=2, keepdims=True), 1e-300), moves * step


class LanguageModel:
    """Weights of features and changes, fitted on texts with their languages."""

    def __init__(self, texts: list[str], languages: list[str]) -> None:
        self.languages = sorted(set(languages))
        self.weights: dict[str, np.ndarray] = {}
        self.change = np.zeros((len(self.languages),) * 2)
        if len(self.languages) > 1:
            self._fit(texts, np.array([self.languages.index(x) for x in languages]))

    def _chains(self, texts: list[str], of: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Passages of all languages in random order, as words and their languages."""
        rng = np.random.default_rng(0)
        by_language: list[list[list[str]]] = [[] for _ in self.languages]
        for text, k in zip(texts, of):
            words = [s for s in map(stem, split_words(text)) if s]
            by_language[k] += [words[i : i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)]
        chosen = []
        for k, passages in enumerate(by_language):
            picked = rng.permutation(len(passages))[:FIT_PASSAGES]
            chosen += [(k, passages[i]) for i in picked]
        words, truth = [], []
        for i in rng.permutation(len(chosen)):
            words += chosen[i][1]
            truth += [chosen[i][0]] * len(chosen[i][1])
        n = len(words) // CHAIN_WORDS * CHAIN_WORDS or len(words)
        return words[:n], np.array(truth[:n])

    def _fit(self, texts: list[str], of: np.ndarray, rounds: int = 60, rate: float = 0.1, decay: float = 1e-5) -> None:
        words, truth = self._chains(texts, of)
        counts = Counter(words)
        distinct = list(counts)
        place = {w: i for i, w in enumerate(distinct)}
        ids = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        common = {w for w, _ in counts.most_common(COMMON_WORDS * len(self.languages))}
        seen = Counter(f for w in distinct for f in features(w))
        names = {f: i for i, f in enumerate(f for f, n in seen.items() if (f[0] == "=" and f[1:] in common) or (f[0] != "=" and n >= 3))}
        pairs = np.array([(i, names[f]) for i, w in enumerate(distinct) for f in features(w) if f in names])
        size, labels = len(names), len(self.languages)
        weights, change = np.zeros((size, labels)), self.change
        width = min(CHAIN_WORDS, len(words))
        gold = np.eye(labels)[truth].reshape(-1, width, labels)
        real = np.ones(gold.shape[:2], bool)
        moves = np.einsum("cti,ctj->ij", gold[:, :-1], gold[:, 1:])
        squares, change_squares = np.full_like(weights, 1e-8), np.full_like(change, 1e-8)

        def spread(values: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
            return np.stack([np.bincount(to, values[:, k], n) for k in range(labels)], axis=1)

        for _ in range(rounds):  # adaptive gradient ascent of the chains' likelihood
            by_word = spread(weights[pairs[:, 1]], pairs[:, 0], len(distinct))
            found, expected = marginals(by_word[ids].reshape(gold.shape), real, change)
            off = spread((gold - found).reshape(-1, labels), ids, len(distinct))
            slope = spread(off[pairs[:, 0]], pairs[:, 1], size) / len(words) - decay * weights
            squares += slope**2
            weights += rate * slope / np.sqrt(squares)
            slope = (moves - expected) / len(words) - decay * change
            change_squares += slope**2
            change += rate * slope / np.sqrt(change_squares)
        self.weights = {f: weights[i] for f, i in names.items()}


class WordScores(dict):
    """Row of every word in a growing table of language scores; row 0 is for strings without letters."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model, self.stems = model, {}
        self.table, self.used = np.zeros((1 << 16, len(model.languages))), 1

    def make_room(self) -> None:
        """Forget all words when there are too many; only between groups of texts."""
        if len(self) > KNOWN_WORDS or self.used > KNOWN_WORDS:
            self.clear()
            self.stems, self.used = {}, 1

    def __missing__(self, word: str) -> int:
        bare = stem(word)
        row = self.stems.get(bare) if bare else 0
        if row is None:
            row = self.stems[bare] = self.used
            self.used += 1
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            known = self.model.weights
            self.table[row] = sum(known[f] for f in features(bare) if f in known)
        self[word] = row
        return row


def label_texts(texts: list[str | None], scores: WordScores) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's language probabilities, whether it has letters, and each text's number of words."""
    rows = []
    for text in texts:
        words = split_words(text or "")
        rows.append(np.fromiter(map(scores.__getitem__, words), np.int64, len(words)))
    lengths = np.array([len(r) for r in rows], np.int64)
    chains = -(-lengths // CHAIN_WORDS)
    begin = np.repeat((np.cumsum(chains) - chains) * CHAIN_WORDS, lengths)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = begin + within
    flat = np.zeros(int(chains.sum()) * CHAIN_WORDS, np.int64)
    real = np.zeros(len(flat), bool)
    flat[at], real[at] = np.concatenate(rows), True
    shape = (-1, CHAIN_WORDS)
    found, _ = marginals(scores.table[flat.reshape(shape)], real.reshape(shape), scores.model.change)
    return found.reshape(len(flat), -1)[at], flat[at] > 0, lengths


def identify(texts: list[str | None], scores: WordScores) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share of the words."""
    names = scores.model.languages
    scores.make_room()
    if len(names) == 1:
        known = np.array([any(map(str.isalpha, t or "")) for t in texts])
        return [names[0] if k else UNKNOWN for k in known], known.astype(float)
    found, letters, lengths = label_texts(texts, scores)
    text = np.repeat(np.arange(len(texts)), lengths)[letters]
    share = np.stack([np.bincount(text, found[letters, k], len(texts)) for k in range(len(names))], axis=1)
    total = share.sum(axis=1)
    best = share.argmax(axis=1)
    return [names[k] if n else UNKNOWN for k, n in zip(best, total)], share.max(axis=1) / np.maximum(total, 1e-9)


def fit_languages(df: DataFrame, texts: int = FIT_TEXTS) -> LanguageModel:
    """Fit on the rows that name their language in ``lang``."""
    usable = df.select("doc_id", "lang", "text").where(F.length("text") <= FIT_CHARS)
    got = fit_sample(usable, "lang", texts).select("text", "lang").toPandas().sort_values(["lang", "text"])
    return LanguageModel(got["text"].tolist(), got["lang"].tolist())


def predict_languages(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``df``, learnt from ``labelled``."""
    model = fit_languages(labelled)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for batch in batches:
            for start in range(0, len(batch), GROUP):
                part = batch.iloc[start : start + GROUP]
                names, share = identify(part["text"].tolist(), scores) if model.languages else (UNKNOWN, 0.0)
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "lang_pred": names, "score": share})

    return df.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(df: DataFrame) -> DataFrame:
    """Every document's language; held-out documents are never learnt from."""
    found = predict_languages(df, df.where(~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
