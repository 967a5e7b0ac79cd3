"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
What they miss is often the same data written once more in another way: without
its plus sign, with a typing error, or cut off. So every find and every other
string with a digit or an at sign becomes a node of a random field; groups of
digits that stand together are one node. Its own look and the word before it
speak for a label; *chain* edges join neighbours, and *skip* edges join strings
that repeat each other anywhere in the text, by their characters or by their
digits alone, with at most one typing error. Loopy
message passing lets them agree. A string that the patterns left alone is
reported when its probability reaches ``CERTAIN``.

The field's weights are learnt by pseudo-likelihood from the patterns' own
finds in a bounded sample of ``FIT_TEXTS`` texts.

Each whole text is searched in the task that reads it, without a shuffle. The
patterns never scan a run of characters twice, and a string has a bounded number of
skip edges, so a long text costs time in proportion
to its length.

Null and empty texts hold nothing. Repeated rows get equal results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeline.llm.sampling import FIT_CHARS

KINDS = ("email", "ip", "card", "phone")
FIT_TEXTS = 20_000
CERTAIN = 0.95
ROUNDS = 8
#: As many digits are a number by themselves; fewer may go on in the next group.
WHOLE = 9
#: Longer strings are compared by their ends.
LONG = 64

Span = tuple[int, int, int]  # start, end, place in KINDS

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:\x20?[0-9]|-[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_WORD = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]")
_LETTER = re.compile(r"\w")
_GROUP = re.compile(r"[^\w@]*+[0-9](?:[().0-9/-]*[0-9])?[^\w@]*+")
_GLUE = re.compile(r"[()./-]+")
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; overlaps between kinds stay."""
    found: list[Span] = []
    free = 0  # nothing before this place can begin an address
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append((start, domain.end(), 0))
            free = domain.end()
        at = text.find("@", free)
    if not re.search("[0-9]", text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _strings(text: str, found: list[Span]) -> Iterator[list]:
    """Start, end, label and word before of every find, and of every other string with a digit or an at sign.

    Finds that overlap are one string, with the first one's label (1 + kind);
    other strings have label 0. Groups of digits beside each other are one
    string as long as they can be one number.
    """
    whole: list[list[int]] = []
    for start, end, kind in found:
        if whole and start < whole[-1][1]:
            whole[-1][1] = max(end, whole[-1][1])
        else:
            whole.append([start, end, kind + 1])
    at, before = 0, ""
    for start, end, label in (*whole, (len(text), len(text), 0)):
        number, digits = None, 0  # the number that the next group may go on with
        for m in _WORD.finditer(text, at, start):
            word = m[0]
            if _MARKED.search(word):
                low, high = m.start() + len(word) - len(word.lstrip(_EDGES)), m.start() + len(word.rstrip(_EDGES))
                more = len(_DIGITS.sub("", word)) if _GROUP.fullmatch(word) else 99
                if number and more < WHOLE and digits + more <= 19 and (word[0] != "(" or digits <= 3) and "\n" not in text[number[1] : low]:
                    number[1], digits = high, digits + more
                else:
                    if number:
                        yield number
                    number, digits = [low, high, 0, before], more
                if more >= WHOLE or word[-1] in ".,;:!?":
                    yield number
                    number = None
            elif number and not _GLUE.fullmatch(word):
                yield number
                number = None
            before = word
        if number:
            yield number
        if label:
            yield [start, end, label, before]
            before = text[start:end]
        at = end


class Field:
    """The strings of one text that may be personal data, with their labels by the patterns, features and edges."""

    def __init__(self, text: str, found: list[Span]) -> None:
        self.spans, self.features, labels = [], [], []
        chain, seen, skips = [], {}, set()
        last = None
        for node, (start, end, label, before) in enumerate(_strings(text, found)):
            if text[start - 1 : start] == "(" and text.count(")", start, end) > text.count("(", start, end):
                start -= 1
            word = text[start:end]
            self.spans.append((start, end))
            self.features.append(_looks(word, before))
            labels.append(label)
            if last is not None and not _LETTER.search(text, last, start):
                chain.append((node - 1, node))
            last = end
            for key in _names(word):
                if key in seen and seen[key] != node:
                    skips.add((seen[key], node))
                seen[key] = node
        self.labels = np.array(labels, np.int64)
        self.chain = np.array(chain, np.int64).reshape(-1, 2)
        self.skips = np.array(sorted(skips), np.int64).reshape(-1, 2)


def _looks(word: str, before: str) -> np.ndarray:
    """A leading plus sign isn't among them: the patterns ask for it, so numbers without it would never be believed."""
    digits = len(_DIGITS.sub("", word))
    letters = sum(map(str.isalpha, word))
    return np.array([
        1, digits > 0, digits >= 3, digits >= 7, digits >= 9, digits >= 12, digits > 15, digits > 19, letters > 0, letters > 3,
        "@" in word, word.count(".") == 1, word.count(".") == 3, "-" in word, word.count(" ") > 4, len(word) > 30,
        before[-1:] in tuple("=:"), before[:1].isupper(),
    ], float)


LOOKS = 18


def _near(word: str) -> Iterator[str]:
    """The word, and the word without each of its characters: words that differ by one typing error share one of these."""
    yield word
    for i in range(len(word)):
        yield word[:i] + word[i + 1 :]


def _names(word: str) -> Iterator[str]:
    """What a string shares with others that repeat it, also in another notation, cut off in front or with a typing error."""
    digits = _DIGITS.sub("", word)
    if len(word) > LONG:  # one error leaves one end as it is
        yield "<" + word[: LONG // 2].lower()
        yield ">" + word[-LONG // 2 :].lower()
    elif len(word) >= 6 and (len(digits) < WHOLE or any(map(str.isalpha, word))):
        yield from _near(word.lower())
    if len(digits) >= 7:
        yield "#" + digits[-7:]
    if len(digits) >= WHOLE:
        yield from ("-" + key for key in _near(digits[-WHOLE:]))


class SkipChain:
    """Weights of looks, and how strongly chain edges and skip edges hold two labels together."""

    def __init__(self, texts: list[str], rounds: int = 300, rate: float = 0.2, decay: float = 1e-4) -> None:
        n = len(KINDS) + 1
        self.looks, self.bonds = np.zeros((LOOKS, n)), np.zeros(2)
        rows, near, truth = [], [], []
        for text in texts:
            field = Field(text, pattern_spans(text))
            if field.spans:
                known = np.eye(n)[field.labels]
                votes = np.zeros((2, *known.shape))
                for edges, sums in zip((field.chain, field.skips), votes):
                    for a, b in ((0, 1), (1, 0)):
                        np.add.at(sums, edges[:, a], known[edges[:, b]])
                rows.append(np.array(field.features))
                near.append(votes)
                truth.append(known)
                numbers = [i for i, k in enumerate(field.labels) if k and KINDS[k - 1] in ("card", "phone")]
                for between in ("", "-") if numbers else ():  # numbers are learnt in other notations too
                    groups = [re.findall(".{1,4}", _DIGITS.sub("", text[slice(*field.spans[i])])) for i in numbers]
                    rows.append(np.array([_looks(between.join(g), "") for g in groups]))
                    near.append(np.zeros((2, len(numbers), n)))
                    truth.append(known[numbers])
        if not rows:
            return
        x, votes, y = np.concatenate(rows), np.concatenate(near, axis=1), np.concatenate(truth)
        squares, bond_squares = np.full_like(self.looks, 1e-6), np.full(2, 1e-6)
        for _ in range(rounds):  # each string's label given its neighbours' labels
            off = (y - _shares(x @ self.looks + np.tensordot(self.bonds, votes, 1))) / len(x)
            slope = x.T @ off - decay * self.looks
            squares += slope**2
            self.looks += rate * slope / np.sqrt(squares)
            slope = (votes * off).sum(axis=(1, 2)) - decay * self.bonds
            bond_squares += slope**2
            self.bonds = np.maximum(self.bonds + rate * slope / np.sqrt(bond_squares), 0)

    def probabilities(self, field: Field) -> np.ndarray:
        """Loopy message passing; strings that a pattern found keep its label."""
        own, labels = np.array(field.features) @ self.looks, field.labels
        fixed = labels > 0
        own[fixed] = -30.0
        own[fixed, labels[fixed]] = 0.0
        edges = np.concatenate([field.chain, field.skips])
        if not len(edges):
            return _shares(own)
        kind = np.repeat(self.bonds, [len(field.chain), len(field.skips)])[:, None, None] * np.eye(own.shape[1])
        source, target = edges.T.reshape(-1), edges[:, ::-1].T.reshape(-1)
        kind, back = np.concatenate([kind, kind]), np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = (belief[source] - sent[back])[:, :, None] + kind
            top = out.max(axis=1)
            new = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, sent)
        return _shares(belief)

    def more_spans(self, text: str, base: list[Span]) -> list[Span]:
        """Strings that the patterns left alone and the field is certain of."""
        field = Field(text, base)
        if not field.spans:
            return []
        found = self.probabilities(field)
        best = found.argmax(axis=1)
        return [
            (*field.spans[i], int(best[i]) - 1)
            for i in range(len(best)) if field.labels[i] == 0 and best[i] > 0 and found[i, best[i]] >= CERTAIN
        ]


def _shares(scores: np.ndarray) -> np.ndarray:
    z = np.exp(scores - scores.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


def fit_field(df: DataFrame, texts: int = FIT_TEXTS) -> SkipChain:
    """Learn the weights from the texts with digits or at signs among ``texts`` rows chosen by hash."""
    share = min(1.0, texts / max(df.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    usable = df.select("doc_id", "text").where((place < share) & (F.length("text") <= FIT_CHARS) & F.col("text").rlike("[0-9@]"))
    first = usable.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(texts // 5)  # the same in any order of files
    got = first.select("text").toPandas()
    return SkipChain(sorted(got["text"]))


def find_spans(text: str | None, model: SkipChain) -> tuple[list[Span], list[Span]]:
    """The patterns' finds, and all finds, by start and kind."""
    text = text or ""
    base = pattern_spans(text)
    if not _MARKED.search(text):
        return base, base
    return base, sorted(base + model.more_spans(text, base), key=lambda s: (s[0], s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def personal_data(df: DataFrame) -> DataFrame:
    """One row per document: how often each kind occurs, and where."""
    model = fit_field(df)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, spans = find_spans(text, model)
                counts = [sum(s[2] == k for s in base) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return df.select("doc_id", "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def redact(text: str, spans: list[Span]) -> str:
    """Replace every span by its kind in angle brackets; spans that overlap become one, named by the first."""
    parts, free = [], 0
    for start, end, kind in spans:
        if start >= free:
            parts += [text[free:start], f"<{KINDS[kind].upper()}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def redact_documents(df: DataFrame) -> DataFrame:
    """All rows and columns of ``df``, with the personal data in ``text`` replaced."""
    model = fit_field(df)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_spans(t, model)[1]) if t else t)

    return df.withColumn("text", clean("text"))
