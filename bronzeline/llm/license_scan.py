"""Licence scan by template markup: wording with optional and replaceable regions as token automata.

A template is the wording of a licence notice with two kinds of markup:
``[...]`` is optional, ``{n}`` stands for up to ``n`` words of any kind (a name,
a year, an address). It becomes an automaton over words whose states are the
places in the wording. A text carries the licence where the automaton reads all
mandatory words in order, with nothing else between them.

Words are runs of letters and digits with A-Z lower-cased, so case, punctuation
and line breaks never matter. Automata run only in texts that hold one of the
templates' rarest mandatory words, which every match needs.

Each text is scanned whole in the task that reads it: one scan, no shuffle.
Null and empty texts have no words and no licence. Repeated rows get equal
results. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met "
    "[1] [a] redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer "
    "[2] [b] redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_ADVERTISING = (
    "[3] [c] all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement [s] this product includes software developed by {20} "
)
_BSD_NAMES = tuple(
    f"[3] [4] [c] [d] {names} be used to endorse or promote products derived from this software "
    "without specific prior written permission "
    for names in ("neither the name [s] of {25} may", "the name [s] of {25} may not")
)
_BSD_DISCLAIMER = (
    "this software is provided by {20} as is and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed "
    "in no event shall {20} be liable for any direct indirect incidental special exemplary or consequential damages "
    "including but not limited to procurement of substitute goods or services loss of use data or profits "
    "or business interruption however caused and on any theory of liability whether in contract strict liability "
    "or tort including negligence or otherwise arising in any way out of the use of this software "
    "even if advised of the possibility of such damage"
)

#: Notices of licences, and the whole wording of short licences, with markup.
TEMPLATES = {
    "mit": (
        "[released] [licensed] under the [terms of the] mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files the software to deal in the software without restriction "
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so "
        "subject to the following conditions the above copyright notice and this permission notice "
        "[including the next paragraph] shall be included in all copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement "
        "in no event shall {20} be liable for any claim damages or other liability whether in an action of contract "
        "tort or otherwise arising from out of or in connection with the software or the use or other dealings "
        "in the software",
    ),
    "apache-2": ("licensed under the apache license version 2 [0] [the license]",),
    "cc-by-nc": (
        "licensed under [a] [the] cc by nc [4] [3] [0]",
        "licensed under [a] [the] creative commons attribution noncommercial [4] [3] [0] [international] license",
    ),
    "cc-by": ("licensed under [a] [the] creative commons attribution [4] [3] [0] [international] license",),
    "gpl-2": (
        "licensed under the gnu general public license version 2",
        "under the terms of the gnu general public license as published by the free software foundation "
        "[either] version 2",
    ),
    "gpl-3": (
        "licensed under the gnu general public license version 3",
        "under the terms of the gnu general public license as published by the free software foundation "
        "[either] version 3",
    ),
    "bsd-2": (_BSD_CONDITIONS + _BSD_DISCLAIMER,),
    "bsd-3": tuple(_BSD_CONDITIONS + names + _BSD_DISCLAIMER for names in _BSD_NAMES),
    "bsd-4": tuple(_BSD_CONDITIONS + _BSD_ADVERTISING + names + _BSD_DISCLAIMER for names in _BSD_NAMES),
    "isc": (
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee "
        "is hereby granted provided that the above copyright notice and this permission notice appear in all copies "
        "the software is provided as is and {20} disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness in no event shall {20} be liable for any "
        "special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data "
        "or profits whether in an action of contract negligence or other tortious action arising out of "
        "or in connection with the use or performance of this software",
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v [ersion] 2 0",
    ),
    "all-rights-reserved": ("copyright [c] {8} all rights reserved", "all rights reserved"),
}

#: Mandatory words that count as a template's opening.
OPENING = 24

_OTHERS = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_OTHERS).split()


@dataclass
class Automaton:
    """``steps[i]`` leads from state i to i + 1: a word, or None for any word; ``jumps[i]`` are states reached freely."""

    label: str
    steps: list[bytes | None] = field(default_factory=list)
    jumps: dict[int, list[int]] = field(default_factory=dict)
    done: list[int] = field(default_factory=list)  # mandatory words before each state

    @property
    def rarest(self) -> bytes:
        """The longest mandatory word of the opening, so that wording which breaks off later is still read."""
        words = [w for i, w in enumerate(self.steps) if w and self.done[i + 1] > self.done[i]]
        return max(words[:OPENING], key=len)

    def reach(self, states: set[int]) -> set[int]:
        waiting, found = list(states), set(states)
        while waiting:
            for to in self.jumps.get(waiting.pop(), ()):
                if to not in found:
                    found.add(to)
                    waiting.append(to)
        return found

    def read(self, words: list[bytes], start: int) -> tuple[int | None, float]:
        """The end of the shortest match from ``start``, or None, and the share of mandatory words read."""
        last, most, states = len(self.steps), 0, self.reach({0})
        for at in range(start, len(words) + 1):
            most = max(most, *(self.done[s] for s in states))
            if last in states:
                return at, 1.0
            if at == len(words):
                break
            word = words[at]
            states = self.reach({s + 1 for s in states if s < last and self.steps[s] in (None, word)})
            if not states:
                break
        return None, most / self.done[-1]


def compile_template(label: str, wording: str) -> Automaton:
    """Turn marked-up wording into an automaton."""
    made, opened, done = Automaton(label), None, 0
    made.done.append(0)
    for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", wording):
        if part == "[":
            opened = len(made.steps)
        elif part == "]":
            made.jumps.setdefault(opened, []).append(len(made.steps))
            opened = None
        elif part[0] == "{":
            first, count = len(made.steps), int(part[1:-1])
            for k in range(count):
                made.steps.append(None)
                made.done.append(done)
                made.jumps.setdefault(first + k, []).append(first + count)
        else:
            done += opened is None
            made.steps.append(part.encode())
            made.done.append(done)
    return made


class Scanner:
    """All templates together, found by the words they can start with."""

    def __init__(self, templates: dict[str, tuple[str, ...]], phrases: dict[str, str]) -> None:
        self.automata = [compile_template(label, w) for label, all_ in templates.items() for w in all_]
        self.phrases = [compile_template(label, w) for label, w in phrases.items()]
        self.starts: dict[bytes, list[tuple[Automaton, bool]]] = {}
        for automaton in self.automata + self.phrases:
            for state in automaton.reach({0}):
                self.starts.setdefault(automaton.steps[state], []).append((automaton, automaton in self.phrases))
        self.rarest = {a.rarest for a in self.automata + self.phrases}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int, int, bool]], float]:
        """Matches as ``(label, start, end, is_phrase)``, and the largest share of any template's wording."""
        found, best = [], 0.0
        if self.rarest.isdisjoint(words):
            return found, best
        for start, word in enumerate(words):
            for automaton, is_phrase in self.starts.get(word, ()):
                end, share = automaton.read(words, start)
                best = max(best, share)
                if end is not None:
                    found.append((automaton.label, start, end, is_phrase))
        return found, best


def scan_licenses(
    df: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """One row per document: word count, phrases found and where, all labels, and how much of a template was read."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, phrases)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                found, score = scanner.scan(words)
                base = [(label, start) for label, start, _, is_phrase in found if is_phrase]
                at = [start for _, start in base]
                rows.append((
                    len(words), len(base), min(at, default=None), max(at, default=None),
                    ",".join(sorted({label for label, _ in base})), ",".join(sorted({f[0] for f in found})), score,
                ))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return df.select("doc_id", "text").mapInPandas(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
