"""Licence phrases against a plain search, and templates against wording that fits or fails."""

import re

import pytest

from bronzeline.llm.license_scan import PHRASES, compile_template, scan_licenses, words_of
from bronzeline.workspace import read_table


def _expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, phrase in PHRASES.items():
        wanted = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({k for _, k in places}))


@pytest.mark.parametrize("table", ["sf001", "odd", "odd_rows"])
def test_phrases(spark, request, table):
    docs = request.getfixturevalue(table)
    docs = read_table(spark, docs, "documents") if isinstance(docs, str) else docs
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    key = lambda rows: sorted(rows, key=repr)
    got = scan_licenses(docs).collect()
    expected = [(r["doc_id"], *_expected(r["text"])) for r in docs.select("doc_id", "text").collect()]
    assert key((r["doc_id"], *[r[c] for c in columns]) for r in got) == key(expected)
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} for r in got)


def _labels(spark, *texts: str) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["labels"] for r in scan_licenses(docs).orderBy("doc_id").collect()]


def test_optional_and_replaceable_wording(spark):
    assert _labels(
        spark,
        "Copyright (c) 2021 The Harbour Club. All rights reserved.",
        "Copyright law is old. Some say that by now all of its many and varied rights are reserved.",
        "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under a Creative Commons Attribution license",
        "Licensed under the Apache License, Version 2.0 (the License)",
    ) == ["all-rights-reserved", "", "cc-by-nc", "cc-by", "apache-2"]


def test_a_notice_without_its_owner_is_found(spark):
    assert _labels(spark, "The ships came in.\nAll rights reserved.\nThe harbour closed.", "All rights are reserved.") == ["all-rights-reserved", ""]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
"""
BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_one_changed_mandatory_word_fails(spark):
    licence = BSD_OPENING + BSD_CONDITIONS + BSD_DISCLAIMER
    assert _labels(spark, licence, licence.replace("binary forms", "other forms"), licence.replace("NEGLIGENCE", "MALICE")) == ["bsd-2", "", ""]


def test_whole_wording_is_compared(spark):
    assert _labels(
        spark,
        MIT,
        MIT.replace("conditions:\n", "conditions:\nThe Software is not used commercially.\n"),
        MIT.split("\n\n")[0],
        BSD_OPENING + BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
        BSD_OPENING,
    ) == ["mit", "", "", "bsd-3", ""]


def test_automaton():
    made = compile_template("x", "a [b c] {2} d")
    reads = lambda text: made.read(words_of(text), 0)[0]
    assert [reads(t) for t in ("a d", "a b c d", "a q d", "a q r d", "a b c q r d", "a q r s d", "b c d")] == [2, 4, 3, 4, 6, None, None]


def test_no_rows(no_rows):
    assert scan_licenses(no_rows).count() == 0
