"""Readers and writers: round trips that must lose nothing, and the paged source."""

from __future__ import annotations

import json
import os
import shutil
from pathlib import Path
from bronzeline.sources.paged import read_paged_source

# Values made up for the test: quotes, newlines, padding, backslashes, separators and Unicode.
TRICKY = [
    ("a", None, "", 'say "hi"', "line1\nline2", "  padded  ", "ends\\", "x|y,z", "Ærø"),
    (None, "b", "c", "", None, "", "back\\slash", "'", "naïve"),
]
SCHEMA = ", ".join(f"c{i} STRING" for i in range(9))


def as_set(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_paged_source_follows_links_per_object(spark):
    # A made-up API: object a has three pages, b one empty page, c an error reply.
    pages = {
        "https://api.test/a": (200, json.dumps({"records": [1], "nextRecordsUrl": "/a/1"})),
        "https://api.test/a/1": (200, json.dumps({"records": [2], "nextRecordsUrl": "/a/2"})),
        "https://api.test/a/2": (200, json.dumps({"records": [3]})),
        "https://api.test/b": (200, json.dumps({"records": []})),
        "https://api.test/c": (500, json.dumps([{"errorCode": "X"}])),
    }
    df = read_paged_source(
        spark, lambda url: pages[url], ["a", "b", "c"], "https://api.test/{object}", base_url="https://api.test"
    )
    got = sorted((r["object_name"], r["page_no"], r["http_status"]) for r in df.collect())
    assert got == [("a", 0, 200), ("a", 1, 200), ("a", 2, 200), ("b", 0, 200), ("c", 0, 500)]
    assert df.rdd.getNumPartitions() == 3
