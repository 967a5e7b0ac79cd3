"""API pages against plain Python: links between replies, fields of records, and repeated loads."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest
from bronzeline.sources.paged import read_paged_source
from bronzeline.workspace import read_table

BASE = "https://host"


def _followed(replies, base):
    """Each first request followed by hand."""
    found = []
    for first, (name, _, _) in replies.items():
        url, place, read = first, 0, set()
        while name is not None:
            read.add(url)
            _, status, body = replies[url]
            link = json.loads(body).get("nextRecordsUrl") if status == 200 else None
            following = link and base + link
            ended = "error reply" if status != 200 else "complete" if not link else (
                "missing reply" if following not in replies else "loop" if following in read else None)
            found.append((name, first, place, url, status, ended))
            if ended:
                break
            url, place = following, place + 1
    return sorted(found)


def _read(df):
    return sorted((r["object_name"], r["first_url"], r["page_no"], r["request_url"], r["http_status"], r["ended"]) for r in df.collect())


def test_the_data_source_ends_on_a_link_back(spark):
    def fetch(url):
        return 200, '{"nextRecordsUrl": "%s"}' % {"a": "b", "b": "c", "c": "b"}[url]

    pages = read_paged_source(spark, fetch, ["a"], "{object}", name="paged_loop").collect()
    assert [p["request_url"] for p in pages] == ["a", "b", "c"]


def _fields(value, name=""):
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from _fields(inner, f"{name}_{key}" if name else key)
    elif value is not None:
        yield name, value


def _type(value):
    return {bool: "boolean", str: "string", list: "array"}.get(type(value), "number")
