"""Jobs without reference SQL, checked against brute force in plain Python over whole tables."""

from __future__ import annotations

import ast
import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
import pytest

from bronzeline.plans import control


def params_of(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        value = ast.literal_eval(text)
    return value


def test_run_params_match_python_parsing(spark, sf001):
    events = pq.read_table(f"{sf001}/run_event.parquet").to_pylist()
    expected = sorted(
        (e["Log_ID"], e["Notebook_Name"], e["Target_Object_Name"], p["varSourceSystem"], p["varTable"],
         p["varQuery"], int(p["varMasterLogId"]))
        for e in events if e["event_kind"] == "param_insert" for p in [params_of(e["ExecutionParameters"])]
    )
    got = sorted(
        (r["Log_ID"], r["Notebook_Name"], r["Notebook_Table"], r["varSourceSystem"], r["varTable"], r["varQuery"],
         r["varMasterLogId"])
        for r in control.run_params(spark, sf001).collect()
    )
    assert got == expected


def text_form(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, dt.datetime):
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        s = v.strftime("%Y-%m-%d %H:%M:%S")
        return s + ("." + f"{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
    return str(v)


def parse_options_python(text):
    if text is None or text == "":
        return None, False
    pairs = [item.split("=") for item in text.split(";")]
    if any(len(p) != 2 for p in pairs):
        return None, True
    keys = [p[0].strip() for p in pairs]
    if len(set(keys)) != len(keys):
        return None, True
    return {k: p[1].strip() for k, p in zip(keys, pairs)}, False


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_catalog_options_match_python(spark, dataset):
    from tests.conftest import data_root

    folder = str(data_root() / dataset)
    rows = pq.read_table(f"{folder}/source_object.parquet").to_pylist()
    expected = sorted(
        (r["SourceSystemCode"], r["SourceSchemaName"] or "", r["TargetTableName"] or "", r["Options"] or "",
         str(parse_options_python(r["Options"])))
        for r in rows
    )
    got = sorted(
        (r[0], r[1] or "", r[2] or "", r[3] or "", str((r[4], r[5])))
        for r in control.catalog_options(spark, folder).collect()
    )
    assert got == expected
