"""Catalog parsing, run-log rebuilding, parameters and nested JSON on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bronzeline.operators import audit, catalog
from bronzeline.operators.normalize import clean_header, header_mapping, HeaderCollision
from bronzeline.functions.text import local_wall_clock

EVENT_SCHEMA = (
    "event_id BIGINT, event_time TIMESTAMP, event_kind STRING, Log_ID BIGINT, Parent_Log_ID STRING, "
    "Source_System_Code STRING, Notebook_Name STRING, Run_Status STRING, Run_Message STRING, "
    "Error_Message STRING, ExecutionParameters STRING, Target_Object_Name STRING"
)


def event(eid, kind, log_id, parent=None, status=None, message=None, error=None, params=None, target=None):
    """A run-log event made up for the test."""
    return (eid, dt.datetime(2024, 1, 1, 0, 0, eid), kind, log_id, parent, "ERP", "nb", status, message,
            error, params, target)


def test_clean_header_rules_and_collisions():
    assert clean_header("Gross Fee (AUD) ") == "Gross_Fee_AUD"
    assert clean_header("Probability (%)") == "Probability_%"
    assert clean_header("Market-Segment") == "Market_Segment"
    assert clean_header("Straße Nr") == "Straße_Nr"
    with pytest.raises(HeaderCollision):
        header_mapping(["a b", "a-b"])


def test_parse_options_flags_malformed_text(spark):
    df = spark.createDataFrame(
        [("a=1; b = 2",), ("",), (None,), ("a=b=c",), ("novalue",), ("a=1;",), ("a=1;a=2",), ("K=V",)],
        "Options STRING",
    )
    got = [(r["options_map"], r["malformed"]) for r in catalog.parse_options(df).collect()]
    assert got == [
        ({"a": "1", "b": "2"}, False), (None, False), (None, False), (None, True), (None, True),
        (None, True), (None, True), ({"K": "V"}, False),
    ]


def test_flag_due_sources_never_null(spark):
    rows = [
        ("OnPremSQL ", "2", "2024-12-31T10:00:00Z"),   # 3.08 h since, due
        ("onpremsql", "24", "2024-12-31T10:00:00Z"),   # not yet
        ("OnPremSQL", "0.5", "None"),                  # never run: due
        ("OnPremSQL", " ", ""),                        # no frequency
        ("RestApi", "1", ""),                          # other type
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "SourceType STRING, LoadFrequency STRING, LastRunTimeStamp STRING")
    as_of = dt.datetime(2024, 12, 31, 13, 5, tzinfo=dt.timezone.utc)
    got = [r["LoadSource"] for r in catalog.flag_due_sources(df, "onpremsql", as_of).collect()]
    assert got == [True, False, True, False, False, False]


def test_run_log_last_update_after_open_wins(spark):
    events = spark.createDataFrame(
        [
            event(1, "log_update", 7, status="Completed"),              # before its open: ignored
            event(2, "log_init", 7, parent=" "),
            event(3, "log_update", 7, status="Failed", error="it's broken"),
            event(4, "log_update", 7, status="Completed", message="done"),
            event(5, "log_init", 7, parent="3"),                        # second open: the first counts
            event(6, "log_update", 8, status="Completed"),              # no open: no row
            event(7, "log_init", 9, parent="12"),
            event(8, "log_update", 9, status="Error", error="can't"),
        ],
        EVENT_SCHEMA,
    )
    got = {r["Log_ID"]: r for r in audit.build_run_log(events).collect()}
    assert set(got) == {7, 9}
    assert got[7]["Parent_Log_ID"] == 0 and got[7]["Run_Status"] == "Completed" and got[7]["Run_Message"] == "done"
    assert got[7]["Run_Start_DateTime"] == dt.datetime(2024, 1, 1, 0, 0, 2)
    assert got[9]["Parent_Log_ID"] == 12 and got[9]["Run_Message"] == "cant"


def test_run_params_accept_json_and_python_literals(spark):
    # Parameter texts made up for the test: one JSON, one Python dict literal with quotes inside.
    literal = "{'varSourceSystem': 'ERP', 'varTable': \"O'Brien\", 'varQuery': 'a~~b', 'varMasterLogId': 29}"
    as_json = json.dumps({"varSourceSystem": "ERP", "varTable": "O'Brien", "varQuery": "a~~b", "varMasterLogId": 29})
    events = spark.createDataFrame(
        [event(1, "param_insert", 5, params=literal, target="t"), event(2, "param_insert", 6, params=as_json, target="t")],
        EVENT_SCHEMA,
    )
    rows = audit.record_run_params(events).orderBy("Log_ID").collect()
    for r in rows:
        assert (r["varSourceSystem"], r["varTable"], r["varQuery"], r["varMasterLogId"]) == ("ERP", "O'Brien", "a~~b", 29)
        assert json.loads(r["ExecutionParameters"])["varTable"] == "O'Brien"
    assert rows[0]["ExecutionParameters"] == rows[1]["ExecutionParameters"]


def test_run_params_accept_any_spacing_and_quotes(spark):
    # Parameter texts made up for the test.
    texts = [
        '{ "varSourceSystem": "ERP",\n "varTable": "t", "varQuery": null, "varMasterLogId": 7 }',
        '{"varSourceSystem": "ERP", "varTable": "t", "varQuery": None, "varMasterLogId": 7}',
        " {'varSourceSystem': 'ERP', 'varTable': 't', 'varQuery': None, 'varMasterLogId': 7}",
        "{'varSourceSystem': b'ERP'}",
        "no dict",
    ]
    events = spark.createDataFrame([event(i, "param_insert", i, params=t, target="t") for i, t in enumerate(texts)], EVENT_SCHEMA)
    got = [tuple(r)[4:] for r in audit.record_run_params(events).orderBy("Log_ID").collect()]
    assert got == [("ERP", "t", None, 7)] * 3 + [(None, None, None, None)] * 2


def test_classify_outcome_is_case_sensitive(spark):
    rows = [
        (1, "log_update", "NB_load_step", "Failed with Error"), (2, "log_update", "NB_load_step", "errorDescription"),
        (3, "log_update", "NB_extract_step", "Failed"), (4, "log_update", "NB_load_step", None),
        (5, "log_update", "NB_load_step", "Halted"),
    ]
    df = spark.createDataFrame(rows, "event_id BIGINT, event_kind STRING, Notebook_Name STRING, Run_Message STRING")
    got = {r[0]: (r[1], r[2]) for r in audit.classify_outcome(df).collect()}
    assert got == {
        1: ("Error Occurred", "E"), 2: ("Completed", "Y"), 3: ("Process Halted", "E"), 4: ("Completed", "Y"),
        5: ("Process Halted", "E"),
    }


def test_local_time_follows_daylight_saving(spark):
    df = spark.sql("SELECT timestamp_micros(1712417400000000) AS t UNION ALL SELECT timestamp_micros(1712421000000000)")
    got = [r[0] for r in df.select(local_wall_clock(F.col("t"), "Australia/Sydney")).collect()]
    assert got == [dt.datetime(2024, 4, 7, 2, 30), dt.datetime(2024, 4, 7, 2, 30)]


PAGE_SCHEMA = "page_id BIGINT, object_name STRING, endpoint_type STRING, page_no INT, http_status INT, body STRING, fetched_at TIMESTAMP"


def page(pid, body, kind="query", status=200, page_no=0):
    return (pid, "obj", kind, page_no, status, json.dumps(body), dt.datetime(2024, 1, 1))


def test_state_updates_latest_wins_and_blank_schema_matches_all(spark):
    objects = spark.createDataFrame(
        [("ERP", "dbo", "t", "Y", "N", "", ""), ("ERP", "hr", "t", "Y", "N", "", ""), ("ERP", "dbo", "u", "E", "N", "", "")],
        "SourceSystemCode STRING, SourceSchemaName STRING, TargetTableName STRING, IsEnabled STRING, "
        "cancelPipeline STRING, DeltaHighWaterMark STRING, LastRunTimeStamp STRING",
    )
    updates = spark.createDataFrame(
        [("ERP", "", "t", "IsEnabled", "E", 1), ("ERP", "dbo", "t", "IsEnabled", "Y", 2),
         ("ERP", None, "t", "DeltaHighWaterMark", "42", 3)],
        "SourceSystemCode STRING, SourceSchemaName STRING, TargetTableName STRING, field STRING, value STRING, seq INT",
    )
    as_of = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
    got = sorted(tuple(r) for r in catalog.apply_state_updates(objects, updates, as_of).collect())
    assert got == [
        ("ERP", "dbo", "t", "Y", "N", "42", "2024-12-31T00:00:00Z"),
        ("ERP", "dbo", "u", "E", "N", "", ""),
        ("ERP", "hr", "t", "E", "N", "42", "2024-12-31T00:00:00Z"),
    ]
    reset = [r["IsEnabled"] for r in catalog.reset_errors(objects).orderBy("TargetTableName", "SourceSchemaName").collect()]
    assert reset == ["Y", "Y", "Y"]


def test_gates_raise_on_unhealthy_catalog_and_unfinished_children(spark):
    health = spark.createDataFrame([("ERP", 0, 0), ("CRM", 1, 0)], "SourceSystemCode STRING, objects_in_error BIGINT, cdc_without_key BIGINT")
    with pytest.raises(catalog.CatalogUnhealthy):
        catalog.assert_healthy(health)
    catalog.assert_healthy(health.where("SourceSystemCode = 'ERP'"))
    unfinished = spark.createDataFrame([(1, 0), (2, 3)], "master_log_id BIGINT, unfinished BIGINT")
    audit.assert_finished(unfinished, 1)
    with pytest.raises(audit.UnfinishedRuns):
        audit.assert_finished(unfinished)


def test_stored_parameters_read_back_for_a_rerun(spark):
    # Parameter text made up for the test.
    events = spark.createDataFrame(
        [event(1, "param_insert", 5, params="{'varSourceSystem': 'ERP', 'varTable': 't', 'varQuery': 'None', 'varMasterLogId': 3}", target="t")],
        EVENT_SCHEMA,
    )
    stored = audit.record_run_params(events).select("Log_ID", "Notebook_Name", "Notebook_Table", "ExecutionParameters")
    back = audit.read_run_params(stored).first()
    assert (back["varSourceSystem"], back["varTable"], back["varQuery"], back["varMasterLogId"]) == ("ERP", "t", "None", 3)


def command(kind, log_id="", detail="", metric="", system="ERP", stage=""):
    return {"parameters": {"Source_System_Code": system, "Data_Movement": "Source to Bronze",
                           "Source_Object_Name": "obj", "Target_Object_Name": "bronze_obj", "Pipeline_Name": "pl",
                           "Pipeline_Run_ID": "run-1", "Log_Operation": kind, "Log_ID": log_id,
                           "Log_Detail_ID": detail, "Data_Movement_Stage": stage, "Output_Metric": metric}}


def test_control_log_opens_updates_and_allocates_ids(spark):
    # Log commands made up for the test.
    metric = {"value": {"rowsInserted": 5, "status": "Succeeded", "run_message": "ok",
                        "start": "2024-01-02T03:04:05Z", "duration": "12.7"}}
    batches = [
        (1, dt.datetime(2024, 1, 1), "run-1", json.dumps([
            command("Initialise_Log"), command("Insert_Log_Details", "100", "1", metric, stage="Landing"),
            command("Update_Log", "100", metric=metric)])),
        (2, dt.datetime(2024, 1, 2), "run-2", json.dumps([command("Initialise_Log", system="CRM")])),
        (3, dt.datetime(2024, 1, 3), "run-3", json.dumps([command("Log_Initialize_Metric", "200", "", metric),
                                                          command("Unknown_Op", "200")])),
    ]
    commands = spark.createDataFrame(batches, "command_id BIGINT, received_at TIMESTAMP, pipeline_run_id STRING, payload STRING")
    ops = audit.parse_log_operations(commands)
    header = {(r["Source_System_Code"], r["Log_ID"]): r for r in audit.build_control_log(ops, commands).collect()}
    assert set(header) == {("ERP", 100), ("CRM", 201), ("ERP", 200)}
    assert header[("ERP", 100)]["Run_Status"] == "Succeeded"
    assert header[("ERP", 100)]["Run_End_DateTime"] == dt.datetime(2024, 1, 2, 3, 4, 17)
    assert header[("CRM", 201)]["Run_Status"] == "" and header[("CRM", 201)]["Run_End_DateTime"] is None
    assert header[("ERP", 200)]["Run_Status"] == "Succeeded"
    details = audit.build_control_details(ops).collect()
    got = sorted((d["Log_ID"], d["Log_Detail_ID"] or 0, d["Rows_Inserted"], d["Run_Status"]) for d in details)
    # Both the detail insert and the metric initialisation open a detail row.
    assert got == [(100, 1, 5, "Succeeded"), (200, 0, 5, "Succeeded")]


def test_copy_window_does_not_depend_on_session_time_zone(spark, sf001):
    from bronzeline.plans import control

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        sydney = sorted(tuple(r) for r in control.copy_metrics(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    utc = sorted(tuple(r) for r in control.copy_metrics(spark, sf001).collect())
    assert sydney == utc
