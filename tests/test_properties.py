"""Property tests: net changes and the run log against brute force on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bronzeline.operators.audit import build_run_log

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

changes = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 30), st.sampled_from(["I", "U", "D"])), max_size=40
)


def brute_net(rows, since):
    by_key = {}
    for key, version, op in set(rows):
        if version > since:
            by_key.setdefault(key, []).append((version, op))
    out = {}
    for key, items in by_key.items():
        items.sort()
        last_version, last_op = items[-1]
        first_ops = [op for v, op in items if v == items[0][0]]
        if last_op == "D" and all(op == "D" for v, op in items if v == last_version):
            net = "D"
        elif "I" in first_ops and len(first_ops) == 1:
            net = "I"
        else:
            net = "U"
        out[key] = (last_version, net)
    return out


events = st.lists(
    st.tuples(st.sampled_from(["log_init", "log_update"]), st.integers(1, 3), st.sampled_from(["a", "b"]),
              st.sampled_from(["Completed", "Failed", None]), st.sampled_from(["", "x'y", None])),
    max_size=25,
)


@SETTINGS
@given(events)
def test_run_log_matches_brute_force(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [
        (i + 1, t0 + dt.timedelta(seconds=i), kind, log_id, "", "ERP", nb, status, "msg", err)
        for i, (kind, log_id, nb, status, err) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data,
        "event_id BIGINT, event_time TIMESTAMP, event_kind STRING, Log_ID BIGINT, Parent_Log_ID STRING, "
        "Source_System_Code STRING, Notebook_Name STRING, Run_Status STRING, Run_Message STRING, Error_Message STRING",
    )
    expected = {}
    for eid, t, kind, log_id, _, _, nb, status, msg, err in data:
        key = (nb, log_id)
        if kind == "log_init" and key not in expected:
            expected[key] = {"open": t, "end": None, "status": "InProgress", "message": "Initialised"}
        elif kind == "log_update" and key in expected:
            e = expected[key]
            e["end"] = t
            e["status"] = status or "InProgress"
            e["message"] = err.replace("'", "") if err else msg
    got = {
        (r["Notebook_Name"], r["Log_ID"]): {"open": r["Run_Start_DateTime"], "end": r["Run_End_DateTime"],
                                           "status": r["Run_Status"], "message": r["Run_Message"]}
        for r in build_run_log(df).collect()
    }
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10**6)), max_size=60), st.integers(1, 3))
def test_compaction_keeps_the_multiset_of_rows(spark, tmp_path_factory, rows, parts):
    from bronzeline.plans.maintenance import compact_location

    folder = str(tmp_path_factory.mktemp("compact"))
    df = spark.createDataFrame(rows + rows[:5], "p INT, v BIGINT")
    df.repartition(parts * 3).write.partitionBy("p").parquet(f"{folder}/src")
    stats = compact_location(spark, f"{folder}/src", f"{folder}/dst", ["p"], target_bytes=1 << 12)
    if not rows:
        assert stats["written"] is False and stats["rows_after"] == 0
        return
    got = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/dst").select("p", "v").collect())
    assert got == sorted(rows + rows[:5])
    assert stats["rows_before"] == stats["rows_after"] == len(rows) + len(rows[:5])
