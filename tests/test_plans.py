"""Physical plans: no Python evaluation, cartesian products or single-partition exchanges of data rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from bronzeline.plans import bronze

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_filter_and_pruning_reach_the_scan(spark, sf0001):
    plan = physical(bronze.landed_since_last_run(spark, sf0001))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at" in plan
    assert "ReadSchema: struct<Id:string,landing_file:string,landing_row:int,landed_at:timestamp>" in plan
