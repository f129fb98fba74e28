"""Physical-plan discipline of the batch jobs: built-in expressions only (no
Python evaluation outside the caller-logic hooks), no Cartesian products or
nested-loop joins, every window partitioned, and filters pushed to the scan."""

import re

import pytest

from tidemark.plans import  traffic

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(traffic.hot_items(spark, sf_small))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<seq:bigint,item_id:bigint,behavior:string,ts:bigint>" in plan
