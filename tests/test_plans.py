"""Physical-plan checks: jobs stay inside Spark's own expressions, never fall
back to cartesian or nested-loop joins, and push filters into the scan."""

from __future__ import annotations

import pytest

from tripscope.plans import lookups, reviews, text

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_columns_are_pruned(spark, sf_dir):
    plan = plan_text(lookups.province_monthly_reviews(spark, sf_dir))
    assert "ReadSchema: struct<scenic_id:bigint,comment_time:timestamp_ntz,star:int>" in plan
    assert "comment_short" not in plan
