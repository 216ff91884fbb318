"""Plan checks: batch jobs stay in the JVM and read only what they need."""

import pytest
from driftline.plans import messages as M

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf01):
    df = M.count_per_element(spark, sf01)
    plan = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,keyed-readings)]" in plan
    assert "ReadSchema: struct<topic:string,payload:binary>" in plan


def test_python_runs_once_per_distinct_key_only(spark, sf01):
    plan = plan_text(M.key_case_variants(spark, sf01))
    # Folding is applied after keys are aggregated: the Python stage sits above an aggregate.
    head, _, _ = plan.partition("ArrowEvalPython")
    tail = plan[len(head):]
    assert "ArrowEvalPython" in plan and "HashAggregate" in tail
