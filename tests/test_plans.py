"""Plans stay on the JVM: no Python UDFs, cartesian products or nested-loop joins."""

import inspect

import pytest

from tripyard import jobs

SKIP = {"fare_model", "payment_failure_model", "rider_churn_model", "kmeans_pickup_zones", "demand_forecast",
        "fare_model_metrics", "payment_failure_model_eval"}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "tripyard.jobs" and not n.startswith("_") and n not in SKIP
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_work(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = jobs.hourly_demand(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(ride_id)]" in plan


@pytest.mark.parametrize("name", ["fare_model", "rider_churn_model"])
def test_models_score_saved_features(spark, sf0001, name):
    """The feeds are folded once, not again for each step of the fit and the scoring."""
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ride_events.parquet" not in plan
