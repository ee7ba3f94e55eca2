import pytest

from tests.oracle import assert_same, duckdb_rows
from tripyard import jobs
from tripyard.plans import gold, silver
from tripyard.sources.feeds import RIDE_EVENTS


@pytest.mark.parametrize("name", sorted(silver.REFERENCE_SQL))
def test_clean_tables_match_sql(spark, sf001, name):
    assert assert_same(getattr(jobs, name)(spark, sf001), silver.REFERENCE_SQL[name], sf001) > 0


@pytest.mark.parametrize("name", sorted(silver.REFERENCE_SQL))
def test_clean_tables_match_sql_on_odd_rows(spark, odd_dir, name):
    assert assert_same(getattr(jobs, name)(spark, odd_dir), silver.REFERENCE_SQL[name], odd_dir) > 0


@pytest.mark.parametrize("name", sorted(gold.REFERENCE_SQL))
def test_star_schema_matches_sql(spark, sf001, name):
    assert assert_same(getattr(jobs, name)(spark, sf001), gold.REFERENCE_SQL[name], sf001) > 0


def test_rejected_rows_reasons(spark, odd_dir):
    got = jobs.rejected_rows(spark, odd_dir).groupBy("feed", "reason").count().toPandas()
    want = duckdb_rows(
        f"SELECT feed, reason, count(*) AS count FROM ({silver.REJECTED_ROWS_SQL}) GROUP BY ALL", odd_dir
    )
    g = sorted(map(tuple, got.values.tolist()))
    w = sorted(map(tuple, want.values.tolist()))
    assert g == w and len(g) > 0


def test_rides_are_folded_without_moving_other_columns(spark, sf0001):
    """Repeated events are sorted by a hash first, and without the columns that no ride has."""
    plan = jobs.clean_rides(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "source#" not in plan and "xxhash64(event_id" in plan


def test_copies_of_an_event_that_differ_only_in_unused_columns_give_one_ride(spark):
    rows = [("e1", "requested", "r1", "u1", "v1", "d1", 5.0, time, source) for time, source in [
        ("2025-01-01T00:00:00Z", "b"), ("2025-01-01T05:30:00+05:30", "a"), ("2025-01-01 00:00:00", None)]]
    events = spark.createDataFrame(rows, RIDE_EVENTS)
    (ride,) = silver.clean_rides(events).selectExpr("ride_id", "unix_seconds(start_time)", "fare", "status").collect()
    assert tuple(ride) == ("r1", 1735689600, 5.0, "INCOMPLETE")
    assert [e.source for e in silver.dedup_events(events).collect()] == ["b"]
