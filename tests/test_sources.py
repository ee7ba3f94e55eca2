"""JSON feed loading, versioned tables and the warehouse refresh."""

import gzip
import os

import pytest

from tripyard.plans.warehouse import REFRESH_TABLES, refresh_warehouse
from tripyard.sources.feeds import RIDE_EVENTS
from tripyard.sources.json_feeds import read_json_feed
from tripyard.sources.table_store import TableStore


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


# Made-up ride events in the three file shapes.
ARRAY = """[
  {"event_id": "e1", "event_type": "REQUESTED", "ride_id": "r1", "timestamp": "2025-08-01T10:00:00Z"},
  {"event_id": "e2", "event_type": "COMPLETED", "ride_id": "r1", "fare": 12.5,
   "timestamp": "2025-08-01T10:20:00Z"}
]"""
LONE = """{
  "event_id": "e3",
  "event_type": "ACCEPTED",
  "ride_id": "r1",
  "driver_id": "d1"
}"""
LINES = '{"event_id": "e4", "ride_id": "r2"}\n{"event_id": "e5", "ride_id": "r2", "source": "web"}\n'


def test_all_three_shapes_load_with_the_declared_schema(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    _write(folder, "batch.json", ARRAY)
    _write(os.path.join(folder, "more"), "one.json", LONE)
    _write(folder, "stream.jsonl", LINES)
    df = read_json_feed(spark, folder, RIDE_EVENTS)
    assert df.schema == RIDE_EVENTS
    rows = {r.event_id: r for r in df.collect()}
    assert sorted(rows) == ["e1", "e2", "e3", "e4", "e5"]
    assert rows["e2"].fare == 12.5 and rows["e1"].fare is None and rows["e3"].driver_id == "d1"
    assert [r.event_id for r in df.where("driver_id is not null").collect()] == ["e3"]


def test_shape_is_told_by_content_not_by_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed")
    _write(folder, "lines.json", "\n" + LINES + '{"event_id": "e6"}\n')
    _write(folder, "array.jsonl", ARRAY)
    _write(folder, "one-record-a-line.txt", '[\n{"event_id": "e7"},\n{"event_id": "e8"}\n]')
    with gzip.open(os.path.join(folder, "more.json.gz"), "wt") as fh:
        fh.write('{"event_id": "e9"}\n{"event_id": "e10"}\n')
    with gzip.open(os.path.join(folder, "array.json.gz"), "wt") as fh:
        fh.write('[{"event_id": "e11"}, {"event_id": "e12"}]')
    got = sorted(r.event_id for r in read_json_feed(spark, folder, RIDE_EVENTS).collect())
    assert got == sorted(["e1", "e2", *(f"e{i}" for i in range(4, 13))])


def test_broken_line_fails_the_load(spark, scratch_dir):
    _write(scratch_dir, "lines.json", LINES + '{"event_id": \n')
    with pytest.raises(Exception):
        read_json_feed(spark, scratch_dir, RIDE_EVENTS).collect()


def test_fare_column_exists_without_any_fare(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "nofare")
    _write(folder, "stream.jsonl", LINES)
    df = read_json_feed(spark, folder, RIDE_EVENTS)
    assert "fare" in df.columns and df.where("fare IS NOT NULL").count() == 0


def test_broken_json_fails_the_load(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "broken")
    _write(folder, "batch.json", ARRAY)
    _write(folder, "bad.json", '[{"event_id": "e9", "ride_id": ')
    with pytest.raises(Exception):
        read_json_feed(spark, folder, RIDE_EVENTS).collect()


def test_unpublished_versions_are_ignored(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "wh"))
    assert store.read("t") is None
    store.write("t", spark.range(3))
    # A write stopped before its job commit leaves a folder without _SUCCESS.
    partial = os.path.join(scratch_dir, "wh", "t", "v000002")
    os.makedirs(partial)
    _write(partial, "part-00000.parquet", "not parquet")
    assert store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.current_path("t").endswith("v000003")
    assert store.read("t").count() == 5


def test_refresh_builds_everything_and_a_rerun_changes_nothing(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    first = {r.table_name: r.row_count for r in refresh_warehouse(spark, sf0001, root).collect()}
    assert set(first) == set(REFRESH_TABLES) and first["dim_date"] == 3650
    store = TableStore(spark, root)
    key_columns = {"dim_users": ("user_id", "user_sk"), "dim_drivers": ("driver_id", "driver_sk"),
                   "dim_vehicles": ("vehicle_id", "vehicle_sk")}
    keys = {t: sorted(map(tuple, store.read(t).select(*cols).collect())) for t, cols in key_columns.items()}
    facts = sorted(map(tuple, store.read("fact_rides").collect()))
    second = {r.table_name: r.row_count for r in refresh_warehouse(spark, sf0001, root).collect()}
    assert second == first
    for t, before in keys.items():
        assert sorted(map(tuple, store.read(t).select(*key_columns[t]).collect())) == before
    assert sorted(map(tuple, store.read("fact_rides").collect())) == facts
    assert store.read("rejected_rows").count() > 0
    assert store.read("unmatched_rides").count() + first["fact_rides"] == first["clean_rides"]


def test_reports_over_the_published_warehouse_match_the_rebuilt_ones(spark, sf0001, scratch_dir):
    from tests.oracle import rows_of
    from tripyard import jobs

    root = os.path.join(scratch_dir, "published")
    refresh_warehouse(spark, sf0001, root)
    rebuilt = rows_of(jobs.driver_daily_earnings(spark, sf0001).toPandas())
    published = jobs.driver_daily_earnings(spark, sf0001, warehouse_root=root)
    plan = published._jdf.queryExecution().executedPlan().toString()
    assert "fact_rides/v000001" in plan
    assert rows_of(published.toPandas()) == rebuilt


def test_published_facts_prune_by_date(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    root = os.path.join(scratch_dir, "pruned")
    refresh_warehouse(spark, sf0001, root)
    fact = TableStore(spark, root).read("fact_rides")
    one_day = fact.where(F.col("pickup_date") == F.lit("2025-08-01").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert one_day.count() == fact.where("pickup_date = DATE'2025-08-01'").count()
    assert fact.columns[-1] == "pickup_date" and fact.columns[0] == "ride_sk"
    payments = TableStore(spark, root).read("fact_payments")
    assert payments.columns == ["payment_sk", "ride_sk", "payment_mode", "payment_status", "paid_date",
                                "payment_id", "amount"]


def test_refresh_does_not_depend_on_adaptive_execution(spark, sf0001, scratch_dir):
    root = os.path.join(scratch_dir, "no_aqe")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        first = {r.table_name: r.row_count for r in refresh_warehouse(spark, sf0001, root).collect()}
        keys = sorted(map(tuple, TableStore(spark, root).read("dim_users").select("user_id", "user_sk").collect()))
        second = {r.table_name: r.row_count for r in refresh_warehouse(spark, sf0001, root).collect()}
        again = sorted(map(tuple, TableStore(spark, root).read("dim_users").select("user_id", "user_sk").collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert first == second and keys == again
    assert [sk for _, sk in keys] == list(range(1, len(keys) + 1))
