"""Hand-built rows for each tie and edge rule. All names, ids and values are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from tripyard.functions.times import local_date, minutes_between, parse_instant
from tripyard.operators.scd1 import upsert_type1
from tripyard.plans import gold, silver
from tripyard.sources.feeds import RAW_DRIVERS, RAW_PAYMENTS, RAW_USERS, RAW_VEHICLES, RIDE_EVENTS


def users(spark, rows):
    return spark.createDataFrame(rows, RAW_USERS)


def events(spark, rows):
    return spark.createDataFrame(rows, RIDE_EVENTS)


def test_valid_version_beats_malformed_and_bad_only_key_is_kept(spark):
    raw = users(spark, [
        ("u1", "Old", None, None, 4.0, None, "2025-03-01T10:00:00Z"),
        ("u1", "Bad", None, None, 4.0, None, "2025-15-01T10:00:00Z"),
        ("u2", "Only", None, None, 3.0, "N/A", "2025-01-32T00:00:00Z"),
        (None, "Nobody", None, None, 3.0, None, "2025-01-01T00:00:00Z"),
    ])
    got = {r.user_id: r for r in silver.clean_users(raw).collect()}
    assert set(got) == {"u1", "u2"}
    assert got["u1"].name == "Old"
    assert got["u2"].name == "Only" and got["u2"].created_at is None


def test_ties_resolve_the_same_under_any_partitioning(spark):
    rows = [("u1", name, "+999 1", None, 4.0, None, "2025-03-01T10:00:00Z") for name in ("b", "a", "c", None)]
    raw = users(spark, rows)
    winners = {silver.clean_users(raw.repartition(n)).collect()[0].name for n in (1, 3, 7)}
    assert winners == {"a"}


def test_offset_and_fraction_are_applied(spark):
    texts = ["2025-12-22T13:59:31+05:30", "2025-07-01T05:24:17.324Z", "2025-07-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_instant("t").alias("v")).collect()]
    assert got[0] == dt.datetime(2025, 12, 22, 8, 29, 31)
    assert got[1] == dt.datetime(2025, 7, 1, 5, 24, 17, 324000)
    assert got[2] is None


def test_retried_completion_keeps_first_copy_and_greatest_text_wins(spark):
    raw = events(spark, [
        ("e1", "REQUESTED", "r1", "u1", "v1", None, None, "2025-08-01T10:00:00Z", "web"),
        ("e2", "Accepted", "r1", "u1", "v1", "d9", None, "2025-08-01T10:01:00Z", "web"),
        ("e3", "ACCEPTED", "r1", "u1", "v1", "d10", None, "2025-08-01T10:02:00Z", "web"),
        ("e4", "completed", "r1", "u1", "v1", "d10", 20.0, "2025-08-01T10:30:00Z", "web"),
        ("e4", "completed", "r1", "u1", "v1", "d10", 35.0, "2025-08-01T10:31:00Z", "web"),
        ("e5", "COMPLETED", "r1", "u1", "v1", "d10", 15.0, "2025-08-01T10:20:00Z", "web"),
    ])
    ride = silver.clean_rides(raw).collect()[0]
    assert ride.driver_id == "d9"
    assert ride.fare == 20.0
    assert ride.end_time == dt.datetime(2025, 8, 1, 10, 30)
    assert ride.status == "COMPLETED"


def test_lifecycle_edge_cases(spark):
    raw = events(spark, [
        ("a1", "REQUESTED", "open", "u1", "v1", None, None, "2025-08-01T10:00:00Z", "web"),
        ("b1", "COMPLETED", "no_request", "u1", "v1", "d1", 9.0, "2025-08-01T10:00:00Z", "web"),
        ("c1", "REQUESTED", "backwards", "u1", "v1", None, None, "2025-08-01T10:10:00Z", "web"),
        ("c2", "COMPLETED", "backwards", "u1", "v1", "d1", 9.0, "2025-08-01T10:05:00Z", "web"),
        ("d1", " COMPLETED", "untrimmed", "u1", "v1", "d1", 9.0, "2025-08-01T10:05:00Z", "web"),
        (None, "REQUESTED", "r9", "u1", "v1", None, None, "2025-08-01T10:05:00Z", "web"),
        ("x1", "REQUESTED", None, "u1", "v1", None, None, "2025-08-01T10:05:00Z", "web"),
    ])
    rides = {r.ride_id: r for r in silver.clean_rides(raw).collect()}
    assert set(rides) == {"open", "no_request", "backwards", "untrimmed"}
    assert rides["open"].status == "INCOMPLETE"
    assert rides["no_request"].status == "COMPLETED" and rides["no_request"].start_time is None
    assert rides["untrimmed"].status == "INCOMPLETE"
    durations = {
        r.ride_id: r.d for r in silver.clean_rides(raw).select(
            "ride_id", minutes_between("start_time", "end_time").alias("d")).collect()
    }
    assert durations["backwards"] == -5.0 and durations["no_request"] is None
    rejects = silver.rejected_rows({"ride_events": raw, **_empty_feeds(spark)}).collect()
    assert sorted(r.reason for r in rejects) == ["null event_id", "null ride_id"]


def _empty_feeds(spark):
    return {
        "raw_users": spark.createDataFrame([], RAW_USERS),
        "raw_drivers": spark.createDataFrame([], RAW_DRIVERS),
        "raw_vehicles": spark.createDataFrame([], RAW_VEHICLES),
        "raw_payments": spark.createDataFrame([], RAW_PAYMENTS),
    }


def test_whole_second_duration(spark):
    df = spark.createDataFrame([("2025-08-01T00:00:00.9Z", "2025-08-01T00:01:30.1Z")], "a string, b string")
    assert df.select(minutes_between(parse_instant("a"), parse_instant("b"))).first()[0] == 1.5


def test_dates_are_utc_unless_a_zone_is_named(spark):
    df = spark.createDataFrame([("2025-08-01T23:30:00Z",)], "t string").select(parse_instant("t").alias("t"))
    row = df.select(local_date("t").alias("utc"), local_date("t", "Asia/Tokyo").alias("tokyo")).first()
    assert row.utc == dt.date(2025, 8, 1) and row.tokyo == dt.date(2025, 8, 2)


def test_upsert_keeps_keys_old_values_and_absent_rows(spark):
    first = silver.clean_users(users(spark, [
        ("u5", "Five", "+999 5", "five@example.com", 4.0, None, "2025-01-01T00:00:00Z"),
        ("u7", "Seven", "+999 7", "seven@example.com", 4.5, None, "2025-01-01T00:00:00Z"),
    ]))
    second = silver.clean_users(users(spark, [
        ("u1", "One", None, None, 3.0, None, "2025-11-01T00:00:00Z"),
        ("u5", "Five B", None, None, None, None, "2025-11-01T00:00:00Z"),
    ]))
    dim1 = gold.upsert_users(None, first)
    dim2 = gold.upsert_users(dim1, second)
    got = {r.user_id: r for r in dim2.collect()}
    assert {k: got[k].user_sk for k in got} == {"u5": 1, "u7": 2, "u1": 3}
    assert got["u5"].name == "Five B" and got["u5"].phone == "+999 5" and got["u5"].rating == 4.0
    assert got["u7"].name == "Seven"
    again = {r.user_id: tuple(r) for r in gold.upsert_users(dim2, second).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}
    # The same merge through one full outer join, as for a large batch.
    attrs = list(gold.USER_DIM_ATTRIBUTES)
    large = {r.user_id: tuple(r) for r in upsert_type1(dim1, second, "user_id", attrs, "user_sk", 0).collect()}
    assert large == {k: tuple(v) for k, v in got.items()}


def test_ride_fact_uses_the_rides_vehicle_and_reports_the_rest(spark):
    raw_users = users(spark, [("u1", "A", None, None, 4.0, None, "2025-01-01T00:00:00Z")])
    raw_drivers = spark.createDataFrame(
        [("d1", "D", None, 4.0, "active", "v2", None, "2025-01-01T00:00:00Z")], RAW_DRIVERS)
    raw_vehicles = spark.createDataFrame([("v1", "sedan", "XX 1", 4), ("v2", "suv", "XX 2", 6)], RAW_VEHICLES)
    raw_events = events(spark, [
        ("e1", "REQUESTED", "r1", "u1", "v1", None, None, "2025-08-01T10:00:00Z", "web"),
        ("e2", "ACCEPTED", "r1", "u1", "v1", "d1", None, "2025-08-01T10:01:00Z", "web"),
        ("e3", "REQUESTED", "r2", "u1", "v1", None, None, "2025-08-01T11:00:00Z", "web"),
        ("e4", "ACCEPTED", "r3", "u1", "v9", "d1", None, "2025-08-01T12:00:00Z", "web"),
    ])
    dims = [gold.upsert_users(None, silver.clean_users(raw_users)),
            gold.upsert_drivers(None, silver.clean_drivers(raw_drivers)),
            gold.upsert_vehicles(None, silver.clean_vehicles(raw_vehicles))]
    resolved = gold.resolve_rides(silver.clean_rides(raw_events), *dims)
    fact = gold.fact_rides(resolved).collect()
    assert [(r.ride_id, r.vehicle_sk, r.ride_status) for r in fact] == [("r1", 1, "INCOMPLETE")]
    report = {r.ride_id: (r.missing_user, r.missing_driver, r.missing_vehicle)
              for r in gold.unmatched_rides(resolved).collect()}
    assert report == {"r2": (False, True, False), "r3": (False, False, True)}


def test_driver_status_is_upper_cased_untrimmed(spark):
    raw = spark.createDataFrame([
        ("d1", "D", None, 4.0, " active", "v1", None, "2025-01-01T00:00:00Z"),
        ("d2", "E", None, 4.0, "Suspended", "v1", None, "2025-01-01T00:00:00Z"),
    ], RAW_DRIVERS)
    assert {r.driver_id: r.status for r in silver.clean_drivers(raw).collect()} == {"d1": " ACTIVE", "d2": "SUSPENDED"}
    dim = gold.upsert_drivers(gold.upsert_drivers(None, silver.clean_drivers(raw)), silver.clean_drivers(raw))
    assert {r.driver_id: r.status for r in dim.collect()} == {"d1": " ACTIVE", "d2": "SUSPENDED"}


def test_calendar_defaults(spark):
    cal = gold.dim_date(spark)
    assert cal.count() == 3650
    assert cal.where("is_weekend").count() == 1042
    leap = cal.where(F.col("date") == F.lit("2020-02-29").cast("date")).first()
    assert leap.is_weekend and leap.date_sk == 20200229
    assert cal.agg(F.max("date")).first()[0] == dt.date(2029, 12, 28)


def test_reports_take_a_time_zone(spark):
    from tripyard.plans import rides

    raw = events(spark, [
        ("e1", "REQUESTED", "r1", "u1", "v1", None, None, "2025-08-03T23:30:00Z", "web"),
    ])
    clean = silver.clean_rides(raw)
    utc = rides.hourly_demand(clean).first()
    kolkata = rides.hourly_demand(clean, tz="Asia/Kolkata").first()
    assert (utc.weekday, utc.hour) == (7, 23)
    assert (kolkata.weekday, kolkata.hour) == (1, 5)
    days = {r.day for r in rides.ride_funnel(silver.dedup_events(raw), tz="Asia/Kolkata").collect()}
    assert days == {dt.date(2025, 8, 4)}
