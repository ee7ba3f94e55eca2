"""Star schema ("gold"): type-1 dimensions, the calendar, and the ride and payment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.times import local_date, minutes_between
from tripyard.operators.keys import number_rows
from tripyard.operators.scd1 import upsert_type1
from tripyard.operators.star import Lookup, attach_keys
from tripyard.plans.sql_parts import table_sql, with_tables

USER_DIM_ATTRIBUTES = ("name", "email", "phone", "rating", "created_at")
DRIVER_DIM_ATTRIBUTES = ("name", "phone", "status", "rating", "vehicle_id", "created_at")
VEHICLE_DIM_ATTRIBUTES = ("vehicle_type", "plate_number", "capacity")


def upsert_users(stored: DataFrame | None, clean_users: DataFrame) -> DataFrame:
    return upsert_type1(stored, clean_users, "user_id", USER_DIM_ATTRIBUTES, "user_sk")


def upsert_drivers(stored: DataFrame | None, clean_drivers: DataFrame) -> DataFrame:
    return upsert_type1(stored, clean_drivers, "driver_id", DRIVER_DIM_ATTRIBUTES, "driver_sk")


def upsert_vehicles(stored: DataFrame | None, clean_vehicles: DataFrame) -> DataFrame:
    return upsert_type1(stored, clean_vehicles, "vehicle_id", VEHICLE_DIM_ATTRIBUTES, "vehicle_sk")


# Calendar defaults: ten 365-day years from 2020-01-01, ending 2029-12-28.
CALENDAR_START = "2020-01-01"
CALENDAR_DAYS = 3650


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``: yyyymmdd key, day, month, year, quarter, weekend flag."""
    d = F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date")).select(
        "date",
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_sk"),
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


FACT_RIDES_COLUMNS = (
    "ride_sk", "ride_id", "user_sk", "driver_sk", "vehicle_sk", "pickup_time", "drop_time",
    "ride_duration_in_min", "fare", "ride_status", "pickup_date",
)


def _ride_lookups(dim_users: DataFrame, dim_drivers: DataFrame, dim_vehicles: DataFrame) -> list[Lookup]:
    # The ride's own vehicle is resolved, never the driver's registered one.
    return [
        # A corporate account can hold a large share of all rides.
        Lookup(dim_users, "user_id", "user_sk", skewed=True),
        Lookup(dim_drivers, "driver_id", "driver_sk"),
        Lookup(dim_vehicles, "vehicle_id", "vehicle_sk"),
    ]


RIDE_PARTY_FLAGS = (("user_sk", "missing_user"), ("driver_sk", "missing_driver"), ("vehicle_sk", "missing_vehicle"))


def resolve_rides(clean_rides: DataFrame, dim_users, dim_drivers, dim_vehicles, stored: bool = False) -> DataFrame:
    """Cleaned rides with the keys of their parties; ``stored``: the rides are read from a stored table."""
    return attach_keys(clean_rides, _ride_lookups(dim_users, dim_drivers, dim_vehicles), stored)


def matched_rides(resolved_rides: DataFrame) -> DataFrame:
    """Rides whose rider, driver and vehicle all resolve."""
    return resolved_rides.where("user_sk is not null and driver_sk is not null and vehicle_sk is not null")


def fact_rides(resolved_rides: DataFrame, tz: str = "UTC", keys: DataFrame | None = None) -> DataFrame:
    """Matched rides with ride key, duration and date.

    ``keys`` (ride_id, ride_sk) holds the permanent keys; without it the key is the rank of the ride_id.
    """
    kept = matched_rides(resolved_rides)
    keyed = number_rows(kept, [F.col("ride_id").asc()], "ride_sk") if keys is None else kept.join(keys, "ride_id")
    return keyed.select(
        "ride_sk", "ride_id", "user_sk", "driver_sk", "vehicle_sk",
        F.col("start_time").alias("pickup_time"),
        F.col("end_time").alias("drop_time"),
        minutes_between("start_time", "end_time").alias("ride_duration_in_min"),
        "fare",
        F.col("status").alias("ride_status"),
        local_date("start_time", tz).alias("pickup_date"),
    )


def known_rides(
    clean_rides: DataFrame, clean_users: DataFrame, clean_drivers: DataFrame, clean_vehicles: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """The rides of the fact for reports: by natural key, with vehicle type and without surrogate keys.

    Rides without a rider, driver or vehicle leave before the joins. A rider
    with very many rides is split by adaptive execution's skew join.
    """
    complete = clean_rides.where("user_id is not null and driver_id is not null and vehicle_id is not null")
    return (
        complete.join(clean_users.select("user_id"), "user_id", "left_semi")
        .join(clean_drivers.select("driver_id"), "driver_id", "left_semi")
        .join(clean_vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
        .select(
            "ride_id", "user_id", "driver_id", "vehicle_id", "vehicle_type",
            F.col("start_time").alias("pickup_time"), F.col("end_time").alias("drop_time"),
            minutes_between("start_time", "end_time").alias("ride_duration_in_min"),
            "fare", F.col("status").alias("ride_status"), local_date("start_time", tz).alias("pickup_date"),
        )
    )


def unmatched_rides(resolved_rides: DataFrame) -> DataFrame:
    """Rides that leave the fact, with one flag per unresolved party."""
    flags = [F.col(sk).isNull().alias(flag) for sk, flag in RIDE_PARTY_FLAGS]
    resolved = F.col("user_sk").isNotNull() & F.col("driver_sk").isNotNull() & F.col("vehicle_sk").isNotNull()
    return resolved_rides.where(~resolved).select("ride_id", "status", *flags)


def fact_payments(
    clean_payments: DataFrame, fact_rides: DataFrame, tz: str = "UTC", keys: DataFrame | None = None
) -> DataFrame:
    """Payments of rides in the ride fact.

    ``keys`` (ride_id, payment_id, payment_sk) holds the permanent keys; without it the key is the rank of
    (ride_id, payment_id).
    """
    kept = clean_payments.join(fact_rides.select("ride_id", "ride_sk"), "ride_id", "inner")
    if keys is None:
        keyed = number_rows(kept, [F.col("ride_id").asc(), F.col("payment_id").asc_nulls_last()], "payment_sk")
    else:
        given = keys.select(F.col("ride_id").alias("__ride"), F.col("payment_id").alias("__payment"), "payment_sk")
        keyed = kept.join(
            given, (F.col("ride_id") == F.col("__ride")) & F.col("payment_id").eqNullSafe(F.col("__payment")))
    return keyed.select(
        "payment_sk", "ride_sk", "payment_mode", "payment_status",
        local_date("paid_at", tz).alias("paid_date"), "payment_id", "amount",
    )


def unmatched_payments(clean_payments: DataFrame, fact_rides: DataFrame, clean_rides: DataFrame) -> DataFrame:
    """Payments whose ride is not in the ride fact; ride_known tells whether the ride exists at all."""
    orphans = clean_payments.join(fact_rides.select("ride_id"), "ride_id", "left_anti")
    known = clean_rides.select("ride_id", F.lit(True).alias("__known"))
    return orphans.join(known, "ride_id", "left").select(
        "payment_id", "ride_id", "payment_status", "amount",
        F.coalesce(F.col("__known"), F.lit(False)).alias("ride_known"),
    )


# Reference SQL for the star schema over single-load dimensions.
REFERENCE_SQL = {
    name: table_sql(name)
    for name in ("dim_date", "fact_rides", "fact_payments")
}
REFERENCE_SQL["unmatched_rides"] = with_tables(
    "clean_rides", "fact_rides", "clean_users", "clean_drivers", "clean_vehicles"
) + """
SELECT r.ride_id, r.status,
       r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM clean_users) AS missing_user,
       r.driver_id IS NULL OR r.driver_id NOT IN (SELECT driver_id FROM clean_drivers) AS missing_driver,
       r.vehicle_id IS NULL OR r.vehicle_id NOT IN (SELECT vehicle_id FROM clean_vehicles) AS missing_vehicle
FROM clean_rides r WHERE r.ride_id NOT IN (SELECT ride_id FROM fact_rides)
"""
REFERENCE_SQL["unmatched_payments"] = with_tables("clean_payments", "fact_rides") + """
SELECT p.payment_id, p.ride_id, p.payment_status, p.amount,
       p.ride_id IN (SELECT ride_id FROM clean_rides) AS ride_known
FROM clean_payments p WHERE p.ride_id NOT IN (SELECT ride_id FROM fact_rides)
"""
