"""Cleaned ("silver") tables: one row per business key, rebuilt whole.

Rules shared by every table:
  * times are parsed strictly (see ``tripyard.functions.times``); bad text is null;
  * the newest version wins by parsed time, a null time ranking below every time;
  * ties go to the row smallest in the remaining columns, nulls last, text in
    code-point order, so the winner does not depend on row order or partitioning;
  * all columns come from the winning row; older versions never fill its nulls;
  * rows whose grain key (or event id) is null are rejected, not cleaned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.text import COMPLETED, REQUESTED, category
from tripyard.functions.times import parse_instant
from tripyard.operators.dedup import ascending, keep_one_per_key
from tripyard.operators.lifecycle import FIRST, LAST, fold_lifecycle
from tripyard.plans.sql_parts import table_sql

# Grain columns whose null sends a raw row to the rejects table, per feed, in
# the order in which the reason names the first null one.
REJECT_RULES: dict[str, tuple[str, ...]] = {
    "raw_users": ("user_id",),
    "raw_drivers": ("driver_id",),
    "raw_vehicles": ("vehicle_id",),
    "ride_events": ("event_id", "ride_id"),
    "raw_payments": ("ride_id",),
}


def accepted(df: DataFrame, required: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def rejects(df: DataFrame, feed: str, required: Sequence[str]) -> DataFrame:
    """Rows with a null in ``required``: feed, reason ('null <first null column>'), record (JSON)."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    reason = F.concat(F.lit("null "), F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    return df.where(any_null).select(
        F.lit(feed).alias("feed"), reason.alias("reason"), record.alias("record")
    )


def rejected_rows(feeds) -> DataFrame:
    """Every raw row rejected by any feed's grain rule, repeats included."""
    parts = [rejects(feeds[name], name, cols) for name, cols in REJECT_RULES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _newest_version(df: DataFrame, key: str, version_text: str, tie_break: Sequence[str]) -> DataFrame:
    version = "__version"
    order = [F.col(version).desc_nulls_last(), *ascending(tie_break)]
    return keep_one_per_key(
        df.withColumn(version, parse_instant(version_text)), [key], order
    ).drop(version)


USER_ATTRIBUTES = ("name", "phone", "email", "rating", "created_at")


def clean_users(raw_users: DataFrame) -> DataFrame:
    kept = _newest_version(
        accepted(raw_users, REJECT_RULES["raw_users"]), "user_id", "updated_at",
        ["name", "phone", "email", "rating", "created_at", "updated_at"],
    )
    return kept.select(
        "user_id", "name", "phone", "email", "rating", parse_instant("created_at").alias("created_at")
    )


def clean_drivers(raw_drivers: DataFrame) -> DataFrame:
    kept = _newest_version(
        accepted(raw_drivers, REJECT_RULES["raw_drivers"]), "driver_id", "updated_at",
        ["name", "phone", "rating", "status", "vehicle_id", "created_at", "updated_at"],
    )
    return kept.select(
        "driver_id", "name", "phone", category("status").alias("status"), "rating", "vehicle_id",
        parse_instant("created_at").alias("created_at"),
    )


def clean_vehicles(raw_vehicles: DataFrame) -> DataFrame:
    typed = accepted(raw_vehicles, REJECT_RULES["raw_vehicles"]).withColumn(
        "vehicle_type", category("vehicle_type")
    )
    kept = keep_one_per_key(typed, ["vehicle_id"], ascending(["vehicle_type", "plate_number", "capacity"]))
    return kept.select("vehicle_id", "vehicle_type", "plate_number", "capacity")


# What a ride's row is folded from, besides the event time.
FOLDED_COLUMNS = ("event_type", "ride_id", "user_id", "vehicle_id", "driver_id", "fare")
EVENT_COLUMNS = (*FOLDED_COLUMNS, "timestamp", "source")


def _earliest_copies(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``event_id``, ``columns`` and ``event_time`` of each event's earliest copy, ties to the smallest ``columns``.

    Event ids mostly begin alike, so the rows are sorted by a hash of the id first: numbers compare faster.
    """
    rows = events.where(F.col("event_id").isNotNull()).select(
        "event_id", *columns, parse_instant("timestamp").alias("event_time"))
    return keep_one_per_key(
        rows, [F.xxhash64("event_id"), "event_id"], [F.col("event_time").asc_nulls_last(), *ascending(columns)])


def dedup_events(events: DataFrame) -> DataFrame:
    """Earliest copy of each event_id (valid time first, then all columns), types upper-cased.

    Retries repeat an event_id seconds later, sometimes with different content
    (a higher fare); the earliest copy wins even when it arrives last.
    """
    return _earliest_copies(events, EVENT_COLUMNS).select(
        "event_id", category("event_type").alias("event_type"), "ride_id", "user_id", "vehicle_id",
        "driver_id", "fare", "event_time", "source",
    )


def fold_rides(events: DataFrame) -> DataFrame:
    """One row per ride from deduplicated events (see ``dedup_events``).

    start_time is the first REQUESTED time and end_time the last COMPLETED
    time; rider, vehicle, driver and fare are each the greatest non-null
    value over all events, independently; a ride is COMPLETED exactly when it
    has an end time.
    """
    folded = fold_lifecycle(
        events, "ride_id", "event_type", "event_time",
        {"start_time": (REQUESTED, FIRST), "end_time": (COMPLETED, LAST)},
        ["user_id", "vehicle_id", "driver_id", "fare"],
    )
    status = F.when(F.col("end_time").isNull(), F.lit("INCOMPLETE")).otherwise(F.lit(COMPLETED))
    return folded.select(
        "ride_id", "start_time", "end_time", "user_id", "vehicle_id", "driver_id", "fare",
        status.alias("status"),
    )


def clean_rides(ride_events: DataFrame) -> DataFrame:
    # Copies that differ only in columns that no ride has are alike here, so those columns are not moved.
    events = _earliest_copies(accepted(ride_events, REJECT_RULES["ride_events"]), FOLDED_COLUMNS)
    return fold_rides(events.withColumn("event_type", category("event_type")))


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Newest attempt per ride, whatever its status: a later failure hides a success."""
    kept = keep_one_per_key(
        accepted(raw_payments, REJECT_RULES["raw_payments"]).withColumn("__paid", parse_instant("paid_at")),
        ["ride_id"],
        [F.col("__paid").desc_nulls_last(),
         *ascending(["payment_id", "amount", "payment_mode", "payment_status", "paid_at"])],
    )
    return kept.select(
        "payment_id", "ride_id", "amount", "payment_mode", "payment_status",
        F.col("__paid").alias("paid_at"),
    )


# Reference SQL for the cleaned tables.

CLEAN_USERS_SQL = table_sql("clean_users")
CLEAN_DRIVERS_SQL = table_sql("clean_drivers")
CLEAN_VEHICLES_SQL = table_sql("clean_vehicles")
CLEAN_RIDES_SQL = table_sql("clean_rides")
CLEAN_PAYMENTS_SQL = table_sql("clean_payments")
DEDUP_RIDE_EVENTS_SQL = table_sql("dedup_events")
REJECTED_ROWS_SQL = """
SELECT 'raw_users' AS feed, 'null user_id' AS reason FROM raw_users WHERE user_id IS NULL
UNION ALL SELECT 'raw_drivers', 'null driver_id' FROM raw_drivers WHERE driver_id IS NULL
UNION ALL SELECT 'raw_vehicles', 'null vehicle_id' FROM raw_vehicles WHERE vehicle_id IS NULL
UNION ALL SELECT 'ride_events', CASE WHEN event_id IS NULL THEN 'null event_id' ELSE 'null ride_id' END
    FROM ride_events WHERE event_id IS NULL OR ride_id IS NULL
UNION ALL SELECT 'raw_payments', 'null ride_id' FROM raw_payments WHERE ride_id IS NULL
"""

REFERENCE_SQL = {
    "clean_users": CLEAN_USERS_SQL,
    "clean_drivers": CLEAN_DRIVERS_SQL,
    "clean_vehicles": CLEAN_VEHICLES_SQL,
    "clean_rides": CLEAN_RIDES_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "dedup_ride_events": DEDUP_RIDE_EVENTS_SQL,
}
