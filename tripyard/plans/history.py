"""Version histories: the type-2 view of riders and drivers' status spells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.text import trimmed_upper
from tripyard.functions.times import MICROS_PER_DAY, parse_instant
from tripyard.operators.as_of import attach_as_of
from tripyard.operators.dedup import ascending, keep_one_per_key
from tripyard.operators.sequences import carry_forward, next_later, previous_in_sequence, time_bucket
from tripyard.plans.sql_parts import valid_time as _vt
from tripyard.plans.sql_parts import with_tables


def _versions(raw: DataFrame, key: str, tie_break: list[str]) -> DataFrame:
    """One row per (key, valid updated_at instant), the clean-table tie rule picking among rows."""
    timed = raw.where(F.col(key).isNotNull()).withColumn("valid_from", parse_instant("updated_at"))
    timed = timed.where(F.col("valid_from").isNotNull())
    return keep_one_per_key(timed, [key, "valid_from"], ascending(tie_break))


USER_TIE_BREAK = ["name", "phone", "email", "rating", "created_at", "updated_at"]
DRIVER_TIE_BREAK = ["name", "phone", "rating", "status", "vehicle_id", "created_at", "updated_at"]


def dim_users_history(raw_users: DataFrame) -> DataFrame:
    """Every rider version with its validity interval [valid_from, valid_to) and a current flag.

    The next version of a rider is found with ``next_later`` over day buckets,
    so a rider with a very long history is not handled by a single task.
    """
    versions = _versions(raw_users, "user_id", USER_TIE_BREAK)
    with_next = next_later(
        versions.withColumn("__from", F.unix_micros("valid_from")), ["user_id"], "__from", MICROS_PER_DAY, "__to"
    )
    valid_to = F.timestamp_micros(F.col("__to"))
    return with_next.select(
        "user_id", "name", "phone", "email", "rating", parse_instant("created_at").alias("created_at"),
        "valid_from", valid_to.alias("valid_to"), F.col("__to").isNull().alias("is_current"),
    )


def driver_status_spells(raw_drivers: DataFrame) -> DataFrame:
    """Periods in which a driver held one (trimmed, upper-cased) status; null is a status too.

    A version opens a spell when it is the driver's first or its status differs
    from the previous version's; each version belongs to the latest spell
    opened at or before it, and a spell ends where the next one starts. All
    three steps work on day buckets of the driver's history.
    """
    versions = _versions(raw_drivers, "driver_id", DRIVER_TIE_BREAK).select("driver_id", "valid_from", trimmed_upper("status").alias("status"))
    bucket = time_bucket("valid_from", MICROS_PER_DAY)
    with_prev = previous_in_sequence(versions, ["driver_id"], ["valid_from"], bucket, ["valid_from", "status"])
    opens = F.col("prev_valid_from").isNull() | ~F.col("prev_status").eqNullSafe(F.col("status"))
    marked = with_prev.withColumn("__opened", F.when(opens, F.col("valid_from")))
    assigned = carry_forward(marked, ["driver_id"], ["valid_from"], bucket, "__opened", "spell_start")
    spells = assigned.groupBy("driver_id", "spell_start").agg(
        F.max("status").alias("status"), F.count(F.lit(1)).alias("versions")
    ).withColumn("__start_us", F.unix_micros("spell_start"))
    with_end = next_later(spells, ["driver_id"], "__start_us", MICROS_PER_DAY, "__end_us")
    return with_end.select(
        "driver_id", "status", "spell_start", F.timestamp_micros("__end_us").alias("spell_end"), "versions"
    )


def fact_rides_as_of(clean_rides: DataFrame, raw_users: DataFrame, raw_drivers: DataFrame) -> DataFrame:
    """Each requested ride with the rider and driver versions in force at its start.

    A ride whose rider or driver is missing, unknown or was first recorded later
    stays, with nulls for that party.
    """
    riders = _versions(raw_users, "user_id", USER_TIE_BREAK).select("user_id", "valid_from", "rating")
    drivers = _versions(raw_drivers, "driver_id", DRIVER_TIE_BREAK).select(
        "driver_id", "valid_from", "rating", F.upper("status").alias("status"), "vehicle_id")
    rides = clean_rides.where(F.col("start_time").isNotNull()).select("ride_id", "start_time", "user_id", "driver_id")
    with_rider = attach_as_of(rides, riders, "user_id", "start_time", "valid_from", "rider")
    return attach_as_of(with_rider, drivers, "driver_id", "start_time", "valid_from", "driver").select(
        "ride_id", "start_time",
        "user_id", F.col("rider.valid_from").alias("user_version_at"), F.col("rider.rating").alias("user_rating"),
        "driver_id", F.col("driver.valid_from").alias("driver_version_at"), F.col("driver.rating").alias("driver_rating"),
        F.col("driver.status").alias("driver_status"), F.col("driver.vehicle_id").alias("driver_vehicle_id"),
    )


# Reference SQL -------------------------------------------------------------------------

REFERENCE_SQL = {
    "dim_users_history": f"""
SELECT user_id, name, phone, email, rating, {_vt('created_at')} AS created_at, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, valid_from
        ORDER BY name ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST, rating ASC NULLS LAST,
                 created_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
    FROM (SELECT *, {_vt('updated_at')} AS valid_from FROM raw_users WHERE user_id IS NOT NULL)
    WHERE valid_from IS NOT NULL)
WHERE rn = 1""",
    "driver_status_spells": f"""
WITH v AS (
    SELECT driver_id, valid_from, upper(trim(status)) AS status FROM (
        SELECT *, row_number() OVER (
            PARTITION BY driver_id, valid_from
            ORDER BY name ASC NULLS LAST, phone ASC NULLS LAST, rating ASC NULLS LAST, status ASC NULLS LAST,
                     vehicle_id ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
        FROM (SELECT *, {_vt('updated_at')} AS valid_from FROM raw_drivers WHERE driver_id IS NOT NULL)
        WHERE valid_from IS NOT NULL)
    WHERE rn = 1
), flagged AS (
    SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status
                    AND lag(valid_from) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_spell
    FROM v WINDOW w AS (PARTITION BY driver_id ORDER BY valid_from)
), marked AS (
    SELECT *, sum(new_spell) OVER (PARTITION BY driver_id ORDER BY valid_from ROWS UNBOUNDED PRECEDING) AS spell
    FROM flagged
), spells AS (
    SELECT driver_id, spell, any_value(status) AS status, min(valid_from) AS spell_start, count(*) AS versions
    FROM marked GROUP BY driver_id, spell
)
SELECT driver_id, status, spell_start,
       lead(spell_start) OVER (PARTITION BY driver_id ORDER BY spell_start) AS spell_end, versions
FROM spells""",
    "fact_rides_as_of": with_tables("clean_rides", user_versions=f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, valid_from
            ORDER BY name ASC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST, rating ASC NULLS LAST,
                     created_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
        FROM (SELECT *, {_vt('updated_at')} AS valid_from FROM raw_users WHERE user_id IS NOT NULL)
        WHERE valid_from IS NOT NULL) WHERE rn = 1""", driver_versions=f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY driver_id, valid_from
            ORDER BY name ASC NULLS LAST, phone ASC NULLS LAST, rating ASC NULLS LAST, status ASC NULLS LAST,
                     vehicle_id ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
        FROM (SELECT *, {_vt('updated_at')} AS valid_from FROM raw_drivers WHERE driver_id IS NOT NULL)
        WHERE valid_from IS NOT NULL) WHERE rn = 1""") + """
SELECT r.ride_id, r.start_time, r.user_id, u.valid_from AS user_version_at, u.rating AS user_rating,
       r.driver_id, d.valid_from AS driver_version_at, d.rating AS driver_rating, upper(d.status) AS driver_status,
       d.vehicle_id AS driver_vehicle_id
FROM (SELECT * FROM clean_rides WHERE start_time IS NOT NULL) r
ASOF LEFT JOIN user_versions u ON r.user_id = u.user_id AND r.start_time >= u.valid_from
ASOF LEFT JOIN driver_versions d ON r.driver_id = d.driver_id AND r.start_time >= d.valid_from""",
}
