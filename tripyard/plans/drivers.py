"""Driver activity: shifts from the event stream, and hours of driving against demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.text import ACCEPTED, COMPLETED, REQUESTED
from tripyard.functions.times import MICROS_PER_HOUR
from tripyard.operators.sequences import sessionize
from tripyard.plans.sql_parts import EVENT_ORDER, valid_time
from tripyard.plans.sql_parts import with_tables as _with
from tripyard.session import saved

SHIFT_GAP_SECONDS = 1_800
LONGEST_DRIVE_HOURS = 24


def driver_shifts(events: DataFrame, max_gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Each driver's events split into shifts wherever the gap exceeds ``max_gap_seconds``."""
    timed = events.where(F.col("driver_id").isNotNull() & F.col("event_time").isNotNull())
    sessions = sessionize(timed, ["driver_id"], "event_time", ["event_id"], max_gap_seconds, "shift_start")
    return sessions.groupBy("driver_id", "shift_start").agg(
        F.max("event_time").alias("shift_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("ride_id").alias("rides"),
    )


def _busy_hours(drives: DataFrame) -> DataFrame:
    """(hour, busy_drivers, busy_micros) of drives given as driver_id, start and stop in epoch microseconds.

    Each drive is cut at full hours. Within an hour, a driver's pieces are taken
    by start, and each adds only what lies after the latest end before it.
    """
    hour_of = lambda micros: F.floor(micros / F.lit(MICROS_PER_HOUR))
    hours = F.sequence(hour_of(F.col("start")), hour_of(F.col("stop") - 1))
    pieces = drives.select("driver_id", "start", "stop", F.explode(hours).alias("hour")).select(
        "driver_id", "hour",
        F.greatest("start", F.col("hour") * MICROS_PER_HOUR).alias("start"),
        F.least("stop", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("stop"),
    )
    before = Window.partitionBy("driver_id", "hour").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.max("stop").over(before)))
    return (
        pieces.withColumn("added", added)
        .groupBy("driver_id", "hour").agg(F.sum("added").alias("micros"))
        .groupBy("hour").agg(F.count(F.lit(1)).alias("busy_drivers"), F.sum("micros").alias("busy_micros"))
    )


def hourly_supply_demand(ride_log: DataFrame, longest_hours: int = LONGEST_DRIVE_HOURS) -> DataFrame:
    """Per UTC hour: ride requests, those no driver accepted, drivers on rides and their minutes of driving.

    ``ride_log`` holds the deduplicated events of rides. A driver drives from
    their own first acceptance of a ride to their own last completion of it;
    drives over ``longest_hours`` are taken as a forgotten sign-off and left out.
    """
    kind, micros = F.col("event_type"), F.unix_micros("event_time")
    per_driver = saved(ride_log.groupBy("ride_id", "driver_id").agg(
        F.min(F.when(kind == REQUESTED, micros)).alias("requested"),
        F.max(F.coalesce(kind == ACCEPTED, F.lit(False))).alias("answered"),
        F.min(F.when(kind == ACCEPTED, micros)).alias("start"),
        F.max(F.when(kind == COMPLETED, micros)).alias("stop"),
    ), "drives")
    requests = (
        per_driver.groupBy("ride_id").agg(F.min("requested").alias("requested"), F.max("answered").alias("answered"))
        .where(F.col("requested").isNotNull())
        .groupBy(F.floor(F.col("requested") / F.lit(MICROS_PER_HOUR)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("answered")).alias("unanswered"))
    )
    length = F.col("stop") - F.col("start")
    busy = _busy_hours(per_driver.where(
        F.col("driver_id").isNotNull() & (length > 0) & (length <= longest_hours * MICROS_PER_HOUR)))
    return requests.join(busy, "hour", "full").select(
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "unanswered", "busy_drivers")),
        (F.coalesce("busy_micros", F.lit(0)) / F.lit(60_000_000.0)).alias("busy_minutes"),
    )


# Reference SQL -------------------------------------------------------------------------

REFERENCE_SQL = {
    "driver_shifts": _with("dedup_events") + """
SELECT driver_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS events,
       count(DISTINCT ride_id) AS rides
FROM (
    SELECT *, sum(new_shift) OVER (PARTITION BY driver_id ORDER BY event_time, event_id
                                   ROWS UNBOUNDED PRECEDING) AS shift
    FROM (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time, event_id) IS NULL
                           OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (
                                  PARTITION BY driver_id ORDER BY event_time, event_id)) > 1800000000
                         THEN 1 ELSE 0 END AS new_shift
          FROM dedup_events WHERE driver_id IS NOT NULL AND event_time IS NOT NULL))
GROUP BY driver_id, shift""",
    "hourly_supply_demand": f"""
WITH ride_log AS (
    SELECT * REPLACE (upper(event_type) AS event_type) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {EVENT_ORDER}) AS copy
        FROM (SELECT *, {valid_time('"timestamp"')} AS event_time FROM ride_events
              WHERE event_id IS NOT NULL AND ride_id IS NOT NULL)) WHERE copy = 1),
requests AS (
    SELECT date_trunc('hour', first_request) AS hour_start, count(*) AS requests, count(*) FILTER (accepted = 0) AS unanswered
    FROM (SELECT min(event_time) FILTER (event_type = 'REQUESTED') AS first_request,
                 count(*) FILTER (event_type = 'ACCEPTED') AS accepted FROM ride_log GROUP BY ride_id)
    WHERE first_request IS NOT NULL GROUP BY 1),
drives AS (
    SELECT driver_id, min(event_time) FILTER (event_type = 'ACCEPTED') AS a, max(event_time) FILTER (event_type = 'COMPLETED') AS b
    FROM ride_log WHERE driver_id IS NOT NULL GROUP BY ride_id, driver_id),
pieces AS (
    SELECT driver_id, hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
          FROM drives WHERE b > a AND epoch_us(b) - epoch_us(a) <= 86400000000)),
islands AS (
    SELECT driver_id, hour_start, epoch_us(max(b)) - epoch_us(min(a)) AS micros
    FROM (SELECT *, sum(opens) OVER (PARTITION BY driver_id, hour_start ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island
          FROM (SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY driver_id, hour_start ORDER BY a, b
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
                FROM pieces)) GROUP BY driver_id, hour_start, island),
busy AS (
    SELECT hour_start, count(DISTINCT driver_id) AS busy_drivers, sum(micros) / 60000000.0 AS busy_minutes
    FROM islands GROUP BY 1)
SELECT hour_start, coalesce(requests, 0) AS requests, coalesce(unanswered, 0) AS unanswered,
       coalesce(busy_drivers, 0) AS busy_drivers, coalesce(busy_minutes, 0) AS busy_minutes
FROM requests FULL JOIN busy USING (hour_start)""",
}
