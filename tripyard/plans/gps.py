"""GPS ping validation, ride distances, speed anomalies and positions.

Consecutive pings of a ride are paired within hour buckets of the ride's
trace, so no ride, however long its trace, is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.geo import haversine_km
from tripyard.functions.money import money_sum
from tripyard.functions.text import COMPLETED
from tripyard.functions.times import local_date, parse_instant
from tripyard.operators.dedup import ascending, keep_one_per_key
from tripyard.operators.sequences import previous_in_sequence, time_bucket
from tripyard.plans.sql_parts import valid_time as _vt, with_tables as _with

MAX_PLAUSIBLE_KMH = 200.0


def _ping_checks(keep_null_island: bool) -> dict[str, Column]:
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = {
        "null gps_event_id": F.col("gps_event_id").isNotNull(),
        "null ride_id": F.col("ride_id").isNotNull(),
        "invalid event_time": F.col("__t").isNotNull(),
        "null coordinates": lat.isNotNull() & lon.isNotNull(),
        "latitude out of range": lat.between(-90.0, 90.0),
        "longitude out of range": lon.between(-180.0, 180.0),
    }
    if not keep_null_island:
        checks["at (0, 0)"] = ~((lat == 0.0) & (lon == 0.0))
    return checks


def _validated(gps_events: DataFrame, keep_null_island: bool) -> DataFrame:
    ok = F.lit(True)
    for cond in _ping_checks(keep_null_island).values():
        ok = ok & F.coalesce(cond, F.lit(False))
    return gps_events.withColumn("__t", parse_instant("event_time")).where(ok)


def _dedup_pings(valid: DataFrame) -> DataFrame:
    kept = keep_one_per_key(
        valid, ["gps_event_id"],
        [F.col("__t").asc(), *ascending(["ride_id", "driver_id", "latitude", "longitude", "event_time"])],
    )
    return kept.select(
        "gps_event_id", "ride_id", "driver_id", "latitude", "longitude", F.col("__t").alias("event_time")
    )


def validated_pings(gps_events: DataFrame) -> DataFrame:
    """Pings passing validation, with the parsed time in ``__t`` (not yet deduplicated)."""
    return _validated(gps_events, keep_null_island=False)


def gps_clean_pings(gps_events: DataFrame) -> DataFrame:
    """Valid pings (ids, time, coordinates in range, not (0, 0)), one per gps_event_id."""
    return _dedup_pings(_validated(gps_events, keep_null_island=False))


def gps_rejected_pings(gps_events: DataFrame) -> DataFrame:
    """Pings that fail validation, with the first failed check as the reason."""
    checks = _ping_checks(keep_null_island=False)
    reason = F.coalesce(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    return gps_events.withColumn("__t", parse_instant("event_time")).withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    ).drop("__t")


def _with_previous_ping(pings: DataFrame) -> DataFrame:
    """Each ping with the ride's previous ping (by time, then id) as prev_* columns.

    Rides are split into hour buckets (see ``previous_in_sequence``), so a ride
    with a very long trace is not one task.
    """
    return previous_in_sequence(
        pings, ["ride_id"], ["event_time", "gps_event_id"], time_bucket("event_time"),
        ["gps_event_id", "latitude", "longitude", "event_time"],
    )


def ride_distance_gps(clean_pings: DataFrame) -> DataFrame:
    """Per ride with two or more pings: ping count, first and last time, haversine path length."""
    step = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    return _with_previous_ping(clean_pings).withColumn("__step", step).groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("event_time").alias("first_ping_at"),
        F.max("event_time").alias("last_ping_at"),
        F.coalesce(F.sum("__step"), F.lit(0.0)).alias("distance_km"),
    ).where(F.col("pings") >= 2)


def gps_speed_anomalies(gps_events: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH) -> DataFrame:
    """Consecutive pings of a ride implying more than ``max_kmh`` (jumps to (0, 0) included)."""
    pings = _with_previous_ping(_dedup_pings(_validated(gps_events, keep_null_island=True)))
    seconds = (F.unix_micros("event_time") - F.unix_micros("prev_event_time")) / F.lit(1e6)
    km = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    pairs = pings.select(
        "ride_id", F.col("prev_gps_event_id").alias("from_ping"), F.col("gps_event_id").alias("to_ping"),
        seconds.alias("__seconds"), km.alias("__km"),
    ).where(F.col("__seconds") > 0)
    return pairs.withColumn("speed_kmh", F.col("__km") / (F.col("__seconds") / F.lit(3600.0))).where(
        F.col("speed_kmh") > F.lit(max_kmh)
    ).select("ride_id", "from_ping", "to_ping", "speed_kmh")


def gps_trace_coverage(clean_rides: DataFrame, clean_pings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per day of completion: completed rides and those with a usable (2+ ping) trace."""
    traced = clean_pings.groupBy("ride_id").agg(F.count(F.lit(1)).alias("__pings")).where(F.col("__pings") >= 2)
    done = clean_rides.where((F.col("status") == COMPLETED) & F.col("end_time").isNotNull())
    joined = done.join(traced.select("ride_id", F.lit(1).alias("__traced")), "ride_id", "left")
    return joined.groupBy(local_date("end_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("completed"), F.count("__traced").alias("traced")
    ).withColumn("coverage", F.col("traced") / F.col("completed"))


def pickup_grid_density(clean_pings: DataFrame) -> DataFrame:
    """Rides per 0.01-degree cell of their first ping."""
    first = clean_pings.groupBy("ride_id").agg(
        F.min(F.struct("event_time", "gps_event_id", "latitude", "longitude")).alias("p")
    )
    return first.groupBy(
        F.floor(F.col("p.latitude") * 100).cast("int").alias("cell_lat"),
        F.floor(F.col("p.longitude") * 100).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("rides"))


def fare_per_km(clean_rides: DataFrame, distances: DataFrame, clean_vehicles: DataFrame,
                min_km: float = 0.5) -> DataFrame:
    """Fare per GPS kilometre by vehicle type over completed, traced rides."""
    rides = clean_rides.where((F.col("status") == COMPLETED) & F.col("fare").isNotNull())
    traced = rides.join(distances.where(F.col("distance_km") > min_km).select("ride_id", "distance_km"), "ride_id")
    typed = traced.join(clean_vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
    return typed.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"), money_sum("fare").alias("total_fare"), F.sum("distance_km").alias("total_km")
    ).withColumn("fare_per_km", F.col("total_fare").cast("double") / F.col("total_km"))


def driver_km_daily(distances: DataFrame, clean_rides: DataFrame, tz: str = "UTC") -> DataFrame:
    """Traced kilometres per driver and day of the ride's first ping."""
    joined = distances.join(clean_rides.select("ride_id", "driver_id"), "ride_id").where(F.col("driver_id").isNotNull())
    return joined.groupBy("driver_id", local_date("first_ping_at", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("distance_km").alias("km")
    )


def driver_last_known_position(clean_pings: DataFrame) -> DataFrame:
    """Each driver's latest ping (ties to the greatest gps_event_id)."""
    latest = keep_one_per_key(
        clean_pings.where(F.col("driver_id").isNotNull()), ["driver_id"],
        [F.col("event_time").desc(), F.col("gps_event_id").desc()],
    )
    return latest.select("driver_id", "latitude", "longitude", F.col("event_time").alias("seen_at"), "ride_id")


# Reference SQL -------------------------------------------------------------------------

def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


def _pings_sql(keep_null_island: bool) -> str:
    island = "" if keep_null_island else "AND NOT (latitude = 0 AND longitude = 0)"
    return f"""
    SELECT gps_event_id, ride_id, driver_id, latitude, longitude, t AS event_time FROM (
        SELECT *, row_number() OVER (
            PARTITION BY gps_event_id
            ORDER BY t, ride_id ASC NULLS LAST, driver_id ASC NULLS LAST, latitude ASC NULLS LAST,
                     longitude ASC NULLS LAST, event_time ASC NULLS LAST) AS rn
        FROM (SELECT *, {_vt('event_time')} AS t FROM gps_events)
        WHERE gps_event_id IS NOT NULL AND ride_id IS NOT NULL AND t IS NOT NULL
          AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 {island})
    WHERE rn = 1"""


GPS_REJECTED_PINGS_SQL = f"""
SELECT gps_event_id, ride_id, driver_id, latitude, longitude, event_time, reason FROM (
    SELECT *, CASE
        WHEN gps_event_id IS NULL THEN 'null gps_event_id'
        WHEN ride_id IS NULL THEN 'null ride_id'
        WHEN ({_vt('event_time')}) IS NULL THEN 'invalid event_time'
        WHEN latitude IS NULL OR longitude IS NULL THEN 'null coordinates'
        WHEN NOT latitude BETWEEN -90 AND 90 THEN 'latitude out of range'
        WHEN NOT longitude BETWEEN -180 AND 180 THEN 'longitude out of range'
        WHEN latitude = 0 AND longitude = 0 THEN 'at (0, 0)'
    END AS reason FROM gps_events)
WHERE reason IS NOT NULL"""

_STEPS = f"""
    SELECT ride_id, gps_event_id, event_time,
           lag(gps_event_id) OVER w AS prev_id, lag(event_time) OVER w AS prev_time,
           {_haversine_sql('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} AS km
    FROM pings WINDOW w AS (PARTITION BY ride_id ORDER BY event_time, gps_event_id)"""

_DISTANCES = """
    SELECT ride_id, count(*) AS pings, min(event_time) AS first_ping_at, max(event_time) AS last_ping_at,
           coalesce(sum(km), 0) AS distance_km
    FROM steps GROUP BY ride_id HAVING count(*) >= 2"""

REFERENCE_SQL = {
    "gps_clean_pings": _pings_sql(False),
    "gps_rejected_pings": GPS_REJECTED_PINGS_SQL,
    "ride_distance_gps": "WITH pings AS (" + _pings_sql(False) + "), steps AS (" + _STEPS + ")\n" + _DISTANCES,
    "gps_speed_anomalies": "WITH pings AS (" + _pings_sql(True) + "), steps AS (" + _STEPS + ")\n" + """
SELECT ride_id, prev_id AS from_ping, gps_event_id AS to_ping,
       km / ((epoch_us(event_time) - epoch_us(prev_time)) / 3600000000.0) AS speed_kmh
FROM steps
WHERE prev_time IS NOT NULL AND event_time > prev_time
  AND km / ((epoch_us(event_time) - epoch_us(prev_time)) / 3600000000.0) > 200""",
    "gps_trace_coverage": _with("clean_rides", pings=_pings_sql(False)) + """
SELECT CAST(end_time AS DATE) AS day, count(*) AS completed,
       count(*) FILTER (WHERE ride_id IN (SELECT ride_id FROM pings GROUP BY ride_id HAVING count(*) >= 2)) AS traced,
       count(*) FILTER (WHERE ride_id IN (SELECT ride_id FROM pings GROUP BY ride_id HAVING count(*) >= 2))
           / count(*) AS coverage
FROM clean_rides WHERE status = 'COMPLETED' AND end_time IS NOT NULL GROUP BY 1""",
    "pickup_grid_density": "WITH pings AS (" + _pings_sql(False) + ")\n" + """
SELECT CAST(floor(latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS rides
FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY event_time, gps_event_id) AS rn FROM pings)
WHERE rn = 1 GROUP BY 1, 2""",
    "fare_per_km": _with("clean_rides", "clean_vehicles", pings=_pings_sql(False), steps=_STEPS,
                         distances=_DISTANCES) + """
SELECT v.vehicle_type, count(*) AS rides, CAST(sum(CAST(r.fare AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_fare,
       sum(d.distance_km) AS total_km,
       CAST(CAST(sum(CAST(r.fare AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS DOUBLE) / sum(d.distance_km) AS fare_per_km
FROM clean_rides r JOIN distances d ON d.ride_id = r.ride_id AND d.distance_km > 0.5
LEFT JOIN clean_vehicles v ON v.vehicle_id = r.vehicle_id
WHERE r.status = 'COMPLETED' AND r.fare IS NOT NULL GROUP BY v.vehicle_type""",
    "driver_km_daily": _with("clean_rides", pings=_pings_sql(False), steps=_STEPS, distances=_DISTANCES) + """
SELECT r.driver_id, CAST(d.first_ping_at AS DATE) AS day, count(*) AS rides, sum(d.distance_km) AS km
FROM distances d JOIN clean_rides r ON r.ride_id = d.ride_id WHERE r.driver_id IS NOT NULL GROUP BY 1, 2""",
    "driver_last_known_position": "WITH pings AS (" + _pings_sql(False) + ")\n" + """
SELECT driver_id, latitude, longitude, event_time AS seen_at, ride_id FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY event_time DESC, gps_event_id DESC) AS rn
    FROM pings WHERE driver_id IS NOT NULL)
WHERE rn = 1""",
}
