"""Ride reports: demand, funnels, lifecycle anomalies and the fact-table rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.money import money_sum
from tripyard.functions.text import ACCEPTED, CANCELLATION_TYPES, COMPLETED, RECOGNISED_EVENT_TYPES, REQUESTED
from tripyard.functions.times import epoch_seconds, iso_weekday, local_date, local_hour, month_start
from tripyard.operators.intervals import peak_overlap_per_day
from tripyard.operators.ranking import top_k, top_k_with_ties
from tripyard.operators.order_stats import group_median
from tripyard.operators.star import broadcast_if_small, skew_safe_left_join
from tripyard.plans.sql_parts import with_tables as _with

def _is_completed(col: str = "status"):
    return F.col(col) == F.lit(COMPLETED)


def daily_ride_summary(fact_rides: DataFrame) -> DataFrame:
    """Per pickup date: rides, completion split, decimal fare total and mean duration."""
    return fact_rides.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(_is_completed("ride_status"), 1)).alias("completed"),
        F.count(F.when(F.col("ride_status") == "INCOMPLETE", 1)).alias("incomplete"),
        money_sum("fare", empty_as_zero=False).alias("total_fare"),
        F.avg("ride_duration_in_min").alias("avg_duration_min"),
    )


def hourly_demand(clean_rides: DataFrame, tz: str = "UTC") -> DataFrame:
    """Requests by ISO weekday and UTC hour of the start time, with completions."""
    started = clean_rides.where(F.col("start_time").isNotNull())
    return started.groupBy(
        iso_weekday(local_date("start_time", tz)).alias("weekday"), local_hour("start_time", tz).alias("hour")
    ).agg(F.count(F.lit(1)).alias("rides"), F.count(F.when(_is_completed(), 1)).alias("completed"))


def peak_hours_top3_per_day(clean_rides: DataFrame, tz: str = "UTC") -> DataFrame:
    """The three busiest start hours of each UTC day (rides desc, then hour)."""
    per_hour = (
        clean_rides.where(F.col("start_time").isNotNull())
        .groupBy(local_date("start_time", tz).alias("day"), local_hour("start_time", tz).alias("hour"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    return top_k(per_hour, ["day"], [F.col("rides").desc(), F.col("hour").asc()], 3)


def ride_funnel(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per day of a ride's first valid event: rides reaching each lifecycle stage."""
    def reached(*types: str) -> Column:
        return F.max(F.when(F.col("event_type").isin(*types), 1).otherwise(0))

    per_ride = events.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.min("event_time").alias("first_time"),
        reached(REQUESTED).alias("r"),
        reached(ACCEPTED).alias("a"),
        reached(COMPLETED).alias("c"),
        reached(*CANCELLATION_TYPES).alias("x"),
    )
    return per_ride.where(F.col("first_time").isNotNull()).groupBy(local_date("first_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("r").cast("long").alias("requested"),
        F.sum("a").cast("long").alias("accepted"),
        F.sum("c").cast("long").alias("completed"),
        F.sum("x").cast("long").alias("cancelled"),
    )


def cancellation_rate_by_source(events: DataFrame) -> DataFrame:
    """Share of requested rides cancelled, by the source of the earliest valid request."""
    with_ride = events.where(F.col("ride_id").isNotNull())
    requests = with_ride.where((F.col("event_type") == REQUESTED) & F.col("event_time").isNotNull())
    first_request = requests.groupBy("ride_id").agg(
        F.min(F.struct(
            F.col("event_time"), F.col("source").isNull().alias("source_missing"), F.col("source")
        )).alias("first")
    ).select("ride_id", F.col("first.source").alias("source"))
    cancelled = (
        with_ride.where(F.col("event_type").isin(*CANCELLATION_TYPES)).select("ride_id").distinct()
        .withColumn("cancelled", F.lit(1))
    )
    return (
        first_request.join(cancelled, "ride_id", "left")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("rides"), F.count("cancelled").alias("cancelled"))
        .withColumn("rate", F.col("cancelled") / F.col("rides"))
    )


def driver_acceptance_wait(events: DataFrame) -> DataFrame:
    """Per ride with both: first request, first acceptance and the wait in whole seconds."""
    firsts = events.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(
        F.min(F.when(F.col("event_type") == REQUESTED, F.col("event_time"))).alias("requested_at"),
        F.min(F.when(F.col("event_type") == ACCEPTED, F.col("event_time"))).alias("accepted_at"),
    )
    return firsts.where(F.col("requested_at").isNotNull() & F.col("accepted_at").isNotNull()).withColumn(
        "wait_seconds", epoch_seconds("accepted_at") - epoch_seconds("requested_at")
    )


def reassigned_rides(events: DataFrame, clean_rides: DataFrame) -> DataFrame:
    """Rides accepted by two or more drivers: first, last and carried driver."""
    acc = events.where(
        (F.col("event_type") == ACCEPTED) & F.col("ride_id").isNotNull() & F.col("driver_id").isNotNull()
    )
    timed = F.col("event_time").isNotNull()
    per_ride = acc.groupBy("ride_id").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.min(F.when(timed, F.struct(F.col("event_time"), F.col("driver_id")))).alias("first"),
        F.max(F.when(timed, F.struct(F.col("event_time"), F.col("driver_id")))).alias("last"),
    ).where(F.col("drivers") >= 2)
    carried = clean_rides.select("ride_id", F.col("driver_id").alias("carried_driver"))
    return per_ride.join(carried, "ride_id", "left").select(
        "ride_id", "drivers", F.col("first.driver_id").alias("first_driver"),
        F.col("last.driver_id").alias("last_driver"), "carried_driver",
    )


def ride_anomalies(clean_rides: DataFrame, clean_users: DataFrame, clean_drivers: DataFrame,
                   clean_vehicles: DataFrame) -> DataFrame:
    """Cleaned rides with at least one lifecycle or reference anomaly, one flag per kind."""
    users = clean_users.select(F.col("user_id").alias("__known_user"), F.lit(True).alias("__user_known"))
    drivers = clean_drivers.select("driver_id", F.lit(True).alias("__driver_known"))
    vehicles = clean_vehicles.select("vehicle_id", F.lit(True).alias("__vehicle_known"))
    # Rider ids are skewed (a corporate account holds many rides).
    joined = (
        skew_safe_left_join(clean_rides, users, "user_id", "__known_user")
        .join(drivers, "driver_id", "left")
        .join(vehicles, "vehicle_id", "left")
    )
    flags = joined.select(
        "ride_id",
        F.col("start_time").isNull().alias("no_request"),
        F.coalesce(F.col("end_time") < F.col("start_time"), F.lit(False)).alias("ends_before_start"),
        (_is_completed() & F.col("fare").isNull()).alias("completed_without_fare"),
        F.col("driver_id").isNull().alias("no_driver"),
        (F.col("user_id").isNotNull() & F.col("__user_known").isNull()).alias("unknown_user"),
        (F.col("driver_id").isNotNull() & F.col("__driver_known").isNull()).alias("unknown_driver"),
        (F.col("vehicle_id").isNotNull() & F.col("__vehicle_known").isNull()).alias("unknown_vehicle"),
    )
    any_flag = F.lit(False)
    for c in flags.columns[1:]:
        any_flag = any_flag | F.col(c)
    return flags.where(any_flag)


def event_type_profile(ride_events: DataFrame) -> DataFrame:
    """Every raw event-type spelling with its row count, normalised form and recognition."""
    normalised = F.upper("event_type")
    return ride_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "event_type", "rows", normalised.alias("normalised"),
        F.coalesce(normalised.isin(*RECOGNISED_EVENT_TYPES), F.lit(False)).alias("recognised"),
    )


def sliding_demand_15min(events: DataFrame) -> DataFrame:
    """Requests in 15-minute windows sliding every 5 minutes (epoch-aligned)."""
    req = events.where((F.col("event_type") == REQUESTED) & F.col("event_time").isNotNull())
    return req.groupBy(F.window("event_time", "15 minutes", "5 minutes")).agg(
        F.count(F.lit(1)).alias("requests")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests")


def concurrent_rides_peak(fact_rides: DataFrame) -> DataFrame:
    """Per UTC day, the largest number of rides in progress at one instant."""
    return peak_overlap_per_day(fact_rides, "pickup_time", "drop_time")


def vehicle_type_mix(fact_rides_typed: DataFrame) -> DataFrame:
    """Rides, completions and fares per stored vehicle type."""
    done = _is_completed("ride_status")
    return fact_rides_typed.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(done, 1)).alias("completed"),
        money_sum(F.when(done, F.col("fare"))).alias("total_fare"),
        F.avg(F.when(done, F.col("fare"))).alias("avg_fare"),
    )


def fare_outliers(fact_rides_typed: DataFrame) -> DataFrame:
    """Completed rides charged more than three times their vehicle type's median fare."""
    done = fact_rides_typed.where(_is_completed("ride_status") & F.col("fare").isNotNull())
    medians = broadcast_if_small(
        group_median(done, "vehicle_type", "fare", "ride_id", "type_median").withColumnRenamed("vehicle_type", "__type")
    )
    return done.join(medians, F.col("vehicle_type").eqNullSafe(F.col("__type"))).where(
        F.col("fare") > F.lit(3) * F.col("type_median")
    ).select("ride_id", "vehicle_type", "fare", "type_median")


def daily_rides_calendar(fact_rides: DataFrame, dim_date: DataFrame, first: str = "2025-07-01",
                         last: str = "2025-12-31") -> DataFrame:
    """Every calendar day in [first, last] with its ride and completion counts (0 if none)."""
    days = dim_date.where(F.col("date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    per_day = fact_rides.where(F.col("pickup_date").isNotNull()).groupBy(F.col("pickup_date").alias("date")).agg(
        F.count(F.lit(1)).alias("rides"), F.count(F.when(_is_completed("ride_status"), 1)).alias("completed")
    )
    return days.join(per_day, "date", "left").select(
        "date", "date_sk", "is_weekend",
        F.coalesce("rides", F.lit(0)).cast("long").alias("rides"),
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
    )


def weekend_vs_weekday(fact_rides: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Ride volume and revenue on weekend versus weekday dates, via the calendar."""
    # The calendar has one row per day of its fixed span, so it is broadcast.
    joined = fact_rides.where(F.col("pickup_date").isNotNull()).join(
        F.broadcast(dim_date.select(F.col("date").alias("pickup_date"), "is_weekend")), "pickup_date"
    )
    return joined.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(_is_completed("ride_status"), 1)).alias("completed"),
        money_sum("fare", empty_as_zero=False).alias("total_fare"),
        F.countDistinct("pickup_date").alias("active_days"),
    ).withColumn("rides_per_day", F.col("rides") / F.col("active_days"))


def revenue_rollup_calendar(completed_fact_rides: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Completed-ride revenue by month, quarter, year and overall (a ROLLUP over the calendar)."""
    joined = completed_fact_rides.join(
        F.broadcast(dim_date.select(F.col("date").alias("pickup_date"), "year", "quarter", "month")), "pickup_date"
    )
    rolled = joined.rollup("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("rides"), money_sum("fare").alias("revenue"), F.grouping_id().alias("__gid")
    )
    level = (
        F.when(F.col("__gid") == 0, "month").when(F.col("__gid") == 1, "quarter")
        .when(F.col("__gid") == 3, "year").otherwise("all")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "rides", "revenue")


def driver_daily_earnings(completed_fact_rides: DataFrame) -> DataFrame:
    """Per driver and pickup date: completed rides, decimal fare total and minutes driven."""
    minutes = F.when(F.col("ride_duration_in_min") >= 0, F.col("ride_duration_in_min"))
    return completed_fact_rides.groupBy("driver_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("completed_rides"),
        money_sum("fare").alias("fare_total"),
        F.coalesce(F.sum(minutes), F.lit(0.0)).alias("minutes_driven"),
    )


def driver_monthly_top10(completed_fact_rides: DataFrame) -> DataFrame:
    """Top ten drivers per month by completed rides, ties at rank 10 included."""
    per_month = completed_fact_rides.groupBy(month_start("pickup_date").alias("month"), "driver_id").agg(
        F.count(F.lit(1)).alias("completed_rides")
    )
    return top_k_with_ties(per_month, ["month"], [F.col("completed_rides").desc()], 10)


def driver_vehicle_mismatch(clean_rides: DataFrame, clean_drivers: DataFrame) -> DataFrame:
    """Rides whose vehicle differs from the driver's registered one (or the driver has none)."""
    rides = clean_rides.where(F.col("driver_id").isNotNull() & F.col("vehicle_id").isNotNull())
    drivers = clean_drivers.select("driver_id", F.col("vehicle_id").alias("driver_vehicle_id"))
    joined = rides.join(drivers, "driver_id", "inner")
    return joined.where(
        F.col("driver_vehicle_id").isNull() | (F.col("vehicle_id") != F.col("driver_vehicle_id"))
    ).select("ride_id", "driver_id", F.col("vehicle_id").alias("ride_vehicle_id"), "driver_vehicle_id")


# Reference SQL -------------------------------------------------------------------------

REFERENCE_SQL = {
    "daily_ride_summary": _with("fact_rides") + """
SELECT pickup_date, count(*) AS rides,
       count(*) FILTER (WHERE ride_status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE ride_status = 'INCOMPLETE') AS incomplete,
       CAST(sum(CAST(fare AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_fare,
       avg(ride_duration_in_min) AS avg_duration_min
FROM fact_rides GROUP BY pickup_date""",
    "hourly_demand": _with("clean_rides") + """
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS rides, count(*) FILTER (WHERE status = 'COMPLETED') AS completed
FROM clean_rides WHERE start_time IS NOT NULL GROUP BY ALL""",
    "peak_hours_top3_per_day": _with("clean_rides") + """
SELECT day, hour, rides, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY rides DESC, hour ASC) AS rk FROM (
        SELECT CAST(start_time AS DATE) AS day, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS rides
        FROM clean_rides WHERE start_time IS NOT NULL GROUP BY ALL))
WHERE rk <= 3""",
    "ride_funnel": _with("dedup_events") + """
SELECT CAST(first_time AS DATE) AS day, count(*) AS rides, sum(r) AS requested, sum(a) AS accepted,
       sum(c) AS completed, sum(x) AS cancelled
FROM (
    SELECT ride_id, min(event_time) AS first_time,
           CAST(max(CASE WHEN event_type = 'REQUESTED' THEN 1 ELSE 0 END) AS BIGINT) AS r,
           CAST(max(CASE WHEN event_type = 'ACCEPTED' THEN 1 ELSE 0 END) AS BIGINT) AS a,
           CAST(max(CASE WHEN event_type = 'COMPLETED' THEN 1 ELSE 0 END) AS BIGINT) AS c,
           CAST(max(CASE WHEN event_type IN ('CANCELLED', 'CANCELED') THEN 1 ELSE 0 END) AS BIGINT) AS x
    FROM dedup_events WHERE ride_id IS NOT NULL GROUP BY ride_id)
WHERE first_time IS NOT NULL GROUP BY 1""",
    "cancellation_rate_by_source": _with("dedup_events") + """
SELECT source, count(*) AS rides, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS rate
FROM (
    SELECT r.ride_id, r.source,
           r.ride_id IN (SELECT ride_id FROM dedup_events
                         WHERE ride_id IS NOT NULL AND event_type IN ('CANCELLED', 'CANCELED')) AS cancelled
    FROM (SELECT ride_id, source, row_number() OVER (
              PARTITION BY ride_id ORDER BY event_time, source ASC NULLS LAST) AS rn
          FROM dedup_events
          WHERE ride_id IS NOT NULL AND event_type = 'REQUESTED' AND event_time IS NOT NULL) r
    WHERE rn = 1)
GROUP BY source""",
    "driver_acceptance_wait": _with("dedup_events") + """
SELECT ride_id, requested_at, accepted_at,
       CAST(floor(epoch(accepted_at)) - floor(epoch(requested_at)) AS BIGINT) AS wait_seconds
FROM (SELECT ride_id, min(event_time) FILTER (WHERE event_type = 'REQUESTED') AS requested_at,
             min(event_time) FILTER (WHERE event_type = 'ACCEPTED') AS accepted_at
      FROM dedup_events WHERE ride_id IS NOT NULL GROUP BY ride_id)
WHERE requested_at IS NOT NULL AND accepted_at IS NOT NULL""",
    "reassigned_rides": _with("dedup_events", "clean_rides") + """
SELECT a.ride_id, a.drivers, a.first_driver, a.last_driver, r.driver_id AS carried_driver
FROM (
    SELECT ride_id, count(DISTINCT driver_id) AS drivers,
           first(driver_id ORDER BY event_time ASC, driver_id ASC)
               FILTER (WHERE event_time IS NOT NULL) AS first_driver,
           first(driver_id ORDER BY event_time DESC, driver_id DESC)
               FILTER (WHERE event_time IS NOT NULL) AS last_driver
    FROM dedup_events
    WHERE event_type = 'ACCEPTED' AND ride_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ride_id HAVING count(DISTINCT driver_id) >= 2) a
LEFT JOIN clean_rides r USING (ride_id)""",
    "ride_anomalies": _with("clean_rides", "clean_users", "clean_drivers", "clean_vehicles") + """
SELECT * FROM (
    SELECT ride_id,
           start_time IS NULL AS no_request,
           coalesce(end_time < start_time, false) AS ends_before_start,
           status = 'COMPLETED' AND fare IS NULL AS completed_without_fare,
           driver_id IS NULL AS no_driver,
           user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM clean_users) AS unknown_user,
           driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM clean_drivers) AS unknown_driver,
           vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM clean_vehicles) AS unknown_vehicle
    FROM clean_rides)
WHERE no_request OR ends_before_start OR completed_without_fare OR no_driver
   OR unknown_user OR unknown_driver OR unknown_vehicle""",
    "event_type_profile": """
SELECT event_type, count(*) AS rows, upper(event_type) AS normalised,
       coalesce(upper(event_type) IN ('REQUESTED', 'ACCEPTED', 'COMPLETED', 'CANCELLED'), false) AS recognised
FROM ride_events GROUP BY event_type""",
    "sliding_demand_15min": _with("dedup_events") + """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 900000000) AS window_end, count(*) AS requests
FROM (
    SELECT (floor(epoch_us(event_time) / 300000000) * 300000000 - k * 300000000)::BIGINT AS s
    FROM dedup_events, range(3) t(k)
    WHERE event_type = 'REQUESTED' AND event_time IS NOT NULL)
GROUP BY s""",
    "concurrent_rides_peak": _with("fact_rides", pieces="""
    SELECT d AS day, greatest(pickup_time, CAST(d AS TIMESTAMP)) AS f,
           least(drop_time, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS t
    FROM (SELECT pickup_time, drop_time,
                 unnest(generate_series(CAST(pickup_time AS DATE),
                                        CAST(drop_time - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS d
          FROM fact_rides
          WHERE pickup_time IS NOT NULL AND drop_time IS NOT NULL AND drop_time > pickup_time)""") + """
SELECT CAST(p.day AS DATE) AS day, max(n) AS peak_concurrent FROM (
    SELECT a.day, a.f, count(*) AS n FROM (SELECT DISTINCT day, f FROM pieces) a JOIN pieces b
      ON a.day = b.day AND b.f <= a.f AND a.f < b.t
    GROUP BY a.day, a.f) p
GROUP BY 1""",
    "vehicle_type_mix": _with("fact_rides_typed") + """
SELECT vehicle_type, count(*) AS rides, count(*) FILTER (WHERE ride_status = 'COMPLETED') AS completed,
       coalesce(CAST(sum(CAST(fare AS DECIMAL(18,2))) FILTER (WHERE ride_status = 'COMPLETED') AS DECIMAL(18,2)),
                0) AS total_fare,
       avg(fare) FILTER (WHERE ride_status = 'COMPLETED') AS avg_fare
FROM fact_rides_typed GROUP BY vehicle_type""",
    "fare_outliers": _with("fact_rides_typed") + """
SELECT d.ride_id, d.vehicle_type, d.fare, m.type_median
FROM (SELECT * FROM fact_rides_typed WHERE ride_status = 'COMPLETED' AND fare IS NOT NULL) d
JOIN (SELECT vehicle_type, median(fare) AS type_median FROM fact_rides_typed
      WHERE ride_status = 'COMPLETED' AND fare IS NOT NULL GROUP BY vehicle_type) m
  ON d.vehicle_type IS NOT DISTINCT FROM m.vehicle_type
WHERE d.fare > 3 * m.type_median""",
    "daily_rides_calendar": _with("fact_rides", "dim_date") + """
SELECT c.date, c.date_sk, c.is_weekend, coalesce(r.rides, 0) AS rides, coalesce(r.completed, 0) AS completed
FROM dim_date c LEFT JOIN (
    SELECT pickup_date, count(*) AS rides, count(*) FILTER (WHERE ride_status = 'COMPLETED') AS completed
    FROM fact_rides WHERE pickup_date IS NOT NULL GROUP BY 1) r ON r.pickup_date = c.date
WHERE c.date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'""",
    "weekend_vs_weekday": _with("fact_rides", "dim_date") + """
SELECT c.is_weekend, count(*) AS rides, count(*) FILTER (WHERE f.ride_status = 'COMPLETED') AS completed,
       CAST(sum(CAST(f.fare AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_fare,
       count(DISTINCT f.pickup_date) AS active_days, count(*) / count(DISTINCT f.pickup_date) AS rides_per_day
FROM fact_rides f JOIN dim_date c ON f.pickup_date = c.date GROUP BY c.is_weekend""",
    "revenue_rollup_calendar": _with("completed_fact_rides", "dim_date") + """
SELECT CASE grouping(c.year, c.quarter, c.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       c.year, c.quarter, c.month, count(*) AS rides,
       coalesce(CAST(sum(CAST(f.fare AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS revenue
FROM completed_fact_rides f JOIN dim_date c ON f.pickup_date = c.date
GROUP BY ROLLUP (c.year, c.quarter, c.month)""",
    "driver_daily_earnings": _with("completed_fact_rides") + """
SELECT driver_id, pickup_date, count(*) AS completed_rides,
       coalesce(CAST(sum(CAST(fare AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS fare_total,
       coalesce(sum(ride_duration_in_min) FILTER (WHERE ride_duration_in_min >= 0), 0) AS minutes_driven
FROM completed_fact_rides GROUP BY driver_id, pickup_date""",
    "driver_monthly_top10": _with("completed_fact_rides") + """
SELECT month, driver_id, completed_rides, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY month ORDER BY completed_rides DESC) AS rk FROM (
        SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, driver_id, count(*) AS completed_rides
        FROM completed_fact_rides GROUP BY ALL))
WHERE rk <= 10""",
    "driver_vehicle_mismatch": _with("clean_rides", "clean_drivers") + """
SELECT r.ride_id, r.driver_id, r.vehicle_id AS ride_vehicle_id, d.vehicle_id AS driver_vehicle_id
FROM clean_rides r JOIN clean_drivers d ON r.driver_id = d.driver_id
WHERE r.vehicle_id IS NOT NULL AND (d.vehicle_id IS NULL OR r.vehicle_id <> d.vehicle_id)""",
}
