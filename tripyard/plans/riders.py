"""Rider reports: lifetime value, cohorts, repeat usage, activity and linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.money import money_sum
from tripyard.functions.text import COMPLETED, email_key, phone_key
from tripyard.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, local_date, month_start
from tripyard.operators.components import connected_components
from tripyard.operators.keys import number_rows
from tripyard.operators.ranking import top_k_with_ties
from tripyard.operators.sequences import next_later
from tripyard.plans.sql_parts import with_tables as _with
from tripyard.session import saved

REPEAT_WINDOW_SECONDS = 604_800


def _completed(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == F.lit(COMPLETED))


def rider_lifetime_summary(clean_rides: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Per rider id seen on rides: rides, completions, spend, first and last start, and whether known."""
    done = F.col("status") == F.lit(COMPLETED)
    per_rider = clean_rides.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(done, 1)).alias("completed"),
        money_sum(F.when(done, F.col("fare"))).alias("total_fare"),
        F.min("start_time").alias("first_ride_at"),
        F.max("start_time").alias("last_ride_at"),
    )
    known = clean_users.select("user_id", F.lit(True).alias("__known"))
    return per_rider.join(known, "user_id", "left").select(
        "user_id", "rides", "completed", "total_fare", "first_ride_at", "last_ride_at",
        F.coalesce("__known", F.lit(False)).alias("known"),
    )


def rider_monthly_cohorts(clean_rides: DataFrame, tz: str = "UTC") -> DataFrame:
    """Riders of each first-ride month active k months later, with the cohort size."""
    rides = clean_rides.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "user_id", month_start(local_date("start_time", tz)).alias("month")
    )
    active = rides.distinct()
    cohort = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    counts = (
        active.join(cohort, "user_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "user_id")
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("riders"))
    )
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("riders").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "riders", "cohort_size")


def repeat_rides_within_7_days(clean_rides: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per start month: rides, those followed by the same rider's next ride within seven days, and the share."""
    rides = clean_rides.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "user_id", "start_time", F.unix_micros("start_time").alias("__t")
    )
    with_next = next_later(rides, ["user_id"], "__t", MICROS_PER_DAY, "__next")
    followed = F.col("__next").isNotNull() & (
        F.col("__next") - F.col("__t") <= F.lit(REPEAT_WINDOW_SECONDS * MICROS_PER_SECOND)
    )
    return with_next.groupBy(month_start(local_date("start_time", tz)).alias("month")).agg(
        F.count(F.lit(1)).alias("rides"), F.count(F.when(followed, 1)).alias("followed")
    ).withColumn("share", F.col("followed") / F.col("rides"))


def monthly_active_riders(clean_rides: DataFrame, tz: str = "UTC") -> DataFrame:
    """Exact distinct riders with a completed ride, and completed rides, per start month."""
    done = _completed(clean_rides).where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    return done.groupBy(month_start(local_date("start_time", tz)).alias("month")).agg(
        F.countDistinct("user_id").alias("active_riders"), F.count(F.lit(1)).alias("completed_rides")
    )


def top_riders(clean_rides: DataFrame, k: int = 20) -> DataFrame:
    """Riders with the most completed rides; everyone tied at rank ``k`` is included."""
    per_rider = _completed(clean_rides).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("completed_rides")
    )
    return top_k_with_ties(per_rider, [], [F.col("completed_rides").desc()], k)


def rider_driver_pairs(clean_rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Rider-driver pairs with at least ``min_rides`` completed rides together."""
    done = _completed(clean_rides).where(F.col("user_id").isNotNull() & F.col("driver_id").isNotNull())
    return done.groupBy("user_id", "driver_id").agg(
        F.count(F.lit(1)).alias("rides"), money_sum("fare").alias("total_fare")
    ).where(F.col("rides") >= min_rides)


def duplicate_accounts(clean_users: DataFrame) -> DataFrame:
    """Riders linked (transitively) by a shared phone number or e-mail, in groups of two or more."""
    phones = clean_users.select("user_id", F.concat(F.lit("phone:"), phone_key("phone")).alias("link"))
    emails = clean_users.select("user_id", F.concat(F.lit("email:"), email_key("email")).alias("link"))
    edges = phones.unionByName(emails).where(F.col("link").isNotNull())
    shared = edges.groupBy("link").agg(F.countDistinct("user_id").alias("__members")).where(F.col("__members") >= 2)
    linked_edges = edges.join(shared.select("link"), "link", "left_semi")
    labels = connected_components(linked_edges, "user_id", "link")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").where(F.col("group_size") >= 2).select(
        "user_id", F.col("component").alias("group_id"), "group_size"
    )


def _fifth(riders: DataFrame, total: int, value: Column) -> Column:
    """1 + the whole part of 5 * (riders with a smaller ``value``) / ``total``.

    The k-th step is passed where at least k fifths of the riders are smaller,
    which is the same as lying above one value of the sorted column. Those four
    values are all that leaves the cluster.
    """
    steps = [-(-k * total // 5) for k in range(1, 5)]
    places = number_rows(riders.select(value.alias("value"), "user_id"), [F.col("value"), F.col("user_id")], "place")
    bounds = {r.place: r.value for r in places.where(F.col("place").isin(steps)).select("place", "value").collect()}
    return F.lit(1) + sum((value > F.lit(bounds[step])).cast("int") for step in steps)


def rider_segments(clean_rides: DataFrame) -> DataFrame:
    """Riders with completed rides, scored one to five among themselves by last ride, rides and spend."""
    riders = saved(
        _completed(clean_rides).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.max("end_time").alias("last_ride_at"), F.count(F.lit(1)).alias("rides"), money_sum("fare").alias("spend"),
        ),
        "riders",
    )
    total = riders.count()

    def score(value: Column) -> Column:
        return (_fifth(riders, total, value) if total else F.lit(1)).cast("int")

    return riders.select(
        "user_id", "last_ride_at", "rides", "spend",
        score(F.unix_micros("last_ride_at")).alias("recency_score"), score(F.col("rides")).alias("frequency_score"),
        score(F.col("spend")).alias("spend_score"),
    )


# Reference SQL -------------------------------------------------------------------------

REFERENCE_SQL = {
    "rider_segments": _with("clean_rides") + """
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_ride_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY rides) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM (SELECT user_id, max(end_time) AS last_ride_at, count(*) AS rides,
             coalesce(CAST(sum(CAST(fare AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS spend
      FROM clean_rides WHERE status = 'COMPLETED' AND user_id IS NOT NULL GROUP BY user_id)""",
    "rider_lifetime_summary": _with("clean_rides", "clean_users") + """
SELECT user_id, count(*) AS rides, count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       coalesce(CAST(sum(CAST(fare AS DECIMAL(18,2))) FILTER (WHERE status = 'COMPLETED') AS DECIMAL(18,2)), 0)
           AS total_fare,
       min(start_time) AS first_ride_at, max(start_time) AS last_ride_at,
       user_id IN (SELECT user_id FROM clean_users) AS known
FROM clean_rides WHERE user_id IS NOT NULL GROUP BY user_id""",
    "rider_monthly_cohorts": _with("clean_rides") + """
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS riders, max(s.n) AS cohort_size
FROM (SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month
      FROM clean_rides WHERE user_id IS NOT NULL AND start_time IS NOT NULL) a
JOIN (SELECT user_id, CAST(date_trunc('month', min(start_time)) AS DATE) AS cohort_month
      FROM clean_rides WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY user_id) c USING (user_id)
JOIN (SELECT cohort_month, count(*) AS n FROM (
          SELECT user_id, CAST(date_trunc('month', min(start_time)) AS DATE) AS cohort_month
          FROM clean_rides WHERE user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY user_id)
      GROUP BY cohort_month) s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2""",
    "repeat_rides_within_7_days": _with("clean_rides") + """
SELECT CAST(date_trunc('month', r.start_time) AS DATE) AS month, count(*) AS rides,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM clean_rides o
           WHERE o.user_id = r.user_id AND o.ride_id <> r.ride_id AND o.start_time > r.start_time
             AND o.start_time <= r.start_time + INTERVAL 604800 SECOND)) AS followed,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM clean_rides o
           WHERE o.user_id = r.user_id AND o.ride_id <> r.ride_id AND o.start_time > r.start_time
             AND o.start_time <= r.start_time + INTERVAL 604800 SECOND)) / count(*) AS share
FROM clean_rides r WHERE r.user_id IS NOT NULL AND r.start_time IS NOT NULL GROUP BY 1""",
    "monthly_active_riders": _with("clean_rides") + """
SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, count(DISTINCT user_id) AS active_riders,
       count(*) AS completed_rides
FROM clean_rides
WHERE status = 'COMPLETED' AND user_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1""",
    "top_riders": _with("clean_rides") + """
SELECT user_id, completed_rides, CAST(rk AS INTEGER) AS rank FROM (
    SELECT user_id, count(*) AS completed_rides, rank() OVER (ORDER BY count(*) DESC) AS rk
    FROM clean_rides WHERE status = 'COMPLETED' AND user_id IS NOT NULL GROUP BY user_id)
WHERE rk <= 20""",
    "duplicate_accounts": _with("clean_users", links="""
        SELECT user_id, 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') AS link FROM clean_users
        WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''
        UNION ALL
        SELECT user_id, 'email:' || lower(trim(email)) FROM clean_users WHERE lower(trim(email)) <> ''""",
        adjacent="""
        SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM links a JOIN links b ON a.link = b.link""") + """,
reach AS (
    SELECT u, v FROM adjacent
    UNION
    SELECT r.u, a.v FROM reach r JOIN adjacent a ON r.v = a.u
), grouped AS (
    SELECT u AS user_id, min(v) AS group_id FROM reach GROUP BY u
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
QUALIFY count(*) OVER (PARTITION BY group_id) >= 2""",
    "rider_driver_pairs": _with("clean_rides") + """
SELECT user_id, driver_id, count(*) AS rides,
       coalesce(CAST(sum(CAST(fare AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS total_fare
FROM clean_rides WHERE status = 'COMPLETED' AND user_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY user_id, driver_id HAVING count(*) >= 3""",
}
