"""Sketch-based estimates and sampling: bounded memory per group at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.text import COMPLETED
from tripyard.functions.times import local_date, local_hour
from tripyard.operators.sampling import sample_within_groups

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1/accuracy of the count.
PERCENTILE_ACCURACY = 10_000


def approx_daily_active_riders(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Estimated distinct riders per UTC day of event time (HyperLogLog++)."""
    seen = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return seen.groupBy(local_date("event_time", tz).alias("day")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("riders")
    )


def approx_duration_percentiles(fact_rides_typed: DataFrame) -> DataFrame:
    """Per vehicle type: completed rides and sketch estimates of p50, p90 and p99 duration."""
    d = F.col("ride_duration_in_min")
    done = fact_rides_typed.where((F.col("ride_status") == COMPLETED) & d.isNotNull() & (d >= 0))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return done.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("rides"), q.alias("__q")).select(
        "vehicle_type", "rides", F.col("__q")[0].cast("double").alias("p50"),
        F.col("__q")[1].cast("double").alias("p90"), F.col("__q")[2].cast("double").alias("p99"),
    )


def approx_wait_percentiles_hourly(acceptance_wait: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per UTC hour of request: rides and sketch estimates of p50 and p90 wait (non-negative waits)."""
    waits = acceptance_wait.where(F.col("wait_seconds") >= 0)
    q = F.percentile_approx("wait_seconds", [0.5, 0.9], PERCENTILE_ACCURACY)
    return waits.groupBy(local_hour("requested_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"), q.alias("__q")
    ).select("hour", "rides", F.col("__q")[0].cast("double").alias("p50"), F.col("__q")[1].cast("double").alias("p90"))


def heavy_hitter_riders(ride_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Riders generating at least ``share`` of all ride-event rows (repeats included).

    Counts are exact: a grouped count is combined map-side, so even a rider
    holding a third of all rows costs one partial count per map task.
    """
    rows = ride_events.where(F.col("user_id").isNotNull())
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = rows.count()
    return counts.where(F.col("events") >= F.lit(share * total))


def sample_rides_by_day(fact_rides: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of fact rides per pickup day, at least one per day, reproducible by seed."""
    dated = fact_rides.where(F.col("pickup_date").isNotNull())
    return sample_within_groups(dated, "pickup_date", "ride_id", fraction, seed).select(*fact_rides.columns)
