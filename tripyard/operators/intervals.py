"""Peak number of overlapping intervals per day.

Each half-open interval [start, end) is cut at UTC midnights into one piece
per day it touches. Every piece contributes +1 at its start and -1 at its end;
the count at an instant is the running sum with ends ordered before starts at
equal times. The running sum is a distributed prefix sum: events are grouped
by (day, minute bucket), summed inside each bucket, and each bucket's offset is
the sum of earlier buckets of its day, taken from a table of at most 1,441
rows per day. So no single day's or hour's events pass through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.times import MICROS_PER_DAY, local_date

MICROS_PER_MINUTE = 60_000_000


def peak_overlap_per_day(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """(day, peak_concurrent) for intervals with end > start, days in UTC."""
    s = F.unix_micros(F.col(start_col))
    e = F.unix_micros(F.col(end_col))
    first_day = local_date(F.col(start_col))
    last_day = F.date_from_unix_date(F.floor((e - F.lit(1)) / F.lit(MICROS_PER_DAY)).cast("int"))
    pieces = (
        df.where(F.col(start_col).isNotNull() & F.col(end_col).isNotNull() & (F.col(end_col) > F.col(start_col)))
        .select(s.alias("__s"), e.alias("__e"), F.explode(F.sequence(first_day, last_day)).alias("day"))
        .withColumn("__day0", F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY))
        .select(
            "day", "__day0",
            F.greatest("__s", "__day0").alias("__from"),
            F.least("__e", F.col("__day0") + F.lit(MICROS_PER_DAY)).alias("__to"),
        )
    )
    events = pieces.select(
        "day", "__day0",
        F.explode(F.array(
            F.struct(F.col("__from").alias("t"), F.lit(1).alias("delta")),
            F.struct(F.col("__to").alias("t"), F.lit(-1).alias("delta")),
        )).alias("ev"),
    ).select("day", F.col("ev.t").alias("t"), F.col("ev.delta").alias("delta"),
             F.floor((F.col("ev.t") - F.col("__day0")) / F.lit(MICROS_PER_MINUTE)).alias("bucket"))
    in_bucket = Window.partitionBy("day", "bucket").orderBy("t", "delta").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        events.withColumn("running", F.sum("delta").over(in_bucket))
        .groupBy("day", "bucket")
        .agg(F.sum("delta").alias("net"), F.max("running").alias("peak_in_bucket"))
    )
    earlier = Window.partitionBy("day").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (
        buckets.withColumn("offset", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
        .groupBy("day")
        .agg(F.max(F.col("offset") + F.col("peak_in_bucket")).cast("long").alias("peak_concurrent"))
    )
