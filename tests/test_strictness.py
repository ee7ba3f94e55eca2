"""Texts, amounts and event types that are almost right."""

import datetime

from pyspark.sql import functions as F
from tripyard.functions.times import parse_instant
from tripyard.plans.rides import ride_funnel


def test_only_exact_time_texts_are_valid(spark):
    texts = ["2025-08-01T10:00:00Z", "2025-08-01T10:00:00.123+05:30", "2025-08-01t10:00:00Z", "+12025-08-01T10:00:00Z",
             "2025-08-01T10:00:00Z\n", "2025-08-01T10:00:00", " 2025-08-01T10:00:00Z", "2025-13-01T10:00:00Z"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r.i for r in df.where(parse_instant("t").isNotNull()).orderBy("i").collect()] == [0, 1]


def test_funnel_counts_zero_for_a_day_without_known_event_types(spark):
    events = spark.createDataFrame([("r1", None, datetime.datetime(2025, 8, 1, 12))], "ride_id string, event_type string, event_time timestamp")
    row = ride_funnel(events).first()
    assert (row.rides, row.requested, row.accepted, row.completed, row.cancelled) == (1, 0, 0, 0, 0)
    assert ride_funnel(events.where(F.lit(False))).count() == 0
