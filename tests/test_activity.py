"""Riders per range of days, from stored daily summaries."""

import datetime

from tests.oracle import duckdb_rows
from tripyard import jobs
from tripyard.plans.sql_parts import with_tables


def days_of_riders(folder):
    seen = duckdb_rows(with_tables("dedup_events") + """
        SELECT DISTINCT CAST(event_time AS DATE) AS day, user_id FROM dedup_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL""", folder)
    out = {}
    for day, user in zip(seen["day"], seen["user_id"]):
        out.setdefault(day.date(), set()).add(user)
    return out


def riders_between(days, first, last):
    return len(set().union(*(users for day, users in days.items() if first <= day <= last)))


def test_rolling_riders_are_within_five_percent_on_every_day(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        days = days_of_riders(folder)
        got = {r.day: r for r in jobs.rolling_active_riders(spark, folder).collect()}
        assert got.keys() == days.keys()
        for day, row in got.items():
            for back, estimate in ((6, row.riders_7d), (27, row.riders_28d)):
                exact = riders_between(days, day - datetime.timedelta(days=back), day)
                assert abs(estimate - exact) <= 0.05 * exact
