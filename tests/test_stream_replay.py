"""Streams stopped between writing their state and publishing the result, then replayed."""

import os

import pytest

from tripyard.sources.feeds import GPS_EVENTS, RIDE_EVENTS
from tripyard.streaming import jobs


def _append(spark, folder, schema, rows):
    names = schema.names
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def _stop_and_replay(monkeypatch, maintain, stream, root, checkpoint, table):
    publish = jobs.publish

    def stopped(store, name, df):
        if name == table:
            raise RuntimeError("stopped before publishing")
        return publish(store, name, df)

    monkeypatch.setattr(jobs, "publish", stopped)
    with pytest.raises(Exception, match="stopped before publishing"):
        maintain(stream, root, checkpoint)
    monkeypatch.setattr(jobs, "publish", publish)
    return maintain(stream, root, checkpoint)


@pytest.mark.parametrize("table", ["clean_rides", "demand_windows"])
def test_an_event_that_moves_is_counted_once_after_a_replay(spark, scratch_dir, monkeypatch, table):
    """Made-up events: the earlier copy of e1 arrives last and names another ride and hour."""
    maintain = {"clean_rides": jobs.maintain_clean_rides, "demand_windows": jobs.maintain_demand_windows}[table]
    folder, root, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "tables", "checkpoint"))
    event = {"event_id": "e1", "event_type": "REQUESTED"}
    _append(spark, folder, RIDE_EVENTS, [event | {"ride_id": "r1", "timestamp": "2025-08-01T10:10:00Z"}])
    stream = spark.readStream.schema(RIDE_EVENTS).parquet(folder)
    maintain(stream, root, checkpoint)
    _append(spark, folder, RIDE_EVENTS, [event | {"ride_id": "r2", "timestamp": "2025-08-01T08:10:00Z"}])
    rows = _stop_and_replay(monkeypatch, maintain, stream, root, checkpoint, table).collect()
    if table == "clean_rides":
        assert [r.ride_id for r in rows] == ["r2"]
    else:
        assert [r.requests for r in rows] == [1]


def test_a_ping_that_moves_to_another_driver_leaves_the_first(spark, scratch_dir, monkeypatch):
    folder, root, checkpoint = (os.path.join(scratch_dir, d) for d in ("in", "tables", "checkpoint"))
    ping = {"gps_event_id": "g1", "ride_id": "r1", "latitude": 12.5, "longitude": 77.5}
    _append(spark, folder, GPS_EVENTS, [ping | {"driver_id": "d1", "event_time": "2025-08-01T10:10:00Z"}])
    stream = spark.readStream.schema(GPS_EVENTS).parquet(folder)
    jobs.maintain_driver_positions(stream, root, checkpoint)
    _append(spark, folder, GPS_EVENTS, [ping | {"driver_id": "d2", "event_time": "2025-08-01T08:10:00Z"}])
    rows = _stop_and_replay(monkeypatch, jobs.maintain_driver_positions, stream, root, checkpoint, "driver_positions").collect()
    assert [r.driver_id for r in rows] == ["d2"]


def test_stored_events_are_not_ranked_again(spark):
    """The stored copies are unique by event id, so publishing them takes no second pass over all events."""
    state = spark.createDataFrame([], RIDE_EVENTS).selectExpr("*", "cast(null as timestamp) as __t")
    plan = jobs._dedup_view(state)._jdf.queryExecution().toString()
    assert "Window" not in plan and "Exchange" not in plan
