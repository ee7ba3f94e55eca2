"""The streaming maintenance jobs.

Each ``maintain_*`` function takes a streaming DataFrame of raw feed rows
(with the feed's declared schema), a warehouse folder and a checkpoint folder,
runs until the available input is consumed, and returns the maintained table
as a DataFrame read back from the warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.text import REQUESTED, category
from tripyard.functions.times import parse_instant
from tripyard.operators.dedup import ascending
from tripyard.operators.keys import register_keys
from tripyard.operators.star import broadcast_if_small
from tripyard.plans import gps, silver
from tripyard.plans.erasure import REQUESTS, without_erased
from tripyard.session import discard, saved
from tripyard.sources.table_store import TableStore
from tripyard.streaming.maintained import merge_keep_one, publish, run_available, touched_keys, write_rejects


def _event_order() -> list:
    return [F.col("__t").asc_nulls_last(), *ascending(silver.EVENT_COLUMNS)]


def _with_event_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("__t", parse_instant("timestamp"))


def _dedup_view(state: DataFrame) -> DataFrame:
    """The ``dedup_ride_events`` columns from stored winning raw copies, one per event id."""
    return state.select(
        "event_id", category("event_type").alias("event_type"), "ride_id", "user_id", "vehicle_id", "driver_id", "fare",
        F.col("__t").alias("event_time"), "source")


def maintain_event_dedup(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Unique ride events by event id; the earliest valid copy wins even when it arrives last."""
    store = TableStore(stream.sparkSession, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = _with_event_time(batch.where(F.col("event_id").isNotNull()))
        state = merge_keep_one(store, "event_copies", fresh, ["event_id"], _event_order())
        publish(store, "dedup_ride_events", _dedup_view(state))

    run_available(stream, checkpoint, on_batch)
    return store.read("dedup_ride_events")


def maintain_clean_rides(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """The cleaned ride table, refolding only the rides that a micro-batch touches."""
    store = TableStore(stream.sparkSession, root)
    rule = silver.REJECT_RULES["ride_events"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_rejects(store, batch_id, silver.rejects(batch, "ride_events", rule))
        fresh = saved(_with_event_time(silver.accepted(batch, rule)), "micro-batch")
        # Rides that gain an event, and rides whose stored copy of an event may be replaced.
        previous = store.read("ride_event_copies")
        touched = fresh.select("ride_id")
        if previous is not None:
            fresh_ids = broadcast_if_small(fresh.select("event_id").distinct())
            touched = touched.unionByName(previous.join(fresh_ids, "event_id", "left_semi").select("ride_id"))
        touched = touched_keys(store, "touched_rides", f"{checkpoint}#{batch_id}", touched)
        state = merge_keep_one(store, "ride_event_copies", fresh, ["event_id"], _event_order())
        refolded = silver.fold_rides(_dedup_view(state.join(touched, "ride_id", "left_semi")))
        stored = store.read("clean_rides")
        kept = stored.join(touched, "ride_id", "left_anti") if stored is not None else None
        publish(store, "clean_rides", refolded if kept is None else kept.unionByName(refolded))
        discard(fresh)

    run_available(stream, checkpoint, on_batch)
    return store.read("clean_rides")


def maintain_demand_windows(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Requests per UTC hour of event time over deduplicated events; late events update their hour.

    Only the hours a micro-batch touches are recounted: hours of its events and
    hours of stored copies that one of its events may replace.
    """
    store = TableStore(stream.sparkSession, root)
    hour = hour_of("__t")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = saved(_with_event_time(batch.where(F.col("event_id").isNotNull())), "micro-batch")
        previous = store.read("event_copies")
        hours = fresh.select(hour.alias("window_start"))
        if previous is not None:
            fresh_ids = broadcast_if_small(fresh.select("event_id").distinct())
            replaced = previous.join(fresh_ids, "event_id", "left_semi")
            hours = hours.unionByName(replaced.select(hour.alias("window_start")))
        hours = hours.where(F.col("window_start").isNotNull())
        touched = touched_keys(store, "touched_hours", f"{checkpoint}#{batch_id}", hours)
        state = merge_keep_one(store, "event_copies", fresh, ["event_id"], _event_order())
        events = _dedup_view(state.where(F.col("__t").isNotNull())).withColumn("window_start", hour_of("event_time"))
        requests = events.where(F.col("event_type") == REQUESTED).join(touched, "window_start", "left_semi")
        recounted = requests.groupBy("window_start").agg(F.count(F.lit(1)).alias("requests")).select(
            "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "requests"
        )
        stored = store.read("demand_windows")
        kept = stored.join(touched, "window_start", "left_anti") if stored is not None else None
        publish(store, "demand_windows", recounted if kept is None else kept.unionByName(recounted))
        discard(fresh)

    run_available(stream, checkpoint, on_batch)
    return store.read("demand_windows")


def hour_of(col: str):
    """Start of the UTC hour holding ``col`` (epoch-aligned, independent of the session time zone)."""
    return F.window(col, "1 hour").start


def _payment_order() -> list:
    return [
        F.col("__paid").desc_nulls_last(),
        *ascending(["payment_id", "amount", "payment_mode", "payment_status", "paid_at"]),
    ]


def maintain_latest_payments(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """The newest attempt per ride (``clean_payments``), whatever order attempts arrive in."""
    store = TableStore(stream.sparkSession, root)
    rule = silver.REJECT_RULES["raw_payments"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_rejects(store, batch_id, silver.rejects(batch, "raw_payments", rule))
        fresh = silver.accepted(batch, rule).withColumn("__paid", parse_instant("paid_at"))
        state = merge_keep_one(store, "payment_attempts", fresh, ["ride_id"], _payment_order())
        publish(store, "clean_payments", state.select(
            "payment_id", "ride_id", "amount", "payment_mode", "payment_status", F.col("__paid").alias("paid_at")
        ))

    run_available(stream, checkpoint, on_batch)
    return store.read("clean_payments")


def _ping_order() -> list:
    return [F.col("__t").asc(), *ascending(["ride_id", "driver_id", "latitude", "longitude", "event_time"])]


def maintain_driver_positions(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Every driver's latest validated GPS position, even when older pings arrive last.

    Only drivers a micro-batch touches are recomputed: drivers of its pings and
    of stored ping copies that one of its pings may replace.
    """
    store = TableStore(stream.sparkSession, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        valid = saved(gps.validated_pings(batch), "micro-batch")
        previous = store.read("ping_copies")
        drivers = valid.select("driver_id")
        if previous is not None:
            fresh_ids = broadcast_if_small(valid.select("gps_event_id").distinct())
            drivers = drivers.unionByName(previous.join(fresh_ids, "gps_event_id", "left_semi").select("driver_id"))
        drivers = drivers.where(F.col("driver_id").isNotNull())
        touched = touched_keys(store, "touched_drivers", f"{checkpoint}#{batch_id}", drivers)
        state = merge_keep_one(store, "ping_copies", valid, ["gps_event_id"], _ping_order())
        pings = state.join(touched, "driver_id", "left_semi").select(
            "gps_event_id", "ride_id", "driver_id", "latitude", "longitude", F.col("__t").alias("event_time")
        )
        recomputed = gps.driver_last_known_position(pings)
        stored = store.read("driver_positions")
        kept = stored.join(touched, "driver_id", "left_anti") if stored is not None else None
        publish(store, "driver_positions", recomputed if kept is None else kept.unionByName(recomputed))
        discard(valid)

    run_available(stream, checkpoint, on_batch)
    return store.read("driver_positions")


def _user_order() -> list:
    return [
        F.col("__version").desc_nulls_last(),
        *ascending(["name", "phone", "email", "rating", "created_at", "updated_at"]),
    ]


def maintain_user_dimension(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Rider dimension from a stream of record versions; new riders get permanent keys.

    The state keeps each rider's winning raw version (with its version time),
    so a stale version arriving late never overwrites a newer one. Surrogate
    keys live in an append-only registry: riders not yet registered are
    numbered after its maximum in user_id order.
    """
    store = TableStore(stream.sparkSession, root)
    rule = silver.REJECT_RULES["raw_users"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_rejects(store, batch_id, silver.rejects(batch, "raw_users", rule))
        fresh = silver.accepted(batch, rule).withColumn("__version", parse_instant("updated_at"))
        fresh = without_erased(fresh, store.read(REQUESTS))
        state = merge_keep_one(store, "user_versions", fresh, ["user_id"], _user_order())
        registry = store.read("user_keys")
        added = register_keys(registry, fresh, ["user_id"], "user_sk")
        registry = publish(store, "user_keys", added if registry is None else registry.unionByName(added))
        dim = state.select(
            "user_id", "name", "email", "phone", "rating", parse_instant("created_at").alias("created_at")
        ).join(registry, "user_id")
        publish(store, "dim_users", dim)

    run_available(stream, checkpoint, on_batch)
    return store.read("dim_users")
