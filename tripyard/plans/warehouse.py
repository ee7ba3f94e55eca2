"""The warehouse over one landing folder: every clean, dimension and fact table
as a lazily built DataFrame, and the refresh that writes them all.

``Warehouse`` is what reports build on. Its dimensions are single loads of the
whole feed (keys by natural-key rank); ``refresh_warehouse`` instead merges
each cleaned batch into the stored dimension, so keys given on earlier runs
never move.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripyard.functions.times import local_date
from tripyard.operators.keys import stored_keys
from tripyard.plans import gold, gps, silver
from tripyard.plans.erasure import REQUESTS, without_erased
from tripyard.session import saved, side_by_side
from tripyard.sources.feeds import Feeds
from tripyard.sources.table_store import TableStore


class Warehouse:
    """Tables of one landing, built lazily from its feeds.

    With ``store`` set, tables already published there by ``refresh_warehouse``
    (clean tables, dimensions, calendar and facts) are read instead of being
    rebuilt, so reports run over the stored star schema.
    """

    def __init__(self, feeds: Feeds, tz: str = "UTC", store: TableStore | None = None):
        self.feeds = feeds
        self.spark = feeds.spark
        self.tz = tz
        self.store = store

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, tz: str = "UTC",
                    warehouse_root: str | None = None) -> "Warehouse":
        store = TableStore(spark, warehouse_root) if warehouse_root else None
        return cls(Feeds(spark, folder), tz, store)

    def _published_or(self, name: str, build) -> DataFrame:
        stored = self.store.read(name) if self.store is not None else None
        return stored if stored is not None else build()

    # silver
    @cached_property
    def clean_users(self) -> DataFrame:
        return self._published_or("clean_users", lambda: silver.clean_users(self.feeds.raw_users))

    @cached_property
    def clean_drivers(self) -> DataFrame:
        return self._published_or("clean_drivers", lambda: silver.clean_drivers(self.feeds.raw_drivers))

    @cached_property
    def clean_vehicles(self) -> DataFrame:
        return self._published_or("clean_vehicles", lambda: silver.clean_vehicles(self.feeds.raw_vehicles))

    @cached_property
    def events(self) -> DataFrame:
        """Deduplicated ride events (all event ids, null ride ids included)."""
        return silver.dedup_events(self.feeds.ride_events)

    @cached_property
    def ride_log(self) -> DataFrame:
        """Deduplicated events of rides: those that ``clean_rides`` folds."""
        return silver.dedup_events(silver.accepted(self.feeds.ride_events, silver.REJECT_RULES["ride_events"]))

    @cached_property
    def clean_rides(self) -> DataFrame:
        return self._published_or("clean_rides", lambda: silver.clean_rides(self.feeds.ride_events))

    @cached_property
    def clean_payments(self) -> DataFrame:
        return self._published_or("clean_payments", lambda: silver.clean_payments(self.feeds.raw_payments))

    @cached_property
    def rejected_rows(self) -> DataFrame:
        return silver.rejected_rows(self.feeds)

    # gold
    @cached_property
    def dim_users(self) -> DataFrame:
        return self._published_or("dim_users", lambda: gold.upsert_users(None, self.clean_users))

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return self._published_or("dim_drivers", lambda: gold.upsert_drivers(None, self.clean_drivers))

    @cached_property
    def dim_vehicles(self) -> DataFrame:
        return self._published_or("dim_vehicles", lambda: gold.upsert_vehicles(None, self.clean_vehicles))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._published_or("dim_date", lambda: gold.dim_date(self.spark))

    @cached_property
    def resolved_rides(self) -> DataFrame:
        return gold.resolve_rides(self.clean_rides, self.dim_users, self.dim_drivers, self.dim_vehicles)

    @cached_property
    def _published_rides(self) -> DataFrame | None:
        """The stored ride fact, its dates in this warehouse's time zone."""
        stored = self.store.read("fact_rides") if self.store is not None else None
        return None if stored is None else stored.withColumn("pickup_date", local_date("pickup_time", self.tz))

    @cached_property
    def fact_rides(self) -> DataFrame:
        if self._published_rides is not None:
            return self._published_rides
        return gold.fact_rides(self.resolved_rides, self.tz)

    @cached_property
    def report_rides(self) -> DataFrame:
        """The rides of the ride fact, for reports that show no surrogate key (none are given out for them)."""
        if self._published_rides is not None:
            return self._published_rides
        return gold.known_rides(self.clean_rides, self.clean_users, self.clean_drivers, self.clean_vehicles, self.tz)

    @cached_property
    def unmatched_rides(self) -> DataFrame:
        return gold.unmatched_rides(self.resolved_rides)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return self._published_or(
            "fact_payments", lambda: gold.fact_payments(self.clean_payments, self.fact_rides, self.tz)
        )

    @cached_property
    def unmatched_payments(self) -> DataFrame:
        return gold.unmatched_payments(self.clean_payments, self.report_rides, self.clean_rides)

    @cached_property
    def clean_pings(self) -> DataFrame:
        return gps.gps_clean_pings(self.feeds.gps_events)

    @cached_property
    def ride_distances(self) -> DataFrame:
        return gps.ride_distance_gps(self.clean_pings)

    @cached_property
    def completed_fact_rides(self) -> DataFrame:
        """Completed fact rides with a pickup date and the driver's natural key."""
        done = self.report_rides.where((F.col("ride_status") == "COMPLETED") & F.col("pickup_date").isNotNull())
        if "driver_id" in done.columns:
            return done
        return done.join(self.dim_drivers.select("driver_sk", "driver_id"), "driver_sk", "left")

    @cached_property
    def fact_rides_typed(self) -> DataFrame:
        """Fact rides with the type of the ride's own vehicle."""
        if "vehicle_type" in self.report_rides.columns:
            return self.report_rides
        return self.report_rides.join(self.dim_vehicles.select("vehicle_sk", "vehicle_type"), "vehicle_sk", "left")


# Tables written by a refresh, in dependency order.
REFRESH_TABLES = (
    "clean_users", "clean_drivers", "clean_vehicles", "clean_rides", "clean_payments",
    "dim_users", "dim_drivers", "dim_vehicles", "dim_date", "fact_rides", "fact_payments",
)
REFRESH_RESULT = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def refresh_warehouse(
    spark: SparkSession, feeds_folder: str | Feeds, warehouse_root: str, tz: str = "UTC"
) -> DataFrame:
    """Build all eleven tables from the raw feeds into ``warehouse_root``, in dependency order.

    ``feeds_folder`` is a Parquet landing folder or a ``Feeds`` (for JSON landings).

    The facts are partitioned by pickup and payment date, so date-bounded
    reports read only the dates they need. Each table is written as a new
    version and published only when complete
    (see ``TableStore``), so a refresh stopped at any moment leaves every table
    readable, and running it again finishes the job. Dimensions merge the new
    cleaned batch into their stored version and never lose a row, so each is the
    registry of its own keys. The facts are rebuilt, so their keys are kept in
    the tables ride_keys and payment_keys. No surrogate key ever moves, and a
    rerun on the same inputs changes nothing. Personal data of riders who had it
    erased (``tripyard.plans.erasure``) stays out. The rejects table and the
    unmatched-row reports are written beside the tables, as are broken lines of
    JSON feeds that keep them. Returns one row per
    table with its row count.
    """
    store = TableStore(spark, warehouse_root)
    feeds = feeds_folder if isinstance(feeds_folder, Feeds) else Feeds(spark, feeds_folder)
    wh = Warehouse(feeds, tz)
    counts: dict[str, int] = {}

    def publish(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        if partition_by:
            # Each task writes few date folders. Adaptive execution splits a busy date over several
            # tasks; unlike a range partitioning, this doesn't build the rows once more to sample them.
            clustered = df.hint("rebalance", F.col(partition_by))
            written = store.write(name, clustered, [partition_by]).select(*df.columns)
        else:
            written = store.write(name, df)
        if name in REFRESH_TABLES:
            counts[name] = written.count()
        return written

    def level(*builds: tuple) -> list[DataFrame]:
        """Build and publish independent tables from a thread each; Spark runs their jobs side by side."""
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            # Threads inherit the caller's job group, so cancelling it stops the whole refresh.
            futures = [pool.submit(inheritable_thread_target(spark)(lambda b=b: publish(b[0], b[1](), *b[2:])))
                       for b in builds]
            return [f.result() for f in futures]

    if feeds.keep_broken_lines:
        publish("broken_lines", feeds.broken_lines(silver.REJECT_RULES))
    _, users, drivers, vehicles, rides, payments = level(
        ("rejected_rows", lambda: wh.rejected_rows),
        ("clean_users", lambda: without_erased(wh.clean_users, store.read(REQUESTS))),
        ("clean_drivers", lambda: wh.clean_drivers),
        ("clean_vehicles", lambda: wh.clean_vehicles),
        ("clean_rides", lambda: wh.clean_rides),
        ("clean_payments", lambda: wh.clean_payments),
    )
    dim_users, dim_drivers, dim_vehicles, _ = level(
        ("dim_users", lambda: gold.upsert_users(store.read("dim_users"), users)),
        ("dim_drivers", lambda: gold.upsert_drivers(store.read("dim_drivers"), drivers)),
        ("dim_vehicles", lambda: gold.upsert_vehicles(store.read("dim_vehicles"), vehicles)),
        ("dim_date", lambda: gold.dim_date(spark)),
    )
    resolved = saved(gold.resolve_rides(rides, dim_users, dim_drivers, dim_vehicles, stored=True), "resolved-rides")
    matched = gold.matched_rides(resolved)
    matched_payments = payments.join(matched.select("ride_id"), "ride_id", "left_semi")
    ride_keys, payment_keys = side_by_side(
        spark,
        lambda: stored_keys(store, "ride_keys", matched, ["ride_id"], "ride_sk"),
        lambda: stored_keys(store, "payment_keys", matched_payments, ["ride_id", "payment_id"], "payment_sk"),
    )
    fact_rides, _ = level(
        ("fact_rides", lambda: gold.fact_rides(resolved, tz, ride_keys), "pickup_date"),
        ("unmatched_rides", lambda: gold.unmatched_rides(resolved)),
    )
    level(
        ("fact_payments", lambda: gold.fact_payments(payments, fact_rides, tz, payment_keys), "paid_date"),
        ("unmatched_payments", lambda: gold.unmatched_payments(payments, fact_rides, rides)),
    )

    return spark.createDataFrame([(t, counts[t]) for t in REFRESH_TABLES], REFRESH_RESULT)
