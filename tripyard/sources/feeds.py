"""Declared schemas of the six raw feeds, and reads against them.

Every column is nullable and ids are text. A landing folder holds one
``<feed>.parquet`` per feed; reading through the declared schema fixes column
names and types instead of inferring them, so a batch without, say, any fare
still has a ``fare`` column.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L = StringType(), DoubleType(), LongType()

RIDE_EVENTS = _schema(
    ("event_id", S), ("event_type", S), ("ride_id", S), ("user_id", S), ("vehicle_id", S),
    ("driver_id", S), ("fare", D), ("timestamp", S), ("source", S),
)
RAW_PAYMENTS = _schema(
    ("payment_id", S), ("ride_id", S), ("amount", D), ("payment_mode", S),
    ("payment_status", S), ("paid_at", S),
)
GPS_EVENTS = _schema(
    ("gps_event_id", S), ("ride_id", S), ("driver_id", S), ("latitude", D), ("longitude", D),
    ("event_time", S),
)
RAW_USERS = _schema(
    ("user_id", S), ("name", S), ("phone", S), ("email", S), ("rating", D),
    ("created_at", S), ("updated_at", S),
)
RAW_DRIVERS = _schema(
    ("driver_id", S), ("name", S), ("phone", S), ("rating", D), ("status", S),
    ("vehicle_id", S), ("created_at", S), ("updated_at", S),
)
RAW_VEHICLES = _schema(
    ("vehicle_id", S), ("vehicle_type", S), ("plate_number", S), ("capacity", L),
)

FEED_SCHEMAS: dict[str, StructType] = {
    "ride_events": RIDE_EVENTS,
    "raw_payments": RAW_PAYMENTS,
    "gps_events": GPS_EVENTS,
    "raw_users": RAW_USERS,
    "raw_drivers": RAW_DRIVERS,
    "raw_vehicles": RAW_VEHICLES,
}

# Columns holding times as text, per feed.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "ride_events": ("timestamp",),
    "raw_payments": ("paid_at",),
    "gps_events": ("event_time",),
    "raw_users": ("created_at", "updated_at"),
    "raw_drivers": ("created_at", "updated_at"),
}


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the feed's declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Feeds:
    """The raw feeds of one landing, read lazily with their declared schemas.

    ``fmt="parquet"``: ``<folder>/<feed>.parquet`` per feed. ``fmt="json"``:
    JSON files (arrays, lone objects or JSON Lines) under ``<folder>/<feed>/``,
    or under the folder that ``json_folders`` names for a feed. Broken JSON
    fails the load; with ``keep_broken_lines`` broken lines of JSON Lines files
    are left out of the feeds and listed by ``broken_lines`` instead.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    json_folders: dict[str, str] = field(default_factory=dict)
    keep_broken_lines: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.fmt == "json":
                self._cache[name] = self._read_json(name)
            elif self.fmt == "parquet":
                self._cache[name] = read_feed(self.spark, self.folder, name)
            else:
                raise ValueError(f"unknown feed format {self.fmt!r}")
        return self._cache[name]

    def _read_json(self, name: str) -> DataFrame:
        from tripyard.sources.json_feeds import read_json_feed

        if self.keep_broken_lines:
            return self._recovered(name).where("broken_line is null").select(*FEED_SCHEMAS[name].names)
        return read_json_feed(self.spark, self._json_folder(name), FEED_SCHEMAS[name])

    def _json_folder(self, name: str) -> str:
        return self.json_folders.get(name, f"{self.folder.rstrip('/')}/{name}")

    def _recovered(self, name: str) -> DataFrame:
        from tripyard.sources.json_recovery import recover_json_feed

        return recover_json_feed(self.spark, self._json_folder(name), FEED_SCHEMAS[name])

    def broken_lines(self, names: Iterable[str]) -> DataFrame:
        """Broken lines of the feeds ``names``: feed, file and the text of the line."""
        parts = [
            self._recovered(name).where("broken_line is not null").select(F.lit(name).alias("feed"), "file", "broken_line")
            for name in names]
        return reduce(DataFrame.unionByName, parts)

    @property
    def ride_events(self) -> DataFrame:
        return self["ride_events"]

    @property
    def raw_payments(self) -> DataFrame:
        return self["raw_payments"]

    @property
    def gps_events(self) -> DataFrame:
        return self["gps_events"]

    @property
    def raw_users(self) -> DataFrame:
        return self["raw_users"]

    @property
    def raw_drivers(self) -> DataFrame:
        return self["raw_drivers"]

    @property
    def raw_vehicles(self) -> DataFrame:
        return self["raw_vehicles"]
