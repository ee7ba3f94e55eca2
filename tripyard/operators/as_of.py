"""Attach to each row the version of an entity that was in force at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import MICROS_PER_DAY
from tripyard.operators.sequences import carry_forward, time_bucket


def attach_as_of(
    rows: DataFrame, versions: DataFrame, key: str, row_time: str, version_time: str, name: str
) -> DataFrame:
    """Add struct ``name``: the row of ``versions`` with the same ``key`` and the latest
    ``version_time`` at or before ``row_time``; null where there is none.

    Rows and versions of an entity form one timeline, cut into days, along which
    the latest version is carried forward. An entity with very many rows is thus
    spread over many tasks, and no row ever meets more than one version.
    ``row_time`` must not be null; a null key has no versions.
    """
    version_fields = [version_time, *[c for c in versions.columns if c not in (key, version_time)]]
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(key).alias("__key"), F.lit(None).cast("long").alias("__alone"), F.col(version_time).alias("__time"),
        F.lit(False).alias("__is_row"), F.struct(*version_fields).alias("__version"),
    )
    # Rows without a key get a timeline each, so that they do not pile up in one.
    asked = rows.select(
        F.col(key).alias("__key"), F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).alias("__alone"),
        F.col(row_time).alias("__time"), F.lit(True).alias("__is_row"), F.struct(*rows.columns).alias("__row"),
    )
    timeline = known.unionByName(asked, allowMissingColumns=True)
    carried = carry_forward(
        timeline, ["__key", "__alone"], ["__time", "__is_row"], time_bucket("__time", MICROS_PER_DAY), "__version", name
    )
    return carried.where("__is_row").select("__row.*", name)
