"""Per-entity event sequences: neighbouring events and gap-based sessions.

Each entity's timeline is split into time buckets so that an entity holding a
large share of all rows (a corporate rider account, a ride or driver with an
unusually long trace) is spread over many tasks instead of one. Inside a
bucket the usual window functions apply; what crosses a bucket boundary (the
previous bucket's last row, the next bucket's first value, the session open at
a bucket's start) comes from a small table with one row per entity and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.times import MICROS_PER_HOUR


def _join_buckets(rows: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-(group, bucket) table back to the rows; null group keys match each other,
    as they share a window partition."""
    renamed = per_bucket.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                                *[c for c in per_bucket.columns if c not in keys])
    cond = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])


def time_bucket(ts: Column | str, width_micros: int = MICROS_PER_HOUR) -> Column:
    """Bucket number of an instant: epoch microseconds divided by ``width_micros``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(width_micros))


def next_later(
    df: DataFrame, group_cols: Sequence[str], order_col: str, bucket_width: int, name: str
) -> DataFrame:
    """Add ``name``: the smallest ``order_col`` in the same group strictly greater than the row's.

    ``order_col`` is an integer (for example epoch microseconds); rows with a
    null group or order value get null.
    """
    bucket = "__bucket"
    x = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_width)))
    # Latest first, so that later rows have already passed and one running minimum serves all rows.
    later_in_bucket = (
        Window.partitionBy(*group_cols, bucket).orderBy(F.desc(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    )
    x = x.withColumn("__next_in_bucket", F.min(order_col).over(later_in_bucket))
    later_buckets = Window.partitionBy(*group_cols).orderBy(F.desc(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        x.groupBy(*group_cols, bucket)
        .agg(F.min(order_col).alias("__bucket_first"))
        .withColumn("__next_bucket_first", F.min("__bucket_first").over(later_buckets))
        .drop("__bucket_first")
    )
    joined = _join_buckets(x, firsts, [*group_cols, bucket])
    return joined.withColumn(name, F.coalesce("__next_in_bucket", "__next_bucket_first")).drop(
        bucket, "__next_in_bucket", "__next_bucket_first"
    )


def previous_in_sequence(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket: Column,
    carry_cols: Sequence[str], prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><c>`` for each of ``carry_cols``: its value on the row just before, in
    ``order_cols`` order within the group (null for the group's first row).

    ``order_cols`` must be total within a group, and ``bucket`` must not
    decrease along that order (for example ``time_bucket`` of the first order
    column).
    """
    b = "__seq_bucket"
    x = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    x = x.withColumn("__seq_first", F.row_number().over(in_bucket) == 1)
    for c in carry_cols:
        x = x.withColumn(f"{prefix}{c}", F.lag(c).over(in_bucket))
    fields = [*order_cols, *[c for c in carry_cols if c not in order_cols]]
    lasts = x.groupBy(*group_cols, b).agg(F.max(F.struct(*fields)).alias("__seq_last"))
    earlier = Window.partitionBy(*group_cols).orderBy(b)
    carried = lasts.select(*group_cols, b, F.lag("__seq_last").over(earlier).alias("__seq_before"))
    joined = _join_buckets(x, carried, [*group_cols, b])
    for c in carry_cols:
        joined = joined.withColumn(
            f"{prefix}{c}",
            F.when(F.col("__seq_first"), F.col(f"__seq_before.{c}")).otherwise(F.col(f"{prefix}{c}")),
        )
    return joined.drop(b, "__seq_first", "__seq_before")


def position_in_sequence(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket: Column, name: str
) -> DataFrame:
    """Add ``name``: the number of rows before this one in ``order_cols`` order within the group.

    Counted inside the row's bucket, plus the sizes of the group's earlier
    buckets; ``bucket`` must not decrease along the order.
    """
    b = "__pos_bucket"
    x = df.withColumn(b, bucket)
    in_bucket = Window.partitionBy(*group_cols, b).orderBy(*order_cols)
    x = x.withColumn("__pos_in_bucket", F.row_number().over(in_bucket) - F.lit(1))
    earlier = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        x.groupBy(*group_cols, b)
        .agg(F.count(F.lit(1)).alias("__bucket_rows"))
        .select(*group_cols, b, F.coalesce(F.sum("__bucket_rows").over(earlier), F.lit(0)).alias("__before"))
    )
    return _join_buckets(x, before, [*group_cols, b]).withColumn(
        name, (F.col("__before") + F.col("__pos_in_bucket")).cast("long")
    ).drop(b, "__pos_in_bucket", "__before")


def carry_forward(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket: Column, marker_col: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the latest non-null ``marker_col`` at or before the row in ``order_cols`` order.

    Markers must not decrease along the order (for example the start time of
    the segment that a row opens), so "latest" is a running maximum: inside
    the row's bucket, else carried from the group's earlier buckets.
    """
    b = "__carry_bucket"
    x = df.withColumn(b, bucket)
    so_far = Window.partitionBy(*group_cols, b).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("__open", F.max(marker_col).over(so_far))
    earlier = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        x.groupBy(*group_cols, b)
        .agg(F.max(marker_col).alias("__bucket_max"))
        .select(*group_cols, b, F.max("__bucket_max").over(earlier).alias("__carried"))
    )
    return _join_buckets(x, carried, [*group_cols, b]).withColumn(name, F.coalesce("__open", "__carried")).drop(
        b, "__open", "__carried"
    )


def sessionize(
    df: DataFrame, group_cols: Sequence[str], time_col: str, tie_cols: Sequence[str], max_gap_seconds: int,
    name: str = "session_start", bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add ``name``: the time of the first event of the row's session.

    Within a group ordered by ``time_col`` (then ``tie_cols``), a new session
    starts at the first event and wherever an event follows the previous one
    by more than ``max_gap_seconds``.
    """
    order = [time_col, *tie_cols]
    bucket = time_bucket(time_col, bucket_micros)
    with_prev = previous_in_sequence(df, group_cols, order, bucket, [time_col], prefix="__prev_")
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"__prev_{time_col}"))
    starts = with_prev.withColumn(
        "__start", F.when(gap.isNull() | (gap > F.lit(max_gap_seconds * 1_000_000)), F.col(time_col))
    )
    return carry_forward(starts, group_cols, order, bucket, "__start", name).drop(f"__prev_{time_col}", "__start")
