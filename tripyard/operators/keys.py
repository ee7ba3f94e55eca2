"""Surrogate keys that are dense, ordered and never change once given.

A key is the rank of its natural key in code-point order, from 1, or for keys
added later, the previous maximum plus their rank among the new keys. A global
``row_number()`` would pull every row through one task, so numbering is done
in parallel: range-partition on the order, sort inside each partition, take
each row's position inside its partition, and add the number of rows in all
lower partitions. Range boundaries are sampled, so the partitioned rows are
checkpointed once and both the positions and the partition sizes are read from
that one copy. The offsets table has one row per partition, which bounds what
is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import materialize
from tripyard.sources.table_store import TableStore

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str, start_after: int = 0
) -> DataFrame:
    """Add column ``name`` = ``start_after`` + 1-based position of the row under ``order``.

    ``order`` must be total over the rows (for example a unique natural key),
    so the numbering is deterministic.
    """
    cols = df.columns
    part = F.spark_partition_id()
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    positioned = materialize(
        ranged.select(
            *cols,
            part.alias("__part"),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _PARTITION_SHIFT)).alias("__pos"),
        )
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        positioned.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"))
    )
    return positioned.join(F.broadcast(offsets), "__part").select(
        *cols, (F.lit(start_after) + F.col("__before") + F.col("__pos") + F.lit(1)).cast("long").alias(name)
    )


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads no more than ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def max_key(df: DataFrame, sk: str) -> int:
    """Largest surrogate key in use, 0 for an empty table."""
    value = df.agg(F.max(sk)).first()[0]
    return int(value) if value is not None else 0


def register_keys(
    registry: DataFrame | None, keys: DataFrame, key_cols: Sequence[str], sk: str,
    order: Sequence[Column] | None = None, small_batch_rows: int = 100_000,
) -> DataFrame:
    """Append-only registry from natural key to surrogate key.

    Natural keys of ``keys`` not yet in ``registry`` are numbered after the
    registry's maximum in ``order`` (default: the key columns ascending, nulls
    last). Returns the new rows only; the caller appends them. A batch of at
    most ``small_batch_rows`` keys is checked against the registry through a
    broadcast of its keys, so a large registry is scanned but not shuffled.
    Null is a key value like any other.
    """
    order = list(order) if order is not None else [F.col(c).asc_nulls_last() for c in key_cols]
    distinct_keys = keys.select(*key_cols).distinct()
    if registry is None:
        return number_rows(distinct_keys, order, sk)
    known = registry.select(*(F.col(c).alias(f"__known_{c}") for c in key_cols))
    same_key = reduce(and_, (F.col(c).eqNullSafe(F.col(f"__known_{c}")) for c in key_cols))
    if has_at_most(distinct_keys, small_batch_rows):
        # Only registry rows for the batch's keys are looked at; the registry is not shuffled.
        known = known.join(F.broadcast(distinct_keys), same_key, "left_semi")
    fresh = distinct_keys.join(known, same_key, "left_anti")
    return number_rows(fresh, order, sk, start_after=max_key(registry, sk))


def stored_keys(store: TableStore, name: str, rows: DataFrame, key_cols: Sequence[str], sk: str) -> DataFrame:
    """The key registry kept as table ``name``, with keys for all of ``rows``.

    Natural keys seen for the first time are added and published before this
    returns, so whatever is built from the keys next can be stopped and built
    again with the same ones. Keys stay in the registry when their row goes.
    """
    registry = store.read(name)
    added = register_keys(registry, rows, key_cols, sk)
    if registry is None:
        return store.write(name, added)
    return registry if added.isEmpty() else store.write(name, registry.unionByName(added))
