"""Keep one row per key under a total order.

Every "newest version", "earliest delivery" and "latest payment" rule of the
warehouse is this one operator with a different order. It is written as
``row_number() == 1`` over a window so that Spark plans a partial
``WindowGroupLimit`` before the shuffle: each map task already keeps only its
best row per key, so a key holding a large share of the rows (a corporate
rider account, say) sends at most one row per map task to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending order on ``cols``, nulls last (code-point order for text)."""
    return [F.col(c).asc_nulls_last() for c in cols]


def keep_one_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep, for each combination of ``keys``, the first row under ``order``.

    ``order`` must end in enough tie-break columns to be total within a key;
    then the result does not depend on row order or partitioning.
    """
    rank = "__keep_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
