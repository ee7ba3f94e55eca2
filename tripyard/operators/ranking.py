"""Top-k per group with ties at the boundary included.

Written as ``rank() <= k`` (or ``row_number() <= k`` for a strict order) so
that Spark plans a partial ``WindowGroupLimit`` before the shuffle: each map
task keeps only its own top k (ties included) per group, which bounds what
any one group sends to its reducer, even without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead in ``order``) within the group is at most ``k``."""
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows per group under a total ``order``, numbered 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
