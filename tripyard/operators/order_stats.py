"""Exact order statistics per group without gathering a group into one task.

Rows are numbered in one distributed sort over (group, value, tie-break)
(see ``number_rows``); a row's rank inside its group is its global number
minus the group's first number plus one, and the median is read off the one
or two middle ranks. A percentile aggregate would instead buffer every value
of a group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.keys import number_rows


def group_median(df: DataFrame, group_col: str, value_col: str, tie_col: str, name: str) -> DataFrame:
    """(group_col, name): the median of non-null ``value_col`` per group (mean of the two middle values
    for an even count). A null group is a group of its own."""
    values = df.where(F.col(value_col).isNotNull()).select(group_col, value_col, tie_col)
    numbered = number_rows(
        values,
        [F.col(group_col).asc_nulls_last(), F.col(value_col).asc(), F.col(tie_col).asc_nulls_last()],
        "__n",
    )
    bounds = numbered.groupBy(F.col(group_col).alias("__group")).agg(
        F.min("__n").alias("__first"), F.count(F.lit(1)).alias("__count")
    )
    ranked = numbered.join(bounds, F.col(group_col).eqNullSafe(F.col("__group"))).select(
        group_col, value_col,
        (F.col("__n") - F.col("__first") + F.lit(1)).alias("__rank"), "__count",
    )
    lower = F.floor((F.col("__count") + F.lit(1)) / F.lit(2))
    upper = F.floor(F.col("__count") / F.lit(2)) + F.lit(1)
    middle = ranked.where((F.col("__rank") == lower) | (F.col("__rank") == upper))
    return middle.groupBy(group_col).agg(F.avg(value_col).alias(name))
