"""Reproducible Bernoulli sampling within groups.

Each row draws a uniform number from a hash of its key and the seed, so the
draw does not depend on partitioning or task retries and the same seed always
gives the same rows. A group that would get no row keeps its row with the
smallest draw, found by a per-group aggregate (combined map-side, so a large
group does not land in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def uniform_draw(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the 64-bit hash of ``key`` and ``seed``."""
    return (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit(_MASK)) / F.lit(float(1 << 53)))


def sample_within_groups(df: DataFrame, group_col: str, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Rows drawn with probability ``fraction``; every group keeps at least one row."""
    draw = "__draw"
    scored = df.withColumn(draw, uniform_draw(F.col(key_col), seed))
    best = (
        scored.groupBy(group_col)
        .agg(F.min(F.struct(F.col(draw), F.col(key_col))).alias("__best"))
        .where(F.col("__best." + draw) >= F.lit(fraction))
        .select(F.col("__best." + key_col).alias("__fallback_key"))
    )
    fallback = scored.join(best, scored[key_col] == best["__fallback_key"], "left_semi")
    return scored.where(F.col(draw) < F.lit(fraction)).unionByName(fallback).drop(draw)
