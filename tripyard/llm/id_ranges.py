"""Ranges of ids that hold about equally many rows, however the ids are spread."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLED_PER_RANGE = 50


def range_number(rows: DataFrame, column: str, rows_per_range: int) -> Column:
    """Number of the range that a row's id (a long) falls into, growing with the id; null ids come before all others.

    Boundaries come from about 50 ids per range, sampled by their hash. So the
    same ids always give the same ranges, and neither clustered nor hashed ids,
    nor a few far from the rest, make uneven ones. Equal ids share a range.
    Only the sampled ids pass through the driver.
    """
    count = rows.count()
    ranges = max(1, -(-count // rows_per_range))
    one_of = max(1, count // (ranges * _SAMPLED_PER_RANGE))
    picked = F.col(column).isNotNull() & (F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(one_of)) == 0)
    sampled = sorted(row[0] for row in rows.where(picked).select(column).distinct().collect()) if ranges > 1 else []
    bounds = sorted({sampled[len(sampled) * n // ranges] for n in range(1, ranges)}) if sampled else []
    if not bounds:
        return F.when(F.col(column).isNull(), -1).otherwise(0).cast("long")
    # Found in two steps, so that a row is compared with few of the boundaries.
    size = math.isqrt(len(bounds)) + 1
    groups = [bounds[low : low + size] for low in range(0, len(bounds), size)]
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    reached = lambda values: F.size(F.filter(values, lambda bound: bound <= F.col(column)))
    group = reached(longs(g[0] for g in groups))
    inside = reached(F.element_at(F.array(*map(longs, groups)), F.greatest(group, F.lit(1))))
    return F.when(F.col(column).isNull(), -1).when(group == 0, 0).otherwise((group - 1) * size + inside).cast("long")
