"""Resolve a fact's natural keys to dimension surrogate keys.

Each dimension is left-joined once; a row whose keys all resolve stays in the
fact, the others are reported with one flag per missing dimension. Keeping and
reporting come from the same joined rows, so every input row is in exactly one
of the two. Join strategy is left to Spark: adaptive execution broadcasts a
dimension when its measured size is under the broadcast threshold and splits a
skewed fact partition otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.keys import has_at_most
from tripyard.session import saved


@dataclass(frozen=True)
class Lookup:
    dimension: DataFrame
    natural_key: str
    surrogate_key: str
    fact_key: str | None = None
    # Fact keys may be heavily skewed (one key holding a large share of the rows).
    skewed: bool = False

    @property
    def fk(self) -> str:
        return self.fact_key or self.natural_key


def attach_keys(fact: DataFrame, lookups: Sequence[Lookup], stored: bool = False) -> DataFrame:
    """Left-join every dimension, adding its surrogate key (null when unresolved).

    ``stored`` tells that ``fact`` is read from a stored table. It is not saved again
    for a skewed lookup that comes first.
    """
    out = fact
    for lk in lookups:
        dim = lk.dimension.select(
            F.col(lk.natural_key).alias(f"__nk_{lk.surrogate_key}"), F.col(lk.surrogate_key)
        )
        if lk.skewed:
            out = skew_safe_left_join(
                out, dim, lk.fk, f"__nk_{lk.surrogate_key}", stored=stored and out is fact)
        else:
            out = out.join(dim, F.col(lk.fk) == F.col(f"__nk_{lk.surrogate_key}"), "left")
        out = out.drop(f"__nk_{lk.surrogate_key}")
    return out


# Largest number of rows a lookup table may have to be broadcast after a size check.
BROADCAST_ROW_LIMIT = 100_000

# A fact key holding at least this share of the fact's rows counts as hot.
HOT_KEY_SHARE = 0.01
SALTS = 64


def skew_safe_left_join(
    fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
    broadcast_rows: int | None = None, hot_share: float = HOT_KEY_SHARE, salts: int = SALTS,
    stored: bool = False,
) -> DataFrame:
    """``fact LEFT JOIN lookup ON fact_key = lookup_key`` for a many-to-one lookup, safe under key skew.

    A lookup whose row count is checked to be small is broadcast. Otherwise the
    hot fact keys (each holding at least ``hot_share`` of the fact's rows, so
    at most ``1 / hot_share`` of them) are found with a map-side-combined
    count; their fact rows are spread over ``salts`` salt values by a hash of
    the row, and only their lookup rows are replicated once per salt, so no
    join task receives a whole hot key. Other keys join with salt 0. The fact
    is read three times, so it is saved first unless it is ``stored`` already.
    """
    limit = BROADCAST_ROW_LIMIT if broadcast_rows is None else broadcast_rows
    if has_at_most(lookup, limit):
        return fact.join(F.broadcast(lookup), F.col(fact_key) == F.col(lookup_key), "left")
    if not stored:
        fact = saved(fact, "skewed-rows")
    total = fact.count()
    hot = (
        fact.where(F.col(fact_key).isNotNull())
        .groupBy(F.col(fact_key).alias("__hot_key"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") >= F.lit(hot_share * total))
        .select("__hot_key", F.lit(True).alias("__is_hot"))
    )
    hot = F.broadcast(hot)  # at most 1 / hot_share rows
    salted_fact = fact.join(hot, F.col(fact_key) == F.col("__hot_key"), "left").withColumn(
        "__salt",
        F.when(F.col("__is_hot"), F.pmod(F.xxhash64(*fact.columns), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    ).drop("__hot_key", "__is_hot")
    salted_lookup = lookup.join(hot, F.col(lookup_key) == F.col("__hot_key"), "left").select(
        *lookup.columns,
        F.explode(
            F.when(F.col("__is_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ).alias("__lookup_salt"),
    )
    joined = salted_fact.join(
        salted_lookup,
        (F.col(fact_key) == F.col(lookup_key)) & (F.col("__salt") == F.col("__lookup_salt")),
        "left",
    )
    return joined.drop("__salt", "__lookup_salt")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    For lookups keyed by a low-cardinality value (a vehicle type, a day), a
    shuffle join would send each key's fact rows to one task; broadcasting
    avoids that, and the row count is checked first so nothing unbounded is
    ever broadcast. Above the limit the join is left to adaptive execution.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
