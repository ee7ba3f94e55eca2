"""Type-1 slowly changing dimension upsert with stable surrogate keys.

Per key and attribute a non-null incoming value wins, otherwise the stored one
stays; stored keys absent from the batch stay unchanged; new keys are numbered
after the stored maximum in natural-key order. An upsert cannot clear a value
or delete a row, and applying the same batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.keys import has_at_most, max_key, number_rows
from tripyard.operators.star import BROADCAST_ROW_LIMIT


def initial_load(incoming: DataFrame, key: str, attributes: Sequence[str], sk: str) -> DataFrame:
    """The first version of a dimension: keys by natural-key rank from 1."""
    return number_rows(incoming.select(key, *attributes), [F.col(key).asc()], sk)


def upsert_type1(
    stored: DataFrame | None, incoming: DataFrame, key: str, attributes: Sequence[str], sk: str,
    small_batch_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Merge ``incoming`` (one row per ``key``) into ``stored`` (None: no dimension yet).

    A batch of at most ``small_batch_rows`` keys (the usual daily increment)
    leaves the stored rows of other keys in place: they pass through an
    anti-join against the broadcast batch keys, so the stored dimension is not
    shuffled, and only touched keys go through the merge. A larger batch is
    merged with one full outer join on the key.
    """
    if stored is None:
        return initial_load(incoming, key, attributes, sk)
    current = stored.select(key, *attributes, sk)
    inc = incoming.select(key, *[F.col(a).alias(f"__in_{a}") for a in attributes])
    candidates, untouched = current, None
    if has_at_most(inc, small_batch_rows):
        batch_keys = F.broadcast(inc.select(key))
        untouched = current.join(batch_keys, key, "left_anti")
        candidates = current.join(batch_keys, key, "left_semi")
    merged = candidates.join(inc, key, "full_outer").select(
        key,
        *[F.coalesce(F.col(f"__in_{a}"), F.col(a)).alias(a) for a in attributes],
        sk,
    )
    known = merged.where(F.col(sk).isNotNull())
    if untouched is not None:
        known = untouched.unionByName(known)
    fresh = number_rows(
        merged.where(F.col(sk).isNull()).drop(sk), [F.col(key).asc()], sk, start_after=max_key(current, sk)
    )
    return known.unionByName(fresh)


def changed_attributes(before: DataFrame, after: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Per key present in both, a boolean ``<attr>_changed`` per attribute (null-safe)."""
    b = before.select(key, *[F.col(a).alias(f"__old_{a}") for a in attributes])
    joined = b.join(after.select(key, *attributes), key, "inner")
    return joined.select(
        key, *[(~F.col(f"__old_{a}").eqNullSafe(F.col(a))).alias(f"{a}_changed") for a in attributes]
    )
