"""Erasing the personal data of riders who ask for it.

An upsert never clears a value, and the feeds may go on delivering it. So the
requests are kept in a table of their own, which every later load respects,
and the stored rider tables are rewritten without the erased values. Keys,
ratings and everything about rides stay, so figures do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.star import broadcast_if_small
from tripyard.sources.table_store import TableStore

REQUESTS = "erasure_requests"
PERSONAL_COLUMNS = ("name", "phone", "email")
# Tables of the warehouse that hold these columns, the rider stream's state included.
RIDER_TABLES = ("clean_users", "dim_users", "user_versions")


def without_erased(riders: DataFrame, requests: DataFrame | None) -> DataFrame:
    """``riders`` with the personal columns of those in ``requests`` set to null."""
    if requests is None:
        return riders
    erased = requests.select("user_id", F.lit(True).alias("__erased"))
    marked = riders.join(broadcast_if_small(erased), "user_id", "left")
    return marked.select(*(
        F.when(F.col("__erased").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in riders.columns))


def _still_stored(riders: DataFrame, requests: DataFrame) -> bool:
    """Whether a rider in ``requests`` still has a personal value."""
    filled = F.coalesce(*PERSONAL_COLUMNS).isNotNull()
    return not riders.where(filled).join(broadcast_if_small(requests.select("user_id")), "user_id", "left_semi").isEmpty()


def erase_riders(spark: SparkSession, warehouse_root: str, user_ids: DataFrame) -> list[str]:
    """Erase name, phone and email of the riders in ``user_ids`` (column user_id) from the stored tables.

    The requests are saved first, so an erasure stopped midway is finished by
    calling this again, and no load in between brings a value back. Riders that
    the warehouse doesn't know yet are remembered too; null ids are ignored.
    Asking again for the same riders changes nothing.

    Older versions of the tables that this application wrote are deleted.
    Versions of earlier runs are never deleted by this library: their folders
    are returned, for the owner of the storage to delete.
    """
    store = TableStore(spark, warehouse_root)
    asked = user_ids.select("user_id").where("user_id is not null").distinct()
    requests = store.read(REQUESTS)
    if requests is None:
        requests = store.write(REQUESTS, asked)
    else:
        added = asked.join(requests, "user_id", "left_anti")
        if not added.isEmpty():
            requests = store.write(REQUESTS, requests.unionByName(added))
    remaining = []
    for name in RIDER_TABLES:
        stored = store.read(name)
        if stored is None:
            continue
        if _still_stored(stored, requests):
            store.write(name, without_erased(stored, requests))
        remaining += store.delete_older_versions(name)
    return remaining
