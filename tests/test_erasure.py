"""Erased personal data stays out of every stored version, and figures stay as they were."""

import os

from tripyard.plans.erasure import REQUESTS, erase_riders
from tripyard.plans.warehouse import refresh_warehouse
from tripyard.sources.feeds import RAW_USERS
from tripyard.sources.table_store import TableStore
from tripyard.streaming.jobs import maintain_user_dimension


def stored_values(spark, root, table):
    """(user_id, has a personal value) over all versions in the folder."""
    versions = [f"{root}/{table}/{v}" for v in os.listdir(f"{root}/{table}") if not v.startswith(".") and not v.endswith("json")]
    rows = [r for v in versions for r in spark.read.parquet(v).selectExpr("user_id", "coalesce(name, phone, email) is not null p").collect()]
    return {r.user_id for r in rows if r.p}


def test_no_version_holds_an_erased_value_after_a_second_load(spark, sf0001, scratch_dir):
    store = TableStore(spark, scratch_dir)
    refresh_warehouse(spark, sf0001, scratch_dir)
    facts = {name: sorted(store.read(name).collect()) for name in ("fact_rides", "fact_payments")}
    before = {r.user_id: r for r in store.read("dim_users").collect()}
    asked = spark.createDataFrame([(u,) for u in before if u.endswith("7")] + [(None,), ("usr_unknown",), ("usr_unknown",)], "user_id string")
    erased = {r.user_id for r in asked.collect()} - {None}

    assert erase_riders(spark, scratch_dir, asked) == []
    refresh_warehouse(spark, sf0001, scratch_dir)
    for table in ("clean_users", "dim_users"):
        assert stored_values(spark, scratch_dir, table) == {u for u, r in before.items() if r.name or r.phone or r.email} - erased
    for user, row in {r.user_id: r for r in store.read("dim_users").collect()}.items():
        expected = before[user].asDict()
        if user in erased:
            expected.update(name=None, phone=None, email=None)
        assert row.asDict() == expected
    assert {name: sorted(store.read(name).collect()) for name in facts} == facts

    paths = [store.current_path(t) for t in (REQUESTS, "clean_users", "dim_users")]
    erase_riders(spark, scratch_dir, asked)
    assert paths == [store.current_path(t) for t in (REQUESTS, "clean_users", "dim_users")]
    assert store.read(REQUESTS).count() == len(erased)


def test_versions_of_other_runs_are_reported_not_deleted(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, scratch_dir)
    users = spark.createDataFrame([("usr_1", "Ana")], "user_id string, name string").selectExpr("*", "'+999' phone", "'a@example.com' email")
    store.write("clean_users", users)
    monkeypatch.setattr(TableStore, "_process_versions", set())
    assert erase_riders(spark, scratch_dir, users) == [f"{scratch_dir}/clean_users/v000001"]
    assert store.read("clean_users").first().name is None and os.path.exists(f"{scratch_dir}/clean_users/v000001")


def test_stream_of_rider_records_respects_requests(spark, scratch_dir):
    """Made-up riders."""
    rows = [("usr_1", "Ana", "+999", None, 4.0, None, None), ("usr_2", "Ben", "+998", None, 4.5, None, None)]
    spark.createDataFrame(rows, RAW_USERS).write.parquet(f"{scratch_dir}/in")
    root = f"{scratch_dir}/tables"
    erase_riders(spark, root, spark.createDataFrame([("usr_1",)], "user_id string"))
    stream = spark.readStream.schema(RAW_USERS).parquet(f"{scratch_dir}/in")
    found = maintain_user_dimension(stream, root, f"{scratch_dir}/checkpoint").collect()
    assert sorted((r.user_id, r.name, r.rating) for r in found) == [("usr_1", None, 4.0), ("usr_2", "Ben", 4.5)]
