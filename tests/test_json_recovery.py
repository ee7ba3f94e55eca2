"""Feed files with broken lines. All records are made up, and broken on purpose."""

import gzip
import os

import pytest

from tripyard.plans.warehouse import refresh_warehouse
from tripyard.sources.feeds import RIDE_EVENTS, Feeds
from tripyard.sources.json_feeds import read_json_feed
from tripyard.sources.json_recovery import load_with_quarantine, recover_json_feed
from tripyard.sources.table_store import TableStore

INTACT = ['{"event_id":"a","fare":1.5}', '{}', '{"other":1,"event_id":"b"}', '{"event_id":"c","source":"} x, [1]"}', '{"event_id":"é"} ', '{"fare":"NaN"}']
BROKEN = [
    '{"event_id":"a","fare":1.5', '{"event_id":"a"} x', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}]',
    '{"event_id":"a"}}', '[{"event_id":"a"}]', "null", "12", '"x"', '{"event_id":"a","fare":"abc"}', '{"event_id":"a",}', '{"event_id":tru}', "  {  x", "\x00", '{"event_id":"a\tb"}',
]


def write(path, lines, end="\n", pack=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if pack else open)(path, "wb") as file:
        file.write(end.join(lines).encode())


def test_intact_records_are_kept_and_broken_lines_set_aside(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    write(f"{folder}/a.jsonl", [*BROKEN[:6], *INTACT])
    write(f"{folder}/b/b.json", [*INTACT, "", "  ", *BROKEN, ""], "\r\n")
    write(f"{folder}/c.json.gz", ["﻿" + INTACT[0], *BROKEN], pack=True)
    store = TableStore(spark, f"{scratch_dir}/tables")
    rows = load_with_quarantine(spark, folder, RIDE_EVENTS, store, "broken_ride_events").collect()
    assert rows[0].__fields__ == [*RIDE_EVENTS.names, "broken_line"]
    broken = sorted(r.broken_line for r in rows if r.broken_line is not None)
    assert broken == sorted(BROKEN[:6] + BROKEN * 2)
    assert all(v is None for r in rows if r.broken_line is not None for v in r[:-1])
    ids = sorted(str(r.event_id) for r in rows if r.broken_line is None)
    assert ids == sorted(["a", "None", "b", "c", "é", "None"] * 2 + ["a"])
    quarantine = store.read("broken_ride_events").collect()
    assert sorted(r.broken_line for r in quarantine) == broken and {r.file.split("/")[-1] for r in quarantine} == {"a.jsonl", "b.json", "c.json.gz"}


def test_files_that_are_one_document_are_read_whole(spark, scratch_dir):
    write(f"{scratch_dir}/a.json", ['[{"event_id":"a"},', '{"event_id":"b"}]'])
    write(f"{scratch_dir}/b.json", ["{", ' "event_id": "c"', "}"])
    write(f"{scratch_dir}/c.json", ['{"event_id":"d"}', '{"event_id'])
    rows = recover_json_feed(spark, scratch_dir, RIDE_EVENTS).collect()
    assert sorted((r.event_id or "", r.broken_line) for r in rows) == [("", '{"event_id'), ("a", None), ("b", None), ("c", None), ("d", None)]


@pytest.mark.parametrize("name, cut, message", [("a.json.gz", 20, "Unexpected end"), ("a.json", 0, "without a name that says so")])
def test_a_file_that_cannot_be_unpacked_stops_the_load(spark, scratch_dir, name, cut, message):
    write(f"{scratch_dir}/in/{name}", INTACT * 50, pack=True)
    content = open(f"{scratch_dir}/in/{name}", "rb").read()
    with open(f"{scratch_dir}/in/{name}", "wb") as file:
        file.write(content[: len(content) - cut])
    with pytest.raises(Exception, match=message):
        recover_json_feed(spark, f"{scratch_dir}/in", RIDE_EVENTS).collect()


def test_refresh_with_broken_lines(spark, scratch_dir):
    landing, root = f"{scratch_dir}/in", f"{scratch_dir}/tables"
    for feed in ("raw_drivers", "raw_vehicles", "raw_payments", "ride_events"):
        os.makedirs(f"{landing}/{feed}")
    write(f"{landing}/raw_users/a.jsonl", ['{"user_id":"usr_1","name":"Ana"}', '{"user_id":"usr_2","na'])
    refresh_warehouse(spark, Feeds(spark, landing, fmt="json", keep_broken_lines=True), root)
    store = TableStore(spark, root)
    assert [r.user_id for r in store.read("dim_users").collect()] == ["usr_1"]
    assert [(r.feed, r.broken_line) for r in store.read("broken_lines").collect()] == [("raw_users", '{"user_id":"usr_2","na')]


def test_no_task_gathers_the_lines_of_a_file(spark, scratch_dir):
    write(f"{scratch_dir}/a.json", ['[{"event_id":"a"},', '{"event_id":"b"}]'])
    write(f"{scratch_dir}/b.json", INTACT)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for load in (recover_json_feed, read_json_feed):
            plan = load(spark, scratch_dir, RIDE_EVENTS)._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(file" not in plan and "hashpartitioning(__file" not in plan and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
