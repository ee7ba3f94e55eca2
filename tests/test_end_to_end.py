"""JSON feed files to the star schema through real files, over two batches.

All records are made up for the test."""

import json
import os

from tripyard.sources.feeds import Feeds
from tripyard.sources.table_store import TableStore
from tripyard.plans.warehouse import refresh_warehouse

BATCH_1 = {
    "raw_users": [
        {"user_id": "usr_5", "name": "Ana Mora", "phone": "+999 1000000005", "rating": 4.5,
         "created_at": "2025-01-01T00:00:00Z", "updated_at": "2025-01-01T00:00:00Z"},
        {"user_id": "usr_7", "name": "Ben Ito", "phone": "+999 1000000007", "rating": 4.0,
         "created_at": "2025-01-02T00:00:00Z", "updated_at": "2025-01-02T00:00:00Z"},
        {"user_id": None, "name": "Nobody"},
    ],
    "raw_drivers": [
        {"driver_id": "drv_1", "name": "Cai Lu", "status": "active", "vehicle_id": "veh_1",
         "updated_at": "2025-01-01T00:00:00Z"},
    ],
    "raw_vehicles": {"vehicle_id": "veh_1", "vehicle_type": "sedan", "plate_number": "XQ 01 AB 0001", "capacity": 4},
    "ride_events": [
        {"event_id": "evt_1", "event_type": "REQUESTED", "ride_id": "ride_1", "user_id": "usr_5",
         "vehicle_id": "veh_1", "timestamp": "2025-08-01T10:00:00Z"},
        {"event_id": "evt_2", "event_type": "Accepted", "ride_id": "ride_1", "user_id": "usr_5",
         "vehicle_id": "veh_1", "driver_id": "drv_1", "timestamp": "2025-08-01T10:02:00Z"},
        {"event_id": "evt_3", "event_type": "Completed", "ride_id": "ride_1", "user_id": "usr_5",
         "vehicle_id": "veh_1", "driver_id": "drv_1", "fare": 120.5, "timestamp": "2025-08-01T10:30:00Z"},
    ],
    "raw_payments": [
        {"payment_id": "pay_1", "ride_id": "ride_1", "amount": 120.5, "payment_mode": "card",
         "payment_status": "SUCCESS", "paid_at": "2025-08-01T10:35:00Z"},
    ],
}
BATCH_2 = {
    "raw_users": [
        {"user_id": "usr_1", "name": "Dee Oak", "phone": "+999 1000000001", "rating": 3.5,
         "created_at": "2025-09-01T00:00:00Z", "updated_at": "2025-09-01T00:00:00Z"},
        {"user_id": "usr_5", "name": "Ana Mora-Lee", "updated_at": "2025-09-05T00:00:00Z"},
    ],
    "raw_drivers": [],
    "raw_vehicles": [],
    "ride_events": [
        {"event_id": "evt_9", "event_type": "REQUESTED", "ride_id": "ride_2", "user_id": "usr_1",
         "vehicle_id": "veh_1", "timestamp": "2025-09-02T08:00:00Z"},
        {"event_id": "evt_10", "event_type": "ACCEPTED", "ride_id": "ride_2", "user_id": "usr_1",
         "vehicle_id": "veh_1", "driver_id": "drv_1", "timestamp": "2025-09-02T08:01:00Z"},
    ],
    "raw_payments": [],
}


def _write_landing(folder, batch):
    for feed, records in batch.items():
        os.makedirs(os.path.join(folder, feed), exist_ok=True)
        with open(os.path.join(folder, feed, "part.json"), "w") as fh:
            json.dump(records, fh, indent=2)
    os.makedirs(os.path.join(folder, "gps_events"), exist_ok=True)


def test_json_landings_to_gold_over_two_batches(spark, scratch_dir):
    root = os.path.join(scratch_dir, "warehouse")
    first_landing, second_landing = os.path.join(scratch_dir, "b1"), os.path.join(scratch_dir, "b2")
    _write_landing(first_landing, BATCH_1)
    _write_landing(second_landing, BATCH_2)

    first = refresh_warehouse(spark, Feeds(spark, first_landing, fmt="json"), root)
    counts = {r.table_name: r.row_count for r in first.collect()}
    assert counts["dim_users"] == 2 and counts["fact_rides"] == 1 and counts["fact_payments"] == 1
    store = TableStore(spark, root)
    assert store.read("rejected_rows").count() == 1

    refresh_warehouse(spark, Feeds(spark, second_landing, fmt="json"), root)
    users = {r.user_id: r for r in store.read("dim_users").collect()}
    assert {u: r.user_sk for u, r in users.items()} == {"usr_5": 1, "usr_7": 2, "usr_1": 3}
    assert users["usr_5"].name == "Ana Mora-Lee" and users["usr_5"].phone == "+999 1000000005"
    assert store.read("dim_drivers").count() == 1 and store.read("dim_vehicles").count() == 1
    fact = {r.ride_id: r for r in store.read("fact_rides").collect()}
    assert set(fact) == {"ride_2"} and fact["ride_2"].user_sk == 3 and fact["ride_2"].ride_status == "INCOMPLETE"
    assert fact["ride_2"].ride_sk == 2  # key 1 was given to ride_1 for good

    refresh_warehouse(spark, Feeds(spark, first_landing, fmt="json"), root)
    assert [(r.ride_id, r.ride_sk) for r in store.read("fact_rides").collect()] == [("ride_1", 1)]
    assert [(r.ride_sk, r.payment_sk) for r in store.read("fact_payments").collect()] == [(1, 1)]
