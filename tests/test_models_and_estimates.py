"""Jobs without exact SQL: held-out accuracy, stated tolerances and brute-force counts."""

import math

import duckdb

from tests.oracle import duckdb_rows
from tripyard import jobs
from tripyard.plans import rides
from tripyard.plans.sql_parts import with_tables


def test_fare_model_error_within_a_fifth_of_mean_fare(spark, sf001):
    pdf = jobs.fare_model(spark, sf001).toPandas()
    assert len(pdf) > 100
    assert pdf["predicted_fare"].notna().all()
    mae = (pdf["predicted_fare"] - pdf["fare"]).abs().mean()
    assert mae <= 0.2 * pdf["fare"].mean()


def test_payment_failure_model_ranks_failures_above_successes(spark, sf001):
    pdf = jobs.payment_failure_model(spark, sf001).toPandas()
    assert pdf["failure_probability"].between(0, 1).all()
    pos = pdf.loc[pdf["failed"], "failure_probability"]
    neg = pdf.loc[~pdf["failed"], "failure_probability"]
    assert len(pos) > 0 and len(neg) > 0
    assert pos.mean() > neg.mean()


def test_rider_churn_scores_every_rider_once(spark, sf001):
    pdf = jobs.rider_churn_model(spark, sf001).toPandas()
    assert pdf["user_id"].is_unique
    assert pdf["churn_probability"].between(0, 1).all()
    # Riders idle for longer are, on average, scored as likelier to churn.
    idle = pdf["recency_days"] > pdf["recency_days"].median()
    assert pdf.loc[idle, "churn_probability"].mean() > pdf.loc[~idle, "churn_probability"].mean()


def test_demand_forecast_covers_two_weeks(spark, sf001):
    pdf = jobs.demand_forecast(spark, sf001).toPandas()
    assert len(pdf) == 14 * 24
    assert (pdf["forecast_requests"] >= 0).all()
    assert pdf["hour_start"].is_unique


def test_pickup_zones_cover_every_traced_ride(spark, sf001):
    zones = jobs.kmeans_pickup_zones(spark, sf001).toPandas()
    rides_with_pings = jobs.gps_clean_pings(spark, sf001).select("ride_id").distinct().count()
    assert len(zones) == 8
    assert zones["rides"].sum() == rides_with_pings


def test_approx_daily_active_riders_within_five_percent(spark, sf001):
    got = jobs.approx_daily_active_riders(spark, sf001).toPandas().set_index("day")["riders"]
    exact = duckdb_rows(with_tables("dedup_events") + """
        SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_id) AS riders FROM dedup_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1""", sf001).set_index("day")["riders"]
    got.index = got.index.astype(str)
    exact.index = exact.index.astype(str)
    assert set(got.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def _rank_ok(values, estimate, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = sum(v < estimate for v in values) + 1
    hi = sum(v <= estimate for v in values)
    return (lo - tol * n - 1) <= target <= (hi + tol * n + 1)


def test_approx_duration_percentiles_close_to_nearest_rank(spark, sf001):
    typed = jobs._wh(spark, sf001).fact_rides_typed.toPandas()
    done = typed[(typed["ride_status"] == "COMPLETED") & (typed["ride_duration_in_min"] >= 0)]
    got = jobs.approx_duration_percentiles(spark, sf001).toPandas()
    got["vehicle_type"] = got["vehicle_type"].fillna("(none)")
    got = got.set_index("vehicle_type")
    groups = done.assign(vehicle_type=done["vehicle_type"].fillna("(none)")).groupby("vehicle_type")
    assert set(got.index) == set(groups.groups)
    for vehicle_type, grp in groups:
        values = grp["ride_duration_in_min"].tolist()
        row = got.loc[vehicle_type]
        assert row["rides"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = _nearest_rank(values, q)
            assert _rank_ok(values, row[col], q)
            assert abs(row[col] - exact) <= 0.05 * abs(exact) + 1e-9 or _rank_ok(values, row[col], q, 0.0)


def test_approx_wait_percentiles_rank_error(spark, sf001):
    waits = rides.driver_acceptance_wait(jobs._wh(spark, sf001).events).toPandas()
    waits = waits[waits["wait_seconds"] >= 0]
    waits["hour"] = waits["requested_at"].dt.hour
    got = jobs.approx_wait_percentiles_hourly(spark, sf001).toPandas().set_index("hour")
    for hour, grp in waits.groupby("hour"):
        values = grp["wait_seconds"].tolist()
        row = got.loc[hour]
        assert row["rides"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = _nearest_rank(values, q)
            assert _rank_ok(values, row[col], q)
            assert abs(row[col] - exact) <= 0.05 * abs(exact) + 1e-9 or _rank_ok(values, row[col], q, 0.0)


def test_heavy_hitters_include_every_rider_over_one_percent(spark, sf001):
    got = jobs.heavy_hitter_riders(spark, sf001).toPandas().set_index("user_id")["events"]
    con = duckdb.connect()
    counts = con.execute(
        f"SELECT user_id, count(*) FROM read_parquet('{sf001}/ride_events.parquet') "
        "WHERE user_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in counts)
    for user, n in counts:
        if n >= 0.01 * total:
            assert user in got.index and abs(got[user] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert user not in got.index
    assert "usr_0" in got.index


def test_sample_rides_by_day_is_reproducible_and_covers_days(spark, sf001):
    fact = jobs.fact_rides(spark, sf001)
    a = jobs.sample_rides_by_day(spark, sf001).toPandas()
    b = jobs.sample_rides_by_day(spark, sf001).toPandas()
    assert sorted(a["ride_id"]) == sorted(b["ride_id"])
    assert a["ride_id"].is_unique
    per_day = fact.where("pickup_date IS NOT NULL").groupBy("pickup_date").count().toPandas()
    assert set(per_day["pickup_date"]) == set(a["pickup_date"])
    n = int(per_day["count"].sum())
    expected = 0.01 * n
    assert abs(len(a) - expected) <= 5 * math.sqrt(n * 0.01 * 0.99) + len(per_day)


def test_duplicate_accounts_match_union_find(spark, sf001):
    import re
    from collections import defaultdict

    users = jobs.clean_users(spark, sf001).select("user_id", "phone", "email").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in users:
        find(("u", u.user_id))
        phone = re.sub(r"[^0-9]", "", u.phone or "")
        email = (u.email or "").strip().lower()
        if phone:
            parent[find(("u", u.user_id))] = find(("p", phone))
        if email:
            parent[find(("u", u.user_id))] = find(("e", email))
    groups = defaultdict(list)
    for u in users:
        groups[find(("u", u.user_id))].append(u.user_id)
    want = {u: (min(m), len(m)) for m in groups.values() if len(m) >= 2 for u in m}
    got = {r.user_id: (r.group_id, r.group_size) for r in jobs.duplicate_accounts(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_demand_forecast_on_held_out_weeks(spark, sf001):
    from tripyard.plans import models

    events = jobs._wh(spark, sf001).events
    forecast = models.demand_forecast(events, history_end="2025-12-18T00:00:00Z").toPandas()
    actual = duckdb_rows(with_tables("dedup_events") + """
        SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n FROM dedup_events
        WHERE event_type = 'REQUESTED' AND event_time >= TIMESTAMP '2025-12-18 00:00:00'
          AND event_time < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1""", sf001)
    merged = forecast.merge(actual, on="hour_start", how="left").fillna({"n": 0})
    merged = merged[merged["hour_start"] < "2026-01-01"]
    assert len(merged) > 300
    # Total volume within a quarter of what happened, and the daily shape follows it.
    assert abs(merged["forecast_requests"].sum() - merged["n"].sum()) <= 0.25 * merged["n"].sum()
    by_hour = merged.groupby(merged["hour_start"].dt.hour)[["forecast_requests", "n"]].sum()
    assert by_hour["forecast_requests"].corr(by_hour["n"]) > 0.5


def test_fare_model_metrics_summarise_its_predictions_and_keep_each_run(spark, sf001, scratch_dir):
    total = jobs.fare_model(spark, sf001).toPandas()
    runs = [jobs.fare_model_metrics(spark, sf001, warehouse_root=scratch_dir).toPandas() for _ in range(2)]
    got = runs[0]
    assert got["rides"].sum() == len(total) and got["mae"].notna().all()
    error = (total["predicted_fare"] - total["fare"]).abs().sum()
    assert math.isclose((got["rides"] * got["mae"]).sum(), error, rel_tol=1e-6)
    kept = spark.read.parquet(f"{scratch_dir}/fare_model_runs")
    assert kept.count() == len(runs[0]) + len(runs[1])
    assert kept.select("run_at").distinct().count() == 2


def test_payment_failure_model_eval_equals_counted_pairs(spark, sf001):
    scored = jobs.payment_failure_model(spark, sf001).toPandas()
    (got,) = jobs.payment_failure_model_eval(spark, sf001).collect()
    failed = scored.loc[scored["failed"], "failure_probability"].to_numpy()[:, None]
    paid = scored.loc[~scored["failed"], "failure_probability"].to_numpy()
    assert (got.test_attempts, got.test_failed) == (len(scored), len(failed))
    assert math.isclose(got.auc, ((failed > paid) + 0.5 * (failed == paid)).mean(), abs_tol=1e-6)
    assert got.auc > 0.5 and 0 <= got.mode_auc <= 1 and got.train_attempts > 0


def test_payments_without_ride_have_no_history(spark):
    rows = [(f"pay_{i}", None, 5.0 + i, "card", "FAILED" if i % 3 else "SUCCESS", f"2025-{month:02}-20T10:00:0{i}Z")
            for month in (10, 12) for i in range(6)]
    payments = spark.createDataFrame(
        [(f"{p}_{t[5:7]}", r, a, m, s, t) for p, r, a, m, s, t in rows],
        "payment_id string, ride_id string, amount double, payment_mode string, payment_status string, paid_at string")
    from tripyard.plans import models

    trained, scored = models._scored_attempts(payments, "2025-11-15")
    assert scored.count() == 6 and trained.unionByName(scored.select(*trained.columns)).where(
        "earlier_attempts > 0 or log_gap > 0").count() == 0


def test_stored_rides_are_reported_in_the_asked_time_zone(spark, sf0001, scratch_dir):
    from tripyard.plans.warehouse import refresh_warehouse

    refresh_warehouse(spark, sf0001, scratch_dir)
    for tz in ("UTC", "Asia/Kolkata"):
        stored = jobs.daily_ride_summary(spark, sf0001, warehouse_root=scratch_dir, tz=tz).select("pickup_date", "rides")
        built = jobs.daily_ride_summary(spark, sf0001, tz=tz).select("pickup_date", "rides")
        assert sorted(stored.collect(), key=str) == sorted(built.collect(), key=str)
