"""Shared pieces of the reference SQL (DuckDB dialect).

Each query's reference SQL is a constant next to its Spark code, built from
the named common table expressions below; ``with_tables`` pulls in the ones
a query needs, dependencies first. The raw feeds are views named after them.
"""

from __future__ import annotations

ISO_INSTANT_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})"


def valid_time(col: str) -> str:
    """SQL for a strictly parsed ISO-8601 instant as a UTC timestamp, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_INSTANT_RE}') "
        f"THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


EVENT_ORDER = (
    "event_time ASC NULLS LAST, event_type ASC NULLS LAST, ride_id ASC NULLS LAST, "
    "user_id ASC NULLS LAST, vehicle_id ASC NULLS LAST, driver_id ASC NULLS LAST, "
    "fare ASC NULLS LAST, \"timestamp\" ASC NULLS LAST, source ASC NULLS LAST"
)

# name -> (dependencies, body)
TABLES: dict[str, tuple[tuple[str, ...], str]] = {
    "dedup_events": ((), f"""
        SELECT event_id, upper(event_type) AS event_type, ride_id, user_id, vehicle_id, driver_id, fare,
               event_time, source
        FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {EVENT_ORDER}) AS rn
              FROM (SELECT *, {valid_time('"timestamp"')} AS event_time FROM ride_events
                    WHERE event_id IS NOT NULL))
        WHERE rn = 1"""),
    "clean_rides": ((), f"""
        SELECT ride_id, start_time, end_time, user_id, vehicle_id, driver_id, fare,
               CASE WHEN end_time IS NULL THEN 'INCOMPLETE' ELSE 'COMPLETED' END AS status
        FROM (
            SELECT ride_id,
                min(CASE WHEN upper(event_type) = 'REQUESTED' THEN event_time END) AS start_time,
                max(CASE WHEN upper(event_type) = 'COMPLETED' THEN event_time END) AS end_time,
                max(user_id) AS user_id, max(vehicle_id) AS vehicle_id, max(driver_id) AS driver_id,
                max(fare) AS fare
            FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {EVENT_ORDER}) AS rn
                  FROM (SELECT *, {valid_time('"timestamp"')} AS event_time FROM ride_events
                        WHERE event_id IS NOT NULL AND ride_id IS NOT NULL))
            WHERE rn = 1
            GROUP BY ride_id)"""),
    "clean_users": ((), f"""
        SELECT user_id, name, phone, email, rating, created_ts AS created_at FROM (
            SELECT *, row_number() OVER (
                PARTITION BY user_id
                ORDER BY version_at DESC NULLS LAST, name ASC NULLS LAST, phone ASC NULLS LAST,
                         email ASC NULLS LAST, rating ASC NULLS LAST, created_at ASC NULLS LAST,
                         updated_at ASC NULLS LAST) AS rn
            FROM (SELECT *, {valid_time('updated_at')} AS version_at, {valid_time('created_at')} AS created_ts
                  FROM raw_users WHERE user_id IS NOT NULL))
        WHERE rn = 1"""),
    "clean_drivers": ((), f"""
        SELECT driver_id, name, phone, upper(status) AS status, rating, vehicle_id, created_ts AS created_at
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY driver_id
                ORDER BY version_at DESC NULLS LAST, name ASC NULLS LAST, phone ASC NULLS LAST,
                         rating ASC NULLS LAST, status ASC NULLS LAST, vehicle_id ASC NULLS LAST,
                         created_at ASC NULLS LAST, updated_at ASC NULLS LAST) AS rn
            FROM (SELECT *, {valid_time('updated_at')} AS version_at, {valid_time('created_at')} AS created_ts
                  FROM raw_drivers WHERE driver_id IS NOT NULL))
        WHERE rn = 1"""),
    "clean_vehicles": ((), """
        SELECT vehicle_id, vehicle_type, plate_number, capacity FROM (
            SELECT vehicle_id, upper(vehicle_type) AS vehicle_type, plate_number, capacity,
                row_number() OVER (
                    PARTITION BY vehicle_id
                    ORDER BY upper(vehicle_type) ASC NULLS LAST, plate_number ASC NULLS LAST,
                             capacity ASC NULLS LAST) AS rn
            FROM raw_vehicles WHERE vehicle_id IS NOT NULL)
        WHERE rn = 1"""),
    "clean_payments": ((), f"""
        SELECT payment_id, ride_id, amount, payment_mode, payment_status, paid_ts AS paid_at FROM (
            SELECT *, row_number() OVER (
                PARTITION BY ride_id
                ORDER BY paid_ts DESC NULLS LAST, payment_id ASC NULLS LAST, amount ASC NULLS LAST,
                         payment_mode ASC NULLS LAST, payment_status ASC NULLS LAST,
                         paid_at ASC NULLS LAST) AS rn
            FROM (SELECT *, {valid_time('paid_at')} AS paid_ts FROM raw_payments WHERE ride_id IS NOT NULL))
        WHERE rn = 1"""),
    "dim_users": (("clean_users",), """
        SELECT user_id, name, email, phone, rating, created_at, row_number() OVER (ORDER BY user_id) AS user_sk
        FROM clean_users"""),
    "dim_drivers": (("clean_drivers",), """
        SELECT driver_id, name, phone, status, rating, vehicle_id, created_at,
               row_number() OVER (ORDER BY driver_id) AS driver_sk
        FROM clean_drivers"""),
    "dim_vehicles": (("clean_vehicles",), """
        SELECT vehicle_id, vehicle_type, plate_number, capacity, row_number() OVER (ORDER BY vehicle_id) AS vehicle_sk
        FROM clean_vehicles"""),
    "dim_date": ((), """
        SELECT d AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk,
               CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
               CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
               dayofweek(d) IN (0, 6) AS is_weekend
        FROM (SELECT CAST(DATE '2020-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(3650) t(i))"""),
    "fact_rides": (("clean_rides", "dim_users", "dim_drivers", "dim_vehicles"), """
        SELECT row_number() OVER (ORDER BY r.ride_id) AS ride_sk, r.ride_id, u.user_sk, d.driver_sk, v.vehicle_sk,
               r.start_time AS pickup_time, r.end_time AS drop_time,
               (floor(epoch(r.end_time)) - floor(epoch(r.start_time))) / 60.0 AS ride_duration_in_min,
               r.fare, r.status AS ride_status, CAST(r.start_time AS DATE) AS pickup_date
        FROM clean_rides r
        JOIN dim_users u ON r.user_id = u.user_id
        JOIN dim_drivers d ON r.driver_id = d.driver_id
        JOIN dim_vehicles v ON r.vehicle_id = v.vehicle_id"""),
    "fact_payments": (("clean_payments", "fact_rides"), """
        SELECT row_number() OVER (ORDER BY p.ride_id, p.payment_id NULLS LAST) AS payment_sk, f.ride_sk,
               p.payment_mode, p.payment_status, CAST(p.paid_at AS DATE) AS paid_date, p.payment_id, p.amount
        FROM clean_payments p JOIN fact_rides f ON p.ride_id = f.ride_id"""),
    "fact_rides_typed": (("fact_rides", "dim_vehicles"), """
        SELECT f.*, v.vehicle_type FROM fact_rides f LEFT JOIN dim_vehicles v ON f.vehicle_sk = v.vehicle_sk"""),
    "completed_fact_rides": (("fact_rides", "dim_drivers"), """
        SELECT f.*, d.driver_id FROM fact_rides f LEFT JOIN dim_drivers d ON f.driver_sk = d.driver_sk
        WHERE f.ride_status = 'COMPLETED' AND f.pickup_date IS NOT NULL"""),
}


def with_tables(*names: str, **extra: str) -> str:
    """A WITH clause defining ``names`` and everything they depend on, then ``extra`` CTEs."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        if n in ordered:
            return
        for dep in TABLES[n][0]:
            visit(dep)
        ordered.append(n)

    for n in names:
        visit(n)
    bodies = [(n, TABLES[n][1]) for n in ordered] + list(extra.items())
    return "WITH RECURSIVE " + ",\n".join(f"{n} AS ({body}\n)" for n, body in bodies) + "\n"


def table_sql(name: str) -> str:
    return with_tables(name) + f"SELECT * FROM {name}"
