"""Payment reports: collections, failures, recoveries and reconciliation with fares.

These read the raw payment attempts (exact repeat rows counted once) rather
than the cleaned one-per-ride table, because split payments, refunds and
retries all matter for money actually collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.money import MONEY_TYPE, money_sum, to_money
from tripyard.functions.text import COMPLETED, trimmed_lower, trimmed_upper
from tripyard.functions.times import epoch_seconds, local_date, month_start, parse_instant
from tripyard.plans.sql_parts import valid_time as _vt, with_tables as _with

SUCCESS, FAILED, REFUNDED = "SUCCESS", "FAILED", "REFUNDED"


def distinct_attempts(raw_payments: DataFrame) -> DataFrame:
    """Payment attempts with exact repeat rows removed and status normalised (trimmed, upper-cased)."""
    return raw_payments.dropDuplicates().withColumn("__status", trimmed_upper("payment_status"))


def monthly_revenue_by_mode(raw_payments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Money collected per month of payment and normalised mode, over successful attempts."""
    ok = distinct_attempts(raw_payments).withColumn("__paid", parse_instant("paid_at")).where(
        (F.col("__status") == SUCCESS) & F.col("__paid").isNotNull()
    )
    return ok.groupBy(
        month_start(local_date("__paid", tz)).alias("month"), trimmed_lower("payment_mode").alias("mode")
    ).agg(F.count(F.lit(1)).alias("payments"), money_sum("amount").alias("collected"))


def payment_failure_rate(raw_payments: DataFrame) -> DataFrame:
    """Share of settled (successful or failed) attempts that failed, per normalised mode."""
    settled = distinct_attempts(raw_payments).where(F.col("__status").isin(SUCCESS, FAILED))
    mode = F.coalesce(trimmed_lower("payment_mode"), F.lit("unknown"))
    return settled.groupBy(mode.alias("mode")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("__status") == FAILED, 1)).alias("failed")
    ).withColumn("failure_rate", F.col("failed") / F.col("attempts"))


def payment_reconciliation(clean_rides: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Each completed ride's fare against the net of its successful payments and refunds."""
    net = (
        distinct_attempts(raw_payments)
        .where(F.col("ride_id").isNotNull() & F.col("__status").isin(SUCCESS, REFUNDED))
        .groupBy("ride_id")
        .agg(money_sum("amount").alias("__net"))
    )
    done = clean_rides.where(F.col("status") == F.lit(COMPLETED)).select("ride_id", to_money("fare").alias("fare"))
    joined = done.join(net, "ride_id", "left")
    net_paid = F.coalesce(F.col("__net"), F.lit(0).cast(MONEY_TYPE))
    difference = (net_paid - F.col("fare")).cast(MONEY_TYPE)
    state = (
        F.when(F.col("fare").isNull(), "no_fare").when(difference == 0, "match")
        .when(difference < 0, "under").otherwise("over")
    )
    return joined.select(
        "ride_id", "fare", net_paid.alias("net_paid"), difference.alias("difference"), state.alias("state")
    )


def unpaid_completed_rides(clean_rides: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Completed rides without any successful payment attempt, with their attempt counts."""
    per_ride = (
        distinct_attempts(raw_payments)
        .where(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("__attempts"), F.max((F.col("__status") == SUCCESS).cast("int")).alias("__paid"))
    )
    done = clean_rides.where(F.col("status") == F.lit(COMPLETED)).select("ride_id", "end_time", "fare")
    return done.join(per_ride, "ride_id", "left").where(F.coalesce(F.col("__paid"), F.lit(0)) == 0).select(
        "ride_id", "end_time", "fare", F.coalesce("__attempts", F.lit(0)).cast("long").alias("attempts")
    )


def failed_then_paid(raw_payments: DataFrame) -> DataFrame:
    """Rides whose first failed attempt was followed by a success, and how long recovery took."""
    timed = (
        raw_payments.where(F.col("ride_id").isNotNull())
        .select("ride_id", trimmed_upper("payment_status").alias("status"), parse_instant("paid_at").alias("t"))
        .where(F.col("t").isNotNull())
    )
    failures = timed.where(F.col("status") == FAILED).groupBy("ride_id").agg(F.min("t").alias("first_failure_at"))
    successes = timed.where(F.col("status") == SUCCESS).select("ride_id", F.col("t").alias("__s"))
    recovered = (
        failures.join(successes, "ride_id")
        .where(F.col("__s") > F.col("first_failure_at"))
        .groupBy("ride_id", "first_failure_at")
        .agg(F.min("__s").alias("recovered_at"))
    )
    return recovered.withColumn(
        "seconds_to_recover", epoch_seconds("recovered_at") - epoch_seconds("first_failure_at")
    )


# Reference SQL -------------------------------------------------------------------------

_ATTEMPTS = "(SELECT DISTINCT * FROM raw_payments)"

REFERENCE_SQL = {
    "monthly_revenue_by_mode": f"""
SELECT CAST(date_trunc('month', paid) AS DATE) AS month, lower(trim(payment_mode)) AS mode, count(*) AS payments,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS collected
FROM (SELECT *, {_vt('paid_at')} AS paid FROM {_ATTEMPTS})
WHERE upper(trim(payment_status)) = 'SUCCESS' AND paid IS NOT NULL GROUP BY 1, 2""",
    "payment_failure_rate": f"""
SELECT coalesce(lower(trim(payment_mode)), 'unknown') AS mode, count(*) AS attempts,
       count(*) FILTER (WHERE upper(trim(payment_status)) = 'FAILED') AS failed,
       count(*) FILTER (WHERE upper(trim(payment_status)) = 'FAILED') / count(*) AS failure_rate
FROM {_ATTEMPTS} WHERE upper(trim(payment_status)) IN ('SUCCESS', 'FAILED') GROUP BY 1""",
    "payment_reconciliation": _with("clean_rides") + f"""
SELECT ride_id, fare, net_paid, CAST(net_paid - fare AS DECIMAL(18,2)) AS difference,
       CASE WHEN fare IS NULL THEN 'no_fare' WHEN net_paid = fare THEN 'match'
            WHEN net_paid < fare THEN 'under' ELSE 'over' END AS state
FROM (
    SELECT r.ride_id, CAST(r.fare AS DECIMAL(18,2)) AS fare,
           coalesce((SELECT CAST(sum(CAST(p.amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) FROM {_ATTEMPTS} p
                     WHERE p.ride_id = r.ride_id AND upper(trim(p.payment_status)) IN ('SUCCESS', 'REFUNDED')),
                    0) AS net_paid
    FROM clean_rides r WHERE r.status = 'COMPLETED')""",
    "unpaid_completed_rides": _with("clean_rides") + f"""
SELECT r.ride_id, r.end_time, r.fare,
       (SELECT count(*) FROM {_ATTEMPTS} p WHERE p.ride_id = r.ride_id) AS attempts
FROM clean_rides r
WHERE r.status = 'COMPLETED' AND NOT EXISTS (
    SELECT 1 FROM raw_payments p WHERE p.ride_id = r.ride_id AND upper(trim(p.payment_status)) = 'SUCCESS')""",
    "failed_then_paid": f"""
WITH t AS (SELECT ride_id, upper(trim(payment_status)) AS status, {_vt('paid_at')} AS ts
           FROM raw_payments WHERE ride_id IS NOT NULL),
f AS (SELECT ride_id, min(ts) AS first_failure_at FROM t WHERE status = 'FAILED' AND ts IS NOT NULL GROUP BY 1)
SELECT f.ride_id, f.first_failure_at, min(t.ts) AS recovered_at,
       CAST(floor(epoch(min(t.ts))) - floor(epoch(f.first_failure_at)) AS BIGINT) AS seconds_to_recover
FROM f JOIN t ON t.ride_id = f.ride_id AND t.status = 'SUCCESS' AND t.ts > f.first_failure_at
GROUP BY f.ride_id, f.first_failure_at""",
}
