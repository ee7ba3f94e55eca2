"""Runnable jobs: each takes a Spark session and the landing folder of the raw
feeds (one ``<feed>.parquet`` per feed) and returns the job's DataFrame.

Reports build the clean, dimension and fact tables they need from the feeds.
Given ``warehouse_root``, they read the tables already published there by
``refresh_warehouse`` instead (``--warehouse`` on the command line). ``tz``
names the time zone of the dates, hours and months they report (UTC by
default).

The jobs are thin: the work lives in ``tripyard.plans`` and ``tripyard.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.plans import activity, drivers, estimates, gps, history, models, payments, quality, riders, rides, silver
from tripyard.plans.ride_mart import TABLE as RIDE_MART, refresh_ride_mart
from tripyard.plans.warehouse import Warehouse
from tripyard.session import new_folder
from tripyard.sources.parted_tables import PartedTables


def _wh(spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC") -> Warehouse:
    return Warehouse.from_folder(spark, folder, tz=tz, warehouse_root=warehouse_root)


# Cleaned tables ----------------------------------------------------------------

def clean_users(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Each rider's newest record version."""
    return _wh(spark, folder, warehouse_root, tz).clean_users


def clean_drivers(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Each driver's newest record version, status upper-cased."""
    return _wh(spark, folder, warehouse_root, tz).clean_drivers


def clean_vehicles(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """One row per vehicle, type upper-cased."""
    return _wh(spark, folder, warehouse_root, tz).clean_vehicles


def clean_rides(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Ride events deduplicated and folded into one row per ride."""
    return _wh(spark, folder, warehouse_root, tz).clean_rides


def clean_payments(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Each ride's newest payment attempt."""
    return _wh(spark, folder, warehouse_root, tz).clean_payments


def dedup_ride_events(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """The earliest copy of every event id, with its parsed time."""
    return _wh(spark, folder, warehouse_root, tz).events


def rejected_rows(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Raw rows whose grain key or event id is null."""
    return silver.rejected_rows(_wh(spark, folder, warehouse_root, tz).feeds)


# Star schema -------------------------------------------------------------------

def dim_date(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """The calendar dimension (the feeds are not needed)."""
    return _wh(spark, folder, warehouse_root, tz).dim_date


def fact_rides(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides resolved to rider, driver and vehicle keys, with duration and date."""
    return _wh(spark, folder, warehouse_root, tz).fact_rides


def fact_payments(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Payments of fact rides with ride key, payment key, date, id and amount."""
    return _wh(spark, folder, warehouse_root, tz).fact_payments


def unmatched_rides(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Cleaned rides that leave the ride fact, with the missing parties."""
    return _wh(spark, folder, warehouse_root, tz).unmatched_rides


def unmatched_payments(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Cleaned payments whose ride is not in the ride fact."""
    return _wh(spark, folder, warehouse_root, tz).unmatched_payments


# Ride reports --------------------------------------------------------------------

def daily_ride_summary(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per pickup date: rides, completion split, fare total and mean duration."""
    return rides.daily_ride_summary(_wh(spark, folder, warehouse_root, tz).report_rides)


def hourly_demand(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Ride requests by ISO weekday and UTC hour, with completions."""
    return rides.hourly_demand(_wh(spark, folder, warehouse_root, tz).clean_rides, tz=tz)

def peak_hours_top3_per_day(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """The three busiest request hours of each day."""
    return rides.peak_hours_top3_per_day(_wh(spark, folder, warehouse_root, tz).clean_rides, tz=tz)

def ride_funnel(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Daily funnel of rides reaching request, acceptance, completion and cancellation."""
    return rides.ride_funnel(_wh(spark, folder, warehouse_root, tz).events, tz=tz)

def cancellation_rate_by_source(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Share of requested rides cancelled, by request channel."""
    return rides.cancellation_rate_by_source(_wh(spark, folder, warehouse_root, tz).events)


def driver_acceptance_wait(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per ride: wait from first request to first acceptance."""
    return rides.driver_acceptance_wait(_wh(spark, folder, warehouse_root, tz).events)


def reassigned_rides(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides accepted by more than one driver."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return rides.reassigned_rides(wh.events, wh.clean_rides)


def ride_anomalies(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Cleaned rides with lifecycle or reference anomalies."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return rides.ride_anomalies(wh.clean_rides, wh.clean_users, wh.clean_drivers, wh.clean_vehicles)


def event_type_profile(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Raw event-type spellings, their normalised form and recognition."""
    return rides.event_type_profile(_wh(spark, folder, warehouse_root, tz).feeds.ride_events)


def sliding_demand_15min(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Requests per 15-minute window sliding every 5 minutes."""
    return rides.sliding_demand_15min(_wh(spark, folder, warehouse_root, tz).events)


def concurrent_rides_peak(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per day, the largest number of rides in progress at once."""
    return rides.concurrent_rides_peak(_wh(spark, folder, warehouse_root, tz).report_rides)


def vehicle_type_mix(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides, completions and fares per vehicle type."""
    return rides.vehicle_type_mix(_wh(spark, folder, warehouse_root, tz).fact_rides_typed)


def fare_outliers(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Completed rides above three times their vehicle type's median fare."""
    return rides.fare_outliers(_wh(spark, folder, warehouse_root, tz).fact_rides_typed)


def daily_rides_calendar(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides per calendar day of the ride span, zero-filled."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return rides.daily_rides_calendar(wh.report_rides, wh.dim_date)


def weekend_vs_weekday(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Weekend versus weekday ride volume and revenue."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return rides.weekend_vs_weekday(wh.report_rides, wh.dim_date)


def revenue_rollup_calendar(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Completed-ride revenue by month, quarter, year and overall."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return rides.revenue_rollup_calendar(wh.completed_fact_rides, wh.dim_date)


def driver_daily_earnings(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per driver and day: completed rides, fare earned and minutes driven."""
    return rides.driver_daily_earnings(_wh(spark, folder, warehouse_root, tz).completed_fact_rides)


def driver_monthly_top10(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Top ten drivers per month by completed rides, ties included."""
    return rides.driver_monthly_top10(_wh(spark, folder, warehouse_root, tz).completed_fact_rides)


def driver_vehicle_mismatch(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides driven in a vehicle other than the driver's registered one."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return rides.driver_vehicle_mismatch(wh.clean_rides, wh.clean_drivers)


# Rider reports -------------------------------------------------------------------

def rider_lifetime_summary(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per rider: rides, completions, spend, first and last ride, known or not."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return riders.rider_lifetime_summary(wh.clean_rides, wh.clean_users)


def rider_monthly_cohorts(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Retention of first-ride cohorts by months since the first ride."""
    return riders.rider_monthly_cohorts(_wh(spark, folder, warehouse_root, tz).clean_rides, tz=tz)

def repeat_rides_within_7_days(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per month, the share of rides followed by the rider's next ride within a week."""
    return riders.repeat_rides_within_7_days(_wh(spark, folder, warehouse_root, tz).clean_rides, tz=tz)

def monthly_active_riders(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Distinct riders with a completed ride per month."""
    return riders.monthly_active_riders(_wh(spark, folder, warehouse_root, tz).clean_rides, tz=tz)

def top_riders(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """The twenty riders with the most completed rides, ties included."""
    return riders.top_riders(_wh(spark, folder, warehouse_root, tz).clean_rides)


def rider_driver_pairs(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rider and driver pairs with three or more completed rides together."""
    return riders.rider_driver_pairs(_wh(spark, folder, warehouse_root, tz).clean_rides)


def duplicate_accounts(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rider accounts linked by shared phone numbers or e-mails."""
    return riders.duplicate_accounts(_wh(spark, folder, warehouse_root, tz).clean_users)


# Payment reports -----------------------------------------------------------------

def monthly_revenue_by_mode(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Money collected per month and payment mode."""
    return payments.monthly_revenue_by_mode(_wh(spark, folder, warehouse_root, tz).feeds.raw_payments, tz=tz)

def payment_failure_rate(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Share of payment attempts that fail, per mode."""
    return payments.payment_failure_rate(_wh(spark, folder, warehouse_root, tz).feeds.raw_payments)


def payment_reconciliation(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Completed rides' fares against net amounts collected."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return payments.payment_reconciliation(wh.clean_rides, wh.feeds.raw_payments)


def unpaid_completed_rides(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Completed rides with no successful payment."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return payments.unpaid_completed_rides(wh.clean_rides, wh.feeds.raw_payments)


def failed_then_paid(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides whose payment failed first and succeeded later."""
    return payments.failed_then_paid(_wh(spark, folder, warehouse_root, tz).feeds.raw_payments)


# Data quality and history ----------------------------------------------------------

def malformed_times(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Null, malformed and valid time texts per time column of the feeds."""
    return quality.malformed_times(_wh(spark, folder, warehouse_root, tz).feeds)


def feed_quality_profile(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rows, nulls, distinct values and repeats for every feed column."""
    return quality.feed_quality_profile(_wh(spark, folder, warehouse_root, tz).feeds)


def duplicate_event_report(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Event ids delivered more than once."""
    return quality.duplicate_event_report(_wh(spark, folder, warehouse_root, tz).feeds.ride_events)


def dim_users_history(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Every rider version with its validity interval."""
    return history.dim_users_history(_wh(spark, folder, warehouse_root, tz).feeds.raw_users)


def driver_status_spells(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Periods in which each driver held one status."""
    return history.driver_status_spells(_wh(spark, folder, warehouse_root, tz).feeds.raw_drivers)


def driver_shifts(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Driver activity split into shifts at gaps over thirty minutes."""
    return drivers.driver_shifts(_wh(spark, folder, warehouse_root, tz).events)


# GPS -------------------------------------------------------------------------------

def gps_clean_pings(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Validated, deduplicated GPS pings."""
    return gps.gps_clean_pings(_wh(spark, folder, warehouse_root, tz).feeds.gps_events)


def ride_distance_gps(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Distance of each traced ride from its pings."""
    return gps.ride_distance_gps(_wh(spark, folder, warehouse_root, tz).clean_pings)


def gps_speed_anomalies(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Consecutive pings implying impossible speeds."""
    return gps.gps_speed_anomalies(_wh(spark, folder, warehouse_root, tz).feeds.gps_events)


def gps_trace_coverage(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per day, completed rides with a usable GPS trace."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return gps.gps_trace_coverage(wh.clean_rides, wh.clean_pings, tz=tz)

def pickup_grid_density(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """First-ping counts per 0.01-degree grid cell."""
    return gps.pickup_grid_density(_wh(spark, folder, warehouse_root, tz).clean_pings)


def fare_per_km(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Fare per GPS kilometre by vehicle type."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return gps.fare_per_km(wh.clean_rides, wh.ride_distances, wh.clean_vehicles)


def driver_km_daily(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Traced kilometres per driver and day."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return gps.driver_km_daily(wh.ride_distances, wh.clean_rides, tz=tz)

def driver_last_known_position(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Each driver's most recent GPS position."""
    return gps.driver_last_known_position(_wh(spark, folder, warehouse_root, tz).clean_pings)


# Estimates and samples ---------------------------------------------------------------

def approx_daily_active_riders(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Estimated distinct riders per day."""
    return estimates.approx_daily_active_riders(_wh(spark, folder, warehouse_root, tz).events, tz=tz)

def approx_duration_percentiles(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Estimated duration percentiles per vehicle type."""
    return estimates.approx_duration_percentiles(_wh(spark, folder, warehouse_root, tz).fact_rides_typed)


def approx_wait_percentiles_hourly(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Estimated wait percentiles per hour of request."""
    waits = rides.driver_acceptance_wait(_wh(spark, folder, warehouse_root, tz).events)
    return estimates.approx_wait_percentiles_hourly(waits, tz=tz)

def heavy_hitter_riders(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Riders producing at least one percent of ride events."""
    return estimates.heavy_hitter_riders(_wh(spark, folder, warehouse_root, tz).feeds.ride_events)


def sample_rides_by_day(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """A reproducible one-percent sample of fact rides per pickup day."""
    return estimates.sample_rides_by_day(_wh(spark, folder, warehouse_root, tz).fact_rides)


# Models ------------------------------------------------------------------------------

def fare_model(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Fares of later completed rides predicted from duration and vehicle type."""
    return models.fare_model(_wh(spark, folder, warehouse_root, tz).fact_rides_typed)


def payment_failure_model(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Later payment attempts scored by failure probability."""
    return models.payment_failure_model(_wh(spark, folder, warehouse_root, tz).feeds.raw_payments)


def demand_forecast(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Hourly ride requests forecast for the next two weeks."""
    return models.demand_forecast(_wh(spark, folder, warehouse_root, tz).events)


def rider_churn_model(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Riders scored by the probability of no ride in the next thirty days."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return models.rider_churn_model(wh.clean_rides, wh.clean_users)


def kmeans_pickup_zones(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Pickup zones clustered from rides' first GPS positions."""
    return models.kmeans_pickup_zones(_wh(spark, folder, warehouse_root, tz).clean_pings)


def gps_rejected_pings(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """GPS pings that fail validation, with the reason."""
    return gps.gps_rejected_pings(_wh(spark, folder, warehouse_root, tz).feeds.gps_events)


def fare_model_metrics(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """The fare model's error per vehicle type; with a warehouse, each run's figures are kept in ``fare_model_runs``."""
    figures = models.fare_model_metrics(_wh(spark, folder, warehouse_root, tz).fact_rides_typed)
    return models.keep_figures(figures, f"{warehouse_root.rstrip('/')}/fare_model_runs") if warehouse_root else figures


def payment_failure_model_eval(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Held-out quality of the payment failure model."""
    return models.payment_failure_model_eval(_wh(spark, folder, warehouse_root, tz).feeds.raw_payments)


def fact_rides_as_of(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Rides with the rider and driver versions in force when they were requested."""
    wh = _wh(spark, folder, warehouse_root, tz)
    return history.fact_rides_as_of(wh.clean_rides, wh.feeds.raw_users, wh.feeds.raw_drivers)


def rider_segments(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Riders scored one to five by recency, frequency and spend."""
    return riders.rider_segments(_wh(spark, folder, warehouse_root, tz).clean_rides)


def ride_mart(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """One wide row per ride, stored by pickup date under the warehouse folder (without one, in a temporary folder)."""
    root = f"{warehouse_root.rstrip('/')}/marts" if warehouse_root else new_folder(spark, "marts")
    return refresh_ride_mart(_wh(spark, folder, warehouse_root, tz), root).read(RIDE_MART)


def hourly_supply_demand(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Per UTC hour: requests, those left unanswered, drivers on rides and their minutes of driving."""
    return drivers.hourly_supply_demand(_wh(spark, folder, warehouse_root, tz).ride_log)


def rolling_active_riders(
    spark: SparkSession, folder: str, warehouse_root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Estimated riders of the last 7 and 28 days, from daily summaries stored under the warehouse folder
    (without one, in a temporary folder)."""
    root = f"{warehouse_root.rstrip('/')}/summaries" if warehouse_root else new_folder(spark, "summaries")
    tables = PartedTables(spark, root)
    activity.add_events(tables, _wh(spark, folder, warehouse_root, tz).events, tz)
    return activity.rolling_active_riders(tables.read(activity.TABLE))
