"""Model-based jobs on Spark MLlib: fare prediction, payment failure scoring,
demand forecasting, rider churn scoring and pickup zones.

Training and scoring run as distributed MLlib stages over DataFrames; features
are built with built-in column expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.text import COMPLETED, REQUESTED, trimmed_lower, trimmed_upper
from tripyard.functions.times import MICROS_PER_HOUR, iso_weekday, local_date, local_hour, parse_instant
from tripyard.operators.sequences import position_in_sequence, previous_in_sequence, time_bucket
from tripyard.operators.star import broadcast_if_small
from tripyard.session import saved

FARE_TEST_FROM = "2025-11-15"
MAX_TRAINING_MINUTES = 180.0


def fare_model(fact_rides_typed: DataFrame, test_from: str = FARE_TEST_FROM) -> DataFrame:
    """Predicted beside actual fares of the completed rides from ``test_from`` on."""
    return predicted_fares(fact_rides_typed, test_from).select("ride_id", "fare", "predicted_fare")


def fare_model_metrics(fact_rides_typed: DataFrame, test_from: str = FARE_TEST_FROM) -> DataFrame:
    """Per vehicle type, held-out rides, their mean fare and the fare model's mean absolute error."""
    return predicted_fares(fact_rides_typed, test_from).groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("fare").alias("mean_fare"),
        F.avg(F.abs(F.col("predicted_fare") - F.col("fare"))).alias("mae"),
    )


def keep_figures(figures: DataFrame, folder: str) -> DataFrame:
    """Append ``figures`` to the Parquet table ``folder`` with the time of the run in ``run_at``; returns them."""
    figures = saved(figures, "figures")
    figures.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(folder)
    return figures


def predicted_fares(fact_rides_typed: DataFrame, test_from: str = FARE_TEST_FROM) -> DataFrame:
    """Predict completed rides' fares from duration and vehicle type.

    A linear model with a base fare and a per-minute rate for each vehicle
    type (type one-hot plus type x duration) is fitted on rides picked up
    before ``test_from`` and applied to the rides from that date on.
    """
    d = F.col("ride_duration_in_min")
    usable = saved(fact_rides_typed.where(
        (F.col("ride_status") == COMPLETED) & F.col("fare").isNotNull() & (d > 0) & (d <= MAX_TRAINING_MINUTES)
    ).select("ride_id", "fare", d.alias("minutes"), "vehicle_type", "pickup_date"), "fare-features")  # read by each fitted stage and the scoring
    usable = usable.withColumn("type", F.coalesce("vehicle_type", F.lit("(unknown)")))
    split = F.col("pickup_date") < F.to_date(F.lit(test_from))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_index", outputCol="type_vec", dropLast=False, handleInvalid="keep"),
        Interaction(inputCols=["type_vec", "minutes"], outputCol="type_minutes"),
        VectorAssembler(inputCols=["type_vec", "type_minutes"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="fare", predictionCol="predicted_fare",
                         fitIntercept=False, regParam=1e-6),
    ])
    model = pipeline.fit(usable.where(split))
    return model.transform(usable.where(~split)).select("ride_id", "vehicle_type", "fare", "predicted_fare")


def payment_failure_model(raw_payments: DataFrame, test_from: str = FARE_TEST_FROM) -> DataFrame:
    """Later payment attempts with the probability that they fail."""
    _, scored = _scored_attempts(raw_payments, test_from)
    return scored.select("payment_id", "ride_id", "paid_at", "mode", "failure_probability",
                         F.col("failed").cast("boolean").alias("failed"))


def payment_failure_model_eval(raw_payments: DataFrame, test_from: str = FARE_TEST_FROM) -> DataFrame:
    """One row: how well the failure model orders held-out attempts, beside the failure rate of their mode.

    Both are areas under the ROC curve, equal scores counting half, and null
    when the held-out attempts hold no failure or no success.
    """
    trained, scored = _scored_attempts(raw_payments, test_from)
    rates = trained.groupBy("mode").agg(F.avg("failed").alias("rate"))
    tested = saved(
        scored.select("mode", "failed", "failure_probability").join(broadcast_if_small(rates), "mode", "left")
        .select("failed", "failure_probability", F.coalesce("rate", F.lit(0.0)).alias("mode_rate")),
        "scored-attempts",
    )
    counts = tested.agg(F.count(F.lit(1)), F.coalesce(F.sum("failed"), F.lit(0.0)).cast("long")).first()

    def area(score: str) -> float | None:
        if not 0 < counts[1] < counts[0]:
            return None
        # numBins=0 keeps every distinct score.
        return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="failed", numBins=0).evaluate(tested)

    return raw_payments.sparkSession.createDataFrame(
        [(trained.count(), counts[0], counts[1], area("failure_probability"), area("mode_rate"))],
        "train_attempts long, test_attempts long, test_failed long, auc double, mode_auc double",
    )


def _scored_attempts(raw_payments: DataFrame, test_from: str) -> tuple[DataFrame, DataFrame]:
    """The attempts that the failure model learns from, and the later ones with their failure probability.

    Settled attempts (SUCCESS or FAILED, exact repeats once) with a valid time
    are split by time; a logistic regression on mode, amount, hour of day,
    weekday and the ride's attempt history so far (earlier attempts, seconds
    since the previous one) is fitted on the earlier attempts and scores the
    later ones. Only information available when an attempt is made is used.
    A payment without a ride, or one with several rows, has no history.
    """
    attempts = raw_payments.dropDuplicates().select(
        "payment_id", "ride_id", "amount", trimmed_upper("payment_status").alias("status"),
        F.coalesce(trimmed_lower("payment_mode"), F.lit("unknown")).alias("mode"),
        parse_instant("paid_at").alias("paid_at"),
    ).where(F.col("status").isin("SUCCESS", "FAILED") & F.col("paid_at").isNotNull())
    # A ride's attempt history, in hour buckets so that a ride with very many attempts is not one task.
    order, bucket = ["paid_at", "payment_id"], time_bucket("paid_at")
    attempts = attempts.withColumn(
        "__ride", F.coalesce("ride_id", F.concat(F.lit("no ride "), F.xxhash64(*attempts.columns).cast("string"))))
    repeated = attempts.where("payment_id is not null").groupBy("payment_id").agg(
        (F.count(F.lit(1)) > 1).alias("__repeated")).where("__repeated")
    history = position_in_sequence(
        previous_in_sequence(attempts, ["__ride"], order, bucket, ["paid_at"]), ["__ride"], order, bucket, "__earlier",
    ).join(repeated, "payment_id", "left")
    has_history = F.col("__repeated").isNull()
    gap = F.when(has_history, F.unix_seconds("paid_at") - F.unix_seconds("prev_paid_at"))
    data = history.select(
        "payment_id", "ride_id", "mode", "paid_at",
        F.when(has_history, F.col("__earlier")).otherwise(F.lit(0)).cast("double").alias("earlier_attempts"),
        F.coalesce(F.log1p(F.greatest(gap, F.lit(0)).cast("double")), F.lit(0.0)).alias("log_gap"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        (F.col("amount") < 0).cast("double").alias("negative_amount"),
        local_hour("paid_at").cast("double").alias("hour"),
        iso_weekday(local_date("paid_at")).cast("string").alias("weekday"),
        (F.col("status") == "FAILED").cast("double").alias("failed"),
    ).fillna(0.0, ["negative_amount"])
    data = saved(data, "payment-features")  # read by the fit and the scoring
    split = F.col("paid_at") < parse_instant(F.lit(f"{test_from}T00:00:00Z"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["mode", "weekday"], outputCols=["mode_i", "weekday_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["mode_i", "weekday_i"], outputCols=["mode_v", "weekday_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["mode_v", "weekday_v", "amount", "amount_missing", "negative_amount", "hour",
                                   "earlier_attempts", "log_gap"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="failed", regParam=0.01),
    ])
    model = pipeline.fit(data.where(split))
    scored = model.transform(data.where(~split)).withColumn(
        "failure_probability", vector_to_array("probability")[1])
    return data.where(split), scored


FORECAST_DAYS = 14
HISTORY_WEEKS = 4


def demand_forecast(events: DataFrame, days: int = FORECAST_DAYS, history_weeks: int = HISTORY_WEEKS,
                    history_end: str | None = None) -> DataFrame:
    """Hourly ride requests for the ``days`` after the last observed hour
    (or after ``history_end``, an ISO-8601 instant, using only earlier requests).

    Seasonal average: each future hour gets the mean request count of the same
    weekday and hour over the last ``history_weeks`` weeks (hours without
    requests count as zero), scaled by the ratio of the last week's volume to
    that window's weekly mean.
    """
    requests = events.where((F.col("event_type") == REQUESTED) & F.col("event_time").isNotNull())
    if history_end is not None:
        requests = requests.where(F.col("event_time") < parse_instant(F.lit(history_end)))
    hourly = requests.groupBy(F.window("event_time", "1 hour").start.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    last_hour = hourly.agg(F.max("hour")).first()[0]
    if last_hour is None:
        empty = hourly.select(F.col("hour").alias("hour_start"), F.col("n").cast("double").alias("forecast_requests"))
        return empty.limit(0)
    last = F.lit(last_hour).cast("timestamp")
    recent = hourly.where(F.col("hour") > last - F.expr(f"INTERVAL {history_weeks * 7 * 24} HOURS"))
    in_last_week = F.col("hour") > last - F.expr("INTERVAL 168 HOURS")
    slot = [iso_weekday(local_date("hour")).alias("weekday"), local_hour("hour").alias("hour_of_day")]
    all_slots = Window.partitionBy()  # at most 168 rows: one per weekday and hour
    profile = recent.groupBy(*slot).agg(
        (F.sum("n") / F.lit(history_weeks)).alias("mean_requests"),
        F.coalesce(F.sum(F.when(in_last_week, F.col("n"))), F.lit(0)).alias("last_week"),
    ).withColumn(
        "trend", F.coalesce(F.sum("last_week").over(all_slots) / F.sum("mean_requests").over(all_slots), F.lit(1.0))
    )
    steps = hourly.sparkSession.range(1, days * 24 + 1)
    future = steps.select(F.timestamp_micros(F.unix_micros(last) + F.col("id") * F.lit(MICROS_PER_HOUR)).alias("hour"))
    trend = profile.agg(F.first("trend")).first()[0] or 1.0
    forecast = future.select("hour", *slot).join(profile.drop("trend"), ["weekday", "hour_of_day"], "left")
    return forecast.select(
        F.col("hour").alias("hour_start"),
        (F.coalesce("mean_requests", F.lit(0.0)) * F.lit(float(trend))).alias("forecast_requests"),
    )


CHURN_DAYS = 30


def rider_churn_model(clean_rides: DataFrame, clean_users: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Score riders by the probability of taking no ride in the next ``horizon_days``.

    Recency, frequency, spend and tenure are computed as of two cut-offs: the
    last ride start minus ``horizon_days`` (labelled by whether the rider rode
    in the following ``horizon_days``) to fit a logistic regression, and the
    last ride start itself to score every rider seen so far.
    """
    rides = clean_rides.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    rides = saved(rides.select("user_id", "start_time", "status", "fare"), "dated-rides")  # read for both cut-offs and the labels
    t_end = rides.agg(F.max("start_time")).first()[0]
    end = F.lit(t_end).cast("timestamp")
    cutoff_train = end - F.expr(f"INTERVAL {horizon_days} DAYS")

    def features(cutoff) -> DataFrame:
        past = rides.where(F.col("start_time") <= cutoff)
        return past.groupBy("user_id").agg(
            ((F.unix_seconds(cutoff) - F.unix_seconds(F.max("start_time"))) / 86400.0).alias("recency_days"),
            ((F.unix_seconds(cutoff) - F.unix_seconds(F.min("start_time"))) / 86400.0).alias("tenure_days"),
            F.count(F.lit(1)).cast("double").alias("rides"),
            F.count(F.when(F.col("status") == COMPLETED, 1)).cast("double").alias("completed"),
            F.coalesce(F.sum("fare"), F.lit(0.0)).alias("spend"),
        )

    active_after = rides.where(F.col("start_time") > cutoff_train).select("user_id").distinct()
    labelled = features(cutoff_train).join(active_after.withColumn("rode", F.lit(1)), "user_id", "left").withColumn(
        "churned", F.col("rode").isNull().cast("double")
    )
    assembler = VectorAssembler(
        inputCols=["recency_days", "tenure_days", "rides", "completed", "spend"], outputCol="features"
    )
    model = Pipeline(stages=[assembler, LogisticRegression(labelCol="churned", regParam=0.01)]).fit(labelled)
    known = clean_users.select("user_id", F.lit(True).alias("__known"))
    scored = model.transform(features(end)).join(known, "user_id", "left")
    return scored.select(
        "user_id", "recency_days", "rides", "spend",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.coalesce("__known", F.lit(False)).alias("known"),
    )


PICKUP_ZONES = 8


def kmeans_pickup_zones(clean_pings: DataFrame, k: int = PICKUP_ZONES, seed: int = 7) -> DataFrame:
    """Pickup zones: k-means (k-means|| initialisation) over each ride's first GPS position.

    One row per zone: its centre, ride count, and the mean and largest
    distance of its rides from the centre in degrees.
    """
    first = clean_pings.groupBy("ride_id").agg(
        F.min(F.struct("event_time", "gps_event_id", "latitude", "longitude")).alias("p")
    ).select("ride_id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(first)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="zone").fit(points)
    assigned = model.transform(points)
    centres = model.clusterCenters()
    centre_rows = assigned.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)], "zone int, centre_lat double, centre_lon double"
    )
    with_centre = assigned.join(F.broadcast(centre_rows), "zone")
    dist = F.sqrt(
        F.pow(F.col("latitude") - F.col("centre_lat"), 2) + F.pow(F.col("longitude") - F.col("centre_lon"), 2)
    )
    return with_centre.groupBy("zone", "centre_lat", "centre_lon").agg(
        F.count(F.lit(1)).alias("rides"), F.avg(dist).alias("mean_distance_deg"), F.max(dist).alias("max_distance_deg")
    )
