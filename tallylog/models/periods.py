"""Time series models: next-day traffic forecasting and incident detection."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_server_error
from tallylog.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    duration,
    period_number,
    period_start,
    time_literal,
)
from tallylog.functions.urls import url_section
from tallylog.models.linear import fit_classifier, numeric_encoder
from tallylog.operators.fences import enable_shuffle_reuse
from tallylog.operators.incidents import join_open_incidents
from tallylog.operators.series import explode_range, with_trailing_windows
from tallylog.scratch import materialize

SLOT = 10 * MINUTE
_SLOT_FEATURES = ["failing", "worst_section", "slowness", "was_failing", "was_slow"]

# Pseudo-count of normal requests, used to smooth rates and means computed from small samples.
_PRIOR_REQUESTS = 8


def traffic_forecast(logs: DataFrame, day: date) -> DataFrame:
    """Return the actual and forecast request counts for each hour of ``day``.

    The forecast is the median for the same hour over all previous days, counting empty hours as 0.
    This captures daily seasonality and is robust to a single outage or spike.
    """
    midnight = time_literal(datetime.combine(day, time.min))
    hourly_counts = enable_shuffle_reuse(
        logs.filter(F.col("time") < midnight + duration(DAY))
        .groupBy(period_start(HOUR).alias("time_hour"))
        .agg(F.count("*").alias("requests"))
        .select(
            (
                period_number(F.col("time_hour"), HOUR) - period_number(midnight, HOUR)
            ).alias("hour"),
            "requests",
        )
    )
    history_start = hourly_counts.agg(F.min("hour").alias("start")).filter(
        F.col("start") < 0
    )
    hourly_medians = (
        explode_range(history_start, F.col("start"), F.lit(-1), "hour")
        .join(hourly_counts, "hour", "left")
        .groupBy(F.pmod("hour", F.lit(24)).alias("hour"))
        .agg(F.median(F.zeroifnull("requests")).alias("forecast"))
    )
    return (
        logs.sparkSession.range(24)
        .toDF("hour")
        .join(hourly_counts.filter(F.col("hour") >= 0), "hour", "left")
        .join(hourly_medians, "hour", "left")
        .select(
            (midnight + duration(F.col("hour") * HOUR)).alias("time_hour"),
            F.zeroifnull("requests").alias("requests"),
            F.zeroifnull("forecast").alias("forecast"),
        )
    )


def slot_health(logs: DataFrame) -> DataFrame:
    """Compute each ten-minute slot's error rates and its latency relative to the trailing day."""
    log_latency = F.when(F.col("latency") > 0, F.log("latency"))
    section_stats = logs.groupBy(
        period_start(SLOT).alias("slot_start"), url_section(F.col("url"))
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(is_server_error()).alias("failures"),
        F.count(log_latency).alias("timed"),
        F.zeroifnull(F.sum(log_latency)).alias("levels"),
    )
    smoothed_error_rate = F.col("failures") / (F.col("requests") + _PRIOR_REQUESTS)
    slot_stats = section_stats.groupBy("slot_start").agg(
        F.max(smoothed_error_rate).alias("worst_section"),
        *[
            F.sum(name).alias(name)
            for name in ("requests", "failures", "timed", "levels")
        ],
    )

    def health_features(window: WindowSpec) -> dict[str, Column]:
        trailing_day = window.rangeBetween(-DAY // SLOT, 0)
        baseline = F.try_divide(
            F.sum("levels").over(trailing_day), F.sum("timed").over(trailing_day)
        )
        excess = F.col("levels") - F.col("timed") * F.zeroifnull(baseline)
        return {
            "failing": smoothed_error_rate,
            "slowness": excess / (F.col("timed") + _PRIOR_REQUESTS),
        }

    # Tickets lag the actual incident by minutes, so the previous slot is also predictive.
    def lag_features(window: WindowSpec) -> dict[str, Column]:
        previous_slot = window.rangeBetween(-1, -1)
        return {
            "was_failing": F.zeroifnull(F.max("failing").over(previous_slot)),
            "was_slow": F.zeroifnull(F.max("slowness").over(previous_slot)),
        }

    with_health = with_trailing_windows(
        slot_stats, "slot_start", SLOT, DAY // SLOT, health_features
    )
    with_lags = with_trailing_windows(with_health, "slot_start", SLOT, 1, lag_features)
    return with_lags.select("slot_start", "requests", *_SLOT_FEATURES)


def incident_detector(
    logs: DataFrame, incidents: DataFrame, test_from: datetime
) -> DataFrame:
    """Train on the slots before ``test_from`` and predict an incident probability for every slot.

    A slot is labelled ``in_incident`` if any ticket was open at its midpoint.
    """
    slots = materialize(slot_health(logs))
    midpoints = slots.withColumn("time", F.col("slot_start") + duration(SLOT // 2))
    incident_slots = (
        join_open_incidents(midpoints, incidents).select("slot_start").distinct()
    )
    split = F.when(F.col("slot_start") < time_literal(test_from), "train").otherwise(
        "test"
    )
    labelled = (
        slots.join(
            incident_slots.withColumn("in_incident", F.lit(True)), "slot_start", "left"
        )
        .fillna({"in_incident": False})
        .withColumn("split", split)
    )
    training_data = labelled.filter(F.col("split") == "train").select(
        *_SLOT_FEATURES, F.col("in_incident").alias("label"), F.lit(1).alias("weight")
    )
    model = fit_classifier(
        training_data, numeric_encoder(_SLOT_FEATURES), prior_rows=10
    )
    scored = model.score(labelled, "score")
    return scored.select("slot_start", "requests", "in_incident", "split", "score")
