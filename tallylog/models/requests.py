"""Request-level models that predict latency and error probability.

Requests are grouped by their features first, so the cost of training iterations and scoring scales
with the number of distinct feature combinations rather than the number of requests.
"""

from datetime import datetime
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.clients import agent_family, device_kind, referer_site
from tallylog.functions.numbers import is_error
from tallylog.functions.urls import route, url_section
from tallylog.models.linear import (
    Scorer,
    fit_classifier,
    fit_regression,
    hashing_encoder,
)
from tallylog.operators.filters import filter_before, filter_since
from tallylog.operators.joins import join_lookup

_LATENCY_FEATURES = ["route", "method", "size_band", "day_part"]
_RISK_FEATURES = ["route", "method", "software", "device", "came_from"]
_FALLBACK_FEATURES = ["folder", "area", "extension", "method_in_area"]

_MAX_LATENCY = 2**31


def fit_latency_model(logs: DataFrame) -> Scorer:
    """Fit a regression of log latency on route, method, response size and time of day."""
    training_data = (
        _with_latency_features(logs.filter(F.col("latency") > 0))
        .groupBy(*_LATENCY_FEATURES)
        .agg(F.avg(F.log("latency")).alias("label"), F.count("*").alias("weight"))
    )
    encoder = hashing_encoder([*_LATENCY_FEATURES, *_FALLBACK_FEATURES])
    return fit_regression(_with_fallback_features(training_data), encoder, prior_rows=2)


def predict_latency(model: Scorer, logs: DataFrame) -> DataFrame:
    """Add ``predicted_latency``, the typical latency in milliseconds for the request's features."""
    scored = _score(
        model, _with_latency_features(logs), _LATENCY_FEATURES, "log_latency"
    )
    clipped = F.least(F.greatest("log_latency", F.lit(0.0)), F.lit(log(_MAX_LATENCY)))
    return scored.select(*logs.columns, F.exp(clipped).alias("predicted_latency"))


def latency_model(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the requests before ``cutoff`` and predict latency for those at or after it."""
    model = fit_latency_model(filter_before(logs, cutoff))
    test_data = filter_since(logs, cutoff).select(
        "host", "time", "method", "url", "bytes", "latency"
    )
    return predict_latency(model, test_data)


def fit_error_model(logs: DataFrame) -> Scorer:
    """Fit an error classifier on route, method, referring site and user agent features."""
    training_data = (
        _with_risk_features(logs)
        .groupBy(*_RISK_FEATURES, is_error().alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    encoder = hashing_encoder([*_RISK_FEATURES, *_FALLBACK_FEATURES])
    return fit_classifier(
        _with_fallback_features(training_data), encoder, prior_rows=10
    )


def predict_error_risk(model: Scorer, logs: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability that the request fails."""
    scored = _score(model, _with_risk_features(logs), _RISK_FEATURES, "risk")
    return scored.select(*logs.columns, "risk")


def error_risk_model(logs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the requests before ``cutoff`` and return risk and actual outcome for the rest."""
    model = fit_error_model(filter_before(logs, cutoff))
    scored = predict_error_risk(model, filter_since(logs, cutoff))
    return scored.select(
        "host", "time", "method", "url", is_error().alias("is_error"), "risk"
    )


def _score(
    model: Scorer, requests: DataFrame, feature_cols: list[str], output_col: str
) -> DataFrame:
    predictions = model.score(
        _with_fallback_features(requests.select(*feature_cols).distinct()), output_col
    )
    return join_lookup(
        requests, predictions.select(*feature_cols, output_col), feature_cols, "left"
    )


def _with_latency_features(logs: DataFrame) -> DataFrame:
    return logs.withColumns(
        {
            "route": route(F.col("url")),
            "size_band": F.floor(F.log2(F.col("bytes") + 1.0)).cast("string"),
            "day_part": F.floor(F.hour("time") / 4).cast("string"),
        }
    )


def _with_risk_features(logs: DataFrame) -> DataFrame:
    return logs.withColumns(
        {
            "route": route(F.col("url")),
            "software": agent_family(F.col("useragent")),
            "device": device_kind(F.col("useragent")),
            "came_from": referer_site(F.col("referer")),
        }
    )


def _with_fallback_features(df: DataFrame) -> DataFrame:
    """Add coarser features that generalize to routes not seen in training."""
    normalized_section = F.regexp_replace(url_section(F.col("route")), "[0-9]+", "0")
    return df.withColumns(
        {
            "folder": F.substring_index("route", "/", 3),
            "area": normalized_section,
            "extension": F.regexp_extract("route", r"\.(\w+)\z", 1),
            "method_in_area": F.concat_ws(" ", "method", normalized_section),
        }
    )
