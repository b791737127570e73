"""Client models: bot detection and host clustering."""

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.functions.clients import device_kind, is_blank
from tallylog.functions.numbers import is_error, status_code
from tallylog.functions.times import SECOND, micros_between, time_literal
from tallylog.functions.urls import url_path
from tallylog.models.linear import (
    MAX_ITERATIONS,
    fit_classifier,
    numeric_encoder,
    warn_if_not_converged,
)
from tallylog.operators.filters import filter_not_null
from tallylog.scratch import materialize
from tallylog.session import run_concurrently

_ASSET_PATTERN = r"\.(?:css|js|png|svg|jpe?g|gif|ico|webp|woff2?)\z"


def host_behaviour(logs: DataFrame) -> DataFrame:
    """Aggregate ``requests`` and behavioural features per host. No feature uses the address."""
    device = device_kind(F.col("useragent"))
    indicators = {
        "assets": url_path(F.col("url")).rlike(_ASSET_PATTERN),
        "no_referer": is_blank(F.col("referer")),
        "declared_bot": device == "bot",
        "unknown_device": device == "other",
        "posts": F.col("method") == "POST",
        "heads": F.col("method") == "HEAD",
        "not_found": status_code() == 404,
        "refused": status_code().isin(401, 403),
        "cached": status_code() == 304,
        "home_page": F.col("url") == "/",
        "at_night": F.hour("time") < 6,
    }
    host_url_stats = (
        filter_not_null(logs, "host")
        .groupBy("host", "url")
        .agg(
            F.count("*").alias("requests"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in indicators.items()
            ],
        )
    )
    requests = F.sum("requests")
    duration_seconds = (
        F.zeroifnull(micros_between(F.min("first"), F.max("last"))) / SECOND
    )
    return host_url_stats.groupBy("host").agg(
        requests.alias("requests"),
        F.log(requests).alias("volume"),
        (F.count("url") / requests).alias("variety"),
        F.log1p(duration_seconds / requests).alias("pause"),
        *[(F.sum(name) / requests).alias(name) for name in indicators],
    )


def get_latest_labels(labels: DataFrame, test_from: datetime) -> DataFrame:
    """Return each host's latest label and its ``train`` or ``test`` split. Ties resolve to bot."""
    latest = F.max(F.struct("reviewed_at", "is_bot"))
    split = F.when(latest["reviewed_at"] < time_literal(test_from), "train").otherwise(
        "test"
    )
    return (
        filter_not_null(labels, "is_bot")
        .groupBy("host")
        .agg(latest["is_bot"].alias("is_bot"), split.alias("split"))
    )


def bot_host_classifier(
    logs: DataFrame, labels: DataFrame, test_from: datetime
) -> DataFrame:
    """Predict a ``bot_score`` for every host, training on labels reviewed before ``test_from``."""
    host_features = host_behaviour(logs)
    feature_cols = host_features.drop("host", "requests").columns
    hosts = materialize(
        host_features.join(get_latest_labels(labels, test_from), "host", "left")
    )
    train_df = hosts.filter(F.col("split") == "train").select(
        *feature_cols, F.col("is_bot").alias("label"), F.lit(1).alias("weight")
    )
    scored_df = fit_classifier(
        train_df, numeric_encoder(feature_cols), prior_rows=10
    ).score(hosts, "bot_score")
    split = F.coalesce("split", F.lit("unlabeled")).alias("split")
    return scored_df.select("host", "requests", "is_bot", split, "bot_score")


def host_clusters(logs: DataFrame, k: int = 5, n_init: int = 3) -> DataFrame:
    """Assign each host to one of ``k`` clusters by request count, distinct URLs and error rate.

    The counts are log-transformed and all three features are standardized. K-means can converge to
    a poor local optimum, so the model with the lowest training cost out of ``n_init`` runs is kept.
    """
    hosts = materialize(
        filter_not_null(logs, "host")
        .groupBy("host")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("url").alias("urls"),
            (F.count_if(is_error()) / F.count("*")).alias("error_rate"),
        )
    )
    feature_cols = [F.log1p("requests"), F.log1p("urls"), F.col("error_rate")]
    stats = hosts.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in feature_cols
        ]
    ).first()
    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(feature_cols, stats)
        if varies
    ]
    if not scaled_cols:
        return hosts.withColumn("cluster", F.lit(0))

    feature_vector = array_to_vector(F.array(*scaled_cols))
    # Most hosts share their feature values with many others, so weight distinct points by count.
    points = materialize(hosts.groupBy("requests", "urls", "error_rate").count())
    points = points.withColumn("features", feature_vector)
    kmeans = KMeans(
        k=k,
        weightCol="count",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
    )
    fit_jobs = [
        partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(logs.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    warn_if_not_converged(best_model.summary.numIter)
    return best_model.transform(hosts.withColumn("features", feature_vector)).drop(
        "features"
    )
