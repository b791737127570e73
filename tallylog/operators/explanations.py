"""Root cause analysis: attribute an incident's excess errors and latency to traffic slices."""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylog.functions.clients import NONE, agent_family, client_network
from tallylog.functions.numbers import is_server_error
from tallylog.functions.urls import route, url_section
from tallylog.operators.incidents import join_open_incidents
from tallylog.operators.joins import materialize_lookup, join_lookup
from tallylog.operators.ranking import top_per_group
from tallylog.scratch import materialize

DIMENSIONS = ["section", "route", "method", "network", "software"]

_INCIDENT_SYMPTOM_KEYS = ["incident_id", "symptom"]
_METRIC_COLUMNS = ["requests", "observed", "expected"]

# A request is slow if it exceeds its route's 95th percentile, assuming log-normal latency.
_SLOW_RATE = 0.05
_SLOW_DEVIATIONS = 1.645

# A route's own statistics outweigh the site-wide prior once it has more requests than this.
_PRIOR_REQUESTS = 5

# With many narrow slices, some look significant by chance. Each condition therefore subtracts a
# penalty from the slice's log likelihood and multiplies its fit by a discount factor.
_CONDITION_PENALTY = 3.0
_CONDITION_DISCOUNT = 0.85


def explain_incidents(
    logs: DataFrame,
    incidents: DataFrame,
    max_findings: int = 3,
    min_share: float = 0.1,
    min_z_score: float = 3.0,
    endpoint: Column | None = None,
) -> DataFrame:
    """Find the traffic slices that best explain each incident's excess, per ``symptom``.

    The symptoms are ``server_errors`` and ``slow_requests``. A slice filters on any subset of
    `DIMENSIONS`, with null as a wildcard. Its excess is the ``observed`` symptom count minus the
    count ``expected`` for the same routes outside of incidents. The ticket's URL prefix is included
    for reference only, so a finding can confirm or correct it.

    Slices are selected greedily, each from the requests not covered by earlier ones. A finding must
    account for ``min_share`` of the incident's excess and be ``min_z_score`` standard deviations
    above baseline. An incident with no findings, such as a false alarm, gets the symptom ``none``.

    If paths contain names or tokens, nearly every route is unseen and has no baseline. In that case
    pass a learned template as ``endpoint``, or paths that are always slow will be falsely flagged.
    """
    endpoint = route(F.col("url")) if endpoint is None else endpoint
    cells = materialize(_aggregate_symptom_cells(logs, incidents, endpoint))
    totals = materialize_lookup(
        cells.groupBy(*_INCIDENT_SYMPTOM_KEYS).agg(
            F.sum(_excess()).alias("incident_excess")
        )
    )
    excess_share = _excess() / F.greatest("incident_excess", _excess())
    findings_by_rank = []
    for rank in range(1, max_findings + 1):
        candidates = (
            join_lookup(
                _score_slices(cells).filter(F.col("z_score") >= min_z_score),
                totals,
                _INCIDENT_SYMPTOM_KEYS,
            )
            .withColumn("excess_share", excess_share)
            .filter(F.col("excess_share") >= min_share)
        )
        best_slices = materialize(
            top_per_group(
                candidates, _INCIDENT_SYMPTOM_KEYS, [F.desc("fit"), *DIMENSIONS], 1
            )
        )
        findings_by_rank.append(
            best_slices.withColumn("position", F.lit(rank).cast("bigint"))
        )
        if best_slices.isEmpty():
            break
        cells = _exclude_slices(cells, best_slices)

    findings = reduce(DataFrame.unionByName, findings_by_rank).withColumn(
        "slice", _slice_description()
    )
    finding_cols = [
        "symptom",
        "position",
        "slice",
        *DIMENSIONS,
        *_METRIC_COLUMNS,
        "excess_share",
        "z_score",
    ]
    return (
        incidents.join(findings, "incident_id", "left")
        .select(
            "incident_id", F.col("url_prefix").alias("ticket_prefix"), *finding_cols
        )
        .fillna({"symptom": "none", "position": 1})
    )


def _aggregate_symptom_cells(
    logs: DataFrame, incidents: DataFrame, endpoint: Column
) -> DataFrame:
    """Aggregate observed and expected symptom counts per incident at the finest dimension grain."""
    url, latency = F.col("url"), F.col("latency")
    requests = join_open_incidents(logs, incidents, "left").select(
        "incident_id",
        F.coalesce(url_section(url), F.lit(NONE)).alias("section"),
        F.coalesce(endpoint, F.lit(NONE)).alias("route"),
        F.coalesce("method", F.lit(NONE)).alias("method"),
        client_network(F.col("host")).alias("network"),
        agent_family(F.col("useragent")).alias("software"),
        is_server_error().alias("failed"),
        F.when(latency > 0, F.log(latency)).alias("level"),
    )
    is_baseline = F.col("incident_id").isNull()
    route_baselines, site_baseline = _compute_baselines(requests.filter(is_baseline))
    incident_requests = join_lookup(
        requests.filter(~is_baseline), route_baselines, ["route"], "left"
    ).fillna(site_baseline)
    error_metrics = F.struct(
        F.lit("server_errors").alias("symptom"),
        F.count("*").alias("requests"),
        F.count_if("failed").alias("observed"),
        F.sum("failure_rate").alias("expected"),
    )
    latency_metrics = F.struct(
        F.lit("slow_requests").alias("symptom"),
        F.count("level").alias("requests"),
        F.count_if(F.col("level") > F.col("slow_above")).alias("observed"),
        (F.count("level") * _SLOW_RATE).alias("expected"),
    )
    return (
        incident_requests.groupBy("incident_id", *DIMENSIONS)
        .agg(F.array(error_metrics, latency_metrics).alias("symptoms"))
        .select("incident_id", *DIMENSIONS, F.inline("symptoms"))
        .filter(F.col("requests") > 0)
    )


def _compute_baselines(
    baseline_requests: DataFrame,
) -> tuple[DataFrame, dict[str, float]]:
    """Compute the baseline ``failure_rate`` and ``slow_above``, per route and site-wide."""
    log_latency = F.col("level")
    route_stats = materialize(
        baseline_requests.groupBy("route").agg(
            F.count("*").alias("requests"),
            F.count_if("failed").alias("failures"),
            F.count(log_latency).alias("timed"),
            F.zeroifnull(F.sum(log_latency)).alias("levels"),
            F.zeroifnull(F.sum(log_latency * log_latency)).alias("squares"),
        )
    )
    site_stats = route_stats.agg(
        *[F.zeroifnull(F.sum(c)).alias(c) for c in route_stats.columns[1:]]
    ).first()
    site_failure_rate = (site_stats.failures + 0.5) / (site_stats.requests + 1)
    site_mean, site_mean_square = (
        total / max(site_stats.timed, 1)
        for total in (site_stats.levels, site_stats.squares)
    )

    def smoothed_mean(sum_col: str, count_col: str, prior: float) -> Column:
        return (F.col(sum_col) + _PRIOR_REQUESTS * prior) / (
            F.col(count_col) + _PRIOR_REQUESTS
        )

    route_mean = smoothed_mean("levels", "timed", site_mean)
    route_stddev = F.sqrt(
        F.greatest(
            smoothed_mean("squares", "timed", site_mean_square) - route_mean**2,
            F.lit(1e-4),
        )
    )
    route_baselines = route_stats.select(
        "route",
        smoothed_mean("failures", "requests", site_failure_rate).alias("failure_rate"),
        (route_mean + _SLOW_DEVIATIONS * route_stddev).alias("slow_above"),
    )
    site_stddev = max(site_mean_square - site_mean**2, 1e-4) ** 0.5
    slow_threshold = (
        site_mean + _SLOW_DEVIATIONS * site_stddev if site_stats.timed else float("inf")
    )
    return route_baselines, {
        "failure_rate": site_failure_rate,
        "slow_above": slow_threshold,
    }


def _score_slices(cells: DataFrame) -> DataFrame:
    """Score every slice whose observed count exceeds its expected count.

    ``z_score`` measures the significance of the excess, based on a Poisson likelihood ratio.
    ``fit`` measures how well the slice isolates it: the variance explained by a single elevated
    rate within the slice.
    """
    url_hierarchy = [[], ["section"], ["section", "route"]]
    groupings = product(
        url_hierarchy, [[], ["method"]], [[], ["network"]], [[], ["software"]]
    )
    slices = cells.groupingSets(
        [sum(grouping, _INCIDENT_SYMPTOM_KEYS) for grouping in groupings],
        *_INCIDENT_SYMPTOM_KEYS,
        *DIMENSIONS,
    )
    observed = F.col("observed")
    expected = F.col("expected")
    num_conditions = sum(F.col(name).isNotNull().cast("int") for name in DIMENSIONS)
    penalized_llr = (
        observed * F.log(observed / expected)
        - _excess()
        - _CONDITION_PENALTY * num_conditions
    )
    fit = (
        _excess() ** 2
        / F.col("requests")
        * F.pow(F.lit(_CONDITION_DISCOUNT), num_conditions)
    )
    return (
        slices.agg(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS])
        .filter(observed > expected)
        .withColumn("z_score", F.sqrt(2 * F.greatest(penalized_llr, F.lit(0.0))))
        .withColumn("fit", F.round(fit, 6))
    )


def _exclude_slices(cells: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the cells outside the slice selected for their incident and symptom.

    If no slice was selected for an incident and symptom, all of its cells are dropped.
    """
    selected = slices.select(
        *_INCIDENT_SYMPTOM_KEYS, F.struct(*DIMENSIONS).alias("picked")
    )
    matches = (
        F.coalesce(F.col("picked")[name] == F.col(name), F.lit(True))
        for name in DIMENSIONS
    )
    return (
        join_lookup(cells, selected, _INCIDENT_SYMPTOM_KEYS)
        .filter(~reduce(and_, matches))
        .drop("picked")
    )


def _slice_description() -> Column:
    label = F.concat_ws(
        ", ", *[F.concat(F.lit(f"{name}="), name) for name in DIMENSIONS]
    )
    default_label = F.when(F.col("position") == 1, "all traffic").otherwise(
        "all other traffic"
    )
    return F.when(label == "", default_label).otherwise(label)


def _excess() -> Column:
    return F.col("observed") - F.col("expected")
