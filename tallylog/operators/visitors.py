"""Client analytics: sessionization, cohort retention and the sign-up funnel.

Each distinct host string is one client. Gateways and bots can heavily skew the data, so no
operator here collects all of a host's requests in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylog.functions.numbers import is_error, is_success
from tallylog.functions.times import MINUTE, duration, period_start, utc_date
from tallylog.operators.filters import filter_not_null
from tallylog.operators.joins import join_lookup
from tallylog.operators.ordered import CHUNK, with_chunks

# A session ends when its client has been idle for longer than this.
IDLE_LIMIT = 30 * MINUTE

SIGNUP_STEPS = ("/", "/account/signup", "/account/signin", "/account")


def number_sessions(intervals: DataFrame, idle_timeout: int) -> DataFrame:
    """Add a ``session`` number to ``(host, started_at, ended_at)`` intervals, which may overlap.

    Intervals at most ``idle_timeout`` apart share a session. Pass pre-aggregated intervals rather
    than raw requests: a time bucket of length ``idle_timeout`` can't contain a longer gap, so one
    interval per host and bucket is enough. This bounds the rows per host by the time range.
    """
    host_window = Window.partitionBy("host").orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "session", F.col("started_at") - active_until > duration(idle_timeout)
    )
    return flagged.withColumn("session", F.count_if("session").over(host_window))


def host_sessions(logs: DataFrame, idle_timeout: int = IDLE_LIMIT) -> DataFrame:
    """Return each session's request, distinct URL and error counts, and its entry and exit URLs."""
    requests = filter_not_null(logs, "host").withColumn(
        "slot", period_start(idle_timeout)
    )
    intervals = requests.groupBy("host", "slot").agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at")
    )
    session_window = Window.partitionBy("host", "session")
    session_lookup = number_sessions(intervals, idle_timeout).select(
        "host",
        "slot",
        F.min("started_at").over(session_window).alias("started_at"),
        F.max("ended_at").over(session_window).alias("ended_at"),
    )
    session_keys = ["host", "started_at", "ended_at"]
    per_url = (
        join_lookup(requests, session_lookup, ["host", "slot"])
        .groupBy(*session_keys, "url")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_error()).alias("errors"),
            F.bool_or(F.col("time") == F.col("started_at")).alias("opens"),
            F.bool_or(F.col("time") == F.col("ended_at")).alias("closes"),
        )
    )
    return per_url.groupBy(*session_keys).agg(
        F.sum("requests").alias("requests"),
        F.count("url").alias("urls"),
        F.sum("errors").alias("errors"),
        F.min(F.when(F.col("opens"), F.col("url"))).alias("entry_url"),
        F.min(F.when(F.col("closes"), F.col("url"))).alias("exit_url"),
    )


def host_retention(logs: DataFrame) -> DataFrame:
    """Compute daily client retention, with cohorts defined by first-seen date."""
    active_days = (
        filter_not_null(logs, "host", "time")
        .select("host", utc_date().alias("day"))
        .distinct()
    )
    cohorts = active_days.withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("host"))
    )
    counts = cohorts.groupBy(
        "cohort_date", F.datediff("day", "cohort_date").alias("day_offset")
    ).agg(F.count("*").alias("hosts"))
    cohort_size = F.max("hosts").over(Window.partitionBy("cohort_date"))
    return counts.withColumn("share", F.col("hosts") / cohort_size)


def signup_funnel(logs: DataFrame, steps: Sequence[str] = SIGNUP_STEPS) -> DataFrame:
    """Count the clients that completed each funnel step, by the date of their first step.

    A step is completed by a successful request for its URL, strictly after the previous step.
    """
    events = filter_not_null(logs, "host", "time").filter(
        F.col("url").isin(*steps) & is_success()
    )
    events = with_chunks(events.select("host", "time", "url"), ["host"]).distinct()

    # Chunks are processed independently, so evaluate every possible starting state:
    # at_<completed>_<step> is when a host entering with `completed` steps would complete `step`.
    chunk_window = Window.partitionBy("host", CHUNK)
    for offset in range(len(steps)):
        step_times = {}
        for completed in range(len(steps) - offset):
            step = completed + offset
            matches_step = F.col("url") == steps[step]
            if offset:
                matches_step &= F.col("time") > F.col(f"at_{completed}_{step - 1}")
            step_times[f"at_{completed}_{step}"] = F.min(
                F.when(matches_step, F.col("time"))
            ).over(chunk_window)
        events = events.withColumns(step_times)
    step_increments = [
        sum(
            F.min(f"at_{completed}_{step}").isNotNull().cast("int")
            for step in range(completed, len(steps))
        )
        for completed in range(len(steps))
    ]
    chunk_progress = events.groupBy("host", CHUNK).agg(
        F.min("at_0_0").alias("started_at"),
        F.array(*step_increments, F.lit(0)).alias("gains"),
    )

    steps_reached = F.aggregate(
        F.sort_array(F.collect_list(F.struct(CHUNK, "gains"))),
        F.lit(0),
        lambda acc, chunk: acc + F.get(chunk["gains"], acc),
    )
    host_progress = chunk_progress.groupBy("host").agg(
        F.min("started_at").cast("date").alias("start_date"),
        steps_reached.alias("reached"),
    )
    step_counts = [F.count_if(F.col("reached") > step) for step in range(len(steps))]
    started_hosts = filter_not_null(host_progress, "start_date")
    daily_counts = started_hosts.groupBy("start_date").agg(
        F.array(*step_counts).alias("through")
    )
    return daily_counts.select(
        "*", F.posexplode("through").alias("index", "hosts")
    ).select(
        "start_date",
        (F.col("index") + 1).alias("step"),
        F.get(F.lit(list(steps)), "index").alias("url"),
        "hosts",
        (F.col("hosts") / F.get("through", 0)).alias("share"),
    )
