"""Detect disruption episodes, where delay or loss is far above the baseline for a route and hour.

Each run yields two metrics, which go through the same pipeline. ``loss`` is 1 if the run was lost
and 0 if it completed. ``delay`` is its median delay, asinh-transformed to compress values beyond a
few minutes. Large delays are never filtered out. Instead, to keep a single faulty clock from being
flagged as a disruption, an episode must remain anomalous without its most delayed run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    median,
    sequence,
    session_window,
    sinh,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from kerbwatch.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    is_weekday,
    local_hour,
    to_micros,
    micros_between,
    operating_date,
    period_of,
    period_start,
    add_duration,
)
from kerbwatch.functions.numbers import clip, binomial_deviance_residual
from kerbwatch.operators.delays import DELAY_COLUMN
from kerbwatch.operators.runs import RUN_KEY, filter_decided_runs, is_lost, whole_runs
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study

# In standard errors above the baseline: the score an hour needs to extend a window, and the score
# the whole window must reach. The second is high because every route is tested in every hour.
ELEVATED_SCORE_THRESHOLD = 1.5
ANOMALY_SCORE_THRESHOLD = 4.5

# With enough runs any difference is significant, so an episode also needs a minimum effect size.
MIN_EXCESS_SECONDS = 20.0
MIN_EXCESS_LOSS = 0.05

_ASINH_SCALE_SECONDS = 180
_MIN_VARIANCE = 0.01

# Prior weight, in runs, used to shrink small-sample estimates towards the coarser estimate.
_PRIOR_RUNS = 10

_ROUTE_KEY = ["operator", "route_id"]


def aggregate_route_hours(
    observations: DataFrame,
    counts: DataFrame,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Aggregate the number of ``runs`` and their metric values per kind, route and clock hour.

    A run's delay is bucketed by its mean observation time, and its loss by when it was last seen.
    """
    # Stored dates split runs at midnight, which would look like a spike in losses every night.
    redated = observations.withColumn("service_date", operating_date("first_seen_at"))
    mean_seen_at = timestamp_seconds(avg(unix_seconds("first_seen_at")))
    delays = (
        redated.filter(col(DELAY_COLUMN).isNotNull() & (col("trip_id") != ""))
        .groupBy(*_ROUTE_KEY, *RUN_KEY)
        .agg(
            mean_seen_at.alias("at"),
            asinh(median(DELAY_COLUMN) / _ASINH_SCALE_SECONDS).alias("value"),
        )
        .select(lit("delay").alias("kind"), *_ROUTE_KEY, "at", "value")
    )
    losses = filter_decided_runs(
        whole_runs(observations, counts, study.as_of, rule)
    ).select(lit("loss"), *_ROUTE_KEY, "last_seen", is_lost().cast("double"))
    return (
        delays.union(losses)
        .groupBy(
            "kind", *_ROUTE_KEY, period_start(period_of("at", HOUR), HOUR).alias("hour")
        )
        .agg(
            count("*").alias("runs"),
            F.sum("value").alias("total"),
            F.sum(col("value") ** 2).alias("squares"),
            F.max("value").alias("peak"),
        )
    )


def with_baseline(route_hours: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add the per-run baseline (``normal``) and ``variance`` to :func:`aggregate_route_hours` rows.

    The baseline is the sum of three terms: the operator's mean for that local hour and day type,
    the route's offset from it, and the route's additional offset for that hour. Route offsets are
    computed leave-one-out, so that a disrupted hour does not inflate its own baseline.
    """
    slot = struct(is_weekday(operating_date("hour")), local_hour("hour", study.zone))
    route_hours = checkpoint(route_hours.withColumn("slot", slot))
    operator_window = Window.partitionBy("kind", "operator")

    def smoothed_mean(name: str) -> Column:
        operator_mean = F.sum(name).over(operator_window) / F.sum("runs").over(
            operator_window
        )
        return (col(name) + _PRIOR_RUNS * operator_mean) / (col("runs") + _PRIOR_RUNS)

    slot_key = ["kind", "operator", "slot"]
    variance = greatest(
        smoothed_mean("squares") - smoothed_mean("total") ** 2, lit(_MIN_VARIANCE)
    )
    slot_baselines = (
        route_hours.groupBy(*slot_key)
        .agg(*(F.sum(name).alias(name) for name in ("runs", "total", "squares")))
        .select(
            *slot_key,
            smoothed_mean("total").alias("normal"),
            variance.alias("variance"),
        )
    )
    hourly_stats = route_hours.join(slot_baselines, slot_key)
    runs, baseline = col("runs"), col("normal")
    for partition_cols in (["kind", "route_id"], ["kind", "route_id", "slot"]):
        window = Window.partitionBy(*partition_cols)
        other_excess, other_runs = (
            F.sum(value).over(window) - value for value in (_excess(), runs)
        )
        hourly_stats = hourly_stats.withColumn(
            "normal", baseline + other_excess / (other_runs + _PRIOR_RUNS)
        )
    return hourly_stats.withColumn(
        "normal", _by_kind(loss=clip(baseline, 0.01, 0.99), delay=baseline)
    )


def detect_episodes(
    hourly_stats: DataFrame, score_threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per anomalous window of hours in the output of :func:`with_baseline`.

    A window that is anomalous across all routes combined, and not dominated by one route, has
    ``scope`` set to ``network`` and lists the routes with elevated scores. Route-level episodes
    are detected only outside those windows.

    ``observed`` and ``normal`` are the loss rate, or the typical delay in seconds, of the ``runs``
    in scope. ``score`` is the difference between the two in standard errors.
    """
    hourly_stats = checkpoint(hourly_stats)
    network_hours = hourly_stats.groupBy("kind", "hour").agg(
        *_pooled_aggregates(), F.max(_excess()).alias("worst")
    )
    multi_route_hours = network_hours.filter(col("worst") < _excess() / 2)
    network_windows = _find_anomalous_windows(multi_route_hours, [], score_threshold)
    hour_indices = sequence(
        period_of("started_at", HOUR), period_of("ended_at", HOUR) - 1
    )
    window_hours = network_windows.select(
        "kind", explode(hour_indices).alias("number"), struct("*").alias("wide")
    )
    tagged_hours = hourly_stats.withColumn("number", period_of("hour", HOUR)).join(
        checkpoint(window_hours), ["kind", "number"], "left"
    )
    elevated_routes = collect_list(
        when(_anomaly_score() >= ELEVATED_SCORE_THRESHOLD, col("route_id"))
    )
    network_episodes = (
        tagged_hours.filter(col("wide").isNotNull())
        .groupBy("wide", "kind", "route_id")
        .agg(*_pooled_aggregates())
        .groupBy("wide")
        .agg(sort_array(elevated_routes).alias("routes"))
        .select("wide.*", "routes", lit("network").alias("scope"))
    )
    route_episodes = (
        _find_anomalous_windows(
            tagged_hours.filter(col("wide").isNull()), ["route_id"], score_threshold
        )
        .withColumns({"routes": array("route_id"), "scope": lit("route")})
        .drop("route_id")
    )
    return network_episodes.unionByName(route_episodes).select(
        "kind",
        "scope",
        "started_at",
        "ended_at",
        "routes",
        "runs",
        *(F.round(name, 3).alias(name) for name in ("observed", "normal", "score")),
    )


def with_outages(episodes: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``outage_minutes`` and ``during_outage`` to each episode from :func:`detect_episodes`."""

    def explode_hours(start_col: str, end_col: str) -> Column:
        last_hour = period_of(add_duration(end_col, -MICROSECOND), HOUR)
        return explode(sequence(period_of(start_col, HOUR), last_hour))

    hour_start, hour_end = (
        period_start(col("number") + offset, HOUR) for offset in (0, 1)
    )
    overlap_micros = micros_between(
        greatest("gap_start", hour_start), least("gap_end", hour_end)
    )
    downtime = (
        outages.withColumn("number", explode_hours("gap_start", "gap_end"))
        .groupBy("number")
        .agg((F.sum(overlap_micros) / to_micros(MINUTE)).alias("minutes"))
    )
    return (
        episodes.withColumn("number", explode_hours("started_at", "ended_at"))
        .join(downtime, "number", "left")
        .groupBy(*episodes.columns)
        .agg(
            F.round(zeroifnull(F.sum("minutes")), 1).alias("outage_minutes"),
            (count("minutes") > 0).alias("during_outage"),
        )
    )


def _find_anomalous_windows(
    hourly_stats: DataFrame, group_cols: list[str], score_threshold: float
) -> DataFrame:
    min_excess = _by_kind(loss=MIN_EXCESS_LOSS, delay=MIN_EXCESS_SECONDS)
    return (
        hourly_stats.filter(_anomaly_score() >= ELEVATED_SCORE_THRESHOLD)
        .groupBy("kind", *group_cols, session_window("hour", "1 hour"))
        .agg(*_pooled_aggregates())
        .filter(_by_kind(loss=True, delay=_score_without_peak() >= score_threshold))
        .select(
            "kind",
            *group_cols,
            col("session_window.start").alias("started_at"),
            col("session_window.end").alias("ended_at"),
            "runs",
            _to_original_units(col("total") / col("runs")).alias("observed"),
            _to_original_units(col("normal")).alias("normal"),
            _anomaly_score().alias("score"),
        )
        .filter((col("runs") > 1) & (col("score") >= score_threshold))
        .filter(col("observed") - col("normal") >= min_excess)
    )


def _pooled_aggregates() -> list[Column]:
    """Return aggregates that pool hourly statistics and baselines, keeping their column names."""
    sums = [F.sum(name).alias(name) for name in ("runs", "total")]
    weighted_means = [
        (F.sum(col("runs") * col(name)) / F.sum("runs")).alias(name)
        for name in ("normal", "variance")
    ]
    return [*sums, *weighted_means, F.max("peak").alias("peak")]


def _excess() -> Column:
    return col("total") - col("runs") * col("normal")


def _anomaly_score() -> Column:
    return _by_kind(
        loss=binomial_deviance_residual(col("total"), col("runs"), col("normal")),
        delay=_excess() / sqrt(col("runs") * col("variance")),
    )


def _score_without_peak() -> Column:
    excess = _excess() - (col("peak") - col("normal"))
    return try_divide(excess, sqrt((col("runs") - 1) * col("variance")))


def _to_original_units(value: Column) -> Column:
    return _by_kind(loss=value, delay=_ASINH_SCALE_SECONDS * sinh(value))


def _by_kind(loss: Column | float, delay: Column | float) -> Column:
    return when(col("kind") == "loss", loss).otherwise(delay)
