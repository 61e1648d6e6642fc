"""Feed-reported delay metrics by operator, route, stop and time of day.

Time of day is derived from ``first_seen_at``, since an observation's own times are mostly missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from kerbwatch.functions.clock import day_period, is_weekday, local_hour
from kerbwatch.functions.numbers import percent
from kerbwatch.scale.ordered import with_previous_within
from kerbwatch.scale.quantiles import quantile, rank_histogram
from kerbwatch.settings import LEGACY_SPINE, DEFAULT_STUDY, Study

DELAY_COLUMN = "reported_delay_seconds"
RUSH_PERIODS = ("morning", "evening")
PERIODS = (*RUSH_PERIODS, "other")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def filter_study_period(
    observations: DataFrame, study: Study = DEFAULT_STUDY, weekdays_only: bool = True
) -> DataFrame:
    """Filter observations to the study's fully collected days."""
    in_period = observations.filter(
        col("service_date").between(study.first_day, study.last_day)
    )
    return in_period.filter(is_weekday("service_date")) if weekdays_only else in_period


def with_period(observations: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Add each observation's ``period`` of the day."""
    return observations.withColumn("period", day_period("first_seen_at", study))


def filter_reported_delays(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null delay."""
    return observations.filter(col(DELAY_COLUMN).isNotNull())


def is_on_time(study: Study = DEFAULT_STUDY) -> Column:
    """Return whether a call's delay is within the study's on-time range."""
    return col(DELAY_COLUMN).between(*study.on_time)


def is_late(study: Study = DEFAULT_STUDY) -> Column:
    """Return whether a call's delay exceeds the study's on-time range."""
    return col(DELAY_COLUMN) > study.on_time[1]


def compute_delay_by_period(
    observations: DataFrame,
    study: Study = DEFAULT_STUDY,
    group_cols: Sequence[str] = ("operator",),
) -> DataFrame:
    """Compute the delay count and mean delay in minutes per group, pivoted by rush period."""
    aggregations = []
    for period in RUSH_PERIODS:
        delay = when(col("period") == period, col(DELAY_COLUMN))
        aggregations.append(count(delay).alias(f"{period}_delays"))
        aggregations.append((avg(delay) / 60).alias(f"{period}_minutes"))
    return with_period(observations, study).groupBy(*group_cols).agg(*aggregations)


def delay_gap(observations: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute the percentage by which the subject operator's mean delay exceeds the base's.

    All six cohort and period combinations are returned, with nulls where there are no delays to
    compare.
    """
    totals = (
        with_period(filter_reported_delays(observations), study)
        .filter(col("operator").isin(study.subject, study.base))
        .groupBy(
            "operator", "period", (col("spine") == LEGACY_SPINE).alias("is_legacy")
        )
        .agg(F.sum(DELAY_COLUMN).alias("seconds"), count("*").alias("delays"))
    )

    def mean_minutes(condition: Column, operator: str) -> Column:
        matches = condition & (col("operator") == operator)
        return (
            F.sum(when(matches, col("seconds")))
            / F.sum(when(matches, col("delays")))
            / 60
        )

    comparisons = (
        struct(
            lit(cohort).alias("cohort"),
            lit(period).alias("period"),
            mean_minutes(in_cohort & (col("period") == period), study.subject).alias(
                "subject_minutes"
            ),
            mean_minutes(in_cohort & (col("period") == period), study.base).alias(
                "base_minutes"
            ),
        )
        for cohort, in_cohort in (("all", lit(True)), (LEGACY_SPINE, col("is_legacy")))
        for period in PERIODS
    )
    return (
        totals.agg(array(*comparisons).alias("cells"))
        .select(inline("cells"))
        .withColumn(
            "gap_pct", 100 * (try_divide("subject_minutes", "base_minutes") - 1)
        )
    )


def delay_cube(observations: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build a four-dimensional cube of mean, exact median and exact 90th percentile delay.

    The input is pre-aggregated to a histogram, so the 16 grouping sets expand only the histogram.
    """
    dimensions = ["operator", "spine", "day_type", "local_hour"]
    histogram = (
        filter_reported_delays(observations)
        .withColumns(
            {
                "day_type": when(is_weekday("service_date"), "weekday").otherwise(
                    "weekend"
                ),
                "local_hour": local_hour("first_seen_at", study.zone),
            }
        )
        .groupBy(*dimensions, DELAY_COLUMN)
        .count()
    )
    grouping_sets = [
        [
            DELAY_COLUMN,
            *(name for bit, name in enumerate(dimensions) if mask >> bit & 1),
        ]
        for mask in range(1 << len(dimensions))
    ]
    cube = histogram.groupingSets(grouping_sets, *dimensions, DELAY_COLUMN).agg(
        F.sum("count").alias("count")
    )
    delay = col(DELAY_COLUMN)
    return (
        rank_histogram(cube, dimensions, DELAY_COLUMN)
        .groupBy(*dimensions)
        .agg(
            F.sum("count").alias("delays"),
            (F.sum(delay * col("count")) / F.sum("count")).alias("mean_seconds"),
            quantile(delay, 50).alias("median_seconds"),
            quantile(delay, 90).alias("p90_seconds"),
        )
    )


def estimate_delay_quantiles(
    observations: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate p50, p90 and p99 delay per route and period using fixed-size mergeable sketches."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        DELAY_COLUMN, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_period(filter_reported_delays(observations), study)
        .groupBy("route_id", "period")
        .agg(
            count("*").alias("delays"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def worst_routes(
    observations: DataFrame,
    study: Study = DEFAULT_STUDY,
    top_n: int = 10,
    min_delay_count: int = 30,
) -> DataFrame:
    """Return the ``top_n`` routes by mean delay per operator and weekday rush period.

    Routes with fewer than ``min_delay_count`` reported delays in the period are excluded.
    """
    route_delays = (
        with_period(
            filter_reported_delays(observations).filter(is_weekday("service_date")),
            study,
        )
        .filter(col("period").isin(*RUSH_PERIODS))
        .groupBy("operator", "period", "route_id")
        .agg(count("*").alias("delays"), avg(DELAY_COLUMN).alias("mean_seconds"))
        .filter(col("delays") >= min_delay_count)
    )
    rank_window = Window.partitionBy("operator", "period").orderBy(
        desc("mean_seconds"), "route_id"
    )
    return route_delays.select(
        "operator",
        "period",
        row_number().over(rank_window).alias("place"),
        "route_id",
        "delays",
        (col("mean_seconds") / 60).alias("mean_minutes"),
    ).filter(col("place") <= top_n)


def compute_punctuality(
    observations: DataFrame,
    study: Study = DEFAULT_STUDY,
    group_cols: Sequence[str] = ("operator", "spine", "service_date"),
) -> DataFrame:
    """Count early, on-time, late and unreported calls per group.

    A call that is exactly on time is stored with a null delay, so ``on_time_pct_upper`` gives an
    upper bound that counts every unreported call as on time.
    """
    call_counts = observations.groupBy(*group_cols).agg(
        count_if(col(DELAY_COLUMN) < study.on_time[0]).alias("early"),
        count_if(is_on_time(study)).alias("on_time"),
        count_if(is_late(study)).alias("late"),
        count_if(col(DELAY_COLUMN).isNull()).alias("unreported"),
    )
    on_time = col("on_time")
    unreported = col("unreported")
    reported = col("early") + on_time + col("late")
    return call_counts.withColumns(
        {
            "on_time_pct": percent(on_time, reported),
            "on_time_pct_upper": percent(on_time + unreported, reported + unreported),
        }
    )


def find_top_late_stops(
    observations: DataFrame, study: Study = DEFAULT_STUDY, min_share: float = 0.005
) -> DataFrame:
    """Return the stops that account for at least ``min_share`` of all late calls.

    Partial aggregation shuffles one count per stop from each task, which is exact and costs no
    more than a sketch would.
    """
    late_calls = observations.filter(is_late(study) & (col("stop_id") != ""))
    late_by_stop = late_calls.groupBy("stop_id").agg(count("*").alias("late_calls"))
    total = late_by_stop.agg(F.sum("late_calls")).scalar()
    return late_by_stop.withColumn("all_late_calls", total).filter(
        try_divide("late_calls", "all_late_calls") >= min_share
    )


def segment_delay_gain(observations: DataFrame) -> DataFrame:
    """Aggregate the delay gained between each pair of stops with consecutive sequence numbers."""
    run_key = ["trip_id", "service_date"]
    order_cols = ["stop_sequence", "stop_id"]
    calls = observations.filter(col("trip_id") != "").select(
        *run_key, *order_cols, "route_id", DELAY_COLUMN
    )
    traversals = (
        with_previous_within(calls, run_key, order_cols, col("stop_sequence"), reach=1)
        .filter(col("gap") == 1)
        .select(
            col("previous.stop_id").alias("from_stop_id"),
            col("stop_id").alias("to_stop_id"),
            "previous.route_id",
            (col(DELAY_COLUMN).cast("long") - col(f"previous.{DELAY_COLUMN}")).alias(
                "gain"
            ),
        )
        .filter((col("from_stop_id") != "") & (col("to_stop_id") != ""))
        .filter(col("gain").isNotNull())
    )
    return traversals.groupBy("from_stop_id", "to_stop_id").agg(
        count("*").alias("passes"),
        countDistinct("route_id").alias("routes"),
        F.sum("gain").alias("total_gain_seconds"),
        avg("gain").alias("mean_gain_seconds"),
    )
