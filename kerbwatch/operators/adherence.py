"""Schedule adherence: compare the observed service with the timetable."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    stack,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from kerbwatch.functions.clock import is_plausible_epoch, add_duration, utc_midnight
from kerbwatch.functions.numbers import percent, sum_if
from kerbwatch.functions.timetable import gtfs_time_to_epoch
from kerbwatch.operators.delays import DELAY_COLUMN
from kerbwatch.operators.observations import OBSERVATION_KEY
from kerbwatch.operators.routes import filter_in_scope, with_route_labels
from kerbwatch.operators.runs import RUN_KEY
from kerbwatch.operators.timetable import (
    join_current_calls,
    in_force_only,
    per_service_date,
    stop_counts,
    summarize_trips,
    with_seconds,
)
from kerbwatch.scale.joins import range_join, merge_join
from kerbwatch.scale.keys import window_by
from kerbwatch.scale.quantiles import quantile, rank_histogram
from kerbwatch.scale.sizing import broadcast_if_small
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_STUDY, Study

# How long before and after a run's scheduled start an observation can be matched to it.
MAX_SIGHTING_LEAD = timedelta(hours=1)
MAX_SIGHTING_LAG = timedelta(hours=4)

DAYTIME_SECONDS = (6 * 3600, 23 * 3600)
DELAY_TOLERANCE_SECONDS = 60


def get_due_runs(
    scheduled_trips: DataFrame,
    stop_times: DataFrame,
    observations: DataFrame,
    catalog: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the scheduled runs that should have been observed by the end of the study.

    ``reached_sequence`` is the highest stop sequence observed, or null if the run was never seen.
    Runs are matched by time rather than by date, since stored dates can be off around midnight.
    """
    trip_starts = summarize_trips(stop_counts(stop_times)).select(
        "trip_id", "start_secs"
    )
    trips = with_route_labels(scheduled_trips, catalog).join(trip_starts, "trip_id")
    start_epoch = gtfs_time_to_epoch("service_date", col("start_secs"), study.zone)
    due_runs = checkpoint(
        per_service_date(trips)
        .withColumn("starts_at", timestamp_seconds(start_epoch))
        .filter(col("starts_at") >= utc_midnight(study.first_day))
        .filter(col("starts_at") <= study.as_of - MAX_SIGHTING_LAG)
        .select(*RUN_KEY, "route_id", "operator", "spine", "starts_at")
    )
    run_progress = (
        range_join(
            observations.select("trip_id", "stop_sequence", "first_seen_at"),
            col("first_seen_at"),
            broadcast_if_small(due_runs.select(*RUN_KEY, "starts_at")),
            add_duration("starts_at", -MAX_SIGHTING_LEAD),
            add_duration("starts_at", MAX_SIGHTING_LAG),
            on=["trip_id"],
            step=MAX_SIGHTING_LEAD + MAX_SIGHTING_LAG,
        )
        .groupBy(*RUN_KEY)
        .agg(F.max("stop_sequence").alias("reached_sequence"))
    )
    return due_runs.join(run_progress, RUN_KEY, "left")


def filter_unseen_runs(due_runs: DataFrame) -> DataFrame:
    """Return the runs from :func:`get_due_runs` that never appeared in the feed."""
    return due_runs.filter(col("reached_sequence").isNull()).drop("reached_sequence")


def compute_lost_kilometres(due_runs: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Sum the planned but unobserved distance of :func:`get_due_runs` per operator, spine and day."""
    metres = col("shape_dist_traveled")
    covered_metres = when(
        col("stop_sequence") <= col("reached_sequence"), metres
    ).otherwise(0)
    return (
        join_current_calls(stop_times, due_runs)
        .filter((metres >= 0) & (metres < float("inf")))
        .groupBy(*RUN_KEY, "operator", "spine")
        .agg(F.max(metres).alias("planned"), F.max(covered_metres).alias("covered"))
        .groupBy("operator", "spine", "service_date")
        .agg(
            count("*").alias("runs"),
            (F.sum("planned") / 1000).alias("planned_km"),
            (F.sum(col("planned") - col("covered")) / 1000).alias("lost_km"),
        )
        .withColumn("lost_pct", percent("lost_km", "planned_km"))
    )


def get_call_times(
    scheduled_trips: DataFrame,
    stop_times: DataFrame,
    observations: DataFrame,
    routes: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the scheduled and actual (``is_real``) arrival ``second`` of each daytime call."""
    scheduled_secs = col("arrival_secs").cast("long")
    daytime_start, daytime_end = DAYTIME_SECONDS
    trips = filter_in_scope(scheduled_trips, routes).drop("trip_headsign")
    scheduled_calls = (
        with_seconds(join_current_calls(stop_times, trips))
        .filter(scheduled_secs.between(daytime_start, daytime_end - 1))
        .transform(per_service_date)
        .filter(col("service_date") <= study.last_day)
    )
    observed_calls = observations.select(
        *OBSERVATION_KEY, zeroifnull(DELAY_COLUMN).alias("delay")
    )
    arrival_times = stack(
        lit(2), lit(False), scheduled_secs, lit(True), scheduled_secs + col("delay")
    )
    return (
        merge_join(scheduled_calls, observed_calls, OBSERVATION_KEY, "left")
        .select("*", arrival_times.alias("is_real", "second"))
        .filter(col("second").isNotNull())
    )


def compute_excess_wait(call_times: DataFrame) -> DataFrame:
    """Compute the scheduled, actual and excess wait time per route from :func:`get_call_times`.

    A passenger arriving at random waits sum(headway^2) / (2 * sum(headway)) on average. Arrivals in
    the same second have zero headway, so they are deduplicated per stop and day before sorting.
    """
    partition_cols = ["route_id", "direction_id", "stop_id", "service_date", "is_real"]
    arrival_counts = call_times.groupBy(*partition_cols, "second").count()
    previous_arrival = lag("second").over(window_by(*partition_cols).orderBy("second"))
    headway, is_real = col("gap"), col("is_real")

    def mean_wait_minutes(condition: Column) -> Column:
        return try_divide(
            sum_if(condition, headway * headway), 2 * 60 * sum_if(condition, headway)
        )

    return (
        arrival_counts.withColumn(
            "gap", (col("second") - previous_arrival).cast("double")
        )
        .groupBy("route_id")
        .agg(
            sum_if(~is_real, col("count")).alias("calls"),
            sum_if(is_real, col("count")).alias("served_calls"),
            mean_wait_minutes(~is_real).alias("planned_wait"),
            mean_wait_minutes(is_real).alias("real_wait"),
        )
        .withColumn("excess_wait", col("real_wait") - col("planned_wait"))
    )


def timetable_delay_check(
    observations: DataFrame, stop_times: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare reported delays with delays computed from arrival times, per operator and day."""
    scheduled_epoch = gtfs_time_to_epoch(
        "service_date", col("arrival_secs"), study.zone
    )
    valid_arrivals = observations.filter(is_plausible_epoch(col("actual_arrival_secs")))
    matches = (
        merge_join(valid_arrivals, stop_times, ["trip_id", "stop_id", "stop_sequence"])
        .transform(in_force_only, stop_times)
        .transform(with_seconds)
        .select(
            "operator",
            "service_date",
            (col("actual_arrival_secs") - scheduled_epoch).alias("computed"),
            zeroifnull(DELAY_COLUMN).cast("long").alias("reported"),
        )
        .filter(col("computed").isNotNull())
    )
    within_tolerance = (
        F.abs(col("computed") - col("reported")) <= DELAY_TOLERANCE_SECONDS
    )
    group_cols = ["operator", "service_date", "kind"]
    histogram = (
        matches.withColumn("agrees", within_tolerance)
        .unpivot(
            ["operator", "service_date", "agrees"],
            ["computed", "reported"],
            "kind",
            "delay",
        )
        .groupBy(*group_cols, "delay")
        .agg(count("*").alias("count"), count_if("agrees").alias("agreeing"))
    )
    is_computed = col("kind") == "computed"
    delay = col("delay")
    return (
        rank_histogram(histogram, group_cols, "delay")
        .groupBy("operator", "service_date")
        .agg(
            sum_if(is_computed, col("count")).alias("compared"),
            sum_if(is_computed, col("agreeing")).alias("agreeing"),
            quantile(when(is_computed, delay), 50).alias("median_computed"),
            quantile(when(~is_computed, delay), 50).alias("median_reported"),
        )
    )
