"""Ghost detection: trips that start in the feed but disappear well before their last stop."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from kerbwatch.functions.clock import to_utc
from kerbwatch.functions.numbers import completion_ratio
from kerbwatch.operators.timetable import get_expected_stops
from kerbwatch.scale.keys import aggregate_by, first_per_key, filter_new_keys
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_RULE, GhostRule

FLAG_COLUMNS = [
    "trip_id",
    "route_id",
    "operator",
    "spine",
    "first_seen",
    "last_seen",
    "last_stop_sequence",
    "expected_total_stops",
    "confirmed_ghost",
]


def ghost_candidates(
    observations: DataFrame,
    stop_counts: DataFrame,
    as_of: datetime,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per trip flagged by a sweep at ``as_of``, keeping the lowest ``route_id``.

    Staleness is evaluated per stop. A trip whose earlier stops have left the feed is evaluated on
    those stops alone, so it can be flagged while still running. :func:`find_vanished_trips` is
    stricter.
    """
    recent = filter_recent_observations(
        filter_current_service_day(observations, as_of), as_of, rule
    )
    flagged = filter_truncated_trips(
        summarize_trip_progress(filter_stale_observations(recent, as_of, rule)),
        stop_counts,
        rule,
    )
    return first_per_key(
        select_candidate_columns(flagged), ["trip_id"], col("route_id")
    )


def find_vanished_trips(
    observations: DataFrame,
    stop_counts: DataFrame,
    as_of: datetime,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Return incomplete trips whose stops are all stale at ``as_of``, per trip and route."""
    trips = summarize_trip_progress(
        filter_recent_observations(
            filter_current_service_day(observations, as_of), as_of, rule
        )
    )
    stale_trips = trips.filter(col("last_seen") < to_utc(as_of) - rule.silence)
    return select_candidate_columns(
        filter_truncated_trips(stale_trips, stop_counts, rule)
    )


def build_sweep_funnel(
    observations: DataFrame,
    stop_counts: DataFrame,
    flags: DataFrame,
    as_of: datetime,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the trips remaining after each sweep filter, per route observed that day."""
    current_day = filter_current_service_day(observations, as_of)
    recent = filter_recent_observations(current_day, as_of, rule)
    stale_trips = checkpoint(
        summarize_trip_progress(filter_stale_observations(recent, as_of, rule))
    )
    started_near_origin = filter_started_near_origin(stale_trips, rule)
    scheduled_trips = checkpoint(with_expected_stops(started_near_origin, stop_counts))
    incomplete_trips = filter_incomplete_trips(scheduled_trips, rule)
    steps = {
        "seen_today": current_day,
        "in_lookback": recent,
        "with_silent_stops": stale_trips,
        "from_origin": started_near_origin,
        "timetabled": scheduled_trips,
        "unfinished": incomplete_trips,
        "never_flagged": filter_new_keys(incomplete_trips, flags, ["trip_id"]),
    }
    step_dfs = (
        df.select("route_id", "trip_id", lit(step).alias("step"))
        for step, df in steps.items()
    )
    return (
        reduce(DataFrame.union, step_dfs)
        .distinct()
        .groupBy("route_id")
        .agg(*(count_if(col("step") == step).alias(step) for step in steps))
    )


def filter_current_service_day(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Keep observations whose service date is the UTC date of ``as_of``."""
    return observations.filter(col("service_date") == to_utc(as_of).date())


def filter_recent_observations(
    observations: DataFrame, as_of: datetime, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Keep observations first seen within the rule's lookback window."""
    return observations.filter(col("first_seen_at") > to_utc(as_of) - rule.lookback)


def filter_stale_observations(
    observations: DataFrame, as_of: datetime, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Keep observations that have been absent from the feed for longer than ``rule.silence``."""
    return observations.filter(col("last_seen_at") < to_utc(as_of) - rule.silence)


def summarize_trip_progress(
    observations: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate observed time and stop sequence ranges by trip, route and any keys in ``per``."""
    return aggregate_by(
        observations,
        ["trip_id", "route_id", *per],
        F.max("operator").alias("operator"),
        F.max("spine").alias("spine"),
        F.min("first_seen_at").alias("first_seen"),
        F.max("last_seen_at").alias("last_seen"),
        F.min("stop_sequence").alias("first_stop_sequence"),
        F.max("stop_sequence").alias("last_stop_sequence"),
    )


def filter_truncated_trips(
    trips: DataFrame, stop_counts: DataFrame, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Filter :func:`summarize_trip_progress` rows to incomplete trips starting near the origin."""
    return filter_incomplete_trips(
        with_expected_stops(filter_started_near_origin(trips, rule), stop_counts), rule
    )


def filter_started_near_origin(
    trips: DataFrame, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Exclude trips that first appeared mid-route."""
    return trips.filter(col("first_stop_sequence") <= rule.max_first_stop)


def with_expected_stops(trips: DataFrame, stop_counts: DataFrame) -> DataFrame:
    """Add ``expected_total_stops``, dropping trips that are not in the timetable."""
    return trips.join(get_expected_stops(stop_counts), "trip_id")


def filter_incomplete_trips(
    trips: DataFrame, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Keep trips whose completion ratio is below the rule's threshold."""
    return trips.filter(
        completion_ratio("last_stop_sequence", "expected_total_stops") < rule.threshold
    )


def select_candidate_columns(trips: DataFrame, *extra_cols: str) -> DataFrame:
    """Project flagged trips to the ghost table schema, plus any ``extra_cols``."""
    return trips.withColumn("confirmed_ghost", lit(True)).select(
        *FLAG_COLUMNS, *extra_cols
    )
