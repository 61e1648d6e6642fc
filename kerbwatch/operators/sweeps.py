"""Batch evaluation of multiple ghost sweeps in one job.

Sweep ``n`` occurs ``n`` sweep intervals after the epoch, so a series of sweeps is a ``range``.
An observation only affects the few sweeps between becoming inactive and leaving the lookback window.
Exploding it to just those sweeps keeps the cost independent of the total number of sweeps.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kerbwatch.functions.clock import (
    DAY,
    EPOCH,
    MICROSECOND,
    utc_day_start,
    to_utc,
    to_period_index,
    period_of,
    period_start,
    add_duration,
)
from kerbwatch.operators.ghosts import (
    select_candidate_columns,
    filter_truncated_trips,
    summarize_trip_progress,
)
from kerbwatch.operators.observations import (
    MUTABLE_COLUMNS,
    OBSERVATION_KEY,
    collapse_polls,
    combine_observations,
)
from kerbwatch.scale.keys import first_per_key, filter_new_keys, window_by
from kerbwatch.scale.sizing import get_time_span
from kerbwatch.settings import DEFAULT_RULE, GhostRule


def get_sweeps_between(
    after: datetime, until: datetime, rule: GhostRule = DEFAULT_RULE
) -> range:
    """Return the sweeps between ``after`` (exclusive) and ``until`` (inclusive)."""
    return range(
        to_period_index(after, rule.sweep_every) + 1,
        to_period_index(until, rule.sweep_every) + 1,
    )


def get_sweeps_during(
    rows: DataFrame, rule: GhostRule = DEFAULT_RULE, time_column: str = "collected_at"
) -> range:
    """Return the sweeps between the minimum and maximum ``time_column`` in ``rows``, inclusive."""
    time_span = get_time_span(rows, time_column)
    return (
        get_sweeps_between(time_span[0] - MICROSECOND, time_span[1], rule)
        if time_span
        else range(0)
    )


def get_sweep_time(sweep_index: int, rule: GhostRule = DEFAULT_RULE) -> datetime:
    """Return the scheduled time of the sweep at ``sweep_index``."""
    return EPOCH + sweep_index * rule.sweep_every


def build_sweep_schedule(
    spark: SparkSession, sweeps: range, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per sweep, with its timestamp as ``sweep_at``."""
    sweep_indices = spark.range(sweeps.start, sweeps.stop, numPartitions=1)
    return sweep_indices.select(
        period_start(col("id"), rule.sweep_every).alias("sweep_at")
    )


def get_sweep_date_range(
    sweeps: range, rule: GhostRule = DEFAULT_RULE
) -> tuple[date, date]:
    """Return the first and last service dates covered by ``sweeps``."""
    return (
        get_sweep_time(sweeps.start, rule).date(),
        get_sweep_time(sweeps.stop - 1, rule).date(),
    )


def sweep_stored_observations(
    observations: DataFrame,
    stop_counts: DataFrame,
    sweeps: range,
    rule: GhostRule = DEFAULT_RULE,
    skipping: DataFrame | None = None,
) -> DataFrame:
    """Run ``sweeps`` on the current state of ``observations`` and return each trip's first flag.

    ``skipping`` holds the ``sweep_at`` timestamps of any sweeps to exclude.
    """
    observations_in_range = observations.filter(
        col("service_date").between(*get_sweep_date_range(sweeps, rule))
    )
    flags = _flags(
        observations_in_range,
        lit(sweeps.start),
        lit(sweeps.stop - 1),
        stop_counts,
        rule,
    )
    return _get_first_flag_per_trip(
        flags if skipping is None else filter_new_keys(flags, skipping, ["sweep_at"])
    )


def nullify_readings(sightings: DataFrame) -> DataFrame:
    """Set direction, stop times and delay to null to reduce data volume in sweep-only processing.

    A sweep only needs to know when a stop was reported and on which route.
    """
    unused_columns = ["direction_id", "scheduled_arrival_secs", *MUTABLE_COLUMNS]
    dtypes = dict(sightings.dtypes)
    return sightings.withColumns(
        {name: lit(None).cast(dtypes[name]) for name in unused_columns}
    )


def build_sweep_deltas(
    sightings: DataFrame, time_column: str, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate sightings into observations, grouped by the first sweep they are visible to.

    A sighting is visible to sweeps at or after its ``time_column`` value. ``visible_from`` holds
    the first sweep's index. This is the only pass over the sightings when sweeping the feed.
    """
    visible_from = greatest(
        _first_sweep_from(col(time_column), rule), _first_sweep_of_day(rule)
    )
    return collapse_polls(
        sightings.withColumn("visible_from", visible_from), ["visible_from"]
    )


def compact_sweep_deltas(
    deltas: DataFrame, sweep_index: int, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Compact :func:`build_sweep_deltas` output to the state needed from ``sweep_index`` onward."""
    retained = filter_sweepable_observations(deltas, get_sweep_time(sweep_index, rule))
    clamped = retained.withColumn(
        "visible_from", greatest("visible_from", lit(sweep_index))
    )
    return combine_observations(clamped, ["visible_from"])


def filter_sweepable_observations(
    observations: DataFrame, as_of: datetime
) -> DataFrame:
    """Keep observations on the service dates covered by sweeps from ``as_of`` onward."""
    return observations.filter(col("service_date") >= to_utc(as_of).date())


def replay_sweeps(
    deltas: DataFrame,
    stop_counts: DataFrame,
    sweeps: range,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Replay ``sweeps`` against point-in-time state and return each trip's first flag.

    A running aggregation over :func:`build_sweep_deltas` output rebuilds each observation's history.
    """
    history_window = window_by(*OBSERVATION_KEY).orderBy("visible_from")
    first_sighting = struct(
        "first_seen_at", "first_source", "route_id", "operator", "spine"
    )
    states = deltas.select(
        *OBSERVATION_KEY,
        "visible_from",
        F.min(first_sighting).over(history_window).alias("first"),
        F.max("last_seen_at").over(history_window).alias("last_seen_at"),
        lead("visible_from").over(history_window).alias("replaced_at"),
    ).select("*", "first.*")
    visible_from = greatest("visible_from", lit(sweeps.start))
    visible_to = least("replaced_at", lit(sweeps.stop)) - 1
    return _get_first_flag_per_trip(
        _flags(states, visible_from, visible_to, stop_counts, rule)
    )


def _flags(
    states: DataFrame,
    visible_from: Column,
    visible_to: Column,
    stop_counts: DataFrame,
    rule: GhostRule,
) -> DataFrame:
    first_sweep = greatest(
        visible_from,
        _first_sweep_of_day(rule),
        period_of(add_duration("last_seen_at", rule.silence), rule.sweep_every) + 1,
    )
    last_sweep = least(
        visible_to,
        _last_sweep_of_day(rule),
        _first_sweep_from(add_duration("first_seen_at", rule.lookback), rule) - 1,
    )
    states_per_sweep = states.withColumn(
        "sweep",
        explode(when(first_sweep <= last_sweep, sequence(first_sweep, last_sweep))),
    )
    flagged = filter_truncated_trips(
        summarize_trip_progress(states_per_sweep, per=["sweep"]), stop_counts, rule
    ).withColumn("sweep_at", period_start(col("sweep"), rule.sweep_every))
    return select_candidate_columns(flagged, "sweep_at")


def _get_first_flag_per_trip(flags: DataFrame) -> DataFrame:
    return first_per_key(flags, ["trip_id"], struct("sweep_at", "route_id"))


def _first_sweep_from(timestamp: Column, rule: GhostRule) -> Column:
    return period_of(add_duration(timestamp, -MICROSECOND), rule.sweep_every) + 1


def _first_sweep_of_day(rule: GhostRule) -> Column:
    return _first_sweep_from(utc_day_start("service_date"), rule)


def _last_sweep_of_day(rule: GhostRule) -> Column:
    return _first_sweep_from(add_duration(utc_day_start("service_date"), DAY), rule) - 1
