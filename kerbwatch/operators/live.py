"""Transformations for the live jobs. Each behaves the same on a batch as on the full archive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    make_interval,
    max_by,
    sequence,
    session_window,
    try_element_at,
    when,
    window,
    zip_with,
)

from kerbwatch.functions.clock import (
    HOUR,
    to_interval_string,
    to_utc,
    to_micros,
    micros_between,
    period_of,
    period_start,
    add_duration,
)
from kerbwatch.functions.feed import reported_delay
from kerbwatch.operators.delays import DELAY_COLUMN, is_late, filter_reported_delays
from kerbwatch.operators.feed_health import LATE_ARRIVAL_THRESHOLD
from kerbwatch.operators.ghosts import filter_truncated_trips
from kerbwatch.operators.routes import filter_in_scope
from kerbwatch.operators.sightings import ENTITY_KEY, trip_updates
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study

DELAY_WINDOW = HOUR
DELAY_WINDOW_STEP = timedelta(minutes=15)
TRACKING_TOLERANCE = timedelta(minutes=2)
LAG_WINDOW = timedelta(minutes=15)

_TRIP_ROUTE_KEY = ["trip_id", "route_id", "operator", "spine"]


def build_partial_sessions(
    sightings: DataFrame, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Pre-aggregate sightings per trip and time bucket.

    Buckets are ``rule.silence`` wide, so a session gap cannot fall within one.
    """
    return (
        sightings.groupBy(
            *_TRIP_ROUTE_KEY, period_of("collected_at", rule.silence).alias("slot")
        )
        .agg(
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
            F.min("stop_sequence").alias("first_stop_sequence"),
            F.max("stop_sequence").alias("last_stop_sequence"),
        )
        .drop("slot")
    )


def merge_sessions(pieces: DataFrame, rule: GhostRule = DEFAULT_RULE) -> DataFrame:
    """Merge partial or complete sessions per trip and route, with ``rule.silence`` as the gap."""
    gap_micros = (
        micros_between("first_seen", "last_seen") + to_micros(rule.silence)
    ).cast("decimal(18,0)")
    session = session_window("first_seen", make_interval(secs=gap_micros / 1_000_000))
    return (
        pieces.groupBy("trip_id", "route_id", session)
        .agg(
            *(
                max_by(label, "last_seen").alias(label)
                for label in ("operator", "spine")
            ),
            *(
                F.min(name).alias(name)
                for name in ("first_seen", "first_stop_sequence")
            ),
            *(F.max(name).alias(name) for name in ("last_seen", "last_stop_sequence")),
        )
        .drop("session_window")
    )


def silence_alerts(
    sessions: DataFrame,
    stop_counts: DataFrame,
    now: datetime,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the sessions that timed out by ``now`` without completing their trip."""
    expired = sessions.filter(col("last_seen") < to_utc(now) - rule.silence)
    return filter_truncated_trips(expired, stop_counts, rule).drop(
        "first_stop_sequence"
    )


def extract_delay_readings(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each in-scope trip update with its last non-null stop delay, or null if none."""
    delay_arrays = (col(f"stops.{event}.delay") for event in ("arrival", "departure"))
    delays = zip_with(
        *delay_arrays, lambda arrival, departure: reported_delay(arrival, departure)
    )
    last_delay = try_element_at(array_compact(delays), lit(-1))
    return trip_updates(entities, catalog).select(
        *ENTITY_KEY,
        "collected_at",
        "route_id",
        "operator",
        last_delay.alias(DELAY_COLUMN),
    )


def aggregate_delay_windows(
    readings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate delay readings per route over sliding windows.

    Readings are pre-aggregated per slide interval, so only the partial aggregates are replicated
    into the four overlapping windows.
    """
    duration = to_interval_string(DELAY_WINDOW)
    slide = to_interval_string(DELAY_WINDOW_STEP)
    bucketed = filter_reported_delays(readings).withColumn(
        "step", window("collected_at", slide).start
    )
    partial_aggs = bucketed.groupBy("route_id", "operator", "step").agg(
        count("*").alias("readings"),
        count_if(is_late(study)).alias("late_readings"),
        F.sum(DELAY_COLUMN).alias("seconds"),
        F.max(DELAY_COLUMN).alias("max_seconds"),
    )
    return (
        partial_aggs.withColumn("window_start", window("step", duration, slide).start)
        .groupBy("route_id", "window_start", "operator")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("late_readings").alias("late_readings"),
            (F.sum("seconds") / F.sum("readings")).alias("mean_seconds"),
            F.max("max_seconds").alias("max_seconds"),
        )
    )


def landing_lag(responses: DataFrame) -> DataFrame:
    """Compute response counts and ingestion lag per 15-minute window of ``landed_at``."""
    lag_seconds = micros_between("collected_at", "landed_at") / 1_000_000
    window_start = period_start(period_of("landed_at", LAG_WINDOW), LAG_WINDOW)
    return responses.groupBy(window_start.alias("window_start")).agg(
        count("*").alias("responses"),
        count_if(lag_seconds > LATE_ARRIVAL_THRESHOLD.total_seconds()).alias(
            "late_responses"
        ),
        avg(lag_seconds).alias("mean_lag_seconds"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def extract_trip_references(entities: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract each poll's trip references from trip updates on ``routes`` and vehicle reports.

    Trip update rows carry their ``route_id``; vehicle rows have ``has_vehicle`` set instead.
    """
    trip = col("trip_update.trip")
    update_refs = entities.select(
        trip.trip_id.alias("trip_id"), "collected_at", trip.route_id.alias("route_id")
    )
    vehicle_refs = entities.select(
        "vehicle.trip.trip_id", "collected_at", lit("").alias("route_id")
    )
    return (
        filter_in_scope(update_refs, routes)
        .withColumn("has_vehicle", lit(False))
        .unionByName(vehicle_refs.withColumn("has_vehicle", lit(True)))
        .filter(col("trip_id") != "")
    )


def find_untracked_listings(
    trip_refs: DataFrame, tolerance: timedelta = TRACKING_TOLERANCE
) -> DataFrame:
    """Find trip updates with no vehicle report for the trip within ``tolerance`` before or after.

    Time is split into buckets of width ``tolerance``. A report covers its own bucket, the end of
    the previous one and the start of the next, so two timestamps per trip and bucket are enough
    to describe the coverage.
    """
    collected_at = col("collected_at")
    bucket = period_of("collected_at", tolerance)
    coverage = (
        trip_refs.filter("has_vehicle")
        .withColumn("slot", explode(sequence(bucket - 1, bucket + 1)))
        .groupBy("trip_id", "slot")
        .agg(
            F.max(
                when(bucket <= col("slot"), add_duration(collected_at, tolerance))
            ).alias("covered_until"),
            F.min(
                when(bucket > col("slot"), add_duration(collected_at, -tolerance))
            ).alias("covered_from"),
        )
    )
    is_tracked = (collected_at <= col("covered_until")) | (
        collected_at >= col("covered_from")
    )
    return (
        trip_refs.filter(~col("has_vehicle"))
        .withColumn("slot", bucket)
        .join(coverage, ["trip_id", "slot"], "left")
        .filter(~is_tracked.eqNullSafe(True))
        .groupBy("trip_id", "collected_at")
        .agg(F.min("route_id").alias("route_id"))
    )
