"""Detect polling outages. A trip that ends during one can be falsely flagged as a ghost."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from kerbwatch.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_of,
    add_duration,
)
from kerbwatch.functions.numbers import floor_div
from kerbwatch.operators.feed_health import extract_route_references
from kerbwatch.scale.joins import range_join
from kerbwatch.scale.ordered import with_previous
from kerbwatch.scale.sizing import broadcast_if_small
from kerbwatch.session import checkpoint

POLL_INTERVAL = MINUTE
COLLECTOR_OUTAGE_THRESHOLD = timedelta(minutes=5)
PRE_OUTAGE_WINDOW = timedelta(minutes=2)


def find_poll_gaps(
    polls: DataFrame, keys: Sequence[str], threshold: timedelta
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for consecutive polls more than ``threshold`` apart.

    No such gap fits inside a time bucket of that width, so only the first and last poll of each
    bucket are kept. Their number is bounded by the time range, regardless of the input row count.
    """
    buckets = polls.groupBy(
        *keys, period_of("collected_at", threshold).alias("slot")
    ).agg(
        F.min("collected_at").alias("first_poll"),
        F.max("collected_at").alias("last_poll"),
    )
    return (
        with_previous(
            checkpoint(buckets), keys, ["first_poll"], period_of("first_poll", DAY)
        )
        .select(
            *keys,
            col("previous.last_poll").alias("gap_start"),
            col("first_poll").alias("gap_end"),
        )
        .filter(micros_between("gap_start", "gap_end") > to_micros(threshold))
    )


def feed_outages(entities: DataFrame, interval: timedelta = POLL_INTERVAL) -> DataFrame:
    """Find gaps in which a feed missed at least one poll, and count the missed polls."""
    # This filter matches every route. Spark reads the whole struct unless a field is referenced.
    polls = extract_route_references(entities).filter(col("route_id") >= "")
    interval_micros = to_micros(interval)
    num_intervals = floor_div(
        micros_between("gap_start", "gap_end") + interval_micros // 2, interval_micros
    )
    gaps = find_poll_gaps(polls, ["feed"], 1.5 * interval)
    return gaps.withColumn("missed_polls", num_intervals - 1)


def find_collector_outages(
    observations: DataFrame, threshold: timedelta = COLLECTOR_OUTAGE_THRESHOLD
) -> DataFrame:
    """Find gaps in the stored observations during which no stop was first or last seen."""
    polls = observations.select(
        explode(array("first_seen_at", "last_seen_at")).alias("collected_at")
    )
    return find_poll_gaps(polls, [], threshold)


def join_upcoming_outages(
    df: DataFrame,
    time_column: str,
    outages: DataFrame,
    lead: timedelta = PRE_OUTAGE_WINDOW,
) -> DataFrame:
    """Join each row to the outages that start within ``lead`` after its ``time_column``."""
    return range_join(
        df,
        col(time_column),
        outages,
        add_duration("gap_start", -lead),
        col("gap_start"),
    )


def ghosts_in_outages(observations: DataFrame, flags: DataFrame) -> DataFrame:
    """Count the trips spanning each collector outage and the ghost flags it may have caused."""
    outages = checkpoint(find_collector_outages(observations))
    long_observations = observations.filter(
        micros_between("first_seen_at", "last_seen_at")
        > to_micros(COLLECTOR_OUTAGE_THRESHOLD)
    )
    time_bounds = col("first_seen_at"), col("last_seen_at")
    spanning_trips = (
        range_join(
            broadcast_if_small(outages),
            col("gap_start"),
            long_observations,
            *time_bounds,
        )
        .filter(col("last_seen_at") >= col("gap_end"))
        .select("gap_start", "gap_end", "trip_id")
        .distinct()
    )
    suspect_flags = join_upcoming_outages(
        flags.select("last_seen"), "last_seen", outages
    )
    return (
        spanning_trips.unionByName(suspect_flags, allowMissingColumns=True)
        .unionByName(outages, allowMissingColumns=True)
        .groupBy("gap_start", "gap_end")
        .agg(
            count("trip_id").alias("trips_spanning"),
            count("last_seen").alias("suspect_flags"),
        )
    )
