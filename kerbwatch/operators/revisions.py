"""Measure zero delays and prediction revisions, which are lost when sightings are merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from kerbwatch.functions.clock import HOUR, period_of
from kerbwatch.operators.delays import DELAY_COLUMN, filter_reported_delays
from kerbwatch.operators.observations import OBSERVATION_KEY
from kerbwatch.operators.sightings import STOP_UPDATE_KEY
from kerbwatch.scale.keys import aggregate_by
from kerbwatch.scale.sizing import repartition_by_range


def zero_delay_bias(sightings: DataFrame) -> DataFrame:
    """Compute each operator's mean final delay with zeros treated as null and with zeros kept."""
    stored_delay = col(f"last.{DELAY_COLUMN}")
    literal_delay = col("last.literal_delay_seconds")
    sortable_row = struct(
        "collected_at",
        *STOP_UPDATE_KEY,
        "operator",
        DELAY_COLUMN,
        "literal_delay_seconds",
    )
    return (
        aggregate_by(sightings, OBSERVATION_KEY, F.max(sortable_row).alias("last"))
        .groupBy("last.operator")
        .agg(
            count("*").alias("observations"),
            count(stored_delay).alias("stored_delays"),
            count(literal_delay).alias("literal_delays"),
            count_if(literal_delay == 0).alias("zero_delays"),
            avg(stored_delay).alias("stored_mean"),
            avg(literal_delay).alias("literal_mean"),
        )
    )


def prediction_drift(sightings: DataFrame) -> DataFrame:
    """Measure how often and by how much a stop's predicted delay changed between polls, per route.

    Polls are aggregated per observation key and hour, then merged across hours, so a stop that is
    stuck in the feed for months never needs one large sort. Sightings are shuffled once, with a
    trip's stops colocated so that their shared values compress well.
    """
    valid_sightings = filter_reported_delays(sightings).filter(col("trip_id") != "")
    with_hour = valid_sightings.withColumn("hour", period_of("collected_at", HOUR))
    call_key = ["call_hash", *OBSERVATION_KEY]
    poll_key = [*call_key, "hour", "collected_at"]
    polls = (
        repartition_by_range(with_hour, "trip_id", "hour", "stop_sequence", "stop_id")
        .withColumn("call_hash", xxhash64(*OBSERVATION_KEY))
        .groupBy(*poll_key)
        .agg(F.max(struct(*STOP_UPDATE_KEY, DELAY_COLUMN, "route_id")).alias("shown"))
        .select(
            *poll_key,
            "shown.route_id",
            col(f"shown.{DELAY_COLUMN}").alias("first_delay"),
            col(f"shown.{DELAY_COLUMN}").alias("last_delay"),
            lit(1).alias("polls"),
            lit(0).alias("revisions"),
        )
    )
    calls = _merge_poll_segments(
        _merge_poll_segments(polls, [*call_key, "hour"]), call_key
    )
    drift = col("last_delay").cast("long") - col("first_delay")
    return (
        calls.filter(col("polls") > 1)
        .groupBy("route_id")
        .agg(
            count("*").alias("calls"),
            F.sum("revisions").alias("revisions"),
            avg(drift).alias("mean_drift"),
            avg(F.abs(drift)).alias("mean_abs_drift"),
        )
    )


def _merge_poll_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive poll segments per key, counting delay changes between them as revisions."""
    previous_delay = lag("last_delay").over(
        Window.partitionBy(*keys).orderBy("collected_at")
    )
    return (
        segments.withColumn("revised", previous_delay != col("first_delay"))
        .groupBy(*keys)
        .agg(
            F.min("collected_at").alias("collected_at"),
            min_by("route_id", "collected_at").alias("route_id"),
            min_by("first_delay", "collected_at").alias("first_delay"),
            max_by("last_delay", "collected_at").alias("last_delay"),
            F.sum("polls").alias("polls"),
            (F.sum("revisions") + count_if("revised")).alias("revisions"),
        )
    )
