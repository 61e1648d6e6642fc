"""Validation of stored ghost flags against trip and vehicle data around and after each flag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from kerbwatch.functions.clock import MICROSECOND, add_duration
from kerbwatch.functions.geo import (
    is_valid_location,
    haversine_metres,
    point_from_columns,
)
from kerbwatch.functions.numbers import completion_ratio
from kerbwatch.scale.joins import range_join
from kerbwatch.scale.keys import first_per_key
from kerbwatch.scale.sizing import broadcast_if_small
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_RULE, GhostRule

EVIDENCE_WINDOW = timedelta(minutes=15)
MIN_MOVEMENT_METRES = 200


def classify_flag_outcomes(
    flags: DataFrame, observations: DataFrame, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Add each flagged trip's final observed stop and time, and classify its ``outcome``.

    Only stops first seen within one lookback period after the flag's ``first_seen`` are used,
    which excludes runs that reused the trip id on other days.
    """
    evidence = (
        range_join(
            observations,
            col("first_seen_at"),
            flags.select("trip_id", "first_seen"),
            col("first_seen"),
            add_duration("first_seen", rule.lookback),
            on=["trip_id"],
        )
        .groupBy("trip_id")
        .agg(
            F.max("stop_sequence").alias("final_sequence"),
            F.max(struct("stop_sequence", "stop_id")).stop_id.alias("final_stop_id"),
            F.max("last_seen_at").alias("final_seen"),
        )
    )
    total_stops = col("expected_total_stops")
    is_complete = when(
        total_stops > 0,
        completion_ratio("final_sequence", total_stops) >= rule.threshold,
    ).otherwise(col("final_sequence") >= rule.threshold * total_stops)
    outcome = (
        when(col("final_seen").isNull(), "no_data")
        .when(is_complete, "completed")
        .when(col("final_seen") > col("last_seen"), "resumed")
        .otherwise("gone")
    )
    return flags.join(evidence, "trip_id", "left").withColumn("outcome", outcome)


def get_vehicle_evidence(
    flags: DataFrame,
    positions: DataFrame,
    window: timedelta = EVIDENCE_WINDOW,
    min_movement_metres: float = MIN_MOVEMENT_METRES,
) -> DataFrame:
    """Return each flagged trip's vehicle position as of ``last_seen`` and whether it moved later.

    Flags with no valid position in the ``window`` up to ``last_seen`` are dropped.
    """
    valid_positions = positions.filter(is_valid_location(point_from_columns())).select(
        "trip_id", "vehicle_id", "collected_at", "latitude", "longitude"
    )

    def join_in_window(
        events: DataFrame, flagged_trips: DataFrame, start: timedelta, end: timedelta
    ) -> DataFrame:
        bounds = add_duration("last_seen", start), add_duration("last_seen", end)
        return range_join(
            events, col("collected_at"), flagged_trips, *bounds, ["trip_id"], window
        )

    prior_positions = join_in_window(
        valid_positions,
        broadcast_if_small(flags.select("trip_id", "last_seen")),
        -window,
        timedelta(0),
    )
    latest_first = struct(-unix_micros("collected_at"), "vehicle_id")
    latest_positions = first_per_key(prior_positions, ["trip_id"], latest_first)
    anchor_positions = checkpoint(
        latest_positions.withColumnRenamed("collected_at", "anchor_at")
    )
    candidate_positions = valid_positions.select(
        "trip_id", "collected_at", struct("latitude", "longitude").alias("to")
    )
    distance = haversine_metres(
        point_from_columns(), point_from_columns("to.latitude", "to.longitude")
    )
    movement = (
        join_in_window(
            candidate_positions,
            broadcast_if_small(anchor_positions),
            MICROSECOND,
            window,
        )
        .groupBy("trip_id")
        .agg(count("*").alias("later_positions"), F.max(distance).alias("moved_metres"))
    )
    movement_status = (
        when(col("later_positions") == 0, "dark")
        .when(col("moved_metres") > min_movement_metres, "moving")
        .otherwise("standing")
    )
    return (
        anchor_positions.drop("last_seen")
        .join(movement, "trip_id", "left")
        .fillna({"later_positions": 0})
        .withColumn("verdict", movement_status)
    )
