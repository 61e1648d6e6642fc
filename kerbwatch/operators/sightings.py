"""Flatten decoded trip updates into sightings: one row per trip, stop and poll."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from kerbwatch.functions.clock import HOUR, period_of
from kerbwatch.functions.feed import (
    reported_delay,
    service_date,
    stop_time,
    with_protobuf_default,
    zero_as_null,
)
from kerbwatch.operators.routes import with_route_labels
from kerbwatch.scale.sizing import repartition_if_small

ENTITY_KEY = ["snapshot_id", "entity_pos"]
STOP_UPDATE_KEY = [*ENTITY_KEY, "stop_pos"]


def filter_entities_by_kind(entities: DataFrame, kind: str) -> DataFrame:
    """Keep entities of one ``kind``, ``trip_update`` or ``vehicle``, and drop the other struct."""
    return entities.filter(col(kind).isNotNull()).select(
        *ENTITY_KEY, "collected_at", "landed_at", kind
    )


def deduplicate_entities(entities: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. Callers needing only first and last values can skip this shuffle."""
    return entities.dropDuplicates(ENTITY_KEY)


def repartition_by_trip(entities: DataFrame) -> DataFrame:
    """Select trip updates, repartitioning small inputs by trip and hour to use all cores."""
    hour = period_of("collected_at", HOUR)
    return repartition_if_small(
        filter_entities_by_kind(entities, "trip_update"),
        "trip_update.trip.trip_id",
        hour,
    )


def trip_updates(entities: DataFrame, route_catalog: DataFrame) -> DataFrame:
    """Return one row per in-scope trip update, with route labels and a ``stops`` array."""
    updates = filter_entities_by_kind(entities, "trip_update").withColumns(
        {
            "trip_id": with_protobuf_default("trip_update.trip.trip_id", ""),
            "route_id": with_protobuf_default("trip_update.trip.route_id", ""),
            "direction_id": col("trip_update.trip.direction_id"),
            "stops": col("trip_update.stop_time_update"),
        }
    )
    return with_route_labels(updates.drop("trip_update"), route_catalog)


def flatten_stop_updates(updates: DataFrame) -> DataFrame:
    """Explode trip updates into one row per non-null ``stop``, with its index as ``stop_pos``."""
    return (
        updates.select("*", posexplode("stops").alias("stop_pos", "stop"))
        .filter(col("stop").isNotNull())
        .drop("stops")
    )


def parse_stop_updates(stop_updates: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Parse each flattened stop update into a sighting.

    ``literal_delay_seconds`` always preserves zeros. With ``keep_zero``, the reported delay and
    the direction preserve them too.
    """
    arrival = col("stop.arrival")
    departure = col("stop.departure")
    direction = col("direction_id")
    stop_time_secs = stop_time(arrival.time, departure.time)
    return stop_updates.select(
        *STOP_UPDATE_KEY,
        "collected_at",
        "trip_id",
        "route_id",
        with_protobuf_default("stop.stop_id", "").alias("stop_id"),
        with_protobuf_default("stop.stop_sequence", 0).alias("stop_sequence"),
        service_date(stop_time_secs, "collected_at").alias("service_date"),
        "operator",
        (direction if keep_zero else zero_as_null(direction)).alias("direction_id"),
        stop_time_secs.alias("scheduled_arrival_secs"),
        zero_as_null(arrival.time).alias("actual_arrival_secs"),
        zero_as_null(departure.time).alias("actual_departure_secs"),
        reported_delay(arrival.delay, departure.delay, keep_zero).alias(
            "reported_delay_seconds"
        ),
        "spine",
        reported_delay(arrival.delay, departure.delay, True).alias(
            "literal_delay_seconds"
        ),
        "landed_at",
    )


def sightings(
    entities: DataFrame, route_catalog: DataFrame, keep_zero: bool = False
) -> DataFrame:
    """Return all sightings on in-scope routes, including duplicate deliveries. Needs no shuffle."""
    return parse_stop_updates(
        flatten_stop_updates(trip_updates(entities, route_catalog)), keep_zero
    )


def poll_log(
    entities: DataFrame, route_catalog: DataFrame, keep_zero: bool = False
) -> DataFrame:
    """Return sightings on in-scope routes, deduplicating before the stop arrays are exploded."""
    updates = deduplicate_entities(trip_updates(entities, route_catalog))
    parsed = parse_stop_updates(flatten_stop_updates(updates), keep_zero)
    return parsed.drop("literal_delay_seconds", "landed_at")
