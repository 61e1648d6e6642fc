"""Extract vehicle positions and deduplicate by vehicle and poll, keeping the first ingested."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros

from kerbwatch.functions.clock import to_utc
from kerbwatch.functions.feed import with_protobuf_default
from kerbwatch.functions.geo import is_valid_location, point_from_columns
from kerbwatch.operators.routes import with_route_labels
from kerbwatch.operators.sightings import ENTITY_KEY, filter_entities_by_kind
from kerbwatch.scale.keys import first_per_key

RETENTION = timedelta(hours=6)

POSITION_KEY = ["vehicle_id", "collected_at"]
POSITION_COLUMNS = [
    "vehicle_id",
    "trip_id",
    "route_id",
    "operator",
    "spine",
    "latitude",
    "longitude",
    "collected_at",
]


def extract_position_reports(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract all vehicle reports on in-scope routes. ``delivery`` gives their ingestion order."""
    reports = filter_entities_by_kind(entities, "vehicle").select(
        with_protobuf_default("vehicle.vehicle.id", "").alias("vehicle_id"),
        with_protobuf_default("vehicle.trip.trip_id", "").alias("trip_id"),
        with_protobuf_default("vehicle.trip.route_id", "").alias("route_id"),
        with_protobuf_default("vehicle.position.latitude", 0.0).alias("latitude"),
        with_protobuf_default("vehicle.position.longitude", 0.0).alias("longitude"),
        "collected_at",
        struct("landed_at", *ENTITY_KEY).alias("delivery"),
    )
    return with_route_labels(reports, catalog).select(*POSITION_COLUMNS, "delivery")


def vehicle_positions(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the first ingested report per vehicle and poll. Vehicles without an id count as one."""
    return first_per_key(
        extract_position_reports(entities, catalog), POSITION_KEY, col("delivery")
    )


def extract_valid_fixes(entities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract the position reports that have a vehicle id and valid coordinates."""
    location = point_from_columns(
        "vehicle.position.latitude", "vehicle.position.longitude"
    )
    return extract_position_reports(
        entities.filter(is_valid_location(location)), catalog
    ).filter(col("vehicle_id") != "")


def get_latest_positions(reports: DataFrame) -> DataFrame:
    """Return the latest report for each vehicle, breaking ties by earliest ingestion."""
    newest_first = struct(-unix_micros("collected_at"), "delivery")
    return first_per_key(reports, ["vehicle_id"], newest_first)


def retain_positions(
    positions: DataFrame, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Keep the positions that are less than ``retention`` old at ``as_of``."""
    return positions.filter(col("collected_at") > to_utc(as_of) - retention)
