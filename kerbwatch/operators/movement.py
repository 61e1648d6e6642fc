"""Derive route speeds and stop passage times from vehicle positions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    struct,
    try_divide,
    unix_micros,
)

from kerbwatch.functions.clock import HOUR, local_hour, to_micros, operating_date
from kerbwatch.functions.geo import (
    grid_cells_within_radius,
    grid_cell,
    is_valid_location,
    haversine_metres,
    point_from_columns,
)
from kerbwatch.operators.timetable import in_force_only
from kerbwatch.scale.joins import merge_join
from kerbwatch.scale.keys import aggregate_by
from kerbwatch.scale.ordered import with_previous_within
from kerbwatch.scale.sizing import lookup
from kerbwatch.settings import DEFAULT_STUDY, Study

MAX_LEG_DURATION = timedelta(seconds=180)
MAX_SPEED_KMH = 120
AT_STOP_METRES = 150


def route_speeds(positions: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compute distance, duration and mean speed per route and local hour.

    Each leg runs between two consecutive valid GPS fixes of a vehicle.
    """
    valid_positions = positions.filter(
        is_valid_location(point_from_columns()) & (col("vehicle_id") != "")
    ).select("vehicle_id", "trip_id", "route_id", "collected_at", *point_from_columns())
    position_pairs = with_previous_within(
        valid_positions,
        ["vehicle_id"],
        ["collected_at"],
        unix_micros("collected_at"),
        to_micros(MAX_LEG_DURATION),
    )
    metres = haversine_metres(
        point_from_columns("previous.latitude", "previous.longitude"),
        point_from_columns(),
    )
    legs = (
        position_pairs.filter(col("previous.trip_id") == col("trip_id"))
        .filter(col("previous.route_id") == col("route_id"))
        .select(
            "route_id",
            local_hour("previous.collected_at", study.zone).alias("local_hour"),
            (metres / 1000).alias("km"),
            (col("gap") / to_micros(HOUR)).alias("hours"),
        )
        .filter(col("km") <= MAX_SPEED_KMH * col("hours"))
    )
    return (
        legs.groupBy("route_id", "local_hour")
        .agg(
            count("*").alias("legs"),
            F.sum("km").alias("km"),
            F.sum("hours").alias("hours"),
        )
        .withColumn("speed_kmh", try_divide("km", "hours"))
    )


def match_positions_to_stops(
    positions: DataFrame,
    stop_times: DataFrame,
    bus_stops: DataFrame,
    max_metres: int = AT_STOP_METRES,
) -> DataFrame:
    """Find the nearest position within ``max_metres`` of each scheduled stop, per trip and date.

    Positions are joined to stop locations by grid cell, then reduced to the nearest per trip, date
    and location before the timetable join. This avoids pairing a trip's positions with all its stops.
    """
    coord_columns = ["stop_lat", "stop_lon"]
    stops = bus_stops.filter(
        is_valid_location(point_from_columns(*coord_columns))
    ).select("stop_id", *coord_columns)
    search_radius = max_metres + 1
    cell_size = 2 * search_radius + 10
    cells = explode(
        grid_cells_within_radius(
            point_from_columns(*coord_columns), cell_size, search_radius
        )
    )
    stop_cells = lookup(
        stops.select(*coord_columns).distinct().withColumn("cell", cells)
    )
    metres = floor(
        haversine_metres(point_from_columns(), point_from_columns(*coord_columns)) + 0.5
    ).cast("int")
    candidates = (
        positions.filter(is_valid_location(point_from_columns()))
        .withColumn("cell", grid_cell(point_from_columns(), cell_size))
        .join(stop_cells, "cell")
        .withColumn("metres", metres)
        .filter(col("metres") <= max_metres)
        .withColumn("service_date", operating_date("collected_at"))
    )
    nearest_fix = F.min(struct("metres", "collected_at", "vehicle_id")).alias("fix")
    nearest_positions = aggregate_by(
        candidates, [*coord_columns, "trip_id", "service_date"], nearest_fix
    )
    passages = merge_join(
        nearest_positions,
        stop_times.join(stops, "stop_id"),
        [*coord_columns, "trip_id"],
    )
    return in_force_only(passages, stop_times).select(
        "trip_id",
        "service_date",
        "stop_sequence",
        "stop_id",
        col("fix.collected_at").alias("passed_at"),
        "fix.vehicle_id",
        "fix.metres",
    )
