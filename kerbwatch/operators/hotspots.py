"""Geographic hotspots where lost runs were last observed."""

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    desc,
    explode,
    lit,
    row_number,
    zeroifnull,
)

from kerbwatch.functions.geo import (
    grid_cells_within_radius,
    grid_cell,
    is_valid_location,
    haversine_metres,
    point_from_columns,
)
from kerbwatch.functions.numbers import percent
from kerbwatch.operators.runs import RUN_KEY, is_lost
from kerbwatch.scale.components import connected_components
from kerbwatch.scale.joins import with_group_totals
from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint

HOTSPOT_RATE_FACTOR = 2
LINK_METRES = 600


def count_stop_losses(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the ``runs`` calling at and the ``lost_runs`` ending at each non-empty stop id."""
    run_counts = _count_runs_per_stop(observations)
    return run_counts.join(_count_lost_runs_per_stop(runs), "stop_id", "left").fillna(
        {"lost_runs": 0}
    )


def rank_hotspot_stops(
    observations: DataFrame, runs: DataFrame, bus_stops: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the ``top_n`` stops by lost runs, with their loss rates, names and coordinates.

    Stops are ranked first, so total runs only need to be counted for the top stops.
    """
    rank_order = [desc("lost_runs"), "stop_id"]
    top_stops = lookup(
        _count_lost_runs_per_stop(runs)
        .orderBy(*rank_order)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(*rank_order)))
    )
    return (
        _count_runs_per_stop(observations.join(top_stops, "stop_id", "left_semi"))
        .join(top_stops, "stop_id")
        .select("stop_id", "place", "lost_runs", "runs")
        .withColumn("lost_pct", percent("lost_runs", "runs"))
        .join(
            bus_stops.select("stop_id", "stop_name", "stop_lat", "stop_lon"),
            "stop_id",
            "left",
        )
    )


def filter_high_loss_stops(
    losses: DataFrame, factor: int = HOTSPOT_RATE_FACTOR
) -> DataFrame:
    """Keep :func:`count_stop_losses` rows with at least ``factor`` times the network loss rate."""
    losses = checkpoint(losses)
    network_totals = losses.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("lost_runs", "runs"))
    )
    total_lost, total_runs = network_totals.first()
    lost_runs, runs = (
        col(name).cast("decimal(19,0)") for name in ("lost_runs", "runs")
    )
    return losses.filter(
        (lost_runs > 0) & (lost_runs * total_runs >= runs * (factor * total_lost))
    )


def loss_zones(
    high_loss_stops: DataFrame, bus_stops: DataFrame, link_metres: float = LINK_METRES
) -> DataFrame:
    """Cluster the output of :func:`filter_high_loss_stops` into zones using connected components.

    Two stops are linked if they are at most ``link_metres`` apart. Grid cells are small enough
    that all stops in a cell are linked, so cells serve as the graph nodes. A semi join then finds
    edges between nearby cells without materializing stop pairs.
    """
    stop_point = point_from_columns("stop_lat", "stop_lon")
    cell_size = 0.999 * link_metres / sqrt(3)
    stops = checkpoint(
        high_loss_stops.join(
            bus_stops.filter(is_valid_location(stop_point)), "stop_id"
        ).select(
            "stop_id",
            "lost_runs",
            *stop_point,
            grid_cell(stop_point, cell_size).alias("node")
        )
    )
    locations = stops.select("node", *stop_point).distinct()
    neighbours = locations.toDF("partner_cell", "partner_lat", "partner_lon")
    in_range = (
        haversine_metres(stop_point, point_from_columns("partner_lat", "partner_lon"))
        <= link_metres
    )
    edges = (
        locations.withColumn(
            "neighbour",
            explode(grid_cells_within_radius(stop_point, cell_size, link_metres)),
        )
        .filter(col("node") < col("neighbour"))
        .join(
            neighbours,
            (col("neighbour") == col("partner_cell")) & in_range,
            "left_semi",
        )
    )
    clustered_stops = stops.join(connected_components(edges), "node", "left").select(
        "stop_id",
        "lost_runs",
        lit(1).alias("stops"),
        coalesce("component", "node").alias("zone"),
    )
    return with_group_totals(
        clustered_stops,
        ["zone"],
        salt_by="stop_id",
        zone_id=(F.min, "stop_id"),
        zone_stops=(F.sum, "stops"),
        zone_lost_runs=(F.sum, "lost_runs"),
    ).drop("stops", "zone")


def _count_lost_runs_per_stop(runs: DataFrame) -> DataFrame:
    return (
        runs.filter(is_lost() & (col("last_stop_id") != ""))
        .groupBy(col("last_stop_id").alias("stop_id"))
        .agg(count("*").alias("lost_runs"))
    )


def _count_runs_per_stop(observations: DataFrame) -> DataFrame:
    valid_observations = observations.filter(
        (col("trip_id") != "") & (col("stop_id") != "")
    )
    return valid_observations.groupBy("stop_id").agg(
        countDistinct(*RUN_KEY).alias("runs")
    )
