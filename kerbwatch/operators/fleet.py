"""Lost-run rates per vehicle, since a faulty tracker affects a vehicle rather than a route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros

from kerbwatch.functions.numbers import percent, binomial_deviance_residual
from kerbwatch.operators.runs import RUN_KEY, filter_decided_runs, is_lost
from kerbwatch.scale.joins import range_join, with_group_totals
from kerbwatch.scale.keys import first_per_key
from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint


def with_vehicle(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """Add the latest ``vehicle_id`` reported for each run's trip while the run was in the feed.

    Runs with no matching report that has a vehicle id are dropped.
    """
    identified_positions = positions.filter(col("vehicle_id") != "")
    reports = range_join(
        identified_positions.select("trip_id", "vehicle_id", "collected_at"),
        col("collected_at"),
        lookup(runs),
        col("first_seen"),
        col("last_seen"),
        on=["trip_id"],
    )
    latest_first = struct(-unix_micros("collected_at"), "vehicle_id")
    return first_per_key(reports, RUN_KEY, latest_first).drop("collected_at")


def vehicle_loss_rates(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the lost-run rate per operator and vehicle, along with the operator's fleet rate.

    ``score`` expresses the difference in standard errors (a binomial deviance residual), so
    vehicles with few runs do not dominate the ranking.
    """
    decided_runs = filter_decided_runs(runs).select(
        *RUN_KEY, "operator", "first_seen", "last_seen", "status"
    )
    vehicle_counts = checkpoint(
        with_vehicle(decided_runs, positions)
        .groupBy("operator", "vehicle_id")
        .agg(count("*").alias("runs"), count_if(is_lost()).alias("lost_runs"))
    )
    with_fleet_totals = with_group_totals(
        vehicle_counts,
        ["operator"],
        salt_by="vehicle_id",
        fleet_runs=(F.sum, "runs"),
        fleet_lost=(F.sum, "lost_runs"),
    )
    fleet_loss_rate = col("fleet_lost") / col("fleet_runs")
    return with_fleet_totals.select(
        *vehicle_counts.columns,
        percent("lost_runs", "runs").alias("lost_pct"),
        (100 * fleet_loss_rate).alias("fleet_lost_pct"),
        binomial_deviance_residual(
            col("lost_runs"), col("runs"), fleet_loss_rate
        ).alias("score"),
    )
