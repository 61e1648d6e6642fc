"""Jobs that publish the dashboard tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.functions.clock import to_epoch_day, utc_date
from kerbwatch.inputs import InputTables
from kerbwatch.operators import delays, findings, kpis
from kerbwatch.operators.observations import (
    combine_observations,
    repartition_by_observation_range,
)
from kerbwatch.operators.positions import vehicle_positions
from kerbwatch.operators.sweeps import (
    build_sweep_deltas,
    replay_sweeps,
    get_sweeps_during,
)
from kerbwatch.session import on_disk, side_by_side
from kerbwatch.settings import (
    DEFAULT_KPI_LABELS,
    DEFAULT_RULE,
    DEFAULT_STUDY,
    GhostRule,
    KpiLabels,
    Study,
)
from kerbwatch.sources.parquet import check_schemas
from kerbwatch.store import layouts
from kerbwatch.store.warehouse import Warehouse


def rush_delay_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish ``rush_delays``: each operator's mean weekday rush-hour delay over the study period.

    ``study`` defines the dates, the time zone and the rush hours.
    """
    observations = InputTables(spark, source, output).observations_on(
        study.first_day, study.last_day
    )
    rush_delays = delays.compute_delay_by_period(
        delays.filter_study_period(observations, study), study
    )
    return Warehouse(spark, output).publish("rush_delays", rush_delays)


def dashboard_route_days(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Publish ``route_days``: trips, delay and ghost flags per route and day.

    If ``day`` is given, only that day's partition is recomputed and overwritten.
    """
    inputs = InputTables(spark, source, output)
    table = Warehouse(spark, output).table(layouts.ROUTE_DAYS)
    if day is None:
        table.overwrite(
            findings.build_route_days(inputs.observations, inputs.flags, inputs.routes)
        )
    else:
        observations = inputs.observations_on(day, day)
        flags = inputs.flags.filter(utc_date("last_seen") == day)
        route_days = findings.build_route_days(observations, flags, inputs.routes)
        table.replace([to_epoch_day(day)], route_days)
    return table.read()


def published_vs_measured(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    labels: KpiLabels = DEFAULT_KPI_LABELS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the latest official punctuality and lost kilometres with measured values, by phase.

    The methodologies differ, so the comparison is descriptive and not a statistical test.
    """
    inputs = InputTables(spark, source, output)
    comparison = kpis.published_vs_measured(
        inputs.kpis,
        inputs.read("phase_map"),
        inputs.observations,
        inputs.flags,
        labels,
        study,
    )
    return Warehouse(spark, output).publish("published_vs_measured", comparison)


def feed_to_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
    replace_history: bool = False,
) -> DataFrame:
    """Run the end-to-end audit from the feed archive and publish ``operator_findings``.

    Input schemas are validated before any write. Observations, positions and ghosts are each fully
    overwritten, so an interrupted job is safe to rerun. Tables that contain collected history are
    overwritten only if ``replace_history`` is set.
    """
    check_schemas(
        spark, source, "feed_entities", "stop_times", "route_lists", "agencies"
    )
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output)
    rebuild_observations, rebuild_positions, rebuild_ghosts = (
        warehouse.rebuilder(layout, replace_history)
        for layout in (
            layouts.OBSERVATIONS,
            layouts.POSITIONS,
            layouts.GHOST_BUS_CANDIDATES,
        )
    )
    entities = inputs.read("feed_entities")
    catalog = inputs.catalog
    # Range partitioning lets the delta aggregation, observations and sweep windows share a shuffle.
    deltas = build_sweep_deltas(
        repartition_by_observation_range(inputs.sightings()), "collected_at", rule
    )
    with on_disk(deltas):
        _, sweeps, _ = side_by_side(
            spark,
            deltas.count,
            lambda: get_sweeps_during(entities, rule),
            lambda: rebuild_positions(
                vehicle_positions(entities, catalog).drop("delivery")
            ),
        )
        observations, ghosts = side_by_side(
            spark,
            lambda: rebuild_observations(combine_observations(deltas)),
            lambda: rebuild_ghosts(
                replay_sweeps(deltas, inputs.stop_counts, sweeps, rule)
            ),
        )
    summary = findings.operator_findings(observations, ghosts, study)
    return warehouse.publish("operator_findings", summary)
