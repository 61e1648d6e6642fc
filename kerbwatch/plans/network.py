"""Jobs that load the timetable and compare it with observed service."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.inputs import InputTables
from kerbwatch.operators import (
    adherence,
    frequency,
    journeys,
    movement,
    reach,
    timetable,
)
from kerbwatch.operators.editions import diff_editions
from kerbwatch.session import checkpoint, side_by_side
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study
from kerbwatch.sources.csv_files import read_stop_times_csv
from kerbwatch.store import layouts
from kerbwatch.store.warehouse import Warehouse


def load_timetable_stop_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    editions: dict[int, str] | None = None,
) -> DataFrame:
    """Load the timetable into the ``stop_counts`` table used by sweeps, and summarize each trip.

    ``editions`` maps edition numbers to GTFS CSV files to load instead of the ``stop_times`` table.
    Only the partitions of the loaded editions are overwritten. Rows with unparseable times still
    count as stops, and are listed in ``malformed_calls``.
    """
    warehouse = Warehouse(spark, output)
    counts_table = warehouse.table(layouts.STOP_COUNTS)
    malformed_table = warehouse.table(layouts.MALFORMED_STOP_TIMES)
    if editions:
        # Parse every field up front so that an unreadable file fails before either table changes.
        stop_times, partitions = checkpoint(read_stop_times_csv(spark, editions)), set(
            editions
        )
    else:
        stop_times = InputTables(spark, source).read("stop_times")
        partitions = counts_table.partitions_of(stop_times)
    side_by_side(
        spark,
        lambda: counts_table.replace(partitions, timetable.stop_counts(stop_times)),
        lambda: malformed_table.replace(
            partitions, timetable.malformed_calls(stop_times)
        ),
    )
    return timetable.summarize_trips(counts_table.read())


def timetable_edition_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    editions: dict[int, str] | None = None,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Publish ``edition_changes``: the stop times each timetable edition added, removed or moved.

    ``finish_looks_lost`` marks trips shortened so much that a completed run will be flagged,
    because sweeps use the trip's longest edition. ``editions`` specifies CSV files to read instead
    of the ``stop_times`` table.
    """
    if editions:
        stop_times = checkpoint(read_stop_times_csv(spark, editions))
    else:
        stop_times = InputTables(spark, source).read("stop_times")
    return Warehouse(spark, output).publish(
        "edition_changes", diff_editions(stop_times, rule)
    )


def unseen_scheduled_trips(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find scheduled runs that never appeared in the feed, which ghost sweeps cannot detect.

    A run counts as seen if any stop of its trip first appeared between one hour before its start
    and four hours after. Runs whose window is still open at the end of the study are excluded.
    """
    return adherence.filter_unseen_runs(
        _load_due_runs(InputTables(spark, source), study)
    )


def measured_lost_km(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the share of scheduled kilometres missing from the feed, by operator, spine and day.

    A run is credited with the distance to its furthest observed stop. A bus that ran with a failed
    tracker counts as lost, so the result can exceed the published figure.
    """
    inputs = InputTables(spark, source)
    return adherence.compute_lost_kilometres(
        _load_due_runs(inputs, study), inputs.read("stop_times")
    )


def measured_excess_wait(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each route's excess wait time in minutes, relative to the timetable.

    Assumes passengers arrive at random between 06:00 and 23:00. Missing and bunched buses increase
    the wait; a uniform delay does not.
    """
    return adherence.compute_excess_wait(
        _load_call_times(InputTables(spark, source), study)
    )


def frequent_service_access(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    walk_metres: float = frequency.WALK_METRES,
) -> DataFrame:
    """Classify scheduled and actual access to a 10- or 15-minute service, per stop and day.

    A gap is the longest interval from 07:00 to 19:00 without a bus on any route, in seconds. The
    tier is determined by the best-served stop within ``walk_metres``.
    """
    inputs = InputTables(spark, source)
    gaps = frequency.compute_longest_gaps(_load_call_times(inputs, study))
    return frequency.classify_service_frequency(
        gaps, inputs.read("bus_stops"), walk_metres
    )


def timetable_delay_check(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconcile the feed's reported delays with its arrival times and the timetable.

    All delay findings depend on the reported values. Where the feed also provides an arrival time,
    the delay is recomputed and compared with a tolerance of one minute.
    """
    inputs = InputTables(spark, source)
    return adherence.timetable_delay_check(
        inputs.observations, inputs.read("stop_times"), study
    )


def rotated_trip_ids(spark: SparkSession, source: str) -> DataFrame:
    """Link rotated trip ids into journeys to identify journeys that are flagged repeatedly.

    Trips belong to the same journey if they share a route, direction, start time and stops. Their
    minimum trip id is the ``journey_id``.
    """
    inputs = InputTables(spark, source)
    trips = inputs.read("scheduled_trips")
    stop_times = inputs.read("stop_times")
    return journeys.link_journeys(trips, stop_times, inputs.flags)


def route_speeds(
    spark: SparkSession, source: str, *, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute distance and mean speed per route and local hour from consecutive vehicle positions.

    Segments longer than three minutes or faster than 120 km/h are excluded as bad GPS fixes.
    Stationary time is included.
    """
    return movement.route_speeds(
        InputTables(spark, source).read("vehicle_positions"), study
    )


def arrivals_from_positions(spark: SparkSession, source: str) -> DataFrame:
    """Infer actual arrival times at scheduled stops from vehicle positions alone.

    Each stop time is matched to the nearest position within 150 metres of its stop. The resulting
    arrival times are independent of the operator's predictions.
    """
    inputs = InputTables(spark, source)
    return movement.match_positions_to_stops(
        inputs.read("vehicle_positions"),
        inputs.read("stop_times"),
        inputs.read("bus_stops"),
    )


def reach_from_centre(
    spark: SparkSession,
    source: str,
    *,
    zone_id: str = "centre",
    leave_at: timedelta = timedelta(hours=8),
) -> DataFrame:
    """Compute minimum travel time from the centre per stop and day, with a 30-minute access flag.

    Assumes departure at ``leave_at`` from any stop in zone ``zone_id``, with unlimited transfers
    and no walking. This validates the authority's accessibility claims against its own
    timetable.
    """
    inputs = InputTables(spark, source)
    travel_times = reach.compute_reach_from_zone(
        inputs.read("scheduled_trips"),
        inputs.read("stop_times"),
        inputs.read("bus_stops"),
        zone_id,
        int(leave_at.total_seconds()),
    )
    return travel_times.withColumn("within_30_min", col("travel_secs") <= 30 * 60)


def _load_due_runs(inputs: InputTables, study: Study) -> DataFrame:
    trips = inputs.read("scheduled_trips")
    stop_times = inputs.read("stop_times")
    return adherence.get_due_runs(
        trips, stop_times, inputs.observations, inputs.catalog, study
    )


def _load_call_times(inputs: InputTables, study: Study) -> DataFrame:
    trips = inputs.read("scheduled_trips")
    stop_times = inputs.read("stop_times")
    routes = inputs.read("route_lists")
    return adherence.get_call_times(
        trips, stop_times, inputs.observations, routes, study
    )
