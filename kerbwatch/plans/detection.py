"""Ghost detection jobs: single sweeps, catch-up of missed sweeps and feed archive backfills."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbwatch.functions.clock import to_utc
from kerbwatch.inputs import InputTables
from kerbwatch.operators import ghosts
from kerbwatch.operators.sweeps import (
    build_sweep_deltas,
    get_sweep_date_range,
    replay_sweeps,
    sweep_stored_observations,
    get_sweep_time,
    build_sweep_schedule,
    get_sweeps_between,
    get_sweeps_during,
)
from kerbwatch.scale.keys import filter_new_keys
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule
from kerbwatch.store import layouts
from kerbwatch.store.ghost_ledger import GhostSweepStore
from kerbwatch.store.warehouse import Warehouse

LAST_STORED_SWEEP = DEFAULT_STUDY.as_of - timedelta(hours=6)


def ghost_candidates(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_STUDY.as_of,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """A dry run of one sweep: every trip that the ghost rule catches, flagged before or not."""
    inputs = InputTables(spark, source)
    return ghosts.ghost_candidates(
        _read_day_observations(inputs, as_of), inputs.stop_counts, as_of, rule
    )


def ghost_sweep_funnel(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_STUDY.as_of,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Count the trips passing each sweep filter per route, to show gaps in detection coverage.

    Each column counts trips that passed its filter and all preceding ones. A route with most trips
    filtered out at ``timetabled`` or ``from_origin`` is rarely flagged, however it performs.
    """
    inputs = InputTables(spark, source)
    observations = _read_day_observations(inputs, as_of)
    return ghosts.build_sweep_funnel(
        observations, inputs.stop_counts, inputs.flags, as_of, rule
    )


def vanished_trips(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_STUDY.as_of,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Find incomplete trips that have left the feed entirely (the strict form of the ghost rule).

    A sweep checks inactivity per stop, so it also matches buses that are still running. Here the
    trip's latest sighting must be older than the inactivity threshold. Stored flags are ignored.
    """
    inputs = InputTables(spark, source)
    return ghosts.find_vanished_trips(
        _read_day_observations(inputs, as_of), inputs.stop_counts, as_of, rule
    )


def detect_ghost_buses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: datetime = DEFAULT_STUDY.as_of,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Run one ghost sweep at ``as_of`` and return the flags inserted into the ghost table.

    ``rule`` sets the completion threshold and the first-stop limit. Each trip id is flagged at most
    once, so reruns insert no flags. The insert count is recorded in the ``sweep_log`` table.
    """
    inputs = InputTables(spark, source, output)
    sweep_store = GhostSweepStore(Warehouse(spark, output))
    inputs.seed(sweep_store.ghosts)
    sweep_at = lit(to_utc(as_of)).alias("sweep_at")
    flags = ghosts.ghost_candidates(
        _read_day_observations(inputs, as_of), inputs.stop_counts, as_of, rule
    )
    current_sweep = spark.range(1, numPartitions=1).select(sweep_at)
    return sweep_store.append_ghosts(
        flags.select("*", sweep_at), current_sweep, as_of
    ).drop("sweep_at")


def ghost_sweep_catch_up(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: datetime = DEFAULT_STUDY.as_of,
    since: datetime = LAST_STORED_SWEEP,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Run all missed sweeps after ``since`` and up to ``as_of`` in a single pass.

    The ``sweep_log`` table records every completed sweep. The job resumes after the latest one
    and also fills any earlier gaps. Returns the new flags, each with the first catch-up sweep
    that detected its trip.
    """
    inputs = InputTables(spark, source, output)
    sweep_store = GhostSweepStore(Warehouse(spark, output))
    inputs.seed(sweep_store.ghosts)
    completed_sweeps = sweep_store.finished()
    scheduled_sweeps = build_sweep_schedule(
        spark, get_sweeps_between(since, as_of, rule), rule
    )
    missed_sweeps = filter_new_keys(scheduled_sweeps, completed_sweeps, ["sweep_at"])
    sweep_range = get_sweeps_during(missed_sweeps, rule, "sweep_at")
    if not sweep_range:
        return sweep_store.ghosts.read(partitions=[])
    observations = inputs.observations_on(*get_sweep_date_range(sweep_range, rule))
    flags = sweep_stored_observations(
        observations, inputs.stop_counts, sweep_range, rule, skipping=completed_sweeps
    )
    return sweep_store.append_ghosts(
        flags, missed_sweeps, get_sweep_time(sweep_range.start, rule)
    )


def ghost_sweep_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule: GhostRule = DEFAULT_RULE,
    replace_history: bool = False,
) -> DataFrame:
    """Backfill the ghost table by replaying sweeps over the entire feed archive.

    The observation table cannot be used, since later polls overwrote the state at each sweep. A
    previous backfill is overwritten, but replacing live sweep flags requires ``replace_history``.
    """
    rebuild = Warehouse(spark, output).rebuilder(
        layouts.GHOST_BUS_CANDIDATES, replace_history
    )
    inputs = InputTables(spark, source, output)
    sweeps = get_sweeps_during(inputs.read("feed_entities"), rule)
    deltas = build_sweep_deltas(inputs.sightings(), "collected_at", rule)
    return rebuild(replay_sweeps(deltas, inputs.stop_counts, sweeps, rule))


def _read_day_observations(inputs: InputTables, as_of: datetime) -> DataFrame:
    day = to_utc(as_of).date()
    return inputs.observations_on(day, day)
