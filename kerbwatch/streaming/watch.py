"""Streaming detection of buses that drop out of the live feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.functions.clock import HOUR, to_period_index
from kerbwatch.inputs import InputTables
from kerbwatch.operators import live
from kerbwatch.operators.observations import repartition_by_observation_range
from kerbwatch.operators.sightings import sightings, repartition_by_trip
from kerbwatch.operators.sweeps import nullify_readings
from kerbwatch.scale.sizing import lookup, get_time_span
from kerbwatch.session import checkpoint, side_by_side
from kerbwatch.settings import (
    AVAILABLE_NOW,
    DEFAULT_RULE,
    DEFAULT_STUDY,
    GhostRule,
    TriggerConfig,
)
from kerbwatch.sources.parquet import stream_table
from kerbwatch.store import layouts
from kerbwatch.store.table import VersionedTable
from kerbwatch.store.warehouse import Warehouse
from kerbwatch.streaming.runner import get_max_event_time, run_stream
from kerbwatch.streaming.sweeper import LiveSweeper


def stream_ghost_sweeps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: datetime = DEFAULT_STUDY.as_of,
    rule: GhostRule = DEFAULT_RULE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run each sweep after ``since`` when due, on the data that had landed by its scheduled time.

    The stream must arrive in landing order. Returns the flags from these sweeps. Flags from a sweep
    exactly at the latest landing time are provisional, and are persisted once later data lands.
    """
    inputs = InputTables(spark, source, output)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    sweeper = LiveSweeper(inputs, warehouse, since, rule)

    def process_batch(batch_df: DataFrame) -> None:
        if time_span := get_time_span(batch_df, "landed_at"):
            sightings_df = repartition_by_observation_range(
                sightings(repartition_by_trip(batch_df), inputs.catalog)
            )
            sweeper.advance(
                sweeper.news_of(nullify_readings(sightings_df)),
                time_span[1],
                cluster=False,
            )

    side_by_side(spark, lambda: inputs.catalog, sweeper.start)
    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    run_stream(
        entities.drop("vehicle"),
        process_batch,
        warehouse.progress_folder("ghost_sweeps"),
        pace,
    )
    finalized_flags = (
        warehouse.table(layouts.GHOST_BUS_CANDIDATES)
        .read()
        .filter(col("sweep_at") > since)
    )
    return finalized_flags.unionByName(sweeper.provisional_flags())


def stream_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule: GhostRule = DEFAULT_RULE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``silence_alerts``: an alert each time a whole trip stops reporting before it ends.

    Each trip's sightings are sessionized into ``trip_spells``. An alert is raised once event time
    is ``rule.silence`` past the end of a session, and retracted if late data fills the gap. A batch
    rewrites only the hourly partitions with changed sessions, or that the timeout cutoff has crossed.
    """
    inputs = InputTables(spark, source, output)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    sessions = warehouse.table(layouts.TRIP_SESSIONS)
    alerts = warehouse.table(layouts.SILENCE_ALERTS)

    def process_batch(batch_df: DataFrame) -> None:
        time_span = get_time_span(batch_df, "collected_at")
        if time_span is None:
            return
        # If the job fails between the two commits, the replayed batch changes no sessions, so the
        # pending hours must be recovered from the commit metadata.
        alerts_stale = alerts.marks.get("spells_version", 0) != sessions.version
        partial_sessions = live.build_partial_sessions(
            sightings(batch_df, inputs.catalog), rule
        )
        changed_hours, updated_df = _merge_sessions(
            sessions, checkpoint(partial_sessions), time_span, rule
        )
        pending_hours = changed_hours.union(
            sessions.marks["unjudged"] if alerts_stale else ()
        )
        sessions.replace(changed_hours, updated_df, unjudged=sorted(pending_hours))

        prev_event_time = get_max_event_time(alerts) or time_span[0]
        max_event_time = max(prev_event_time, time_span[1])
        first_hour, last_hour = (
            to_period_index(ts - rule.silence, HOUR)
            for ts in (prev_event_time, max_event_time)
        )
        timeout_hours = {
            hour
            for hour in sessions.partitions
            if first_hour <= hour <= last_hour and prev_event_time < max_event_time
        }
        candidate_sessions = sessions.read(pending_hours | timeout_hours)
        stop_counts = _filter_to_matching_trips(
            inputs.largest_stop_counts(), candidate_sessions
        )
        alerts_df = live.silence_alerts(
            candidate_sessions, stop_counts, max_event_time, rule
        )
        progress = {
            "clock": max_event_time.isoformat(),
            "spells_version": sessions.version,
        }
        alerts.replace(pending_hours | timeout_hours, alerts_df, **progress)

    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    run_stream(
        entities.drop("vehicle"),
        process_batch,
        warehouse.progress_folder("silence_alerts"),
        pace,
    )
    return alerts.read()


def _merge_sessions(
    sessions: VersionedTable,
    pieces: DataFrame,
    time_span: tuple[datetime, datetime],
    rule: GhostRule,
) -> tuple[set[int], DataFrame]:
    """Merge partial sessions (``pieces``) with stored ones; return changed hours and their rows."""
    first_hour = to_period_index(time_span[0] - rule.silence, HOUR)
    candidate_sessions = sessions.read(
        {hour for hour in sessions.partitions if hour >= first_hour}
    ).filter(col("first_seen") <= time_span[1] + rule.silence)
    existing_df = checkpoint(_filter_to_matching_trips(candidate_sessions, pieces))
    merged_df = live.merge_sessions(existing_df.unionByName(pieces), rule).select(
        *existing_df.columns
    )
    merged_df = checkpoint(merged_df)
    changed_hours = sessions.partitions_of(
        merged_df.subtract(existing_df).union(existing_df.subtract(merged_df))
    )
    return changed_hours, sessions.read(changed_hours).subtract(existing_df).union(
        merged_df
    )


def _filter_to_matching_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    return rows.join(lookup(trips.select("trip_id").distinct()), "trip_id", "left_semi")
