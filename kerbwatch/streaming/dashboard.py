"""Streaming jobs that maintain the live dashboard tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.operators import live
from kerbwatch.operators.positions import (
    POSITION_COLUMNS,
    RETENTION,
    extract_valid_fixes,
    get_latest_positions,
    retain_positions,
)
from kerbwatch.operators.sightings import ENTITY_KEY
from kerbwatch.scale.sizing import get_time_span
from kerbwatch.settings import AVAILABLE_NOW, DEFAULT_STUDY, TriggerConfig, Study
from kerbwatch.sources.parquet import stream_table
from kerbwatch.store import layouts
from kerbwatch.store.updates import append_new
from kerbwatch.store.warehouse import Warehouse
from kerbwatch.streaming.runner import get_max_event_time, run_stream


def stream_route_delay_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    study: Study = DEFAULT_STUDY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``route_delay_windows``: delay per route in 1-hour windows sliding by 15 minutes.

    Readings are deduplicated and stored, and the windows affected by a batch are recomputed from
    them. Late readings therefore correct their windows, and duplicates have no effect.
    """
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    readings = warehouse.table(layouts.DELAY_READINGS)
    windows = warehouse.table(layouts.DELAY_WINDOWS)

    def process_batch(batch_df: DataFrame) -> None:
        hours = _expand_hours(append_new(readings, batch_df.distinct(), ENTITY_KEY), -1)
        windows.replace(
            hours,
            live.aggregate_delay_windows(readings.read(_expand_hours(hours, 1)), study),
        )

    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    checkpoint_dir = warehouse.progress_folder("route_delay_windows")
    run_stream(
        live.extract_delay_readings(entities, inputs.catalog),
        process_batch,
        checkpoint_dir,
        pace,
    )
    return windows.read()


def stream_live_fleet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keep: timedelta = RETENTION,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_fleet``: each vehicle's latest valid position within ``keep`` (default 6h)."""
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    fleet = warehouse.table(layouts.LIVE_FLEET)

    def process_batch(batch_df: DataFrame) -> None:
        time_span = get_time_span(batch_df, "collected_at")
        if time_span is None:
            return
        max_event_time = max(time_span[1], get_max_event_time(fleet) or time_span[1])
        positions = fleet.read().unionByName(
            extract_valid_fixes(batch_df, inputs.catalog)
        )
        latest_positions = get_latest_positions(
            retain_positions(positions, max_event_time, keep)
        )
        fleet.overwrite(latest_positions, clock=max_event_time.isoformat())

    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    run_stream(
        entities.drop("trip_update"),
        process_batch,
        warehouse.progress_folder("live_fleet"),
        pace,
    )
    return fleet.read().select(*POSITION_COLUMNS)


def stream_untracked_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``untracked_trips``: polls that listed a trip with no matching vehicle report.

    A listing is written immediately and retracted if a matching report arrives in a later batch.
    The trip references used as join state are stored in ``trip_mentions``.
    """
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    trip_refs = warehouse.table(layouts.TRIP_MENTIONS)
    untracked = warehouse.table(layouts.UNTRACKED_TRIPS)

    def process_batch(batch_df: DataFrame) -> None:
        hours = _expand_hours(
            append_new(trip_refs, batch_df.distinct(), batch_df.columns), -1, 1
        )
        untracked.replace(
            hours,
            live.find_untracked_listings(trip_refs.read(_expand_hours(hours, -1, 1))),
        )

    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    checkpoint_dir = warehouse.progress_folder("untracked_trips")
    run_stream(
        live.extract_trip_references(entities, inputs.read("route_lists")),
        process_batch,
        checkpoint_dir,
        pace,
    )
    return untracked.read()


def stream_landing_lag(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``landing_lag``: the latency from poll to landing, per 15-minute window.

    Live sweeps only see landed data, so rising lag is an early warning of false positives. All
    responses count, including failed and empty ones. They are deduplicated into ``landings``, from
    which the hours affected by a batch are recomputed, so files may arrive out of order.
    """
    warehouse = Warehouse(spark, output, pace.tidy_after)
    landings = warehouse.table(layouts.LANDINGS)
    lags = warehouse.table(layouts.LANDING_LAG)

    def process_batch(batch_df: DataFrame) -> None:
        hours = append_new(landings, batch_df.distinct(), ["snapshot_id"])
        lags.replace(hours, live.landing_lag(landings.read(hours)))

    snapshots = stream_table(spark, source, "feed_snapshots", pace.files_per_batch)
    responses = snapshots.select("snapshot_id", "collected_at", "landed_at")
    run_stream(responses, process_batch, warehouse.progress_folder("landing_lag"), pace)
    return lags.read()


def _expand_hours(hours: set[int], *offsets: int) -> set[int]:
    return hours | {hour + offset for hour in hours for offset in offsets}
