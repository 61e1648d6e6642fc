"""Shared helpers for streaming jobs that ingest raw feed responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.inputs import InputTables
from kerbwatch.operators.feed_health import summarize_responses, summarize_polls
from kerbwatch.operators.positions import vehicle_positions
from kerbwatch.session import side_by_side
from kerbwatch.settings import TriggerConfig
from kerbwatch.sources.parquet import stream_table
from kerbwatch.sources.responses import VEHICLE_FEED, read_snapshots
from kerbwatch.store import layouts
from kerbwatch.store.table import Layout
from kerbwatch.store.updates import (
    append_new,
    merge_observations,
    merge_positions,
    quarantine,
)
from kerbwatch.store.warehouse import Warehouse


def read_response_stream(
    spark: SparkSession, source: str, landing_dir: str | None, trigger: TriggerConfig
) -> DataFrame:
    """Stream responses from ``landing_dir`` if set, otherwise from the ``feed_snapshots`` table."""
    if landing_dir:
        return read_snapshots(
            spark, landing_dir, streaming=True, files_per_batch=trigger.files_per_batch
        )
    return stream_table(spark, source, "feed_snapshots", trigger.files_per_batch)


def prepare_ingestion(
    inputs: InputTables, warehouse: Warehouse, *seed_layouts: Layout
) -> None:
    """Build the route catalog and seed the tables from any existing history, in parallel."""
    seed_tasks = (
        partial(inputs.seed, warehouse.table(layout)) for layout in seed_layouts
    )
    side_by_side(inputs.spark, lambda: inputs.catalog, *seed_tasks)


def store_responses(
    warehouse: Warehouse,
    decoded: DataFrame,
    observations: DataFrame,
    catalog: DataFrame,
) -> None:
    """Store a cached batch's observations, positions and corrupt payloads, and log its polls."""
    positions = vehicle_positions(decoded.filter(col("feed") == VEHICLE_FEED), catalog)
    side_by_side(
        warehouse.spark,
        lambda: warehouse.change(
            layouts.OBSERVATIONS, merge_observations, observations
        ),
        lambda: warehouse.change(layouts.POSITIONS, merge_positions, positions),
        lambda: warehouse.change(layouts.CORRUPT_RESPONSES, quarantine, decoded),
        lambda: _log_polls(warehouse, summarize_responses(decoded, catalog)),
    )


def _log_polls(warehouse: Warehouse, response_summaries: DataFrame) -> None:
    """Append new response summaries, then recompute the run log for the affected days."""
    responses = warehouse.table(layouts.RESPONSES)
    days = append_new(responses, response_summaries, ["snapshot_id"])
    warehouse.table(layouts.RUN_LOG).replace(
        days, summarize_polls(responses.read(days))
    )
