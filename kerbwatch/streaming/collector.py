"""Streaming ingestion of the feeds into the observation and position tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.inputs import InputTables
from kerbwatch.operators.observations import OBSERVATION_COLUMNS, trip_observations
from kerbwatch.operators.positions import POSITION_COLUMNS, vehicle_positions
from kerbwatch.operators.sightings import filter_entities_by_kind, repartition_by_trip
from kerbwatch.scale.sizing import repartition_if_small
from kerbwatch.session import cached
from kerbwatch.settings import AVAILABLE_NOW, TriggerConfig
from kerbwatch.sources.parquet import read_table, stream_table, build_table_sink
from kerbwatch.sources.responses import TRIP_FEED, to_feed_entities, decode_feed
from kerbwatch.store import layouts
from kerbwatch.store.updates import merge_observations, merge_positions
from kerbwatch.store.warehouse import Warehouse
from kerbwatch.streaming.intake import (
    prepare_ingestion,
    read_response_stream,
    store_responses,
)
from kerbwatch.streaming.runner import run_sink, run_stream


def collect_poll_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    keep_zero: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Decode and store both feeds as they arrive, and return the poll log.

    Responses are read from the ``feed_snapshots`` table, or from ``.pb`` files in the ``landing``
    directory. Failed or corrupt responses are counted and do not block ingestion.
    """
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    prepare_ingestion(inputs, warehouse, layouts.OBSERVATIONS, layouts.POSITIONS)

    def process_batch(snapshots: DataFrame) -> None:
        with cached(decode_feed(repartition_if_small(snapshots)), fill=True) as decoded:
            updates = decoded.filter(col("feed") == TRIP_FEED)
            observations = trip_observations(updates, inputs.catalog, keep_zero)
            store_responses(warehouse, decoded, observations, inputs.catalog)

    stream = read_response_stream(spark, source, landing, pace)
    run_stream(stream, process_batch, warehouse.progress_folder("poll_cycle"), pace)
    return warehouse.table(layouts.RUN_LOG).read()


def archive_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Decode incoming responses into ``feed_entities`` for streaming jobs and rebuilds to read.

    Uses the same sources as :func:`collect_poll_cycle`. The archive records responses as delivered,
    without filtering by route or deduplicating.
    """
    warehouse = Warehouse(spark, output)
    entities = to_feed_entities(
        decode_feed(read_response_stream(spark, source, landing, pace))
    )
    sink = build_table_sink(entities, warehouse.folder, "feed_entities")
    run_sink(sink, warehouse.progress_folder("archive"), pace)
    return read_table(spark, warehouse.folder, "feed_entities")


def stream_observations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keep_zero: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the stream of decoded trip updates into the observation table and return the table."""
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    prepare_ingestion(inputs, warehouse, layouts.OBSERVATIONS)

    def process_batch(updates: DataFrame) -> None:
        observations = trip_observations(
            repartition_by_trip(updates), inputs.catalog, keep_zero
        )
        warehouse.change(layouts.OBSERVATIONS, merge_observations, observations)

    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    checkpoint_dir = warehouse.progress_folder("observations")
    run_stream(
        filter_entities_by_kind(entities, "trip_update"),
        process_batch,
        checkpoint_dir,
        pace,
    )
    return warehouse.table(layouts.OBSERVATIONS).read().select(*OBSERVATION_COLUMNS)


def stream_positions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge the stream of decoded vehicle reports into the position table and return the table."""
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output, pace.tidy_after)
    prepare_ingestion(inputs, warehouse, layouts.POSITIONS)

    def process_batch(reports: DataFrame) -> None:
        positions = vehicle_positions(reports, inputs.catalog)
        warehouse.change(layouts.POSITIONS, merge_positions, positions)

    entities = stream_table(spark, source, "feed_entities", pace.files_per_batch)
    checkpoint_dir = warehouse.progress_folder("positions")
    run_stream(
        filter_entities_by_kind(entities, "vehicle"),
        process_batch,
        checkpoint_dir,
        pace,
    )
    return warehouse.table(layouts.POSITIONS).read().select(*POSITION_COLUMNS)
