"""The end-to-end audit as a single streaming job."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from kerbwatch.inputs import InputTables
from kerbwatch.operators import findings
from kerbwatch.operators.observations import combine_observations, trip_observations
from kerbwatch.operators.positions import RETENTION
from kerbwatch.scale.sizing import repartition_if_small, get_time_span
from kerbwatch.session import cached, side_by_side
from kerbwatch.settings import (
    AVAILABLE_NOW,
    DEFAULT_RULE,
    DEFAULT_STUDY,
    GhostRule,
    TriggerConfig,
)
from kerbwatch.sources.responses import TRIP_FEED, decode_feed
from kerbwatch.store import layouts
from kerbwatch.store.updates import expire_positions
from kerbwatch.store.warehouse import Warehouse
from kerbwatch.streaming.intake import (
    prepare_ingestion,
    read_response_stream,
    store_responses,
)
from kerbwatch.streaming.runner import get_max_event_time, run_stream
from kerbwatch.streaming.sweeper import LiveSweeper

REFRESH_INTERVAL = timedelta(minutes=10)


def feed_to_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    since: datetime = DEFAULT_STUDY.as_of,
    keep: timedelta = RETENTION,
    refresh_every: timedelta = REFRESH_INTERVAL,
    keep_zero: bool = False,
    rule: GhostRule = DEFAULT_RULE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest feeds, run sweeps, expire positions and maintain ``live_route_days`` in one stream.

    Responses must arrive in landing order, and each is decoded once. Batches write incrementally.
    Positions are expired and the extract is refreshed whenever the landing time has advanced by
    ``refresh_every``, and once all available input has been processed.
    """
    inputs, warehouse = InputTables(spark, source, output), Warehouse(
        spark, output, pace.tidy_after
    )
    sweeper = LiveSweeper(inputs, warehouse, since, rule)
    extract = warehouse.table(layouts.LIVE_ROUTE_DAYS)
    refreshed = False

    def refresh() -> None:
        nonlocal refreshed
        if sweeper.clock:
            warehouse.change(layouts.POSITIONS, expire_positions, sweeper.clock, keep)
        observations_table = warehouse.table(layouts.OBSERVATIONS)
        changed_days = observations_table.written_since(
            extract.marks.get("observations_version", -1)
        )
        recomputed_df = findings.aggregate_observed_route_days(
            observations_table.read(changed_days)
        )
        unchanged_df = extract.read().filter(
            ~unix_date("service_date").isin(sorted(changed_days))
            & (col("observations") > 0)
        )
        route_days = findings.enrich_route_days(
            recomputed_df.union(unchanged_df.select(*recomputed_df.columns)),
            warehouse.table(layouts.GHOST_BUS_CANDIDATES)
            .read()
            .unionByName(sweeper.provisional_flags()),
            inputs.catalog,
            warehouse.table(layouts.POSITIONS).read(),
        )
        max_event_time = sweeper.clock and sweeper.clock.isoformat()
        extract.overwrite(
            route_days,
            observations_version=observations_table.version,
            clock=max_event_time,
        )
        refreshed = True

    def process_batch(snapshots: DataFrame) -> None:
        nonlocal refreshed
        with cached(decode_feed(repartition_if_small(snapshots))) as decoded:
            time_span = get_time_span(decoded, "landed_at")
            if time_span is None:
                return
            updates = decoded.filter(col("feed") == TRIP_FEED)
            # Aggregate the sightings once for both the sweeps and the observation table.
            deltas = trip_observations(
                updates, inputs.catalog, keep_zero, collapse=sweeper.news_of
            )
            with cached(deltas, fill=True):
                observations = combine_observations(deltas)
                side_by_side(
                    spark,
                    lambda: store_responses(
                        warehouse, decoded, observations, inputs.catalog
                    ),
                    lambda: sweeper.advance(deltas, time_span[1]),
                )
        refreshed = False
        if (
            get_max_event_time(extract) is None
            or sweeper.clock - get_max_event_time(extract) >= refresh_every
        ):
            refresh()

    seed_layouts = (layouts.OBSERVATIONS, layouts.POSITIONS)
    side_by_side(
        spark,
        sweeper.start,
        lambda: prepare_ingestion(inputs, warehouse, *seed_layouts),
    )
    stream = read_response_stream(spark, source, landing, pace)
    run_stream(stream, process_batch, warehouse.progress_folder("live_audit"), pace)
    if not refreshed:
        refresh()
    return extract.read()
