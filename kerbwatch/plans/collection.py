"""Jobs that ingest landed responses into the observation and position tables and maintain them."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbwatch.inputs import InputTables
from kerbwatch.operators import sightings
from kerbwatch.operators.feed_health import find_fetch_failures
from kerbwatch.operators.observations import (
    OBSERVATION_COLUMNS,
    collapse_polls,
    repair_service_dates,
    trip_observations,
)
from kerbwatch.operators.positions import POSITION_COLUMNS, RETENTION, vehicle_positions
from kerbwatch.scale.keys import filter_new_keys
from kerbwatch.scale.sizing import (
    broadcast_if_small,
    repartition_if_small,
    get_time_span,
)
from kerbwatch.session import cached, checkpoint, side_by_side
from kerbwatch.settings import DEFAULT_STUDY
from kerbwatch.sources import responses
from kerbwatch.sources.responses import TRIP_FEED, VEHICLE_FEED
from kerbwatch.store import layouts
from kerbwatch.store.table import VersionedTable
from kerbwatch.store.updates import (
    append_new,
    append_positions,
    expire_positions,
    merge_observations,
    quarantine,
)
from kerbwatch.store.warehouse import Warehouse


def route_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Return in-scope routes with spine, agency and operator, merged from the curated lists.

    If a route is on several lists, the last takes precedence. A missing agency is inferred from
    the route id prefix.
    """
    return InputTables(spark, source).routes


def decode_feed(spark: SparkSession, source: str) -> DataFrame:
    """Decode all landed responses into entities, with one error row per unreadable response."""
    snapshots = repartition_if_small(
        InputTables(spark, source).read("feed_snapshots"), "snapshot_id"
    )
    decoded = responses.decode_feed(responses.deduplicate_snapshots(snapshots))
    return decoded.drop("payload").dropna(how="all", subset=["error", "entity_pos"])


def poll_log(spark: SparkSession, source: str, *, keep_zero: bool = False) -> DataFrame:
    """Return deduplicated stop sightings on in-scope routes from the feed archive.

    A sighting is one stop of one trip as reported by one poll. The observation table keeps only
    the first and last, so use this log to see what passengers were shown in between.
    """
    inputs = InputTables(spark, source)
    return sightings.poll_log(inputs.read("feed_entities"), inputs.catalog, keep_zero)


def collect_trip_observations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keep_zero: bool = False,
) -> DataFrame:
    """Decode the landed trip updates and upsert their sightings into the observation table.

    Failed fetches are skipped and corrupt payloads are quarantined in ``corrupt_responses``. The
    merge is atomic, and later runs decode only newly landed responses.
    """
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output)
    table = warehouse.table(layouts.OBSERVATIONS)

    def write_batch(decoded: DataFrame) -> None:
        merge_observations(table, trip_observations(decoded, inputs.catalog, keep_zero))

    _ingest_feed(inputs, warehouse, TRIP_FEED, table, write_batch)
    return table.read().select(*OBSERVATION_COLUMNS)


def collect_vehicle_positions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode the landed vehicle responses and append one position per vehicle and poll.

    Failed fetches are skipped and corrupt payloads are quarantined in ``corrupt_responses``.
    Existing positions are never overwritten, and later runs decode only newly landed responses.
    """
    inputs = InputTables(spark, source)
    warehouse = Warehouse(spark, output)
    table = warehouse.table(layouts.POSITIONS)

    def write_batch(decoded: DataFrame) -> None:
        append_positions(table, vehicle_positions(decoded, inputs.catalog))

    _ingest_feed(inputs, warehouse, VEHICLE_FEED, table, write_batch)
    return table.read().select(*POSITION_COLUMNS)


def record_fetch_failures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Publish ``fetch_failures``: each failed fetch with its reason and the feed's recovery time.

    ``poll_lost`` means no other response from the feed covered that poll. Responses are read from
    the ``feed_snapshots`` table, or from the files in ``landing``. Each is recorded once in
    ``fetches``, so the log stays complete after old files are deleted.
    """
    warehouse = Warehouse(spark, output)
    if landing:
        snapshots = responses.read_snapshots(spark, landing)
    else:
        snapshots = InputTables(spark, source).read("feed_snapshots")
    reason = responses.failure_reason().alias("reason")
    fetch_results = snapshots.select(
        "snapshot_id", "feed", "collected_at", "http_status", reason
    )
    warehouse.change(
        layouts.FETCHES, append_new, fetch_results.distinct(), ["snapshot_id"]
    )
    failures = find_fetch_failures(warehouse.table(layouts.FETCHES).read())
    return warehouse.publish("fetch_failures", failures)


def rebuild_observations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keep_zero: bool = False,
    replace_history: bool = False,
) -> DataFrame:
    """Rebuild the observation table from the feed archive, overwriting any previous rebuild.

    Overwriting a table that holds ingested history requires ``replace_history``.
    """
    rebuild = Warehouse(spark, output).rebuilder(layouts.OBSERVATIONS, replace_history)
    observations = collapse_polls(InputTables(spark, source).sightings(keep_zero))
    return rebuild(observations).select(*OBSERVATION_COLUMNS)


def rebuild_positions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    replace_history: bool = False,
) -> DataFrame:
    """Rebuild the position table from the feed archive, overwriting any previous rebuild.

    Overwriting a table that holds ingested history requires ``replace_history``.
    """
    rebuild = Warehouse(spark, output).rebuilder(layouts.POSITIONS, replace_history)
    inputs = InputTables(spark, source)
    positions = vehicle_positions(inputs.read("feed_entities"), inputs.catalog)
    return rebuild(positions.drop("delivery")).select(*POSITION_COLUMNS)


def service_date_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``repaired_observations``, merging stops that were split into two rows at midnight.

    Stops without a time use their poll's date, with no 04:00 cutoff. This applies the cutoff to
    them and merges the rows that then share a key. The original table is not modified.
    """
    table = Warehouse(spark, output).table(layouts.REPAIRED_OBSERVATIONS)
    table.overwrite(
        repair_service_dates(InputTables(spark, source, output).observations),
        cluster=False,
    )
    return table.read()


def expire_vehicle_positions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: datetime = DEFAULT_STUDY.as_of,
    keep: timedelta = RETENTION,
) -> DataFrame:
    """Atomically delete positions older than the retention period (six hours by default).

    Safe to run concurrently with the collector.
    """
    warehouse = Warehouse(spark, output)
    InputTables(spark, source).seed(warehouse.table(layouts.POSITIONS))
    warehouse.change(layouts.POSITIONS, expire_positions, as_of, keep)
    return warehouse.table(layouts.POSITIONS).read().select(*POSITION_COLUMNS)


def _ingest_feed(
    inputs: InputTables,
    warehouse: Warehouse,
    feed: str,
    table: VersionedTable,
    write_batch: Callable[[DataFrame], None],
) -> None:
    """Decode a feed's new responses, marking them collected only after ``write_batch`` succeeds."""
    snapshots = inputs.read("feed_snapshots").filter(col("feed") == feed)
    landed_snapshots = snapshots.select(
        "snapshot_id", "collected_at", "landed_at"
    ).distinct()
    ingestion_log = warehouse.table(layouts.COLLECTED_RESPONSES)
    new_snapshots, *_ = side_by_side(
        inputs.spark,
        lambda: checkpoint(
            filter_new_keys(landed_snapshots, ingestion_log.read(), ["snapshot_id"])
        ),
        lambda: inputs.seed(table),
        lambda: inputs.catalog,
    )
    time_span = get_time_span(new_snapshots, "landed_at")
    if time_span is None:
        return
    if ingestion_log.exists:
        recent_snapshots = snapshots.filter(col("landed_at").between(*time_span))
        snapshots = recent_snapshots.join(
            broadcast_if_small(new_snapshots.select("snapshot_id")),
            "snapshot_id",
            "left_semi",
        )
    with cached(
        responses.decode_feed(repartition_if_small(snapshots)), fill=True
    ) as decoded:
        side_by_side(
            inputs.spark,
            lambda: write_batch(decoded),
            lambda: warehouse.change(layouts.CORRUPT_RESPONSES, quarantine, decoded),
        )
    warehouse.change(layouts.COLLECTED_RESPONSES, VersionedTable.append, new_snapshots)
