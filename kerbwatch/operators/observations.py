"""Merge sightings into observations, with one row per trip, stop and service date.

Immutable columns come from the first sighting and mutable columns from the last. Each row also
records the feed positions of those two sightings (``first_source``, ``last_source``). That makes
the merge associative, commutative and idempotent, so batches can arrive out of order or be replayed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from kerbwatch.functions.clock import operating_date
from kerbwatch.operators.sightings import STOP_UPDATE_KEY, sightings
from kerbwatch.scale.keys import aggregate_by
from kerbwatch.scale.sizing import repartition_by_range, repartition_by_range_if_large

OBSERVATION_KEY = ["trip_id", "stop_id", "stop_sequence", "service_date"]
IMMUTABLE_COLUMNS = [
    "route_id",
    "operator",
    "spine",
    "direction_id",
    "scheduled_arrival_secs",
]
MUTABLE_COLUMNS = [
    "reported_delay_seconds",
    "actual_arrival_secs",
    "actual_departure_secs",
]

OBSERVATION_COLUMNS = [
    "trip_id",
    "route_id",
    "stop_id",
    "stop_sequence",
    "service_date",
    "operator",
    "direction_id",
    "scheduled_arrival_secs",
    "actual_arrival_secs",
    "actual_departure_secs",
    "reported_delay_seconds",
    "spine",
    "first_seen_at",
    "last_seen_at",
]
_MERGED_COLUMNS = [*OBSERVATION_COLUMNS, "first_source", "last_source"]


def trip_observations(
    entities: DataFrame,
    catalog: DataFrame,
    keep_zero: bool = False,
    collapse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build observations for in-scope routes from decoded ``entities``.

    Pass ``collapse`` to aggregate the sightings at a finer grain than one row per key.
    """
    return (collapse or collapse_polls)(sightings(entities, catalog, keep_zero))


def repartition_by_observation_range(sighted: DataFrame) -> DataFrame:
    """Range-partition large inputs so that each task can aggregate its sightings in memory.

    The aggregation is sort-based, and one input split of the packed feed expands to millions of rows.
    """
    keys = ["service_date", "trip_id", "stop_sequence", "stop_id"]
    return repartition_by_range_if_large(
        sighted, keys, then_by=["collected_at", *STOP_UPDATE_KEY]
    )


def collapse_polls(sighted: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Reduce sightings to one observation per key, as if upserting them in poll order.

    ``per`` lists additional grouping columns.
    """
    poll_time = col("collected_at")
    source = struct(*STOP_UPDATE_KEY)
    observations = sighted.withColumns(
        {
            "first_seen_at": poll_time,
            "last_seen_at": poll_time,
            "first_source": source,
            "last_source": source,
        }
    )
    return combine_observations(observations, per)


def combine_observations(parts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Merge partial observations, grouping by the observation key and the ``per`` columns."""
    return _merge_observations(parts, per).select(*_MERGED_COLUMNS, *per)


def upsert_observations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two observation tables into one row per key.

    Rows of ``existing`` that lack the source columns sort first within their poll: on a
    tie their immutable columns are kept and their mutable columns are overwritten.
    """
    return combine_observations(
        existing.unionByName(incoming, allowMissingColumns=True)
    )


def repair_service_dates(observations: DataFrame) -> DataFrame:
    """Apply the service day cutoff to rows with no scheduled arrival and merge rows split at midnight.

    ``source_rows`` counts the stored rows merged into each output row. Few rows merge, so they are
    shuffled without pre-aggregation. The output is evenly range-partitioned by service date.
    """
    stored_date = col("service_date")
    is_untimed = col("scheduled_arrival_secs").isNull()
    redated = observations.withColumns(
        {
            "stored_date": stored_date,
            "service_date": when(is_untimed, operating_date("first_seen_at")).otherwise(
                stored_date
            ),
        }
    )
    partitioned = repartition_by_range(
        redated, "service_date", "trip_id", "stop_sequence", "stop_id"
    )
    source = struct("stored_date")
    with_sources = partitioned.withColumns(
        {"first_source": source, "last_source": source}
    )
    repaired = _merge_observations(
        with_sources, extras=[count("*").alias("source_rows")]
    )
    return repaired.select(*OBSERVATION_COLUMNS, "source_rows")


def _merge_observations(
    df: DataFrame, per: Sequence[str] = (), extras: Sequence[Column] = ()
) -> DataFrame:
    # Flatten the source structs because the aggregation compares flat structs much faster.
    source_fields = df.schema["first_source"].dataType.names
    merged = aggregate_by(
        df,
        [*OBSERVATION_KEY, *per],
        F.min(struct("first_seen_at", "first_source.*", *IMMUTABLE_COLUMNS)).alias(
            "first"
        ),
        F.max(struct("last_seen_at", "last_source.*", *MUTABLE_COLUMNS)).alias("last"),
        F.max("last_seen_at").alias("last_seen_at"),
        *extras,
    )
    return merged.select(
        "*",
        *(f"first.{name}" for name in ("first_seen_at", *IMMUTABLE_COLUMNS)),
        *(f"last.{name}" for name in MUTABLE_COLUMNS),
        *(
            struct(*(f"{prefix}.{name}" for name in source_fields)).alias(
                f"{prefix}_source"
            )
            for prefix in ("first", "last")
        ),
    )
