"""Idempotent updates to persisted tables, so an interrupted job can safely be rerun."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from kerbwatch.functions.clock import HOUR, to_period_index
from kerbwatch.operators.positions import POSITION_KEY, retain_positions
from kerbwatch.scale.keys import first_per_key, filter_new_keys
from kerbwatch.session import cached
from kerbwatch.sources.responses import corrupt_responses
from kerbwatch.store.table import VersionedTable


def merge_observations(table: VersionedTable, incoming: DataFrame) -> None:
    """Upsert observations (one row per key) by appending them; the table merges on read."""
    table.append(incoming)


def append_new(table: VersionedTable, rows: DataFrame, keys: Sequence[str]) -> set[int]:
    """Append rows whose keys are not in the table, and return the partitions that were checked.

    ``rows`` must be unique on ``keys``, and each key must always map to the same partition.
    """
    with cached(rows):
        affected_partitions = table.partitions_of(rows)
        if affected_partitions or not table.exists:
            table.append(filter_new_keys(rows, table.read(affected_partitions), keys))
    return affected_partitions


def quarantine(table: VersionedTable, decoded: DataFrame) -> None:
    """Store the raw payloads of corrupt responses for inspection, deduplicated by snapshot ID."""
    append_new(table, corrupt_responses(decoded), ["snapshot_id"])


def append_positions(table: VersionedTable, positions: DataFrame) -> None:
    """Append positions with new (vehicle, poll) keys. Like existing rows, they are final."""
    append_new(table, positions.drop("delivery"), POSITION_KEY)


def merge_positions(table: VersionedTable, positions: DataFrame) -> None:
    """Merge streamed positions, keeping the earliest delivery per key across batches.

    Appends unless the batch has an earlier delivery of an existing key, in which case the affected
    hourly partitions are rewritten. Pre-existing rows with a null ``delivery`` are never replaced.
    """
    with cached(positions):
        hours = table.partitions_of(positions)
        existing_df = table.read(hours)
        existing_deliveries = existing_df.select(
            *POSITION_KEY, col("delivery").alias("held")
        )
        if (
            positions.join(existing_deliveries, POSITION_KEY)
            .filter(col("delivery") < col("held"))
            .isEmpty()
        ):
            table.append(filter_new_keys(positions, existing_df, POSITION_KEY))
        else:
            combined_df = existing_df.unionByName(positions)
            table.replace(
                hours, first_per_key(combined_df, POSITION_KEY, struct("delivery"))
            )


def expire_positions(table: VersionedTable, as_of: datetime, keep: timedelta) -> None:
    """Drop expired hourly partitions without reading them, rewriting only the cutoff hour."""
    cutoff_hour = to_period_index(as_of - keep, HOUR)
    expiring_hours = {hour for hour in table.partitions if hour <= cutoff_hour}
    table.replace(
        expiring_hours, retain_positions(table.read([cutoff_hour]), as_of, keep)
    )
