"""Helpers for running micro-batch streaming queries."""

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from kerbwatch.functions.clock import to_interval_string
from kerbwatch.settings import TriggerConfig
from kerbwatch.store.table import VersionedTable

log = logging.getLogger(__name__)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger: TriggerConfig,
) -> None:
    """Call ``process_batch`` on each micro-batch's new or updated rows; see :func:`run_sink`."""

    def process_and_log(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        process_batch(batch_df)
        log.info(
            "batch %d of %s took %.1f s",
            batch_id,
            checkpoint_dir,
            time.monotonic() - start_time,
        )

    sink = stream.writeStream.outputMode("update").foreachBatch(process_and_log)
    run_sink(sink, checkpoint_dir, trigger)


def run_sink(
    sink: DataStreamWriter, checkpoint_dir: str, trigger: TriggerConfig
) -> None:
    """Run the streaming query for ``sink``, resuming from ``checkpoint_dir``.

    Blocks until all available input is processed, or indefinitely with a processing-time trigger.
    """
    if trigger.every:
        sink = sink.trigger(processingTime=to_interval_string(trigger.every))
    else:
        sink = sink.trigger(availableNow=True)
    query = sink.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_max_event_time(table: VersionedTable) -> datetime | None:
    """Return the latest feed timestamp the job had seen at its last write to ``table``."""
    timestamp = table.marks.get("clock")
    return datetime.fromisoformat(timestamp) if timestamp else None
