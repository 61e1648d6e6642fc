"""Storage for ghost bus candidates and the log of the sweeps that produced them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from kerbwatch.scale.keys import filter_new_keys
from kerbwatch.store import layouts
from kerbwatch.store.warehouse import Warehouse

log = logging.getLogger(__name__)


class GhostSweepStore:
    """Writes sweep results: candidates first, then the log entries that mark the sweeps complete.

    A job that fails between the two writes reruns its sweeps. The retry is idempotent: it inserts
    nothing and still logs the correct counts, because they are computed from the stored table.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.ghosts = warehouse.table(layouts.GHOST_BUS_CANDIDATES)
        self.sweep_log = warehouse.table(layouts.SWEEP_LOG)

    def finished(self) -> DataFrame:
        """Return the ``sweep_at`` of every completed (non-provisional) sweep."""
        return self.sweep_log.read().filter(~col("provisional")).select("sweep_at")

    def unflagged(self, candidates_df: DataFrame) -> DataFrame:
        """Those of ``flags`` whose trips were never flagged before."""
        return filter_new_keys(candidates_df, self.ghosts.read(), ["trip_id"])

    def append_ghosts(
        self, candidates_df: DataFrame, sweeps_df: DataFrame, min_sweep_at: datetime
    ) -> DataFrame:
        """Atomically append the :meth:`unflagged` candidates and return the inserted rows.

        ``sweeps_df`` holds the ``sweep_at`` of every executed sweep, none before ``min_sweep_at``.
        """
        inserted_df = self.ghosts.append(self.unflagged(candidates_df))
        self.log_sweeps(
            sweeps_df, self.ghosts.read().filter(col("sweep_at") >= min_sweep_at)
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "sweeping from %s inserted %d flags", min_sweep_at, inserted_df.count()
            )
        return inserted_df

    def log_sweeps(
        self, sweeps_df: DataFrame, candidates_df: DataFrame, provisional: bool = False
    ) -> None:
        """Upsert a log entry with the candidate count for each sweep, keyed by ``sweep_at``."""
        counts_df = candidates_df.groupBy("sweep_at").agg(count("*").alias("inserted"))
        entries_df = sweeps_df.join(counts_df, "sweep_at", "left").fillna(
            {"inserted": 0}
        )
        unchanged_df = filter_new_keys(self.sweep_log.read(), sweeps_df, ["sweep_at"])
        self.sweep_log.overwrite(
            unchanged_df.unionByName(
                entries_df.withColumn("provisional", lit(provisional))
            )
        )
