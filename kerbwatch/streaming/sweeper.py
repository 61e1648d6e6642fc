"""Ghost bus sweeps triggered by a stream's landing time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbwatch.functions.clock import MICROSECOND
from kerbwatch.inputs import InputTables
from kerbwatch.operators.sweeps import (
    compact_sweep_deltas,
    build_sweep_deltas,
    filter_sweepable_observations,
    replay_sweeps,
    get_sweep_time,
    build_sweep_schedule,
    get_sweeps_between,
)
from kerbwatch.session import checkpoint
from kerbwatch.settings import GhostRule
from kerbwatch.store import layouts
from kerbwatch.store.ghost_ledger import GhostSweepStore
from kerbwatch.store.warehouse import Warehouse
from kerbwatch.streaming.runner import get_max_event_time


class LiveSweeper:
    """Runs each sweep after ``since`` on the data that had landed by its scheduled time.

    A batch only appends its observation deltas to ``sweep_news``. A sweep is finalized once data
    lands strictly after it: its flags are then persisted, and the deltas are compacted and pruned.
    """

    def __init__(
        self,
        inputs: InputTables,
        warehouse: Warehouse,
        since: datetime,
        rule: GhostRule,
    ) -> None:
        self._inputs = inputs
        self._warehouse = warehouse
        self._since = since
        self._rule = rule
        self._news = warehouse.table(layouts.PENDING_SWEEP_OBSERVATIONS)

    @property
    def clock(self) -> datetime | None:
        """The latest landing time seen so far."""
        return get_max_event_time(self._news)

    def start(self) -> None:
        """On the first run, seed state from existing flags and observations still in sweep scope."""
        self._inputs.seed(self._warehouse.table(layouts.GHOST_BUS_CANDIDATES))
        if self._news.exists:
            return
        seed_df = self._news.read()
        if self._inputs.has("trip_observations"):
            seed_df = filter_sweepable_observations(
                self._inputs.observations, self._since
            )
        self._news.overwrite(seed_df.withColumn("visible_from", lit(0)))

    def news_of(self, sightings: DataFrame) -> DataFrame:
        """Aggregate a batch into observation deltas, grouped by the first sweep that sees them."""
        return build_sweep_deltas(sightings, "landed_at", self._rule)

    def advance(
        self, deltas: DataFrame, max_landed_at: datetime, *, cluster: bool = True
    ) -> None:
        """Append deltas from :meth:`news_of` and finalize sweeps before the latest landing time.

        Disabling ``cluster`` writes the deltas without a shuffle; the next sweep rewrites them anyway.
        """
        max_event_time = max(max_landed_at, self.clock or max_landed_at)
        self._news.append(deltas, cluster=cluster, clock=max_event_time.isoformat())
        if due_sweeps := self._open_sweeps(max_event_time - MICROSECOND):
            first_sweep_time = get_sweep_time(due_sweeps.start, self._rule)
            GhostSweepStore(self._warehouse).append_ghosts(
                self._flags(due_sweeps), self._times(due_sweeps), first_sweep_time
            )
            compacted_df = compact_sweep_deltas(
                self._news.read(), due_sweeps.stop, self._rule
            )
            self._news.overwrite(
                compacted_df,
                closed=get_sweep_time(due_sweeps[-1], self._rule).isoformat(),
            )

    def provisional_flags(self) -> DataFrame:
        """Return new flags from the sweep scheduled exactly at the latest landing time, if any.

        More data may still land with that timestamp, so the flags are not persisted and the sweep
        is logged as provisional.
        """
        store = GhostSweepStore(self._warehouse)
        due_sweeps = self._open_sweeps(self.clock or self._since)
        if not due_sweeps:
            return store.ghosts.read(partitions=[])
        flags = checkpoint(store.unflagged(self._flags(due_sweeps)))
        store.log_sweeps(
            self._times(due_sweeps).subtract(store.finished()), flags, provisional=True
        )
        return flags

    def _open_sweeps(self, until: datetime) -> range:
        last_finalized = datetime.fromisoformat(
            self._news.marks.get("closed", self._since.isoformat())
        )
        return get_sweeps_between(max(last_finalized, self._since), until, self._rule)

    def _flags(self, sweeps: range) -> DataFrame:
        stop_counts = self._inputs.largest_stop_counts()
        return replay_sweeps(self._news.read(), stop_counts, sweeps, self._rule)

    def _times(self, sweeps: range) -> DataFrame:
        return build_sweep_schedule(self._inputs.spark, sweeps, self._rule)
