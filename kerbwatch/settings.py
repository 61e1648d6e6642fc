"""Audit configuration: date ranges, thresholds, KPI labels and streaming triggers.

Results never depend on wall-clock time, so they are reproducible from the same settings and tables.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

LEGACY_SPINE = "legacy"
UNKNOWN_OPERATOR = "Unknown"


@dataclass(frozen=True)
class GhostRule:
    """Criteria for flagging a trip that has dropped out of the feed as a ghost bus.

    Attributes:
        threshold: a trip that completed less than this fraction of its stops is incomplete.
        max_first_stop: a trip first seen after this stop appeared mid-route and is excluded.
        silence: minimum time without a feed update for the trip.
        lookback: how far back a sweep looks, based on when each trip was first seen.
        sweep_every: interval between sweeps, which are aligned to its multiples in UTC.
    """

    threshold: float = 0.80
    max_first_stop: int = 5
    silence: timedelta = timedelta(minutes=15)
    lookback: timedelta = timedelta(hours=3)
    sweep_every: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if min(self.silence, self.lookback, self.sweep_every) <= timedelta(0):
            raise ValueError("silence, lookback and sweep_every must be positive")


@dataclass(frozen=True)
class Study:
    """The audit period and its reporting parameters.

    Attributes:
        first_day, last_day: the range of service days with complete data.
        as_of: the end of the stored history, used as the current time for sweeps and expiry.
        zone: the time zone of the timetable and of the rush hours.
        morning, evening: local rush hours as half-open ``[start, end)`` ranges.
        on_time: the minimum and maximum delay, in seconds, for a stop visit to count as on time.
        subject, base: the operator under audit and the baseline operator for comparison.
    """

    first_day: date = date(2026, 3, 24)
    last_day: date = date(2026, 3, 31)
    as_of: datetime = datetime(2026, 4, 1, 18, tzinfo=UTC)
    zone: str = "Europe/Dublin"
    morning: tuple[int, int] = (7, 10)
    evening: tuple[int, int] = (16, 19)
    on_time: tuple[int, int] = (-60, 359)
    subject: str = "Brackwell"
    base: str = "Aldervane"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        if self.first_day > self.last_day:
            raise ValueError("first_day is after last_day")
        if (
            not 0
            <= self.morning[0]
            < self.morning[1]
            <= self.evening[0]
            < self.evening[1]
            <= 24
        ):
            raise ValueError(
                "the rush hours must lie within one day, the morning first"
            )
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"{self.zone} is not a time zone") from error


@dataclass(frozen=True)
class KpiLabels:
    """Phase and metric labels used in the transport authority's published KPIs."""

    phase_prefix: str = "Wave "
    combined_phase: str = "Combined"
    control_phase: str = "Unchanged"
    target_phase: str = "Target"
    boardings_metric: str = "boardings_m"
    on_time_metric: str = "on_time_pct"
    km_lost_metric: str = "km_lost_pct"
    additive_metrics: tuple[str, ...] = ("boardings_m", "planned_km_m")
    lower_is_better: tuple[str, ...] = ("km_lost_pct", "excess_wait_min", "cost_per_km")


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and file retention settings for a streaming job.

    Attributes:
        every: processing-time trigger interval. If unset, the job processes all
            available files and stops.
        files_per_batch: maximum files per micro-batch; the rest are deferred to later batches.
        tidy_after: how long to retain files written by this run once they are no longer in use.
            Must exceed the duration of the longest read. If unset, nothing is deleted.
    """

    every: timedelta | None = None
    files_per_batch: int | None = None
    tidy_after: timedelta | None = None


DEFAULT_RULE = GhostRule()
DEFAULT_STUDY = Study()
DEFAULT_KPI_LABELS = KpiLabels()
AVAILABLE_NOW = TriggerConfig()
