"""Layouts of all warehouse tables. Time partitions are keyed by days or hours since the epoch."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from kerbwatch.functions.clock import DAY, HOUR, period_of, period_start
from kerbwatch.operators.observations import combine_observations
from kerbwatch.sources import schemas
from kerbwatch.store.table import Layout

_SOURCE_STRUCT = "struct<snapshot_id: bigint, entity_pos: int, stop_pos: int>"
_DELIVERY_STRUCT = "struct<landed_at: timestamp, snapshot_id: bigint, entity_pos: int>"

_BY_SERVICE_DATE = partial(unix_date, "service_date")
_BY_POLL_DAY = partial(period_of, "collected_at", DAY)
_BY_POLL_HOUR = partial(period_of, "collected_at", HOUR)
_BY_HOUR_LAST_SEEN = partial(period_of, "last_seen", HOUR)
_BY_EDITION = partial(col, "edition")


def _service_date_range_filter(first: int, last: int) -> Column:
    return col("service_date").between(
        *(date_from_unix_date(lit(day)) for day in (first, last))
    )


def _poll_hour_range_filter(first: int, last: int) -> Column:
    return col("collected_at").between(
        *(period_start(lit(hour), HOUR) for hour in (first, last + 1))
    )


OBSERVATIONS = Layout(
    "trip_observations",
    f"{schemas.TRIP_OBSERVATIONS}, first_source {_SOURCE_STRUCT}, last_source {_SOURCE_STRUCT}",
    _BY_SERVICE_DATE,
    spanning=_service_date_range_filter,
    fold=combine_observations,
)
REPAIRED_OBSERVATIONS = Layout(
    "repaired_observations",
    f"{schemas.TRIP_OBSERVATIONS}, source_rows bigint",
    _BY_SERVICE_DATE,
)
POSITIONS = Layout(
    "vehicle_positions",
    f"{schemas.VEHICLE_POSITIONS}, delivery {_DELIVERY_STRUCT}",
    _BY_POLL_HOUR,
    spanning=_poll_hour_range_filter,
)
CORRUPT_RESPONSES = Layout(
    "corrupt_responses",
    "snapshot_id bigint, feed string, collected_at timestamp, landed_at timestamp, payload binary",
    _BY_POLL_DAY,
)
RESPONSES = Layout(
    "responses",
    "snapshot_id bigint, feed string, collected_at timestamp, error string, rows bigint",
    _BY_POLL_DAY,
)
_RESPONSE_SCHEMA = "snapshot_id bigint, collected_at timestamp, landed_at timestamp"
COLLECTED_RESPONSES = Layout("collected_responses", _RESPONSE_SCHEMA, _BY_POLL_DAY)
RUN_LOG = Layout(
    "run_log",
    """collected_at timestamp, responses bigint, failed bigint, corrupt bigint, trip_rows bigint,
    vehicle_rows bigint""",
    _BY_POLL_DAY,
)
FETCHES = Layout(
    "fetches",
    "snapshot_id bigint, feed string, collected_at timestamp, http_status int, reason string",
    _BY_POLL_DAY,
)

GHOST_BUS_CANDIDATES = Layout(
    "ghost_bus_candidates",
    f"{schemas.GHOST_BUS_CANDIDATES}, sweep_at timestamp",
    partial(period_of, "last_seen", 7 * DAY),
)
PENDING_SWEEP_OBSERVATIONS = Layout(
    "sweep_news", f"{OBSERVATIONS.schema}, visible_from bigint", _BY_SERVICE_DATE
)
SWEEP_LOG = Layout(
    "sweep_log", "sweep_at timestamp, inserted bigint, provisional boolean"
)

STOP_COUNTS = Layout(
    "stop_counts",
    "trip_id string, edition int, total_stops int, start_secs int, end_secs int, bad_rows bigint",
    _BY_EDITION,
)
MALFORMED_STOP_TIMES = Layout("malformed_calls", schemas.STOP_TIMES, _BY_EDITION)

KPIS = Layout(
    "kpis",
    """report_date string, comparison_period string, nrd_phase string, spine string,
    launch_date string, metric string, value_2019_baseline decimal(10,2),
    value_current decimal(10,2), pct_change decimal(10,1), report_month date""",
)
REJECTED_KPI_LINES = Layout(
    "rejected_kpi_lines", "line_no bigint, line string, reason string"
)

ROUTE_DAYS = Layout(
    "route_days",
    """route_id string, service_date date, operator string, spine string, observations bigint,
    trips bigint, delays bigint, delay_seconds bigint, mean_minutes double, ghosts bigint""",
    _BY_SERVICE_DATE,
)
LIVE_ROUTE_DAYS = Layout("live_route_days", f"{ROUTE_DAYS.schema}, positions bigint")

_SESSION_SCHEMA = """trip_id string, route_id string, operator string, spine string, first_seen timestamp,
    last_seen timestamp, last_stop_sequence int"""
TRIP_SESSIONS = Layout(
    "trip_spells", f"{_SESSION_SCHEMA}, first_stop_sequence int", _BY_HOUR_LAST_SEEN
)
SILENCE_ALERTS = Layout(
    "silence_alerts", f"{_SESSION_SCHEMA}, expected_total_stops int", _BY_HOUR_LAST_SEEN
)

DELAY_READINGS = Layout(
    "delay_readings",
    """snapshot_id bigint, entity_pos int, collected_at timestamp, route_id string,
    operator string, reported_delay_seconds int""",
    _BY_POLL_HOUR,
)
DELAY_WINDOWS = Layout(
    "route_delay_windows",
    """route_id string, window_start timestamp, operator string, readings bigint,
    late_readings bigint, mean_seconds double, max_seconds int""",
    partial(period_of, "window_start", HOUR),
)

LANDINGS = Layout("landings", _RESPONSE_SCHEMA, partial(period_of, "landed_at", HOUR))
LANDING_LAG = Layout(
    "landing_lag",
    """window_start timestamp, responses bigint, late_responses bigint, mean_lag_seconds double,
    max_lag_seconds double""",
    partial(period_of, "window_start", HOUR),
)

LIVE_FLEET = Layout("live_fleet", POSITIONS.schema)

_TRIP_MENTION_SCHEMA = "trip_id string, collected_at timestamp, route_id string"
TRIP_MENTIONS = Layout(
    "trip_mentions", f"{_TRIP_MENTION_SCHEMA}, has_vehicle boolean", _BY_POLL_HOUR
)
UNTRACKED_TRIPS = Layout("untracked_trips", _TRIP_MENTION_SCHEMA, _BY_POLL_HOUR)


def get_read_layout(name: str) -> Layout:
    """Return a layout sufficient for reading table ``name``."""
    history_layouts = {
        layout.name: layout
        for layout in (OBSERVATIONS, POSITIONS, GHOST_BUS_CANDIDATES)
    }
    return history_layouts.get(name, Layout(name))
