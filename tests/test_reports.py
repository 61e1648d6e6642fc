"""Test reports on small inputs with hand-computed expected results."""

from datetime import date
from decimal import Decimal
from math import radians, sqrt

import pytest

from kerbwatch.functions.geo import EARTH_RADIUS_METRES
from kerbwatch.operators.runs import trip_runs
from kerbwatch.operators.timetable import stop_counts
from kerbwatch.scale.sizing import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tests.rows import (
    make_stop_times,
    make_ghost_candidate,
    make_trip_update_entity,
    make_observation,
    make_position,
    stop_update,
)
from tests.support import at, configured, create_input_df, collect_sorted_tuples

DAY = date(2026, 3, 24)


def make_timetable(start_times: dict[str, str]) -> dict[str, list[dict]]:
    """Build timetable rows for trips with five stops 1 km apart, timed only at the first stop."""
    stop_times = [
        stop_time
        | {"shape_dist_traveled": 1000.0 * stop_index}
        | ({} if stop_index else {"arrival_time": start, "departure_time": start})
        for trip, start in start_times.items()
        for stop_index, stop_time in enumerate(make_stop_times(trip, 5))
    ]
    trips = [
        {"trip_id": trip, "route_id": "r1", "service_dates": [DAY]}
        for trip in start_times
    ]
    return {"stop_times": stop_times, "scheduled_trips": trips}


def test_missing_trip_increases_wait_and_lost_km(run):
    tables = make_timetable(
        {"whole": "8:00:00", "missing": "8:10:00", "cut short": "8:20:00"}
    )
    tables["trip_observations"] = [
        make_observation("whole", 1, f"{DAY} 08:00"),
        make_observation("whole", 5, f"{DAY} 08:30"),
        make_observation("cut short", 1, f"{DAY} 08:20", delay=240),
        make_observation("cut short", 2, f"{DAY} 08:30"),
    ]
    assert run("measured_excess_wait", "planned_wait real_wait", **tables) == [(5, 12)]
    assert run("measured_lost_km", "planned_km lost_km", **tables) == [(12, 7)]
    assert run("unseen_scheduled_trips", "starts_at", **tables) == [
        (at(f"{DAY} 08:10"),)
    ]


def test_journey_aggregates_ghost_flags_across_rotated_trip_ids(run):
    tables = make_timetable(
        {"monday": "7:05:00", "tuesday": "07:05:00", "reversed": "7:05:00"}
    )
    first, *_, last = tables["stop_times"][-5:]
    first["stop_id"], last["stop_id"] = last["stop_id"], first["stop_id"]
    tables["ghost_bus_candidates"] = [make_ghost_candidate("tuesday", "07:05", "07:10")]
    assert run("rotated_trip_ids", "trip_id journey_id journey_ghosts", **tables) == [
        ("monday", "monday", 1),
        ("reversed", "reversed", 0),
        ("tuesday", "monday", 1),
    ]


def test_consecutive_lost_runs_extend_wait_until_next_complete_run(run):
    last_stops = {"a": 2, "b": 2, "c": 2, "d": 5, "e": 2, "f": 2}
    tables = {
        "stop_times": [
            stop_time for trip in last_stops for stop_time in make_stop_times(trip, 5)
        ],
        "trip_observations": [
            make_observation(trip, stop, f"08:{i}0")
            for i, trip in enumerate(last_stops)
            for stop in (1, last_stops[trip])
        ],
    }
    assert run("consecutive_lost_runs", "trip_ids", **tables) == [(["a", "b", "c"],)]
    waits = dict(run("stranded_waits", "trip_id wait_minutes", **tables))
    assert waits == {"a": 30, "b": 20, "c": 10, "e": None, "f": None}


def test_loss_zones_cluster_nearby_hotspots_transitively(run):
    metres_north = {"s1": 0, "s2": 590, "s3": 1180, "s4": 1790}
    lost = [make_observation(stop, 1, "08:00", stop_id=stop) for stop in metres_north]
    completed = [make_observation(f"t{i}", 10, "08:00") for i in range(4)]
    zones = run(
        "loss_zones",
        "stop_id zone_id",
        trip_observations=lost + completed,
        stop_times=[
            stop_time
            for row in lost + completed
            for stop_time in make_stop_times(row["trip_id"], 10)
        ],
        bus_stops=[
            {
                "stop_id": stop,
                "stop_lat": metres / radians(EARTH_RADIUS_METRES),
                "stop_lon": 180,
            }
            for stop, metres in metres_north.items()
        ],
    )
    assert dict(zones) == {"s1": "s1", "s2": "s1", "s3": "s1", "s4": "s4"}


def test_route_speeds_exclude_invalid_positions_jumps_and_long_gaps(run):
    latitude_by_time = {
        "08:00": 51.0,
        "08:01": 999.0,
        "08:03": 51.01,
        "08:04": 52.0,
        "08:08": 52.01,
    }
    positions = [
        make_position("v1", "t1", *reading) for reading in latitude_by_time.items()
    ]
    km = radians(0.01) * EARTH_RADIUS_METRES / 1000
    speeds = run(
        "route_speeds", "local_hour legs speed_kmh", vehicle_positions=positions
    )
    assert speeds == [(9, 1, pytest.approx(20 * km))]


def test_poll_gap_over_ninety_seconds_is_an_outage(run):
    polls = ["08:00", "08:01:30", "08:03:00.000001", "08:13"]
    entities = [make_trip_update_entity("t1", poll) for poll in polls]
    gaps = run("feed_outages", "gap_end missed_polls", feed_entities=entities)
    assert gaps == [(at(polls[2]), 1), (at(polls[3]), 9)]


def test_revision_count_spans_hours_and_skips_null_delays(run):
    delay_by_poll = {
        "08:58": 60,
        "08:59": 120,
        "09:00": None,
        "09:01": 120,
        "10:00": 30,
    }
    entities = [
        make_trip_update_entity("t1", poll, stop_update(1, delay))
        for poll, delay in delay_by_poll.items()
    ]
    assert run("prediction_drift", "revisions mean_drift", feed_entities=entities) == [
        (2, -30)
    ]


def test_computes_operator_delay_gap_and_t_statistic(run):
    delays = {"Brackwell": (120, 240, 360), "Aldervane": (60, 180)}
    rows = [
        make_observation(f"t{delay}", 1, f"{DAY} 17:00", operator=operator, delay=delay)
        for operator in delays
        for delay in delays[operator]
    ]
    gaps = run("delay_gap", "period cohort gap_pct", trip_observations=rows)
    assert [gap for *_, gap in gaps] == [100, 100, None, None, None, None]
    t_values = run("delay_gap_significance", "period t_value", trip_observations=rows)
    assert t_values[0] == ("evening", pytest.approx(120 / sqrt(14_400 / 3 + 7_200 / 2)))


def test_kpi_increase_is_an_improvement_only_when_higher_is_better(run):
    # Synthetic figures in the transport authority's format.
    lines = [
        f"Feb-2024,,Wave 1,,,{metric},2,5.3,165"
        for metric in ("km_lost_pct", "on_time_pct")
    ]
    tables = {
        "kpi_lines": [
            {"line_no": line_no, "line": line} for line_no, line in enumerate(lines)
        ]
    }
    assert run("kpi_direction", "metric all_improved worsened_phases", **tables) == [
        ("km_lost_pct", False, ["Wave 1"]),
        ("on_time_pct", True, []),
    ]
    assert set(run("kpi_percent_check", "computed_pct agrees", **tables)) == {
        (Decimal(165), True)
    }


@pytest.mark.parametrize("limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_run_endpoints_order_by_sequence_then_stop_id_and_preserve_delays(limit):
    int_min, int_max = -(2**31), 2**31 - 1
    observations = [
        make_observation("tied", 1, "08:00", stop_id="a", delay=int_min),
        make_observation("tied", 1, "08:01", stop_id="Z", delay=int_max, route_id="r2"),
        make_observation("wide", int_min, "08:01", stop_id="z", route_id="r2"),
        make_observation("wide", 1, "08:00", delay=-1),
        make_observation("wide", int_max, "08:00", stop_id="", delay=0),
    ]
    columns = "trip_id route_id first_delay last_stop_id final_delay"
    tables = create_input_df("trip_observations", observations), stop_counts(
        create_input_df("stop_times", make_stop_times("tied", 2))
    )
    with configured({BROADCAST_LIMIT_SETTING: limit}):
        endpoints = collect_sorted_tuples(
            trip_runs(*tables, at("18:00")), *columns.split()
        )
    assert endpoints == [
        ("tied", "r2", int_max, "a", int_min),
        ("wide", "r2", None, "", 0),
    ]


def make_overnight_trip(trip: str, day: int) -> list[dict]:
    """Build observations for a complete run from 23:50 to 00:20 the next day."""
    return [
        make_observation(trip, 1, f"2026-03-{day} 23:50", f"2026-03-{day} 23:59"),
        make_observation(
            trip, 10, f"2026-03-{day + 1} 00:15", f"2026-03-{day + 1} 00:20"
        ),
    ]


def test_complete_run_across_midnight_is_counted_once_and_not_lost(run):
    dawn_trip = [
        make_observation("dawn", 1, "03:55"),
        make_observation("dawn", 10, "04:20"),
    ]
    tables = {
        "trip_observations": make_overnight_trip("owl", 24)
        + make_overnight_trip("owl", 25)
        + dawn_trip,
        "stop_times": make_stop_times("owl", 10) + make_stop_times("dawn", 10),
        "vehicle_positions": [
            make_position("v1", "owl", "2026-03-24 23:55"),
            make_position("v1", "owl", "2026-03-25 00:16"),
        ],
    }
    assert run("stranded_waits", "trip_id", **tables) == []
    assert run("vehicle_loss_rates", "runs lost_runs", **tables) == [(1, 0)]


def test_stranded_wait_matches_next_run_across_midnight(run):
    observations = [make_observation("lost", 1, "2026-03-24 23:55")]
    observations += [
        make_observation("next", stop, "2026-03-25 00:05") for stop in (1, 10)
    ]
    tables = {
        "trip_observations": observations,
        "stop_times": make_stop_times("lost", 10) + make_stop_times("next", 10),
    }
    waits = run("stranded_waits", "trip_id next_trip_id wait_minutes", **tables)
    assert waits == [("lost", "next", 10.0)]
