"""Synthetic transit data with a ground-truth cause for every ghost bus candidate."""

from datetime import timedelta
from random import Random

from tests.rows import (
    make_stop_times,
    make_ghost_candidate,
    make_observation,
    make_position,
)
from tests.support import at

_ROUTES = 6
_STOPS = 30
_VEHICLES = 79
_RUNS = 1200
_FIRST_TRIP_START = at("2026-03-31 05:00")


def generate_tables_with_known_causes(
    seed: int,
) -> tuple[dict[str, list[dict]], dict[str, str]]:
    """Return the input tables and the true cause of each ghost bus candidate, keyed by trip ID.

    Route 0 has a radio dead spot after stop 9, where some trips resume reporting after a gap.
    Route 1 often terminates early at stop 9. Four vehicles have faulty trackers, and any trip may
    be cancelled. Every candidate drops out of both feeds before the halfway point, so its cause
    cannot be inferred from that candidate alone.
    """
    rng, ground_truth = Random(seed), {}
    tables = {
        "trip_observations": [],
        "vehicle_positions": [],
        "ghost_bus_candidates": [],
    }
    for trip_index in range(_RUNS):
        trip_id, route, vehicle = (
            f"t{trip_index}",
            trip_index % _ROUTES,
            trip_index % _VEHICLES,
        )
        failure_modes = [
            (0.25 * (route == 0), 9, "radio_dead_spot"),
            (0.25 * (route == 1), 9, "short_working"),
            (0.6 * (vehicle < 4), rng.randint(3, 14), "failed_tracker"),
            (0.04, rng.randint(3, 14), "cancelled_service"),
        ]
        failures = [
            (stop, cause)
            for probability, stop, cause in failure_modes
            if rng.random() < probability
        ]
        last_stop, cause = min(failures, default=(_STOPS, None))
        gap_minutes = 20 * (route == 0 and rng.random() < 0.1)
        for stop in range(1, last_stop + 1):
            seen_at = _FIRST_TRIP_START + timedelta(
                minutes=trip_index + stop + gap_minutes * (stop > 9)
            )
            labels = {"route_id": f"r{route}", "stop_id": f"{route}/{stop}"}
            tables["trip_observations"].append(
                make_observation(trip_id, stop, seen_at, **labels)
            )
        tables["vehicle_positions"].append(
            make_position(f"v{vehicle}", trip_id, seen_at)
        )
        if cause:
            ground_truth[trip_id] = cause
            started_at = _FIRST_TRIP_START + timedelta(minutes=trip_index + 1)
            progress = {"last_stop_sequence": last_stop, "expected_total_stops": _STOPS}
            candidate = make_ghost_candidate(
                trip_id, started_at, seen_at, route_id=f"r{route}", **progress
            )
            tables["ghost_bus_candidates"].append(candidate)
    tables["stop_times"] = [
        stop_time
        for trip_index in range(_RUNS)
        for stop_time in make_stop_times(f"t{trip_index}", _STOPS)
    ]
    tables["bus_stops"] = [
        {
            "stop_id": f"{route}/{stop}",
            "stop_lat": 51 + stop / 50,
            "stop_lon": -13 + route / 10,
        }
        for route in range(_ROUTES)
        for stop in range(1, _STOPS + 1)
    ]
    return tables, ground_truth
