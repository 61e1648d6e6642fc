"""Row factories for the input tables. Unspecified fields get sensible defaults."""

from datetime import datetime
from itertools import count

from tests.support import at
from tests.wire import encode_feed

DEFAULT_LABELS = {"route_id": "r1", "operator": "Aldervane", "spine": "legacy"}
NETWORK_TABLES = {
    "route_lists": [
        {"route_id": "r1", "list_no": 2, "agency_id": "1"},
        {"route_id": "r2", "list_no": 1, "spine": "A", "agency_id": "2"},
    ],
    "agencies": [
        {"agency_id": "1", "operator": "Aldervane"},
        {"agency_id": "2", "operator": "Brackwell"},
    ],
}

_snapshot_ids = count(1)


def make_observation(
    trip: str,
    sequence: int,
    seen: str | datetime,
    seen_until: str | None = None,
    **overrides,
) -> dict:
    defaults = {
        "trip_id": trip,
        "stop_id": f"s{sequence}",
        "stop_sequence": sequence,
        "service_date": at(seen).date(),
        "first_seen_at": at(seen),
        "last_seen_at": at(seen_until or seen),
        "reported_delay_seconds": overrides.pop("delay", None),
    }
    return DEFAULT_LABELS | defaults | overrides


def make_stop_times(trip: str, stop_count: int, edition: int = 1) -> list[dict]:
    return [
        {
            "trip_id": trip,
            "edition": edition,
            "stop_sequence": sequence,
            "stop_id": f"s{sequence}",
        }
        for sequence in range(1, stop_count + 1)
    ]


def make_ghost_candidate(
    trip: str, start_time: str, end_time: str, **overrides
) -> dict:
    defaults = {
        "trip_id": trip,
        "first_seen": at(start_time),
        "last_seen": at(end_time),
        "last_stop_sequence": 2,
        "expected_total_stops": 10,
        "confirmed_ghost": True,
    }
    return DEFAULT_LABELS | defaults | overrides


def make_position(
    vehicle_id: str, trip: str, collected_at: str, latitude: float = 51.0
) -> dict:
    position = {
        "latitude": latitude,
        "longitude": -13.0,
        "collected_at": at(collected_at),
    }
    return DEFAULT_LABELS | {"vehicle_id": vehicle_id, "trip_id": trip} | position


def stop_update(
    sequence: int, delay: int | None = None, time: int | None = None
) -> dict:
    arrival = {"delay": delay, "time": time}
    return {"stop_id": f"s{sequence}", "stop_sequence": sequence, "arrival": arrival}


def make_trip_update_entity(
    trip: str, collected_at: str, *stops: int | dict, route: str = "r1", landed=None
) -> dict:
    """Build a ``feed_entities`` trip update row with its own snapshot ID."""
    stop_updates = [
        stop_update(stop) if isinstance(stop, int) else stop for stop in stops
    ]
    trip_update = {
        "trip": {"trip_id": trip, "route_id": route},
        "stop_time_update": stop_updates,
    }
    return _make_base_entity(collected_at, landed) | {"trip_update": trip_update}


def make_vehicle_entity(
    vehicle_id: str, trip: str, collected_at: str, latitude: float = 51.0, landed=None
) -> dict:
    """Build a ``feed_entities`` vehicle position row with its own snapshot ID."""
    vehicle_position = {
        "trip": {"trip_id": trip, "route_id": "r1"},
        "vehicle": {"id": vehicle_id},
        "position": {"latitude": latitude, "longitude": -13.0},
    }
    return _make_base_entity(collected_at, landed) | {"vehicle": vehicle_position}


def make_feed_snapshot(feed: str, *entities: dict, **overrides) -> dict:
    """Build a ``feed_snapshots`` row encoding ``entities``, with the first entity's metadata."""
    metadata = {
        name: entities[0][name] for name in ("snapshot_id", "collected_at", "landed_at")
    }
    response = {
        "feed": feed,
        "http_status": 200,
        "payload": encode_feed(list(entities)),
    }
    return metadata | response | overrides


def _make_base_entity(collected_at: str, landed: str | None) -> dict:
    return {
        "snapshot_id": next(_snapshot_ids),
        "collected_at": at(collected_at),
        "landed_at": at(landed or collected_at),
        "entity_pos": 0,
    }
