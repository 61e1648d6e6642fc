"""Pure-Python reference implementation of the collector, used to validate the Spark jobs."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from operator import itemgetter

from tests.odd_tables import LAST_SECOND_OF_9999
from tests.support import collect_rows, run_reference_sql, read_stored_rows
from tests.wire import encode_feed

_OBSERVATION_KEY = itemgetter("trip_id", "stop_id", "stop_sequence", "service_date")
_POSITION_KEY = itemgetter("vehicle_id", "collected_at")
_COUNT_COLUMNS = ("responses", "failed", "corrupt", "trip_rows", "vehicle_rows")


class ReferenceCollector:
    """Collector for the edge-case tables, whose valid payloads encode their ``feed_entities``."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.routes = {
            row["route_id"]: row
            for row in collect_rows(run_reference_sql(folder, "route_catalog"))
        }
        entities = defaultdict(dict)
        for entity in read_stored_rows(folder, "feed_entities"):
            entities[entity["snapshot_id"]][entity["entity_pos"]] = entity
        snapshots = {
            row["snapshot_id"]: row
            for row in read_stored_rows(folder, "feed_snapshots")
        }
        self.responses = [
            _opened(row, list(entities[key].values())) for key, row in snapshots.items()
        ]

    def observations(self) -> list[dict]:
        table = {
            _OBSERVATION_KEY(r): r
            for r in read_stored_rows(self.folder, "trip_observations")
        }
        for response in sorted(
            self.responses, key=itemgetter("collected_at", "snapshot_id")
        ):
            for initial_fields, latest_fields in self._sightings(response):
                row = table.setdefault(
                    _OBSERVATION_KEY(initial_fields), initial_fields | latest_fields
                )
                if initial_fields["first_seen_at"] < row["first_seen_at"]:
                    row.update(initial_fields)
                if latest_fields["last_seen_at"] >= row["last_seen_at"]:
                    row.update(latest_fields)
        return list(table.values())

    def positions(self) -> list[dict]:
        table = {
            _POSITION_KEY(row): row
            for row in read_stored_rows(self.folder, "vehicle_positions")
        }
        for response in sorted(
            self.responses, key=itemgetter("landed_at", "snapshot_id")
        ):
            for row in self._fixes(response):
                table.setdefault(_POSITION_KEY(row), row)
        return list(table.values())

    def run_log(self) -> list[dict]:
        counts_by_poll = defaultdict(Counter)
        for response in self.responses:
            counts_by_poll[response["collected_at"]].update(
                responses=1,
                failed=int(response["error"] == "fetch"),
                corrupt=int(response["error"] == "corrupt"),
                trip_rows=len(list(self._sightings(response))),
                vehicle_rows=len(list(self._fixes(response))),
            )
        return [
            {"collected_at": collected_at}
            | {name: counts[name] for name in _COUNT_COLUMNS}
            for collected_at, counts in counts_by_poll.items()
        ]

    def _listed(self, response: dict, feed: str, entity_type: str):
        for entity in response["entities"] if response["feed"] == feed else []:
            route = self.routes.get(
                _get_nested_field(entity, entity_type, "trip", "route_id") or ""
            )
            if entity[entity_type] and route:
                trip_fields = {
                    name: route[name] for name in ("route_id", "operator", "spine")
                }
                trip_fields["trip_id"] = (
                    _get_nested_field(entity, entity_type, "trip", "trip_id") or ""
                )
                yield entity[entity_type], trip_fields

    def _fixes(self, response: dict):
        for vehicle, trip_fields in self._listed(response, "vehicles", "vehicle"):
            yield trip_fields | {
                "vehicle_id": _get_nested_field(vehicle, "vehicle", "id") or "",
                "latitude": _get_nested_field(vehicle, "position", "latitude") or 0.0,
                "longitude": _get_nested_field(vehicle, "position", "longitude") or 0.0,
                "collected_at": response["collected_at"],
            }

    def _sightings(self, response: dict):
        collected_at = response["collected_at"]
        for update, trip_fields in self._listed(
            response, "trip_updates", "trip_update"
        ):
            for stop in filter(None, update["stop_time_update"] or []):
                arrival_secs, departure_secs = (
                    _get_nested_field(stop, event, "time")
                    for event in ("arrival", "departure")
                )
                event_secs = arrival_secs or departure_secs
                service_time = collected_at
                if event_secs and 0 < event_secs <= LAST_SECOND_OF_9999:
                    service_time = datetime.fromtimestamp(event_secs, UTC) - timedelta(
                        hours=4
                    )
                initial_fields = {
                    "stop_id": stop["stop_id"] or "",
                    "stop_sequence": stop["stop_sequence"] or 0,
                    "service_date": service_time.date(),
                    "direction_id": _get_nested_field(update, "trip", "direction_id"),
                    "scheduled_arrival_secs": event_secs,
                    "first_seen_at": collected_at,
                }
                delay = _get_nested_field(
                    stop, "arrival", "delay"
                ) or _get_nested_field(stop, "departure", "delay")
                latest_fields = {
                    "reported_delay_seconds": delay,
                    "actual_arrival_secs": arrival_secs,
                    "actual_departure_secs": departure_secs,
                    "last_seen_at": collected_at,
                }
                yield trip_fields | initial_fields, latest_fields


def _opened(response: dict, entities: list[dict]) -> dict:
    status = response["http_status"]
    payload = response["payload"]
    if status is None or 400 <= status <= 599 or payload is None:
        return response | {"error": "fetch", "entities": []}
    if payload == encode_feed(entities):
        return response | {"error": None, "entities": entities}
    return response | {"error": "corrupt" if payload else None, "entities": []}


def _get_nested_field(value: dict | None, *path: str):
    """Return a nested field, or None if it is missing or falsy (including zero)."""
    for name in path:
        value = value and value[name]
    return value or None
