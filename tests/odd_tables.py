"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted payloads and lines. Values are drawn
from small pools to produce key collisions, timestamp ties and exact threshold values.
"""

from datetime import date, datetime, timedelta
from itertools import groupby
from math import inf, nan
from operator import itemgetter
from random import Random

from tests.support import at
from tests.wire import encode_feed

INT_MAX = 2**31 - 1
LAST_SECOND_OF_9999 = 253_402_300_799

ROUTES = ["a_1", "a_2", "b%1", "caf\u00e9", "\U0001f68c", "\uff21", ""]
UNLISTED_ROUTES = ["A_1", "a_1 ", "\ta_1", "cafe\u0301", "CAF\u00c9", "ax1", None]
TRIPS = [f"t{i}" for i in range(36)] + ["", "T1", "t1 ", "\U0001f68c", "\uff21"]
STOPS = [f"s{i}" for i in range(14)] + ["", "S1", "\U0001f68f", "\uff33"]
VEHICLES = ["v1", "v2", "v3", "V1", ""]
OPERATORS = ["Aldervane"] * 4 + ["Brackwell"] * 4 + ["Unknown", "brackwell", "All", ""]
SPINES = ["legacy"] * 4 + ["A", "B", "Legacy", ""]
DELAYS = [None, None, 0, -61, -60, 359, 360, INT_MAX, -INT_MAX - 1]
EPOCHS = [0, 1, -1, LAST_SECOND_OF_9999, LAST_SECOND_OF_9999 + 1, 2**63 - 1, -(2**63)]
COORDINATES = [
    (0.0, 0.0),
    (0.0, 1.0),
    (90.0, 180.0),
    (90.5, 0.0),
    (nan, 1.0),
    (1.0, inf),
    (9.0, -180.0),
]
MALFORMED_TIMES = [
    None,
    "",
    "8:60:00",
    "8:00",
    " 8:00:00",
    "8:00:00\n",
    "100:00:00",
    "\u0668:00:00",
]
REPORT_DATES = ["Dec-2023", "Feb-2024", "Apr-2024"]
PHASES = ["Wave 1", "Wave 2", "Wave 10", "wave 1", "Combined", "Unchanged", "Target"]
EDGE_CASE_NUMBERS = [
    "",
    "0",
    "-0.00",
    "99999999.99",
    "0.01",
    "-16",
    "1e3",
    "1.234",
    "123456789",
    " 1",
]
DAYS = [date(2026, 3, 23) + timedelta(days=offset) for offset in range(11)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    entities = _generate_feed_entities(rng)
    return {
        "feed_entities": entities + rng.sample(entities, 40),
        "feed_snapshots": _generate_feed_snapshots(rng, entities),
        "trip_observations": _generate_observations(rng),
        "vehicle_positions": _generate_positions(rng),
        "ghost_bus_candidates": _flags(rng),
        "stop_times": _generate_stop_times(rng),
        "scheduled_trips": _generate_scheduled_trips(rng),
        "bus_stops": _generate_bus_stops(rng),
        "route_lists": _generate_route_lists(rng),
        "agencies": [
            {"agency_id": "1", "operator": "Aldervane", "route_prefix": "a_"},
            {"agency_id": "10", "operator": "Brackwell", "route_prefix": "b%"},
            {
                "agency_id": "2",
                "operator": "Brackwell",
                "route_prefix": rng.choice(["a", ""]),
            },
            {"agency_id": "3", "operator": "", "route_prefix": None},
        ],
        "kpi_lines": _generate_kpi_lines(rng),
        "phase_map": [
            {
                "nrd_phase": "Wave 1",
                "operator": "Aldervane",
                "spines": ["A", "A", None],
            },
            {"nrd_phase": "Wave 2", "operator": "Aldervane", "spines": ["A", "B", ""]},
            {"nrd_phase": "Wave 10", "operator": None, "spines": None},
            {"nrd_phase": "Wave 9", "operator": "Brackwell", "spines": []},
        ],
    }


class _RandomDataGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def or_null(self, value):
        return self.mostly(value, [None], 0.06)

    def near(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(microseconds=self.mostly(0, [-1, 1], 0.2))

    def delay(self) -> int | None:
        return self.mostly(self.randrange(-120, 600, 20), DELAYS, 0.3)

    def epoch(self, timestamp: datetime) -> int | None:
        return self.mostly(None, [int(timestamp.timestamp())] * 14 + EPOCHS, 0.4)

    def sequence(self, stop_index: int) -> int:
        return self.mostly(
            stop_index,
            [0, -1, INT_MAX, -INT_MAX - 1, stop_index - 1, stop_index + 1],
            0.04,
        )

    def stop(self, trip_id: str, stop_index: int) -> str:
        return self.mostly(
            STOPS[(len(trip_id) * 5 + stop_index) % len(STOPS)], STOPS, 0.05
        )

    def place(self) -> tuple[float, float]:
        return self.mostly(
            (51 + self.randrange(16) / 1024, -13 - self.randrange(3) / 512), COORDINATES
        )

    def labels(self) -> dict:
        route_id = self.mostly(ROUTES[0], ROUTES, 0.4)
        return {
            "route_id": route_id,
            "operator": self.choice(OPERATORS),
            "spine": self.choice(SPINES),
        }


def _minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list({itemgetter(*key_columns)(row): row for row in rows}.values())


def _generate_feed_entities(rng: _RandomDataGenerator) -> list[dict]:
    rows, poll_time = [], at("17:55")
    for poll_index in range(150):
        poll_time += _minutes(rng.choice([0, 0, 1, 1, 1.5, 2, 2.5, 5, 15, 20]))
        collected_at = rng.near(poll_time)
        ingestion_lag = rng.mostly(
            _minutes(0), [_minutes(1), _minutes(30), _minutes(200)], 0.3
        )
        snapshot = {
            "snapshot_id": rng.choice([-1, 1]) * (poll_index + 1) * 2**50,
            "collected_at": collected_at,
            "landed_at": rng.near(collected_at + ingestion_lag),
        }
        active_trips = [
            TRIPS[(poll_index // 4 + offset) % len(TRIPS)] for offset in range(3)
        ]
        for entity_pos in range(rng.randrange(1, 6)):
            trip_id = rng.mostly(rng.choice(active_trips), TRIPS)
            update = (
                _generate_trip_update(rng, trip_id, poll_time)
                if rng.random() < 0.6
                else None
            )
            vehicle = _generate_vehicle(rng, trip_id) if rng.random() < 0.4 else None
            rows.append(
                snapshot
                | {"entity_pos": entity_pos, "trip_update": update, "vehicle": vehicle}
            )
    return rows


def _generate_trip(rng: _RandomDataGenerator, trip_id: str) -> dict:
    route_id = rng.mostly(ROUTES[len(trip_id) % 3], ROUTES + UNLISTED_ROUTES, 0.3)
    return {"trip_id": rng.or_null(trip_id), "route_id": route_id}


def _generate_trip_update(
    rng: _RandomDataGenerator, trip_id: str, poll_time: datetime
) -> dict:
    def generate_event() -> dict | None:
        return rng.or_null({"time": rng.epoch(poll_time), "delay": rng.delay()})

    first_stop = rng.randrange(1, 7)
    stop_updates = [
        {
            "stop_id": rng.or_null(rng.stop(trip_id, stop_index)),
            "stop_sequence": rng.or_null(rng.sequence(stop_index)),
            "arrival": generate_event(),
            "departure": generate_event(),
        }
        for stop_index in [first_stop, first_stop + 1, first_stop, first_stop + 2][
            : rng.randrange(5)
        ]
    ]
    return {
        "trip": rng.or_null(
            _generate_trip(rng, trip_id) | {"direction_id": rng.choice([None, 0, 1, 7])}
        ),
        "stop_time_update": rng.or_null(
            [rng.or_null(update) for update in stop_updates]
        ),
    }


def _generate_vehicle(rng: _RandomDataGenerator, trip_id: str) -> dict:
    latitude, longitude = map(rng.or_null, rng.place())
    return {
        "trip": rng.or_null(_generate_trip(rng, trip_id)),
        "vehicle": rng.or_null({"id": rng.or_null(rng.choice(VEHICLES))}),
        "position": rng.or_null({"latitude": latitude, "longitude": longitude}),
    }


def _generate_feed_snapshots(
    rng: _RandomDataGenerator, entities: list[dict]
) -> list[dict]:
    rows = []
    for _, group in groupby(entities, itemgetter("snapshot_id")):
        snapshot_entities = list(group)
        payload = encode_feed(snapshot_entities)
        snapshot = {
            name: snapshot_entities[0][name]
            for name in ("snapshot_id", "collected_at", "landed_at")
        }
        snapshot["feed"] = rng.mostly(
            rng.choice(["trip_updates", "vehicles"]), ["alerts"], 0.03
        )
        snapshot["http_status"] = rng.mostly(200, [None, 304, 400, 503])
        snapshot["payload"] = rng.mostly(
            payload, [None, b"", payload[:-1], b"<html></html>"], 0.15
        )
        rows.append(snapshot)
    return rows + rng.sample(rows, 20)


def _generate_observations(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for trip_id in TRIPS:
        start_times = [
            at(f"{day} {rng.choice([6, 7, 8, 15, 17, 23]):02}:30") for day in DAYS[:9]
        ]
        for start_time in [
            *start_times,
            at("14:45") + _minutes(15 * rng.randrange(13)),
        ]:
            labels = rng.labels()
            direction_id = rng.choice([None, 1])
            for stop_index in range(rng.mostly(1, [5, 6], 0.2), rng.randrange(3, 12)):
                seen_at = start_time + _minutes(5 * stop_index)
                rows.append(
                    rng.mostly(labels, [rng.labels()])
                    | {
                        "trip_id": trip_id,
                        "stop_id": rng.stop(trip_id, stop_index),
                        "stop_sequence": rng.sequence(stop_index),
                        "service_date": rng.mostly(seen_at.date(), DAYS, 0.03),
                        "direction_id": direction_id,
                        "scheduled_arrival_secs": rng.epoch(seen_at),
                        "actual_arrival_secs": rng.epoch(seen_at),
                        "actual_departure_secs": rng.epoch(seen_at),
                        "reported_delay_seconds": rng.delay(),
                        "first_seen_at": rng.near(seen_at),
                        "last_seen_at": rng.near(
                            seen_at + _minutes(rng.mostly(5, [-5, 0, 600]))
                        ),
                    }
                )
    return _deduplicate(rows, "trip_id", "stop_id", "stop_sequence", "service_date")


def _generate_positions(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for vehicle_id in VEHICLES:
        for poll_time in (at("03:40"), at("10:55"), at("2026-03-29 00:40")):
            trip_id = rng.choice(TRIPS[:8])
            labels = rng.labels()
            for _ in range(40):
                poll_time += _minutes(rng.choice([1, 1, 2, 3]))
                trip_id = rng.mostly(trip_id, [*TRIPS[:8], ""])
                coordinates = dict(zip(("latitude", "longitude"), rng.place()))
                keys = {
                    "vehicle_id": vehicle_id,
                    "trip_id": trip_id,
                    "collected_at": rng.near(poll_time),
                }
                rows.append(labels | coordinates | keys)
    return rows


def _flags(rng: _RandomDataGenerator) -> list[dict]:
    last_seen_times = [at("11:00"), at("11:15"), at("04:10"), at("2026-03-27 09:30")]
    return [
        rng.labels()
        | {
            "trip_id": trip_id,
            "first_seen": rng.near(
                at(f"{rng.choice(DAYS)} {rng.choice([5, 6, 14]):02}:40")
            ),
            "last_seen": rng.near(rng.choice(last_seen_times)),
            "last_stop_sequence": rng.sequence(rng.randrange(8)),
            "expected_total_stops": rng.mostly(10, [0, -5, 5, INT_MAX], 0.3),
            "confirmed_ghost": rng.random() < 0.8,
        }
        for trip_id in [*TRIPS[:14], "", "never seen"]
    ]


def _generate_stop_times(rng: _RandomDataGenerator) -> list[dict]:
    def generate_gtfs_time(minute: int) -> str | None:
        return rng.mostly(
            f"{minute // 60:0{rng.choice([1, 2])}}:{minute % 60:02}:00", MALFORMED_TIMES
        )

    rows = []
    for trip_id in rng.sample(TRIPS, len(TRIPS) - 3):
        for edition in rng.sample([-1, 1, 2], rng.choice([1, 1, 2])):
            start_minute = rng.choice([350, 475, 475, 500, 930, 1370, 1500])
            for stop_index in range(1, rng.mostly(10, [1, 5, 15], 0.3) + 1):
                minute = start_minute + rng.mostly(
                    5 * stop_index, [0, 5 * stop_index - 5]
                )
                rows.append(
                    {
                        "trip_id": trip_id,
                        "edition": edition,
                        "stop_sequence": rng.sequence(stop_index),
                        "stop_id": rng.stop(trip_id, stop_index),
                        "arrival_time": generate_gtfs_time(minute),
                        "departure_time": generate_gtfs_time(minute),
                        "shape_dist_traveled": rng.mostly(
                            400.5 * stop_index, [None, nan, inf, -1.0]
                        ),
                    }
                )
    return _deduplicate(rows, "trip_id", "edition", "stop_sequence")


def _generate_scheduled_trips(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "trip_id": trip_id,
            "route_id": rng.mostly(ROUTES[0], ROUTES + UNLISTED_ROUTES[:-1], 0.4),
            "direction_id": rng.choice([None, None, 0]),
            "service_dates": rng.or_null(
                rng.choices([*DAYS, None], k=rng.randrange(9))
            ),
        }
        for trip_id in [*TRIPS[2:], "never timetabled"]
    ]


def _generate_bus_stops(rng: _RandomDataGenerator) -> list[dict]:
    return [
        dict(zip(("stop_lat", "stop_lon"), map(rng.or_null, rng.place())))
        | {
            "stop_id": stop_id,
            "stop_name": rng.choice([None, "Mill", " MILL "]),
            "zone_id": (
                rng.mostly("outer", ["Centre", None], 0.3) if i % 7 else "centre"
            ),
        }
        for i, stop_id in enumerate([*STOPS[1:], "unused"])
    ]


def _generate_route_lists(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "route_id": route_id,
            "list_no": list_no,
            "spine": rng.choice([None, None, "A", ""]),
            "agency_id": rng.choice([None, None, "1", "10", "3", "absent"]),
        }
        for route_id in ROUTES
        for list_no in rng.sample([-1, 1, 2], rng.choice([1, 2]))
    ]


def _generate_kpi_lines(rng: _RandomDataGenerator) -> list[dict]:
    def generate_numeric_field() -> str:
        return rng.mostly(
            rng.choice(["16", "17.0", "19", "6.2", "18.8"]), EDGE_CASE_NUMBERS, 0.25
        )
        return rng.mostly(rng.choice(["16", "17.0", "19", "6.2", "18.8"]), odd, 0.25)

    lines = [
        "report_date,comparison_period",
        "",
        "\r",
        "\r\r",
        ",,,,,,,,",
        "report_date",
    ]
    for _ in range(400):
        fields = [
            rng.mostly(rng.choice(REPORT_DATES), ["feb-2024", "Feb-1899"]),
            rng.choice(["", "Q1", '"Q1']),
            rng.choice(PHASES),
            rng.choice(["", "A+B"]),
            "",
            rng.choice(
                ["boardings_m", "planned_km_m", "on_time_pct", "km_lost_pct", ""]
            ),
            *(generate_numeric_field() for _ in range(rng.mostly(3, [2, 4]))),
        ]
        lines.append(",".join(fields) + rng.mostly("\r", ["", "\r\r", "\n"], 0.3))
    return [{"line_no": 3 * i - 20, "line": line} for i, line in enumerate(lines)]
