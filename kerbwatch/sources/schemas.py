"""Explicit schemas for the input tables. Schemas are never inferred from the files."""

_EVENT_TYPE = "struct<time: bigint, delay: int>"

TRIP_UPDATE_TYPE = f"""struct<
    trip: struct<trip_id: string, route_id: string, direction_id: int>,
    stop_time_update: array<struct<
        stop_id: string, stop_sequence: int, arrival: {_EVENT_TYPE}, departure: {_EVENT_TYPE}>>>"""

VEHICLE_TYPE = """struct<
    trip: struct<trip_id: string, route_id: string>,
    vehicle: struct<id: string>,
    position: struct<latitude: float, longitude: float>>"""

FEED_SNAPSHOTS = """
    snapshot_id bigint, feed string, collected_at timestamp, landed_at timestamp,
    http_status int, payload binary"""

FEED_ENTITIES = f"""
    snapshot_id bigint, collected_at timestamp, landed_at timestamp, entity_pos int,
    trip_update {TRIP_UPDATE_TYPE}, vehicle {VEHICLE_TYPE}"""

TRIP_OBSERVATIONS = """
    trip_id string, route_id string, stop_id string, stop_sequence int, service_date date,
    operator string, direction_id int, scheduled_arrival_secs bigint,
    actual_arrival_secs bigint, actual_departure_secs bigint, reported_delay_seconds int,
    spine string, first_seen_at timestamp, last_seen_at timestamp"""

VEHICLE_POSITIONS = """
    vehicle_id string, trip_id string, route_id string, operator string, spine string,
    latitude double, longitude double, collected_at timestamp"""

GHOST_BUS_CANDIDATES = """
    trip_id string, route_id string, operator string, spine string, first_seen timestamp,
    last_seen timestamp, last_stop_sequence int, expected_total_stops int,
    confirmed_ghost boolean"""

STOP_TIMES = """
    trip_id string, edition int, stop_sequence int, stop_id string, arrival_time string,
    departure_time string, shape_dist_traveled double"""

SCHEDULED_TRIPS = """
    trip_id string, route_id string, direction_id int, trip_headsign string,
    service_dates array<date>"""

BUS_STOPS = (
    "stop_id string, stop_name string, stop_lat double, stop_lon double, zone_id string"
)

INPUT_TABLES = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_entities": FEED_ENTITIES,
    "trip_observations": TRIP_OBSERVATIONS,
    "vehicle_positions": VEHICLE_POSITIONS,
    "ghost_bus_candidates": GHOST_BUS_CANDIDATES,
    "stop_times": STOP_TIMES,
    "scheduled_trips": SCHEDULED_TRIPS,
    "bus_stops": BUS_STOPS,
    "route_lists": "route_id string, list_no int, spine string, agency_id string",
    "agencies": "agency_id string, operator string, route_prefix string",
    "kpi_lines": "line_no bigint, line string",
    "phase_map": "nrd_phase string, operator string, spines array<string>",
}
