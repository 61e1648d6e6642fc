"""Protobuf decoder for the subset of the GTFS-Realtime schema used by the audit.

This module runs on the executors. It imports nothing from the rest of the package and is pickled
by value with the task, so the package does not need to be installed there.
"""

from collections.abc import Iterator

import pyarrow as pa

try:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    from google.protobuf.message import DecodeError
except ImportError:
    descriptor_pb2 = None

FETCH_ERROR = "fetch"
CORRUPT_ERROR = "corrupt"

# Decoded Python objects use far more memory than the serialized payloads, so they are flushed to
# Arrow in batches of roughly this many entities.
_ENTITIES_PER_BATCH = 2_000

# Message -> (field name, field number, type). "[]" marks a repeated field. The header and
# alerts are declared only so that parsing fails if they are malformed.
MESSAGE_DEFINITIONS = {
    "FeedMessage": [("header", 1, "Unread"), ("entity", 2, "FeedEntity[]")],
    "FeedEntity": [
        ("trip_update", 3, "TripUpdate"),
        ("vehicle", 4, "VehiclePosition"),
        ("alert", 5, "Unread"),
    ],
    "TripUpdate": [("trip", 1, "Trip"), ("stop_time_update", 2, "StopTimeUpdate[]")],
    "Trip": [
        ("trip_id", 1, "string"),
        ("route_id", 5, "string"),
        ("direction_id", 6, "int32"),
    ],
    "StopTimeUpdate": [
        ("stop_sequence", 1, "int32"),
        ("arrival", 2, "StopTimeEvent"),
        ("departure", 3, "StopTimeEvent"),
        ("stop_id", 4, "string"),
    ],
    "StopTimeEvent": [("delay", 1, "int32"), ("time", 2, "int64")],
    "VehiclePosition": [
        ("trip", 1, "Trip"),
        ("position", 2, "Position"),
        ("vehicle", 8, "Vehicle"),
    ],
    "Position": [("latitude", 1, "float"), ("longitude", 2, "float")],
    "Vehicle": [("id", 1, "string")],
    "Unread": [],
}


def build_feed_message_class() -> type:
    """Build the ``FeedMessage`` protobuf class at runtime, so ``protoc`` is not required.

    Singular fields track presence, and strings with invalid UTF-8 fail to parse.
    """
    if descriptor_pb2 is None:
        raise ImportError("decoding feeds needs the protobuf package on the executors")
    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="feed.proto",
        package="feed",
        syntax="editions",
        edition=descriptor_pb2.EDITION_2023,
    )
    for message_name, fields in MESSAGE_DEFINITIONS.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, declared_type in fields:
            base_type = declared_type.removesuffix("[]")
            label = (
                field_proto.LABEL_OPTIONAL
                if base_type == declared_type
                else field_proto.LABEL_REPEATED
            )
            field = message.field.add(name=name, number=number, label=label)
            if base_type in MESSAGE_DEFINITIONS:
                field.type, field.type_name = (
                    field_proto.TYPE_MESSAGE,
                    f".feed.{base_type}",
                )
            else:
                field.type = field_proto.Type.Value(f"TYPE_{base_type.upper()}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    return message_factory.GetMessageClass(
        pool.FindMessageTypeByName("feed.FeedMessage")
    )


def decode_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode batches of responses into batches of entities with the given ``schema``.

    ``schema`` starts with the passthrough response columns and ends with ``error``,
    ``payload``, ``entity_pos``, ``trip_update`` and ``vehicle``.
    """
    message_class = build_feed_message_class()
    passthrough_columns = schema.names[:-5]
    decoded_type = pa.struct(list(schema)[-5:])
    for batch in batches:
        rows, source_indices = [], []
        for index, payload in enumerate(batch["payload"]):
            response_rows = _decode_response(message_class, payload.as_py())
            rows += response_rows
            source_indices += [index] * len(response_rows)
            if len(rows) >= _ENTITIES_PER_BATCH or index == batch.num_rows - 1:
                columns = batch.select(passthrough_columns).take(source_indices).columns
                yield pa.record_batch(
                    columns + pa.array(rows, decoded_type).flatten(), schema=schema
                )
                rows, source_indices = [], []


def _decode_response(message_class: type, payload: bytes | None) -> list[tuple]:
    if payload is None:
        return [(FETCH_ERROR, None, None, None, None)]
    try:
        entities = message_class.FromString(payload).entity
    except DecodeError:
        return [(CORRUPT_ERROR, payload, None, None, None)]
    rows = [
        (None, None, pos, _parse_trip_update(entity), _parse_vehicle(entity))
        for pos, entity in enumerate(entities)
    ]
    return rows or [(None, None, None, None, None)]


def _parse_trip_update(entity) -> tuple | None:
    if not entity.HasField("trip_update"):
        return None
    update = entity.trip_update
    trip = _parse_submessage(update, "trip", "trip_id", "route_id", "direction_id")
    return trip, [
        _parse_stop_update(stop_update) for stop_update in update.stop_time_update
    ]


def _parse_vehicle(entity) -> tuple | None:
    if not entity.HasField("vehicle"):
        return None
    vehicle_position = entity.vehicle
    return (
        _parse_submessage(vehicle_position, "trip", "trip_id", "route_id"),
        _parse_submessage(vehicle_position, "vehicle", "id"),
        _parse_submessage(vehicle_position, "position", "latitude", "longitude"),
    )


def _parse_submessage(message, name: str, *fields: str) -> tuple | None:
    if not message.HasField(name):
        return None
    submessage = getattr(message, name)
    return tuple(
        [
            getattr(submessage, field) if submessage.HasField(field) else None
            for field in fields
        ]
    )


# Stop updates make up 90% of a feed, so these two functions inline _parse_submessage for speed.
def _parse_stop_update(stop_update) -> tuple:
    has_field = stop_update.HasField
    return (
        stop_update.stop_id if has_field("stop_id") else None,
        stop_update.stop_sequence if has_field("stop_sequence") else None,
        _parse_stop_event(stop_update.arrival) if has_field("arrival") else None,
        _parse_stop_event(stop_update.departure) if has_field("departure") else None,
    )


def _parse_stop_event(event) -> tuple:
    has_field = event.HasField
    return event.time if has_field("time") else None, (
        event.delay if has_field("delay") else None
    )
