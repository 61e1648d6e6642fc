"""GTFS-Realtime wire format encoder, independent of kerbwatch's schema and the protobuf library."""

import struct

_VARINT, _LENGTH, _FIXED32 = 0, 2, 5

# Field name -> (field number, fields of the nested message or None for a scalar).
_TRIP_FIELDS = {"trip_id": (1, None), "route_id": (5, None), "direction_id": (6, None)}
_EVENT_FIELDS = {"delay": (1, None), "time": (2, None)}
_STOP_FIELDS = {
    "stop_sequence": (1, None),
    "arrival": (2, _EVENT_FIELDS),
    "departure": (3, _EVENT_FIELDS),
    "stop_id": (4, None),
}
_VEHICLE_FIELDS = {
    "trip": (1, _TRIP_FIELDS),
    "position": (2, {"latitude": (1, None), "longitude": (2, None)}),
    "vehicle": (8, {"id": (1, None)}),
}
_ENTITY_FIELDS = {
    "id": (1, None),
    "trip_update": (
        3,
        {"trip": (1, _TRIP_FIELDS), "stop_time_update": (2, _STOP_FIELDS)},
    ),
    "vehicle": (4, _VEHICLE_FIELDS),
}
_MESSAGE_FIELDS = {"header": (1, {"version": (1, None)}), "entity": (2, _ENTITY_FIELDS)}


def encode_feed(entities: list[dict]) -> bytes:
    """Serialize ``entities``, which follow the ``feed_entities`` schema, as one feed message."""
    entities_with_ids = [
        entity | {"id": str(index)} for index, entity in enumerate(entities)
    ]
    return _encode_message(
        {"header": {"version": "2.0"}, "entity": entities_with_ids}, _MESSAGE_FIELDS
    )


def _encode_message(message: dict, schema: dict) -> bytes:
    encoded_fields = []
    for name, (field_number, nested_schema) in schema.items():
        value = message.get(name)
        for item in value if isinstance(value, list) else [value]:
            if item is not None:
                encoded_fields.append(
                    _encode_field(
                        field_number,
                        _encode_message(item, nested_schema) if nested_schema else item,
                    )
                )
    return b"".join(encoded_fields)


def _encode_field(field_number: int, value: bytes | str | int | float) -> bytes:
    if isinstance(value, int):
        return _encode_varint(field_number << 3 | _VARINT) + _encode_varint(
            value % (1 << 64)
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | _FIXED32) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | _LENGTH)
        + _encode_varint(len(payload))
        + payload
    )


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
