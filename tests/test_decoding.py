"""Tests for decoding feed responses. All payloads are synthetic, including the corrupt ones."""

import pytest
from pyspark.errors import SparkRuntimeException

from kerbwatch.plans import collection
from kerbwatch.sources.responses import decode_feed, read_snapshots
from tests.by_hand import ReferenceCollector
from tests.rows import make_trip_update_entity, make_vehicle_entity, make_feed_snapshot
from tests.support import (
    assert_same_rows,
    at,
    collect_as_map,
    create_input_df,
    collect_rows,
    collect_sorted_tuples,
)
from tests.wire import encode_feed

VALID_PAYLOAD = encode_feed([make_trip_update_entity("t1", "08:00", 1, 2)])


def normalize_for_protobuf(entity: dict) -> dict:
    """Make a null stop list empty and drop null elements, as protobuf can represent neither."""
    update = entity["trip_update"]
    stops = update and [stop for stop in update["stop_time_update"] or [] if stop]
    return entity | {"trip_update": update and update | {"stop_time_update": stops}}


def test_encode_decode_round_trip(spark, odd_town):
    expected = []
    for response in ReferenceCollector(odd_town).responses:
        metadata = {
            name: response[name]
            for name in ("snapshot_id", "feed", "collected_at", "landed_at")
        }
        error_rows = (
            [dict.fromkeys(["entity_pos", "trip_update", "vehicle"])]
            if response["error"]
            else []
        )
        for entity in response["entities"] or error_rows:
            expected.append(
                metadata | {"error": response["error"]} | normalize_for_protobuf(entity)
            )
    assert {row["error"] for row in expected} == {None, "fetch", "corrupt"}
    assert_same_rows(collection.decode_feed(spark, odd_town), expected)


def test_distinguishes_fetch_errors_from_corrupt_payloads():
    cases = [
        (200, VALID_PAYLOAD, None),
        (200, b"", None),
        (200, VALID_PAYLOAD + b"\x78\x01", None),
        (200, VALID_PAYLOAD[:-2], "corrupt"),
        (200, b"<html>Service unavailable</html>", "corrupt"),
        (200, VALID_PAYLOAD.replace(b"t1", b"\xff\xfe"), "corrupt"),
        (200, None, "fetch"),
        (503, VALID_PAYLOAD, "fetch"),
        (None, VALID_PAYLOAD, "fetch"),
    ]
    snapshots = [
        {"snapshot_id": snapshot_id, "http_status": status, "payload": payload}
        for snapshot_id, (status, payload, _) in enumerate(cases)
    ]
    decoded_df = decode_feed(create_input_df("feed_snapshots", snapshots))
    assert collect_as_map(decoded_df, "snapshot_id", "error") == dict(
        enumerate(case[2] for case in cases)
    )


def test_large_response_is_decoded_without_truncation():
    large_snapshot = make_feed_snapshot(
        "trip_updates",
        *(make_trip_update_entity(f"t{n}", "08:00", 1) for n in range(5_000)),
    )
    small_snapshot = make_feed_snapshot(
        "vehicles", make_vehicle_entity("v1", "t1", "08:00")
    )
    decoded_df = decode_feed(
        create_input_df("feed_snapshots", [large_snapshot, small_snapshot]).coalesce(1)
    )
    entity_pos_by_trip = collect_as_map(
        decoded_df.select("trip_update.trip.*", "entity_pos"), "trip_id", "entity_pos"
    )
    assert entity_pos_by_trip == {f"t{n}": n for n in range(5_000)} | {None: 0}


def test_fail_fast_raises_on_corrupt_payload():
    snapshots_df = create_input_df(
        "feed_snapshots", [{"snapshot_id": 7, "http_status": 200, "payload": b"<"}]
    )
    with pytest.raises(SparkRuntimeException, match="response 7 is corrupt"):
        decode_feed(snapshots_df, fail_fast=True).collect()


def test_read_snapshots_parses_timestamps_from_file_names(spark, tmp_path):
    (tmp_path / "north").mkdir()
    for name in (
        "trip_updates-20260401T180000Z.pb",
        "north/trip_updates-20260401T180000Z.pb",
        "north/vehicles-20260401T180001.25Z-depot.pb",
        "vehicles-20261301T180000Z.pb",
        "notes.pb",
    ):
        (tmp_path / name).write_bytes(VALID_PAYLOAD)
    snapshots_df = read_snapshots(spark, str(tmp_path))
    assert collect_sorted_tuples(
        snapshots_df.dropDuplicates(["snapshot_id"]), "feed", "collected_at"
    ) == [
        ("trip_updates", at("18:00")),
        ("vehicles", at("18:00:01.25")),
    ]
    assert {row["payload"] for row in collect_rows(snapshots_df)} == {VALID_PAYLOAD}
