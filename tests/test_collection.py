"""Tests for the ingestion and maintenance jobs of the observation and position tables."""

import re
from datetime import date, timedelta
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatch.operators.observations import (
    collapse_polls,
    repartition_by_observation_range,
    trip_observations,
    upsert_observations,
)
from kerbwatch.plans import collection, publishing
from kerbwatch.scale.sizing import RANGE_ROWS_SETTING
from kerbwatch.sources import responses
from kerbwatch.store import layouts
from kerbwatch.store.warehouse import LiveHistoryOverwriteError
from tests.by_hand import ReferenceCollector
from tests.rows import (
    NETWORK_TABLES,
    make_trip_update_entity,
    make_observation,
    make_position,
    make_vehicle_entity,
    make_feed_snapshot,
    stop_update,
)
from tests.support import (
    assert_same_rows,
    at,
    collect_as_map,
    configured,
    create_input_df,
    append_input_file,
    get_physical_plan,
    collect_rows,
    stopped_before_commit,
    create_df,
    collect_sorted_tuples,
    write_tables,
)


def observed(entities: list[dict], **options):
    routes = [("r1", "Aldervane", "legacy"), ("r2", "Brackwell", "A")]
    catalog_df = create_df("route_id string, operator string, spine string", routes)
    return trip_observations(
        create_input_df("feed_entities", entities), catalog_df, **options
    )


def test_first_poll_sets_immutable_columns_and_latest_overwrites_the_rest_even_with_null():
    polls = [
        make_trip_update_entity("t1", "08:00", stop_update(1, delay=60)),
        make_trip_update_entity(
            "t1", "08:01", stop_update(1, 180, int(at("08:05").timestamp())), route="r2"
        ),
        make_trip_update_entity("t1", "08:02", stop_update(1, delay=0), route="r2"),
    ]
    (intermediate,), (final,) = collect_rows(observed(polls[:2])), collect_rows(
        observed(polls)
    )
    for row in (intermediate, final):
        assert (row["route_id"], row["scheduled_arrival_secs"]) == ("r1", None)
        assert row["first_seen_at"] == at("08:00")
    assert intermediate["reported_delay_seconds"] == 180
    assert intermediate["actual_arrival_secs"] == at("08:05").timestamp()
    assert (final["reported_delay_seconds"], final["actual_arrival_secs"]) == (
        None,
        None,
    )
    assert final["last_seen_at"] == at("08:02")


def test_keep_zero_stores_zero_delay():
    (row,) = collect_rows(
        observed(
            [make_trip_update_entity("t1", "08:00", stop_update(1, delay=0))],
            keep_zero=True,
        )
    )
    assert row["reported_delay_seconds"] == 0


def test_range_partitioning_preserves_results_with_nulls_duplicates_and_ties():
    base_entity = make_trip_update_entity("t1", "08:00", stop_update(1, delay=60), 2, 2)
    tied_entity = make_trip_update_entity(
        "t1", "08:00", stop_update(1, delay=90), route="r2"
    )
    entities = [
        base_entity,
        base_entity,
        tied_entity | {"snapshot_id": base_entity["snapshot_id"]},
        make_trip_update_entity("t1", "08:00", 1, 2) | {"entity_pos": None},
        make_trip_update_entity("t1", "08:01", 1, 2) | {"collected_at": None},
        make_trip_update_entity(None, "08:01", {}, None, 3),
        make_trip_update_entity("t2", "08:01"),
    ]
    with configured({RANGE_ROWS_SETTING: 2}):
        partitioned_df = observed(
            entities,
            collapse=lambda df: collapse_polls(repartition_by_observation_range(df)),
        )
    assert "rangepartitioning" in get_physical_plan(partitioned_df)
    assert_same_rows(partitioned_df, observed(entities))


STOP_UPDATES = st.builds(stop_update, st.integers(1, 2), st.none() | st.integers(-2, 2))
TRIP_UPDATE_ENTITIES = st.builds(
    lambda collected_at, stops, route: make_trip_update_entity(
        "t1", collected_at, *stops, route=route
    ),
    st.sampled_from(["08:00", "08:01", "2026-04-02 00:00"]),
    st.lists(STOP_UPDATES, min_size=1, max_size=3),
    st.sampled_from(["r1", "r2"]),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(TRIP_UPDATE_ENTITIES, st.sets(st.integers(0, 2), min_size=1)),
        min_size=8,
    )
)
def test_out_of_order_upserts_with_duplicates_match_single_batch(assignments):
    batches = [
        [entity for entity, batch_ids in assignments if batch_id in batch_ids]
        for batch_id in range(3)
    ]
    incremental_df = reduce(upsert_observations, map(observed, batches))
    assert_same_rows(incremental_df, observed([entity for entity, _ in assignments]))


@pytest.mark.parametrize(
    "job, feed, expected",
    [
        (
            collection.collect_trip_observations,
            "trip_updates",
            ReferenceCollector.observations,
        ),
        (
            collection.collect_vehicle_positions,
            "vehicles",
            ReferenceCollector.positions,
        ),
    ],
)
def test_collection_matches_reference_and_is_idempotent(
    spark, odd_town, kept, job, feed, expected
):
    collector = ReferenceCollector(odd_town)
    corrupt_payloads = {
        response["snapshot_id"]: response["payload"]
        for response in collector.responses
        if (response["feed"], response["error"]) == (feed, "corrupt")
    }
    for _ in range(2):
        assert_same_rows(job(spark, odd_town, kept.folder), expected(collector))
        assert (
            collect_as_map(kept.read("corrupt_responses"), "snapshot_id", "payload")
            == corrupt_payloads
            != {}
        )


def test_merge_is_atomic_and_rewrites_only_the_affected_partition(
    spark, tmp_path, kept
):
    existing_rows = [
        make_observation("old", 1, "2026-03-30 08:00"),
        make_observation("t1", 1, "08:00", delay=5),
    ]
    source = write_tables(tmp_path, trip_observations=existing_rows, **NETWORK_TABLES)
    before_df = collection.collect_trip_observations(spark, source, kept.folder)
    update = make_trip_update_entity("t1", "08:01", stop_update(1, delay=9))
    append_input_file(
        source, "feed_snapshots", [make_feed_snapshot("trip_updates", update)]
    )

    with stopped_before_commit("trip_observations"):
        collection.collect_trip_observations(spark, source, kept.folder)
    assert_same_rows(
        kept.read("trip_observations").select(*before_df.columns), before_df
    )

    after_df = collection.collect_trip_observations(spark, source, kept.folder)
    assert collect_as_map(after_df, "trip_id", "reported_delay_seconds") == {
        "old": None,
        "t1": 9,
    }
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


@pytest.mark.parametrize(
    "job, feed",
    [
        (collection.collect_trip_observations, "trip_updates"),
        (collection.collect_vehicle_positions, "vehicles"),
    ],
)
def test_rerun_decodes_only_new_snapshots(
    spark, tmp_path, kept, monkeypatch, job, feed
):
    source = write_tables(tmp_path, **NETWORK_TABLES)
    decode = responses.decode_feed
    decoded_counts = []

    def count_and_decode(snapshots):
        decoded_counts.append(snapshots.count())
        return decode(snapshots)

    monkeypatch.setattr(responses, "decode_feed", count_and_decode)
    for polls in (["08:00", "08:02"], [], ["07:00", "08:05"]):
        entities = (
            make_trip_update_entity(poll, poll, 1)
            | make_vehicle_entity("v1", poll, poll)
            for poll in polls
        )
        append_input_file(
            source,
            "feed_snapshots",
            [make_feed_snapshot(feed, entity) for entity in entities],
        )
        result_df = job(spark, source, kept.folder)
    assert decoded_counts == [2, 2] and result_df.count() == 4


def test_decoding_does_not_use_payload_as_shuffle_key(spark, odd_town):
    plan = get_physical_plan(collection.decode_feed(spark, odd_town))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert shuffle_keys and not any("payload" in key for key in shuffle_keys)


def test_fetch_failures_are_upserted_without_duplicates(spark, tmp_path, kept):
    def record_failures(*suffixes: str) -> list[tuple]:
        landing_dir = tmp_path / suffixes[0]
        landing_dir.mkdir()
        for suffix in suffixes:
            (landing_dir / f"vehicles-20260401T{suffix}.pb").write_text("placeholder")
        failures_df = collection.record_fetch_failures(
            spark, "unused", kept.folder, landing=str(landing_dir)
        )
        return collect_sorted_tuples(
            failures_df, "reason", "http_status", "poll_lost", "next_fetched_at"
        )

    first_batch = (
        "080000Z.http503",
        "080000Z.empty",
        "080100Z.timeout",
        "080200Z.http204.nobody",
    )
    assert record_failures(*first_batch) == [
        ("no_body", 204, True, None),
        ("status", 503, False, None),
        ("timeout", None, True, None),
    ]
    assert [
        row[-1] for row in record_failures("110000Z.http600", "080100Z.timeout")
    ] == [at("11:00")] * 3


@pytest.mark.parametrize(
    "rebuild",
    [
        collection.rebuild_observations,
        collection.rebuild_positions,
        publishing.feed_to_findings,
    ],
)
def test_rebuild_requires_replace_history_to_overwrite_collected_data(
    spark, tmp_path, kept, rebuild
):
    existing_tables = {
        "trip_observations": [make_observation("stored", 1, "08:00")],
        "vehicle_positions": [make_position("v1", "stored", "08:00")],
    }
    source = write_tables(tmp_path, **existing_tables, **NETWORK_TABLES)
    collection.collect_trip_observations(spark, source, kept.folder)
    collection.collect_vehicle_positions(spark, source, kept.folder)
    for output in (source, kept.folder):
        with pytest.raises(LiveHistoryOverwriteError):
            rebuild(spark, source, output)
    assert [kept.read(name).count() for name in existing_tables] == [1, 1]
    assert rebuild(spark, source, kept.folder, replace_history=True).isEmpty()


def test_rebuild_overwrites_previous_rebuild(spark, tmp_path, kept):
    for trip in ("t1", "t2"):
        entities = [
            make_trip_update_entity(trip, "08:00", 1),
            make_vehicle_entity("v1", trip, "08:00"),
        ]
        source = write_tables(tmp_path / trip, feed_entities=entities, **NETWORK_TABLES)
        for rebuild in (collection.rebuild_observations, collection.rebuild_positions):
            assert collect_sorted_tuples(
                rebuild(spark, source, kept.folder), "trip_id"
            ) == [(trip,)]


def test_service_date_repair_merges_observations_split_at_midnight(spark, tmp_path):
    split_observations = [
        make_observation("t1", 1, "2026-03-30 23:58", "2026-03-30 23:59", delay=10),
        make_observation(
            "t1", 1, "2026-03-31 00:00", "2026-03-31 00:03", delay=20, route_id="r2"
        ),
    ]
    source = write_tables(tmp_path, trip_observations=split_observations)
    repaired_df = collection.service_date_repair(spark, source)
    columns = ("service_date", "route_id", "reported_delay_seconds", "source_rows")
    assert collect_sorted_tuples(repaired_df, *columns) == [
        (date(2026, 3, 30), "r1", 20, 2)
    ]


def test_expiry_keeps_exact_retention_window_across_reruns_and_failures(
    spark, tmp_path, kept
):
    polls = ["09:00", "11:10", "12:20", "12:30", "12:30:00.000001", "13:00", "19:00"]
    source = write_tables(
        tmp_path, vehicle_positions=[make_position("v1", "t1", p) for p in polls]
    )

    def expire(as_of: str, **options) -> list[tuple]:
        job = collection.expire_vehicle_positions
        retained_df = job(spark, source, kept.folder, as_of=at(as_of), **options)
        return collect_sorted_tuples(retained_df, "collected_at")

    assert len(expire("16:00")) == 6
    with stopped_before_commit("vehicle_positions"):
        expire("18:30")
    assert kept.read("vehicle_positions").count() == 6
    assert expire("18:30") == expire("18:30") == [(at(poll),) for poll in polls[4:]]
    assert expire("18:30", keep=timedelta(hours=1)) == [(at("19:00"),)]
    assert len(kept.table(layouts.POSITIONS).partitions) == 1
