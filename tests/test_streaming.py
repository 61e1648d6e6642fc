"""Tests that streaming results are unaffected by batching, duplicates, late data and restarts."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import udf

from kerbwatch.inputs import InputTables
from kerbwatch.jobs import discover_jobs
from kerbwatch.operators import sightings
from kerbwatch.operators.observations import OBSERVATION_COLUMNS
from kerbwatch.operators.positions import POSITION_COLUMNS
from kerbwatch.plans.collection import expire_vehicle_positions
from kerbwatch.settings import TriggerConfig
from kerbwatch.sources.schemas import INPUT_TABLES
from kerbwatch.store.updates import merge_positions
from kerbwatch.streaming import audit, collector, dashboard, watch
from tests.by_hand import ReferenceCollector
from tests.rows import (
    NETWORK_TABLES,
    make_stop_times,
    make_trip_update_entity,
    make_observation,
    make_position,
    make_vehicle_entity,
    make_feed_snapshot,
    stop_update,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    at,
    collect_as_map,
    append_input_file,
    get_physical_plan,
    collect_rows,
    rows_per_task,
    count_written_rows,
    run_reference_sql,
    stopped_before_commit,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.wire import encode_feed

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def copy_tables_without_feed(
    source_dir: str, target_dir, feed: str
) -> tuple[str, list[dict]]:
    """Copy all input data except ``feed``; return the new path and the shuffled ``feed`` rows."""
    tables = {name: read_stored_rows(source_dir, name) for name in INPUT_TABLES}
    rows = tables.pop(feed)
    Random(0).shuffle(rows)
    return write_tables(target_dir, **tables), rows


def run_with_interruption(job, spark, source, output, feed, rows, interrupted_table):
    """Stream ``rows`` as overlapping thirds plus an empty file, restarting in the second batch."""
    chunk_size = len(rows) // 3
    append_input_file(source, feed, rows[:chunk_size])
    job(spark, source, output)
    for batch in (
        rows[chunk_size - 20 : 2 * chunk_size],
        [],
        rows[2 * chunk_size - 20 :],
    ):
        append_input_file(source, feed, batch)
    with stopped_before_commit(interrupted_table):
        job(spark, source, output, pace=ONE_FILE_PER_BATCH)
    return job(spark, source, output, pace=ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "name, stopped_at",
    [
        ("stream_observations", "trip_observations"),
        ("stream_positions", "vehicle_positions"),
        ("stream_ghost_sweeps", "sweep_news"),
        ("stream_ghost_sweeps", "sweep_log"),
        ("stream_silence_alerts", "silence_alerts"),
        ("stream_route_delay_windows", "route_delay_windows"),
        ("stream_live_fleet", "live_fleet"),
        ("stream_untracked_trips", "untracked_trips"),
        ("stream_landing_lag", "landing_lag"),
    ],
)
def test_interrupted_stream_matches_reference_sql(
    spark, odd_town, tmp_path, kept, name, stopped_at
):
    feed = "feed_snapshots" if name == "stream_landing_lag" else "feed_entities"
    source, rows = copy_tables_without_feed(odd_town, tmp_path, feed)
    if name == "stream_ghost_sweeps":
        rows.sort(key=itemgetter("landed_at"))
    job = discover_jobs()[name]
    result_df = run_with_interruption(
        job, spark, source, kept.folder, feed, rows, stopped_at
    )
    assert_same_table(result_df, run_reference_sql(odd_town, name))


def test_collector_processes_each_response_exactly_once(
    spark, odd_town, tmp_path, kept
):
    source, rows = copy_tables_without_feed(odd_town, tmp_path, "feed_snapshots")
    job = collector.collect_poll_cycle
    reference = ReferenceCollector(odd_town)
    run_log_df = run_with_interruption(
        job, spark, source, kept.folder, "feed_snapshots", rows, "run_log"
    )
    assert_same_rows(run_log_df, reference.run_log())
    observations_df = kept.read("trip_observations").select(*OBSERVATION_COLUMNS)
    assert_same_rows(observations_df, reference.observations())
    assert_same_rows(
        kept.read("vehicle_positions").select(*POSITION_COLUMNS), reference.positions()
    )


def test_streaming_from_archive_matches_direct_collection(spark, odd_town, tmp_path):
    data_dir = str(tmp_path)
    for name in ("route_lists", "agencies", "trip_observations", "vehicle_positions"):
        append_input_file(data_dir, name, read_stored_rows(odd_town, name))
    responses = read_stored_rows(odd_town, "feed_snapshots")
    for batch in (responses[::2], responses[1::2]):
        append_input_file(data_dir, "feed_snapshots", batch)
        archived_count = collector.archive_feed(spark, data_dir, data_dir).count()
    assert collector.archive_feed(spark, data_dir, data_dir).count() == archived_count

    reference = ReferenceCollector(odd_town)
    assert_same_rows(
        collector.stream_observations(spark, data_dir, data_dir),
        reference.observations(),
    )
    assert_same_rows(
        collector.stream_positions(spark, data_dir, data_dir), reference.positions()
    )


def test_archive_rejects_output_dir_with_unmanaged_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_entities=[make_trip_update_entity("t1", "08:00", 1)]
    )
    with pytest.raises(FileExistsError):
        collector.archive_feed(spark, data_dir, data_dir)


def test_corrupt_file_does_not_block_other_feed(spark, tmp_path, kept):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # A synthetic error page saved as a feed file.
    (landing_dir / "trip_updates-20260401T180000Z.pb").write_bytes(
        b"<html>Try again</html>"
    )
    duplicate_entities = [
        make_vehicle_entity("v1", "t1", "18:00", 51.5),
        make_vehicle_entity("v1", "t1", "18:00", 52.5),
    ]
    (landing_dir / "vehicles-20260401T180000Z.pb").write_bytes(
        encode_feed(duplicate_entities)
    )
    for name, rows in NETWORK_TABLES.items():
        append_input_file(str(tmp_path), name, rows)

    run_log_df = collector.collect_poll_cycle(
        spark, str(tmp_path), kept.folder, landing=str(landing_dir)
    )
    assert collect_sorted_tuples(run_log_df, *run_log_df.columns) == [
        (at("18:00"), 2, 0, 1, 0, 2)
    ]
    assert collect_sorted_tuples(kept.read("vehicle_positions"), "latitude") == [
        (51.5,)
    ]


def test_file_with_error_status_counts_as_failed_not_corrupt(spark, tmp_path, kept):
    source = write_tables(tmp_path, **NETWORK_TABLES)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # A synthetic error page.
    (landing_dir / "trip_updates-20260401T180000Z.http503.pb").write_bytes(
        b"<html>Try again</html>"
    )
    (landing_dir / "vehicles-20260401T180000Z.timeout.pb").write_text("timed out")
    run_log_df = collector.collect_poll_cycle(
        spark, source, kept.folder, landing=str(landing_dir)
    )
    assert collect_sorted_tuples(run_log_df, "responses", "failed", "corrupt") == [
        (2, 2, 0)
    ]


@pytest.mark.parametrize(
    "job", [collector.collect_poll_cycle, collector.stream_observations]
)
def test_single_row_batch_writes_one_row_and_honors_keep_zero(
    spark, tmp_path, kept, job
):
    seed_rows = [make_observation("t1", stop, "08:00", delay=60) for stop in range(500)]
    source = write_tables(tmp_path, trip_observations=seed_rows, **NETWORK_TABLES)
    for minute in range(3):
        update = make_trip_update_entity("t1", f"09:0{minute}", stop_update(1, delay=0))
        append_input_file(source, "feed_entities", [update])
        append_input_file(
            source, "feed_snapshots", [make_feed_snapshot("trip_updates", update)]
        )
    job(spark, source, kept.folder, keep_zero=True, pace=ONE_FILE_PER_BATCH)
    assert count_written_rows(kept.folder, "trip_observations") == 3
    delays = collect_sorted_tuples(
        kept.read("trip_observations"), "reported_delay_seconds"
    )
    assert delays == [(0,)] + [(60,)] * 499


@pytest.mark.parametrize("pace", [TriggerConfig(), ONE_FILE_PER_BATCH])
def test_landing_lag_includes_late_arriving_responses(spark, tmp_path, pace):
    source = write_tables(tmp_path)
    on_time_snapshot = make_feed_snapshot(
        "vehicles", make_vehicle_entity("v1", "t1", "08:00")
    )
    failed_snapshot = make_feed_snapshot(
        "vehicles",
        make_vehicle_entity("v1", "t1", "08:01", landed="08:04"),
        http_status=None,
    )
    old_snapshot = make_feed_snapshot(
        "vehicles", make_vehicle_entity("v1", "t1", "2026-03-27 08:00")
    )
    for batch in (
        [on_time_snapshot],
        [failed_snapshot],
        [on_time_snapshot],
        [old_snapshot],
    ):
        append_input_file(source, "feed_snapshots", batch)
    lag_df = dashboard.stream_landing_lag(spark, source, pace=pace)
    assert collect_sorted_tuples(lag_df, *lag_df.columns) == [
        (at("2026-03-27 08:00"), 1, 0, 0, 0),
        (at("08:00"), 2, 1, 90, 180),
    ]


@pytest.mark.parametrize("stopped_at", ["sweep_news", "live_route_days"])
def test_streaming_audit_matches_chained_reference_stages(
    spark, odd_town, tmp_path, kept, stopped_at
):
    source, rows = copy_tables_without_feed(
        odd_town, tmp_path / "live", "feed_snapshots"
    )
    rows.sort(key=itemgetter("landed_at"))
    job = audit.feed_to_dashboard
    last_landed_at = rows[-1]["landed_at"]
    reference = ReferenceCollector(odd_town)
    extract_df = run_with_interruption(
        job, spark, source, kept.folder, "feed_snapshots", rows, stopped_at
    )

    tables = {name: read_stored_rows(odd_town, name) for name in INPUT_TABLES}
    updates = [
        e
        for r in reference.responses
        if r["feed"] == "trip_updates"
        for e in r["entities"]
    ]
    tables["feed_entities"] = [
        *updates,
        make_vehicle_entity("last", "to land", last_landed_at),
    ]
    candidates = collect_rows(
        run_reference_sql(
            write_tables(tmp_path / "swept", **tables), "stream_ghost_sweeps"
        )
    )
    tables["ghost_bus_candidates"] += candidates
    tables["trip_observations"] = reference.observations()
    expected = run_reference_sql(
        write_tables(tmp_path / "final", **tables), "dashboard_route_days"
    )
    assert_same_table(
        extract_df.filter("observations + ghosts > 0").drop("positions"), expected
    )

    recent_positions = [
        p
        for p in reference.positions()
        if p["collected_at"] > last_landed_at - timedelta(hours=6)
    ]
    route_day_counts = Counter(
        (p["route_id"], p["collected_at"].date()) for p in recent_positions
    )
    position_counts_df = extract_df.filter("positions > 0 OR observations + ghosts = 0")
    assert (
        candidates
        and recent_positions
        and kept.read("vehicle_positions").count() == len(recent_positions)
    )
    assert collect_sorted_tuples(
        position_counts_df, "route_id", "service_date", "positions"
    ) == sorted((*route_day, count) for route_day, count in route_day_counts.items())


def test_streaming_audit_flattens_each_stop_update_once(
    spark, tmp_path, kept, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    original_flatten = sightings.flatten_stop_updates
    count_udf = udf(
        lambda _: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        sightings,
        "flatten_stop_updates",
        lambda df: original_flatten(df).filter(count_udf("stop_pos")),
    )
    duplicate_update = make_trip_update_entity("t1", "18:01", stop_update(1, delay=60))
    null_id_update = make_trip_update_entity(None, "18:02", {"arrival": {"delay": 5}})
    late_update = make_trip_update_entity(
        "t1", "18:00", stop_update(1, delay=30), route="r2", landed="18:41"
    )
    updates = [
        duplicate_update,
        duplicate_update,
        null_id_update,
        make_trip_update_entity("t2", "18:03"),
        make_trip_update_entity("t1", "18:40", 1),
        late_update,
    ]
    snapshots = [make_feed_snapshot("trip_updates", update) for update in updates]
    source = write_tables(
        tmp_path,
        feed_snapshots=snapshots,
        stop_times=make_stop_times("t1", 10),
        **NETWORK_TABLES,
    )
    audit.feed_to_dashboard(spark, source, kept.folder)

    columns = (
        "trip_id",
        "route_id",
        "first_seen_at",
        "last_seen_at",
        "reported_delay_seconds",
    )
    assert collect_sorted_tuples(kept.read("trip_observations"), *columns) == [
        ("", "r1", at("18:02"), at("18:02"), 5),
        ("t1", "r2", at("18:00"), at("18:40"), None),
    ]
    candidates = collect_sorted_tuples(
        kept.read("ghost_bus_candidates"), "trip_id", "route_id", "sweep_at"
    )
    assert candidates == [("t1", "r1", at("18:30"))]
    assert row_counter.value == 5


@pytest.mark.parametrize(
    "polls, refreshes", [([], 1), (["18:01"], 1), (["18:01", "18:02"], 2)]
)
def test_extract_is_refreshed_on_completion_only_if_stale(
    spark, tmp_path, kept, polls, refreshes
):
    source = write_tables(
        tmp_path,
        trip_observations=[make_observation("t0", 1, "17:00")],
        **NETWORK_TABLES,
    )
    for stop, polled_at in enumerate(polls):
        append_input_file(
            source,
            "feed_snapshots",
            [
                make_feed_snapshot(
                    "trip_updates", make_trip_update_entity("t1", polled_at, stop)
                )
            ],
        )
    append_input_file(source, "feed_snapshots", [])
    extract_df = audit.feed_to_dashboard(
        spark, source, kept.folder, pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_tuples(extract_df, "route_id", "observations") == [
        ("r1", 1 + len(polls))
    ]
    assert count_written_rows(kept.folder, "live_route_days") == refreshes


def test_positions_can_be_expired_mid_batch(spark, tmp_path, kept, monkeypatch):
    seed_rows = [
        make_position("expired", "t1", "09:00"),
        make_position("recent", "t1", "17:00"),
    ]
    entities = [make_vehicle_entity("new", "t1", "18:01")]
    source = write_tables(
        tmp_path, vehicle_positions=seed_rows, feed_entities=entities, **NETWORK_TABLES
    )

    def merge_after_expiry(table, positions_df) -> None:
        expire_vehicle_positions(spark, source, kept.folder)
        merge_positions(table, positions_df)

    monkeypatch.setattr(collector, "merge_positions", merge_after_expiry)
    result_df = collector.stream_positions(spark, source, kept.folder)
    assert collect_sorted_tuples(result_df, "vehicle_id") == [("new",), ("recent",)]


def test_streaming_sweep_ignores_rows_landed_after_sweep_time(spark, tmp_path, kept):
    source = write_tables(
        tmp_path,
        stop_times=make_stop_times("late", 10) + make_stop_times("prompt", 10),
        **NETWORK_TABLES,
    )
    append_input_file(
        source,
        "feed_entities",
        [
            make_trip_update_entity(trip_id, "18:01", 1)
            for trip_id in ("late", "prompt")
        ],
    )
    append_input_file(
        source, "feed_entities", [make_vehicle_entity("v1", "other", "18:30")]
    )
    append_input_file(
        source,
        "feed_entities",
        [make_trip_update_entity("prompt", "18:10", 10, landed="18:30")],
    )
    append_input_file(
        source,
        "feed_entities",
        [make_trip_update_entity("late", "18:10", 10, landed="19:00")],
    )
    candidates_df = watch.stream_ghost_sweeps(
        spark, source, kept.folder, pace=ONE_FILE_PER_BATCH
    )
    assert collect_as_map(candidates_df, "trip_id", "sweep_at") == {"late": at("18:30")}
    sweep_log = collect_as_map(kept.read("sweep_log"), "sweep_at", "inserted")
    assert sweep_log == {at("18:30"): 1, at("19:00"): 0}


def test_streaming_sweeps_split_backlog_into_small_tasks_and_prune_columns(
    spark, odd_town, swept_sightings
):
    candidates_df = watch.stream_ghost_sweeps(spark, odd_town)
    assert_same_table(candidates_df, run_reference_sql(odd_town, "stream_ghost_sweeps"))
    (backlog_df,) = swept_sightings
    task_row_counts = rows_per_task(backlog_df)
    assert len(task_row_counts) > 8 and max(task_row_counts) < 50
    (shuffle_node,) = (
        node
        for node in get_physical_plan(backlog_df).split("\n\n")
        if "rangepartitioning" in node
    )
    assert (
        "reported_delay_seconds" not in shuffle_node
        and "arrival_secs" not in shuffle_node
    )


def test_restart_after_each_file_does_not_change_sweep_results(spark, tmp_path, kept):
    source = write_tables(
        tmp_path,
        stop_times=make_stop_times("late", 10) + make_stop_times("prompt", 10),
        **NETWORK_TABLES,
    )

    def ingest_and_get_candidates(*entities: dict) -> dict:
        append_input_file(source, "feed_entities", list(entities))
        candidates_df = watch.stream_ghost_sweeps(spark, source, kept.folder)
        return collect_as_map(candidates_df, "trip_id", "sweep_at")

    assert (
        ingest_and_get_candidates(
            make_trip_update_entity("late", "18:01", 1),
            make_trip_update_entity("prompt", "18:01", 1),
        )
        == {}
    )
    assert ingest_and_get_candidates(
        make_vehicle_entity("v1", "other", "18:30")
    ).keys() == {"late", "prompt"}
    assert kept.read("ghost_bus_candidates").isEmpty()
    assert ingest_and_get_candidates(
        make_trip_update_entity("prompt", "18:10", 10, landed="18:30")
    ) == {"late": at("18:30")}
    assert ingest_and_get_candidates(
        make_trip_update_entity("late", "18:10", 10, landed="19:00")
    ) == {"late": at("18:30")}
    sweep_log = collect_sorted_tuples(
        kept.read("sweep_log"), "sweep_at", "inserted", "provisional"
    )
    assert sweep_log == [(at("18:30"), 1, False), (at("19:00"), 0, True)]


def test_late_row_rewrites_one_hourly_partition_without_rereading_timetable(
    spark, tmp_path, kept, monkeypatch
):
    seen_at_by_trip = {f"t{hour}": f"{hour}:10" for hour in range(10, 18)}
    stop_times = [
        stop_time
        for trip_id in seen_at_by_trip
        for stop_time in make_stop_times(trip_id, 10)
    ]
    entities = [
        make_trip_update_entity(trip_id, seen_at, 1)
        for trip_id, seen_at in seen_at_by_trip.items()
    ]
    source = write_tables(
        tmp_path, stop_times=stop_times, feed_entities=entities, **NETWORK_TABLES
    )
    append_input_file(
        source,
        "feed_entities",
        [make_trip_update_entity("t10", "10:20", 10, landed="18:00")],
    )
    original_read, tables_read = InputTables.read, []
    monkeypatch.setattr(
        InputTables,
        "read",
        lambda self, name: tables_read.append(name) or original_read(self, name),
    )
    alerts_df = watch.stream_silence_alerts(
        spark, source, kept.folder, pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_tuples(alerts_df, "trip_id") == [
        (f"t{hour}",) for hour in range(11, 17)
    ]
    assert (
        count_written_rows(kept.folder, "trip_spells") == 8 + 1
        and tables_read.count("stop_times") == 1
    )


def test_silence_alert_is_raised_then_retracted_by_late_row(spark, tmp_path, kept):
    source = write_tables(
        tmp_path, stop_times=make_stop_times("t1", 10), **NETWORK_TABLES
    )

    def ingest_and_get_alerts(*entities: dict) -> list[tuple]:
        append_input_file(source, "feed_entities", list(entities))
        return collect_sorted_tuples(
            watch.stream_silence_alerts(spark, source, kept.folder), "last_seen"
        )

    assert (
        ingest_and_get_alerts(
            make_trip_update_entity("t1", "08:50", 1),
            make_vehicle_entity("v1", "other", "09:05"),
        )
        == []
    )
    assert ingest_and_get_alerts(make_trip_update_entity("t1", "09:20", 10)) == [
        (at("08:50"),)
    ]
    assert (
        ingest_and_get_alerts(make_trip_update_entity("t1", "09:05", 5, landed="12:00"))
        == []
    )


def test_untracked_trip_is_retracted_by_vehicle_position_in_next_hour(
    spark, tmp_path, kept
):
    source = write_tables(tmp_path, **NETWORK_TABLES)

    def ingest_and_get_untracked(*entities: dict) -> list[tuple]:
        append_input_file(source, "feed_entities", list(entities))
        untracked_df = dashboard.stream_untracked_trips(spark, source, kept.folder)
        return collect_sorted_tuples(untracked_df, "collected_at")

    assert (
        len(
            ingest_and_get_untracked(
                make_trip_update_entity("t1", "08:58"),
                make_trip_update_entity("t1", "08:59"),
            )
        )
        == 2
    )
    assert ingest_and_get_untracked(make_vehicle_entity("v1", "t1", "09:01")) == [
        (at("08:58"),)
    ]
