"""Test the dashboard publishing jobs and the command-line interface."""

import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from kerbwatch import cli
from kerbwatch.jobs import discover_jobs
from kerbwatch.options import build_job_kwargs
from kerbwatch.plans import publishing
from kerbwatch.settings import GhostRule, TriggerConfig
from kerbwatch.sources.parquet import SchemaMismatch
from tests.rows import (
    NETWORK_TABLES,
    make_stop_times,
    make_ghost_candidate,
    make_observation,
)
from tests.support import (
    assert_same_table,
    at,
    collect_as_map,
    append_input_file,
    rows_per_task,
    run_reference_sql,
    stopped_before_commit,
    create_df,
    collect_sorted_tuples,
    write_tables,
)


def test_daily_refresh_overwrites_only_the_requested_day(spark, tmp_path, kept):
    days = ("2026-03-30 08:00", "2026-03-31 08:00")
    source = write_tables(
        tmp_path, trip_observations=[make_observation("t1", 1, day) for day in days]
    )
    publishing.dashboard_route_days(spark, source, kept.folder)
    append_input_file(
        source, "trip_observations", [make_observation("t2", 1, day) for day in days]
    )
    append_input_file(
        source,
        "ghost_bus_candidates",
        [make_ghost_candidate(day, day, day) for day in days],
    )
    extract = publishing.dashboard_route_days(
        spark, source, kept.folder, day=date(2026, 3, 31)
    )
    assert collect_sorted_tuples(extract, "service_date", "trips", "ghosts") == [
        (date(2026, 3, 30), 1, 0),
        (date(2026, 3, 31), 2, 1),
    ]


def test_full_pipeline_matches_reference_after_restart(spark, odd_town, kept):
    with stopped_before_commit("ghost_bus_candidates"):
        publishing.feed_to_findings(spark, odd_town, kept.folder)
    assert "operator_findings" not in kept.names()
    publishing.feed_to_findings(spark, odd_town, kept.folder)
    for table, query_name in {
        "trip_observations": "rebuild_observations",
        "vehicle_positions": "rebuild_positions",
        "ghost_bus_candidates": "ghost_sweep_backfill",
        "operator_findings": "feed_to_findings",
    }.items():
        expected = run_reference_sql(odd_town, query_name)
        assert_same_table(kept.read(table).select(*expected.column_names), expected)


def test_full_pipeline_bounds_sightings_per_task(
    spark, odd_town, kept, swept_sightings
):
    publishing.feed_to_findings(spark, odd_town, kept.folder)
    for table, query_name in {
        "trip_observations": "rebuild_observations",
        "ghost_bus_candidates": "ghost_sweep_backfill",
        "operator_findings": "feed_to_findings",
    }.items():
        expected = run_reference_sql(odd_town, query_name)
        assert_same_table(kept.read(table).select(*expected.column_names), expected)
    (partition_sizes,) = map(rows_per_task, swept_sightings)
    assert len(partition_sizes) > 8 and max(partition_sizes) < 50


def test_full_pipeline_writes_nothing_on_input_schema_mismatch(spark, tmp_path, kept):
    source = write_tables(tmp_path, **NETWORK_TABLES)
    invalid_agencies = create_df("agency_id int, operator string", [(1, "Aldervane")])
    invalid_agencies.write.parquet(f"{source}/agencies.parquet", mode="overwrite")
    with pytest.raises(
        SchemaMismatch, match="agency_id should be string.*route_prefix"
    ):
        publishing.feed_to_findings(spark, source, kept.folder)
    assert not Path(kept.folder).exists()


def test_cli_passes_as_of_time_and_thresholds_to_sweep(tmp_path, kept, capsys):
    rows = [
        make_observation("late start", 7, "08:00"),
        make_observation("nine tenths", 9, "08:00"),
    ]
    timetable = make_stop_times("late start", 10) + make_stop_times("nine tenths", 10)
    source = write_tables(tmp_path, trip_observations=rows, stop_times=timetable)
    job_args = (
        "--as-of 2026-04-01T10:00+01:00 --threshold 0.9 --max-first-stop 9".split()
    )
    cli.main(
        [
            "run",
            "detect_ghost_buses",
            "--source",
            source,
            "--output",
            kept.folder,
            *job_args,
        ]
    )
    assert "late start" in capsys.readouterr().out
    assert collect_as_map(kept.read("sweep_log"), "sweep_at", "inserted") == {
        at("09:00"): 1
    }


def test_cli_passes_dates_timezone_and_rush_hours_to_findings(tmp_path, kept):
    delays = {"2026-06-01 21:30": 120, "2026-06-02 00:30": 600, "2026-06-08 21:30": 900}
    rows = [
        make_observation("t1", 1, seen_at, delay=delay)
        for seen_at, delay in delays.items()
    ]
    source = write_tables(tmp_path, trip_observations=rows)
    job_args = "--first-day 2026-06-01 --last-day 2026-06-05 --zone Asia/Tokyo --morning 6 9".split()
    cli.main(
        [
            "run",
            "rush_delay_findings",
            "--source",
            source,
            "--output",
            kept.folder,
            *job_args,
        ]
    )
    assert collect_sorted_tuples(
        kept.read("rush_delays"), "morning_delays", "morning_minutes"
    ) == [(1, 2.0)]


def test_cli_publishes_and_exports_report_and_lists_obsolete_files(
    tmp_path, kept, capsys
):
    source = write_tables(
        tmp_path, ghost_bus_candidates=[make_ghost_candidate("t1", "08:00", "08:10")]
    )
    output_args = ["--output", kept.folder]
    for _ in range(2):
        cli.main(
            [
                "run",
                "completion_at_loss",
                "--source",
                source,
                *output_args,
                "--show",
                "0",
            ]
        )
    cli.main(
        [
            "export",
            "completion_at_loss",
            *output_args,
            "--to",
            f"{source}/out",
            "--format",
            "csv",
        ]
    )
    (csv_path,) = Path(source, "out").glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == "Aldervane,legacy,1,20.0,20.0,20.0"

    cli.main(["obsolete", *output_args])
    table_path = Path(output_args[1], "completion_at_loss")
    stdout_lines = capsys.readouterr().out.splitlines()
    subdirs = [Path(line).relative_to(table_path).parts[0] for line in stdout_lines]
    assert subdirs == ["versions", "data"]


def test_csv_export_preserves_arrays_and_trailing_whitespace(tmp_path, kept):
    streaks = create_df(
        "route_id string, trip_ids array<string>", [("r1 ", ["t1", "t2"])]
    )
    kept.publish("streaks", streaks)
    export_args = ["--to", f"{tmp_path}/out", "--format", "csv"]
    cli.main(["export", "streaks", "--output", kept.folder, *export_args])
    (csv_path,) = tmp_path.glob("out/*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines()))[1] == [
        "r1 ",
        '["t1","t2"]',
    ]


def test_cli_options_are_parsed_into_job_settings():
    line = "run stream_ghost_sweeps --source in --output out --every 60s --silence 20m"
    args = cli.build_parser().parse_args(line.split())
    assert build_job_kwargs(args, args.job) == {
        "rule": GhostRule(silence=timedelta(minutes=20)),
        "pace": TriggerConfig(every=timedelta(minutes=1)),
    }


@pytest.mark.parametrize(
    "line",
    [
        "run detect_ghost_buses --source in",
        "run vanished_trips --source in --as-of 2026-04-01T18:00",
        "run vanished_trips --source in --threshold 80",
        "run vanished_trips --source in --silence soon",
    ],
)
def test_cli_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["run", "--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
