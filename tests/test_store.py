"""Tests for versioned warehouse tables and job input resolution."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from kerbwatch import session
from kerbwatch.inputs import InputTables
from kerbwatch.sources.parquet import read_table
from kerbwatch.store import layouts
from kerbwatch.store.table import Layout, VersionedTable
from kerbwatch.store.warehouse import Warehouse
from tests.rows import make_observation
from tests.support import (
    assert_same_table,
    at,
    create_input_df,
    get_physical_plan,
    count_written_rows,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

NOTES = Layout("notes", "day int, note string", lambda: col("day"))


def create_notes_df(*rows: tuple):
    return create_df(NOTES.schema, list(rows))


def read_notes(table: VersionedTable, partitions=None) -> list[tuple]:
    return collect_sorted_tuples(table.read(partitions), "day", "note")


def test_table_reads_as_empty_before_first_write(kept):
    table = kept.table(NOTES)
    assert not table.exists and read_notes(table) == []
    with pytest.raises(FileNotFoundError):
        kept.read("notes")
    table.overwrite(create_notes_df())
    assert kept.names() == ["notes"] and kept.read("notes").columns == ["day", "note"]


def test_replace_overwrites_only_specified_partitions(kept):
    table = kept.table(NOTES)
    table.overwrite(create_notes_df((-1, "a"), (2, "b"), (3, "c")))
    table.replace([2, 3], create_notes_df((-1, "outside"), (2, "new")))
    assert read_notes(kept.table(NOTES)) == [(-1, "a"), (2, "new")]
    assert read_notes(table, [2, 9]) == [(2, "new")]


def test_reader_has_snapshot_isolation(kept):
    writer = kept.table(NOTES)
    writer.overwrite(create_notes_df((1, "old")), step=1)
    reader = kept.table(NOTES)
    writer.overwrite(create_notes_df((1, "new")), step=2)
    assert (read_notes(reader), reader.marks) == ([(1, "old")], {"step": 1})
    assert kept.table(NOTES).marks == {"step": 2}


def test_failed_write_leaves_table_unchanged(kept):
    table = kept.table(NOTES)
    table.overwrite(create_notes_df((1, "old")))
    failing_col = when(col("id") < 90, "new").otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            [1], kept.spark.range(99).withColumns({"day": lit(1), "note": failing_col})
        )
    assert read_notes(kept.table(NOTES)) == [(1, "old")]


def test_conflicting_write_fails_without_overwriting_first_commit(kept):
    first_writer = kept.table(NOTES)
    second_writer = kept.table(NOTES)
    first_writer.append(create_notes_df((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.append(create_notes_df((1, "second")))
    assert read_notes(kept.table(NOTES)) == [(1, "first")]


def test_small_appends_are_compacted(kept, monkeypatch):
    monkeypatch.setattr("kerbwatch.store.table.MAX_FOLDERS_PER_PARTITION", 2)
    table = kept.table(NOTES)
    for note in "abc":
        assert collect_sorted_tuples(
            table.append(create_notes_df((1, note))), "note"
        ) == [(note,)]
    assert read_notes(table) == [(1, "a"), (1, "b"), (1, "c")]
    assert len(table.read().inputFiles()) == 1


def test_compaction_limits_write_amplification(kept, monkeypatch):
    monkeypatch.setattr("kerbwatch.store.table.MAX_FOLDERS_PER_PARTITION", 2)
    table = kept.table(NOTES)
    table.overwrite(create_notes_df(*[(1, "old")] * 100))
    for i in range(12):
        table.append(create_notes_df((1, str(i))))
    assert table.read().count() == 112 and len(table.read().inputFiles()) <= 4
    assert count_written_rows(kept.folder, "notes") <= 100 + 3 * 12


def test_partition_is_merged_on_read_until_inactive(spark, tmp_path, kept, monkeypatch):
    monkeypatch.setattr("kerbwatch.store.table.QUIET_VERSIONS", 1)
    source = write_tables(
        tmp_path, trip_observations=[make_observation("t1", 1, "08:00", delay=1)]
    )
    InputTables(spark, source).seed(table := kept.table(layouts.OBSERVATIONS))
    for seen_at, expect_merge_on_read in (("08:05", True), ("2026-04-02 08:00", False)):
        table.append(
            create_input_df(
                "trip_observations", [make_observation("t1", 1, seen_at, delay=2)]
            )
        )
        df = kept.read("trip_observations")
        assert ("Aggregate" in get_physical_plan(df)) == expect_merge_on_read
        assert collect_sorted_tuples(df, "first_seen_at", "reported_delay_seconds")[
            0
        ] == (at("08:00"), 2)
    assert df.count() == 2


def test_vacuum_removes_only_obsolete_files_from_current_run(spark, kept):
    def list_files() -> set[Path]:
        return {file for file in Path(kept.folder).rglob("*") if file.is_file()}

    kept.table(NOTES).overwrite(create_notes_df((1, "earlier run")))
    previous_run_files = list_files()
    stale_writer = kept.table(NOTES)
    table = Warehouse(spark, kept.folder, tidy_after=timedelta(0)).table(NOTES)
    table.overwrite(create_notes_df((1, "old"), (2, "live")))
    (old_file,) = (Path(urlparse(file).path) for file in table.read([1]).inputFiles())
    for note in ("newer", "newest"):
        assert old_file in list_files()
        table.replace([1], create_notes_df((1, note)))
    assert old_file not in list_files() and previous_run_files < list_files()
    assert read_notes(kept.table(NOTES)) == [(1, "newest"), (2, "live")]

    assert sorted(
        int(file.stem) for file in list_files() if file.suffix == ".json"
    ) == [1, 3, 4]
    with pytest.raises(FileExistsError):
        stale_writer.append(create_notes_df((1, "too late")))


def test_vacuum_respects_retention_period(spark, kept):
    table = Warehouse(spark, kept.folder, tidy_after=timedelta(hours=1)).table(NOTES)
    for note in "abcd":
        table.overwrite(create_notes_df((1, note)))
    assert count_written_rows(kept.folder, "notes") == 4


def test_obsolete_paths_cover_exactly_the_unreferenced_files(kept):
    table = kept.table(NOTES)
    table.overwrite(create_notes_df((1, "a"), (2, "b")))
    for note in "cd":
        table.replace([2], create_notes_df((2, note)))
    obsolete_paths = table.obsolete_paths()
    files = [
        file
        for ext in ("parquet", "json")
        for file in Path(kept.folder).rglob(f"*.{ext}")
    ]
    retained_files = {
        str(file) for file in files if not any(map(file.is_relative_to, obsolete_paths))
    }
    active_files = {urlparse(file).path for file in table.read().inputFiles()}
    assert retained_files == active_files | {
        f"{kept.folder}/notes/versions/0000000/0000000003.json"
    }


def test_inputs_prefer_warehouse_table_and_prune_partitions(spark, tmp_path, kept):
    source = write_tables(
        tmp_path, trip_observations=[make_observation("plain", 1, "08:00")]
    )
    warehouse_rows = [
        make_observation("kept", 1, "08:00"),
        make_observation("earlier", 1, "2026-03-30 08:00"),
    ]
    kept.table(layouts.OBSERVATIONS).overwrite(
        create_input_df("trip_observations", warehouse_rows)
    )
    service_date = at("08:00").date()
    today_df = InputTables(spark, source, kept.folder).observations_on(
        service_date, service_date
    )
    assert (
        collect_sorted_tuples(today_df, "trip_id") == [("kept",)]
        and len(today_df.inputFiles()) == 1
    )
    assert collect_sorted_tuples(
        InputTables(spark, source).observations, "trip_id"
    ) == [("plain",)]


def test_table_is_seeded_once_even_after_run_with_wrong_path(spark, tmp_path, kept):
    source = write_tables(
        tmp_path, trip_observations=[make_observation("t1", 1, "08:00")]
    )
    for input_dir in (f"{source}/mistyped", source, source):
        InputTables(spark, input_dir).seed(kept.table(layouts.OBSERVATIONS))
    table = kept.table(layouts.OBSERVATIONS)
    assert (table.version, table.read().count()) == (1, 1)


def test_seed_data_is_read_in_place_with_date_filter_pushdown(spark, tmp_path, kept):
    seed_rows = [
        make_observation("t1", 1, seen_at) for seen_at in ("2026-03-30 08:00", "08:00")
    ]
    source = write_tables(tmp_path, trip_observations=seed_rows)
    InputTables(spark, source).seed(table := kept.table(layouts.OBSERVATIONS))
    last_day_df = table.read([max(table.partitions)])
    assert (
        count_written_rows(kept.folder, "trip_observations") == 0
        and last_day_df.count() == 1
    )
    assert "GreaterThanOrEqual(service_date,2026-04-01)" in get_physical_plan(
        last_day_df
    )


def test_reads_partitioned_input_table(spark, tmp_path):
    df = create_input_df("trip_observations", [make_observation("t1", 1, "08:00")])
    df.write.partitionBy("service_date").parquet(
        f"{tmp_path}/trip_observations.parquet"
    )
    assert_same_table(
        read_table(spark, str(tmp_path), "trip_observations"), df.toArrow()
    )


def test_generated_output_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.generate_output_path(spark)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
