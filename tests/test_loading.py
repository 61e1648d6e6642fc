"""Tests for loading timetable and KPI files. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from kerbwatch.plans.detection import detect_ghost_buses
from kerbwatch.plans.indicators import kpi_percent_check, load_kpis
from kerbwatch.plans.network import load_timetable_stop_counts
from kerbwatch.sources.csv_files import read_kpi_csv
from kerbwatch.sources.parquet import SchemaMismatch
from tests.rows import make_observation
from tests.support import (
    collect_as_map,
    configured,
    collect_rows,
    collect_sorted_tuples,
    write_tables,
)

KPI_FILE_LINES = [
    "\ufeffreport_date,period,phase,spine,launch,metric,baseline,current,change",
    "Feb-2024,Q4,Wave 1,,,boardings_m,16,71,6.2",
    "",
    "Feb-2024,Q4,Wave 1,,,boardings_m,16,17,6.2",
    "Feb-2024,Q4,Wave 1,,,boardings_m,16,n/a,6.2",
    "February,Q4,Wave 2,,,boardings_m,1,2,100",
    "Feb-2024,Q4,,,,boardings_m,1,2,100",
    "Feb-2024,Q4,Wave 2,,,boardings_m,1,2",
]


def test_load_kpis_casts_types_applies_corrections_and_quarantines_invalid_lines(
    spark, tmp_path, kept
):
    file = tmp_path / "indicators.csv"
    file.write_bytes("\r\n".join([*KPI_FILE_LINES, ""]).encode())
    for _ in range(2):
        (row,) = collect_rows(
            load_kpis(spark, str(tmp_path), kept.folder, csv=str(file))
        )
        assert (row["value_current"], row["spine"]) == (Decimal(17), None)
        assert row["report_month"] == date(2024, 2, 1)
        assert collect_as_map(kept.read("rejected_kpi_lines"), "line_no", "reason") == {
            5: "value_current is not a number",
            6: "report_date is not a month",
            7: "nrd_phase is missing",
            8: "expected 9 fields",
        }
    assert collect_sorted_tuples(kpi_percent_check(spark, kept.folder), "agrees") == [
        (True,)
    ]


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    file = tmp_path / "long.csv"
    file.write_text("".join(f"{line_no}\n" for line_no in range(1, 1001)))
    with configured({"spark.sql.files.maxPartitionBytes": 500}):
        lines = collect_sorted_tuples(read_kpi_csv(spark, str(file)), "line_no", "line")
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 1001)]


@pytest.fixture
def load_edition(spark, tmp_path, kept):
    def load(edition: int, *lines: str, header: str | None = None):
        file = tmp_path / f"stop_times_{edition}_{len(lines)}.txt"
        header = header or "stop_id,trip_id,stop_headsign,stop_sequence,departure_time"
        file.write_text("\n".join([header, *lines]))
        editions = {edition: str(file)}
        return load_timetable_stop_counts(
            spark, str(tmp_path), kept.folder, editions=editions
        )

    return load


def test_reloading_an_edition_overwrites_only_that_edition(load_edition, kept):
    load_edition(1, 's1,t1,"Mill, north",1,7:00:00', "s2,t1,,2,", "s3,t1,,9,7:20:00")
    load_edition(2, "s1,t1,,1,8h00", "s2,t1,,2,8:05:00", "s1,withdrawn,,1,8:00:00")
    assert collect_sorted_tuples(
        kept.read("malformed_calls"), "edition", "departure_time"
    ) == [(2, "8h00")]

    trips_df = load_edition(2, "s1,t1,,1,8:00:00")
    columns = ("trip_id", "editions", "total_stops", "start_secs", "bad_rows")
    assert collect_sorted_tuples(trips_df, *columns) == [("t1", 2, 3, 8 * 3600, 0)]
    assert kept.read("malformed_calls").isEmpty()


def test_ghost_detection_uses_loaded_stop_counts(spark, tmp_path, load_edition, kept):
    load_edition(1, "s1,t1,,1,", "s2,t1,,2,")
    source = write_tables(
        tmp_path, trip_observations=[make_observation("t1", 1, "17:00")]
    )
    candidates_df = detect_ghost_buses(spark, source, kept.folder)
    assert collect_sorted_tuples(candidates_df, "expected_total_stops") == [(2,)]


def test_invalid_timetable_raises_and_writes_no_tables(load_edition, kept):
    with pytest.raises(SchemaMismatch, match="stop_sequence"):
        load_edition(1, "s1,t1", header="stop_id,trip_id")
    with pytest.raises(Exception, match="stop_sequence|MALFORMED_RECORD"):
        load_edition(1, "s1,t1,,1,7:00:00", "s2,t1,,second,7:05:00")
    assert kept.names() == []
