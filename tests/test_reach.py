"""Test earliest arrival times against a brute-force reference that relaxes hops to a fixed point."""

import re
from collections import defaultdict
from datetime import date
from itertools import pairwise
from math import inf

import pytest
from pyspark.sql.functions import array, concat, explode, lit

from kerbwatch.inputs import InputTables
from kerbwatch.operators.reach import compute_reach_from_zone, build_timetable_hops
from kerbwatch.plans.network import reach_from_centre
from tests.support import read_stored_rows, collect_sorted_tuples, write_tables

EIGHT_AM_SECONDS = 8 * 3600


def parse_time_to_seconds(text: str | None) -> int | None:
    match = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", text or "")
    return match and int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3])


def load_connections_by_day(source: str) -> dict[date, list[tuple]]:
    editions_by_trip = defaultdict(lambda: defaultdict(list))
    for row in read_stored_rows(source, "stop_times"):
        times = parse_time_to_seconds(row["arrival_time"]), parse_time_to_seconds(
            row["departure_time"]
        )
        timed_stops = (
            [(row["stop_sequence"], row["stop_id"], *times)]
            if None not in times
            else []
        )
        editions_by_trip[row["trip_id"]][row["edition"]] += timed_stops
    hops_by_day = defaultdict(list)
    for trip in read_stored_rows(source, "scheduled_trips"):
        editions = editions_by_trip[trip["trip_id"]]
        stop_times = sorted(editions[max(editions, default=0)])
        for day in set(trip["service_dates"] or []) - {None}:
            hops_by_day[day] += [
                (src[3], src[1], dst[1], dst[2]) for src, dst in pairwise(stop_times)
            ]
    return hops_by_day


def brute_force_reachability(source: str) -> list[tuple]:
    centre_stops = [
        s["stop_id"]
        for s in read_stored_rows(source, "bus_stops")
        if s["zone_id"] == "centre"
    ]
    travel_times = []
    for day, hops in load_connections_by_day(source).items():
        earliest, previous = dict.fromkeys(centre_stops, EIGHT_AM_SECONDS), None
        while earliest != previous:
            previous = dict(earliest)
            for departure, src, dst, arrival in sorted(hops):
                if (
                    earliest.get(src, inf)
                    <= departure
                    <= arrival
                    < earliest.get(dst, inf)
                ):
                    earliest[dst] = arrival
        travel_times += [
            (day, stop, time - EIGHT_AM_SECONDS) for stop, time in earliest.items()
        ]
    return sorted(travel_times)


@pytest.mark.parametrize("tables", ["odd_town", "town"])
def test_reach_matches_brute_force_reference(spark, request, tables):
    source = request.getfixturevalue(tables)
    expected = [(*row, row[2] <= 1800) for row in brute_force_reachability(source)]
    reachable = reach_from_centre(spark, source)
    assert collect_sorted_tuples(reachable, *reachable.columns) == expected
    assert {row[3] for row in expected} == {True, False}


def test_sharding_does_not_change_travel_times(spark, odd_town):
    tables = map(
        InputTables(spark, odd_town).read,
        ("scheduled_trips", "stop_times", "bus_stops"),
    )
    reachable = compute_reach_from_zone(
        *tables, "centre", EIGHT_AM_SECONDS, hops_per_shard=10
    )
    assert collect_sorted_tuples(
        reachable, *reachable.columns
    ) == brute_force_reachability(odd_town)


def test_transfers_are_instant_and_unlimited(spark, tmp_path):
    base_stop_time = {
        "edition": 1,
        "arrival_time": "8:30:00",
        "departure_time": "8:30:00",
    }
    legs = range(60, -1, -1)
    source = write_tables(
        tmp_path,
        stop_times=[
            base_stop_time
            | {"trip_id": f"t{leg}", "stop_sequence": seq, "stop_id": f"s{leg + seq}"}
            for leg in legs
            for seq in (0, 1)
        ],
        scheduled_trips=[
            {"trip_id": f"t{n}", "service_dates": [date(2026, 3, 24)]} for n in legs
        ],
        bus_stops=[{"stop_id": "s0", "zone_id": "centre"}],
    )
    reachable = collect_sorted_tuples(
        reach_from_centre(spark, source), "travel_secs", "within_30_min"
    )
    assert reachable == [(0, True)] + [(1800, True)] * 61


def test_hops_are_deduplicated_across_identical_trips(spark, small_town):
    tables = [
        InputTables(spark, small_town).read(name)
        for name in ("scheduled_trips", "stop_times")
    ]
    replica_ids = explode(array(*(concat("trip_id", lit(f"/{n}")) for n in range(10))))
    replicated_tables = (table.withColumn("trip_id", replica_ids) for table in tables)
    assert (
        build_timetable_hops(*replicated_tables).count()
        == build_timetable_hops(*tables).count()
        > 0
    )
