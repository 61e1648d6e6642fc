"""Edge case tests for the audit metrics, with manually calculated expected values."""

from datetime import date
from decimal import Decimal as D

from pytest import approx

from tests.rows import (
    make_stop_times,
    make_ghost_candidate,
    make_trip_update_entity,
    make_observation,
    stop_update,
)
from tests.support import at

TODAY = date(2026, 4, 1)
SUNDAY = date(2026, 3, 29)
BRACKWELL = {"operator": "Brackwell"}


def make_trip_observations(
    trip_id: str, first_stop: int, last_stop: int, seen_at: str = "08:00", **overrides
) -> list[dict]:
    return [
        make_observation(trip_id, stop, seen_at, **overrides)
        for stop in (first_stop, last_stop)
    ]


def make_ten_stop_tables(observations: list[dict]) -> dict[str, list[dict]]:
    trip_ids = {row["trip_id"] for row in observations}
    stop_times = [
        stop_time for trip_id in trip_ids for stop_time in make_stop_times(trip_id, 10)
    ]
    return {"trip_observations": observations, "stop_times": stop_times}


def make_kpi_lines(*rows: tuple) -> list[dict]:
    """Build published KPI CSV lines from (report, phase, metric, baseline, current) tuples."""
    lines = ("{},Q3,{},,,{},{},{},99.9".format(*row) for row in rows)
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def test_legacy_rate_ratio_and_confidence_interval(run):
    observations = [
        make_observation(f"b{n}", 1, "08:00", **BRACKWELL) for n in range(8)
    ]
    observations += [
        make_observation(f"a{n}", stop, "08:00") for n in range(10) for stop in (1, 2)
    ]
    observations.append(make_observation("redesigned", 1, "08:00", spine="A"))
    candidates = [
        make_ghost_candidate(f"b{n}", "08:00", "08:00", **BRACKWELL) for n in range(4)
    ]
    candidates += [make_ghost_candidate(f"a{n}", "08:00", "08:00") for n in range(2)]
    candidates.append(make_ghost_candidate("redesigned", "08:00", "08:00", spine="A"))
    columns = "subject_trips subject_ghosts base_trips base_ghosts rate_ratio ratio_low ratio_high"
    (row,) = run(
        "legacy_ghost_rate_ratio",
        columns,
        trip_observations=observations,
        ghost_bus_candidates=candidates,
    )
    # The log-ratio variance is 1/4 - 1/8 + 1/2 - 1/10 = 0.525, giving an error factor of 4.1378.
    assert row == approx((8, 4, 10, 2, 2.5, 0.60419, 10.3444), rel=1e-4)


def test_legacy_rate_ratio_interval_is_null_without_subject_ghosts(run):
    observations = [
        make_observation("b", 1, "08:00", **BRACKWELL),
        make_observation("a", 1, "08:00"),
    ]
    tables = {
        "trip_observations": observations,
        "ghost_bus_candidates": [make_ghost_candidate("a", "08:00", "08:00")],
    }
    assert run("legacy_ghost_rate_ratio", "rate_ratio ratio_low", **tables) == [
        (0.0, None)
    ]


def test_cohort_growth_rounds_half_to_even_before_computing_lead_points(run):
    lines = make_kpi_lines(
        ("Feb-2024", "Combined", "boardings_m", 80, 101),
        ("Feb-2024", "Unchanged", "boardings_m", 200, 212.7),
        ("Aug-2024", "Combined", "boardings_m", 0, 5),
        ("Oct-2024", "Wave 1", "boardings_m", 1, 2),
    )
    columns = "report_month redesigned_pct unchanged_pct lead_points"
    assert run("kpi_cohort_growth", columns, kpi_lines=lines) == [
        (date(2024, 2, 1), D("26.2"), D("6.4"), D("19.8")),
        (date(2024, 8, 1), None, None, None),
    ]


def test_ghost_rate_counts_distinct_trip_ids_and_is_not_capped(run):
    observations = [
        make_observation("daily", 1, seen_at)
        for seen_at in ("2026-03-30 08:00", "08:00")
    ]
    observations += [
        make_observation("", 1, "08:00"),
        make_observation("daily", 2, "08:00", spine="A"),
    ]
    candidates = [
        make_ghost_candidate(f"unseen {n}", "08:00", "08:00") for n in range(3)
    ]
    candidates.append(
        make_ghost_candidate("no such group", "08:00", "08:00", **BRACKWELL)
    )
    tables = {"trip_observations": observations, "ghost_bus_candidates": candidates}
    assert run("ghost_rate", "spine trip_ids ghosts ghost_pct", **tables) == [
        ("A", 1, 0, 0.0),
        ("legacy", 2, 3, 150.0),
    ]


def test_trip_id_reuse_requires_two_dates_in_same_group(run):
    observations = [
        *(
            make_observation("daily", 1, seen_at)
            for seen_at in ("2026-03-30 08:00", "08:00")
        ),
        *make_trip_observations("once", 1, 2),
        make_observation("", 1, "08:00"),
        make_observation("moved", 1, "2026-03-30 08:00"),
        make_observation("moved", 1, "08:00", spine="A"),
    ]
    assert run(
        "trip_id_reuse",
        "spine trip_ids reused_ids reuse_pct",
        trip_observations=observations,
    ) == [
        ("A", 1, 0, 0.0),
        ("legacy", 4, 1, 25.0),
    ]


def test_poll_log_derives_service_date_from_stop_time_and_treats_zero_as_null(run):
    cutoff_secs = int(at("04:00").timestamp())
    early_departure = stop_update(3, delay=0) | {"departure": {"delay": -30, "time": 0}}
    update = make_trip_update_entity(
        "t1",
        "03:50",
        stop_update(1, 0, cutoff_secs - 1),
        stop_update(2, 60, cutoff_secs),
        early_departure,
    )
    entities = [
        update,
        update,
        make_trip_update_entity("t2", "03:50", 1, route="R1"),
        make_trip_update_entity("t3", "03:50"),
    ]
    columns = (
        "stop_pos trip_id service_date scheduled_arrival_secs reported_delay_seconds"
    )
    assert run("poll_log", columns, feed_entities=entities) == [
        (0, "t1", date(2026, 3, 31), 1775015999, None),
        (1, "t1", TODAY, 1775016000, 60),
        (2, "t1", TODAY, None, -30),
    ]


def test_each_funnel_stage_excludes_its_boundary_trip(run):
    tables = make_ten_stop_tables(
        [
            make_observation("three hours old", 1, "15:00"),
            make_observation("fifteen minutes silent", 1, "17:45"),
            make_observation("from stop 6", 6, "17:00"),
            *make_trip_observations("reached stop 8", 5, 8, "17:00"),
            make_observation("flagged before", 1, "17:00"),
            *make_trip_observations("new ghost", 5, 7, "17:44"),
        ]
    )
    tables["trip_observations"].append(make_observation("not timetabled", 1, "17:00"))
    tables["ghost_bus_candidates"] = [
        make_ghost_candidate("flagged before", "08:00", "08:00")
    ]
    stages = (
        "seen_today in_lookback with_silent_stops from_origin timetabled unfinished"
    )
    assert run("ghost_sweep_funnel", f"{stages} never_flagged", **tables) == [
        (7, 6, 5, 4, 3, 2, 1)
    ]


def test_ghosts_per_route_keeps_unmatched_routes_and_ghosts(run):
    candidates = [
        make_ghost_candidate("a", "08:00", "09:00"),
        make_ghost_candidate("b", "08:00", "08:30", confirmed_ghost=False),
    ]
    candidates.append(make_ghost_candidate("c", "08:00", "08:10", route_id="r1 "))
    columns = "route_id operator ghosts latest_loss"
    assert run("ghosts_per_route", columns, ghost_bus_candidates=candidates) == [
        ("r1", "Aldervane", 2, at("09:00")),
        ("r1 ", None, 1, at("08:10")),
        ("r2", "Brackwell", 0, None),
    ]


def test_rolling_loss_rate_spans_seven_calendar_days(run):
    trip_runs = [
        ("t1", 24, 2),
        ("t2", 24, 8),
        ("t1", 30, 10),
        ("t2", 30, 10),
        ("t1", 31, 7),
    ]
    observations = [
        row
        for trip_id, day, last_stop in trip_runs
        for row in make_trip_observations(trip_id, 1, last_stop, f"2026-03-{day} 08:00")
    ]
    observations += make_trip_observations("joined late", 6, 7, "2026-03-31 08:00")
    columns = "service_date runs lost_runs lost_pct lost_pct_7d"
    assert run("daily_loss_rate", columns, **make_ten_stop_tables(observations)) == [
        (date(2026, 3, 24), 2, 1, 50.0, 50.0),
        (date(2026, 3, 30), 2, 0, 0.0, 25.0),
        (date(2026, 3, 31), 1, 1, 100.0, approx(33.333333)),
    ]


def test_sensitivity_counts_run_at_threshold_as_finished(run):
    observations = [
        *make_trip_observations("t1", 3, 6),
        *make_trip_observations("t2", 4, 8),
        *make_trip_observations("open", 1, 2, "17:45"),
    ]
    columns = "max_first_stop threshold_pct runs lost_pct"
    lost_pcts = {1: [None] * 5, 3: [0, 0, 100, 100, 100], 5: [0, 0, 50, 50, 100]}
    assert run(
        "ghost_threshold_sensitivity", columns, **make_ten_stop_tables(observations)
    ) == [
        (first_stop, threshold, run_count, lost_pct)
        for first_stop, run_count in ((1, 0), (3, 1), (5, 2), (10, 2))
        for threshold, lost_pct in zip(
            (50, 60, 70, 80, 90), lost_pcts[min(first_stop, 5)]
        )
    ]


def test_hotspots_are_ranked_by_lost_runs_then_stop_id(run):
    observations = [
        row
        for n, last_stop in enumerate([4, 4, 3, 2])
        for row in make_trip_observations(f"t{n}", 1, last_stop)
    ]
    observations += [
        *make_trip_observations("loop", 4, 10, stop_id="s4"),
        *make_trip_observations("unnamed stop", 1, 2, stop_id=""),
    ]
    tables = make_ten_stop_tables(observations) | {
        "bus_stops": [{"stop_id": "s4", "stop_name": "Mill"}]
    }
    assert run(
        "loss_hotspot_stops", "place stop_id lost_runs runs stop_name", **tables
    ) == [
        (1, "s4", 2, 3, "Mill"),
        (2, "s2", 1, 1, None),
        (3, "s3", 1, 1, None),
    ]


def test_delay_cube_uses_exact_quantiles_and_local_hours(run):
    observations = [
        make_observation("t1", n, "07:30", delay=d)
        for n, d in enumerate([-10, 20, 30, 400, None])
    ]
    observations.append(make_observation("t2", 1, "2026-03-29 00:30", delay=60))
    columns = "delays mean_seconds median_seconds p90_seconds day_type local_hour"
    cells = run("delay_cube", columns, trip_observations=observations, arrange=list)
    assert len(cells) == 28 and set(cells) == {
        (5, 100.0, 30, 400, None, None),
        *(
            (4, 110.0, 20, 400, *cell)
            for cell in (("weekday", 8), ("weekday", None), (None, 8))
        ),
        *(
            (1, 60.0, 60, 60, *cell)
            for cell in (("weekend", 0), ("weekend", None), (None, 0))
        ),
    }


def test_most_delayed_routes_require_thirty_delays_in_weekday_peak(run):
    def make_route_observations(
        route_id: str, delay: int, num_rows: int = 30, seen_at: str = "06:00"
    ) -> list[dict]:
        return [
            make_observation(route_id, n, seen_at, route_id=route_id, delay=delay)
            for n in range(num_rows)
        ]

    observations = [
        row
        for route_id in "kjihgfedcb"
        for row in make_route_observations(route_id, 60)
    ] + make_route_observations("worst", 90)
    observations += make_route_observations(
        "few", 999, num_rows=29
    ) + make_route_observations("after", 999, seen_at="09:00")
    observations += make_route_observations("sunday", 999, seen_at="2026-03-29 07:00")
    assert run(
        "worst_routes",
        "place route_id period mean_minutes",
        trip_observations=observations,
    ) == [
        (1, "worst", "morning", 1.5),
        *(
            (rank, route_id, "morning", 1.0)
            for rank, route_id in enumerate("bcdefghij", 2)
        ),
    ]


def test_segment_requires_consecutive_stops_with_non_null_delays(run):
    delays = {1: 10, 2: 70, 3: None, 4: 90, 6: 500}
    observations = [
        make_observation("t1", stop, "08:00", delay=delay)
        for stop, delay in delays.items()
    ]
    observations += [
        make_observation("t2", n, "08:00", delay=d, route_id="r2")
        for n, d in ((1, 30), (2, 10))
    ]
    observations += make_trip_observations("", 1, 2, delay=5)
    columns = (
        "from_stop_id to_stop_id passes routes total_gain_seconds mean_gain_seconds"
    )
    segments = run("segment_delay_gain", columns, trip_observations=observations)
    assert segments == [("s1", "s2", 2, 2, 40, 20)]


def test_on_time_range_is_one_minute_early_to_under_six_minutes_late(run):
    observations = [
        make_observation("t", n, "08:00", delay=d)
        for n, d in enumerate([-61, -60, 359, 360, None])
    ]
    observations.append(make_observation("t", 1, "2026-03-29 08:00"))
    columns = "service_date early on_time late unreported on_time_pct on_time_pct_upper"
    assert run("measured_punctuality", columns, trip_observations=observations) == [
        (SUNDAY, 0, 0, 0, 1, None, 100.0),
        (TODAY, 1, 2, 1, 1, 50.0, 60.0),
    ]


def test_dropping_zero_delays_increases_mean(run):
    late_departure = stop_update(3, delay=0) | {"departure": {"delay": 30}}
    entities = [
        make_trip_update_entity(
            "t1", "08:01", stop_update(1, 0), stop_update(2, 90), late_departure, 4
        ),
        make_trip_update_entity("t1", "08:00", stop_update(1, 600), landed="08:05"),
    ]
    columns = (
        "observations stored_delays literal_delays zero_delays stored_mean literal_mean"
    )
    assert run("zero_delay_bias", columns, feed_entities=entities) == [
        (4, 2, 3, 2, 60.0, 30.0)
    ]


def test_null_rates_do_not_count_zero_as_null(run):
    observations = [
        make_observation("t", n, "08:00", delay=delay)
        for n, delay in enumerate([0, 5, None])
    ]
    observations.append(
        make_observation("t", 3, "08:00", direction_id=1, actual_arrival_secs=7)
    )
    assert run(
        "observation_null_rates",
        "column_name nulls null_pct",
        trip_observations=observations,
    ) == [
        ("actual_arrival_secs", 3, 75.0),
        ("actual_departure_secs", 4, 100.0),
        ("direction_id", 3, 75.0),
        ("reported_delay_seconds", 2, 50.0),
        ("scheduled_arrival_secs", 4, 100.0),
    ]


def test_coverage_total_deduplicates_across_operators(run):
    observations = [
        *make_trip_observations("t1", 1, 2),
        make_observation("", 1, "2026-03-29 08:00"),
    ]
    observations.append(make_observation("t1", 3, "08:00", route_id="r2", **BRACKWELL))
    columns = (
        "operator is_total observations routes trips service_days first_date last_date"
    )
    assert run("collection_coverage", columns, trip_observations=observations) == [
        ("Aldervane", False, 3, 1, 2, 2, SUNDAY, TODAY),
        ("All", True, 4, 2, 2, 2, SUNDAY, TODAY),
        ("Brackwell", False, 1, 1, 1, 1, TODAY, TODAY),
    ]


def test_only_wave_phases_are_summed_and_compared_to_published_total(run):
    values_by_phase = {
        "Wave 1": (10, 12.5),
        "Wave 2": ("", 4),
        "Unchanged": (5, 5),
        "Combined": (11, 16.5),
    }
    lines = make_kpi_lines(
        *(
            ("Feb-2024", phase, "boardings_m", *values)
            for phase, values in values_by_phase.items()
        ),
        ("Feb-2024", "Wave 1", "planned_km_m", "", 3),
        ("Feb-2024", "Wave 1", "on_time_pct", 70, 80),
    )
    columns = "metric phases baseline_sum current_sum baseline_diff current_diff"
    assert run("kpi_combined", columns, kpi_lines=lines) == [
        ("boardings_m", 2, 10, D("16.5"), -1, 0),
        ("planned_km_m", 1, None, 3, None, None),
    ]


def test_operator_defaults_to_unknown_for_unmapped_wave(run):
    phases = ("Wave 1", "Wave 2", "Wave 3", "Network")
    lines = make_kpi_lines(
        *(("Feb-2024", phase, "boardings_m", 1, 2) for phase in phases)
    )
    operator_by_phase = {
        "Wave 1": "Aldervane",
        "Wave 2": None,
        "wave 3": "Brackwell",
        "Wave 9": "Brackwell",
    }
    phase_map = [
        {"nrd_phase": phase, "operator": operator}
        for phase, operator in operator_by_phase.items()
    ]
    assert run(
        "kpis_by_operator", "nrd_phase operator", kpi_lines=lines, phase_map=phase_map
    ) == [
        ("Wave 1", "Aldervane"),
        ("Wave 2", "Unknown"),
        ("Wave 3", "Unknown"),
    ]


def test_kpi_trend_orders_by_date_and_skips_reports_missing_the_metric(run):
    lines = make_kpi_lines(
        ("Apr-2025", "Wave 1", "boardings_m", 11, ""),
        ("Feb-2024", "Wave 1", "boardings_m", 10, 12),
        ("Oct-2024", "Wave 1", "boardings_m", 10, 11.5),
        ("Jun-2024", "Wave 2", "boardings_m", 1, 1),
    )
    columns = "report_month previous_month current_change baseline_restated"
    assert run("kpi_report_trend", columns, kpi_lines=lines) == [
        (date(2024, 2, 1), None, None, None),
        (date(2024, 6, 1), None, None, None),
        (date(2024, 10, 1), date(2024, 2, 1), D("-0.5"), False),
        (date(2025, 4, 1), date(2024, 10, 1), None, True),
    ]


def test_latest_report_is_compared_to_measurements_for_its_spines(run):
    delay_and_spine_by_trip = {
        "t1": (60, "A"),
        "t2": (360, "B"),
        "t3": (None, "B"),
        "t4": (999, "legacy"),
    }
    tables = {
        "kpi_lines": make_kpi_lines(
            ("Oct-2024", "Wave 1", "on_time_pct", 1, 55),
            ("Apr-2025", "Wave 1", "on_time_pct", 1, 80),
            ("Apr-2025", "Wave 2", "km_lost_pct", 1, 3),
        ),
        "phase_map": [
            {"nrd_phase": "Wave 1", "operator": "Brackwell", "spines": ["A", "B", "A"]}
        ],
        "trip_observations": [
            make_observation(trip_id, 1, "08:00", delay=delay, spine=spine)
            for trip_id, (delay, spine) in delay_and_spine_by_trip.items()
        ],
        "ghost_bus_candidates": [
            make_ghost_candidate("t1", "08:00", "08:00", spine="A")
        ],
    }
    columns = "operator published_on_time_pct trips ghosts mean_delay_minutes measured_on_time_pct"
    assert run("published_vs_measured", columns, **tables) == [
        ("Brackwell", 80, 3, 1, 3.5, 50.0),
        ("Unknown", None, 0, 0, None, None),
    ]


def test_edition_changes_match_renumbered_loop_stops_and_flag_shortened_trip(run):
    def make_edition(edition: int, sequence_step: int, *stop_specs: str) -> list[dict]:
        indexed_stops = enumerate((spec.split() for spec in stop_specs), 1)
        return [
            {"trip_id": "t", "edition": edition, "stop_sequence": sequence_step * index}
            | {"stop_id": stop_id, "arrival_time": arrival_time}
            for index, (stop_id, arrival_time) in indexed_stops
        ]

    stop_times = [
        *make_edition(1, 1, "a 8:00:00", "b 8:05:00", "a 8:10:00", "c 8:15:00"),
        *make_edition(3, 2, "a 08:00:00", "d 8:04:00", "a 8:08:30", "c soon"),
        *make_edition(4, 1, "x 8:00:00", "y 8:01:00", "z 8:02:00"),
    ]
    columns = "previous_edition kept_calls added_calls removed_calls retimed_calls max_shift_secs"
    columns += " finish_looks_lost"
    changes = run("timetable_edition_changes", columns, stop_times=stop_times)
    assert changes == [(1, 3, 1, 1, 1, 90, False), (3, 0, 3, 4, 0, None, True)]


def test_stop_gets_best_frequency_tier_within_walking_distance(run):
    seen_at = "2026-03-24 08:00"
    arrival_minutes = range(7 * 60 + 10, 19 * 60, 10)
    base_stop_time = {"trip_id": "t", "edition": 1, "stop_id": "busy"}
    # 0.0035 degrees of latitude are 389 metres, and 0.0037 are 411.
    latitudes = {"busy": 51, "near": 51.0035, "too far": 50.9963, "unplaced": None}
    tables = {
        "scheduled_trips": [
            {"trip_id": "t", "route_id": "r1", "service_dates": [at(seen_at).date()]}
        ],
        "stop_times": [
            base_stop_time
            | {"stop_sequence": m, "arrival_time": f"{m // 60}:{m % 60:02}:00"}
            for m in arrival_minutes
        ],
        "trip_observations": [
            make_observation(
                "t", m, seen_at, stop_id="busy", delay=300 if m == 600 else None
            )
            for m in arrival_minutes
        ],
        "bus_stops": [
            {"stop_id": stop_id, "stop_lat": latitude, "stop_lon": 1}
            for stop_id, latitude in latitudes.items()
        ],
    }
    columns = "stop_id planned_gap real_gap near_real_gap planned_tier real_tier"
    assert run("frequent_service_access", columns, **tables) == [
        ("busy", 600, 900, 900, 10, 15),
        ("near", 43200, 43200, 900, 10, 15),
        ("too far", 43200, 43200, 43200, None, None),
    ]
