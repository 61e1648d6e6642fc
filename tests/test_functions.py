"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal
from math import nan, pi
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, lit

from kerbwatch.functions import clock, feed, geo, numbers, timetable
from kerbwatch.settings import DEFAULT_STUDY, GhostRule, Study
from tests.support import at, collect_rows, create_df


def assert_expression_results(
    expression: Column, schema: str, cases: list[tuple]
) -> None:
    """Assert the result of ``expression`` for each ``(*inputs, expected)`` case."""
    input_df = create_df(schema, [case[:-1] for case in cases])
    results = [
        row["result"]
        for row in collect_rows(input_df.select(expression.alias("result")))
    ]
    assert results == [case[-1] for case in cases]


def epoch(time: str) -> int:
    return int(at(time).timestamp())


def test_service_date_rolls_over_at_4am_unless_stop_time_is_missing_or_invalid():
    cases = [
        (epoch("2026-03-30 23:59:59"), date(2026, 3, 30)),
        (epoch("2026-03-31 03:59:59"), date(2026, 3, 30)),
        (epoch("2026-03-31 04:00:00"), date(2026, 3, 31)),
        (1, date(1969, 12, 31)),
        *(
            (invalid_time, date(2026, 4, 1))
            for invalid_time in (None, 0, -1, 2**63 - 1)
        ),
    ]
    assert_expression_results(
        feed.service_date(col("a"), lit(at("01:00"))), "a bigint", cases
    )


def test_zero_arrival_delay_falls_back_to_departure_delay():
    cases = [(120, 90, 120), (-45, 10, -45), (0, 30, 30), (None, 30, 30), (0, 0, None)]
    assert_expression_results(
        feed.reported_delay(col("a"), col("b")), "a int, b int", cases
    )


def test_keep_zero_preserves_zero_delay():
    cases = [(0, 30, 0), (None, 0, 0), (None, None, None)]
    assert_expression_results(
        feed.reported_delay(col("a"), col("b"), keep_zero=True), "a int, b int", cases
    )


def test_peak_periods_follow_daylight_saving_time():
    cases = [
        (at("2026-03-27 06:59:59.999999"), "other"),
        (at("2026-03-27 07:00"), "morning"),
        (at("2026-03-30 06:00"), "morning"),
        (at("2026-03-30 09:00"), "other"),
        (at("2026-03-30 17:59"), "evening"),
        (at("2026-03-30 18:00"), "other"),
    ]
    assert_expression_results(
        clock.day_period(col("a"), DEFAULT_STUDY), "a timestamp", cases
    )


def test_floor_div_rounds_toward_negative_infinity():
    values = [-(2**61), -8, -7, -1, 0, 6, 7, 2**61]
    assert_expression_results(
        numbers.floor_div(col("a"), 7),
        "a bigint",
        [(value, value // 7) for value in values],
    )


@pytest.mark.parametrize(
    "formula, cases",
    [
        (
            numbers.pct_change,
            [(5, 2, "-60"), (16, 17, "6.2"), (16, 19, "18.8"), (0, 3, None)],
        ),
        (numbers.pct_of_target, [(18, 12, "66.7"), (16, 17, "106.2"), (None, 3, None)]),
    ],
)
def test_published_percentages_round_half_to_even(formula, cases):
    decimal_cases = [
        tuple(None if value is None else Decimal(value) for value in case)
        for case in cases
    ]
    assert_expression_results(
        formula(col("a"), col("b")), "a decimal(10,2), b decimal(10,2)", decimal_cases
    )


def test_gtfs_times_are_parsed_strictly():
    malformed_times = [
        " 7:05:00",
        "7:05",
        "7:60:00",
        "107:00:00",
        "7:05:00\n",
        "\u0667:05:00",
    ]
    valid_cases = [("7:05:00", 25_500), ("07:05:00", 25_500), ("25:00:59", 90_059)]
    invalid_cases = [(text, None) for text in malformed_times]
    assert_expression_results(
        timetable.parse_gtfs_time(col("a")), "a string", valid_cases + invalid_cases
    )
    unflagged_cases = [(None, False), ("", False), ("7:05:00", False)]
    flagged_cases = [(text, True) for text in malformed_times]
    assert_expression_results(
        timetable.is_malformed_time(col("a")),
        "a string",
        unflagged_cases + flagged_cases,
    )


def test_gtfs_times_are_relative_to_noon_minus_twelve_hours():
    cases = [
        (date(2026, 3, 28), epoch("2026-03-28 00:00")),
        (date(2026, 3, 29), epoch("2026-03-28 23:00")),
        (date(2026, 10, 25), epoch("2026-10-25 00:00")),
    ]
    assert_expression_results(
        timetable.gtfs_time_to_epoch(col("a"), lit(0), DEFAULT_STUDY.zone),
        "a date",
        cases,
    )


def test_is_valid_location_rejects_invalid_coordinates():
    cases = [
        (0.0, 0.0, False),
        (0.0, 1.0, True),
        (90.0, -180.0, True),
        (nan, 1.0, False),
    ]
    assert_expression_results(
        geo.is_valid_location(geo.Point(col("a"), col("b"))),
        "a double, b double",
        cases,
    )


def test_haversine_returns_great_circle_distance():
    half_circumference = pi * geo.EARTH_RADIUS_METRES
    cases = [
        (0.0, 179.5, 0),
        (0.0, -179.5, half_circumference / 180),
        (0.0, -0.5, half_circumference),
    ]
    distance = geo.haversine_metres(
        geo.Point(lit(0.0), lit(179.5)), geo.point_from_columns("a", "b")
    )
    assert_expression_results(
        distance,
        "a double, b double",
        [(*coords, pytest.approx(metres)) for *coords, metres in cases],
    )


@pytest.mark.parametrize("latitude, longitude", [(51.6, -13.4), (0, 180), (89.99, 0)])
def test_grid_cells_cover_every_point_within_radius(latitude, longitude):
    rng = Random(0)
    pairs = [
        tuple(
            centre + rng.uniform(-0.004, 0.004) for centre in (latitude, longitude) * 2
        )
        for _ in range(500)
    ]
    origin = geo.point_from_columns("a", "b")
    target = geo.point_from_columns("c", "d")
    nearby_df = create_df("a double, b double, c double, d double", pairs).filter(
        geo.haversine_metres(origin, target) <= 600
    )
    is_covered = array_contains(
        geo.grid_cells_within_radius(origin, 340, 600), geo.grid_cell(target, 340)
    )
    assert nearby_df.filter(is_covered).count() == nearby_df.count() > 100


@pytest.mark.parametrize(
    "settings, values",
    [
        (GhostRule, {"threshold": 80}),
        (Study, {"as_of": datetime(2026, 4, 1)}),
        (Study, {"last_day": date(2020, 1, 1)}),
        (Study, {"zone": "Europe/Atlantis"}),
        (Study, {"morning": (10, 7)}),
        (Study, {"morning": (7, 17)}),
        (Study, {"evening": (16, 25)}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
