"""Tests that estimates match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pytest

from kerbwatch.models.significance import bootstrap_ratio
from kerbwatch.plans import delays, modelling, quality
from tests.support import (
    collect_as_map,
    collect_rows,
    run_sql,
    run_reference_sql,
    create_df,
)

SAMPLES_SCHEMA = (
    "period string, side string, trip_id string, service_date date, delay double"
)


@pytest.fixture(params=["odd_town", "city"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_delay_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, tables
):
    observations = run_reference_sql(tables, "local_observations").select(
        ["route_id", "period", "delay"]
    )
    delays_by_group = (
        observations.drop_null()
        .to_pandas()
        .groupby(["route_id", "period"])["delay"]
        .agg(sorted)
    )
    estimates = collect_rows(delays.approx_delay_quantiles(spark, tables))
    assert len(estimates) == len(delays_by_group)
    for row in estimates:
        values = delays_by_group[row["route_id"], row["period"]]
        assert row["delays"] == len(values)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_seconds"]
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                100 * lower_rank / len(values) - 0.5
                <= percentile
                <= 100 * upper_rank / len(values) + 0.5
            )


def test_distinct_trip_counts_are_within_five_percent(spark, tables):
    daily_trips = run_sql(
        tables,
        """SELECT operator, service_date, list(trip_id) AS trips
        FROM trip_observations GROUP BY ALL ORDER BY service_date""",
    )
    estimates = {
        (row["operator"], row["service_date"]): row
        for row in collect_rows(quality.approx_distinct_trips(spark, tables))
    }
    assert len(estimates) == len(daily_trips)
    trips_by_operator = defaultdict(set)
    for day in collect_rows(daily_trips):
        row, cumulative_trips = (
            estimates[day["operator"], day["service_date"]],
            trips_by_operator[day["operator"]],
        )
        cumulative_trips.update(day["trips"])
        assert row["observations"] == len(day["trips"])
        assert row["day_trips"] == pytest.approx(len(set(day["trips"])), rel=0.05)
        assert row["trips_to_date"] == pytest.approx(len(cumulative_trips), rel=0.05)


def test_late_stop_leaders_are_stops_with_at_least_half_a_percent_of_late_calls(
    spark, tables
):
    late_observations = run_sql(
        tables, "SELECT * FROM trip_observations WHERE reported_delay_seconds >= 360"
    )
    late_counts = Counter(filter(None, late_observations["stop_id"].to_pylist()))
    heavy_hitters = collect_rows(delays.approx_late_stop_leaders(spark, tables))
    expected = {
        stop: count
        for stop, count in late_counts.items()
        if 200 * count >= late_counts.total()
    }
    assert collect_as_map(heavy_hitters, "stop_id", "late_calls") == expected
    assert {row["all_late_calls"] for row in heavy_hitters} == {late_counts.total()}


def test_bootstrap_interval_matches_normal_approximation_for_large_samples(spark, city):
    observations = run_reference_sql(city, "local_observations").to_pandas()
    observations = observations.query(
        "is_weekday and trip_id != '' and delay.notna()"
    ).sort_values("first_seen_at")
    samples = observations.groupby(["operator", "trip_id", "service_date"]).agg(
        delay=("delay", "mean"), period=("period", "first")
    )
    moments = samples.groupby(["period", "operator"])["delay"].agg(
        ["mean", "var", "count"]
    )
    for row in collect_rows(modelling.bootstrap_delay_gap(spark, city)):
        subject, base = (
            moments.loc[row["period"], operator]
            for operator in ("Brackwell", "Aldervane")
        )
        ratio = subject["mean"] / base["mean"]
        variance = (
            subject["var"] / subject["count"] + ratio**2 * base["var"] / base["count"]
        )
        std_error = sqrt(variance) / base["mean"]
        assert (row["subject_runs"], row["base_runs"]) == (
            subject["count"],
            base["count"],
        )
        assert row["delay_ratio"] == pytest.approx(ratio)
        assert row["ratio_low"] == pytest.approx(
            ratio - 1.96 * std_error, abs=0.6 * std_error
        )
        assert row["ratio_high"] == pytest.approx(
            ratio + 1.96 * std_error, abs=0.6 * std_error
        )


def test_bootstrap_is_deterministic_and_returns_null_for_zero_base_mean():
    sides = ("subject", "base")
    morning = [
        ("morning", side, str(n), None, n + 0.1) for side in sides for n in range(40)
    ]
    zero_base_mean_delays = [("subject", 5.0), ("base", 3.0), ("base", -3.0)]
    evening = [
        ("evening", side, str(delay), None, delay)
        for side, delay in zero_base_mean_delays
    ]
    samples_df = create_df(SAMPLES_SCHEMA, morning + evening)
    first, second = (
        collect_rows(
            bootstrap_ratio(samples_df.repartition(num_partitions)).sort("period")
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    evening_row, morning_row = first
    assert [
        evening_row[name] for name in ("delay_ratio", "ratio_low", "ratio_high")
    ] == [None] * 3
    assert (
        morning_row["ratio_low"]
        < morning_row["delay_ratio"]
        == 1
        < morning_row["ratio_high"]
    )
