"""Test fits against direct solutions, forecasts on holdout days, and detectors on synthetic data."""

from datetime import date, timedelta
from math import isfinite
from random import Random
from statistics import median_low

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from kerbwatch.inputs import InputTables
from kerbwatch.models import disruptions, forecasts, profiles
from kerbwatch.models.profiles import BANDS
from kerbwatch.plans import flags, modelling
from tests.planted import generate_tables_with_known_causes
from tests.rows import (
    make_stop_times,
    make_ghost_candidate,
    make_observation,
    make_position,
)
from tests.support import (
    assert_same_rows,
    at,
    collect_as_map,
    collect_rows,
    run_reference_sql,
    create_df,
    collect_sorted_tuples,
    write_tables,
)

HOLDOUT_START_DATE = date(2026, 3, 30)
PROFILE_SCHEMA = "route_id string, " + ", ".join(f"{band} bigint" for band in BANDS)


def load_delays(source: str) -> pd.DataFrame:
    return (
        run_reference_sql(source, "local_observations")
        .to_pandas()
        .dropna(subset="delay")
    )


def test_route_effects_match_least_squares_solution(spark, odd_town):
    rows = load_delays(odd_town)
    route_dummies = pd.get_dummies(rows["route_id"], dtype=float)
    hour_dummies = pd.get_dummies(
        rows["local_hour"] + 24 * rows["is_weekday"], dtype=float
    )
    design = np.hstack([route_dummies, hour_dummies - hour_dummies.mean()])
    expected = dict(
        zip(route_dummies.columns, np.linalg.lstsq(design, rows["delay"])[0])
    )
    fitted = collect_as_map(
        modelling.route_hour_effects(spark, odd_town), "route_id", "adjusted_mean"
    )
    assert fitted == pytest.approx(expected, rel=1e-8)


def test_routes_with_disjoint_hours_are_adjusted_separately(spark, tmp_path):
    delays = [
        ("day", "08:00", 200),
        ("day", "12:00", 80),
        ("peak", "08:00", 260),
        ("owl", "02:00", 7),
    ]
    rows = [
        make_observation(f"t{i}", 1, seen_at, route_id=route, delay=delay)
        for i, (route, seen_at, delay) in enumerate(delays)
    ]
    fitted = modelling.route_hour_effects(
        spark, write_tables(tmp_path, trip_observations=rows)
    )
    expected = {"day": 160, "peak": 220, "owl": 7}
    assert collect_as_map(fitted, "route_id", "adjusted_mean") == pytest.approx(
        expected
    )


@pytest.mark.parametrize("tables", ["odd_town", "town"])
def test_redesign_effect_matches_full_regression(spark, request, tables):
    source = request.getfixturevalue(tables)
    runs = (
        run_reference_sql(source, "whole_runs")
        .to_pandas()
        .query("status in ('complete', 'lost')")
    )
    runs["lost_pct"], expected = 100.0 * (runs["status"] == "lost"), []
    for measure in ("lost_pct", "on_time_pct"):
        for operator, rows in runs.dropna(subset=measure).groupby("operator"):
            hour_dummies = pd.get_dummies(rows["first_seen"].dt.floor("h"), dtype=float)
            design = np.column_stack([rows["spine"] != "legacy", hour_dummies])
            design_pinv = np.linalg.pinv(design)
            route_count = rows["route_id"].nunique()
            residuals = rows[measure] - design @ design_pinv @ rows[measure]
            std_error = np.linalg.norm(
                (design_pinv[0] * residuals).groupby(rows["route_id"]).sum()
            )
            is_full_rank = np.linalg.matrix_rank(design) == design.shape[1]
            expected.append(
                {
                    "operator": operator,
                    "measure": measure,
                    "runs": len(rows),
                    "redesigned_runs": int(design[:, 0].sum()),
                    "routes": route_count,
                    "effect": (
                        float(design_pinv[0] @ rows[measure]) if is_full_rank else None
                    ),
                    "std_error": (
                        float(std_error) if is_full_rank and route_count >= 10 else None
                    ),
                }
            )
    assert any(row["effect"] for row in expected)
    assert_same_rows(modelling.redesign_effect(spark, source), expected)


def assert_converged(clustered: pd.DataFrame, num_clusters: int) -> None:
    points = clustered[list(BANDS)].astype(float)
    labels = clustered["cluster_id"]
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = points.groupby(labels).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[np.arange(len(labels)), labels] == pytest.approx(
        distances.min(axis=1)
    )
    assert (
        distances.min(axis=1).sum()
        <= 0.7 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("tables", ["odd_town", "town"])
def test_profiles_match_median_offsets_and_clusters_converge(spark, request, tables):
    source = request.getfixturevalue(tables)
    clustered = (
        modelling.route_delay_profiles(spark, source).toPandas().set_index("route_id")
    )
    assert_converged(clustered, 4)
    band_hours = {
        "morning": range(7, 10),
        "midday": range(10, 16),
        "evening": range(16, 19),
    }
    band_hours["off_peak"] = [*range(7), *range(19, 24)]
    delays_by_route = load_delays(source).query("is_weekday").groupby("route_id")
    assert len(delays_by_route) == len(clustered)
    for route, rows in delays_by_route:
        for band in BANDS:
            band_delays = list(rows["delay"][rows["local_hour"].isin(band_hours[band])])
            expected = (
                median_low(band_delays) - median_low(rows["delay"])
                if band_delays
                else 0
            )
            assert clustered.at[route, band] == expected


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_at_distinct_profile_count(distinct):
    rows = [(f"r{i}", i % distinct, 0, 0, 0) for i in range(9)]
    assert_converged(
        profiles.cluster_profiles(create_df(PROFILE_SCHEMA, rows)).toPandas(), distinct
    )


def test_clustering_random_profiles_is_independent_of_partitioning():
    rng = Random(0)
    rows = [(f"r{i}", *(int(rng.gauss(0, 60)) for _ in BANDS)) for i in range(60)]
    first, second = (
        profiles.cluster_profiles(
            create_df(PROFILE_SCHEMA, rows).repartition(num_partitions)
        )
        for num_partitions in (1, 3)
    )
    assert_converged(first.toPandas(), 4)
    assert collect_sorted_tuples(
        first, "route_id", "cluster_id"
    ) == collect_sorted_tuples(second, "route_id", "cluster_id")


def test_empty_clusters_are_reseeded(monkeypatch):
    monkeypatch.setattr(profiles, "_rough_centres", lambda *_: [(0.0,) * 4, (1e6,) * 4])
    rows = [(f"r{i}", i**2, 0, -i, 0) for i in range(9)]
    assert_converged(
        profiles.cluster_profiles(create_df(PROFILE_SCHEMA, rows)).toPandas(), 4
    )


def test_loss_risk_meets_holdout_auc_and_is_calibrated(spark, city):
    scored = modelling.loss_risk_model(spark, city).toPandas()
    positives = scored["lost"].sum()
    negatives = (~scored["lost"]).sum()
    u_statistic = (
        scored["risk"].rank()[scored["lost"]].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.6

    runs = (
        run_reference_sql(city, "trip_runs")
        .to_pandas()
        .query("status in ('complete', 'lost')")
    )
    train_runs = runs[runs["service_date"] < HOLDOUT_START_DATE]
    assert scored["risk"].mean() == pytest.approx(
        (train_runs["status"] == "lost").mean(), abs=0.02
    )
    assert (
        len(scored)
        == runs["service_date"].between(HOLDOUT_START_DATE, date(2026, 3, 31)).sum()
    )


def test_final_delay_model_beats_constant_offset_baseline(spark, city):
    scored = modelling.final_delay_model(spark, city).toPandas()
    delay_change = scored["final_delay"] - scored["first_delay"]
    mae = (scored["final_delay"] - scored["predicted_delay"]).abs().mean()
    assert mae <= 0.8 * (delay_change - delay_change.median()).abs().mean()


@pytest.mark.parametrize(
    "backtest, forecast, outcome, other_value",
    [
        (forecasts.backtest_loss_risk, "risk", "status", "lost"),
        (forecasts.backtest_final_delay, "predicted_delay", "final_delay", 9999),
    ],
)
def test_forecasts_are_finite_and_do_not_leak_holdout_labels(
    spark, odd_town, backtest, forecast, outcome, other_value
):
    is_holdout = col("service_date") >= HOLDOUT_START_DATE
    route = when(is_holdout & (col("route_id") != "a_1"), "unseen").otherwise(
        col("route_id")
    )
    runs = InputTables(spark, odd_town).runs().withColumn("route_id", route)
    should_alter = (
        is_holdout & (col("status") == "complete") & col("final_delay").isNotNull()
    )
    altered_runs = runs.withColumn(
        outcome, when(should_alter, other_value).otherwise(col(outcome))
    )
    first, second = (
        collect_sorted_tuples(backtest(examples), "trip_id", "service_date", forecast)
        for examples in (runs, altered_runs.repartition(3))
    )
    assert first == second and len(first) > 10
    assert all(isfinite(value) for *_, value in first)


def test_outlier_delay_changes_are_clipped_unless_disabled(spark, tmp_path):
    rows = [
        make_observation("t1", stop, f"2026-03-{day} 08:00", delay=delay)
        for day in (24, 31)
        for stop, delay in ((1, 10), (10, 7210))
    ]
    source = write_tables(
        tmp_path, trip_observations=rows, stop_times=make_stop_times("t1", 10)
    )
    for clip_limit, expected_delay in ((60, 610), (0, 7210)):
        scored = modelling.final_delay_model(spark, source, wildest_gain=clip_limit)
        assert collect_sorted_tuples(scored, "predicted_delay") == [(expected_delay,)]


@pytest.mark.parametrize("jam, wild", [(400, 1500), (2400, 7200), (7200, 86_400)])
def test_detects_injected_disruptions_and_ignores_single_outlier(
    spark, tmp_path, jam, wild
):
    rng, rows = Random(0), []
    starts = [
        at(f"2026-03-{day} {hour:02}:{minute:02}")
        for day in (24, 25, 26, 27, 30, 31)
        for hour in range(8, 16)
        for minute in (0, 10, 20, 30, 40)
    ]
    for start in starts:
        for route in ("r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8"):
            is_congested = route == "r1" and at("2026-03-25 10:00") <= start < at(
                "2026-03-25 12:00"
            )
            is_outlier = (route, start) == ("r2", at("2026-03-26 09:10"))
            in_loss_episode = (start.day, start.hour) == (27, 14) and route != "r8"
            delay = int(rng.gauss(90, 60)) + jam * is_congested + wild * is_outlier
            stops = (1, 2) if in_loss_episode or rng.random() < 0.03 else (1, 10)
            trip = f"{route} {start:%H%M}"
            rows += [
                make_observation(trip, stop, start, route_id=route, delay=delay)
                for stop in stops
            ]
    timetable = [
        stop_time
        for trip in {row["trip_id"] for row in rows}
        for stop_time in make_stop_times(trip, 10)
    ]
    source = write_tables(tmp_path, trip_observations=rows, stop_times=timetable)
    episodes = modelling.disruption_episodes(spark, source)
    affected_routes = [f"r{i}" for i in range(1, 8)]
    assert collect_sorted_tuples(
        episodes, "kind", "scope", "started_at", "ended_at", "routes"
    ) == [
        ("delay", "route", at("2026-03-25 10:00"), at("2026-03-25 12:00"), ["r1"]),
        (
            "loss",
            "network",
            at("2026-03-27 14:00"),
            at("2026-03-27 15:00"),
            affected_routes,
        ),
    ]


def test_episodes_report_overlap_with_feed_outages():
    episodes = [
        (at(start), at(end)) for start, end in (("08:00", "10:00"), ("11:00", "12:00"))
    ]
    outages = [
        (at(start), at(end)) for start, end in (("07:30", "08:10"), ("08:50", "11:00"))
    ]
    labelled = disruptions.with_outages(
        create_df("started_at timestamp, ended_at timestamp", episodes),
        create_df("gap_start timestamp, gap_end timestamp", outages),
    )
    assert collect_sorted_tuples(labelled, "outage_minutes", "during_outage") == [
        (0, False),
        (80, True),
    ]


def test_episodes_are_well_formed_on_edge_case_data(spark, odd_town):
    for episode in collect_rows(modelling.disruption_episodes(spark, odd_town)):
        assert episode["started_at"] < episode["ended_at"] and episode["routes"]
        assert episode["observed"] > episode["normal"]


def test_attributes_each_ghost_cause_from_its_evidence(spark, tmp_path):
    # Trip ID -> (last stop reached, last seen time, vehicle latitude five minutes later).
    trip_ends = {
        "finished": (10, "09:20", None),
        "outage": (3, "11:00", None),
        "drove on": (3, "09:20", 51.02),
        "stood": (3, "09:20", 51.0),
        "turned back": (3, "09:20", None),
        "most of the way": (7, "09:20", None),
        **{f"tunnel {i}": (4, "09:20", None) for i in range(12)},
    }
    rows = []
    positions = [make_position("turned back", "next trip", "09:30")]
    for trip, (stop, lost_at, latitude) in trip_ends.items():
        overrides = {"route_id": trip} if "tunnel" in trip else {}
        rows += [
            make_observation(trip, 1, "09:00", **overrides),
            make_observation(trip, stop, lost_at, **overrides),
        ]
        positions.append(make_position(trip, trip, lost_at))
        positions += [make_position(trip, trip, "09:25", latitude)] if latitude else []
    healthy_trips = {
        f"healthy {n}": at("08:00") + timedelta(minutes=n) for n in (*range(181), 240)
    }
    rows += [
        make_observation(trip, stop, healthy_trips[trip])
        for trip in healthy_trips
        for stop in (1, 3, 7, 10)
    ]
    source = write_tables(
        tmp_path,
        trip_observations=rows,
        vehicle_positions=positions,
        stop_times=[
            stop_time
            for trip in [*trip_ends, *healthy_trips]
            for stop_time in make_stop_times(trip, 10)
        ],
        ghost_bus_candidates=[
            make_ghost_candidate(trip, "09:00", end[1])
            for trip, end in trip_ends.items()
        ],
        bus_stops=[
            {"stop_id": f"s{i}", "stop_lat": 51 + i / 50, "stop_lon": -13}
            for i in range(11)
        ],
    )
    assert collect_as_map(
        flags.ghost_cause_attribution(spark, source), "trip_id", "cause"
    ) == {
        "finished": "false_alarm",
        "outage": "feed_outage",
        "drove on": "failed_tracker",
        "stood": "cancelled_service",
        "turned back": "short_working",
        "most of the way": "short_working",
        **{f"tunnel {i}": "radio_dead_spot" for i in range(12)},
    }


@pytest.mark.parametrize("seed", [0, 1])
def test_distinguishes_causes_with_similar_completion_in_noisy_data(
    spark, tmp_path, seed
):
    tables, labels = generate_tables_with_known_causes(seed)
    attributions = flags.ghost_cause_attribution(
        spark, write_tables(tmp_path, **tables)
    )
    causes = collect_as_map(attributions, "trip_id", "cause")
    for cause in set(labels.values()):
        assert (
            np.mean([causes[trip] == cause for trip in labels if labels[trip] == cause])
            >= 0.6
        )
    assert np.mean([causes[trip] == labels[trip] for trip in labels]) >= 0.8


def test_every_flag_gets_exactly_one_cause_on_edge_case_data(spark, odd_town):
    causes = collect_as_map(
        flags.ghost_cause_attribution(spark, odd_town), "trip_id", "cause"
    )
    outcomes = collect_as_map(
        run_reference_sql(odd_town, "ghost_flag_outcomes"), "trip_id", "outcome"
    )
    assert causes.keys() == outcomes.keys() and all(causes.values())
    assert {causes[trip] for trip in outcomes if outcomes[trip] == "completed"} == {
        "false_alarm"
    }
