"""Test the physical plan properties that jobs need to run at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from kerbwatch.inputs import InputTables
from kerbwatch.jobs import discover_jobs
from kerbwatch.operators.observations import trip_observations
from kerbwatch.operators.revisions import prediction_drift
from kerbwatch.operators.sightings import sightings
from tests.support import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture
def whole_plans(spark, monkeypatch) -> None:
    """Disable checkpointing so that physical plans show the full lineage."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = (node for node in plan.split("\n\n") if f"{table}.parquet" in node)
    return scan


def test_sightings_avoid_shuffle_and_filter_routes_before_explode(spark, small_town):
    inputs = InputTables(spark, small_town)
    plan_nodes = nodes(
        get_physical_plan(sightings(inputs.read("feed_entities"), inputs.catalog))
    )
    assert "Exchange" not in plan_nodes
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Generate")


def test_sightings_are_partially_aggregated_before_single_shuffle(spark, small_town):
    inputs = InputTables(spark, small_town)
    plan_nodes = nodes(
        get_physical_plan(
            trip_observations(inputs.read("feed_entities"), inputs.catalog)
        )
    )
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_service_date_repair_shuffles_once_before_sorting(
    spark, small_town, monkeypatch
):
    plans = []

    def spy_write(df):
        plans.append(get_physical_plan(df))
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    JOBS["service_date_repair"](spark, small_town)
    (plan_nodes,) = map(nodes, plans)
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes.index("Exchange") < plan_nodes.index("Sort")


def test_prediction_drift_shuffles_and_sorts_once_before_first_window(
    spark, small_town
):
    inputs = InputTables(spark, small_town)
    drift = prediction_drift(sightings(inputs.read("feed_entities"), inputs.catalog))
    plan_nodes = nodes(get_physical_plan(drift))
    pre_window_nodes = plan_nodes[: plan_nodes.index("Window")]
    assert [node for node in pre_window_nodes if node in ("Exchange", "Sort")] == [
        "Exchange",
        "Sort",
    ]


@pytest.mark.parametrize("name", ["redesign_effect", "trip_runs"])
def test_observations_are_aggregated_into_runs_before_any_sort(spark, small_town, name):
    plan_nodes = nodes(get_physical_plan(JOBS[name](spark, small_town)))
    assert (
        plan_nodes.index("HashAggregate")
        < plan_nodes.index("Exchange")
        < plan_nodes.index("Sort")
    )


def test_stranded_waits_never_sorts_raw_observations(spark, small_town, monkeypatch):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    JOBS["stranded_waits"](spark, small_town)
    observation_plans = [
        nodes(plan) for plan in plans if "trip_observations.parquet" in plan
    ]
    assert observation_plans
    for plan_nodes in observation_plans:
        pre_shuffle_nodes = plan_nodes[: plan_nodes.index("Exchange")]
        assert (
            pre_shuffle_nodes[-1] == "HashAggregate" and "Sort" not in pre_shuffle_nodes
        )


def test_sweep_pushes_down_predicates_and_prunes_columns(spark, small_town):
    plan = get_physical_plan(JOBS["ghost_candidates"](spark, small_town))
    scan = find_table_scan(plan, "trip_observations")
    for predicate in (
        "EqualTo(service_date",
        "GreaterThan(first_seen_at",
        "LessThan(last_seen_at",
    ):
        assert predicate in scan
    assert "reported_delay_seconds" not in scan
    assert "arrival_time" not in find_table_scan(plan, "stop_times")


@pytest.mark.parametrize(
    "name", ["feed_outages", "feed_quality_report", "unlisted_routes"]
)
def test_feed_reports_prune_nested_arrival_fields(spark, small_town, name, whole_plans):
    schemas = re.findall(
        r"ReadSchema: (.*trip_update.*)",
        get_physical_plan(JOBS[name](spark, small_town)),
    )
    assert schemas and not any("arrival" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "arrivals_from_positions",
        "consecutive_lost_runs",
        "disruption_episodes",
        "ghost_cause_attribution",
        "ghost_flag_outcomes",
        "ghost_vehicle_evidence",
        "ghosts_in_outages",
        "measured_excess_wait",
        "measured_lost_km",
        "prediction_drift",
        "rotated_trip_ids",
        "route_catalog",
        "stranded_waits",
        "timetable_delay_check",
        "vehicle_loss_rates",
    ],
)
def test_jobs_use_equi_joins_and_no_python_udfs(spark, small_town, name, whole_plans):
    node_names = " ".join(nodes(get_physical_plan(JOBS[name](spark, small_town))))
    assert "Join" in node_names
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", node_names)
