"""Reports on runs that were lost from the feed, over the full stored history."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.operators import fleet, hotspots, runs
from kerbwatch.settings import DEFAULT_RULE, DEFAULT_STUDY, GhostRule, Study


def trip_runs(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Return one run per trip and day, showing whether it completed or was lost from the feed.

    ``status`` is ``complete`` or ``lost`` if the outcome is known. Otherwise it gives the reason:
    ``unscheduled``, still ``open``, or ``joined_late`` if the run first appeared mid-route.
    """
    return InputTables(spark, source).runs(study, rule).drop("final_delay")


def daily_loss_rate(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the run loss rate per operator, cohort and day, with a rolling seven-day rate.

    Only complete and lost runs are included. A trip id is counted on every day it runs, so
    operators are comparable whether or not they reuse ids.
    """
    return runs.daily_loss_rate(InputTables(spark, source).runs(study, rule))


def ghost_threshold_sensitivity(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Measure the sensitivity of each operator's loss rate to the two ghost rule thresholds.

    Evaluates every combination of five completion thresholds and four maximum first stops. A gap
    between operators that appears in all of them is not an artefact of the thresholds.
    """
    all_runs = InputTables(spark, source).runs(study, rule)
    return runs.compute_threshold_sensitivity(
        all_runs, silent_since=study.as_of - rule.silence
    )


def consecutive_lost_runs(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Find streaks of three or more consecutive lost runs on the same route and direction.

    Such streaks leave passengers stranded. Runs are ordered by first-seen time within each day,
    and any run that was not lost ends a streak.
    """
    return runs.find_lost_streaks(InputTables(spark, source).runs(study, rule))


def stranded_waits(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the passenger wait from each lost run to the next completed run.

    Runs are not split at midnight, and the service day ends at 04:00 UTC.
    """
    return runs.stranded_waits(InputTables(spark, source).whole_runs(study, rule))


def vehicle_loss_rates(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Compare each vehicle's loss rate with its fleet's to identify faulty trackers.

    Runs are not split at midnight.
    """
    inputs = InputTables(spark, source)
    positions = inputs.read("vehicle_positions")
    return fleet.vehicle_loss_rates(inputs.whole_runs(study, rule), positions)


def loss_hotspot_stops(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Return the 50 stops where the most runs were lost, with names and coordinates for mapping."""
    inputs = InputTables(spark, source)
    all_runs = inputs.runs(study, rule)
    return hotspots.rank_hotspot_stops(
        inputs.observations, all_runs, inputs.read("bus_stops")
    )


def loss_zones(
    spark: SparkSession,
    source: str,
    *,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Cluster neighbouring high-loss stops into zones that are likely radio dead spots.

    A high-loss stop has at least twice the network's loss rate. Those within 600 metres of each
    other are linked transitively to form a zone. Returns one row per high-loss stop.
    """
    inputs = InputTables(spark, source)
    losses = hotspots.count_stop_losses(inputs.observations, inputs.runs(study, rule))
    return hotspots.loss_zones(
        hotspots.filter_high_loss_stops(losses), inputs.read("bus_stops")
    )
