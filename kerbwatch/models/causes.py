"""Attribute a likely cause to each flagged trip's disappearance from the feed.

There are no ground-truth labels to train a model on. Instead, each flag is checked against a list
of rules, strongest evidence first, and the first match supplies the cause, the supporting evidence
and a confidence level.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    countDistinct,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    nullifzero,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kerbwatch.functions.clock import (
    to_utc,
    to_micros,
    micros_between,
    period_of,
    add_duration,
)
from kerbwatch.functions.geo import (
    grid_cells_within_radius,
    grid_cell,
    is_valid_location,
    point_from_columns,
)
from kerbwatch.functions.numbers import completion_ratio, binomial_deviance_residual
from kerbwatch.operators.flag_audit import classify_flag_outcomes, get_vehicle_evidence
from kerbwatch.operators.fleet import vehicle_loss_rates
from kerbwatch.operators.hotspots import HOTSPOT_RATE_FACTOR, count_stop_losses
from kerbwatch.operators.outages import find_collector_outages, join_upcoming_outages
from kerbwatch.operators.runs import RUN_KEY, is_lost, whole_runs
from kerbwatch.scale.joins import range_join
from kerbwatch.scale.keys import aggregate_by, filter_new_keys, window_by
from kerbwatch.scale.sizing import broadcast_if_small
from kerbwatch.session import checkpoint, side_by_side
from kerbwatch.settings import DEFAULT_RULE, GhostRule

DEAD_SPOT_METRES = 200
INTERRUPTION = timedelta(minutes=10)
TURNAROUND_WINDOW = timedelta(minutes=20)
SHORT_WORKING_SHARE = 0.5

# Minimum case count and score (standard errors above the baseline) for a pattern to be significant.
MIN_PATTERN_CASES = 3
MIN_PATTERN_SCORE = 3


def attribute_causes(
    flags: DataFrame,
    observations: DataFrame,
    positions: DataFrame,
    stop_counts: DataFrame,
    bus_stops: DataFrame,
    as_of: datetime,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per flag with its ``cause``, supporting ``evidence`` and ``confidence``."""
    runs, outages = side_by_side(
        flags.sparkSession,
        lambda: checkpoint(whole_runs(observations, stop_counts, as_of, rule)),
        lambda: checkpoint(find_collector_outages(observations)),
    )
    trip_ends, location_evidence = side_by_side(
        flags.sparkSession,
        lambda: _with_vehicle_evidence(
            classify_flag_outcomes(flags, observations, rule), positions
        ),
        lambda: _get_location_evidence(observations, runs, outages, bus_stops, rule),
    )
    latest_stop_counts = stop_counts.groupBy("trip_id").agg(
        max_by("total_stops", "edition").alias("stops_now")
    )
    trip_outages = join_upcoming_outages(trip_ends, "lost_at", outages)
    operator_moving_rates = (
        trip_ends.filter(col("outcome") != "completed")
        .groupBy("operator")
        .agg(avg((col("verdict") == "moving").cast("int")).alias("usually_moving"))
    )
    evidence = (
        trip_ends.join(latest_stop_counts, "trip_id", "left")
        .join(trip_outages.select("trip_id", "gap_start"), "trip_id", "left")
        .withColumnRenamed("final_stop_id", "stop_id")
        .join(location_evidence, "stop_id", "left")
        .join(
            find_short_turn_stops(observations, runs), ["route_id", "stop_id"], "left"
        )
        .join(find_faulty_vehicles(runs, positions), ["operator", "vehicle_id"], "left")
        .join(operator_moving_rates, "operator", "left")
    )
    last_sequence = coalesce("final_sequence", "last_stop_sequence")
    completion = completion_ratio(
        last_sequence, coalesce("stops_now", "expected_total_stops")
    )
    return evidence.withColumn(
        "answer", _first_matching_cause(completion, as_of, rule)
    ).select(
        "trip_id",
        "route_id",
        "operator",
        "answer.*",
        "lost_at",
        col("stop_id").alias("last_stop_id"),
        (100 * completion).alias("completion_pct"),
        "moved_metres",
    )


def find_dead_spots(
    losses: DataFrame, bus_stops: DataFrame, radius_metres: float = DEAD_SPOT_METRES
) -> DataFrame:
    """Return stops in areas with a loss rate significantly above the baseline, with ``spot_score``.

    A single stop has too few losses for a reliable estimate, so counts are pooled over nearby
    grid cells.
    """
    stop_location = point_from_columns("stop_lat", "stop_lon")
    losses = checkpoint(losses)
    (baseline_rate,) = (
        losses.agg(try_divide(F.sum("lost_runs"), F.sum("runs"))).fillna(0).first()
    )
    stops = losses.join(bus_stops.filter(is_valid_location(stop_location)), "stop_id")
    sum_exprs = [F.sum(name).alias(name) for name in ("lost_runs", "runs")]
    cell_totals = stops.groupBy(
        grid_cell(stop_location, radius_metres).alias("cell")
    ).agg(*sum_exprs)
    n_lost, n_runs = col("lost_runs"), col("runs")
    return (
        stops.select(
            "stop_id",
            explode(
                grid_cells_within_radius(stop_location, radius_metres, radius_metres)
            ).alias("cell"),
        )
        .join(cell_totals, "cell")
        .groupBy("stop_id")
        .agg(*sum_exprs)
        .filter(
            n_lost
            >= greatest(
                HOTSPOT_RATE_FACTOR * baseline_rate * n_runs, lit(MIN_PATTERN_CASES)
            )
        )
        .select(
            "stop_id",
            binomial_deviance_residual(n_lost, n_runs, lit(baseline_rate)).alias(
                "spot_score"
            ),
        )
        .filter(col("spot_score") >= MIN_PATTERN_SCORE)
    )


def find_interruptions(
    observations: DataFrame, outages: DataFrame, rule: GhostRule = DEFAULT_RULE
) -> DataFrame:
    """Return the last ``stop_id`` before each temporary gap in which a trip reported no new stops.

    Gaps explained by a collector outage are excluded.
    """
    bucketed_observations = observations.filter(col("trip_id") != "").withColumn(
        "slot", period_of("first_seen_at", INTERRUPTION)
    )
    time_buckets = aggregate_by(
        bucketed_observations,
        ["trip_id", "slot"],
        F.min("first_seen_at").alias("opened"),
        F.max(struct("first_seen_at", "stop_sequence", "stop_id")).alias("newest"),
    )
    resumed_at = lead("opened").over(window_by("trip_id").orderBy("slot"))
    gaps = checkpoint(
        time_buckets.withColumn(
            "pause", micros_between("newest.first_seen_at", resumed_at)
        )
        .filter(col("pause").between(to_micros(INTERRUPTION), to_micros(rule.lookback)))
        .select("trip_id", "newest.first_seen_at", "newest.stop_id")
    )
    outage_gaps = join_upcoming_outages(
        gaps, "first_seen_at", outages, lead=INTERRUPTION
    )
    return filter_new_keys(gaps, outage_gaps, ["trip_id", "first_seen_at"])


def find_short_turn_stops(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """Return stops where a route's runs repeatedly end early, with ``turn_score``.

    The loss rate must be significantly higher than both at the route's other stops and for other
    routes at the same stop, since a dead spot would affect those routes too.
    """
    route_stop_key = ["route_id", "stop_id"]
    valid_observations = observations.filter(
        (col("trip_id") != "") & (col("stop_id") != "")
    )
    run_counts = valid_observations.groupBy(*route_stop_key).agg(
        countDistinct(*RUN_KEY).alias("runs")
    )
    lost_runs = runs.filter(is_lost()).withColumnRenamed("last_stop_id", "stop_id")
    loss_counts = lost_runs.groupBy(*route_stop_key).count()
    n_lost = zeroifnull("count")
    n_runs = col("runs")

    def leave_one_out_rate(partition_key: str) -> Column:
        other_lost, other_runs = (
            F.sum(n).over(Window.partitionBy(partition_key)) - n
            for n in (n_lost, n_runs)
        )
        return try_divide(other_lost + 0.5, nullifzero(other_runs) + 1)

    baseline_rate = least(greatest(*map(leave_one_out_rate, route_stop_key)), lit(0.99))
    return (
        run_counts.join(loss_counts, route_stop_key, "left")
        .withColumn(
            "turn_score",
            binomial_deviance_residual(n_lost, greatest(n_runs, n_lost), baseline_rate),
        )
        .filter(
            (n_lost >= MIN_PATTERN_CASES) & (col("turn_score") >= MIN_PATTERN_SCORE)
        )
        .select(*route_stop_key, "turn_score")
    )


def find_faulty_vehicles(runs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return vehicles whose loss rate is significantly above their fleet's, with ``fault_score``."""
    return (
        vehicle_loss_rates(runs, positions)
        .filter(
            (col("lost_runs") >= MIN_PATTERN_CASES)
            & (col("score") >= MIN_PATTERN_SCORE)
        )
        .select("operator", "vehicle_id", col("score").alias("fault_score"))
    )


def _get_location_evidence(
    observations: DataFrame,
    runs: DataFrame,
    outages: DataFrame,
    bus_stops: DataFrame,
    rule: GhostRule,
) -> DataFrame:
    """Return stops near which runs are often lost (``spot_score``) or interrupted (``return_score``)."""
    losses = checkpoint(count_stop_losses(observations, runs))
    interruption_counts = (
        find_interruptions(observations, outages, rule).groupBy("stop_id").count()
    )
    temporary_losses = losses.join(interruption_counts, "stop_id", "left").withColumn(
        "lost_runs", zeroifnull("count")
    )
    interruption_spots = find_dead_spots(temporary_losses, bus_stops).withColumnRenamed(
        "spot_score", "return_score"
    )
    return find_dead_spots(losses, bus_stops).join(
        interruption_spots, "stop_id", "full"
    )


def _with_vehicle_evidence(outcomes: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each trip's actual last-seen time (``lost_at``) and its vehicle's subsequent activity."""
    trip_ends = checkpoint(
        outcomes.withColumn("lost_at", greatest("final_seen", "last_seen"))
    )
    vehicles = checkpoint(
        get_vehicle_evidence(
            trip_ends.select("trip_id", col("lost_at").alias("last_seen")), positions
        )
    )
    assignments = positions.filter(
        (col("vehicle_id") != "") & (col("trip_id") != "")
    ).select("vehicle_id", "collected_at", col("trip_id").alias("next_trip"))
    turnaround_bounds = col("anchor_at"), add_duration("anchor_at", TURNAROUND_WINDOW)
    anchors = broadcast_if_small(vehicles.select("trip_id", "vehicle_id", "anchor_at"))
    reassignments = (
        range_join(
            assignments,
            col("collected_at"),
            anchors,
            *turnaround_bounds,
            ["vehicle_id"],
            TURNAROUND_WINDOW
        )
        .groupBy("trip_id")
        .agg(
            (max_by("next_trip", "collected_at") != col("trip_id")).alias("reassigned")
        )
    )
    evidence = vehicles.select("trip_id", "vehicle_id", "verdict", "moved_metres")
    return trip_ends.join(evidence, "trip_id", "left").join(
        reassignments, "trip_id", "left"
    )


def _first_matching_cause(
    completion: Column, as_of: datetime, rule: GhostRule
) -> Column:
    verdict = col("verdict")
    is_not_null = isnotnull
    is_completed = (col("outcome") == "completed") | (completion >= rule.threshold)
    is_still_listed = col("lost_at") >= to_utc(as_of) - rule.silence
    is_presumed_moving = verdict.isNull() & (col("usually_moving") > 0.5)
    cause_rules = [
        (is_completed, "false_alarm", "high", "the trip went on to finish"),
        (
            is_still_listed,
            "false_alarm",
            "medium",
            "the trip was still listed when the history ends",
        ),
        (
            is_not_null("gap_start"),
            "feed_outage",
            "high",
            "all polls stopped with the trip",
        ),
        (col("reassigned"), "short_working", "high", "the bus took up another trip"),
        (
            verdict == "moving",
            "failed_tracker",
            "high",
            "the bus drove on without predictions",
        ),
        (
            verdict == "standing",
            "cancelled_service",
            "medium",
            "the bus stayed where it was",
        ),
        (
            col("outcome") == "resumed",
            "radio_dead_spot",
            "medium",
            "it came back for a while",
        ),
        (
            is_not_null("return_score"),
            "radio_dead_spot",
            "medium",
            "runs fall silent here and return",
        ),
        (
            is_not_null("turn_score"),
            "short_working",
            "medium",
            "this route's runs often end here",
        ),
        (
            is_not_null("fault_score"),
            "failed_tracker",
            "medium",
            "this bus often drops out",
        ),
        (
            is_not_null("spot_score"),
            "radio_dead_spot",
            "medium",
            "many runs vanish here",
        ),
        (
            completion >= SHORT_WORKING_SHARE,
            "short_working",
            "low",
            "it ended after most of its route",
        ),
        (
            is_presumed_moving,
            "failed_tracker",
            "low",
            "no positions; this operator's ghosts mostly drive on",
        ),
        (
            verdict == "dark",
            "cancelled_service",
            "medium",
            "both feeds ended early in the route",
        ),
        (
            lit(True),
            "cancelled_service",
            "low",
            "no positions; it ended early in the route",
        ),
    ]
    field_names = ("cause", "confidence", "evidence")
    candidates = (
        when(
            condition,
            struct(
                *(
                    lit(value).alias(name)
                    for name, value in zip(field_names, field_values)
                )
            ),
        )
        for condition, *field_values in cause_rules
    )
    return coalesce(*candidates)
