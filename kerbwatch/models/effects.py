"""Two-way fixed-effects model that separates a route's delay from time-of-day effects.

The model is delay = route + slot, fitted by least squares, where a slot is a local hour on a weekday
or at the weekend. Eliminating the route terms from the normal equations leaves a system of 48
unknowns regardless of data size. Spark aggregates that system, and the driver solves it.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from kerbwatch.functions.clock import is_weekday, local_hour
from kerbwatch.operators.delays import DELAY_COLUMN, filter_reported_delays
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_STUDY, Study

NUM_SLOTS = 48


def fit_route_hour_effects(
    observations: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each route's raw mean delay and its mean adjusted for slot effects, in seconds."""
    day_type = when(is_weekday("service_date"), 0).otherwise(1)
    slot = 24 * day_type + local_hour("first_seen_at", study.zone)
    route_stats = checkpoint(
        filter_reported_delays(observations)
        .groupBy("route_id", slot.alias("slot"))
        .agg(count("*").alias("rows"), F.sum(DELAY_COLUMN).alias("seconds"))
        .groupBy("route_id")
        .agg(
            F.sum("rows").alias("delays"),
            (F.sum("seconds") / F.sum("rows")).alias("raw_mean"),
            sort_array(collect_list(struct("slot", "rows", "seconds"))).alias("cells"),
        )
    )
    slot_effects = lit(_solve_slot_effects(*_build_normal_equations(route_stats)))
    total_slot_effect = aggregate(
        "cells", lit(0.0), lambda acc, cell: acc + cell.rows * slot_effects[cell.slot]
    )
    adjusted_mean = col("raw_mean") - total_slot_effect / col("delays")
    return route_stats.select(
        "route_id", "delays", "raw_mean", adjusted_mean.alias("adjusted_mean")
    )


def _build_normal_equations(route_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot adjacency matrix, weighted by shared routes, and route-demeaned slot totals."""
    demeaned_delay = col("seconds") - col("rows") * col("raw_mean")
    entries = (
        route_stats.select("*", inline("cells"))
        .withColumn("other", explode("cells"))
        .groupBy("slot", col("other.slot").alias("other_slot"))
        .agg(
            F.sum(col("rows") * (col("other.rows") / col("delays"))),
            F.sum(when(col("slot") == col("other.slot"), demeaned_delay).otherwise(0)),
        )
    )
    adjacency = np.zeros((NUM_SLOTS, NUM_SLOTS))
    excess_delay = np.zeros(NUM_SLOTS)
    for slot, other_slot, weight, seconds in entries.collect():
        adjacency[slot, other_slot] = weight
        excess_delay[slot] += seconds
    return adjacency, excess_delay


def _solve_slot_effects(adjacency: np.ndarray, excess_delay: np.ndarray) -> np.ndarray:
    """Solve each connected component of slots, constraining its row-weighted mean effect to 0."""
    row_counts = adjacency.sum(axis=1)
    reachability = np.linalg.matrix_power(adjacency > 0, NUM_SLOTS)
    effects = np.zeros(NUM_SLOTS)
    for component in np.unique(reachability[row_counts > 0], axis=0):
        weights = row_counts[component]
        laplacian = np.diag(weights) - adjacency[np.ix_(component, component)]
        centring = np.outer(weights, weights) / weights.sum()
        effects[component] = np.linalg.solve(
            laplacian + centring, excess_delay[component]
        )
    return effects
