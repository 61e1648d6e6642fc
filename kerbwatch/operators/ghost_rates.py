"""Counts and rates of stored ghost flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    sqrt,
    try_divide,
    when,
)

from kerbwatch.functions.numbers import percent, sum_if
from kerbwatch.operators.routes import filter_legacy_cohort

OPERATOR_AND_SPINE = ("operator", "spine")

_NORMAL_QUANTILE_95 = 1.96


def completion_at_loss(
    flags: DataFrame, group_cols: Sequence[str] = OPERATOR_AND_SPINE
) -> DataFrame:
    """Summarize the completion percentage of flagged trips per group."""
    total_stops = col("expected_total_stops")
    completion_pct = when(total_stops > 0, percent("last_stop_sequence", total_stops))
    return flags.groupBy(*group_cols).agg(
        count("*").alias("ghosts"),
        avg(completion_pct).alias("mean_completion_pct"),
        F.min(completion_pct).alias("min_completion_pct"),
        F.max(completion_pct).alias("max_completion_pct"),
    )


def ghosts_per_route(flags: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the flag count and latest loss time for every listed or flagged route."""
    flag_counts = flags.groupBy("route_id").agg(
        count("*").alias("ghosts"), F.max("last_seen").alias("latest_loss")
    )
    routes = catalog.select("route_id", "operator", "spine")
    return routes.join(flag_counts, "route_id", "full").fillna({"ghosts": 0})


def ghost_rate(
    flags: DataFrame,
    observations: DataFrame,
    group_cols: Sequence[str] = OPERATOR_AND_SPINE,
) -> DataFrame:
    """Compute flags as a percentage of distinct observed trip ids for each observed group."""
    counts = _count_trips_and_ghosts(flags, observations, group_cols).filter(
        col("trip_ids") > 0
    )
    return counts.withColumn("ghost_pct", percent("ghosts", "trip_ids"))


def compute_ghost_rate_ratio(
    flags: DataFrame, observations: DataFrame, subject_operator: str, base_operator: str
) -> DataFrame:
    """Return one row with the subject-to-base ghost rate ratio on legacy routes and its 95% CI.

    The confidence interval is the standard one for a risk ratio, symmetric on the log scale.
    """
    counts = _count_trips_and_ghosts(
        filter_legacy_cohort(flags), filter_legacy_cohort(observations), ["operator"]
    )
    totals = counts.agg(
        *(
            sum_if(col("operator") == operator, col(column)).alias(f"{group}_{metric}")
            for group, operator in (
                ("subject", subject_operator),
                ("base", base_operator),
            )
            for metric, column in (("trips", "trip_ids"), ("ghosts", "ghosts"))
        )
    )
    rates, variances = {}, {}
    for group in ("subject", "base"):
        trips_col = f"{group}_trips"
        ghosts_col = f"{group}_ghosts"
        rates[group] = try_divide(ghosts_col, trips_col)
        variances[group] = try_divide(lit(1), ghosts_col) - try_divide(
            lit(1), trips_col
        )
    ratio = try_divide(rates["subject"], rates["base"])
    variance = variances["subject"] + variances["base"]
    error_factor = when(variance >= 0, exp(_NORMAL_QUANTILE_95 * sqrt(variance)))
    return totals.withColumns(
        {
            "rate_ratio": ratio,
            "ratio_low": ratio / error_factor,
            "ratio_high": ratio * error_factor,
        }
    )


def _count_trips_and_ghosts(
    flags: DataFrame, observations: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    trips = (
        observations.select(*group_cols, "trip_id")
        .distinct()
        .select(*group_cols, lit(False).alias("flag"))
    )
    return (
        trips.union(flags.select(*group_cols, lit(True)))
        .groupBy(*group_cols)
        .agg(count_if(~col("flag")).alias("trip_ids"), count_if("flag").alias("ghosts"))
    )
