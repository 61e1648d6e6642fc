"""Summary tables published by the audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, try_divide, zeroifnull

from kerbwatch.functions.clock import is_weekday, utc_date
from kerbwatch.operators.delays import DELAY_COLUMN, compute_delay_by_period
from kerbwatch.operators.ghost_rates import completion_at_loss, ghost_rate
from kerbwatch.operators.routes import filter_legacy_cohort, with_route_labels
from kerbwatch.settings import DEFAULT_STUDY, Study


def build_route_days(
    observations: DataFrame, flags: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate trips, delays and ghost flags per route and day, keeping sums for later rollups."""
    return enrich_route_days(
        aggregate_observed_route_days(observations), flags, catalog
    )


def aggregate_observed_route_days(observations: DataFrame) -> DataFrame:
    """Compute the observation-based metrics for :func:`build_route_days`."""
    return observations.groupBy("route_id", "service_date").agg(
        count("*").alias("observations"),
        countDistinct("trip_id").alias("trips"),
        count(DELAY_COLUMN).alias("delays"),
        F.sum(DELAY_COLUMN).alias("delay_seconds"),
    )


def enrich_route_days(
    observed_route_days: DataFrame,
    flags: DataFrame,
    catalog: DataFrame,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Add route labels and ghost counts to the output of :func:`aggregate_observed_route_days`.

    Position counts are also added if ``positions`` is provided.
    """
    count_sources = {"ghosts": (flags, "last_seen")}
    if positions is not None:
        count_sources["positions"] = (positions, "collected_at")
    route_days = observed_route_days
    for name, (df, timestamp_col) in count_sources.items():
        by_day = df.groupBy("route_id", utc_date(timestamp_col).alias("service_date"))
        route_days = route_days.join(
            by_day.agg(count("*").alias(name)), ["route_id", "service_date"], "full"
        )
    return with_route_labels(route_days.fillna(0), catalog, keep_unlisted=True).select(
        "route_id",
        "service_date",
        "operator",
        "spine",
        "observations",
        "trips",
        "delays",
        "delay_seconds",
        (try_divide("delay_seconds", "delays") / 60).alias("mean_minutes"),
        *count_sources,
    )


def operator_findings(
    observations: DataFrame, flags: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize volume, weekday rush-hour delays and ghost metrics for each observed operator."""
    group_cols = ["operator"]
    volume = observations.groupBy(*group_cols).agg(
        count("*").alias("observations"), countDistinct("trip_id").alias("trips")
    )
    rush_delays = compute_delay_by_period(
        observations.filter(is_weekday("service_date")), study, group_cols
    )
    legacy_rates = ghost_rate(
        filter_legacy_cohort(flags), filter_legacy_cohort(observations), group_cols
    )
    return (
        volume.join(rush_delays, group_cols, "left")
        .join(completion_at_loss(flags, group_cols), group_cols, "left")
        .join(legacy_rates.select(*group_cols, "ghost_pct"), group_cols, "left")
        .select(
            *volume.columns,
            "morning_minutes",
            "evening_minutes",
            zeroifnull("ghosts").alias("ghosts"),
            col("mean_completion_pct").alias("completion_pct"),
            col("ghost_pct").alias("legacy_ghost_pct"),
        )
    )
