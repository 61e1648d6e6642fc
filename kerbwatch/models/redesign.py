"""Compare redesigned routes with legacy routes of the same operator in the same hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from kerbwatch.functions.clock import HOUR, period_of
from kerbwatch.functions.numbers import percent
from kerbwatch.operators.delays import DELAY_COLUMN
from kerbwatch.operators.runs import filter_decided_runs, is_lost, whole_runs
from kerbwatch.settings import (
    LEGACY_SPINE,
    DEFAULT_RULE,
    DEFAULT_STUDY,
    GhostRule,
    Study,
)

# Clustered standard errors are unreliable with fewer routes than this.
MIN_ROUTES = 10

_EPSILON = 1e-9


def compute_run_metrics(
    observations: DataFrame,
    counts: DataFrame,
    study: Study = DEFAULT_STUDY,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Return ``lost_pct`` and, where defined, ``on_time_pct`` per decided run, in long format."""
    delay = col(DELAY_COLUMN)
    count_conditions = {
        "delays": delay.isNotNull(),
        "on_time": delay.between(*study.on_time),
    }
    measures = {
        "lost_pct": 100.0 * is_lost().cast("int"),
        "on_time_pct": percent("on_time", "delays"),
    }
    return (
        filter_decided_runs(
            whole_runs(observations, counts, study.as_of, rule, **count_conditions)
        )
        .withColumns(measures)
        .unpivot(
            ["operator", "route_id", "spine", "first_seen"],
            [*measures],
            "measure",
            "value",
        )
        .dropna(subset="value")
    )


def redesign_effect(samples: DataFrame) -> DataFrame:
    """Estimate the redesign effect per operator and measure, using OLS with hour fixed effects.

    Demeaning by hour leaves one regressor, so the coefficient and its standard error, clustered
    by route, are ratios of sums. Window functions run over only one row per route and hour.
    """
    model_key = ["operator", "measure"]
    n = col("runs")
    redesigned = col("redesigned")
    route_hours = samples.groupBy(
        *model_key,
        "route_id",
        period_of("first_seen", HOUR).alias("hour"),
        (col("spine") != LEGACY_SPINE).cast("long").alias("redesigned"),
    ).agg(count("*").alias("runs"), F.sum("value").alias("total"))

    def hourly_mean(total: Column) -> Column:
        hour_window = Window.partitionBy(*model_key, "hour")
        return F.sum(total).over(hour_window) / F.sum(n).over(hour_window)

    demeaned_treatment = redesigned - hourly_mean(n * redesigned)
    demeaned_total = col("total") - n * hourly_mean(col("total"))
    terms = {
        "redesigned_runs": n * redesigned,
        "xx": n * demeaned_treatment**2,
        "xy": demeaned_treatment * demeaned_total,
    }
    route_stats = (
        route_hours.withColumns(terms)
        .groupBy(*model_key, "route_id")
        .agg(*(F.sum(name).alias(name) for name in ("runs", *terms)))
    )
    slope = try_divide(
        *(F.sum(name).over(Window.partitionBy(*model_key)) for name in ("xy", "xx"))
    )
    cluster_score = col("xy") - col("slope") * col("xx")
    std_error = try_divide(sqrt(F.sum(cluster_score**2)), F.sum("xx"))
    return (
        route_stats.withColumn("slope", slope)
        .groupBy(*model_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("runs", "redesigned_runs")),
            count("*").alias("routes"),
            _zero_if_negligible(F.max("slope")).alias("effect"),
            when(count("*") >= MIN_ROUTES, _zero_if_negligible(std_error)).alias(
                "std_error"
            ),
        )
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
