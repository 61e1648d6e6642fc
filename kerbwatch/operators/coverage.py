"""Coverage and data quality metrics for the collected observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    countDistinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from kerbwatch.functions.numbers import percent

OPTIONAL_FIELDS = (
    "direction_id",
    "scheduled_arrival_secs",
    "actual_arrival_secs",
    "actual_departure_secs",
    "reported_delay_seconds",
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_null_rates(
    observations: DataFrame, columns: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Return one row per column with its null rate, computed in a single scan."""
    row_count = count("*")
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            row_count.alias("observations"),
            (row_count - count(name)).alias("nulls"),
        )
        for name in columns
    )
    return (
        observations.agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
        .withColumn("null_pct", percent("nulls", "observations"))
    )


def summarize_coverage(observations: DataFrame) -> DataFrame:
    """Count rows, routes, trips and dates per operator, with a grand total as operator ``All``."""
    run_counts = observations.groupBy(
        "operator", "route_id", "trip_id", "service_date"
    ).count()
    # A rollup of an empty DataFrame has no total row, so add a placeholder row with a count of 0.
    placeholder = run_counts.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("count")
    )
    return (
        run_counts.unionByName(placeholder, allowMissingColumns=True)
        .rollup("operator")
        .agg(
            (grouping("operator") == 1).alias("is_total"),
            F.sum("count").alias("observations"),
            countDistinct("route_id").alias("routes"),
            countDistinct("trip_id").alias("trips"),
            countDistinct("service_date").alias("service_days"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
        .filter(col("is_total") | (col("observations") > 0))
        .withColumn("operator", when(col("is_total"), "All").otherwise(col("operator")))
    )


def trip_id_reuse(
    observations: DataFrame, group_cols: Sequence[str] = ("operator", "spine")
) -> DataFrame:
    """Compute the percentage of each group's trip ids observed on more than one service day."""
    return (
        observations.groupBy(*group_cols, "trip_id")
        .agg((F.min("service_date") < F.max("service_date")).alias("reused"))
        .groupBy(*group_cols)
        .agg(count("*").alias("trip_ids"), count_if("reused").alias("reused_ids"))
        .withColumn("reuse_pct", percent("reused_ids", "trip_ids"))
    )


def estimate_distinct_trip_growth(observations: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct trip ids per operator.

    Only one HyperLogLog sketch per operator and day is shuffled, never the ids.
    """
    # The sketch ignores empty strings, which are valid ids here, so add a prefix to count them.
    prefixed_trip_id = concat(lit("#"), "trip_id")
    daily_sketches = observations.groupBy("operator", "service_date").agg(
        count("*").alias("observations"),
        hll_sketch_agg(prefixed_trip_id, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_window = Window.partitionBy("operator").orderBy("service_date")
    return daily_sketches.withColumns(
        {
            "day_trips": hll_sketch_estimate("sketch"),
            "trips_to_date": hll_sketch_estimate(
                hll_union_agg("sketch").over(cumulative_window)
            ),
        }
    ).drop("sketch")
