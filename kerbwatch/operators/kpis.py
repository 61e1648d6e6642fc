"""Reconcile published KPIs, attribute them to operators and compare them with measured values.

Rollout phases share a column with a control group and several totals, so an unfiltered sum
would double count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    equal_null,
    explode,
    lag,
    sort_array,
    when,
)

from kerbwatch.functions.numbers import PERCENT_TYPE, pct_change, pct_of_target, percent
from kerbwatch.operators.delays import DELAY_COLUMN, is_on_time
from kerbwatch.operators.kpi_lines import KPI_KEY
from kerbwatch.scale.sizing import lookup
from kerbwatch.settings import (
    DEFAULT_KPI_LABELS,
    DEFAULT_STUDY,
    UNKNOWN_OPERATOR,
    KpiLabels,
    Study,
)

BASELINE_COLUMN = "value_2019_baseline"
CURRENT_COLUMN = "value_current"

_SUM_TYPE = "decimal(20,2)"


def reconcile_percentages(
    kpis: DataFrame, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Check each published percentage against one computed from its baseline and current values."""
    is_target = col("nrd_phase") == labels.target_phase
    values = col(BASELINE_COLUMN), col(CURRENT_COLUMN)
    computed_pct = when(is_target, pct_of_target(*values)).otherwise(
        pct_change(*values)
    )
    return kpis.select(
        *KPI_KEY,
        when(is_target, "target").otherwise("change").alias("formula"),
        col("pct_change").alias("published_pct"),
        computed_pct.alias("computed_pct"),
    ).withColumn("agrees", equal_null("published_pct", "computed_pct"))


def kpi_combined(kpis: DataFrame, labels: KpiLabels = DEFAULT_KPI_LABELS) -> DataFrame:
    """Sum each additive metric across phases per report and compare it with the published total."""
    values = {"baseline": col(BASELINE_COLUMN), "current": col(CURRENT_COLUMN)}
    is_phase = _is_phase(labels)
    is_total = col("nrd_phase") == labels.combined_phase
    sums = {name: F.sum(when(is_phase, value)) for name, value in values.items()}
    published = {name: F.max(when(is_total, value)) for name, value in values.items()}
    differences = {
        name: (sums[name] - published[name]).cast(_SUM_TYPE) for name in values
    }
    return (
        kpis.filter(col("metric").isin(*labels.additive_metrics))
        .groupBy("report_date", "metric")
        .agg(
            count_if(is_phase).alias("phases"),
            *(sums[name].alias(f"{name}_sum") for name in values),
            *(published[name].alias(f"published_{name}") for name in values),
            *(differences[name].alias(f"{name}_diff") for name in values),
        )
        .filter(col("phases") > 0)
    )


def kpi_cohort_growth(
    kpis: DataFrame, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Compare passenger growth on redesigned and unchanged routes for each report."""

    def growth_pct(phase: str) -> Column:
        change = pct_change(col(BASELINE_COLUMN), col(CURRENT_COLUMN))
        return F.max(when(col("nrd_phase") == phase, change))

    growth_diff = col("redesigned_pct") - col("unchanged_pct")
    return (
        kpis.filter(col("metric") == labels.boardings_metric)
        .filter(col("nrd_phase").isin(labels.combined_phase, labels.control_phase))
        .groupBy("report_date", "report_month")
        .agg(
            growth_pct(labels.combined_phase).alias("redesigned_pct"),
            growth_pct(labels.control_phase).alias("unchanged_pct"),
        )
        .withColumn("lead_points", growth_diff.cast(PERCENT_TYPE))
    )


def kpis_by_operator(
    kpis: DataFrame, phase_map: DataFrame, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Join the KPIs of each rollout phase to the operator that runs it."""
    return (
        kpis.filter(_is_phase(labels))
        .join(phase_map.select("nrd_phase", "operator"), "nrd_phase", "left")
        .fillna({"operator": UNKNOWN_OPERATOR})
        .select(
            *KPI_KEY,
            "operator",
            "report_month",
            BASELINE_COLUMN,
            CURRENT_COLUMN,
            "pct_change",
        )
    )


def kpi_direction(
    operator_kpis: DataFrame, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Count the phases that improved or worsened per report, operator and metric.

    Expects the output of :func:`kpis_by_operator`.
    """
    polarity = when(col("metric").isin(*labels.lower_is_better), -1).otherwise(1)
    improvement = (col(CURRENT_COLUMN) - col(BASELINE_COLUMN)) * polarity
    return operator_kpis.groupBy("report_date", "operator", "metric").agg(
        count_if(improvement > 0).alias("improved"),
        count_if(improvement < 0).alias("worsened"),
        count_if(improvement == 0).alias("unchanged"),
        count_if(improvement.isNull()).alias("unrated"),
        bool_and(improvement > 0).alias("all_improved"),
        sort_array(collect_list(when(improvement < 0, col("nrd_phase")))).alias(
            "worsened_phases"
        ),
    )


def compute_report_trend(kpis: DataFrame) -> DataFrame:
    """Compare each KPI with its value in the most recent earlier report that includes it."""
    report_window = Window.partitionBy("nrd_phase", "metric").orderBy("report_month")
    return kpis.select(
        "nrd_phase",
        "metric",
        "report_month",
        CURRENT_COLUMN,
        lag("report_month").over(report_window).alias("previous_month"),
        (col(CURRENT_COLUMN) - lag(CURRENT_COLUMN).over(report_window)).alias(
            "current_change"
        ),
        (col(BASELINE_COLUMN) != lag(BASELINE_COLUMN).over(report_window)).alias(
            "baseline_restated"
        ),
    )


def published_vs_measured(
    kpis: DataFrame,
    phase_map: DataFrame,
    observations: DataFrame,
    flags: DataFrame,
    labels: KpiLabels = DEFAULT_KPI_LABELS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare each phase's KPIs in the latest report with the values measured on its spines."""

    def published_value(metric: str) -> Column:
        return F.max(when(col("metric") == metric, col(CURRENT_COLUMN)))

    latest_kpis = kpis.filter(
        col("report_month") == kpis.agg(F.max("report_month")).scalar()
    )
    published = (
        kpis_by_operator(latest_kpis, phase_map, labels)
        .groupBy("nrd_phase", "operator", "report_month")
        .agg(
            published_value(labels.on_time_metric).alias("published_on_time_pct"),
            published_value(labels.km_lost_metric).alias("published_km_lost_pct"),
        )
    )
    spine = explode(array_distinct("spines"))
    phase_spines = lookup(phase_map.select("nrd_phase", spine.alias("spine")))
    measured = (
        observations.join(phase_spines, "spine")
        .groupBy("nrd_phase")
        .agg(
            countDistinct("trip_id").alias("trips"),
            (avg(DELAY_COLUMN) / 60).alias("mean_delay_minutes"),
            percent(count_if(is_on_time(study)), count(DELAY_COLUMN)).alias(
                "measured_on_time_pct"
            ),
        )
    )
    ghost_counts = (
        flags.join(phase_spines, "spine")
        .groupBy("nrd_phase")
        .agg(count("*").alias("ghosts"))
    )
    return (
        published.join(measured, "nrd_phase", "left")
        .join(ghost_counts, "nrd_phase", "left")
        .fillna({"trips": 0, "ghosts": 0})
        .select(
            *published.columns,
            "trips",
            "ghosts",
            "mean_delay_minutes",
            "measured_on_time_pct",
        )
        .withColumn("ghost_pct", percent("ghosts", "trips"))
    )


def _is_phase(labels: KpiLabels) -> Column:
    return col("nrd_phase").startswith(labels.phase_prefix)
