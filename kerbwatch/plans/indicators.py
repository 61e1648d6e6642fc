"""Jobs that load and analyze the KPIs published by the transport authority."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.inputs import InputTables
from kerbwatch.operators import kpis
from kerbwatch.operators.kpi_lines import get_rejected_lines, parse_kpis
from kerbwatch.session import side_by_side
from kerbwatch.settings import DEFAULT_KPI_LABELS, KpiLabels
from kerbwatch.sources.csv_files import read_kpi_csv
from kerbwatch.store import layouts
from kerbwatch.store.warehouse import Warehouse


def load_kpis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    csv: str | None = None
) -> DataFrame:
    """Load the published KPIs into the typed ``kpis`` table, overwriting any previous load.

    Reads lines from the ``kpi_lines`` table, or from the ``csv`` file if given. Invalid lines are
    written to ``rejected_kpi_lines`` with their line number and rejection reason.
    """
    lines = (
        read_kpi_csv(spark, csv)
        if csv
        else InputTables(spark, source).read("kpi_lines")
    )
    warehouse = Warehouse(spark, output)
    table = warehouse.table(layouts.KPIS)
    side_by_side(
        spark,
        lambda: table.overwrite(parse_kpis(lines)),
        lambda: warehouse.table(layouts.REJECTED_KPI_LINES).overwrite(
            get_rejected_lines(lines)
        ),
    )
    return table.read()


def kpi_percent_check(
    spark: SparkSession, source: str, *, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Recompute each published percentage from its two values and flag mismatches.

    A percentage is the change from the baseline, except in target rows, where it is the share of
    the target achieved.
    """
    return kpis.reconcile_percentages(InputTables(spark, source).kpis, labels)


def kpi_combined(
    spark: SparkSession, source: str, *, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Sum the additive KPIs across rollout phases and compare them with the published totals.

    A difference beyond rounding indicates an error in the report or in data entry.
    """
    return kpis.kpi_combined(InputTables(spark, source).kpis, labels)


def kpi_cohort_growth(
    spark: SparkSession, source: str, *, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Compare passenger growth on redesigned and unchanged routes for each report."""
    return kpis.kpi_cohort_growth(InputTables(spark, source).kpis, labels)


def kpis_by_operator(
    spark: SparkSession, source: str, *, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Attribute each phase KPI to its operator, a breakdown the authority does not publish."""
    inputs = InputTables(spark, source)
    return kpis.kpis_by_operator(inputs.kpis, inputs.read("phase_map"), labels)


def kpi_direction(
    spark: SparkSession, source: str, *, labels: KpiLabels = DEFAULT_KPI_LABELS
) -> DataFrame:
    """Summarize which phases improved or worsened, by report, operator and KPI.

    Values are compared with their baselines. For lost kilometres, excess wait and cost, lower is
    better.
    """
    return kpis.kpi_direction(kpis_by_operator(spark, source, labels=labels), labels)


def kpi_report_trend(spark: SparkSession, source: str) -> DataFrame:
    """Track each KPI across reports, showing where its baseline was restated."""
    return kpis.compute_report_trend(InputTables(spark, source).kpis)
