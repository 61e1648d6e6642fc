"""Parse and validate the transport authority's manually maintained KPI file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    try_to_date,
    when,
)

from kerbwatch.scale.keys import first_per_key

KPI_KEY = ["report_date", "nrd_phase", "metric"]

# Fields in file order: six text fields, then three numeric fields mapped to their decimal scale.
_TEXT_FIELDS = (
    "report_date",
    "comparison_period",
    "nrd_phase",
    "spine",
    "launch_date",
    "metric",
)
_NUMBER_FIELDS = {"value_2019_baseline": 2, "value_current": 2, "pct_change": 1}

_MONTH_LABEL_PATTERN = (
    r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-(19|2[0-9])[0-9]{2}\z"
)


def report_month(label: Column) -> Column:
    """Parse a label like ``Feb-2024`` to the first day of that month, or null if invalid."""
    return when(label.rlike(_MONTH_LABEL_PATTERN), try_to_date(label, "MMM-yyyy"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split data lines into fields and add a rejection ``reason``, which is null if valid."""
    field_names = [*_TEXT_FIELDS, *_NUMBER_FIELDS]
    text = regexp_replace("line", r"\r\z", "")
    fields = col("fields")
    parsed = (
        lines.filter(text != "")
        .withColumn("fields", split(text, ","))
        .filter(fields[0] != field_names[0])
        .withColumns(
            {
                name: nullif(get(fields, i), lit(""))
                for i, name in enumerate(field_names)
            }
        )
    )
    reason = (
        when(size(fields) != len(field_names), f"expected {len(field_names)} fields")
        .when(report_month(col("report_date")).isNull(), "report_date is not a month")
        .when(col("nrd_phase").isNull(), "nrd_phase is missing")
        .when(col("metric").isNull(), "metric is missing")
    )
    for name, scale in _NUMBER_FIELDS.items():
        number_pattern = rf"\A-?[0-9]{{1,8}}(\.[0-9]{{1,{scale}}})?\z"
        reason = reason.when(
            ~col(name).rlike(number_pattern), f"{name} is not a number"
        )
    return parsed.select("line_no", "line", *field_names, reason.alias("reason"))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid data lines, each with its first validation error."""
    return (
        validate_lines(lines)
        .select("line_no", "line", "reason")
        .dropna(subset="reason")
    )


def parse_kpis(lines: DataFrame) -> DataFrame:
    """Return one typed row per report, phase and metric, keeping the last valid line per key."""
    valid_lines = (
        validate_lines(lines).filter(col("reason").isNull()).drop("line", "reason")
    )
    return first_per_key(valid_lines, KPI_KEY, bitwise_not("line_no")).select(
        *_TEXT_FIELDS,
        *(
            col(name).try_cast(f"decimal(10,{scale})").alias(name)
            for name, scale in _NUMBER_FIELDS.items()
        ),
        report_month(col("report_date")).alias("report_month"),
    )
