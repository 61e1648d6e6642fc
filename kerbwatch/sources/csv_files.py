"""CSV readers for the published timetable and KPIs, and a CSV writer for exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    to_json,
)
from pyspark.sql.types import StringType, StructField, StructType

from kerbwatch.scale.ordered import with_running_total
from kerbwatch.sources.parquet import SchemaMismatch
from kerbwatch.sources.schemas import STOP_TIMES

_REQUIRED_STOP_TIME_COLUMNS = ("trip_id", "stop_sequence", "stop_id")


def read_stop_times_csv(
    spark: SparkSession, edition_paths: dict[int, str]
) -> DataFrame:
    """Read GTFS ``stop_times`` files, one path per edition, into the ``stop_times`` schema.

    GTFS allows any column order, so columns are matched by header name and parsed with their
    declared types. A malformed row fails the read.
    """
    if not edition_paths:
        raise ValueError("name at least one edition")
    edition_dfs = (
        _read_edition(spark, edition, path) for edition, path in edition_paths.items()
    )
    return reduce(DataFrame.unionByName, edition_dfs)


def _read_edition(spark: SparkSession, edition: int, path: str) -> DataFrame:
    fields = {field.name: field for field in StructType.fromDDL(STOP_TIMES)}
    header = spark.read.csv(path, header=True).columns
    missing_columns = [
        name for name in _REQUIRED_STOP_TIME_COLUMNS if name not in header
    ]
    if missing_columns:
        raise SchemaMismatch(f"{path} has no column {', '.join(missing_columns)}")

    csv_schema = StructType(
        [fields.get(name, StructField(name, StringType())) for name in header]
    )
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    raw_df = reader.csv(path, csv_schema)
    columns = {
        name: col(name) if name in header else lit(None).cast(field.dataType)
        for name, field in fields.items()
    }
    for name in _REQUIRED_STOP_TIME_COLUMNS:
        columns[name] = coalesce(name, raise_error(f"{path} has a row without {name}"))
    columns["edition"] = lit(edition)
    return raw_df.select(*(column.alias(name) for name, column in columns.items()))


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI file into the ``kpi_lines`` schema, with line numbers starting at 1.

    Later lines override earlier ones, so order matters and ``path`` must match exactly one file.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if len(text_df.inputFiles()) != 1:
        raise ValueError(f"{path} must name exactly one file")
    lines_df = text_df.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    numbered_df = with_running_total(
        lines_df, ["file"], ["place"], col("split"), lit(1)
    )
    return numbered_df.select(col("running_total").alias("line_no"), "line")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header to a new ``folder``, with arrays and structs as JSON."""
    nested_columns = (
        name for name, dtype in df.dtypes if dtype.startswith(("array", "struct"))
    )
    serialized_df = df.withColumns({name: to_json(name) for name in nested_columns})
    # Leading and trailing whitespace is significant in IDs.
    writer = serialized_df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(folder, header=True, escape='"')
