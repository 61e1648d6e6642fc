"""Parquet I/O for input tables, each a ``<name>.parquet`` file or directory in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbwatch.sources.folders import HadoopFolder
from kerbwatch.sources.schemas import INPUT_TABLES


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` with its declared schema. It may be partitioned by any column."""
    schema = StructType.fromDDL(INPUT_TABLES[name])
    return (
        spark.read.schema(schema)
        .parquet(f"{folder}/{name}.parquet")
        .select(*schema.names)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read input table ``name`` as a file stream, oldest files first."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    relative_path = f"{name}.parquet"
    if HadoopFolder(spark, folder).has_file(relative_path):
        # The file stream source needs a directory or glob, so wrap a single file name in a glob.
        relative_path = f"{{{relative_path}}}"
    return reader.parquet(f"{folder}/{relative_path}")


def build_table_sink(stream_df: DataFrame, folder: str, name: str) -> DataStreamWriter:
    """Build a sink that appends each batch of ``stream_df`` to input table ``name`` exactly once.

    Spark reads only the files listed in the sink's ``_spark_metadata`` log. An existing table
    without that log is rejected, because its files would become invisible to readers.
    """
    relative_path = f"{name}.parquet"
    parent = HadoopFolder(stream_df.sparkSession, folder)
    if parent.has_file(relative_path) or (
        parent.names(f"{relative_path}/*")
        and not parent.names(f"{relative_path}/_spark_metadata")
    ):
        raise FileExistsError(f"{folder}/{relative_path} was not written by a stream")
    return stream_df.writeStream.format("parquet").option(
        "path", f"{folder}/{relative_path}"
    )


def check_schemas(spark: SparkSession, folder: str, *table_names: str) -> None:
    """Raise :class:`SchemaMismatch` unless the given tables match their declared schemas.

    Reading with an explicit schema would otherwise silently fill missing columns with nulls.
    """
    errors = []
    for name in table_names:
        actual_types = dict(spark.read.parquet(f"{folder}/{name}.parquet").dtypes)
        for field in StructType.fromDDL(INPUT_TABLES[name]):
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaMismatch("; ".join(errors))
