"""Helpers for comparing results and for building small inputs."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbwatch.definitions import build_sql_query
from kerbwatch.sources.folders import HadoopFolder
from kerbwatch.sources.schemas import INPUT_TABLES

_FIRST_LANDING_EPOCH = 1_775_000_000


def at(time: str | datetime) -> datetime:
    """Parse a UTC timestamp; a time such as ``17:45`` defaults to the last day of stored history."""
    if isinstance(time, datetime):
        return time
    timestamp = time if "-" in time else f"2026-04-01 {time}"
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name]))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``; unspecified tables are written empty."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for name in INPUT_TABLES:
        append_input_file(str(folder), name, tables.get(name, []))
    return str(folder)


def append_input_file(folder: str, name: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a Parquet file with the latest modification time."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"{file_index}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(name)), file)
    os.utime(file, (_FIRST_LANDING_EPOCH + file_index,) * 2)


def create_input_df(name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of input table ``name``."""
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(name))
    )


def create_df(schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given DDL schema."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, pa_schema)
    )


@contextmanager
def configured(settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    conf = SparkSession.active().conf
    original_settings = conf.getAll
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            conf.unset(name)
            if name in original_settings:
                conf.set(name, original_settings[name])


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure just before a commit to the table and assert that the job raises it."""
    create_text = HadoopFolder.create_text

    def create_text_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise RuntimeError("the job was stopped")
        create_text(folder, name, text)

    with patch.object(HadoopFolder, "create_text", create_text_or_fail):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="the job was stopped"
        ):
            yield


def read_stored_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def count_written_rows(folder: str, name: str) -> int:
    """Count the rows in all data files of a warehouse table, including unreferenced files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(folder, name).rglob("*.parquet")
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB ``sql`` over the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    """Run the reference SQL query ``query_name`` in DuckDB."""
    return run_sql(folder, build_sql_query(query_name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def rows_per_task(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [count for _, count in rows.groupBy(spark_partition_id()).count().collect()]


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def collect_as_map(
    result: DataFrame | pa.Table | list[dict], key_col: str, value_col: str
) -> dict:
    rows = collect_rows(result)
    mapping = {row[key_col]: row[value_col] for row in rows}
    assert len(mapping) == len(rows), f"{key_col} is not unique"
    return mapping


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and the rows match."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table.schema) == _get_column_types(expected.schema)
    assert_same_rows(table, expected)


def _get_column_types(schema: pa.Schema) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{normalize_type(data_type.value_type)}>"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in schema]


def _sort_key(row: dict) -> list[str]:
    values = [row[name] for name in sorted(row)]
    values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in values
    ]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys + [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
