"""Helpers for running vectorised code over a DataFrame, one bounded chunk or group at a time.

Each helper takes a ``func`` that returns a mapping of column names to Arrow-convertible values. On
first use, the helpers ship this package to the executors and limit the session's Arrow batches to
8 MB, unless a limit is already configured.
"""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import kerbwatch
from kerbwatch.llm.corpus import text_bytes
from kerbwatch.session import get_shared_folder
from kerbwatch.sources.folders import HadoopFolder

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20

# Spark's default 64 MB batch is held in several off-heap copies by both the JVM and the Python worker.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def add_computed_columns(
    docs: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema_ddl: str,
    source: Column | None = None,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl``, which ``func`` computes from UTF-8 texts.

    Only the texts, or the bytes of another ``source``, leave the JVM, and nothing is shuffled.
    """
    source = text_bytes() if source is None else source
    step = _prepare_step(docs, schema_ddl)

    @arrow_udf(step.schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in _iter_chunk_slices(texts, CHUNK_BYTES):
                yield step.apply(func, texts[chunk_slice].to_pylist()).to_struct_array()

    # Wrap the UDF in a generator so it runs once, however many of its fields later filters use.
    return docs.drop(*step.schema.names).select(
        "*", inline(array(compute_columns(source)))
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches and return the rows it yields."""
    step = _prepare_step(df, schema_ddl)
    return df.mapInArrow(lambda batches: step.stream(func, batches), step.schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``, as split by :func:`iter_chunks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema_ddl
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Group ``df`` by ``key`` and apply ``func`` to each group. The caller must bound group size."""
    step = _prepare_step(df, schema_ddl)
    grouped = df.groupBy(key)
    return grouped.applyInArrow(
        lambda group: pa.table(step.apply(func, group)), step.schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    step = _prepare_step(left, schema_ddl)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.table(
            step.apply(func, left_group, right_group)
        ),
        step.schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text``. A longer text gets its own chunk."""
    for batch in batches:
        for chunk_slice in _iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


@lru_cache(maxsize=1)
def per_worker(build: Callable[..., Any], *arguments: Any) -> Any:
    """Return ``build(*arguments)``, cached across tasks until the worker runs a different step."""
    return build(*arguments)


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class _WorkerStep:
    """A processing step on a Python worker, identified by its output column names."""

    schema: StructType
    arrow_schema: pa.Schema

    def apply(self, func: Callable[..., Columns], *inputs: Any) -> pa.RecordBatch:
        _switch_worker_step(*self.schema.names)
        return self._batch(func(*inputs))

    def stream(self, func: Callable[..., Iterable[Columns]], *inputs: Any) -> Iterator:
        _switch_worker_step(*self.schema.names)
        return map(self._batch, func(*inputs))

    def _batch(self, columns: Columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(dict(columns), self.arrow_schema)


@lru_cache(maxsize=1)
def _switch_worker_step(*step: str) -> None:
    """Free cached objects and unused memory when the step changes, since workers outlive stages."""
    per_worker.cache_clear()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_step(df: DataFrame, schema_ddl: str) -> _WorkerStep:
    spark = df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    _distribute_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return _WorkerStep(schema, to_arrow_schema(schema))


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Ship this package as a zip file so that executors can import it without installing it."""
    package_dir = Path(kerbwatch.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = HadoopFolder(spark, get_shared_folder(spark))
    archive_name = f"kerbwatch-{uuid4().hex}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    context.addPyFile(folder.address_of(archive_name))
