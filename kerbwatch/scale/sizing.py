"""Broadcast and partitioning decisions based on the measured size of a DataFrame."""

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    octet_length,
    pmod,
    struct,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from kerbwatch.functions.clock import EPOCH, MICROSECOND
from kerbwatch.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.kerbwatch.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

RANGE_ROWS_SETTING = "spark.kerbwatch.rowsPerRange"
DEFAULT_RANGE_ROWS = 500_000

_BYTES_PER_FIELD = 16

# Spark streams a shuffle of up to 200 partitions to disk, but buffers and spills a wider one.
# Let range partitions grow to a few times their target size before exceeding that count.
_STREAMED_RANGES = 200
_RANGE_GROWTH = 5

# Count rows per hash bucket so that the aggregation stays small regardless of key cardinality.
_RANGE_COUNT_SOFT_LIMIT = 4096


def lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(checkpoint(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. ``df`` must be cheap to scan.

    Spark greatly overestimates the size of derived DataFrames. Without a hint, it would shuffle the
    large side of a join unnecessarily, or even broadcast that side. A DataFrame over the limit
    gets a sort-merge join hint instead, where adaptive query execution handles skewed keys.
    """
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    (total_bytes,) = df.agg(zeroifnull(F.sum(row_bytes))).first()
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return df.hint("broadcast" if total_bytes <= int(limit) else "merge")


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions than that.

    The shuffle is worthwhile only before expensive per-row work. Other inputs are left unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` into partitions small enough to sort in memory.

    ``df`` is counted and sampled first, so it must be cheap to scan. Downstream aggregations and
    windows that include all ``keys`` need no further shuffle, and a skewed value of the first key
    is split across partitions.
    """
    return df.repartitionByRange(_compute_range_count(df, df.count()), *keys)


def repartition_by_range_if_large(
    df: DataFrame, keys: Sequence[str], then_by: Sequence[str]
) -> DataFrame:
    """Like :func:`repartition_by_range`, but a no-op if the input fits in one partition per core.

    If a single combination of ``keys`` may exceed the target partition size, the ``then_by``
    columns are added to split it. A later aggregation by ``keys`` then shuffles its partial results
    as usual.
    """
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), _RANGE_COUNT_SOFT_LIMIT)).count()
    row_count, max_bucket_rows = bucket_counts.agg(
        zeroifnull(F.sum("count")), F.max("count")
    ).first()
    rows_per_range = _get_rows_per_range(df)
    if row_count <= rows_per_range * df.sparkSession.sparkContext.defaultParallelism:
        return df
    if max_bucket_rows - row_count / _RANGE_COUNT_SOFT_LIMIT > rows_per_range:
        keys = [*keys, *then_by]
    return df.repartitionByRange(_compute_range_count(df, row_count), *keys)


def get_time_span(df: DataFrame, column: str) -> tuple[datetime, datetime] | None:
    """Return the minimum and maximum of a timestamp column in UTC, or None if it has no values."""
    micros = unix_micros(column)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).first()
    return (
        None
        if min_micros is None
        else (EPOCH + min_micros * MICROSECOND, EPOCH + max_micros * MICROSECOND)
    )


def _get_rows_per_range(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))


def _compute_range_count(df: DataFrame, row_count: int) -> int:
    target_partitions = ceil(row_count / _get_rows_per_range(df))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism,
        min(target_partitions, _STREAMED_RANGES),
        ceil(target_partitions / _RANGE_GROWTH),
    )
