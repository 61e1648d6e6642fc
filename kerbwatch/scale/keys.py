"""Helpers for grouping by string keys and deduplicating by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import min_by, struct, xxhash64


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)``, optimized for struct or string aggregates.

    Spark uses sort-based aggregation for these, which is fast only if the first key's prefix
    varies. Ids from one feed share a prefix, so grouping first by a key hash halves the runtime.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def window_by(*keys: str) -> WindowSpec:
    """Return ``Window.partitionBy(*keys)`` with a leading hash key, as in :func:`aggregate_by`."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by`` value.

    Unlike a ranking window, an aggregate partially reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    first_rows = aggregate_by(
        df, keys, min_by(struct(*value_columns), order_by).alias("winner")
    )
    return first_rows.select(*keys, "winner.*").select(*df.columns)


def filter_new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``incoming`` whose key is not in ``existing``."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )
