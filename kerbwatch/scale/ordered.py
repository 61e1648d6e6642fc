"""Ordered windows over groups of any size.

A standard window sorts an entire group in one task. Here the caller splits each group into blocks
using an expression that is non-decreasing in the sort order, such as a timestamp's hour. Each block
is aggregated to one row, a small window over those rows computes the state carried over from
preceding blocks, and that state is prepended to the block as a seed row. No window partition
contains more than one block, or one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    lag,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from kerbwatch.functions.numbers import floor_div
from kerbwatch.scale.keys import aggregate_by, window_by
from kerbwatch.session import checkpoint

_LOOKBACKS_PER_BLOCK = 16


def with_balanced_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``block`` column by range partitioning, for data with no natural bounded-size blocks.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn("block", spark_partition_id()))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's non-key columns, null for the first row.

    ``order_by`` must be unique within a group.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    packed = df.select(
        *keys, block.alias("_block"), struct(*order_by, *value_columns).alias("_row")
    )
    seeds = (
        aggregate_by(packed, [*keys, "_block"], F.max("_row").alias("_row"))
        .withColumn("_row", lag("_row").over(_cross_block_window(keys)))
        .filter(col("_row").isNotNull())
    )
    block_window = window_by(*keys, "_block").orderBy(
        *(f"_row.{name}" for name in order_by)
    )
    return (
        _union_seed_rows(packed, seeds)
        .withColumn("previous", lag("_row").over(block_window))
        .filter(~col("_seed"))
        .select(*keys, "_row.*", "previous")
    )


def with_previous_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position: Column,
    reach: int,
) -> DataFrame:
    """Keep rows within ``reach`` of the preceding row in their group, adding it as ``previous``.

    ``position`` must be an integer that is non-decreasing in the sort order. The difference in
    position between the two rows, at most ``reach``, is returned as ``gap``. A bounded lookback
    needs no seed rows, since the tail of each block can be replicated into the next.
    """
    block_size = _LOOKBACKS_PER_BLOCK * reach
    position_col = col("_position")
    current_block = floor_div(position_col, block_size)
    next_block = floor_div(position_col + reach, block_size)
    value_columns = [name for name in df.columns if name not in keys]
    block_window = window_by(*keys, "_block").orderBy(*order_by)
    return (
        df.withColumn("_position", position.cast("long"))
        .withColumn("_block", explode(sequence(current_block, next_block)))
        .withColumns(
            {
                "previous": lag(struct(*value_columns)).over(block_window),
                "gap": position_col - lag(position_col).over(block_window),
            }
        )
        .filter((col("_block") == current_block) & (col("gap") <= reach))
        .drop("_position", "_block")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    amount: Column,
) -> DataFrame:
    """Add the cumulative sum and the total of the integer ``amount`` within each group.

    The new columns are ``running_total`` and ``group_total``.
    """
    blocked = df.withColumns({"_block": block, "_amount": amount.cast("long")})
    preceding_window = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_window = _cross_block_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seeds = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum("_amount").alias("_in_block"))
        .select(
            *keys,
            "_block",
            F.sum("_in_block").over(preceding_window).alias("_amount"),
            F.sum("_in_block").over(group_window).alias("_in_group"),
        )
    )
    running_window = (
        window_by(*keys, "_block")
        .orderBy(desc("_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _union_seed_rows(blocked, seeds)
        .withColumns(
            {
                "running_total": F.sum("_amount").over(running_window),
                "group_total": first("_in_group").over(running_window),
            }
        )
        .filter(~col("_seed"))
        .select(*df.columns, "running_total", "group_total")
    )


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_block")


def _union_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    return df.withColumn("_seed", lit(False)).unionByName(
        seeds.withColumn("_seed", lit(True)), allowMissingColumns=True
    )
