"""Join helpers that avoid Cartesian products and key skew."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode, pmod, sequence, struct, xxhash64

from kerbwatch.functions.clock import HOUR, period_of

_NUM_SALT_BUCKETS = 1024


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large DataFrames on ``keys``, whose types must match on both sides.

    Neither side is broadcast, however well its files compress. A hash of the join keys is used as
    the leading sort key.
    """
    left, right = (df.withColumn("_hash", xxhash64(*keys)) for df in (left, right))
    return left.join(right.hint("merge"), ["_hash", *keys], how).drop("_hash")


def range_join(
    events: DataFrame,
    event_time: Column,
    intervals: DataFrame,
    start: Column,
    end: Column,
    on: Sequence[str] = (),
    step: timedelta = HOUR,
) -> DataFrame:
    """Inner join each event to the intervals that contain it, with inclusive bounds.

    Each interval is exploded into the time bins of width ``step`` that it overlaps, and the bin is
    added to the join keys in ``on``. Events are compared only with nearby intervals, and recurring
    keys are distributed across bins. Choose a ``step`` close to the typical interval length.
    """
    time_bins = explode(sequence(period_of(start, step), period_of(end, step)))
    return (
        events.withColumn("_step", period_of(event_time, step))
        .join(
            intervals.filter(start <= end).withColumn("_step", time_bins),
            [*on, "_step"],
        )
        .filter(event_time.between(start, end))
        .drop("_step")
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group totals to every row, using salting to spread each group across tasks.

    Each total is ``name=(aggregate, column)``, with an aggregate that can be applied to its own
    partial results, such as ``F.sum`` or ``F.min``. ``salt_by`` names a high-cardinality column.
    Null keys are grouped like any other value.
    """
    salted = df.withColumns(
        {"_group": struct(*keys), "_salt": pmod(xxhash64(salt_by), _NUM_SALT_BUCKETS)}
    )
    group_window = Window.partitionBy("_group")
    salted_totals = (
        salted.groupBy("_group", "_salt")
        .agg(*(agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in totals.items()
            }
        )
    )
    return salted.join(salted_totals, ["_group", "_salt"]).drop("_group", "_salt")
