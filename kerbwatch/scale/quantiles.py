"""Exact integer quantiles, computed from a histogram instead of from sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from kerbwatch.functions.numbers import floor_div
from kerbwatch.scale.ordered import with_running_total
from kerbwatch.session import checkpoint

_VALUES_PER_BLOCK = 1 << 16


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative counts and group totals that :func:`quantile` requires to a histogram.

    ``histogram`` has one row per group and non-null value of ``value_column``, with its frequency
    in ``count``.
    """
    block = floor_div(col(value_column).cast("long"), _VALUES_PER_BLOCK)
    return with_running_total(
        checkpoint(histogram), keys, [value_column], block, col("count")
    )


def quantile(value: Column, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over :func:`rank_histogram` rows.

    This is the smallest value whose cumulative count reaches ``percent`` of its group. At 50 it is
    the median, taking the lower of the two middle values for an even count.
    """
    return F.min(
        when(col("running_total") * 100 >= col("group_total") * percent, value)
    )
