"""Ratios and percentages. Division by zero returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    ln,
    signum,
    sqrt,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

PERCENT_TYPE = "decimal(16,1)"


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``. Exact for values within 2^62 of zero.

    Spark's ``div`` truncates towards zero, so an offset is added to make the dividend non-negative
    and then removed from the quotient.
    """
    offset = (1 << 62) // divisor
    return call_function("div", value + offset * divisor, lit(divisor)) - offset


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` between ``lower`` and ``upper``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def completion_ratio(last_sequence: Column | str, total_stops: Column | str) -> Column:
    """Return the fraction of stops a trip completed. Can exceed 1 if the stop sequence has gaps."""
    return try_divide(last_sequence, total_stops)


def pct_of_target(target: Column, current: Column) -> Column:
    """Return decimal ``current`` as a percentage of ``target``, rounded half-even to one place."""
    return bround(try_divide(current * 100, target), 1).cast(PERCENT_TYPE)


def pct_change(baseline: Column, current: Column) -> Column:
    """Return the percentage change from decimal ``baseline``, rounded half-even to one place."""
    return pct_of_target(baseline, current - baseline)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zeroifnull(F.sum(when(condition, value)))


def binomial_deviance_residual(successes: Column, n: Column, p: Column) -> Column:
    """Return how many standard errors ``successes`` in ``n`` trials lies above the expected count.

    ``p`` is the success probability, between 0 and 1. The result is the signed square root of the
    binomial deviance, which remains reliable for small samples.
    """

    def log_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(observed * ln(try_divide(observed, expected)))

    deviance = 2 * (log_term(successes, n * p) + log_term(n - successes, n * (1 - p)))
    return signum(successes - n * p) * sqrt(F.abs(deviance))
