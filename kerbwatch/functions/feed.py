"""Column expressions for interpreting feed entity fields.

Producers may represent an unknown value either as 0 or by omitting the field, so a zero time, delay
or direction is treated as missing. A bus that is exactly on time therefore has a null delay;
set ``keep_zero`` to preserve zero delays.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, timestamp_seconds, when

from kerbwatch.functions.clock import (
    DAY_CUTOFF,
    MAX_EPOCH_SECONDS,
    operating_date,
    utc_date,
)


def zero_as_null(value: Column) -> Column:
    """Replace 0 with null."""
    return when(value != 0, value)


def with_protobuf_default(value: Column | str, default: str | float) -> Column:
    """Replace null with the given protobuf default for an unset field (empty string or 0)."""
    return coalesce(value, lit(default))


def stop_time(arrival: Column, departure: Column) -> Column:
    """Return the arrival time in epoch seconds, falling back to the departure time."""
    return coalesce(zero_as_null(arrival), zero_as_null(departure))


def reported_delay(
    arrival: Column, departure: Column, keep_zero: bool = False
) -> Column:
    """Return the arrival delay in seconds (negative if early), falling back to departure delay."""
    if keep_zero:
        return coalesce(arrival, departure)
    return coalesce(zero_as_null(arrival), zero_as_null(departure))


def service_date(
    epoch_seconds: Column, collected_at: Column | str, cutoff: timedelta = DAY_CUTOFF
) -> Column:
    """Derive the service date from the stop time ``epoch_seconds``.

    If the stop time is missing or invalid, use the UTC date of ``collected_at``, with no cutoff.
    """
    stop_service_date = operating_date(timestamp_seconds(epoch_seconds), cutoff)
    has_valid_time = epoch_seconds.between(1, MAX_EPOCH_SECONDS)
    return when(has_valid_time, stop_service_date).otherwise(utc_date(collected_at))
