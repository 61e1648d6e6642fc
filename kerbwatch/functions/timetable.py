"""Parse, validate and convert GTFS timetable times."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    substring,
    substring_index,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from kerbwatch.functions.clock import HOUR, utc_day_start, add_duration

# H:MM:SS or HH:MM:SS. Hours exceed 23 for trips that end after midnight.
_GTFS_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def parse_gtfs_time(time_str: Column) -> Column:
    """Parse a GTFS time into seconds since the start of the service day, or null if invalid."""
    hours = substring_index(time_str, ":", 1).try_cast("int")
    minutes = substring(time_str, -5, 2).try_cast("int")
    seconds = substring(time_str, -2, 2).try_cast("int")
    return when(
        time_str.rlike(_GTFS_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def is_malformed_time(time_str: Column) -> Column:
    """Check whether ``time_str`` is non-empty but not a valid time. GTFS allows blank times."""
    return time_str.isNotNull() & (time_str != "") & ~time_str.rlike(_GTFS_TIME_PATTERN)


def gtfs_time_to_epoch(
    service_date: Column | str, seconds: Column, time_zone: str
) -> Column:
    """Convert a GTFS time on ``service_date`` to epoch seconds.

    GTFS times are measured from local noon minus 12 hours, which is midnight except on days with
    a daylight saving time transition.
    """
    noon = to_utc_timestamp(
        add_duration(utc_day_start(service_date), 12 * HOUR), time_zone
    )
    return unix_seconds(noon) - 12 * 3600 + seconds
