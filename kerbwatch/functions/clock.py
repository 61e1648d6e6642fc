"""Dates, hours and fixed periods. None of these depends on the session's time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    weekday,
)

from kerbwatch.functions.numbers import floor_div
from kerbwatch.settings import Study

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Buses that run before 04:00 UTC belong to the day before.
DAY_CUTOFF = timedelta(hours=4)

MAX_EPOCH_SECONDS = 253_402_300_799


def to_micros(span: timedelta) -> int:
    """The length of ``span`` in microseconds."""
    return span // MICROSECOND


def to_interval_string(span: timedelta) -> str:
    """``span`` in the words that windows, watermarks and triggers take."""
    return f"{to_micros(span)} microseconds"


def to_utc(instant: datetime) -> datetime:
    """``instant`` on the UTC clock. A time without a zone is refused rather than guessed at."""
    if instant.tzinfo is None:
        raise ValueError(f"{instant} needs a time zone")
    return instant.astimezone(UTC)


def utc_midnight(day: date) -> datetime:
    """The first instant of ``day`` in UTC."""
    return datetime.combine(day, time(), UTC)


def to_epoch_day(day: date) -> int:
    """How many days lie between the epoch and ``day``."""
    return (day - EPOCH.date()).days


def to_period_index(instant: datetime, span: timedelta) -> int:
    """How many whole periods of length ``span`` lie between the epoch and ``instant``."""
    return (to_utc(instant) - EPOCH) // span


def period_of(instant: Column | str, span: timedelta) -> Column:
    """The column form of :func:`period_number`."""
    return floor_div(unix_micros(instant), to_micros(span))


def period_start(number: Column, span: timedelta) -> Column:
    """The instant at which period ``number`` begins."""
    return timestamp_micros(number.cast("long") * to_micros(span))


def add_duration(instant: Column | str, span: timedelta) -> Column:
    """``instant`` moved by exactly ``span``, whatever the clocks did in between."""
    return timestamp_micros(unix_micros(instant) + to_micros(span))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Elapsed microseconds from ``earlier`` to ``later``."""
    return unix_micros(later) - unix_micros(earlier)


def utc_date(instant: Column | str) -> Column:
    """The calendar date of ``instant`` in UTC."""
    return date_from_unix_date(period_of(instant, DAY).cast("int"))


def utc_day_start(day: Column | str) -> Column:
    """The column form of :func:`utc_midnight`."""
    return period_start(unix_date(day), DAY)


def operating_date(instant: Column | str, cutoff: timedelta = DAY_CUTOFF) -> Column:
    """The service day to which ``instant`` belongs."""
    return utc_date(add_duration(instant, -cutoff))


def is_plausible_epoch(seconds: Column) -> Column:
    """Whether epoch ``seconds`` fall in the years 1970 to 9999."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def is_weekday(day: Column | str) -> Column:
    """Whether ``day`` is a Monday to Friday."""
    return weekday(day) < 5


def local_hour(instant: Column | str, zone: str) -> Column:
    """The hour, 0 to 23, that clocks in ``zone`` show at ``instant``."""
    return pmod(period_of(from_utc_timestamp(instant, zone), HOUR), 24).cast("int")


def day_period(instant: Column | str, study: Study) -> Column:
    """``morning`` or ``evening`` if ``instant`` is in that local rush, otherwise ``other``."""
    names = ["other"] * 24
    for name, (start, end) in (("morning", study.morning), ("evening", study.evening)):
        names[start:end] = [name] * (end - start)
    return lit(names)[local_hour(instant, study.zone)]
