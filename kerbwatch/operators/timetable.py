"""Static timetable transformations: expected stop counts and the current edition of each trip."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, explode, max_by

from kerbwatch.functions.numbers import floor_div
from kerbwatch.functions.timetable import parse_gtfs_time, is_malformed_time
from kerbwatch.scale.sizing import lookup

CALLS_PER_BLOCK = 1024


def stop_counts(stop_times: DataFrame) -> DataFrame:
    """Compute stop count, first departure, last arrival and bad row count per trip and edition."""
    calls = with_seconds(stop_times)
    return calls.groupBy("trip_id", "edition").agg(
        count("*").cast("int").alias("total_stops"),
        F.min("departure_secs").alias("start_secs"),
        F.max("arrival_secs").alias("end_secs"),
        count_if(_has_malformed_time()).alias("bad_rows"),
    )


def malformed_calls(stop_times: DataFrame) -> DataFrame:
    """Return timetable rows with a non-empty time that cannot be parsed."""
    return stop_times.filter(_has_malformed_time())


def get_expected_stops(trip_stop_counts: DataFrame) -> DataFrame:
    """Return each trip's maximum stop count across editions as ``expected_total_stops``."""
    return trip_stop_counts.groupBy("trip_id").agg(
        F.max("total_stops").alias("expected_total_stops")
    )


def summarize_trips(trip_stop_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`stop_counts` output to one row per trip, using the latest edition's times."""
    return trip_stop_counts.groupBy("trip_id").agg(
        count("*").cast("int").alias("editions"),
        F.max("edition").alias("edition"),
        F.max("total_stops").alias("total_stops"),
        max_by("start_secs", "edition").alias("start_secs"),
        max_by("end_secs", "edition").alias("end_secs"),
        F.sum("bad_rows").alias("bad_rows"),
    )


def call_block() -> Column:
    """Return the block index of a call's stop sequence. A typical trip fits in one block."""
    return floor_div(col("stop_sequence"), CALLS_PER_BLOCK)


def in_force_only(calls: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Filter timetable ``calls`` to each trip's latest edition."""
    return _join_by_block(calls, _get_current_blocks(stop_times))


def join_current_calls(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join ``trips`` to the calls in each trip's latest edition."""
    return _join_by_block(
        stop_times, _get_current_blocks(stop_times).join(trips, "trip_id")
    )


def with_seconds(calls: DataFrame) -> DataFrame:
    """Add ``arrival_secs`` and ``departure_secs``, which are null unless the time is valid."""
    return calls.withColumns(
        {
            "arrival_secs": parse_gtfs_time(col("arrival_time")),
            "departure_secs": parse_gtfs_time(col("departure_time")),
        }
    )


def per_service_date(trips: DataFrame) -> DataFrame:
    """Explode ``service_dates`` into one row per distinct, non-null ``service_date``."""
    service_date = explode(array_distinct("service_dates"))
    exploded = trips.withColumn("service_date", service_date).drop("service_dates")
    return exploded.filter(col("service_date").isNotNull())


def _get_current_blocks(stop_times: DataFrame) -> DataFrame:
    return (
        stop_times.groupBy("trip_id", call_block().alias("block"))
        .agg(F.max("edition").alias("edition"))
        .withColumn("edition", F.max("edition").over(Window.partitionBy("trip_id")))
    )


def _join_by_block(calls: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join on trip, block and edition. Including the block prevents skew from very long trips."""
    bucketed = calls.withColumn("block", call_block())
    return bucketed.join(lookup(blocks), ["trip_id", "block", "edition"])


def _has_malformed_time() -> Column:
    return is_malformed_time(col("arrival_time")) | is_malformed_time(
        col("departure_time")
    )
