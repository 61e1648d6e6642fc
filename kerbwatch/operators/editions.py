"""Change detection between consecutive timetable editions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, zeroifnull

from kerbwatch.functions.numbers import completion_ratio
from kerbwatch.functions.timetable import parse_gtfs_time
from kerbwatch.operators.timetable import call_block
from kerbwatch.scale.joins import merge_join
from kerbwatch.scale.ordered import with_running_total
from kerbwatch.scale.sizing import broadcast_if_small
from kerbwatch.session import checkpoint
from kerbwatch.settings import DEFAULT_RULE, GhostRule

_EDITION_KEY = ["trip_id", "edition"]


def diff_editions(stop_times: DataFrame, rule: GhostRule = DEFAULT_RULE) -> DataFrame:
    """Count kept, added, removed and retimed calls for each edition of a trip after its first.

    Calls are matched on stop id and visit number, so renumbering ``stop_sequence`` does not affect
    the counts.
    """
    trip_window = Window.partitionBy("trip_id")
    editions = checkpoint(
        stop_times.groupBy(*_EDITION_KEY)
        .agg(count("*").alias("calls"), F.max("stop_sequence").alias("last_sequence"))
        .withColumns(
            {
                "previous_edition": lag("edition").over(trip_window.orderBy("edition")),
                "previous_calls": lag("calls").over(trip_window.orderBy("edition")),
                "most_calls": F.max("calls").over(trip_window),
                "editions": count("*").over(trip_window),
            }
        )
        .filter(col("editions") > 1)
    )
    match_stats = _matches(stop_times.join(broadcast_if_small(editions), _EDITION_KEY))
    matched_count = zeroifnull("kept_calls")
    return (
        editions.filter(col("previous_edition").isNotNull())
        .join(match_stats, _EDITION_KEY, "left")
        .select(
            *_EDITION_KEY,
            "previous_edition",
            matched_count.alias("kept_calls"),
            (col("calls") - matched_count).alias("added_calls"),
            (col("previous_calls") - matched_count).alias("removed_calls"),
            zeroifnull("retimed_calls").alias("retimed_calls"),
            "max_shift_secs",
            (completion_ratio("last_sequence", "most_calls") < rule.threshold).alias(
                "finish_looks_lost"
            ),
        )
    )


def _matches(calls: DataFrame) -> DataFrame:
    stop_key = [*_EDITION_KEY, "stop_id"]
    arrival_secs = parse_gtfs_time(col("arrival_time")).alias("arrives")
    calls = checkpoint(
        calls.select(*stop_key, "previous_edition", "stop_sequence", arrival_secs)
    )
    visits = checkpoint(
        with_running_total(calls, stop_key, ["stop_sequence"], call_block(), lit(1))
    )
    join_keys = ["trip_id", "previous_edition", "stop_id", "running_total"]
    previous_visits = visits.select(*stop_key, "running_total", "arrives").toDF(
        *join_keys, "arrived"
    )
    shift_secs = col("arrives") - col("arrived")
    return (
        merge_join(visits.dropna(subset="previous_edition"), previous_visits, join_keys)
        .groupBy(*_EDITION_KEY)
        .agg(
            count("*").alias("kept_calls"),
            count_if(shift_secs != 0).alias("retimed_calls"),
            F.max(F.abs(shift_secs)).alias("max_shift_secs"),
        )
    )
