"""Trip runs: one trip on one day, with its completion status. Unaffected by trip id rotation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lag,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from kerbwatch.functions.clock import (
    MINUTE,
    to_utc,
    to_micros,
    micros_between,
    operating_date,
    period_of,
)
from kerbwatch.functions.feed import zero_as_null
from kerbwatch.functions.numbers import completion_ratio, percent
from kerbwatch.operators.timetable import get_expected_stops
from kerbwatch.scale.keys import aggregate_by, window_by
from kerbwatch.scale.ordered import with_balanced_blocks, with_running_total
from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint
from kerbwatch.settings import LEGACY_SPINE, DEFAULT_RULE, GhostRule

RUN_KEY = ["trip_id", "service_date"]

_LABEL_COLUMNS = ["route_id", "operator", "spine", "direction_id"]
_LINE_KEY = ["service_date", "route_id", "direction_id"]
_DEPARTURE_ORDER = ["first_seen", "trip_id"]
_DELAY_COLUMN = "reported_delay_seconds"

# Fits any 32-bit delay as an offset from the midpoint, with 0 reserved for null. A long can then
# encode sort keys for a billion distinct (stop_sequence, stop_id) pairs.
_STOP_RANK_MULTIPLIER = 1 << 33


def is_lost() -> Column:
    """Return a predicate for runs that disappeared from the feed."""
    return col("status") == "lost"


def trip_runs(
    observations: DataFrame,
    stop_counts: DataFrame,
    as_of: datetime,
    rule: GhostRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per non-empty trip id and day, with its start, progress and ``status``.

    The status is the first match among ``unscheduled`` (not in the timetable), ``complete``,
    ``open`` (not inactive for long enough at ``as_of``), ``joined_late`` and ``lost``.
    """
    return _with_status(
        _aggregate_run_segments(observations, RUN_KEY), stop_counts, as_of, rule
    )


def whole_runs(
    observations: DataFrame,
    stop_counts: DataFrame,
    as_of: datetime,
    rule: GhostRule = DEFAULT_RULE,
    **count_conditions: Column,
) -> DataFrame:
    """Build runs like :func:`trip_runs`, but sessionize by observation time.

    The stored dates split a run at midnight. Here a run ends once no new stop has appeared for
    longer than the rule's lookback, and takes the service date on which its first stop appeared.
    Each entry in ``count_conditions`` adds a column counting the run's matching observations.
    """
    bucketed = observations.withColumn(
        "slot", period_of("first_seen_at", rule.lookback)
    )
    # Aggregation leaves one row per trip and slot, so the time range bounds each window partition.
    trip_window = window_by("trip_id").orderBy("slot")
    gap = micros_between(lag("last_new_stop").over(trip_window), "first_seen")
    run_start = when(gap.isNull() | (gap > to_micros(rule.lookback)), col("first_seen"))
    segments = (
        _aggregate_run_segments(bucketed, ["trip_id", "slot"], **count_conditions)
        .withColumn("set_off", run_start)
        .withColumn("service_date", operating_date(F.max("set_off").over(trip_window)))
    )
    return _with_status(
        _merge_run_segments(segments, RUN_KEY, *count_conditions),
        stop_counts,
        as_of,
        rule,
        *count_conditions,
    )


def filter_decided_runs(runs: DataFrame) -> DataFrame:
    """Keep runs with a known outcome: complete or lost."""
    return runs.filter(col("status").isin("complete", "lost"))


def daily_loss_rate(runs: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day loss rates of decided runs per operator and cohort."""
    is_legacy = (col("spine") == LEGACY_SPINE).alias("is_legacy")
    daily_counts = (
        filter_decided_runs(runs)
        .groupBy("operator", is_legacy, "service_date")
        .agg(count("*").alias("runs"), count_if(is_lost()).alias("lost_runs"))
    )
    window_7d = (
        Window.partitionBy("operator", "is_legacy")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "lost_pct": percent("lost_runs", "runs"),
            "lost_pct_7d": percent(
                F.sum("lost_runs").over(window_7d), F.sum("runs").over(window_7d)
            ),
        }
    )


def compute_threshold_sensitivity(
    runs: DataFrame,
    silent_since: datetime,
    thresholds_pct: Sequence[int] = (50, 60, 70, 80, 90),
    max_first_stops: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute each operator's loss rate for every completion threshold and first-stop limit.

    Runs are pre-aggregated by integer completion percentage and first stop, so only that small
    table is exploded across the combinations.
    """
    completion_pct = floor(percent("last_sequence", "total_stops"))
    run_counts = (
        runs.filter(
            col("total_stops").isNotNull() & (col("last_seen") < to_utc(silent_since))
        )
        .groupBy(
            "operator",
            least(completion_pct, lit(max(thresholds_pct))).alias("done_pct"),
            least("first_sequence", lit(max(max_first_stops) + 1)).alias("first_stop"),
        )
        .count()
    )
    eligible_count = when(
        col("first_stop") <= col("max_first_stop"), col("count")
    ).otherwise(0)
    lost_count = when(col("done_pct") < col("threshold_pct"), eligible_count).otherwise(
        0
    )
    return (
        run_counts.withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .withColumn("max_first_stop", explode(lit(list(max_first_stops))))
        .groupBy("operator", "threshold_pct", "max_first_stop")
        .agg(F.sum(eligible_count).alias("runs"), F.sum(lost_count).alias("lost_runs"))
        .withColumn("lost_pct", percent("lost_runs", "runs"))
    )


def find_lost_streaks(runs: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive lost runs per route, direction and day.

    Uses gaps and islands: lost runs preceded by the same number of non-lost runs form one streak.
    """
    streaks = (
        _with_cumulative_run_count(runs, ~is_lost())
        .filter(is_lost())
        .groupBy(*_LINE_KEY, "running_total")
        .agg(
            count("*").alias("lost_runs"),
            sort_array(collect_list(struct(*_DEPARTURE_ORDER))).trip_id.alias(
                "trip_ids"
            ),
            F.min("first_seen").alias("started_at"),
            F.max("last_seen").alias("ended_at"),
        )
    )
    return streaks.filter(col("lost_runs") >= min_length).select(
        col("trip_ids")[0].alias("first_trip_id"),
        *_LINE_KEY,
        "lost_runs",
        "trip_ids",
        "started_at",
        "ended_at",
    )


def stranded_waits(runs: DataFrame) -> DataFrame:
    """Match each lost run to the next complete run on the same route, direction and day.

    ``wait_minutes`` is the time between their starts, or null if no later run completed.
    """
    counted_runs = checkpoint(
        _with_cumulative_run_count(filter_decided_runs(runs), ~is_lost())
    )
    complete_run_number = col("running_total") + is_lost().cast("int")
    keyed_runs = counted_runs.withColumn(
        "turn", struct(*_LINE_KEY, complete_run_number.alias("number"))
    )
    complete_runs = keyed_runs.filter(~is_lost()).select(
        "turn", struct(*_DEPARTURE_ORDER).alias("next")
    )
    wait_minutes = micros_between("first_seen", "next.first_seen") / to_micros(MINUTE)
    return (
        keyed_runs.filter(is_lost())
        .join(complete_runs, "turn", "left")
        .select(
            "trip_id",
            *_LINE_KEY,
            "first_seen",
            col("next.trip_id").alias("next_trip_id"),
            wait_minutes.alias("wait_minutes"),
        )
    )


def _aggregate_run_segments(
    observations: DataFrame, keys: Sequence[str], **count_conditions: Column
) -> DataFrame:
    """Aggregate observations with a non-empty trip id into one run segment per ``keys`` group.

    Taking the minimum of a struct or string makes Spark sort each task's entire input. To avoid
    that, each observation's stop sequence, stop id and delay are packed into a numeric sort key,
    so a task holds only one row per segment.
    """
    valid_observations = observations.filter(col("trip_id") != "").withColumn(
        "stop", struct("stop_sequence", "stop_id")
    )
    stop_ranks = _rank_stops(valid_observations)
    encoded_delay = zeroifnull(
        col(_DELAY_COLUMN).cast("long") + _STOP_RANK_MULTIPLIER // 2
    )
    first_key = col("first_place")
    last_key = col("last_place")
    segments = (
        valid_observations.join(stop_ranks, "stop")
        .withColumn("place", col("stop_place") + encoded_delay)
        .groupBy(*keys, *_LABEL_COLUMNS)
        .agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.min("stop_sequence").alias("first_sequence"),
            F.max("stop_sequence").alias("last_sequence"),
            F.min("first_seen_at").alias("first_seen"),
            F.max("first_seen_at").alias("last_new_stop"),
            F.max("last_seen_at").alias("last_seen"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .withColumn("stop_place", last_key - last_key % _STOP_RANK_MULTIPLIER)
        .join(stop_ranks, "stop_place")
        .withColumn(
            "first", struct(first_key, _unpack_delay(first_key), *_LABEL_COLUMNS)
        )
        .withColumn("last", struct(last_key, _unpack_delay(last_key), "stop.stop_id"))
    )
    return _merge_run_segments(segments, keys, *count_conditions)


def _rank_stops(observations: DataFrame) -> DataFrame:
    """Build a lookup table from each distinct ``stop`` to its scaled rank, ``stop_place``."""
    stops = with_balanced_blocks(observations.select("stop").distinct(), [], ["stop"])
    ranked = with_running_total(stops, [], ["stop"], col("block"), lit(1))
    scaled_rank = col("running_total") * _STOP_RANK_MULTIPLIER
    return lookup(ranked.select("stop", scaled_rank.alias("stop_place")))


def _unpack_delay(sort_key: Column) -> Column:
    encoded_delay = zero_as_null((sort_key % _STOP_RANK_MULTIPLIER).cast("long"))
    return (encoded_delay - _STOP_RANK_MULTIPLIER // 2).cast("int").alias(_DELAY_COLUMN)


def _merge_run_segments(
    segments: DataFrame, keys: Sequence[str], *count_columns: str
) -> DataFrame:
    min_columns = ("first", "first_sequence", "first_seen")
    max_columns = ("last", "last_sequence", "last_new_stop", "last_seen")
    agg_specs = ((F.min, min_columns), (F.max, max_columns), (F.sum, count_columns))
    agg_exprs = (
        agg_func(name).alias(name) for agg_func, names in agg_specs for name in names
    )
    return aggregate_by(segments, keys, *agg_exprs)


def _with_status(
    runs: DataFrame,
    stop_counts: DataFrame,
    as_of: datetime,
    rule: GhostRule,
    *count_columns: str,
) -> DataFrame:
    status = (
        when(col("expected_total_stops").isNull(), "unscheduled")
        .when(
            completion_ratio("last_sequence", "expected_total_stops") >= rule.threshold,
            "complete",
        )
        .when(col("last_seen") >= to_utc(as_of) - rule.silence, "open")
        .when(col("first_sequence") > rule.max_first_stop, "joined_late")
        .otherwise("lost")
    )
    return runs.join(get_expected_stops(stop_counts), "trip_id", "left").select(
        *RUN_KEY,
        *(f"first.{label}" for label in _LABEL_COLUMNS),
        "first_sequence",
        col("first.reported_delay_seconds").alias("first_delay"),
        "last_sequence",
        col("last.stop_id").alias("last_stop_id"),
        "first_seen",
        "last_seen",
        col("expected_total_stops").alias("total_stops"),
        status.alias("status"),
        col("last.reported_delay_seconds").alias("final_delay"),
        *count_columns,
    )


def _with_cumulative_run_count(runs: DataFrame, condition: Column) -> DataFrame:
    """Add a running count of runs matching ``condition``, by departure per route, direction and day."""
    projected = runs.select(*_LINE_KEY, *_DEPARTURE_ORDER, "last_seen", "status")
    bucketed = with_balanced_blocks(projected, _LINE_KEY, _DEPARTURE_ORDER)
    return with_running_total(
        bucketed, _LINE_KEY, _DEPARTURE_ORDER, col("block"), condition
    )
