"""Volume metrics and data quality checks for the realtime feeds."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    translate,
    trim,
    when,
    zeroifnull,
)

from kerbwatch.functions.clock import (
    HOUR,
    MINUTE,
    period_of,
    period_start,
    add_duration,
)
from kerbwatch.functions.feed import with_protobuf_default
from kerbwatch.functions.numbers import sum_if
from kerbwatch.operators.routes import with_route_labels
from kerbwatch.operators.sightings import ENTITY_KEY, filter_entities_by_kind
from kerbwatch.sources.gtfs_realtime import CORRUPT_ERROR, FETCH_ERROR
from kerbwatch.sources.responses import TRIP_FEED, VEHICLE_FEED

LATE_ARRIVAL_THRESHOLD = MINUTE


def summarize_responses(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per decoded response with its error and in-scope row count."""
    is_trip_update = (col("feed") == TRIP_FEED) & col("trip_update").isNotNull()
    is_vehicle = (col("feed") == VEHICLE_FEED) & col("vehicle").isNotNull()
    route_id = when(is_trip_update, _entity_route_id("trip_update")).when(
        is_vehicle, _entity_route_id("vehicle")
    )
    row_count = when(
        is_trip_update, array_size("trip_update.stop_time_update")
    ).otherwise(1)
    response_cols = ["snapshot_id", "feed", "collected_at", "error"]
    entities = decoded.withColumns({"route_id": route_id, "rows": row_count})
    return (
        with_route_labels(entities, catalog, keep_unlisted=True)
        .select(
            *response_cols,
            "entity_pos",
            "rows",
            col("operator").isNotNull().alias("listed"),
        )
        .distinct()
        .groupBy(*response_cols)
        .agg(sum_if(col("listed"), col("rows")).alias("rows"))
    )


def summarize_polls(responses: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`summarize_responses` to one row per poll."""
    return responses.groupBy("collected_at").agg(
        count("*").alias("responses"),
        count_if(col("error") == FETCH_ERROR).alias("failed"),
        count_if(col("error") == CORRUPT_ERROR).alias("corrupt"),
        sum_if(col("feed") == TRIP_FEED, col("rows")).alias("trip_rows"),
        sum_if(col("feed") == VEHICLE_FEED, col("rows")).alias("vehicle_rows"),
    )


def find_fetch_failures(fetches: DataFrame) -> DataFrame:
    """Return failed fetches (non-null ``reason``) with ``poll_lost`` and ``next_fetched_at``.

    The next successful fetch is looked up within the same hour, then in an hourly aggregate, so a
    feed's full history is never sorted in a single task.
    """

    def next_success_time(order_col: str, *partition_cols: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return F.min("fetched_at").over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    fetched_at = F.min(when(col("reason").isNull(), col("collected_at"))).alias(
        "fetched_at"
    )
    hour = period_of("collected_at", HOUR).alias("hour")
    hourly_fetches = fetches.groupBy("feed", hour).agg(fetched_at)
    next_success_by_hour = hourly_fetches.select(
        "feed", "hour", next_success_time("hour", "feed").alias("beyond")
    )
    next_fetched_at = coalesce(
        next_success_time("collected_at", "feed", "hour"), "beyond"
    )
    polls = (
        fetches.groupBy("feed", hour, "collected_at")
        .agg(fetched_at)
        .join(next_success_by_hour, ["feed", "hour"])
        .withColumns(
            {"poll_lost": isnull("fetched_at"), "next_fetched_at": next_fetched_at}
        )
    )
    failures = fetches.filter(col("reason").isNotNull()).join(
        polls, ["feed", "collected_at"]
    )
    return failures.select(*fetches.columns, "poll_lost", "next_fetched_at")


def extract_route_references(entities: DataFrame) -> DataFrame:
    """Return one row per trip update and per vehicle report, with its ``feed`` and ``route_id``.

    Each entity kind is filtered separately to preserve nested column pruning. Checking a struct
    outside a filter would read all of its fields.
    """
    trips, vehicles = (
        filter_entities_by_kind(entities, kind).select(
            *ENTITY_KEY,
            "collected_at",
            lit(feed).alias("feed"),
            _entity_route_id(kind).alias("route_id"),
        )
        for kind, feed in (("trip_update", TRIP_FEED), ("vehicle", VEHICLE_FEED))
    )
    return trips.union(vehicles)


def compute_feed_quality(
    entities: DataFrame, late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count duplicate, late-arriving, incomplete and conflicting entities per UTC hour."""
    checks = _run_quality_checks(entities, late_threshold)
    counts_per_id = (
        checks.groupBy(*checks.columns)
        .count()
        .groupBy("collected_at", "part", "id")
        .agg(
            count("*").alias("entities"),
            F.sum(col("count") - 1).alias("repeats"),
            count_if("fault").alias("faults"),
        )
    )
    entity_count = col("entities")
    missing_id_count = when(col("id") == "", entity_count)
    conflict_count = when((col("id") != "") & (entity_count > 1), entity_count)
    metrics = {
        "entities": ("delivery", entity_count),
        "repeats": ("delivery", col("repeats")),
        "late": ("delivery", col("faults")),
        "no_trip_id": ("trip_update", missing_id_count),
        "no_stops": ("trip_update", col("faults")),
        "no_vehicle_id": ("vehicle", missing_id_count),
        "no_position": ("vehicle", col("faults")),
        "clashing_trips": ("trip_update", conflict_count),
        "clashing_vehicles": ("vehicle", conflict_count),
    }
    hour = period_start(period_of("collected_at", HOUR), HOUR)
    part = col("part")
    return counts_per_id.groupBy(hour.alias("hour_start")).agg(
        *(
            sum_if(part == metric_part, value).alias(name)
            for name, (metric_part, value) in metrics.items()
        )
    )


def unlisted_routes(entities: DataFrame, route_lists: DataFrame) -> DataFrame:
    """Find feed route ids missing from the route lists, with a suggested match if one exists."""
    unlisted = (
        extract_route_references(entities)
        .join(route_lists, "route_id", "left_anti")
        .distinct()
        .groupBy("route_id")
        .agg(
            count_if(col("feed") == TRIP_FEED).alias("trip_updates"),
            count_if(col("feed") == VEHICLE_FEED).alias("vehicle_reports"),
            F.min("collected_at").alias("first_seen"),
            F.max("collected_at").alias("last_seen"),
        )
    )
    normalized_id = translate(trim("route_id"), ascii_uppercase, ascii_lowercase).alias(
        "loose_id"
    )
    near_matches = route_lists.groupBy(normalized_id).agg(
        F.min("route_id").alias("near_match")
    )
    return (
        unlisted.select("*", normalized_id)
        .join(near_matches, "loose_id", "left")
        .drop("loose_id")
    )


def _run_quality_checks(entities: DataFrame, late_threshold: timedelta) -> DataFrame:
    """Return one row per entity and checked part, with its id and whether the check failed."""

    def run_check(
        part: str, df: DataFrame, id_col: Column, is_failure: Column
    ) -> DataFrame:
        result_cols = {
            "part": lit(part),
            "id": with_protobuf_default(id_col, ""),
            "fault": is_failure,
        }
        return df.withColumns(result_cols).select(
            *ENTITY_KEY, "collected_at", *result_cols
        )

    trips, vehicles = (
        filter_entities_by_kind(entities, kind) for kind in ("trip_update", "vehicle")
    )
    is_late = col("landed_at") > add_duration("collected_at", late_threshold)
    no_stops = zeroifnull(array_size("trip_update.stop_time_update.stop_sequence")) == 0
    no_position = isnull("vehicle.position.latitude") | isnull(
        "vehicle.position.longitude"
    )
    return (
        run_check("delivery", entities, lit(""), is_late)
        .union(
            run_check("trip_update", trips, col("trip_update.trip.trip_id"), no_stops)
        )
        .union(run_check("vehicle", vehicles, col("vehicle.vehicle.id"), no_position))
    )


def _entity_route_id(kind: str) -> Column:
    return with_protobuf_default(f"{kind}.trip.route_id", "")
