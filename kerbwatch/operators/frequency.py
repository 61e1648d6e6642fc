"""Bus service frequency within walking distance of each stop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lag,
    when,
)

from kerbwatch.functions.geo import (
    grid_cells_within_radius,
    grid_cell,
    is_valid_location,
    haversine_metres,
    point_from_columns,
)
from kerbwatch.functions.numbers import clip
from kerbwatch.operators.timetable import per_service_date
from kerbwatch.scale.keys import window_by
from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint

WALK_METRES = 400
CORE_SECONDS = (7 * 3600, 19 * 3600)
TIER_MINUTES = (10, 15)

_IS_REAL_BY_KIND = {"planned": False, "real": True}
_COORDINATE_COLUMNS = ["stop_lat", "stop_lon"]


def compute_longest_gaps(call_times: DataFrame) -> DataFrame:
    """Compute the longest service gap in core hours per stop and day from ``get_call_times`` rows.

    Calls are deduplicated by second first, so the number of seconds in the core hours bounds the
    size of each sorted window partition.
    """
    (core_start, core_end), partition_cols = CORE_SECONDS, [
        "stop_id",
        "service_date",
        "is_real",
    ]
    second = col("second")
    gap = second - lag(second, default=core_start).over(
        window_by(*partition_cols).orderBy(second)
    )

    def max_gap(is_real: bool) -> Column:
        matches_kind = col("is_real") == is_real
        trailing_gap = core_end - F.max(
            when(matches_kind, second).otherwise(core_start)
        )
        return greatest(F.max(when(matches_kind, col("gap"))), trailing_gap).cast("int")

    return (
        call_times.select(
            *partition_cols, clip(second, core_start, core_end).alias("second")
        )
        .distinct()
        .withColumn("gap", gap)
        .groupBy("stop_id", "service_date")
        .agg(
            *(
                max_gap(is_real).alias(f"{kind}_gap")
                for kind, is_real in _IS_REAL_BY_KIND.items()
            )
        )
    )


def classify_service_frequency(
    gaps: DataFrame, bus_stops: DataFrame, walk_metres: float = WALK_METRES
) -> DataFrame:
    """Return each stop's gaps, the minimum gaps within walking distance and their frequency tiers.

    Covers every stop with valid coordinates on each day in the :func:`compute_longest_gaps` output.
    """
    gaps = checkpoint(gaps)
    stop_point = point_from_columns(*_COORDINATE_COLUMNS)
    gap_cols = [f"{kind}_gap" for kind in _IS_REAL_BY_KIND]
    stops = bus_stops.filter(is_valid_location(stop_point)).select(
        "stop_id", *_COORDINATE_COLUMNS
    )
    dates = gaps.agg(collect_set("service_date")).scalar()
    stop_days = checkpoint(
        per_service_date(stops.withColumn("service_dates", dates))
        .join(gaps, ["stop_id", "service_date"], "left")
        .fillna(CORE_SECONDS[1] - CORE_SECONDS[0], gap_cols)
    )

    # Deduplicate stops by coordinates, and limit the spatial self-join to nearby grid cells.
    locations = stops.select(*_COORDINATE_COLUMNS).distinct()
    neighbour_cols = ["to_lat", "to_lon"]
    neighbour_point = point_from_columns(*neighbour_cols)
    walkable_pairs = (
        locations.withColumn(
            "cell",
            explode(grid_cells_within_radius(stop_point, walk_metres, walk_metres)),
        )
        .join(
            locations.toDF(*neighbour_cols).withColumn(
                "cell", grid_cell(neighbour_point, walk_metres)
            ),
            "cell",
        )
        .filter(haversine_metres(stop_point, neighbour_point) <= walk_metres)
    )
    nearby_gaps = (
        stop_days.withColumnsRenamed(dict(zip(_COORDINATE_COLUMNS, neighbour_cols)))
        .join(lookup(walkable_pairs), neighbour_cols)
        .groupBy(*_COORDINATE_COLUMNS, "service_date")
        .agg(*(F.min(column).alias(f"near_{column}") for column in gap_cols))
    )
    return stop_days.join(nearby_gaps, [*_COORDINATE_COLUMNS, "service_date"]).select(
        "stop_id",
        "service_date",
        *gap_cols,
        *(f"near_{column}" for column in gap_cols),
        *(
            _frequency_tier(col(f"near_{kind}_gap")).alias(f"{kind}_tier")
            for kind in _IS_REAL_BY_KIND
        ),
    )


def _frequency_tier(gap: Column) -> Column:
    return coalesce(*(when(gap <= 60 * minutes, minutes) for minutes in TIER_MINUTES))
