"""Journeys: groups of trips that represent the same scheduled service under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitwise_not,
    col,
    count,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from kerbwatch.operators.timetable import call_block, with_seconds
from kerbwatch.scale.joins import with_group_totals
from kerbwatch.scale.keys import first_per_key
from kerbwatch.scale.ordered import with_running_total
from kerbwatch.session import checkpoint


def compute_stop_patterns(stop_times: DataFrame) -> DataFrame:
    """Compute ``start_secs`` and a stop ``pattern`` fingerprint for each trip's highest edition.

    The fingerprint is the stop count plus a 128-bit hash of the (position, stop id) pairs. Unlike
    the full stop list, it has a fixed size and supports partial aggregation.
    """
    edition_key = ["trip_id", "edition"]
    calls = with_seconds(stop_times)
    numbered_calls = with_running_total(
        calls, edition_key, ["stop_sequence"], call_block(), lit(1)
    )
    digests = (
        bit_xor(xxhash64(lit(seed), "running_total", "stop_id")) for seed in (1, 2)
    )
    editions = numbered_calls.groupBy(*edition_key).agg(
        F.min("departure_secs").alias("start_secs"),
        struct(count("*"), *digests).alias("pattern"),
    )
    return first_per_key(editions, ["trip_id"], bitwise_not("edition")).drop("edition")


def link_journeys(
    scheduled_trips: DataFrame, stop_times: DataFrame, flags: DataFrame
) -> DataFrame:
    """Assign each trip to a journey based on its route, direction, start time and stop pattern."""
    trips = checkpoint(
        scheduled_trips.select("trip_id", "route_id", "direction_id")
        .join(
            compute_stop_patterns(stop_times).filter(col("start_secs").isNotNull()),
            "trip_id",
        )
        .join(flags.select("trip_id", lit(1).alias("ghosts")), "trip_id", "left")
        .withColumns({"trips": lit(1), "ghosts": zeroifnull("ghosts")})
    )
    return with_group_totals(
        trips,
        ["route_id", "direction_id", "start_secs", "pattern"],
        salt_by="trip_id",
        journey_id=(F.min, "trip_id"),
        journey_trips=(F.sum, "trips"),
        journey_ghosts=(F.sum, "ghosts"),
    ).select(
        "trip_id",
        "route_id",
        "start_secs",
        "journey_id",
        "journey_trips",
        "journey_ghosts",
    )
