"""Compute the earliest arrival by bus at each stop from the timetable.

Each day's hops are partitioned into shards of bounded size. In each iteration, every shard relaxes
its hops to convergence from the known arrival times, and the earliest arrival per stop is kept.
Hops that can no longer improve an arrival are then pruned, so later iterations are small. The
loop ends when no arrival improves, or when each day's remaining hops fit in a single shard.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from kerbwatch.operators.timetable import (
    join_current_calls,
    per_service_date,
    with_seconds,
)
from kerbwatch.scale.ordered import with_previous
from kerbwatch.scale.sizing import lookup
from kerbwatch.session import checkpoint

HOPS_PER_SHARD = 1_000_000

_ARRIVALS_SCHEMA = "service_date date, stop_id string, arrives int"


def build_timetable_hops(
    scheduled_trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Return the fastest hop between consecutive timed stops per date, stop pair and departure.

    The output size is bounded by the network and its departure times, however many trips share a
    hop. ``ride`` is a sharding key that keeps neighbouring hops of a trip together.
    """
    trip_dates = scheduled_trips.select("trip_id", "service_dates")
    calls = with_seconds(join_current_calls(stop_times, trip_dates)).select(
        *trip_dates.columns,
        "block",
        "stop_sequence",
        "stop_id",
        "arrival_secs",
        "departure_secs",
    )
    timed_calls = checkpoint(calls).dropna()
    hops = with_previous(
        timed_calls, ["trip_id"], ["stop_sequence"], col("block")
    ).select(
        "service_dates",
        xxhash64("trip_id", "block").alias("ride"),
        col("previous.stop_id").alias("from_stop"),
        col("previous.departure_secs").alias("departs"),
        col("stop_id").alias("to_stop"),
        col("arrival_secs").alias("arrives"),
    )
    return (
        per_service_date(hops.where(col("arrives") >= col("departs")))
        .groupBy("service_date", "from_stop", "to_stop", "departs")
        .agg(F.min("arrives").alias("arrives"), F.min("ride").alias("ride"))
    )


def compute_earliest_arrivals(
    hops: DataFrame, origins: DataFrame, hops_per_shard: int = HOPS_PER_SHARD
) -> DataFrame:
    """Compute each stop's earliest arrival from ``origins``, with unlimited zero-cost transfers.

    Both ``origins`` and the result have the columns ``service_date``, ``stop_id`` and ``arrives``.
    """

    def relax_shard(shard: pd.DataFrame) -> pd.DataFrame:
        codes, stops = pd.factorize(pd.concat([shard["from_stop"], shard["to_stop"]]))
        source, target = np.split(codes, 2)
        departs, arrives = shard["departs"].to_numpy(), shard["arrives"].to_numpy(float)
        initial = np.full(len(stops), np.inf)
        initial[source] = shard["ready"].to_numpy(float, na_value=np.inf)
        earliest = initial.copy()
        while (
            can_relax := (earliest[source] <= departs) & (arrives < earliest[target])
        ).any():
            np.minimum.at(earliest, target[can_relax], arrives[can_relax])
            can_improve = arrives < earliest[target]
            source, target, departs, arrives = (
                a[can_improve] for a in (source, target, departs, arrives)
            )
        is_improved = earliest < initial
        updates = pd.DataFrame(
            {
                "stop_id": stops[is_improved],
                "arrives": earliest[is_improved].astype("int32"),
            }
        )
        return updates.assign(service_date=shard["service_date"].iloc[0])

    earliest = lookup(origins)
    while True:
        hops = checkpoint(
            hops.join(
                _rename_arrival_columns(earliest, "to_stop", "to_beat"),
                ["service_date", "to_stop"],
                "left",
            )
            .where(col("to_beat").isNull() | (col("arrives") < col("to_beat")))
            .drop("to_beat")
        )
        (max_daily_hops,) = (
            hops.groupBy("service_date").count().agg(F.max("count")).first()
        )
        num_shards = ceil((max_daily_hops or 1) / hops_per_shard)
        improved = checkpoint(
            hops.join(
                _rename_arrival_columns(earliest, "from_stop", "ready"),
                ["service_date", "from_stop"],
                "left",
            )
            .groupBy("service_date", pmod("ride", num_shards))
            .applyInPandas(relax_shard, _ARRIVALS_SCHEMA)
        )
        earliest = lookup(
            earliest.unionByName(improved)
            .groupBy("service_date", "stop_id")
            .agg(F.min("arrives").alias("arrives"))
        )
        if num_shards == 1 or improved.isEmpty():
            return earliest


def compute_reach_from_zone(
    scheduled_trips: DataFrame,
    stop_times: DataFrame,
    bus_stops: DataFrame,
    zone_id: str,
    start_secs: int,
    hops_per_shard: int = HOPS_PER_SHARD,
) -> DataFrame:
    """Compute ``travel_secs`` to each stop reachable from a zone, per service date."""
    dates = per_service_date(scheduled_trips).agg(collect_set("service_date")).scalar()
    origins = (
        bus_stops.where(col("zone_id") == zone_id)
        .select(
            "stop_id", dates.alias("service_dates"), lit(start_secs).alias("arrives")
        )
        .transform(per_service_date)
    )
    hops = build_timetable_hops(scheduled_trips, stop_times).where(
        col("departs") >= start_secs
    )
    return compute_earliest_arrivals(hops, origins, hops_per_shard).select(
        "service_date", "stop_id", (col("arrives") - start_secs).alias("travel_secs")
    )


def _rename_arrival_columns(
    arrivals: DataFrame, stop_column: str, time_column: str
) -> DataFrame:
    return arrivals.withColumnsRenamed({"stop_id": stop_column, "arrives": time_column})
