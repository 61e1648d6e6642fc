"""Test that skew-resistant windows, joins and graph algorithms match their naive equivalents."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from kerbwatch.functions.numbers import floor_div
from kerbwatch.jobs import discover_jobs
from kerbwatch.scale.components import connected_components
from kerbwatch.scale.joins import range_join, with_group_totals
from kerbwatch.scale.ordered import (
    with_balanced_blocks,
    with_previous,
    with_previous_within,
    with_running_total,
)
from kerbwatch.scale.quantiles import quantile, rank_histogram
from kerbwatch.scale.sizing import (
    BROADCAST_LIMIT_SETTING,
    RANGE_ROWS_SETTING,
    repartition_by_range,
    repartition_by_range_if_large,
    lookup,
    repartition_if_small,
)
from tests.support import (
    assert_same_table,
    at,
    collect_as_map,
    configured,
    get_physical_plan,
    collect_rows,
    rows_per_task,
    run_reference_sql,
    create_df,
    collect_sorted_tuples,
)

SORT_VALUES = Random(0).sample(range(-900, 900), 400)
GROUPS = {
    "hot": sorted(SORT_VALUES[:350]),
    None: sorted(SORT_VALUES[350:399]),
    "": SORT_VALUES[399:],
}


@pytest.fixture
def rows():
    """Return a skewed DataFrame with a hot key, a sparse null-key group and a single-row group."""
    records = [(key, value) for key, values in GROUPS.items() for value in values]
    return create_df("key string, place bigint", records).repartition(3)


def test_with_previous_crosses_block_boundaries_and_empty_blocks(rows):
    lagged = with_previous(rows, ["key"], ["place"], floor_div(col("place"), 10))
    actual = lagged.select("place", col("previous.place").alias("before"))
    expected = {
        b: a for values in GROUPS.values() for a, b in pairwise([None, *values])
    }
    assert collect_as_map(actual, "place", "before") == expected


@pytest.mark.parametrize("reach", [1, 4])
def test_previous_row_within_max_gap_is_matched_once(rows, reach):
    lagged = with_previous_within(rows, ["key"], ["place"], col("place"), reach)
    gaps = {b: b - a for values in GROUPS.values() for a, b in pairwise(values)}
    assert collect_as_map(lagged, "place", "gap") == {
        b: gap for b, gap in gaps.items() if gap <= reach
    }


def test_running_totals_accumulate_across_blocks(rows):
    value_col = col("place")
    totals = with_running_total(
        rows, ["key"], ["place"], floor_div(value_col, 100), value_col
    )
    expected = [
        (value, running_total, sum(values))
        for values in GROUPS.values()
        for value, running_total in zip(values, accumulate(values))
    ]
    assert collect_sorted_tuples(
        totals, "place", "running_total", "group_total"
    ) == sorted(expected)


def test_balanced_blocks_split_hot_key_and_preserve_sort_order(rows):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        balanced = with_balanced_blocks(rows, ["key"], ["place"])
    blocks = [
        block
        for _, block in collect_sorted_tuples(
            balanced.filter("key = 'hot'"), "place", "block"
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < len(blocks) / 2


def test_group_totals_are_joined_to_every_row(rows):
    totals = with_group_totals(rows, ["key"], "place", least=(F.min, "place"))
    expected = {value: values[0] for values in GROUPS.values() for value in values}
    assert collect_as_map(totals, "place", "least") == expected


def test_quantiles_are_exact_over_full_int32_range():
    rng = Random(0)
    values = sorted([rng.randrange(-(2**31), 2**31) for _ in range(140)] + [7] * 60)
    histogram = create_df("value int, count bigint", list(Counter(values).items()))
    percentiles = (1, 50, 90, 100)
    actual = rank_histogram(histogram, [], "value").agg(
        *(quantile(col("value"), p) for p in percentiles)
    )
    assert list(actual.first()) == [
        values[2 * percentile - 1] for percentile in percentiles
    ]


def test_range_join_matches_events_to_containing_intervals():
    rng = Random(0)
    times = [at("00:00") + timedelta(minutes=10 * step) for step in range(60)]
    intervals = [(rng.choice(times), rng.choice(times)) for _ in range(30)]
    joined = range_join(
        create_df("time timestamp", [(time,) for time in times]),
        col("time"),
        create_df("start timestamp, end timestamp", intervals),
        col("start"),
        col("end"),
    )
    expected = [
        (time, *interval)
        for time in times
        for interval in intervals
        if interval[0] <= time <= interval[1]
    ]
    assert collect_sorted_tuples(joined, "time", "start", "end") == sorted(expected)


def test_connected_components_handles_long_chain_star_and_self_loop():
    edges = [
        *pairwise(range(100)),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 300),
    ]
    members = defaultdict(set)
    for row in collect_rows(
        connected_components(create_df("node bigint, neighbour bigint", edges))
    ):
        members[row["component"]].add(row["node"])
    assert sorted(members.values(), key=min) == [
        set(range(100)),
        set(range(200, 260)),
        {300},
    ]


@pytest.mark.parametrize("limit, broadcast", [(5_000, True), (400, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, broadcast):
    with configured({BROADCAST_LIMIT_SETTING: limit}):
        lookup_df = lookup(spark.range(50))
    assert (
        "Broadcast" in get_physical_plan(spark.range(10**9).join(lookup_df, "id"))
    ) == broadcast
    assert lookup_df.count() == 50


@pytest.mark.parametrize(
    "name", ["measured_lost_km", "ghosts_in_outages", "stream_route_delay_windows"]
)
def test_results_match_reference_with_broadcast_disabled(spark, odd_town, name):
    with configured(
        {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_same_table(
            discover_jobs()[name](spark, odd_town), run_reference_sql(odd_town, name)
        )


def test_only_underpartitioned_input_is_repartitioned(spark):
    multi_partition_df = spark.range(100, numPartitions=64)
    single_partition_df = spark.range(100, numPartitions=1)
    assert repartition_if_small(multi_partition_df) is multi_partition_df
    assert "Exchange" in get_physical_plan(repartition_if_small(single_partition_df))


@pytest.mark.parametrize("count", [1_000, 3_000])
def test_range_partition_size_stays_bounded_as_hot_key_grows(spark, count):
    skewed_df = spark.range(count).withColumn("key", lit("hot"))
    with configured({RANGE_ROWS_SETTING: 100}):
        partitioned_df = repartition_by_range(skewed_df, "key", "id").withColumn(
            "task", spark_partition_id()
        )
    partition_sizes = Counter(collect_as_map(partitioned_df, "id", "task").values())
    assert partition_sizes.total() == count
    assert max(partition_sizes.values()) < 150


@pytest.mark.parametrize("count", [0, 400])
def test_small_input_skips_range_partitioning(spark, count):
    small_df = spark.range(count)
    with configured({RANGE_ROWS_SETTING: 100}):
        assert repartition_by_range_if_large(small_df, ["id"], then_by=[]) is small_df


@pytest.mark.parametrize("hot_rows, shuffles", [(0, 1), (600, 2)])
def test_only_oversized_groups_are_split_across_range_partitions(
    spark, hot_rows, shuffles
):
    df = spark.range(3_000).withColumn(
        "key", when(col("id") >= hot_rows, col("id") % 600)
    )
    with configured({RANGE_ROWS_SETTING: 100}):
        partitioned_df = repartition_by_range_if_large(df, ["key"], then_by=["id"])
    partition_sizes = rows_per_task(partitioned_df)
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 150
    assert (
        get_physical_plan(partitioned_df.groupBy("key").count()).count(") Exchange")
        == shuffles
    )
