"""Test that jobs recover when executors lose all cached blocks and shuffle output."""

import pytest
from pyspark.sql import SparkSession

from kerbwatch.jobs import discover_jobs
from kerbwatch.plans import publishing
from kerbwatch.scale.sizing import RANGE_ROWS_SETTING
from kerbwatch.session import side_by_side
from kerbwatch.store.table import VersionedTable
from tests.support import assert_same_table, configured, run_reference_sql


def simulate_executor_storage_loss(spark: SparkSession) -> None:
    context = spark.sparkContext._jsc.sc()
    block_manager = context.env().blockManager().master()
    map_output_tracker = context.env().mapOutputTracker()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id, True)
    map_output_tracker.removeOutputsOnExecutor(context.env().executorId())


@pytest.mark.parametrize("name", ["loss_zones", "measured_lost_km"])
def test_checkpointed_result_is_readable_after_executor_loss(spark, odd_town, name):
    result = discover_jobs()[name](spark, odd_town)
    simulate_executor_storage_loss(spark)
    assert_same_table(result, run_reference_sql(odd_town, name))


def test_batch_is_recomputed_after_executor_loss_before_write(
    spark, odd_town, monkeypatch
):
    original_partitions_of = VersionedTable.partitions_of

    def get_partitions_then_drop_storage(table: VersionedTable, df) -> set[int]:
        affected_partitions = original_partitions_of(table, df)
        simulate_executor_storage_loss(spark)
        return affected_partitions

    monkeypatch.setattr(
        VersionedTable, "partitions_of", get_partitions_then_drop_storage
    )
    name = "stream_positions"
    assert_same_table(
        discover_jobs()[name](spark, odd_town), run_reference_sql(odd_town, name)
    )


def test_full_pipeline_recomputes_aggregated_sightings_after_executor_loss(
    spark, odd_town, monkeypatch
):
    def run_then_drop_storage(*args) -> list:
        results = side_by_side(*args)
        simulate_executor_storage_loss(spark)
        return results

    monkeypatch.setattr(publishing, "side_by_side", run_then_drop_storage)
    with configured({RANGE_ROWS_SETTING: 25}):
        findings = publishing.feed_to_findings(spark, odd_town)
    assert_same_table(findings, run_reference_sql(odd_town, "feed_to_findings"))
