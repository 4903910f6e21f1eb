"""Tests for physical plan properties that affect performance at scale."""

import re
import uuid

import pytest
from pyspark.sql import DataFrame

from changewake.analytics.listings import recent_observations
from changewake.changelog.log import compact
from changewake.plans import audits, monitoring, get_named_queries, orders, reports
from changewake.sources.messages import repartition_for_decoding
from changewake.sources.tables import read_table


def get_formatted_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute `df` and return the total shuffle write bytes reported by Spark."""
    sc = df.sparkSession.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        df.write.format("noop").mode("overwrite").save()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
    )


@pytest.mark.parametrize(
    "name",
    [
        "query_fan_out",
        "result_set_diff",
        "current_query_results",
        "consumer_backlog",
        "late_observation_audit",
        "capture_gap_episodes",
        "capture_completeness",
        "run_aligned_throughput",
        "run_overhead_report",
        "order_changes_with_customer_tier",
        "side_by_side_comparison",
        "rejected_messages",
    ],
)
def test_plan_avoids_cartesian_broadcast_single_partition_and_python(
    strained, odd_dir, name
):
    plan = get_formatted_plan(get_named_queries()[name](strained, odd_dir))
    assert not re.search(
        "CartesianProduct|Broadcast|SinglePartition|Python|InArrow", plan
    )


def test_predicate_pushdown_and_nested_column_pruning(spark, small_dir):
    plan = get_formatted_plan(orders.order_status_rollup(spark, small_dir))
    assert "EqualTo(table_name,public.orders)" in plan
    assert "order_row:struct<amount:decimal(12,2),status:string>" in plan
    plan = get_formatted_plan(monitoring.memory_used(spark, small_dir))
    assert re.search(r"PushedFilters: .*In\(metric", plan)


def test_latest_rows_are_limited_before_shuffle(spark, small_dir):
    assert "row_number(), 5, Partial" in get_formatted_plan(
        reports.latest_per_approach(spark, small_dir)
    )


def test_large_top_k_cutoff_is_pushed_down(spark, small_dir):
    plan = get_formatted_plan(
        recent_observations(read_table(spark, small_dir, "benchmark_events"), rows=20)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(observed_at", plan)


def test_each_message_is_parsed_once(spark, small_dir):
    plan = get_formatted_plan(audits.replica_divergence(spark, small_dir))
    message_parses = 2
    change_parses = 1
    envelope_field_parses = 3
    assert plan.count("concat({") == message_parses
    assert (
        plan.count("from_json")
        == message_parses + change_parses + envelope_field_parses
    )


def test_decoding_skips_repartition_when_scan_has_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert repartition_for_decoding(df) is df


def test_compaction_shuffles_row_images_once(spark, medium_dir):
    changelog_df = read_table(spark, medium_dir, "row_changes")
    single_shuffle_bytes = measure_shuffle_bytes(
        changelog_df.drop("txn_id", "received_at").repartition("seq")
    )
    assert 0 < measure_shuffle_bytes(compact(changelog_df)) < 1.5 * single_shuffle_bytes
