"""Check that the rows scanned by a small batch stay roughly constant as state size grows."""

import pytest

from changewake.changelog.continuous import ALL_ORDERS
from changewake.plans.live_queries import EXAMPLE_STATEMENTS
from changewake.streaming.feeds import FileFeed
from changewake.streaming.reactions import QueryService
from changewake.streaming.replicas import QueryTotals
from changewake.streaming.runner import await_streams
from changewake.streaming.sql_queries import SqlQueryService
from tests.builders import at, change, write_feed_file, order, table

ORDER = """string(id div 5) AS customer_id, CAST(id % 900 + 1 AS decimal(12,2)) AS amount,
    'USD' AS currency, 'NEW' AS status, now() AS created_at, now() AS updated_at"""


def orders(spark, size: int):
    return spark.sql(f"SELECT id, {ORDER} FROM range({size})")


def live_queries(spark, size: int, path):
    service = QueryService(spark, f"{path}/job")
    service.register(ALL_ORDERS)
    changelog_df = spark.sql(
        f"""SELECT -id - 1 AS seq, 'public.orders' AS table_name, 'insert' AS op,
        id AS row_id, now() AS commit_ts, struct({ORDER}) AS order_row FROM range({size})"""
    )
    changelog_df.write.parquet(f"{path}/feed")
    return service


def totals(spark, size: int, path):
    registry_df = table(
        spark, "query_registry", [{"query_id": "all", "registered_at": at(0)}]
    )
    job = QueryTotals(spark, f"{path}/job", registry_df)
    job.load_snapshot(orders(spark, size))
    return job


def sql_queries(spark, size: int, path):
    service = SqlQueryService(spark, f"{path}/job")
    customers_df = spark.sql(
        f"""SELECT id, string(id) AS external_customer_id, '' AS email,
        '' AS full_name, 'VIP' AS tier, now() AS created_at, now() AS updated_at
        FROM range({size // 5})"""
    )
    service.load_snapshots(orders(spark, size), customers_df)
    for query_id, statement in EXAMPLE_STATEMENTS.items():
        service.register(query_id, statement)
    return service


def count_scanned_rows(spark, stream) -> int:
    """Return the total rows a stream read from files, using Spark's per-stage input metrics."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(stream.runId)))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("build", [live_queries, totals, sql_queries])
def test_rows_scanned_per_batch_do_not_scale_with_state_size(spark, tmp_path, build):
    scanned_row_counts = []
    for size in (8_000, 400_000):
        path = tmp_path / str(size)
        job = build(spark, size, path)
        order_ids = range(17, size, size // 20)
        for rows in (
            [],
            [change(n, n, image=order(customer_id=str(n // 5))) for n in order_ids],
        ):
            feed_path = write_feed_file(path / "feed", "row_changes", rows)
            await_streams(
                stream := job.start(FileFeed(spark, feed_path, "row_changes"))
            )
        scanned_row_counts.append(count_scanned_rows(spark, stream))
    assert 0 < scanned_row_counts[1] < 2 * scanned_row_counts[0], scanned_row_counts
