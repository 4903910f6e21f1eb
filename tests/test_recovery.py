"""Check that streaming jobs match batch results despite restarts and a crash between input batches."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

import pytest
from pyspark.errors import StreamingQueryException

from changewake.changelog.continuous import RESULT_FIELDS, read_queries
from changewake.changelog.log import order_changes
from changewake.operators.ranges import build_range_filter
from changewake.plans import load_reference_sql
from changewake.plans.live_queries import EXAMPLE_STATEMENTS
from changewake.sources.tables import read_table, read_tables
from changewake.storage.observations import ObservationTable
from changewake.storage.tables import Table
from changewake.streaming import consumers
from changewake.streaming.alerts import DeliveryAlerts, SlotAlerts
from changewake.streaming.feeds import FileFeed
from changewake.streaming.joins import OrdersWithCustomers
from changewake.streaming.loaders import DeduplicatedTransactions, SampleLoader
from changewake.streaming.reactions import QueryService
from changewake.streaming.recorder import RunRecorder
from changewake.streaming.replicas import QueryTotals, Replica, TopicReplica
from changewake.streaming.runner import await_streams
from changewake.streaming.sql_queries import SqlQueryService
from changewake.streaming.windows import LiveMedians, LiveThroughput
from tests.brute_force import expected_frame_observations
from tests.builders import write_feed_file, frame, read_rows
from tests.compare import assert_matches_sql, assert_same_rows


def plain(job_class):
    def build_job(spark, _data_dir, path):
        job = job_class(spark, path)
        return job.start, job.read

    return build_job


def make_consumer_job_builder(consumer):
    def build_job(spark, _data_dir, path):
        table = ObservationTable(spark, f"{path}/table")
        return lambda feed: consumer.start(feed, table, path), lambda: consumer.stored(
            table
        )

    return build_job


def replica(spark, data_dir, path):
    job = Replica(spark, path)
    job.load_snapshot(read_table(spark, data_dir, "order_snapshot"))
    return lambda changelog: job.start(changelog.transform(order_changes)), job.read


def totals(spark, data_dir, path):
    job = QueryTotals(spark, path, read_table(spark, data_dir, "query_registry"))
    job.load_snapshot(read_table(spark, data_dir, "order_snapshot"))
    return job.start, job.read


def live_queries(spark, data_dir, path):
    service = QueryService(spark, path)
    service.configure(read_queries(read_table(spark, data_dir, "query_registry")))
    columns = ["query_id", "seq", "change", "endpoint", "id", *RESULT_FIELDS]
    return service.start, lambda: service.moves.read().filter(
        "change != 'deleted'"
    ).select(columns)


def joined(spark, data_dir, path):
    job = OrdersWithCustomers(spark, path)
    job.load_snapshots(
        *read_tables(spark, data_dir, "order_snapshot", "customer_snapshot")
    )
    return job.start, job.read


def recorded_runs(spark, data_dir, path):
    runs_df, slot_snapshots_df = read_tables(
        spark, data_dir, "benchmark_runs", "slot_snapshots"
    )
    recorder = RunRecorder(spark, path, lambda: slot_snapshots_df)
    if recorder.runs.is_new():
        recorder.open_runs(runs_df)
        recorder.close_runs(runs_df.filter("ended_at IS NOT NULL"))

    def read_results():
        recorder.measure_open_runs()
        return recorder.read()

    return recorder.start, read_results


def sql_queries(spark, data_dir, path):
    service = SqlQueryService(spark, path)
    service.load_snapshots(
        *read_tables(spark, data_dir, "order_snapshot", "customer_snapshot")
    )
    for query_id in EXAMPLE_STATEMENTS.keys() - service.statements().keys():
        service.register(query_id, EXAMPLE_STATEMENTS[query_id])
    return service.start, service.results


# Maps each named query to its job builder and the arrival-order column, if any, of each feed.
JOBS: dict[str, tuple[Callable, dict[str, str | None]]] = {
    "ingest_wal_transactions": (
        make_consumer_job_builder(consumers.WalConsumer()),
        {"wal_transactions": None},
    ),
    "ingest_topic_envelopes": (
        make_consumer_job_builder(consumers.TopicConsumer()),
        {"topic_records": None},
    ),
    "ingest_webhook_requests": (
        make_consumer_job_builder(consumers.WebhookConsumer()),
        {"webhook_requests": None},
    ),
    "ingest_replication_frames": (
        make_consumer_job_builder(consumers.FrameConsumer()),
        {"replication_frames": "frame_id"},
    ),
    "live_query_registration": (live_queries, {"row_changes": "seq"}),
    "free_form_continuous_queries": (sql_queries, {"row_changes": None}),
    "stream_orders_with_customers": (joined, {"row_changes": None}),
    "record_runs": (recorded_runs, {"benchmark_events": None}),
    "stream_current_orders": (replica, {"row_changes": None}),
    "stream_query_totals": (totals, {"row_changes": None}),
    "stream_topic_replica": (plain(TopicReplica), {"topic_records": None}),
    "stream_throughput_5s": (plain(LiveThroughput), {"benchmark_events": None}),
    "stream_median_latency_5s": (plain(LiveMedians), {"benchmark_events": None}),
    "stream_dedupe_redeliveries": (
        plain(DeduplicatedTransactions),
        {"wal_transactions": "received_at"},
    ),
    "load_metric_samples": (plain(SampleLoader), {"metric_samples": None}),
    "stream_slot_alerts": (plain(SlotAlerts), {"slot_snapshots": "taken_at"}),
    "stream_unconfirmed_changes": (
        plain(DeliveryAlerts),
        {"row_changes": None, "benchmark_events": None},
    ),
}


@dataclass
class FaultInjector:
    """Simulate a crash by failing a micro-batch after it commits its first write."""

    publish: Callable = Table._publish
    first: threading.Lock = field(default_factory=threading.Lock)

    def after_one_write(self, *args) -> None:
        if self.first.acquire(blocking=False):
            self.publish(*args)
        raise OSError("crash staged by the test")


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_restarts_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    build_job, feeds = JOBS[name]

    def run_job(crash: bool = False):
        start_job, read_results = build_job(spark, odd_dir, f"{tmp_path}/job")
        with monkeypatch.context() as patch:
            if crash:
                injector = FaultInjector()
                patch.setattr(
                    Table, "_publish", lambda *args: injector.after_one_write(*args)
                )
            await_streams(
                start_job(
                    *(FileFeed(spark, f"{tmp_path}/{feed}", feed) for feed in feeds)
                )
            )
        return read_results

    for batch_index in range(3):
        for feed, sort_column in feeds.items():
            rows = sorted(
                read_rows(odd_dir, feed), key=lambda row: row.get(sort_column, 0)
            )
            begin = batch_index * len(rows) // 3
            end = (batch_index + 1) * len(rows) // 3
            write_feed_file(tmp_path / feed, feed, rows[begin:end])
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="crash staged"):
                run_job(crash=True)
        read_results = run_job()

    if reference_sql := load_reference_sql(name):
        assert_matches_sql(read_results(), odd_dir, reference_sql)
    else:
        assert_same_rows(
            read_results(),
            expected_frame_observations(read_rows(odd_dir, "replication_frames")),
        )


def test_range_filter_excludes_gap_between_outlier_and_other_keys(spark):
    batch_df = frame(
        spark, "id bigint", [(value,) for value in [-7, *range(9_000, 9_500)]]
    )
    assert_same_rows(
        spark.range(-100, 10_000).filter(build_range_filter(batch_df, "id")), batch_df
    )
    assert (
        spark.range(5).filter(build_range_filter(batch_df.limit(0), "id")).count() == 0
    )
