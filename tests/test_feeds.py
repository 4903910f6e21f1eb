"""Tests that feeds lose no input, regardless of file modification times or batch boundaries."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from changewake import settings
from changewake.analytics.throughput import audit_lateness
from changewake.changelog.continuous import ALL_ORDERS, HIGH_VALUE_ORDERS
from changewake.plans import load_reference_sql
from changewake.storage.observations import ObservationTable
from changewake.streaming.alerts import SlotAlerts
from changewake.streaming.consumers import (
    FrameConsumer,
    TopicConsumer,
    WalConsumer,
    ingest,
)
from changewake.streaming.feeds import FileFeed, replay_table
from changewake.streaming.loaders import DeduplicatedTransactions
from changewake.streaming.reactions import QueryService
from changewake.streaming.runner import await_streams, start_stream
from changewake.streaming.sinks import to_reactions
from tests.brute_force import expected_frame_observations
from tests.builders import (
    at,
    change,
    write_feed_file,
    order,
    read_rows,
    build_relation_frame,
    build_row_frame,
)
from tests.compare import as_rows, assert_matches_sql, assert_same_rows

DAY = 86_400


def backdate(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * DAY,) * 2)


def create_feed_with_reversed_mtimes(
    spark, data_dir: str, table_name: str, sort_column: str, feed_dir: Path
) -> FileFeed:
    """Split a sorted table into three files, one per batch, with descending modification times."""
    rows = sorted(read_rows(data_dir, table_name), key=lambda row: row[sort_column])
    for index in range(3):
        write_feed_file(
            feed_dir,
            table_name,
            rows[index * len(rows) // 3 : (index + 1) * len(rows) // 3],
        )
        backdate(feed_dir / f"{index}.parquet", 10 * index)
    return FileFeed(spark, str(feed_dir), table_name, batch_files=1)


def process_files_sequentially(
    spark, start_job, table_name: str, feed_dir: Path, *batches: list[dict]
) -> None:
    for rows in batches:
        await_streams(
            start_job(
                FileFeed(spark, write_feed_file(feed_dir, table_name, rows), table_name)
            )
        )


def test_file_with_old_mtime_is_ingested_in_order(spark, small_dir, tmp_path):
    rows = sorted(
        read_rows(small_dir, "wal_transactions"), key=lambda row: row["received_at"]
    )
    for index, batch in enumerate([rows[:40], rows[40:]]):
        source = write_feed_file(tmp_path / "feed", "wal_transactions", batch)
        backdate(tmp_path / "feed" / f"{index}.parquet", 8 * index)
        await_streams(
            ingest(
                spark,
                WalConsumer(),
                source,
                f"{tmp_path}/table",
                f"{tmp_path}/position",
            )
        )
    table = ObservationTable(spark, f"{tmp_path}/table")
    assert_matches_sql(
        WalConsumer().stored(table),
        small_dir,
        load_reference_sql("ingest_wal_transactions"),
    )
    assert audit_lateness(table.read()).filter("late_events > 0").count() == 0


def test_topics_and_sources_can_share_checkpoint_directory(spark, tmp_path):
    records = [
        {"topic": name, "received_at": at(0), "record_value": "{}"} for name in "aab"
    ]
    first_source, second_source = [
        write_feed_file(tmp_path / name, "topic_records", records)
        for name in ("one", "two")
    ]
    for topic, source in [
        ("a", first_source),
        ("b", first_source),
        ("b", second_source),
        ("b", first_source),
    ]:
        await_streams(
            ingest(
                spark,
                TopicConsumer(topic),
                source,
                f"{tmp_path}/table",
                f"{tmp_path}/at",
            )
        )
    table = ObservationTable(spark, f"{tmp_path}/table")
    assert [TopicConsumer(topic).stored(table).count() for topic in "ab"] == [2, 2]


def test_frames_are_processed_in_frame_id_order(spark, small_dir, tmp_path):
    feed = create_feed_with_reversed_mtimes(
        spark, small_dir, "replication_frames", "frame_id", tmp_path / "a feed"
    )
    table = ObservationTable(spark, f"{tmp_path}/table")
    await_streams(FrameConsumer().start(feed, table, f"{tmp_path}/position"))
    expected = expected_frame_observations(read_rows(small_dir, "replication_frames"))
    assert_same_rows(FrameConsumer().stored(table), expected)


def test_continuous_queries_process_changes_in_log_order(spark, odd_dir, tmp_path):
    service = QueryService(spark, f"{tmp_path}/service")
    service.configure([ALL_ORDERS, HIGH_VALUE_ORDERS])
    feed = create_feed_with_reversed_mtimes(
        spark, odd_dir, "row_changes", "received_at", tmp_path / "feed"
    )
    await_streams(service.start(feed))
    reactions = to_reactions(service.moves.read())
    assert_matches_sql(
        reactions, odd_dir, load_reference_sql("continuous_query_reactions")
    )


@pytest.mark.parametrize(
    ("kind", "name", "column", "query"),
    [
        (SlotAlerts, "slot_snapshots", "taken_at", "stream_slot_alerts"),
        (
            DeduplicatedTransactions,
            "wal_transactions",
            "received_at",
            "stream_dedupe_redeliveries",
        ),
    ],
)
def test_order_sensitive_jobs_ignore_file_mtimes(
    spark, odd_dir, tmp_path, kind, name, column, query
):
    job = kind(spark, f"{tmp_path}/job")
    await_streams(
        job.start(
            create_feed_with_reversed_mtimes(
                spark, odd_dir, name, column, tmp_path / "feed"
            )
        )
    )
    assert_matches_sql(job.read(), odd_dir, load_reference_sql(query))


def test_late_change_is_recorded_in_full_and_duplicates_are_dropped(spark, tmp_path):
    service = QueryService(spark, f"{tmp_path}/service")
    first, late, last = (change(seq, 7, image=order(str(seq))) for seq in (1, 2, 3))
    batches = [first, last], [first, late], [late]
    process_files_sequentially(
        spark, service.start, "row_changes", tmp_path / "feed", *batches
    )
    expected = (
        7,
        2,
        "update",
        at(2),
        "c1",
        2,
        "USD",
        "NEW",
        at(0),
        at(0),
        "behind_later_change",
    )
    assert_same_rows(service.late.read(), [expected])


def test_late_poll_is_recorded(spark, tmp_path):
    job = SlotAlerts(spark, f"{tmp_path}/job")
    poll = {"host": "h", "slot_name": "s", "plugin": "p"}
    first, late, last = (poll | {"taken_at": at(second)} for second in (1, 2, 3))
    batches = [first, last], [first, late]
    process_files_sequentially(
        spark, job.start, "slot_snapshots", tmp_path / "feed", *batches
    )
    late_polls = job.late.read().select("taken_at", "plugin", "reason")
    assert_same_rows(late_polls, [(at(2), "p", "behind_later_poll")])


def test_original_arriving_after_redelivery_is_recorded_as_late(spark, tmp_path):
    job = DeduplicatedTransactions(spark, f"{tmp_path}/job")
    batches = [
        [{"lsn": 1, "received_at": at(second), "payload": "{}"}] for second in (5, 2, 9)
    ]
    process_files_sequentially(
        spark, job.start, "wal_transactions", tmp_path / "feed", *batches
    )
    assert_same_rows(job.read(), [(1, at(5), None, "{}")])
    assert_same_rows(job.late.read(), [(1, at(2), None, "{}", "behind_its_redelivery")])


def test_late_and_unknown_relation_frames_are_recorded_as_rejected(spark, tmp_path):
    table = ObservationTable(spark, f"{tmp_path}/table")
    insert_frame = build_row_frame("I", 1, ["7"])
    frames = [
        insert_frame,
        build_relation_frame(1, "orders", ["id"]),
        insert_frame,
        insert_frame,
    ]
    rows = [
        {"frame_id": frame_id, "session_id": 1, "received_at": at(0), "frame": frame}
        for frame_id, frame in enumerate(frames)
    ]

    def start_consumer(feed):
        return FrameConsumer().start(feed, table, f"{tmp_path}/position")

    late = rows.pop(2)
    process_files_sequentially(
        spark, start_consumer, "replication_frames", tmp_path / "feed", rows, [late]
    )
    assert_same_rows(FrameConsumer().stored(table).select("frame_id"), [(3,)])
    rejected = FrameConsumer().rejected(table).select("frame_id", "problem", "message")
    assert_same_rows(
        rejected, [(0, "unknown_relation", insert_frame), (2, "late", insert_frame)]
    )


def test_backlog_replay_bounds_batch_size_and_resumes_from_failed_batch(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    batches = []
    batch_tags = []
    session.conf.set(
        settings.BATCH_ROWS_PER_TASK.key,
        40 // settings.get_shuffle_task_count(session) + 1,
    )
    max_batch_rows = settings.BATCH_ROWS_PER_TASK.get(
        session
    ) * settings.get_shuffle_task_count(session)

    def process_batch(batch_df, batch_tag: str) -> None:
        batch_tags.append(batch_tag)
        if len(batch_tags) == 4:
            raise OSError("crash staged by the test")
        batches.append(sorted(as_rows(batch_df.select("id"))))

    feed = replay_table(session, odd_dir, "benchmark_events", "id")
    with pytest.raises(StreamingQueryException, match="crash staged"):
        await_streams(start_stream(feed, process_batch, str(tmp_path)))
    await_streams(start_stream(feed, process_batch, str(tmp_path)))
    expected = sorted((row["id"],) for row in read_rows(odd_dir, "benchmark_events"))
    assert [row for batch in batches for row in batch] == expected
    assert (
        batch_tags[3] == batch_tags[4] and max(map(len, batches)) <= max_batch_rows + 2
    )


def test_stream_failure_propagates_while_another_stream_is_active(
    spark, small_dir, tmp_path
):
    feed = FileFeed(spark, f"{small_dir}/benchmark_runs.parquet", "benchmark_runs")
    healthy_stream = start_stream(feed, lambda *_: None, f"{tmp_path}/one", "1 second")
    failing_stream = start_stream(feed, lambda *_: 1 / 0, f"{tmp_path}/two", "1 second")
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_streams(healthy_stream, failing_stream)
    assert not healthy_stream.isActive
