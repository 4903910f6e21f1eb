"""Tests for feed decoding that SQL cannot express, rejected messages and end-to-end scenarios."""

import json
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from changewake.plans import capture, load_reference_sql
from changewake.sources.tables import read_table, table_path
from changewake.sources.topic import from_kafka
from changewake.storage.observations import ObservationTable
from changewake.streaming.consumers import (
    FrameConsumer,
    TopicConsumer,
    WalConsumer,
    WebhookConsumer,
    ingest,
)
from changewake.streaming.runner import await_streams
from changewake.streaming.scenarios import ParallelCapture, rerun_scenario
from tests.brute_force import expected_frame_observations
from tests.builders import (
    at,
    build_begin_frame,
    write_feed_file,
    read_rows,
    build_relation_frame,
    build_row_frame,
    table,
    write_tables,
)
from tests.compare import as_rows, assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "medium_dir"), ("strained", "odd_dir")]
)
def test_frame_ingestion_matches_sequential_reference(request, session, folder):
    spark, data_dir = map(request.getfixturevalue, (session, folder))
    expected = expected_frame_observations(read_rows(data_dir, "replication_frames"))
    assert {filtered for _, filtered, *_ in expected} == {False, True}
    assert_same_rows(capture.ingest_replication_frames(spark, data_dir), expected)


def test_frame_scenario_summarizes_unfiltered_and_filtered_rows(spark, odd_dir):
    latencies = defaultdict(list)
    for *_, latency, _, _, notes in expected_frame_observations(
        read_rows(odd_dir, "replication_frames")
    ):
        latencies["drasi-filtered" if "filtered" in notes else "drasi"].append(latency)
    rows = as_rows(capture.scenario_frames_rerun(spark, odd_dir))
    summary = {name: stats for name, *stats in rows}
    assert summary.keys() == latencies.keys()
    for name, values in latencies.items():
        non_null = [value for value in values if value is not None]
        expected = [
            len(values),
            np.mean(non_null),
            *np.quantile(non_null, [0.5, 0.95, 0.99]),
        ]
        assert summary[name] == pytest.approx(expected, abs=0.00501)


def test_truncated_frames_are_rejected(spark):
    valid_frames = [
        build_begin_frame(at(0)),
        build_relation_frame(1, "orders", ["id", "é"]),
        build_row_frame("I", 1, ["1", None, ""]),
        build_row_frame("U", 1, ["1", "é"], ["1", "x"]),
        build_row_frame("D", 1, None, ["1"]),
    ]
    invalid_frames = [
        data[:length] for data in valid_frames for length in range(len(data))
    ]
    # Deliberately corrupt frames: a declared value length of 4 GB, and an unknown value type.
    invalid_frames += [b"I\0\0\0\1N\0\1t\xff\xff\xff\xff1", b"I\0\0\0\1N\0\1?"]
    rows = [
        {"frame_id": n, "session_id": 1, "frame": data}
        for n, data in enumerate(valid_frames + invalid_frames)
    ]
    decoded = FrameConsumer().decode(table(spark, "replication_frames", rows))
    expected = [("cut" if data else "empty", data) for data in invalid_frames]
    assert_same_rows(decoded.select("problem", "frame").dropna(), expected)


def test_tolerant_mode_keeps_changes_without_commit_timestamp(strained, odd_dir):
    statement = load_reference_sql("ingest_wal_transactions").replace(
        "WHERE commit_ts IS NOT NULL", ""
    )
    result = capture.ingest_wal_tolerant(strained, odd_dir)
    assert result.filter("source_commit_ts IS NULL").count() > 0
    assert result.filter("(payload_bytes > 0) IS NOT TRUE").count() == 0
    expected_sql = f"SELECT * EXCLUDE (payload_bytes) FROM ({statement})"
    assert_matches_sql(result.drop("payload_bytes"), odd_dir, expected_sql)


def test_tolerant_mode_computes_payload_size_per_change(spark):
    elements = [
        {"kind": "delete"},
        {"columnnames": ["id", "memo"], "columnvalues": [1, "空"]},
    ]
    rows = [
        {"lsn": 1, "received_at": at(0), "payload": json.dumps({"change": elements})}
    ]
    decoded = WalConsumer(tolerant=True).decode(table(spark, "wal_transactions", rows))
    compact_json = [
        json.dumps(element, separators=(",", ":"), ensure_ascii=False)
        for element in elements
    ]
    expected = [
        (ordinal, len(text.encode())) for ordinal, text in enumerate(compact_json)
    ]
    assert_same_rows(decoded.select("ordinal", "payload_bytes"), expected)


def test_rejected_messages_are_stored_and_counted_by_reason(spark, tmp_path):
    # All messages are synthetic and deliberately invalid.
    base_record = {
        "topic": "dbserver1.public.orders",
        "partition_no": 0,
        "record_offset": 1,
    }
    payloads = ["keepalive", "[]", '{"change": 5}', '{"change": [{}, {}]}']
    values = [None, '{"op"', '{"payload": null}']
    feeds = {
        "wal_transactions": [{"payload": payload} for payload in payloads],
        "topic_records": [base_record | {"record_value": value} for value in values],
        "webhook_requests": [
            {"request_id": 1, "endpoint": "/health", "body": '{"event_id": "1"}'},
            {"request_id": 2, "endpoint": "/events", "body": "{'event_id': '1'}"},
            {"request_id": 3, "endpoint": "/events", "body": '{"event_id": 1}'},
            {
                "request_id": 4,
                "endpoint": "/events",
                "body": '{"event_id": "", "query_id": 1}',
            },
        ],
        "replication_frames": [{"frame": b""}, {"frame": b"C"}],
    }
    data_dir = write_tables(tmp_path / "data", feeds)
    webhook_reasons = [
        "unknown_endpoint",
        "not_json_object",
        "bad_event_id",
        "bad_query_id",
    ]
    assert_same_rows(
        capture.rejected_messages(spark, data_dir).select("feed", "reason", "messages"),
        [
            ("wal_transactions", "malformed_message", 3),
            ("wal_transactions", "no_commit_time", 1),
            ("topic_records", "not_json_object", 1),
            ("topic_records", "no_envelope", 1),
            ("replication_frames", "empty", 1),
            *(("webhook_requests", reason, 1) for reason in webhook_reasons),
        ],
    )

    source = table_path(data_dir, "webhook_requests")
    target = f"{tmp_path}/table"
    await_streams(
        ingest(spark, WebhookConsumer(), source, target, f"{tmp_path}/position")
    )
    rejected = WebhookConsumer().rejected(ObservationTable(spark, target))
    expected = [
        (request["request_id"], reason, request["body"].encode())
        for request, reason in zip(feeds["webhook_requests"], webhook_reasons)
    ]
    assert_same_rows(rejected.select("request_id", "problem", "message"), expected)
    assert ObservationTable(spark, target).read().count() == 0


def test_kafka_rows_decode_like_stored_records(spark, odd_dir):
    records = read_table(spark, odd_dir, "topic_records")
    kafka_records = records.selectExpr(
        *("binary(record_key) AS key", "binary(record_value) AS value", "topic"),
        *(
            "partition_no AS partition",
            "record_offset AS offset",
            "broker_ts AS timestamp",
        ),
    )
    timing_columns = ["received_at", "observed_at", "latency_ms"]
    assert_same_rows(
        TopicConsumer().decode(from_kafka(kafka_records, "live")).drop(*timing_columns),
        TopicConsumer()
        .decode(records.withColumn("run_label", F.lit("live")))
        .drop(*timing_columns),
    )


def test_scenario_rerun_is_idempotent(spark, small_dir, tmp_path):
    events = read_table(spark, small_dir, "benchmark_events")
    observations = ObservationTable(spark, f"{tmp_path}/table").replace(events)
    results = []
    for _ in range(2):
        source = table_path(small_dir, "replication_frames")
        rerun_scenario(observations, FrameConsumer(), source, f"{tmp_path}/position")
        results.append(as_rows(observations.read().drop("id")))
    assert_same_rows(*results)
    assert_same_rows(
        *(df.filter("approach != 'drasi'") for df in (observations.read(), events))
    )
    expected = expected_frame_observations(read_rows(small_dir, "replication_frames"))
    assert observations.read("drasi").select("id").distinct().count() == len(expected)


def test_consumers_stop_and_resume_independently(spark, small_dir, tmp_path):
    wal, topic = WalConsumer(), TopicConsumer()

    def write_feeds(row_slice: slice) -> list:
        return [
            (
                consumer,
                write_feed_file(
                    tmp_path / consumer.feed,
                    consumer.feed,
                    read_rows(small_dir, consumer.feed)[row_slice],
                ),
            )
            for consumer in (wal, topic)
        ]

    def process_all_available() -> None:
        for stream in job.streams.values():
            stream.processAllAvailable()

    observations = ObservationTable(spark, f"{tmp_path}/table")
    job = ParallelCapture(
        observations, write_feeds(slice(40)), f"{tmp_path}/position", 1, "0 seconds"
    )
    try:
        job.resume()
        process_all_available()
        job.stop(wal.feed)
        count_at_stop = wal.stored(observations).count()
        write_feeds(slice(40, None))
        process_all_available()
        assert wal.stored(observations).count() == count_at_stop
        assert_matches_sql(
            topic.stored(observations),
            small_dir,
            load_reference_sql("ingest_topic_envelopes"),
        )
        job.resume(wal.feed)
        process_all_available()
    finally:
        job.stop()
    assert_matches_sql(
        wal.stored(observations),
        small_dir,
        load_reference_sql("ingest_wal_transactions"),
    )
    assert_same_rows(as_rows(job.comparison()), replace(job, interval=None).run())
