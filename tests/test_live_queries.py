"""Tests for registering queries on a running stream and routing their results."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from changewake.changelog.continuous import (
    ALL_ORDERS,
    HIGH_VALUE_ORDERS,
    ContinuousQuery,
)
from changewake.streaming.consumers import WebhookConsumer
from changewake.streaming.feeds import FileFeed
from changewake.streaming.reactions import QueryService
from changewake.streaming.runner import await_streams
from changewake.streaming.sql_queries import SqlQueryService
from tests.builders import at, change, write_feed_file, order, table
from tests.compare import as_rows, assert_same_rows


def lines(sink_df) -> list[dict]:
    return [json.loads(line) for (line,) in sorted(as_rows(sink_df))]


def test_query_registered_mid_stream_starts_empty(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    cancelled_query = ContinuousQuery(
        "cancelled", statuses=("CANCELLED",), endpoint="/../to check/[x]"
    )
    service = QueryService(spark, f"{tmp_path}/service")
    service.register(ALL_ORDERS)
    write_feed_file(
        feed_dir, "row_changes", [change(1, 7, "insert", order(status="CANCELLED"))]
    )
    stream = service.start(
        FileFeed(spark, str(feed_dir), "row_changes"), interval="0 seconds"
    )
    try:
        stream.processAllAvailable()
        QueryService(spark, f"{tmp_path}/service").register(cancelled_query)
        duplicate = change(1, 7, "insert", order(status="CANCELLED"))
        write_feed_file(
            feed_dir,
            "row_changes",
            [duplicate, change(2, 7, "update", order(status="CANCELLED"))],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()

    assert_same_rows(
        service.moves.read().select("query_id", "seq", "change"),
        [
            ("all-orders", 1, "added"),
            ("all-orders", 2, "updated"),
            ("cancelled", 2, "added"),
        ],
    )
    assert_same_rows(service.results(), [("all-orders", 7, 2), ("cancelled", 7, 2)])
    assert_same_rows(
        service.current_rows("cancelled"), [(7, "c1", 100, "CANCELLED", at(0))]
    )
    assert service.late.read().count() == 0
    payloads = lines(service.sinks.outbox(cancelled_query.endpoint))
    assert [body["query_id"] for body in payloads] == ["cancelled"]


def test_registers_routes_and_replaces_expression_query_mid_stream(spark, tmp_path):
    share_query = ContinuousQuery(
        "share",
        endpoint="/hook",
        condition="10 / amount < 1 -- cheap",
        returns=("-id AS minus",),
    )
    service = QueryService(spark, f"{tmp_path}/service")
    service.register(ALL_ORDERS)
    feed_dir = write_feed_file(tmp_path / "feed", "row_changes", [])
    stream = service.start(
        FileFeed(spark, feed_dir, "row_changes"), interval="0 seconds"
    )

    def process_changes(*changes: tuple[int, int, str]) -> None:
        rows = [
            change(seq, row_id, image=order(amount)) for seq, row_id, amount in changes
        ]
        write_feed_file(tmp_path / "feed", "row_changes", rows)
        stream.processAllAvailable()

    try:
        service.register(share_query)
        process_changes((1, 7, "20"), (2, 8, "30"), (3, 8, "0"))
        assert_same_rows(service.current_rows("share"), [(7, at(0), -7)])
        service.replace(
            replace(share_query, condition="amount > 0", returns=("currency",))
        )
        process_changes((4, 7, "5"))
    finally:
        stream.stop()

    restarted_service = QueryService(spark, f"{tmp_path}/service")
    result_changes_df = restarted_service.moves.read().filter("query_id = 'share'")
    assert_same_rows(
        result_changes_df.select("version", "seq", "change", "reason", "amount"),
        [
            (1, 1, "added", None, 20),
            (1, 2, "added", None, 30),
            (1, 3, "deleted", "unmatched", 30),
            (1, 1, "withdrawn", "replaced", 20),
            (2, 4, "added", None, 5),
        ],
    )
    assert_same_rows(restarted_service.current_rows("share"), [(7, at(0), "USD")])
    assert restarted_service.current_rows("all-orders").count() == 2
    sent_values = [
        body["row"].get("minus", "new")
        for body in lines(restarted_service.sinks.outbox("/hook"))
    ]
    assert sent_values == ["new", -7, -8]


@pytest.mark.parametrize(
    ("condition", "returns"),
    [
        ("colour = 'red'", ()),
        ("amount", ()),
        ("true) OR (true", ()),
        ("sum(amount) > 1", ()),
        ("rand() < 0.5", ()),
        ("id IN (SELECT 1)", ()),
        ("status RLIKE '('", ()),
        (None, ("explode(array(1))",)),
        (None, ("amount AS id",)),
    ],
)
def test_invalid_definitions_leave_registry_unchanged(
    spark, tmp_path, condition, returns
):
    service = QueryService(spark, str(tmp_path))
    service.register(ALL_ORDERS)
    invalid_query = replace(ALL_ORDERS, condition=condition, returns=returns)
    with pytest.raises(ValueError):
        service.replace(invalid_query)
    with pytest.raises(ValueError):
        service.register(replace(invalid_query, query_id="other"))
    with pytest.raises(ValueError, match="no query"):
        service.replace(HIGH_VALUE_ORDERS)
    assert service.queries() == [ALL_ORDERS]


def test_routes_many_queries_to_similarly_named_endpoints(spark, tmp_path):
    endpoints = ["/hook", "hook"]
    service = QueryService(spark, f"{tmp_path}/service")
    service.configure(
        ContinuousQuery(f"q{n}", Decimal(n), endpoint=endpoints[n % 2])
        for n in range(120)
    )
    feed_dir = write_feed_file(
        tmp_path / "feed", "row_changes", [change(1, 7, "insert", order("100"))]
    )
    await_streams(service.start(FileFeed(spark, feed_dir, "row_changes")))
    for offset, endpoint in enumerate(endpoints):
        query_ids = sorted(
            body["query_id"] for body in lines(service.sinks.outbox(endpoint))
        )
        assert query_ids == sorted(f"q{n}" for n in range(offset, 101, 2))


def test_rejects_conflicting_definition_for_registered_id(spark, tmp_path):
    query = ContinuousQuery("rush", Decimal("200.50"), ("PAID",), None, at(0.000001))
    QueryService(spark, str(tmp_path)).register(query)
    restarted_service = QueryService(spark, str(tmp_path))
    restarted_service.configure([query])
    with pytest.raises(ValueError, match="registered already"):
        restarted_service.configure([ContinuousQuery("rush")])
    assert restarted_service.queries() == [query]


def test_outbox_payloads_are_compatible_with_webhook_consumer(spark, tmp_path):
    changes = [
        change(1, 7, "update", order("500", "PAID", updated_at=at(0.000001))),
        change(2, 7, "update", order("499.99", "PAID", updated_at=None)),
        change(3, 7, "delete"),
    ]
    service = QueryService(spark, f"{tmp_path}/service", logged=["high-value-orders"])
    service.configure([ALL_ORDERS, HIGH_VALUE_ORDERS])
    feed_dir = write_feed_file(tmp_path / "feed", "row_changes", changes)
    await_streams(service.start(FileFeed(spark, feed_dir, "row_changes")))

    commit_ts = "2026-03-07T12:00:00.000001Z"
    insert_payload = {
        "event_id": "7",
        "source_commit_ts": commit_ts,
        "operation": "INSERT",
    }
    update_payload = {"event_id": "7", "source_commit_ts": None, "operation": "UPDATE"}
    assert lines(service.sinks.outbox("/events")) == [insert_payload, update_payload]
    filtered_payloads = lines(service.sinks.outbox("/filtered-events"))
    assert filtered_payloads == [insert_payload | {"query_id": "high-value-orders"}]
    log_entries = lines(service.sinks.log("high-value-orders"))
    assert [entry["change"] for entry in log_entries] == ["added", "deleted"]

    ((body,),) = as_rows(service.sinks.outbox("/filtered-events"))
    request = {
        "request_id": 1,
        "received_at": at(1),
        "endpoint": "/filtered-events",
        "body": body,
    }
    decoded_df = WebhookConsumer().decode(table(spark, "webhook_requests", [request]))
    assert_same_rows(
        decoded_df.select("source_event_id", "latency_ms", "notes", "problem"),
        [("7", 999.999, "drasi filtered [high-value-orders]", None)],
    )


def test_sql_registered_mid_stream_tracks_table_changes(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    service = SqlQueryService(spark, f"{tmp_path}/service")
    write_feed_file(
        feed_dir,
        "row_changes",
        [change(seq, seq, "insert", order()) for seq in (1, 2, 3)],
    )
    stream = service.start(
        FileFeed(spark, str(feed_dir), "row_changes"), interval="0 seconds"
    )
    try:
        stream.processAllAvailable()
        statement = (
            "SELECT count(*) AS n FROM orders WHERE status RLIKE '^.{3}$' -- only NEW"
        )
        service.register("open", statement)
        service.register("people", "SELECT count(*) AS n FROM customers")
        for row_change in (change(4, 1, "update", order()), change(5, 1, "delete")):
            write_feed_file(feed_dir, "row_changes", [row_change])
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(service.results(), [("open", '{"n":2}'), ("people", '{"n":0}')])
    assert service.result_table("people").versions.latest().number == 1


@pytest.mark.parametrize(
    "statement", ["SELECT colour FROM orders", "DROP TABLE orders"]
)
def test_rejects_invalid_sql_at_registration(spark, tmp_path, statement):
    service = SqlQueryService(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        service.register("bad", statement)
    assert service.statements() == {}
