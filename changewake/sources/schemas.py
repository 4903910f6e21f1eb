"""Explicit schemas for the input tables, so that no job relies on schema inference."""

ORDER_VALUES_DDL = (
    "customer_id string, amount decimal(12,2), currency string, status string, "
    "created_at timestamp, updated_at timestamp"
)
CUSTOMER_VALUES_DDL = (
    "external_customer_id string, email string, full_name string, tier string, "
    "created_at timestamp, updated_at timestamp"
)
ORDERS = f"id bigint, {ORDER_VALUES_DDL}"
CUSTOMERS_SCHEMA = f"id bigint, {CUSTOMER_VALUES_DDL}"
OBSERVATIONS_SCHEMA = (
    "id bigint, run_id string, approach string, source_event_id string, "
    "source_commit_ts timestamp, observed_at timestamp, latency_ms double, payload_bytes int, "
    "operation string, notes string"
)
RUNS_SCHEMA = (
    "run_id string, approach string, stage string, started_at timestamp, ended_at timestamp, "
    "target_events int, locust_users int, locust_spawn_rate decimal(10,2), notes string"
)

SCHEMAS = {
    "order_snapshot": ORDERS,
    "customer_snapshot": CUSTOMERS_SCHEMA,
    "benchmark_events": OBSERVATIONS_SCHEMA,
    "benchmark_runs": RUNS_SCHEMA,
    "row_changes": (
        "seq bigint, txn_id bigint, table_name string, op string, row_id bigint, "
        "commit_ts timestamp, received_at timestamp, "
        f"order_row struct<{ORDER_VALUES_DDL}>, customer_row struct<{CUSTOMER_VALUES_DDL}>"
    ),
    "query_registry": (
        "query_id string, registered_at timestamp, min_amount decimal(12,2), "
        "statuses array<string>, endpoint string"
    ),
    "wal_transactions": "lsn bigint, received_at timestamp, run_label string, payload string",
    "topic_records": (
        "record_offset bigint, topic string, partition_no int, broker_ts timestamp, "
        "received_at timestamp, run_label string, record_key string, record_value string"
    ),
    "webhook_requests": "request_id bigint, received_at timestamp, endpoint string, body string",
    "replication_frames": (
        "frame_id bigint, session_id bigint, received_at timestamp, run_label string, frame binary"
    ),
    "metric_samples": (
        "metric string, host string, labels string, scraped_at timestamp, sample_value double"
    ),
    "slot_snapshots": (
        "taken_at timestamp, host string, slot_name string, plugin string, slot_type string, "
        "active boolean, current_lsn string, restart_lsn string, confirmed_flush_lsn string, "
        "sender struct<pid int, usename string, application_name string, state string, "
        "sent_lsn string, write_lsn string, flush_lsn string, replay_lsn string>"
    ),
    "documents": "doc_id bigint, text string, source string",
}

# Dead-letter schema for rejected changes. `delivery` is their position in the feed, as JSON.
REJECTED_SCHEMA = (
    "feed string, delivery string, received_at timestamp, reason string, message string"
)
