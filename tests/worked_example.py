"""A small synthetic benchmark dataset with hand-calculated expected results for each query."""

import json
from decimal import Decimal

from tests.builders import at, change, order

WAL, FILTERED = "wal2json", "drasi-filtered"
MATCH_NOTES = "drasi filtered [high-value-orders]"
CUSTOMER = {"external_customer_id": "c1", "email": "a@example.com", "full_name": "A"}
CUSTOMER |= {"tier": "STANDARD", "created_at": at(0), "updated_at": at(0)}
INSERT = {"kind": "insert", "columnnames": ["id", "status"], "columnvalues": [7, "NEW"]}
TRANSACTION = json.dumps({"timestamp": "2026-03-07 12:00:00+00", "change": [INSERT]})
START_MS = int(at(0).timestamp()) * 1000
ENVELOPE = {
    "op": "c",
    "ts_ms": START_MS + 1000,
    "source": {"lsn": 1, "ts_ms": START_MS},
}
ENVELOPE["after"] = {"id": 7, "status": "PAID", "amount": "AGQ="}
WAL_SENDER_LSNS = {"sent_lsn": "0/2FF0", "write_lsn": "0/2FE8", "flush_lsn": "0/2FE8"}


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constants for row in values]


TABLES = {
    "order_snapshot": [
        order("600", "PAID", id=1),
        order("100", "NEW", id=2, customer_id="guest"),
        order("500", "SHIPPED", id=4),
    ],
    "customer_snapshot": [CUSTOMER | {"id": 1}],
    "row_changes": [
        *[change(1, 1, "update", order("600", "SHIPPED"))] * 2,
        change(2, 3, "insert", order("40", "PAID", currency="EUR")),
        change(
            3, 1, table_name="public.customers", customer_row=CUSTOMER | {"tier": "VIP"}
        ),
        change(4, 1, "update", order("600", "NEW"), txn_id=2),
        change(5, 2, "delete"),
        change(6, 3, "insert", order("0", "PAID", currency="EUR")),
    ],
    "query_registry": rows(
        "query_id registered_at min_amount statuses",
        ("big", at(0), Decimal(500), ["PAID", "SHIPPED"]),
        ("any", at(3)),
    ),
    "benchmark_runs": rows(
        "run_id approach stage started_at ended_at target_events",
        ("r1", WAL, "baseline", at(0), at(10), 8),
        ("r2", "drasi", "warm-up", at(0)),
    ),
    "benchmark_events": rows(
        "id run_id approach source_event_id source_commit_ts observed_at latency_ms payload_bytes "
        "operation notes",
        (1, "r1", WAL, "1", at(1), at(2), 10.0, 100, "update", "x [a]"),
        (2, "r2", WAL, "3", at(2), at(14), 30.0, 300, "insert", "x [a]"),
        (3, None, WAL, "1", at(4), at(4), 20.0, None, "update", "x [a]"),
        (4, "r1", "drasi", "1", at(4), at(6), 50.0, None, "UPDATE", MATCH_NOTES),
    ),
    "slot_snapshots": rows(
        "slot_name taken_at active current_lsn restart_lsn sender",
        ("wal2json_slot", at(0), True, "0/100", "0/0"),
        ("wal2json_slot", at(5), False, "0/200", None),
        ("wal2json_slot", at(15), False, "0/1E40", "0/0"),
        ("wal2json_slot", at(20), False, "0/3000", "0/800"),
        ("other", at(20), True, "0/3000", "0/3000", WAL_SENDER_LSNS),
        host="h",
    ),
    "metric_samples": rows(
        "metric labels scraped_at sample_value",
        ("node_cpu_seconds_total", 'cpu="0",mode="idle"', at(0), 100.0),
        ("node_cpu_seconds_total", 'cpu="0",mode="idle"', at(5), 104.0),
        ("node_network_receive_bytes_total", 'device="eth0"', at(0), 1000.0),
        ("node_network_receive_bytes_total", 'device="eth0"', at(5), 1600.0),
        ("node_memory_MemTotal_bytes", "", at(0), 8.0),
        ("node_memory_MemAvailable_bytes", "", at(0), 3.0),
        host="h",
    ),
    "wal_transactions": rows(
        "received_at", (at(1),), (at(3),), lsn=1, payload=TRANSACTION
    ),
    "topic_records": rows(
        "record_offset broker_ts received_at record_value",
        (0, at(3), at(6), json.dumps(ENVELOPE)),
        (3, at(7), at(8), None),
        topic="dbserver1.public.orders",
        partition_no=0,
    ),
    "webhook_requests": rows(
        "request_id received_at endpoint body",
        (1, at(2), "/events", '{"event_id": "7"}'),
    ),
    "replication_frames": [],
    "documents": rows("doc_id text source", (1, "a\r\n\nb", "drasi")),
}

_TIMELINE = [(WAL, at(0), 2, 15.0), (WAL, at(10), 1, 30.0), (FILTERED, at(5), 1, 50.0)]
_ORDERS = [(1, "NEW", 4), (3, "PAID", 6), (4, "SHIPPED", None)]
_WRITES = (1, 2, 4, 6)

# Each key is a query name, optionally followed by the columns to compare (default: all).
EXPECTED_RESULTS = {
    "side_by_side_comparison": [
        (WAL, 3, 0, 3, 20.0, 20.0, 29.0, 29.8),
        ("drasi", 0, 1, 1, None, 50.0, 50.0, 50.0),
    ],
    "filtered_vs_all_latency": [(FILTERED, 1, 50.0, 50.0, 50.0)],
    "throughput_5s": [(WAL, at(0), 2), (WAL, at(10), 1), ("drasi", at(5), 1)],
    "stream_throughput_5s label window_start events": [row[:3] for row in _TIMELINE],
    "label_timeline_5s": _TIMELINE,
    "stream_median_latency_5s": _TIMELINE,
    "capture_counts": [(WAL, 3, 0, 3), ("drasi", 1, 1, 0)],
    "payload_size_by_label": [(WAL, 2, 200.0)],
    "operation_mix_by_run_label": [
        (WAL, "a", None, "update", 2, 2 / 3),
        (WAL, "a", None, "insert", 1, 1 / 3),
        ("drasi", None, "high-value-orders", "update", 1, 1.0),
    ],
    "recent_observations id label": [(1, WAL), (2, WAL), (3, WAL), (4, FILTERED)],
    "latest_per_approach rn id": [(1, 2), (2, 3), (3, 1), (1, 4)],
    "latest_filtered_observations list_name id": [("contains", 4), ("prefix", 4)],
    "consumer_backlog": [
        *[(WAL, at(0), 0), (WAL, at(5), 1), (WAL, at(10), 1)],
        *[("drasi", at(0), 0), ("drasi", at(5), 1), ("drasi", at(10), 0)],
    ],
    "late_observation_audit allowed_seconds late_events max_lateness_ms": [
        (allowed, int(allowed == 1), most)
        for allowed in (1, 10, 60, 600, 3600)
        for most in (10_000.0, 8_000.0)
    ],
    "dashboard_refresh": [
        (None, 4, 25.0, 47.0, 200.0),
        (WAL, 3, 20.0, 29.0, 200.0),
        (FILTERED, 1, 50.0, 50.0, None),
    ],
    "overall_results_report subject figure": [
        *[(WAL, figure) for figure in (3.0, 20.0, 20.0, 29.0, 29.8, 3.0)],
        *[("drasi", figure) for figure in (1.0, 50.0, 50.0, 50.0, 50.0, 1.0)],
        *[("h/wal2json_slot", 10_240.0), ("h/other", 0.0)],
    ],
    "latency_load_model": [(WAL, 2, 45.0, -75.0, 1.0), ("drasi", 1, None, None, None)],
    "latency_anomaly_windows median_ms usual_ms spread_ms verdict": [
        (15.0, 22.5, 7.5, "normal"),
        (30.0, 22.5, 7.5, "normal"),
        (50.0, 50.0, 0.0, "normal"),
    ],
    "reset_approach": [(WAL, 3, 3, at(14)), ("drasi", 1, 1, at(6))],
    "source_line_counts": [("drasi", 1, 3), (WAL, 0, 0), ("debezium", 0, 0)],
    "run_report run_id events median_ms p95_ms events_per_second target_pct": [
        ("r1", 2, 30.0, 48.0, 0.2, 25.0),
        ("r2", 1, 30.0, 30.0, None, None),
    ],
    "record_runs run_id events p95_ms duration_seconds max_retained_bytes": [
        ("r1", 2, 19.5, 10.0, 256),
        ("r2", 1, 50.0, None, None),
    ],
    "run_aligned_throughput": [("r1", 0, at(0), 2, 2), ("r1", 1, at(5), 0, 2)],
    "assign_runs_by_interval id run_id origin": [
        (1, "r1", "stored"),
        (2, "r2", "stored"),
        (3, "r1", "assigned"),
        (4, "r1", "stored"),
    ],
    "delete_runs_set_null id run_id cleared": [
        (1, "r1", False),
        (2, None, True),
        (3, None, False),
        (4, "r1", False),
    ],
    "run_reference_audit id problem": [(2, "other_approach"), (4, "other_approach")],
    "capture_completeness": [
        ("r1", WAL, 4, 3, 3, 1, 0),
        ("r2", "drasi", 4, 0, 0, 4, 0),
    ],
    "run_overhead_report": [
        ("r1", WAL, "baseline", 20.0, 600.0, 256),
        ("r2", "drasi", "warm-up", 20.0, 600.0, None),
    ],
    "run_scorecard run_id captured_pct metrics_captured slot_healthy": [
        ("r1", 75.0, True, False),
        ("r2", 0.0, True, False),
    ],
    "capture_gap_episodes approach first_seq last_seq missed_changes": [
        (WAL, 6, 6, 1),
        ("debezium", 1, 6, 4),
        ("drasi", 1, 6, 4),
    ],
    "change_latency_across_approaches source_event_id commit_ms wal2json_ms approaches": [
        ("1", at(1), 10.0, 1),
        ("3", at(2), 30.0, 1),
        ("1", at(4), 20.0, 1),
    ],
    "filtered_delivery_audit": [
        ("1", at(1), "missing", False),
        ("1", at(4), "unexpected", False),
    ],
    "stream_unconfirmed_changes approach seq outcome": [
        (WAL, 2, "late"),
        (WAL, 6, "never"),
        *[
            (approach, seq, "never")
            for approach in ("debezium", "drasi")
            for seq in _WRITES
        ],
    ],
    "current_orders id status last_seq": _ORDERS,
    "stream_current_orders id status last_seq": _ORDERS,
    "latest_orders id status": [row[:2] for row in _ORDERS],
    "orders_as_of id status": [(1, "PAID"), (2, "NEW"), (4, "SHIPPED")],
    "current_customers id tier last_seq": [(1, "VIP", 3)],
    "order_status_rollup status avg_amount": [
        ("NEW", 600),
        ("PAID", 0),
        ("SHIPPED", 500),
    ],
    "high_value_share": [(1, 3, Decimal("33.3"))],
    "order_version_history id version_no from_seq to_seq": [
        *[(1, 1, None, 1), (1, 2, 1, 4), (1, 3, 4, None), (2, 1, None, 5)],
        *[(3, 1, 2, 6), (3, 2, 6, None), (4, 1, None, None)],
    ],
    "order_changes_with_customer_tier seq tier": [
        *zip(_WRITES, ["STANDARD"] * 2 + ["VIP"] * 2)
    ],
    "stream_orders_with_customers id tier": [(1, "VIP"), (3, "VIP"), (4, "VIP")],
    "publication_scope changes inserts updates deletes transactions": [
        (5, 2, 2, 1, 4),
        (6, 2, 3, 1, 5),
        (0, 0, 0, 0, 0),
    ],
    "query_fan_out query_id seq": [("big", 1), *[("any", seq) for seq in _WRITES]],
    "result_set_diff query_id seq change": [
        *[
            ("big", 1, "updated"),
            ("big", 4, "deleted"),
            ("any", 2, "added"),
            ("any", 5, "deleted"),
        ],
        *[("any", seq, "updated") for seq in (1, 4, 6)],
    ],
    "current_query_results query_id id": [("any", 1), ("any", 3)],
    "live_query_registration query_id seq": [("big", 1), ("any", 4), ("any", 6)],
    "live_query_exits query_id seq reason status": [("big", 4, "unmatched", "SHIPPED")],
    "routed_expression_queries seq operation in_result cents age_micros": [
        *[(2, "INSERT", False, 4000, None), (6, "UPDATE", True, 0, None)],
        *[(2, "INSERT", False, None, 0), (6, "UPDATE", True, None, 0)],
    ],
    "stream_query_totals": [
        ("big", "USD", 1, 500),
        ("any", "USD", 2, 1100),
        ("any", "EUR", 1, 0),
    ],
    "free_form_continuous_queries result": [
        ('{"id":1,"external_customer_id":"c1","status":"NEW"}',),
        ('{"id":3,"external_customer_id":"c1","status":"PAID"}',),
    ],
    "constraint_violations": [(6, "amount", "public.orders", 3, "positive")],
    "unique_key_violations": [("orders.id", "3", 2, False)],
    "status_transition_audit": [
        (2, 3, None, "PAID", "bad_start"),
        (4, 1, "SHIPPED", "NEW", "bad_move"),
    ],
    "status_transition_counts": [
        (None, "PAID", 1),
        ("PAID", "PAID", 1),
        ("PAID", "SHIPPED", 1),
        ("SHIPPED", "NEW", 1),
    ],
    "transaction_size_profile": [(1, 4, 4, 1), (2, 1, 2, 2)],
    "wal_safety_check retained_wal at_risk": [("10 kB", True), ("0 bytes", False)],
    "slot_lag_timeline retained_bytes growth_bytes": [
        (256, None),
        (None, None),
        (7744, None),
        (10_240, 2496),
        (0, None),
    ],
    "sender_lag unsent_bytes unwritten_bytes unflushed_bytes unreplayed_bytes": [
        (16, 8, 0, None)
    ],
    "slots_to_drop": [("h", "wal2json_slot", 10_240, at(0))],
    "slot_inactive_episodes": [("h", "wal2json_slot", at(5), at(20), 3, None, 10_240)],
    "slot_cap_forecast": [
        ("h", "wal2json_slot", 10_240, 3, 499.2, (2**31 - 10_240) / 499.2),
        ("h", "other", 0, 1, None, None),
    ],
    "stream_slot_alerts taken_at health": [(at(5), "lost"), (at(15), "inactive")],
    "counter_rates": [
        ("receive", at(end), 10.0 * (end > 5)) for end in range(5, 70, 5)
    ],
    "cpu_busy": [(at(end), 1, 100 - 400 / 60 * (end > 5)) for end in range(5, 70, 5)],
    "memory_used": [("h", "", at(0), 8.0, 3.0, 5.0)],
    "load_metric_samples mode device": [("idle", None), (None, "eth0"), (None, None)]
    * 2,
    "ingest_wal_transactions source_event_id latency_ms": [
        ("7", 1000.0),
        ("7", 3000.0),
    ],
    "ingest_topic_envelopes source_event_id latency_ms operation": [("7", 6000.0, "c")],
    "ingest_webhook_requests source_event_id latency_ms notes": [
        ("7", None, "drasi sink webhook")
    ],
    "scenario_wal_rerun": [(WAL, 2, 2000.0, 2000.0, 2900.0, 2980.0, 1)],
    "scenario_topic_rerun": [("debezium", 1, 6000.0, 6000.0, 6000.0, 6000.0, 4)],
    "parallel_capture_comparison total_events p50_ms": [
        (2, 2000.0),
        (1, 6000.0),
        (1, None),
    ],
    "reports_on_captured_data": [
        (WAL, at(0), 2, 2000.0),
        ("debezium", at(5), 1, 6000.0),
        ("drasi", at(0), 1, None),
    ],
    "normalize_change_feeds feed op id amount": [
        ("wal", "insert", 7, None),
        ("topic", "insert", 7, 1),
    ],
    "replica_divergence": [(7, "NEW", "PAID")],
    "topic_offset_audit records missing_offsets gaps longest_gap tombstones": [
        (2, 2, 1, 2, 1)
    ],
    "topic_latency_by_hop hop p50_ms": [
        ("connector", 1000.0),
        ("broker", 2000.0),
        ("consumer", 3000.0),
        ("total", 6000.0),
    ],
    "wire_bytes_per_change messages wire_bytes changes": [
        (2, 2 * len(TRANSACTION), 2),
        (2, len(json.dumps(ENVELOPE)), 1),
        (1, 17, 1),
        (0, 0, 0),
    ],
    "stream_dedupe_redeliveries": [(1, at(1), None, TRANSACTION)],
    "stream_topic_replica id amount status last_lsn": [(7, 1, "PAID", 1)],
}
