"""Tests for batch job parameters, side outputs and idempotency."""

from collections import Counter
from decimal import Decimal

import pytest

from changewake.analytics import dashboard, feeds, latency, listings, structure
from changewake.changelog import log, state
from changewake.plans import audits, changes, load_reference_sql
from changewake.sources.tables import read_table, read_tables
from changewake.storage.observations import ObservationTable
from changewake.storage.tables import load, save
from changewake.store import Store
from tests.brute_force import find_components, expected_schema_drift
from tests.builders import at, change, order, read_rows, table
from tests.compare import as_rows, assert_matches_sql, assert_same_rows


def test_latency_summary_matches_known_values(spark):
    rows = [
        {"approach": "a", "latency_ms": value}
        for value in (40.0, 10.0, None, 20.0, -2.0)
    ]
    rows.append({"approach": "untimed"})
    summary = latency.latency_summary(table(spark, "benchmark_events", rows))
    assert_same_rows(summary, [("a", 4, 17.0, 15.0, 37.0, 39.4)])


def test_scenario_summary_filters_by_run_label(spark):
    rows = [
        {"approach": "drasi", "latency_ms": 1.0, "notes": "drasi sink webhook [r1]"},
        {"approach": "drasi", "latency_ms": 9.0, "notes": "drasi filtered [r1]"},
    ]
    summary = latency.summarize_scenario(
        table(spark, "benchmark_events", rows), "drasi", True, "r1"
    )
    assert_same_rows(
        summary, [("drasi", 1, *[1.0] * 4), ("drasi-filtered", 0, *[None] * 4)]
    )


@pytest.mark.parametrize("rows", [1, 17, 60])
def test_recent_observations_apply_exact_row_limit(spark, odd_dir, rows):
    recent = listings.recent_observations(
        read_table(spark, odd_dir, "benchmark_events"), rows
    )
    statement = load_reference_sql("recent_observations").replace("200000", str(rows))
    assert_matches_sql(recent, odd_dir, statement)


def test_refresh_overwrites_dashboard(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "benchmark_events")
    last_day_sql = load_reference_sql("last_day_events")
    summary = dashboard.refresh_dashboard(events, str(tmp_path), now=at(7200))
    timestamps = [row["observed_at"] for row in read_rows(odd_dir, "benchmark_events")]
    last_day_count = sum(at(7200 - 86_400) < ts <= at(7200) for ts in timestamps)
    assert (
        summary.filter("label IS NULL").first().events
        == last_day_count
        < len(timestamps)
    )
    assert load(spark, f"{tmp_path}/samples").count() == 200

    summary = dashboard.refresh_dashboard(
        events, str(tmp_path), labels=["drasi", "absent"]
    )
    assert {label for label, *_ in as_rows(summary)} == {None, "drasi"}
    filtered_sql = f"""(SELECT *, time_bucket(INTERVAL 5 SECOND, observed_at) AS window_start
        FROM ({last_day_sql}) WHERE label = 'drasi')"""
    panel_queries = {
        "labels": f"SELECT DISTINCT label FROM ({last_day_sql})",
        "throughput": f"""SELECT label, window_start, count(*) AS events_in_window
            FROM {filtered_sql} GROUP BY ALL""",
        "latency": f"""SELECT label, window_start, count(*) AS timed_events,
            median(latency_ms) AS median_latency_ms FROM {filtered_sql}
            WHERE latency_ms IS NOT NULL GROUP BY ALL""",
        "samples": f"SELECT * EXCLUDE (window_start) FROM {filtered_sql}",
    }
    for name, statement in panel_queries.items():
        assert_matches_sql(load(spark, f"{tmp_path}/{name}"), odd_dir, statement)


def test_store_setup_is_idempotent(spark, odd_dir, tmp_path):
    snapshot, row_changes, events = read_tables(
        spark, odd_dir, "customer_snapshot", "row_changes", "benchmark_events"
    )
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        store.create(customers=snapshot)
        store.define_views()
        store.load_customers(row_changes)
    ObservationTable(spark, store.observations.path).append(events)

    customers_sql = f"SELECT * EXCLUDE (added) FROM ({load_reference_sql('init_store_and_load_customers')})"
    assert_matches_sql(store.customers.read(), odd_dir, customers_sql)
    for view in ("latency_summary", "throughput_5s"):
        assert_matches_sql(spark.table(view), odd_dir, load_reference_sql(view))
    runs = read_table(spark, odd_dir, "benchmark_runs")
    assert load(spark, f"{tmp_path}/runs").dtypes == runs.dtypes
    rejected_sql = """SELECT DISTINCT seq FROM (SELECT seq, customer_row.* FROM row_changes
            WHERE table_name = 'public.customers' AND op = 'insert')
        WHERE external_customer_id || email || full_name IS NULL OR tier = 'vip'"""
    assert_matches_sql(store.refused.read().select("seq"), odd_dir, rejected_sql)


def test_order_writes_record_rejection_reasons_and_are_idempotent(spark, tmp_path):
    writes = [
        change(1, 2, "update", order("1", "SHIPPED")),
        change(2, 2, "insert", order("0")),
        change(3, 2, "insert", order("30", currency=None, created_at=None)),
        change(4, 2, "insert", order("40")),
        change(5, 1, "insert", order("50")),
        change(6, 1, "update", order(status="paid")),
        change(7, 1, "delete"),
        change(8, 9, "update", order()),
        change(9, 3, "insert"),
    ]
    store = Store(spark, str(tmp_path))
    store.create(orders=table(spark, "order_snapshot", [{"id": 1} | order()]))
    for _ in range(2):
        store.apply_order_writes(table(spark, "row_changes", writes * 2))
        assert_same_rows(
            store.orders.read(),
            [
                (1, "c1", Decimal(100), "USD", "NEW", at(0), at(0)),
                (2, "c1", Decimal(30), "USD", "SHIPPED", at(3), at(1)),
            ],
        )
        assert_same_rows(load(spark, f"{tmp_path}/orders"), store.orders.read())
        assert_same_rows(
            store.refused.read().select("seq", "reason"),
            [
                (2, "amount_positive"),
                (4, "duplicate_id"),
                (5, "duplicate_id"),
                (6, "status_domain"),
                (7, "unsupported_operation"),
                (8, "unknown_order"),
                (9, "customer_id_not_null"),
            ],
        )


def test_reloading_feeds_adds_only_new_records(spark, odd_dir, tmp_path):
    transactions, records = read_tables(
        spark, odd_dir, "wal_transactions", "topic_records"
    )
    feeds.load_change_feeds(
        transactions, records.filter("partition_no = 0"), str(tmp_path)
    )
    loaded = feeds.load_change_feeds(transactions, records, str(tmp_path))
    assert_matches_sql(loaded, odd_dir, load_reference_sql("normalize_change_feeds"))
    rejected = as_rows(load(spark, f"{tmp_path}/rejected"))
    assert len(rejected) == len(set(rejected))
    expected_reasons = {
        "not_json_object",
        "no_envelope",
        "unknown_operation",
        "no_id",
        "no_position",
    }
    expected_reasons.add("malformed_message")
    assert {reason for *_, reason, _ in rejected} == expected_reasons


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "medium_dir"), ("strained", "odd_dir")]
)
def test_schema_drift_matches_brute_force_reference(request, session, folder):
    spark, data_dir = map(request.getfixturevalue, (session, folder))
    raw_tables = ("wal_transactions", "topic_records", "replication_frames")
    expected = expected_schema_drift(
        *(read_rows(data_dir, name) for name in raw_tables)
    )
    assert any(lists_before for *_, lists_before, _ in expected)
    assert_same_rows(audits.feed_schema_drift(spark, data_dir), expected)


def test_orders_as_of_sequence_number_or_timestamp(spark):
    snapshot = table(spark, "order_snapshot", [{"id": 1} | order()])
    backdated_change = change(3, 1, image=order(status="SHIPPED"), commit_ts=at(0))
    row_changes = [
        change(1, 1, image=order(status="PAID")),
        change(2, 1, "delete"),
        backdated_change,
    ]

    def get_statuses(as_of) -> list:
        orders = state.orders_as_of(
            snapshot, table(spark, "row_changes", row_changes), as_of
        )
        return as_rows(orders.select("status", "last_seq"))

    assert [get_statuses(seq) for seq in (0, 1, 2)] == [
        [("NEW", None)],
        [("PAID", 1)],
        [],
    ]
    assert get_statuses(at(2)) == [("SHIPPED", 3)]


def test_bootstrap_from_new_changes_only(spark):
    row_changes = table(
        spark, "row_changes", [change(5, 1, "delete"), change(2, 1)] * 2
    )
    feed = log.build_bootstrap_feed(row_changes).select("step", "op", "seq")
    assert_same_rows(feed, [(1, "update", 2), (2, "delete", 5)])


def test_compaction_keeps_latest_row_image(spark):
    row_changes = [
        change(2, 1, image=order(status="PAID")),
        change(1, 1, "insert", order()),
    ]
    row_changes += [change(3, 2, "insert", order()), change(4, 2, "delete")]
    compacted = log.compact(table(spark, "row_changes", row_changes))
    result = compacted.select("row_id", "net_op", "order_row.status")
    assert_same_rows(result, [(1, "insert", "PAID")])


def test_compaction_deduplicates_changes_and_keeps_null_keys(spark):
    row_changes = [
        change(1, 1, "insert", order()),
        change(2, 1, image=order(status="PAID")),
    ] * 3
    row_changes += [
        change(3, None),
        change(4, None, "delete"),
        change(5, 1, table_name=None),
    ] * 2
    row_changes += [
        change(6, 2, "insert"),
        change(7, 2, "delete"),
        change(8, 3, None),
    ] * 2
    row_changes += [change(9, 4, None), change(10, 4)] + [
        change(0, 4) | {"seq": None}
    ] * 2
    compacted = log.compact(table(spark, "row_changes", row_changes).repartition(3))
    columns = (
        "table_name row_id net_op changes first_seq last_seq order_row.status".split()
    )
    expected = [
        ("public.orders", 1, "insert", 2, 1, 2, "PAID"),
        ("public.orders", None, "delete", 2, 3, 4, None),
        (None, 1, "update", 1, 5, 5, None),
        ("public.orders", 4, "update", 3, 9, 10, None),
    ]
    assert_same_rows(compacted.select(columns), expected)
    assert log.compact(table(spark, "row_changes", [])).count() == 0


def test_published_changes_are_partitioned_by_publication(spark, tmp_path):
    publications = {
        "wide": ["public.orders", "a.b", "a.b"],
        "narrow": ["a.b"],
        "none": [],
    }
    row_changes = table(
        spark, "row_changes", [change(1, 1), change(2, 1, table_name="a.b")] * 2
    )
    save(
        log.get_published_changes(row_changes, publications),
        str(tmp_path),
        ["publication"],
    )
    rows_per_partition = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("*/pub*")
    }
    assert rows_per_partition == {"publication=wide": 2, "publication=narrow": 1}
    expected_tables = [("narrow", "a.b"), ("wide", "a.b"), ("wide", "public.orders")]
    assert as_rows(log.list_publication_tables(spark, publications)) == expected_tables


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "medium_dir"), ("strained", "odd_dir")]
)
def test_replay_groups_match_connected_components(request, session, folder):
    spark, data_dir = map(request.getfixturevalue, (session, folder))
    row_changes = {
        row["seq"]: row for row in read_rows(data_dir, "row_changes")
    }.values()
    txn_sizes = Counter(row["txn_id"] for row in row_changes)
    expected = []
    edges = [(row["txn_id"], (row["table_name"], row["row_id"])) for row in row_changes]
    for component in find_components(edges):
        txn_ids = [node for node in component if node in txn_sizes]
        group_stats = (
            min(txn_ids),
            len(txn_ids),
            sum(txn_sizes[txn_id] for txn_id in txn_ids),
        )
        expected += [(txn_id, *group_stats) for txn_id in txn_ids]
    assert_same_rows(changes.independent_replay_groups(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_structure_report_counts_rows_and_nulls(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for name in structure.STORED_TABLES:
        rows = read_rows(data_dir, name)
        for ordinal, (column, dtype) in enumerate(
            read_table(spark, data_dir, name).dtypes, start=1
        ):
            null_count = sum(row[column] is None for row in rows)
            expected.append((name, column, ordinal, dtype, len(rows), null_count))
    description = structure.describe_store(spark, data_dir)
    assert_same_rows(description.columns, expected)
    assert ("amount", "positive", "amount > 0") in as_rows(description.order_checks)
    assert (
        description.sizes.filter("size RLIKE '^[1-9][0-9]* (bytes|kB)$'").count() == 4
    )
