import json
from functools import partial
from pathlib import Path

import pytest

from changewake.cli import main
from changewake.plans import get_named_queries, load_reference_sql
from changewake.sources.tables import table_path
from changewake.storage.observations import ObservationTable
from changewake.storage.tables import load
from changewake.store import Store
from changewake.streaming.alerts import DeliveryAlerts, SlotAlerts
from changewake.streaming.joins import OrdersWithCustomers
from changewake.streaming.reactions import QueryService
from changewake.streaming.replicas import QueryTotals, Replica
from changewake.streaming.sinks import to_reactions
from changewake.streaming.windows import LiveThroughput
from tests.builders import at, change, write_feed_file, order, write_tables
from tests.compare import assert_matches_sql, assert_same_rows

EXAMPLE_CONFIG = Path(__file__).parent.parent / "examples" / "standing_queries.json"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    descriptions = dict(line.split(": ", 1) for line in run("list").splitlines())
    assert (
        descriptions.keys() == get_named_queries().keys()
        and "None" not in descriptions.values()
    )


def test_query_writes_result_to_output_path(spark, run, small_dir, tmp_path):
    run("query", "throughput_5s", data=small_dir, output=tmp_path)
    assert_matches_sql(
        load(spark, str(tmp_path)), small_dir, load_reference_sql("throughput_5s")
    )


def test_ingest_report_and_reset(spark, run, small_dir, tmp_path):
    ingest_options = {
        "target": tmp_path / "table",
        "position": tmp_path / "position",
        "batch_files": 1,
    }
    run(
        "ingest",
        "wal",
        "--tolerant",
        source=table_path(small_dir, "wal_transactions"),
        **ingest_options,
    )
    run(
        "ingest",
        "topic",
        source=table_path(small_dir, "topic_records"),
        **ingest_options,
    )
    report = run("report", observations=ingest_options["target"])
    assert 0 < report.index("debezium") < report.index("wal2json")

    run("reset", target=ingest_options["target"], approach="debezium")
    remaining_df = (
        ObservationTable(spark, str(ingest_options["target"]))
        .read()
        .select("approach")
        .distinct()
    )
    assert_same_rows(remaining_df, [("wal2json",)])


def test_reports_run_on_imported_observations(spark, run, small_dir, tmp_path):
    observations_path = tmp_path / "table"
    run("import-observations", data=small_dir, target=observations_path)
    run(
        "query",
        "latest_per_approach",
        observations=observations_path,
        output=tmp_path / "out",
    )
    assert_matches_sql(
        load(spark, f"{tmp_path}/out"),
        small_dir,
        load_reference_sql("latest_per_approach"),
    )
    run(
        "follow", "throughput", observations=observations_path, folder=tmp_path / "live"
    )
    throughput_df = LiveThroughput(spark, f"{tmp_path}/live").read()
    assert_matches_sql(
        throughput_df, small_dir, load_reference_sql("stream_throughput_5s")
    )
    run(
        "dashboard",
        observations=observations_path,
        folder=tmp_path / "board",
        output=tmp_path / "out",
    )
    assert_matches_sql(
        load(spark, f"{tmp_path}/out"),
        small_dir,
        load_reference_sql("dashboard_refresh"),
    )


def test_expression_query_commands(run, tmp_path):
    service_options = {"folder": tmp_path / "service"}
    source = write_feed_file(
        tmp_path / "feed", "row_changes", [change(1, 7, "insert", order("21"))]
    )
    run("add-query", "twice", where="false", **service_options)
    run(
        "replace-query",
        "twice",
        "--returns",
        "amount * 2 AS doubled",
        where="id = 7",
        **service_options,
    )
    run("run-queries", source=source, **service_options)
    assert "42.00" in run("query-rows", "twice", **service_options)
    registered_query = json.loads(run("list-queries", **service_options))
    assert (registered_query["version"], registered_query["endpoint"]) == (
        2,
        "/filtered-events",
    )


def test_benchmark_run_commands(spark, run, tmp_path):
    events = [{"id": 1, "approach": "drasi", "observed_at": at(1), "latency_ms": 12.5}]
    data_dir = write_tables(
        tmp_path / "data", {"benchmark_events": events, "slot_snapshots": []}
    )
    store_options = {"folder": tmp_path / "store"}
    run_id = run(
        "open-run", "drasi", "max", at=at(0), spawn_rate="2.5", **store_options
    ).strip()
    run("record", data=data_dir, **store_options)
    run(
        "close-run",
        run_id,
        at=at(4),
        notes="fine",
        output=tmp_path / "out",
        **store_options,
    )
    columns = ["locust_spawn_rate", "notes", "median_ms", "events_per_second"]
    assert_same_rows(
        load(spark, f"{tmp_path}/out").select(columns), [(2.5, "fine", 12.5, 0.25)]
    )
    assert run_id in run("sql", "SELECT run_id FROM runs", **store_options)


def test_report_fails_on_missing_table(run, tmp_path):
    with pytest.raises(SystemExit):
        run("report", observations=tmp_path / "missing")


def test_runs_queries_from_config_file(spark, run, small_dir, tmp_path):
    source = table_path(small_dir, "row_changes")
    run("add-query", "later", "--statuses", "PAID", folder=tmp_path, since="2999-01-01")
    with pytest.raises(SystemExit):
        run("add-query", "later", folder=tmp_path)
    for _ in range(2):
        run("run-queries", source=source, folder=tmp_path, config=EXAMPLE_CONFIG)
    reactions_df = to_reactions(QueryService(spark, str(tmp_path)).moves.read())
    assert_matches_sql(
        reactions_df, small_dir, load_reference_sql("continuous_query_reactions")
    )


def test_sql_commands(spark, run, small_dir, tmp_path):
    run(
        "add-sql",
        "size",
        "SELECT count(*) AS n FROM orders",
        folder=tmp_path / "service",
    )
    run("run-sql", data=small_dir, folder=tmp_path / "service", output=tmp_path / "out")
    reference_sql = f"""SELECT 'size' AS query_id, json_object('n', count(*))::VARCHAR AS result
        FROM ({load_reference_sql("current_orders")})"""
    assert_matches_sql(load(spark, f"{tmp_path}/out"), small_dir, reference_sql)


def test_ingest_broker_requires_a_destination(run, tmp_path):
    with pytest.raises(SystemExit):
        run("ingest-broker", servers="broker.invalid", position=tmp_path)


def test_store_commands(spark, run, small_dir, tmp_path):
    run("init-store", folder=tmp_path, data=small_dir)
    run("apply-writes", folder=tmp_path, data=small_dir)
    orders_df = Store(spark, str(tmp_path)).orders.read()
    assert_matches_sql(orders_df, small_dir, load_reference_sql("apply_order_writes"))


def test_assign_and_delete_runs_preserve_observations_except_run_id(
    spark, run, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    target_options = {"target": store.observations.path}
    run("init-store", folder=tmp_path, data=odd_dir)
    run("import-observations", data=odd_dir, **target_options)
    source = table_path(odd_dir, "webhook_requests")
    run(
        "ingest",
        "webhook",
        source=source,
        position=tmp_path / "position",
        **target_options,
    )
    before_df = store.observations.read_details()

    run("assign-runs", folder=tmp_path)
    run("delete-runs", "warm-up", folder=tmp_path)
    after_df = store.observations.read_details()
    assert_same_rows(after_df.drop("run_id"), before_df.drop("run_id"))
    run_assignments_sql = f"""SELECT id, if(stage != 'warm-up', run_id, NULL) AS run_id
        FROM ({load_reference_sql("assign_runs_by_interval")})"""
    assert_matches_sql(
        after_df.filter("feed IS NULL").select("id", "run_id"),
        odd_dir,
        run_assignments_sql,
    )
    assert_matches_sql(
        store.runs.read(), odd_dir, "FROM benchmark_runs WHERE stage != 'warm-up'"
    )


@pytest.mark.parametrize(
    ("words", "shown"),
    [
        (["results"], "bytes_behind"),
        (["structure"], "amount > 0"),
        (["orders-as-of", "0"], "NULL"),
        (["orders-as-of", "2026-03-03T00:00"], "last_seq"),
        (["bootstrap", "--changes-only"], "insert"),
        (["sample", "--size=3", "--seed=1"], "customer_id"),
        (["slots", "--droppable=drasi_slot"], "last_active_at"),
    ],
)
def test_report_commands_print_expected_output(run, small_dir, words, shown):
    assert shown in run(*words, data=small_dir)


@pytest.mark.parametrize(
    ("job", "kind", "query"),
    [
        ("orders", Replica, "current_orders"),
        ("totals", partial(QueryTotals, registry=None), "stream_query_totals"),
        ("orders-with-customers", OrdersWithCustomers, "stream_orders_with_customers"),
        ("slot-alerts", SlotAlerts, "stream_slot_alerts"),
        ("delivery-alerts", DeliveryAlerts, "stream_unconfirmed_changes"),
    ],
)
def test_follow_output_matches_reference_sql(
    spark, run, small_dir, tmp_path, job, kind, query
):
    run("follow", job, data=small_dir, folder=tmp_path)
    assert_matches_sql(
        kind(spark, str(tmp_path)).read(), small_dir, load_reference_sql(query)
    )


def test_slots_uses_custom_cap_bytes(spark, run, small_dir, tmp_path):
    run("slots", data=small_dir, cap_bytes=1000, output=tmp_path)
    reference_sql = load_reference_sql("wal_safety_check").replace("2147483648", "1000")
    assert_matches_sql(load(spark, str(tmp_path)), small_dir, reference_sql)


def test_count_lines_scans_directories_recursively(spark, run, tmp_path):
    (tmp_path / "code" / "deep").mkdir(parents=True)
    for name, text in {
        "a.py": "1\n2",
        "deep/b.sql": "1\r\n",
        "c.txt": "not code",
    }.items():
        (tmp_path / "code" / name).write_text(text)
    run(
        "count-lines",
        f"x={tmp_path}/code",
        f"y={tmp_path}/missing",
        output=tmp_path / "out",
    )
    assert_same_rows(load(spark, f"{tmp_path}/out"), [("x", 2, 3), ("y", 0, 0)])
