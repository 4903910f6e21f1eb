"""Tests for the streaming order-customer join: edge-case batches and scan counts per batch."""

from changewake.streaming.feeds import FileFeed
from changewake.streaming.joins import OrdersWithCustomers
from changewake.streaming.runner import await_streams
from tests.builders import change, write_feed_file, order, table
from tests.compare import assert_same_rows
from tests.test_batch_cost import count_scanned_rows


def customer(external_id: str | None, tier: str | None) -> dict:
    return {"external_customer_id": external_id, "tier": tier}


def customer_change(seq: int, row_id: int, op: str, image: dict | None = None) -> dict:
    return change(seq, row_id, op, table_name="public.customers", customer_row=image)


def create_initialized_job(spark, path) -> OrdersWithCustomers:
    job = OrdersWithCustomers(spark, f"{path}/job")
    job.load_snapshots(
        table(spark, "order_snapshot", [order(id=1), order(id=2), order(id=2)]),
        table(spark, "customer_snapshot", [customer("c1", "STANDARD") | {"id": 1}]),
    )
    return job


def follow(job: OrdersWithCustomers, path, batch: list[dict]):
    feed_path = write_feed_file(path / "feed", "row_changes", batch)
    await_streams(stream := job.start(FileFeed(job.spark, feed_path, "row_changes")))
    return stream


def test_changelog_is_scanned_once_per_batch(spark, tmp_path):
    unrelated_changes = [
        change(seq, seq, table_name="archive.orders") for seq in range(3, 5_000)
    ]
    batch = [
        change(1, 1, image=order()),
        customer_change(2, 1, "delete"),
        *unrelated_changes,
    ]
    stream = follow(create_initialized_job(spark, tmp_path), tmp_path, batch)
    assert len(batch) <= count_scanned_rows(spark, stream) < 2 * len(batch)


def test_scan_count_for_changed_orders_is_bounded(spark, tmp_path):
    batch = [change(seq, seq, image=order()) for seq in range(5_000)]
    stream = follow(create_initialized_job(spark, tmp_path), tmp_path, batch)
    scans_per_step = {
        "sort out": 1,
        "compare": 3,
        "file twice": 4,
        "fetch customers": 3,
        "join": 2,
    }
    assert count_scanned_rows(spark, stream) // len(batch) <= sum(
        scans_per_step.values()
    )


def test_reassigned_orders_ignore_updates_to_previous_customer(spark, tmp_path):
    job = create_initialized_job(spark, tmp_path)
    join_key_updates = [
        change(1, 1, image=order(customer_id="")),
        change(2, 2, image=order(customer_id=None)),
    ]
    follow(
        job,
        tmp_path,
        [*join_key_updates, *join_key_updates, change(3, 3, "insert", order())],
    )
    follow(job, tmp_path, [customer_change(4, 1, "update", customer("c1", "VIP"))])
    joined = job.read().select("id", "customer_id", "tier")
    assert_same_rows(joined, [(1, "", None), (2, None, None), (3, "c1", "VIP")])


def test_join_is_up_to_date_after_each_edge_case_batch(spark, tmp_path):
    job = create_initialized_job(spark, tmp_path)

    def apply_batch(*batch: dict):
        follow(job, tmp_path, list(batch))
        return job.read().select("id", "customer_id", "tier")

    initial_rows = [(1, "c1", "STANDARD"), (2, "c1", "STANDARD"), (2, "c1", "STANDARD")]
    assert_same_rows(apply_batch(), initial_rows)
    unrelated_changes = [
        change(1, 1, "delete", table_name=name) for name in (None, "", "PUBLIC.ORDERS")
    ]
    assert_same_rows(apply_batch(*unrelated_changes), initial_rows)

    tier_update = customer_change(5, 1, "update", customer("c1", "VIP"))
    null_key_insert = customer_change(6, 2, "insert", customer(None, "PREMIUM"))
    assert_same_rows(
        apply_batch(tier_update, tier_update, null_key_insert),
        [(1, "c1", "VIP"), (2, "c1", "VIP")],
    )

    changes_with_nulls = [
        change(7, 1),
        change(8, None, image=order()),
        change(9, 3, None, order()),
    ]
    assert_same_rows(
        apply_batch(*changes_with_nulls),
        [(1, None, None), (2, "c1", "VIP"), (None, "c1", "VIP")],
    )
