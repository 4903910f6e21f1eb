"""CDC replicas of orders and customers, and lookups of the rows affected by a batch of changes.

Each table is stored twice, clustered by id and by customer. A batch can therefore look up
customers by order, and orders by customer, without a full scan of either table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.changelog.log import (
    NON_SNAPSHOT_SEQ,
    customer_changes,
    order_changes,
    snapshot_to_changes,
)
from changewake.concurrency import run_concurrently
from changewake.model import CUSTOMERS_TABLE, ORDERS_TABLE
from changewake.operators.latest import first_per_key
from changewake.operators.skew import lookup_join
from changewake.sources.schemas import CUSTOMER_VALUES_DDL, ORDER_VALUES_DDL
from changewake.storage.scratch import Materialized, materialize, create_scratch_folder
from changewake.storage.tables import KeyedTable, save
from changewake.streaming.feeds import Source
from changewake.streaming.replicas import Replica
from changewake.streaming.runner import start_stream

_ORDER_COLUMNS = ("id", "customer_id", "amount", "currency", "status")
_CUSTOMER_COLUMNS = ("customer_row_id", "email", "full_name", "tier")


def customer_key_sql(column: str) -> str:
    """Return SQL for a customer's hash key. Customers whose keys collide are processed together."""
    return f"xxhash64(string({column}))"


class ReplicaByCustomer(Replica):
    """A replica with a secondary index on the customer id in `column`."""

    def __init__(self, spark: SparkSession, path: str, values_ddl: str, column: str):
        super().__init__(spark, path, values_ddl)
        self.spark = spark
        self.column = column
        self._filed = KeyedTable(
            spark,
            f"{path}/by-customer",
            f"key bigint, id bigint, seq bigint, op string, {values_ddl}",
            keys=["key", "id"],
            version=["seq"],
            cluster_by="key",
            view=(
                "op != 'delete'",
                ["* EXCEPT (key, seq, op)", f"{NON_SNAPSHOT_SEQ} AS last_seq"],
            ),
        )

    def load_snapshot(self, snapshot: DataFrame) -> None:
        df = snapshot_to_changes(snapshot).withColumn(
            "key", F.expr(customer_key_sql(self.column))
        )
        run_concurrently(
            self.spark, lambda: self.changes.create(df), lambda: self._filed.create(df)
        )

    def advance(self, changes: DataFrame, tag: str) -> Materialized:
        """Apply a batch and return the `old` and `new` version of each changed row."""
        diff = self.swaps(changes, tag)
        old_key, new_key = (
            customer_key_sql(f"{side}.{self.column}") for side in ("old", "new")
        )
        keys_sql = (
            f"array_distinct(array({new_key}, if(old IS NULL, {new_key}, {old_key})))"
        )
        # When a row's customer changes, write a tombstone under the previous customer's key.
        index_updates = diff.rows.selectExpr(
            f"explode({keys_sql}) AS key", "new.*"
        ).withColumn(
            "op", F.expr(f"if(key = {customer_key_sql(self.column)}, op, 'delete')")
        )
        if diff.size:
            run_concurrently(
                self.spark,
                lambda: self.changes.merge(diff.rows.select("new.*"), tag),
                lambda: self._filed.merge(index_updates, tag),
            )
        return diff

    def customers_in(self, diff: Materialized) -> DataFrame:
        """Return the previous and current customer `key` of each changed row."""
        versions = diff.rows.selectExpr("explode(array(old, new)) AS version")
        non_deleted = versions.filter("version.op != 'delete'")
        return non_deleted.selectExpr(
            f"{customer_key_sql(f'version.{self.column}')} AS key"
        )

    def of_customers(self, keys: DataFrame) -> DataFrame:
        return self._filed.presented(self._filed.read(matching=keys))


class AffectedScope(NamedTuple):
    """The `key`s whose results a batch may have changed, and all rows needed to recompute them."""

    keys: DataFrame
    orders: Materialized
    customers: Materialized


class CapturedTables:
    """Order and customer replicas, updated from one change log that may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.orders = ReplicaByCustomer(
            spark, f"{path}/orders", ORDER_VALUES_DDL, "customer_id"
        )
        self.customers = ReplicaByCustomer(
            spark, f"{path}/customers", CUSTOMER_VALUES_DDL, "external_customer_id"
        )

    def load_snapshots(self, orders: DataFrame, customers: DataFrame) -> None:
        """Bootstrap from snapshots, unless the tables are already initialized."""
        run_concurrently(
            self.spark,
            lambda: self.orders.load_snapshot(orders),
            lambda: self.customers.load_snapshot(customers),
        )

    def advance(self, log: DataFrame, tag: str) -> BatchImpact:
        # Each replica scans its changes several times, so partition them by table once up front.
        captured = log.filter(F.col("table_name").isin(ORDERS_TABLE, CUSTOMERS_TABLE))
        scratch_dir = create_scratch_folder(self.spark, "batch")
        log = save(
            captured.drop("txn_id", "received_at"),
            scratch_dir,
            partition_by=["table_name"],
        )
        diffs = run_concurrently(
            self.spark,
            lambda: self.orders.advance(order_changes(log), tag),
            lambda: self.customers.advance(customer_changes(log), tag),
        )
        return BatchImpact(self, *diffs)


@dataclass
class BatchImpact:
    """The changes one batch made to `tables`. Falsy if nothing changed."""

    tables: CapturedTables
    order_swaps: Materialized
    customer_swaps: Materialized

    def __bool__(self) -> bool:
        return bool(self.order_swaps.size or self.customer_swaps.size)

    @cached_property
    def per_order(self) -> AffectedScope:
        """Changed orders and orders of changed customers, keyed by id, with their customers."""
        orders = self.tables.orders
        customers = self.tables.customers
        df = orders.changes.presented(self.order_swaps.rows.select("new.*"))
        if self.customer_swaps.size:
            customer_orders = orders.of_customers(
                customers.customers_in(self.customer_swaps)
            )
            df = df.union(customer_orders).distinct()
        affected = materialize(df)
        customer_keys = affected.rows.selectExpr(
            f"{customer_key_sql(orders.column)} AS key"
        )
        keys = (
            affected.rows.select("id")
            .union(self.order_swaps.rows.select("id"))
            .toDF("key")
        )
        return AffectedScope(
            keys.distinct(),
            affected,
            materialize(customers.of_customers(customer_keys)),
        )

    @cached_property
    def per_customer(self) -> AffectedScope:
        """Changed customers and customers of changed orders, with all their orders."""
        orders = self.tables.orders
        customers = self.tables.customers
        keys_from_orders = orders.customers_in(self.order_swaps)
        keys = keys_from_orders.union(customers.customers_in(self.customer_swaps))
        fetched = run_concurrently(
            self.tables.spark,
            lambda: materialize(orders.of_customers(keys)),
            lambda: materialize(customers.of_customers(keys)),
        )
        return AffectedScope(keys.distinct(), *fetched)


def with_customer_details(
    orders: DataFrame, customers: DataFrame, customer_count: int | None = None
) -> DataFrame:
    """Left-join orders to customers on external id, using the lowest customer id for duplicates."""
    details = customers.filter("external_customer_id IS NOT NULL").selectExpr(
        "external_customer_id AS customer_id",
        "id AS customer_row_id",
        *_CUSTOMER_COLUMNS[1:],
    )
    deduped = first_per_key(details, ["customer_id"], ["customer_row_id"])
    joined = lookup_join(
        orders, deduped, ["customer_id"], "id", "left", table_size=customer_count
    )
    return joined.select(*_ORDER_COLUMNS, *_CUSTOMER_COLUMNS)


class OrdersWithCustomers:
    """A materialized view of all orders enriched with current customer details.

    Each batch recomputes the join only for changed orders and orders of changed customers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables = CapturedTables(spark, path)
        self._joined = KeyedTable(
            spark,
            f"{path}/joined",
            "id bigint, customer_id string, amount decimal(12,2), currency string, status string, "
            "customer_row_id bigint, email string, full_name string, tier string, gone boolean",
            keys=["id"],
            view=("NOT gone", [*_ORDER_COLUMNS, *_CUSTOMER_COLUMNS]),
        )

    def load_snapshots(self, orders: DataFrame, customers: DataFrame) -> None:
        """Bootstrap from snapshots, unless the job is already initialized."""
        joined = with_customer_details(orders, customers).withColumn(
            "gone", F.lit(False)
        )
        run_concurrently(
            self.spark,
            lambda: self._tables.load_snapshots(orders, customers),
            lambda: self._joined.create(joined),
        )

    def start(self, log: Source, interval: str | None = None) -> StreamingQuery:
        return start_stream(log, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self._joined.presented(self._joined.read())

    def _handle(self, log: DataFrame, tag: str) -> None:
        impact = self._tables.advance(log, tag)
        if impact:
            _, orders, customers = impact.per_order
            joined = with_customer_details(orders.rows, customers.rows, customers.size)
            deletes = impact.order_swaps.rows.filter("new.op = 'delete'").selectExpr(
                "id", "true gone"
            )
            upserts = joined.withColumn("gone", F.lit(False))
            self._joined.merge(
                upserts.unionByName(deletes, allowMissingColumns=True), tag
            )
