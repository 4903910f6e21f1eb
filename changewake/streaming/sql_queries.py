"""Continuous queries defined by arbitrary Spark SQL over the captured tables."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.concurrency import run_concurrently
from changewake.operators.skew import fits_broadcast
from changewake.storage.folders import safe_name
from changewake.storage.tables import KeyedTable
from changewake.streaming.feeds import Source
from changewake.streaming.joins import CapturedTables, AffectedScope, customer_key_sql
from changewake.streaming.registry import QueryRegistry
from changewake.streaming.runner import start_stream


class Statement(NamedTuple):
    """A SELECT over `orders` and `customers`, with an optional key for incremental refresh.

    Set `per_order` to the result column holding the order id if each result row depends only on
    that order and its customer. Set `per_customer` to the column holding the customer's external id
    if each row depends only on that customer and their orders.
    """

    text: str
    per_order: str | None = None
    per_customer: str | None = None


class SqlQueryService:
    """Refreshes the results of registered statements after every change log batch.

    A keyed statement, such as a filter, a customer join or a per-customer aggregate, is recomputed
    only for the orders or customers affected by the batch. Any other statement gets a full
    refresh, but only if the batch changed a table that it reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables = CapturedTables(spark, path)
        self._registry = QueryRegistry(spark, f"{path}/registry")

    def load_snapshots(self, orders: DataFrame, customers: DataFrame) -> None:
        self._tables.load_snapshots(orders, customers)

    def register(self, query_id: str, statement: Statement | str) -> None:
        """Validate a query up front and register it to take effect from the next batch."""
        statement = Statement(statement) if isinstance(statement, str) else statement
        self._on_whole_tables(query_id, statement)
        self._registry.add(query_id, statement=statement)

    def statements(self) -> dict[str, Statement]:
        return _statements_by_id(self._registry.definitions())

    def start(self, log: Source, interval: str | None = None) -> StreamingQuery:
        return start_stream(log, self._handle, f"{self.path}/position", interval)

    def results(self) -> DataFrame:
        """Return the current rows of all queries as `query_id` and a JSON-encoded `result`."""
        tables = map(self.result_table, self.statements() or [""])
        return reduce(
            DataFrame.union, [table.presented(table.read()) for table in tables]
        )

    def result_table(self, query_id: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/results/query-{safe_name(query_id)}",
            "key bigint, query_id string, result string",
            keys=["key"],
            groups=True,
            view=("result IS NOT NULL", ["query_id", "result"]),
        )

    def _handle(self, log: DataFrame, tag: str) -> None:
        impact = self._tables.advance(log, tag)
        writes = []
        for query_id, statement in _statements_by_id(
            self._registry.for_batch(tag)
        ).items():
            result_table = self.result_table(query_id)
            if result_table.is_new() or not (
                statement.per_order or statement.per_customer
            ):
                result_df = self._on_whole_tables(query_id, statement)
                if result_table.is_new() or self._reads_batch(result_df, tag):
                    writes.append(partial(result_table.replace, result_df, tag))
            elif impact:
                scope = impact.per_order if statement.per_order else impact.per_customer
                result_df = self._on_scope(query_id, statement, scope)
                writes.append(partial(result_table.merge, result_df, tag))
        run_concurrently(self.spark, *writes)

    def _reads_batch(self, df: DataFrame, tag: str) -> bool:
        """Return whether the plan for `df` scans any file that the batch added to the tables."""
        replicas = (self._tables.orders, self._tables.customers)
        batch_files = {
            file
            for replica in replicas
            for file in replica.changes.read_part(tag).inputFiles()
        }
        return not batch_files.isdisjoint(df.inputFiles())

    def _on_whole_tables(self, query_id: str, statement: Statement) -> DataFrame:
        orders = self._tables.orders.read()
        customers = self._tables.customers.read()
        return self._evaluate(query_id, statement, orders, customers)

    def _on_scope(
        self, query_id: str, statement: Statement, scope: AffectedScope
    ) -> DataFrame:
        """Recompute rows for the affected keys, adding a tombstone per key to clear stale rows."""
        customers = scope.customers.rows
        # Broadcast customers to avoid skew from shuffling all of a customer's orders to one task.
        if fits_broadcast(customers, scope.customers.size):
            customers = F.broadcast(customers)
        result_df = self._evaluate(query_id, statement, scope.orders.rows, customers)
        return result_df.unionByName(scope.keys, allowMissingColumns=True)

    def _evaluate(
        self,
        query_id: str,
        statement: Statement,
        orders: DataFrame,
        customers: DataFrame,
    ) -> DataFrame:
        escaped_sql = statement.text.replace("{", "{{").replace("}", "}}")
        result_df = self.spark.sql(
            "WITH orders AS (TABLE {orders}), customers AS (TABLE {customers}) "
            f"SELECT * FROM (\n{escaped_sql}\n)",
            orders=orders,
            customers=customers,
        )
        key = F.lit(0).cast("bigint")
        if statement.per_order:
            key = F.col(statement.per_order).cast("bigint")
        elif statement.per_customer:
            key = F.expr(customer_key_sql(f"`{statement.per_customer}`"))
        row_json = F.to_json(
            F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
        )
        return result_df.select(key, F.lit(query_id), row_json).toDF(
            "key", "query_id", "result"
        )


def _statements_by_id(definitions: list[dict]) -> dict[str, Statement]:
    return {query["query_id"]: Statement(*query["statement"]) for query in definitions}
