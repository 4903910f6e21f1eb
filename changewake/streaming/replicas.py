"""Replicas of captured tables, maintained from change streams that may arrive out of order.

A replica stores the latest change for each id, including delete tombstones. Changes are ordered by
log position rather than arrival time, so a late or duplicate change cannot overwrite a newer one
or restore a deleted row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.changelog.continuous import with_matching_queries
from changewake.changelog.log import (
    NON_SNAPSHOT_SEQ,
    order_changes,
    snapshot_to_changes,
)
from changewake.concurrency import run_concurrently
from changewake.model import ORDER_FIELDS, ORDERS_TOPIC
from changewake.operators.latest import last_per_key
from changewake.sources.schemas import ORDER_VALUES_DDL, REJECTED_SCHEMA
from changewake.sources.topic import decode_order_changes
from changewake.storage.scratch import Materialized, cached, materialize
from changewake.storage.tables import KeyedTable, Table
from changewake.streaming.feeds import Source
from changewake.streaming.runner import start_stream


class Replica:
    """A table replicated from the decoded log. `values_ddl` defines its columns other than `id`."""

    def __init__(
        self, spark: SparkSession, path: str, values_ddl: str = ORDER_VALUES_DDL
    ):
        self.path = path
        self.changes = KeyedTable(
            spark,
            f"{path}/rows",
            f"id bigint, seq bigint, op string, {values_ddl}",
            keys=["id"],
            version=["seq"],
            cluster_by="id",
            view=(
                "op != 'delete'",
                ["* EXCEPT (seq, op)", f"{NON_SNAPSHOT_SEQ} AS last_seq"],
            ),
        )

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Initialize the replica from a snapshot, unless it is already initialized."""
        self.changes.create(snapshot_to_changes(snapshot))

    def merge(self, changes: DataFrame, tag: str) -> None:
        self.changes.merge(self._newest(changes), tag)

    def swaps(self, changes: DataFrame, tag: str) -> Materialized:
        """Return before (`old`) and after (`new`) images for each `id` with a newer change.

        `old` is null for ids not yet stored. Only the stored pages for the batch's ids are read.
        """
        stored = self.changes.read(without=tag, matching=changes.select("id"))
        return materialize(
            stored.selectExpr("id", "struct(*) AS old")
            .join(
                self._newest(changes).selectExpr("id", "struct(*) AS new"),
                "id",
                "right",
            )
            .filter("old IS NULL OR new.seq > old.seq")
        )

    def start(self, changes: Source, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of `order_changes` or `customer_changes`."""
        return start_stream(changes, self.merge, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self.changes.presented(self.changes.read())

    def _newest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(
            changes.selectExpr(*self.changes.schema.names), ["id"], ["seq"]
        )


class TopicReplica:
    """A replica of the orders table, built only from the broker's raw envelopes."""

    def __init__(self, spark: SparkSession, path: str, topic: str = ORDERS_TOPIC):
        self.path = path
        self.topic = topic
        self.rejected = Table(spark, f"{path}/rejected", REJECTED_SCHEMA)
        self.changes = KeyedTable(
            spark,
            f"{path}/rows",
            "id bigint, lsn bigint, received_at timestamp, partition_no int, "
            f"record_offset bigint, op string, {ORDER_VALUES_DDL}",
            keys=["id"],
            version=["lsn", "received_at", "partition_no", "record_offset"],
            view=("op != 'delete'", ["id", *ORDER_FIELDS, "lsn AS last_lsn"]),
        )

    def start(self, records: Source, interval: str | None = None) -> StreamingQuery:
        decoded = records.transform(lambda df: decode_order_changes(df, self.topic))
        return start_stream(decoded, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self.changes.presented(self.changes.read())

    def _handle(self, decoded: DataFrame, tag: str) -> None:
        with cached(decoded):
            valid_changes = decoded.filter("problem IS NULL").selectExpr(
                *self.changes.schema.names
            )
            latest_changes = last_per_key(
                valid_changes, self.changes.keys, self.changes.version
            )
            rejected_records = decoded.filter("problem IS NOT NULL").selectExpr(
                "'topic' AS feed",
                "to_json(struct(partition_no, record_offset)) AS delivery",
                "received_at",
                "problem AS reason",
                "message",
            )
            run_concurrently(
                decoded.sparkSession,
                lambda: self.changes.merge(latest_changes, tag),
                lambda: self.rejected.append(rejected_records, tag),
            )


class QueryTotals:
    """Order count and total amount per continuous query and currency.

    Totals are updated incrementally: for each changed order, the stored version's contribution is
    retracted and the new version's is added. The registry must therefore stay the same for the
    lifetime of the state directory.
    """

    def __init__(self, spark: SparkSession, path: str, registry: DataFrame):
        self.path = path
        self.registry = registry
        self._orders = Replica(
            spark,
            f"{path}/orders",
            "amount decimal(12,2), currency string, status string",
        )
        self._totals = Table(
            spark,
            f"{path}/totals",
            "query_id string, currency string, order_count bigint, priced_count bigint, "
            "total_amount decimal(22,2)",
        )

    def load_snapshot(self, snapshot: DataFrame) -> None:
        """Initialize the totals from a snapshot, unless they are already initialized."""
        initial_totals = self._summed(
            self._contributions(snapshot.withColumn("sign", F.lit(1)))
        )
        run_concurrently(
            snapshot.sparkSession,
            lambda: self._orders.load_snapshot(snapshot),
            lambda: self._totals.create(initial_totals),
        )

    def start(self, log: Source, interval: str | None = None) -> StreamingQuery:
        changes = log.transform(order_changes)
        return start_stream(changes, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        amount_sql = "if(priced_count > 0, total_amount, NULL) AS total_amount"
        return self._totals.read().selectExpr(
            "query_id", "currency", "order_count", amount_sql
        )

    def _handle(self, changes: DataFrame, tag: str) -> None:
        row_images = self._orders.swaps(changes, tag).rows
        signed_orders = (
            row_images.selectExpr("stack(2, 1, new, -1, old) AS (sign, version)")
            .filter("version.op != 'delete'")
            .selectExpr("sign", "version.*")
        )
        totals = self._totals.read().union(self._contributions(signed_orders))
        run_concurrently(
            changes.sparkSession,
            lambda: self._orders.changes.merge(row_images.select("new.*"), tag),
            lambda: self._totals.replace(self._summed(totals), tag),
        )

    def _contributions(self, signed_orders: DataFrame) -> DataFrame:
        return with_matching_queries(signed_orders, self.registry, "id").selectExpr(
            "query_id",
            "currency",
            "sign AS order_count",
            "if(amount IS NULL, 0, sign) AS priced_count",
            "if(sign > 0, amount, -amount) AS total_amount",
        )

    @staticmethod
    def _summed(contributions: DataFrame) -> DataFrame:
        totals = contributions.groupBy("query_id", "currency").agg(
            F.expr("sum(order_count) AS order_count"),
            F.expr("sum(priced_count) AS priced_count"),
            F.expr("cast(sum(total_amount) AS decimal(22,2)) AS total_amount"),
        )
        return totals.filter("order_count > 0")
