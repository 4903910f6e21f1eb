"""Append each message or sample exactly once, despite duplicate or late delivery.

Rows are deduplicated against the target table, so no state has to expire or grow in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.functions.times import utc_date
from changewake.monitoring.metrics import (
    LABELS,
    SERIES_KEYS,
    finite,
    with_label_columns,
)
from changewake.operators.latest import first_per_key
from changewake.operators.ranges import build_range_filter
from changewake.sources.schemas import SCHEMAS
from changewake.storage.scratch import materialize
from changewake.storage.tables import Table
from changewake.streaming.feeds import ARRIVAL_ORDER, Feed, Source
from changewake.streaming.runner import start_stream


class DeduplicatedTransactions:
    """Loads the transaction feed, deduplicated by `lsn`.

    Pending deliveries are processed in `received_at` order. An original delivery that arrives
    after its redelivery has been written is stored in full in the `late` table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = Table(
            spark, f"{path}/rows", SCHEMAS["wal_transactions"], cluster_by="lsn"
        )
        self.late = Table(
            spark, f"{path}/late", f"{SCHEMAS['wal_transactions']}, reason string"
        )

    def start(
        self, transactions: Source, interval: str | None = None
    ) -> StreamingQuery:
        deliveries = Feed.of(transactions).in_order(ARRIVAL_ORDER)
        return start_stream(deliveries, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _handle(self, deliveries: DataFrame, tag: str) -> None:
        deduped = first_per_key(deliveries, ["lsn"], ["received_at"])
        if not self.table.is_new(without=tag):
            existing = self.table.read(without=tag).filter(
                build_range_filter(deliveries, "lsn")
            )
            arrivals = deliveries.groupBy("lsn").agg(
                F.expr("min(received_at) AS earliest")
            )
            duplicates = materialize(
                arrivals.join(existing, "lsn").selectExpr(
                    "lsn", "earliest < received_at AS is_late"
                ),
                late=F.count_if("is_late"),
            )
            if duplicates.metrics["late"]:
                late = deduped.join(
                    duplicates.rows.filter("is_late"), "lsn", "left_semi"
                )
                self.late.append(
                    late.withColumn("reason", F.lit("behind_its_redelivery")), tag
                )
            deduped = deduped.join(duplicates.rows, "lsn", "left_anti")
        self.table.append(deduped, tag)


class SampleLoader:
    """Loads finite metric samples with labels as columns, partitioned by metric and date."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        labels_ddl = ", ".join(f"{name} string" for name in LABELS)
        schema = f"{SCHEMAS['metric_samples']}, {labels_ddl}, scrape_date date"
        self.table = Table(
            spark, f"{path}/rows", schema, partition_by=["metric", "scrape_date"]
        )

    def start(self, samples: Source, interval: str | None = None) -> StreamingQuery:
        finite_samples = samples.transform(finite)
        return start_stream(
            finite_samples, self._handle, f"{self.path}/position", interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _handle(self, samples: DataFrame, tag: str) -> None:
        samples = samples.withColumn("scrape_date", utc_date("scraped_at"))
        deduped = samples.distinct()
        if not self.table.is_new():
            existing = self.table.read().filter(
                build_range_filter(samples, "unix_date(scrape_date)")
            )
            deduped = deduped.join(existing, [*SERIES_KEYS, "scraped_at"], "left_anti")
        # Rebalance to avoid small files and to split partitions that are too large for one task.
        self.table.append(
            with_label_columns(deduped.hint("rebalance", *self.table.partition_by)), tag
        )
