"""A complete benchmark store under one directory: its tables and its two views."""

import threading

from pyspark.sql import Column, DataFrame, SparkSession

from changewake.analytics.latency import latency_summary
from changewake.analytics.runs import assign_runs, delete_runs
from changewake.analytics.throughput import throughput
from changewake.changelog.writes import (
    REJECTED_SCHEMA,
    apply_writes,
    validate_customer_inserts,
)
from changewake.concurrency import run_concurrently
from changewake.sources.schemas import CUSTOMERS_SCHEMA, ORDERS, RUNS_SCHEMA
from changewake.storage.observations import ObservationTable
from changewake.storage.scratch import scratch_scope
from changewake.storage.tables import KeyedTable, Table


class Store:
    """Tables for customers, orders, runs, observations and rejected writes.

    All methods are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.customers = Table(spark, f"{path}/customers", CUSTOMERS_SCHEMA)
        self.orders = KeyedTable(spark, f"{path}/orders", ORDERS, ["id"])
        self.runs = Table(spark, f"{path}/runs", RUNS_SCHEMA)
        self.observations = ObservationTable(spark, f"{path}/observations")
        self.refused = KeyedTable(spark, f"{path}/refused", REJECTED_SCHEMA, ["seq"])
        self._pointing = threading.Lock()

    def create(
        self,
        customers: DataFrame | None = None,
        orders: DataFrame | None = None,
        runs: DataFrame | None = None,
    ) -> None:
        """Create any missing tables, either empty or from the given rows."""
        run_concurrently(
            self.spark,
            lambda: self.customers.create(customers),
            lambda: self.orders.create(orders),
            lambda: self.runs.create(runs),
            self.observations.create,
        )

    def define_views(self) -> None:
        """Register `observations`, `latency_summary` and `throughput_5s` as temporary views.

        The views are evaluated lazily and refreshed after every write by this process.
        """
        self._point_views()
        self.observations.watch(self._point_views)

    def sql(self, statement: str) -> DataFrame:
        """Query the store's tables and views, including all data committed so far by any process."""
        self.define_views()
        for name in ("customers", "orders", "runs"):
            getattr(self, name).read().createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def load_customers(self, changelog_df: DataFrame) -> None:
        """Apply the customer inserts in `changelog_df`, except those whose external id exists."""
        valid_df, rejected_df = validate_customer_inserts(
            self.customers.read(), changelog_df
        )
        run_concurrently(
            self.spark,
            lambda: self.customers.append(valid_df),
            lambda: self.refused.merge(rejected_df),
        )

    def apply_order_writes(self, changelog_df: DataFrame) -> None:
        """Apply the order inserts and status updates in `changelog_df` as one batch."""
        with scratch_scope():
            changed_df, rejected_df = apply_writes(self.orders.read(), changelog_df)
            run_concurrently(
                self.spark,
                lambda: self.orders.merge(changed_df),
                lambda: self.refused.merge(rejected_df),
            )

    def assign_runs(self) -> None:
        """Link each unassigned observation to the run that was active for its approach at the time."""
        with scratch_scope():
            assigned_df = assign_runs(
                self.observations.read_details(), self.runs.read()
            )
            self.observations.replace(assigned_df)

    def delete_runs(self, doomed: Column) -> None:
        """Delete runs matching the `doomed` condition. Their observations are kept but unassigned."""
        remaining_runs_df, events_df = delete_runs(
            self.observations.read_details(), self.runs.read(), doomed
        )
        # Update observations first, so an interruption leaves no references to a deleted run.
        self.observations.replace(events_df)
        self.runs.replace(remaining_runs_df)

    def _point_views(self) -> None:
        with self._pointing:
            events_df = self.observations.read()
            events_df.createOrReplaceTempView("observations")
            latency_summary(events_df, lazy=True).createOrReplaceTempView(
                "latency_summary"
            )
            throughput(events_df).createOrReplaceTempView("throughput_5s")
