"""Queries that rebuild the captured tables from their snapshots and the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.changelog import history, state
from changewake.functions.times import DAY_SECONDS, add_seconds
from changewake.sources.tables import read_table, read_tables
from changewake.storage.scratch import create_scratch_folder
from changewake.storage.tables import save
from changewake.store import Store


def _read_snapshot_and_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "order_snapshot", "row_changes")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders table after applying the full change log."""
    orders_df = state.current_orders(*_read_snapshot_and_log(spark, data_dir))
    return save(orders_df, create_scratch_folder(spark, "orders"))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after applying the full change log."""
    tables = read_tables(spark, data_dir, "customer_snapshot", "row_changes")
    return state.current_customers(*tables)


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders table as of 24 hours before the change log's last commit."""
    snapshot_df, changes_df = _read_snapshot_and_log(spark, data_dir)
    as_of_ts = changes_df.select(add_seconds(F.max("commit_ts"), -DAY_SECONDS)).scalar()
    return state.orders_as_of(snapshot_df, changes_df, as_of_ts)


def order_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current order counts and amounts by status."""
    orders_df = state.current_orders(
        *_read_snapshot_and_log(spark, data_dir), ["amount", "status"]
    )
    return state.summarize_by_status(orders_df)


def high_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selectivity of the high-value filter on current orders."""
    orders_df = state.current_orders(
        *_read_snapshot_and_log(spark, data_dir), ["amount", "status"]
    )
    return state.compute_selectivity(orders_df)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten current orders with the highest IDs."""
    columns = ["customer_id", "amount", "status", "created_at"]
    orders_df = state.current_orders(*_read_snapshot_and_log(spark, data_dir), columns)
    return state.latest_orders(orders_df.drop("last_seq"))


def random_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 snapshot orders."""
    return state.sample_orders(read_table(spark, data_dir, "order_snapshot"))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each order with its validity period (SCD Type 2)."""
    versions_df = history.build_version_history(
        *_read_snapshot_and_log(spark, data_dir)
    )
    return save(versions_df, create_scratch_folder(spark, "order-history"))


def order_changes_with_customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order write with the customer's tier as of that point in the change log."""
    tables = read_tables(spark, data_dir, "row_changes", "customer_snapshot")
    return history.enrich_writes_with_customer_tier(*tables)


def apply_order_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's inserts and status updates as one batch and return the orders."""
    snapshot_df, changes_df = _read_snapshot_and_log(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "store"))
    store.orders.create(snapshot_df)
    store.apply_order_writes(changes_df)
    return store.orders.read()


def init_store_and_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store and insert new customers from the change log, flagging them as `added`."""
    snapshot_df, changes_df = read_tables(
        spark, data_dir, "customer_snapshot", "row_changes"
    )
    store = Store(spark, create_scratch_folder(spark, "store"))
    store.create(customers=snapshot_df)
    store.define_views()
    store.load_customers(changes_df)
    customers_df = store.customers.read()
    snapshot_keys_df = snapshot_df.selectExpr(
        "external_customer_id", "true AS original"
    )
    joined_df = customers_df.join(snapshot_keys_df, "external_customer_id", "left")
    return joined_df.selectExpr(*customers_df.columns, "original IS NULL AS added")
