"""Change log queries: publication scoping, bootstrapping, filtering, compaction and grouping."""

from pyspark.sql import DataFrame, SparkSession

from changewake.analytics.sketches import find_hot_keys
from changewake.changelog import continuous, log, transactions
from changewake.concurrency import run_concurrently
from changewake.sources.tables import read_table
from changewake.storage.scratch import create_scratch_folder
from changewake.storage.tables import save


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "row_changes")


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_registry")


def publication_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each publication's changes and table list, and return counts per publication."""
    scratch_dir = create_scratch_folder(spark, "publications")
    published_df = log.get_published_changes(
        _read_change_log(spark, data_dir), log.PUBLICATIONS
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: save(
            published_df, f"{scratch_dir}/changes", partition_by=["publication"]
        ),
        lambda: save(
            log.list_publication_tables(spark, log.PUBLICATIONS),
            f"{scratch_dir}/members",
        ),
    )
    return log.build_publication_report(saved_df, log.PUBLICATIONS)


def bootstrap_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new consumer's bootstrap feed: the snapshot, then each order's changes in order."""
    return log.build_bootstrap_feed(
        _read_change_log(spark, data_dir), read_table(spark, data_dir, "order_snapshot")
    )


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one net change per row, partitioned by table, so a lagging consumer can catch up."""
    compacted_df = log.compact(_read_change_log(spark, data_dir))
    saved_df = save(
        compacted_df,
        create_scratch_folder(spark, "compacted"),
        partition_by=["table_name"],
    )
    return saved_df.drop("order_row", "customer_row")


def query_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match between an order write and a registered query."""
    return continuous.match_writes_to_queries(
        _read_change_log(spark, data_dir), _queries(spark, data_dir)
    )


def result_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when orders were added, updated or removed in each registered query's result set."""
    snapshot_df = read_table(spark, data_dir, "order_snapshot")
    return continuous.compute_result_changes(
        snapshot_df, _read_change_log(spark, data_dir), _queries(spark, data_dir)
    )


def current_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders currently in each registered query's result set."""
    return continuous.get_current_results(
        _read_change_log(spark, data_dir), _queries(spark, data_dir)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and customers that account for at least 1% of all order changes."""
    return find_hot_keys(_read_change_log(spark, data_dir))


def independent_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign transactions to groups that share no rows and can be replayed in parallel."""
    return transactions.assign_replay_groups(_read_change_log(spark, data_dir))


def transaction_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of changes by transaction size."""
    return transactions.compute_size_distribution(_read_change_log(spark, data_dir))
