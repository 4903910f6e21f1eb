"""Transaction analysis on the change log: size distribution and independent replay groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.operators.components import connected_components
from changewake.operators.folds import previous_non_null
from changewake.operators.skew import HotKeySplit
from changewake.storage.scratch import materialize


def _compute_transaction_sizes(log: DataFrame) -> DataFrame:
    return log.groupBy("txn_id").agg(F.expr("count(DISTINCT seq) AS changes"))


def compute_size_distribution(log: DataFrame) -> DataFrame:
    """Count transactions and changes per size bucket (1, 2-3, 4-7, ...) to quantify bulk writes.

    The transaction feed sends one message per transaction, so large ones determine its memory use.
    """
    size_bucket = F.expr("shiftleft(1L, length(bin(changes)) - 1) AS from_changes")
    return (
        _compute_transaction_sizes(log)
        .groupBy(size_bucket)
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("sum(changes) AS changes"),
            F.expr("max(changes) AS largest"),
        )
    )


def assign_replay_groups(log: DataFrame) -> DataFrame:
    """Group transactions so that no row is modified by more than one group.

    Consecutive transactions that modify the same row are connected by an edge, and the groups are
    the connected components of the resulting graph. A group's id is its lowest `txn_id`.
    """
    row_txns = log.select("table_name", "row_id", "txn_id")
    edges = (
        HotKeySplit.measure(row_txns, ["table_name", "row_id"], "txn_id")
        .scan(row_txns.distinct(), a=previous_non_null("txn_id"))
        .filter("a IS NOT NULL")
        .selectExpr("a", "txn_id AS b")
    )
    components = connected_components(edges).withColumnRenamed("node", "txn_id")
    transactions = materialize(
        _compute_transaction_sizes(log)
        .join(components, "txn_id", "left")
        .withColumn("component", F.coalesce("component", "txn_id"))
    )
    groups = transactions.rows.groupBy("component").agg(
        F.expr("min(txn_id) AS group_id"),
        F.expr("count(*) AS group_transactions"),
        F.expr("sum(changes) AS group_changes"),
    )
    return (
        HotKeySplit.measure(
            transactions.rows, ["component"], "txn_id", transactions.size
        )
        .join(transactions.rows, groups)
        .select("txn_id", "group_id", "group_transactions", "group_changes")
    )
