"""Views and transformations of the decoded change log.

`seq` is the log's only reliable ordering key. A change may be delivered more than once, so jobs
that are sensitive to duplicates deduplicate after selecting the columns they need.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.model import CUSTOMERS_TABLE, ORDER_FIELDS, ORDERS_TABLE, SNAPSHOT_SEQ
from changewake.operators.folds import sum_before
from changewake.operators.skew import HotKeySplit
from changewake.sources.tables import parameter_rows

SNAPSHOT_OP = "r"
NON_SNAPSHOT_SEQ = f"nullif(seq, {SNAPSHOT_SEQ}L)"

# The source database's publications and their member tables.
PUBLICATIONS = {
    "app_cdc_pub": (ORDERS_TABLE,),
    "app_cdc_pub_advanced": (ORDERS_TABLE, CUSTOMERS_TABLE),
    "empty_pub": (),
}

Publications = Mapping[str, Sequence[str]]


def _table_changes(log: DataFrame, table: str, image_column: str) -> DataFrame:
    table_log = log.filter(f"table_name = '{table}'")
    return table_log.selectExpr(
        "row_id AS id", "seq", "op", "commit_ts", f"{image_column}.*"
    )


def order_changes(log: DataFrame) -> DataFrame:
    """Return order changes as `id`, `seq`, `op`, `commit_ts` and the after-image fields.

    Duplicates are not removed.
    """
    return _table_changes(log, ORDERS_TABLE, "order_row")


def customer_changes(log: DataFrame) -> DataFrame:
    """Like `order_changes`, for customers."""
    return _table_changes(log, CUSTOMERS_TABLE, "customer_row")


def snapshot_to_changes(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to change records that sort before all log entries."""
    return snapshot.selectExpr(
        "id",
        f"{SNAPSHOT_SEQ}L AS seq",
        f"'{SNAPSHOT_OP}' AS op",
        "timestamp(NULL) AS commit_ts",
        "* EXCEPT (id)",
    )


def build_bootstrap_feed(
    log: DataFrame, snapshot: DataFrame | None = None
) -> DataFrame:
    """Build a new consumer's feed: each order's snapshot row, then its changes, numbered by `step`.

    Without a snapshot, the feed contains only log changes.
    """
    changes = order_changes(log)
    feed = changes.distinct()
    if snapshot is not None:
        feed = feed.unionByName(snapshot_to_changes(snapshot))
    numbered = HotKeySplit.measure(changes, ["id"], "seq").scan(
        feed, earlier=sum_before("1L")
    )
    return numbered.selectExpr(
        "id",
        "earlier + 1 AS step",
        "op",
        f"{NON_SNAPSHOT_SEQ} AS seq",
        "commit_ts",
        *ORDER_FIELDS,
    )


def compact(log: DataFrame) -> DataFrame:
    """Compact the log to one net change per row, with its latest image.

    Rows that start with an insert and end with a delete are dropped. Duplicates affect only the
    change count, not a row's first or last change, so they are counted separately and subtracted.
    This way the row images are shuffled only once.
    """
    keys = ["table_name", "row_id"]
    duplicates = log.groupBy(*keys, "seq").count().filter("count > 1")
    # Correction rows have a null `seq`, so they are never selected as the first or last change.
    corrections = duplicates.selectExpr(*keys, "1 - count AS changes")
    weighted_changes = log.withColumn("changes", F.lit(1)).unionByName(
        corrections, allowMissingColumns=True
    )
    aggregated = weighted_changes.groupBy(*keys).agg(
        F.expr("sum(changes) AS changes"),
        F.expr("min(seq) AS first_seq"),
        F.expr("min_by(op = 'insert', seq) AS inserted"),
        F.expr(
            "max_by(struct(seq, op, commit_ts, order_row, customer_row), seq) AS closing"
        ),
    )
    return aggregated.filter("NOT (inserted AND closing.op = 'delete')").selectExpr(
        *keys,
        """CASE WHEN closing.op = 'delete' THEN 'delete'
            WHEN inserted THEN 'insert' ELSE 'update' END AS net_op""",
        "changes",
        "first_seq",
        "closing.seq AS last_seq",
        "closing.commit_ts",
        "closing.order_row",
        "closing.customer_row",
    )


def list_publication_tables(
    spark: SparkSession, publications: Publications
) -> DataFrame:
    """Return the sorted (publication, table) pairs."""
    pairs = sorted(
        (name, table) for name, tables in publications.items() for table in set(tables)
    )
    rows = [{"publication": name, "table_name": table} for name, table in pairs]
    return parameter_rows(spark, rows, "publication string, table_name string")


def get_published_changes(log: DataFrame, publications: Publications) -> DataFrame:
    """Return each distinct change once per `publication` that includes its table."""
    table = F.col("table_name")
    publication_exprs = [
        F.when(table.isin(*tables), name) for name, tables in publications.items()
    ]
    captured = log.filter(
        table.isin(*{name for tables in publications.values() for name in tables})
    )
    publication_names = F.array_compact(
        F.array(*publication_exprs).cast("array<string>")
    )
    return captured.distinct().withColumn("publication", F.explode(publication_names))


def build_publication_report(
    published_changes: DataFrame, publications: Publications
) -> DataFrame:
    """Report member tables and change counts per publication, including those with no changes."""
    publications_df = parameter_rows(
        published_changes.sparkSession,
        [
            {
                "publication": name,
                "member_tables": ", ".join(sorted(set(tables))) or None,
            }
            for name, tables in publications.items()
        ],
        "publication string, member_tables string",
    )
    change_counts = published_changes.groupBy("publication").agg(
        F.expr("count(*) AS changes"),
        *[
            F.expr(f"count_if(op = '{op}') AS {op}s")
            for op in ("insert", "update", "delete")
        ],
        F.expr("count(DISTINCT txn_id) AS transactions"),
    )
    return publications_df.join(change_counts, "publication", "left").fillna(0)
