"""Order history: SCD Type 2 versions and as-of joins by log position."""

from pyspark.sql import DataFrame

from changewake.changelog.log import (
    NON_SNAPSHOT_SEQ,
    customer_changes,
    order_changes,
    snapshot_to_changes,
)
from changewake.model import SNAPSHOT_SEQ
from changewake.operators.folds import next_value, previous_non_null, sum_before
from changewake.operators.skew import HotKeySplit

_TRACKED_COLUMNS = "customer_id, amount, currency, status"


def build_version_history(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with one row per version and its validity interval.

    A change that leaves the tracked columns unchanged does not create a new version.
    """
    changes = order_changes(log)
    content_expr = f"if(op = 'delete', NULL, struct({_TRACKED_COLUMNS})) AS content"
    snapshot_rows = snapshot_to_changes(snapshot).selectExpr(
        "id", "seq", "updated_at AS since", content_expr
    )
    change_rows = changes.selectExpr(
        "id", "seq", "commit_ts AS since", content_expr
    ).distinct()

    split = HotKeySplit.measure(changes, ["id"], "seq")
    with_previous = split.scan(
        snapshot_rows.union(change_rows), before=previous_non_null("struct(content)")
    )
    version_boundaries = split.scan(
        with_previous.filter("NOT content <=> before.content"),
        earlier_versions=sum_before("bigint(content IS NOT NULL)"),
        closing=next_value("struct(seq, since)"),
    )
    return version_boundaries.filter("content IS NOT NULL").selectExpr(
        "id",
        "earlier_versions + 1 AS version_no",
        "content.*",
        "since AS valid_from",
        "closing.since AS valid_to",
        f"{NON_SNAPSHOT_SEQ} AS from_seq",
        "closing.seq AS to_seq",
    )


def enrich_writes_with_customer_tier(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each order write with its customer's tier as of that log position.

    Tier records and order writes are unioned into one timeline per customer and the tier is
    forward-filled, so each write is paired with at most one tier record.
    """
    writes = (
        order_changes(log)
        .filter("op != 'delete'")
        .select("seq", "id", "customer_id", "amount")
    )
    tier_records = (
        snapshot_to_changes(customers)
        .unionByName(customer_changes(log))
        .filter("op != 'delete' AND external_customer_id IS NOT NULL")
        .selectExpr(
            "seq",
            "external_customer_id AS customer_id",
            f"struct(tier, if(seq = {SNAPSHOT_SEQ}L, 'snapshot', 'log') AS source) AS fact",
        )
    )
    timeline = writes.unionByName(tier_records, allowMissingColumns=True)
    keyed_rows = timeline.filter("customer_id IS NOT NULL")
    with_tier = HotKeySplit.measure(keyed_rows, ["customer_id"], "seq").scan(
        keyed_rows.distinct(), fact=previous_non_null("fact")
    )
    null_key_writes = writes.filter("customer_id IS NULL").distinct()
    return (
        with_tier.filter("id IS NOT NULL")
        .unionByName(null_key_writes, allowMissingColumns=True)
        .selectExpr(
            *writes.columns, "fact.tier", "coalesce(fact.source, 'none') AS tier_source"
        )
    )
