"""Apply CDC events as table writes, enforcing the table's column defaults and validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.changelog.log import (
    customer_changes,
    order_changes,
    snapshot_to_changes,
)
from changewake.changelog.quality import (
    CUSTOMER_RULES,
    ORDER_RULES,
    first_violated_rule,
)
from changewake.model import (
    CUSTOMER_FIELDS,
    CUSTOMERS_TABLE,
    DEFAULT_CURRENCY,
    DEFAULT_TIER,
    ORDER_FIELDS,
    ORDERS_TABLE,
    SNAPSHOT_SEQ,
)
from changewake.operators.latest import first_per_key
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import Materialized, materialize

REJECTED_SCHEMA = (
    "seq bigint, table_name string, id bigint, op string, reason string, image string"
)


def _with_defaults(changes_df: DataFrame, **defaults: Column) -> DataFrame:
    defaults |= {"created_at": F.col("commit_ts"), "updated_at": F.col("commit_ts")}
    return changes_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _get_rejected_rows(
    checked_df: DataFrame, table_name: str, fields: tuple[str, ...]
) -> DataFrame:
    image_expr = f"to_json(struct({', '.join(fields)})) AS image"
    rejected_df = checked_df.filter("reason IS NOT NULL")
    columns = ["seq", f"'{table_name}' AS table_name", "id", "op", "reason", image_expr]
    return rejected_df.selectExpr(*columns).distinct()


def validate_customer_inserts(
    existing_df: DataFrame, changelog_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new customers and the inserts that fail validation.

    Valid inserts are deduplicated by external id, keeping the first. Existing external ids are skipped.
    """
    inserts_df = customer_changes(changelog_df).filter("op = 'insert'")
    checked_df = _with_defaults(inserts_df, tier=F.lit(DEFAULT_TIER)).withColumn(
        "reason", first_violated_rule(CUSTOMER_RULES)
    )
    valid_df = checked_df.filter("reason IS NULL").select("seq", "id", *CUSTOMER_FIELDS)
    new_df = first_per_key(valid_df, ["external_customer_id"], ["seq"]).join(
        existing_df, "external_customer_id", "left_anti"
    )
    return new_df.select("id", *CUSTOMER_FIELDS), _get_rejected_rows(
        checked_df, CUSTOMERS_TABLE, CUSTOMER_FIELDS
    )


def apply_writes(
    existing_df: DataFrame, changelog_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the orders to upsert and the rejected writes for a batch of changes.

    Inserts are applied first, keeping the first valid one per id unless the order already exists.
    The latest update with a valid status then sets `status`, and sets `updated_at` to its commit time.
    """
    status_rules = [rule for rule in ORDER_RULES if rule.column_name == "status"]
    checked_df = _with_defaults(
        order_changes(changelog_df), currency=F.lit(DEFAULT_CURRENCY)
    ).withColumn(
        "reason",
        F.when(F.expr("op = 'insert'"), first_violated_rule(ORDER_RULES))
        .when(F.expr("op = 'update'"), first_violated_rule(status_rules))
        .otherwise("unsupported_operation"),
    )
    valid_df = checked_df.filter("reason IS NULL").drop("reason")
    image_expr = f"struct({', '.join(ORDER_FIELDS)})"
    insert_seq_expr = "if(op = 'update', NULL, seq)"
    merged = materialize(
        valid_df.unionByName(snapshot_to_changes(existing_df))
        .groupBy("id")
        .agg(
            F.expr(f"min_by({image_expr}, {insert_seq_expr}) AS base"),
            F.expr(
                "max_by(struct(status, commit_ts), if(op = 'update', seq, NULL)) AS patch"
            ),
            F.expr(
                f"(min({insert_seq_expr}) = max({insert_seq_expr})) IS NOT TRUE AS disputed"
            ),
            F.expr("max(seq) AS last_seq"),
        )
        .filter(f"last_seq != {SNAPSHOT_SEQ}L"),
        disputes=F.count_if("disputed"),
    )
    upserts_df = (
        merged.rows.filter("base IS NOT NULL")
        .selectExpr("id", "patch", "base.*")
        .withColumn("status", F.coalesce("patch.status", "status"))
        .withColumn("updated_at", F.coalesce("patch.commit_ts", "updated_at"))
    )
    writes_df = checked_df.unionByName(_resolve_write_conflicts(valid_df, merged))
    return upserts_df.select("id", *ORDER_FIELDS), _get_rejected_rows(
        writes_df, ORDERS_TABLE, ORDER_FIELDS
    )


def _resolve_write_conflicts(valid_df: DataFrame, merged: Materialized) -> DataFrame:
    """Return the writes for ids with zero or multiple inserts, setting `reason` on rejected ones."""
    # An insert that matches the order on every immutable column is the original, not a duplicate.
    match_condition = " AND ".join(
        f"{name} = base.{name}"
        for name in ORDER_FIELDS
        if name not in ("status", "updated_at")
    )
    reason_expr = f"""CASE WHEN base IS NULL THEN 'unknown_order'
        WHEN op = 'insert' AND NOT ({match_condition}) THEN 'duplicate_id' END AS reason"""
    conflicts_df = merged.rows.filter("disputed").select("id", "base")
    writes_df = lookup_join(
        valid_df, conflicts_df, ["id"], "seq", table_size=merged.metrics["disputes"]
    )
    return writes_df.selectExpr(*valid_df.columns, reason_expr)
