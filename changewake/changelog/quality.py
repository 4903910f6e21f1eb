"""Validate captured data against the source tables' data quality rules."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.changelog.log import (
    SNAPSHOT_OP,
    customer_changes,
    order_changes,
    snapshot_to_changes,
)
from changewake.model import (
    CUSTOMER_FIELDS,
    CUSTOMER_TIERS,
    CUSTOMERS_TABLE,
    ORDER_FIELDS,
    ORDER_STATUSES,
    ORDERS_TABLE,
    SNAPSHOT_SEQ,
)
from changewake.operators.folds import previous_non_null
from changewake.operators.skew import HotKeySplit
from changewake.sources.tables import parameter_rows


@dataclass(frozen=True)
class Rule:
    """A SQL condition on one column. As with a CHECK constraint, false fails and null passes."""

    column_name: str
    rule_name: str
    condition: str


def _build_not_null_rules(columns: Sequence[str]) -> tuple[Rule, ...]:
    return tuple(Rule(name, "not_null", f"{name} IS NOT NULL") for name in columns)


ORDER_CHECKS = (
    Rule("amount", "positive", "amount > 0"),
    Rule("status", "domain", f"status IN {ORDER_STATUSES}"),
)
ORDER_RULES = _build_not_null_rules(ORDER_FIELDS) + ORDER_CHECKS
CUSTOMER_RULES = (
    *_build_not_null_rules(CUSTOMER_FIELDS),
    Rule("tier", "domain", f"tier IN {CUSTOMER_TIERS}"),
)

# The expected order lifecycle. An order may also keep its status or be cancelled at any point.
_FIRST_STATUS, _EXIT_STATUS = "NEW", "CANCELLED"
_FORWARD_TRANSITIONS = (("NEW", "PAID"), ("PAID", "SHIPPED"))


def list_rules(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Return the rules as a DataFrame for reporting."""
    schema = "column_name string, rule_name string, condition string"
    return parameter_rows(spark, map(asdict, rules), schema)


def first_violated_rule(rules: Sequence[Rule]) -> Column:
    """Return a row's first violated rule as `<column>_<rule>`, or null if all rules pass."""
    cases = [
        f"WHEN NOT ({r.condition}) THEN '{r.column_name}_{r.rule_name}'" for r in rules
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per violated rule, with that rule's `column_name` and `rule_name`."""
    any_violated = " OR ".join(f"NOT ({rule.condition})" for rule in rules)
    stack_args = ", ".join(
        f"'{r.column_name}', '{r.rule_name}', {r.condition}" for r in rules
    )
    return (
        df.filter(any_violated)
        .selectExpr(
            "*",
            f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, passed)",
        )
        .filter("NOT passed")
        .drop("passed")
    )


def constraint_violations(log: DataFrame) -> DataFrame:
    """Find NOT NULL and CHECK constraint violations in captured order and customer writes."""

    def validate_table(
        table: str, changes: DataFrame, rules: Sequence[Rule]
    ) -> DataFrame:
        return find_violations(changes.filter("op != 'delete'"), rules).selectExpr(
            "seq",
            "column_name",
            f"'{table}' AS table_name",
            "id AS row_id",
            "rule_name",
        )

    order_violations = validate_table(ORDERS_TABLE, order_changes(log), ORDER_RULES)
    return order_violations.union(
        validate_table(CUSTOMERS_TABLE, customer_changes(log), CUSTOMER_RULES)
    ).distinct()


def find_duplicate_keys(
    orders: DataFrame, customers: DataFrame, log: DataFrame
) -> DataFrame:
    """Find duplicate primary and unique key values across snapshots and captured inserts."""

    def unpivot_keys(
        table: str, snapshot: DataFrame, changes: DataFrame, keys: list[str]
    ) -> DataFrame:
        inserts = changes.filter("op = 'insert'").select("seq", "op", *keys).distinct()
        rows = inserts.union(snapshot_to_changes(snapshot).select(*inserts.columns))
        stack_args = ", ".join(f"'{table}.{key}', string({key})" for key in keys)
        return rows.selectExpr(
            f"stack({len(keys)}, {stack_args}) AS (key_name, key_value)", "op"
        )

    customer_keys = ["id", "external_customer_id", "email"]
    return (
        unpivot_keys("orders", orders, order_changes(log), ["id"])
        .union(
            unpivot_keys("customers", customers, customer_changes(log), customer_keys)
        )
        .filter("key_value IS NOT NULL")
        .groupBy("key_name", "key_value")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr(f"bool_or(op = '{SNAPSHOT_OP}') AS in_snapshot"),
        )
        .filter("occurrences > 1")
    )


def get_status_transitions(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Pair each write that has a non-null status with the order's previous status.

    `from_status` is null for a new or previously deleted order.
    """
    columns = ["id", "seq", "if(op = 'delete', NULL, status) AS status"]
    changes = (
        order_changes(log)
        .filter("op = 'delete' OR status IS NOT NULL")
        .selectExpr(*columns)
    )
    timeline = changes.distinct().union(
        snapshot_to_changes(snapshot).selectExpr(*columns)
    )
    return (
        HotKeySplit.measure(changes, ["id"], "seq")
        .scan(timeline, known=previous_non_null("struct(status)"))
        .filter(f"status IS NOT NULL AND seq != {SNAPSHOT_SEQ}L")
        .selectExpr("seq", "id", "known.status AS from_status", "status AS to_status")
    )


def find_invalid_status_transitions(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Find status transitions that violate the expected order lifecycle."""
    violation_expr = f"""CASE
        WHEN from_status IS NULL THEN if(to_status = '{_FIRST_STATUS}', NULL, 'bad_start')
        WHEN to_status IN (from_status, '{_EXIT_STATUS}') THEN NULL
        WHEN (from_status, to_status) IN {_FORWARD_TRANSITIONS} THEN NULL
        ELSE 'bad_move' END"""
    transitions = get_status_transitions(snapshot, log).withColumn(
        "problem", F.expr(violation_expr)
    )
    return transitions.filter("problem IS NOT NULL")
