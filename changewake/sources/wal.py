"""Decode the WAL feed: one JSON message per transaction, listing its row changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.times import parse_time_text
from changewake.sources.messages import (
    prevent_inlining,
    parse_json_fields,
    rejection_reason_sql,
    with_json_object,
)

MALFORMED_REASON_SQL = rejection_reason_sql("payload", "malformed_message")
_CHANGE_SCHEMA = (
    "kind string, schema string, table string, columnnames array<string>, "
    "columnvalues array<string>, oldkeys struct<keyvalues array<string>>"
)


def parse_transactions(transactions: DataFrame) -> DataFrame:
    """Add `readable` (whether the payload is well formed), `commit_ts` and the `elements` array."""
    parsed = with_json_object(
        transactions, "payload", "timestamp string, change array<string>"
    )
    return parsed.withColumns(
        {
            "readable": F.expr("message IS NOT NULL"),
            "commit_ts": parse_time_text(F.col("message.timestamp")),
            "elements": F.col("message.change"),
        }
    ).drop("message")


def explode_changes(parsed: DataFrame) -> DataFrame:
    """Explode `elements` into rows with an `ordinal`, a raw JSON `element` and a parsed `change`.

    A transaction with no elements yields one row in which all three are null.
    """
    pair_count = (
        "least(array_size(change.columnnames), array_size(change.columnvalues))"
    )
    reversed_names = F.expr(f"reverse(slice(change.columnnames, 1, {pair_count}))")
    return (
        parsed.selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (ordinal, element)"
        )
        .withColumn(
            "change", prevent_inlining(parse_json_fields("element", _CHANGE_SCHEMA))
        )
        .withColumn("names", prevent_inlining(reversed_names))
    )


def get_change_value(column_name: str) -> Column:
    """Return the string value of a column in an exploded change.

    Names and values are zipped to the shorter array. For duplicate names, the last value is used.
    """
    index = f"int(array_size(names) - array_position(names, '{column_name}'))"
    return F.expr(
        f"if(array_contains(names, '{column_name}'), get(change.columnvalues, {index}), NULL)"
    )


def typed_changes(transactions: DataFrame) -> DataFrame:
    """Decode typed order changes. Invalid rows get a `problem` and the raw `message`."""
    parsed = parse_transactions(transactions).withColumn(
        "payload", F.expr("if(readable, NULL, payload)")
    )
    is_write = F.expr("change.kind != 'delete'")
    order_id = F.when(is_write, get_change_value("id")).otherwise(
        F.expr("get(change.oldkeys.keyvalues, 0)")
    )
    return (
        explode_changes(parsed)
        .filter("ordinal IS NOT NULL OR NOT readable")
        .withColumns(
            {
                "op": F.col("change.kind"),
                "id": order_id.try_cast("bigint"),
                "customer_id": F.when(is_write, get_change_value("customer_id")),
                "amount": F.when(is_write, get_change_value("amount")).try_cast(
                    "decimal(12,2)"
                ),
                "currency": F.when(is_write, get_change_value("currency")),
                "status": F.when(is_write, get_change_value("status")),
            }
        )
        .withColumn(
            "problem",
            F.expr(f"""CASE WHEN NOT readable THEN {MALFORMED_REASON_SQL}
                WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'unknown_operation'
                WHEN id IS NULL THEN 'no_id' END"""),
        )
        .withColumn(
            "message", F.expr("if(problem IS NULL, NULL, nvl(payload, element))")
        )
        .drop("readable", "payload", "element", "change", "names")
    )
