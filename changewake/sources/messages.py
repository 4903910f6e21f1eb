"""Parse raw messages, which may be truncated or have an unexpected format or schema."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accept only standard JSON, but lift the parser's limits on strings, numbers and nesting.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1))
# The 50,000-character limit on field names is the only one that Spark cannot override.
_LONG_NAME_PATTERN = r'(?<!\\)"(?:[^"\\]|\\.){50001,}+"\s*:'
# Randomized so that it cannot collide with a field name in any message.
_SENTINEL_FIELD = f"guard_{uuid.uuid4().hex}"
_TASKS_PER_SPLIT = 8


def repartition_for_decoding(df: DataFrame) -> DataFrame:
    """Repartition a message scan if it has so few input splits that most cores would be idle.

    Messages compress so well that one small file can take minutes to parse. A scan with enough
    splits is returned unchanged, so large inputs never incur this shuffle.
    """
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 0 < 2 * num_splits <= num_cores:
        return df.repartition(min(num_cores, _TASKS_PER_SPLIT * num_splits))
    return df


def prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter that uses it."""
    return F.explode(F.array(expr))


def parse_json_fields(json_col: Column | str, fields_ddl: str) -> Column:
    """Parse a message fragment known to be valid JSON into a struct with schema `fields_ddl`."""
    return F.from_json(json_col, fields_ddl, _STRICT_JSON_OPTIONS)


def with_json_object(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Parse `json_col` into a `message` struct column with schema `fields_ddl`.

    `message` is null unless the input is exactly one JSON object that matches the schema. A
    `string` field accepts any value, as JSON text if needed, and a `variant` field preserves the
    value's type. Other fields are skipped without being materialized. For duplicate keys, the
    last value is used.
    """
    # Spark's parser ignores trailing content, so wrap the input in an array and require a sentinel
    # as the second element. The check fails if the input has extra values or closes the array.
    prefix = f'{{"{_SENTINEL_FIELD}":['
    suffix = f',{{"{_SENTINEL_FIELD}":true}}]}}'
    schema = f"{_SENTINEL_FIELD} array<struct<{fields_ddl}, {_SENTINEL_FIELD} boolean>>, {_SENTINEL_FIELD}_error string"
    options = _STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": f"{_SENTINEL_FIELD}_error"
    }
    parsed = F.from_json(
        F.concat(F.lit(prefix), json_col, F.lit(suffix)), schema, options
    )
    is_valid = f"message.{_SENTINEL_FIELD}_error IS NULL AND get(message.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD}"
    return df.withColumn("message", prevent_inlining(parsed)).withColumn(
        "message", F.expr(f"if({is_valid}, get(message.{_SENTINEL_FIELD}, 0), NULL)")
    )


def rejection_reason_sql(json_col: str, default_reason: str) -> str:
    """Build a SQL expression for the reason that `with_json_object` rejected `json_col`.

    A message rejected as `name_too_long` may still be valid JSON.
    """
    return f"if({json_col} RLIKE r'{_LONG_NAME_PATTERN}', 'name_too_long', '{default_reason}')"
