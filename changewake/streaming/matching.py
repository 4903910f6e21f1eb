"""Compute continuous query result changes from a batch of order changes.

All queries are evaluated in one expression, which produces an entry for each query that a change
matches. Diffing these against the entries of the order's previous change, or the stored entries,
yields the additions, updates and deletions. Queries that see the same changes share that diff.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from changewake.changelog.continuous import RESULT_FIELDS, ContinuousQuery, sql_text
from changewake.functions.times import epoch_micros
from changewake.operators.folds import next_value, previous_non_null
from changewake.operators.skew import HotKeySplit
from changewake.sources.schemas import ORDERS
from changewake.sources.tables import parameter_rows

RESULT_VALUES_DDL = (
    "customer_id string, amount decimal(12,2), status string, updated_at timestamp"
)
ENTRY_TYPE = f"struct<query string, endpoint string, seq bigint, {RESULT_VALUES_DDL}, result string>"
# Parse the query id and version from an entry's `query` key.
QUERY_ID_SQL = "substr(query, instr(query, ':') + 1) AS query_id"
VERSION_SQL = "int(substring_index(query, ':', 1)) AS version"
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
# Sample order used to validate a new query's expressions.
_SAMPLE_ORDER = {
    "id": 1,
    "customer_id": "1",
    "amount": 123.45,
    "currency": "USD",
    "status": "NEW",
    "created_at": "2026-01-01T00:00:00Z",
    "updated_at": "2026-01-02T00:00:00Z",
}


@dataclass(frozen=True)
class QueryVersion:
    """A query definition, active for log positions from `from_seq` to `until_seq` (exclusive)."""

    query: ContinuousQuery
    number: int = 1
    from_seq: int | None = None
    until_seq: int | None = None

    @property
    def key(self) -> str:
        """The key that identifies this version in entries."""
        return f"{self.number}:{self.query.query_id}"

    def has_ended(self, seq: int) -> bool:
        return self.until_seq is not None and self.until_seq <= seq

    def sees_sql(self, extent: Row) -> str:
        """Return a predicate for visible changes, omitting conditions true for all of `extent`."""
        conditions = []
        if self.query.registered_at:
            registered_micros = epoch_micros(self.query.registered_at)
            if registered_micros > extent.last_commit:
                return "false"
            if registered_micros > extent.first_commit:
                conditions.append(f"unix_micros(commit_ts) >= {registered_micros}")
        if self.from_seq is not None and self.from_seq > extent.first_seq:
            conditions.append(f"seq >= {self.from_seq}")
        if self.has_ended(extent.last_seq):
            conditions.append(f"seq < {self.until_seq}")
        return " AND ".join(conditions) or "true"

    def entry_sql(self, visible_sql: str) -> str:
        """Return SQL that builds the entry for a visible, matching change, or null otherwise."""
        query = self.query
        result = to_json_sql(query.row_sql) if query.returns else "string(NULL)"
        entry = f"""struct({sql_text(self.key)} AS query, {sql_text(query.endpoint)} AS endpoint,
            seq, {", ".join(RESULT_FIELDS)}, {result} AS result)"""
        return f"if({visible_sql} AND op != 'delete' AND {query.matches_sql}, {entry}, NULL)"


def to_json_sql(expr: str) -> str:
    options = ", ".join(
        sql_text(text) for option in JSON_OPTIONS.items() for text in option
    )
    return f"to_json({expr}, map({options}))"


def disable_ansi_mode(spark: SparkSession) -> SparkSession:
    """Make invalid operations, such as division by zero, return null. Use an isolated session."""
    spark.conf.set("spark.sql.ansi.enabled", "false")
    return spark


def get_result_schema(spark: SparkSession, query: ContinuousQuery) -> StructType:
    """Return the output schema of `query`."""
    return (
        parameter_rows(spark, [], ORDERS).selectExpr(query.row_sql).schema[0].dataType
    )


def validate_expressions(spark: SparkSession, query: ContinuousQuery) -> None:
    """Reject a condition or output column that is not a deterministic function of one order."""
    if query.condition is None and not query.returns:
        return
    orders = parameter_rows(
        disable_ansi_mode(spark.newSession()), [_SAMPLE_ORDER], ORDERS
    )
    condition = "true" if query.condition is None else query.condition
    try:
        if (
            orders.selectExpr(condition, *query.returns).schema[0].dataType
            != BooleanType()
        ):
            raise ValueError(
                f"the condition of {query.query_id!r} is not true or false"
            )
        names = [name.lower() for name in get_result_schema(spark, query).names]
        if len(set(names)) < len(names):
            raise ValueError(f"query {query.query_id!r} returns a column name twice")
        # Spark rejects aggregates, windows, generators, subqueries and nondeterministic values here.
        combined_sql = f"struct(({condition}\n), {to_json_sql(query.row_sql)})"
        orders.selectExpr(f"max(transform(array(0), _ -> {combined_sql}))").collect()
    except PySparkException as error:
        raise ValueError(f"query {query.query_id!r} is invalid: {error}") from None


def get_batch_extent(changes: DataFrame) -> Row:
    """Return a batch's row count and its min and max log position and commit time."""
    return changes.selectExpr(
        "count(*) AS size",
        "min(seq) AS first_seq",
        "max(seq) AS last_seq",
        "unix_micros(min(commit_ts)) AS first_commit",
        "unix_micros(max(commit_ts)) AS last_commit",
    ).first()


def match_changes(
    changes: DataFrame, extent: Row, versions: Sequence[QueryVersion], state: DataFrame
) -> DataFrame:
    """Deduplicate changes and evaluate the query versions against them.

    `state` has the stored `seq` and `held` entries of each order. Changes at or before that `seq`
    are flagged `stale`. The others get their matching `entries` and, in `before`, the previous
    entries of the queries they are visible to. An order's last change has its new state in `held`.
    """
    visibility_groups = defaultdict(list)
    for version in versions:
        visibility_groups[version.sees_sql(extent)].append(version)
    entries = [
        version.entry_sql(visible_sql)
        for visible_sql, group in visibility_groups.items()
        for version in group
    ]

    hot_key_split = HotKeySplit.measure(changes, ["id"], "seq", extent.size)
    evaluated = (
        hot_key_split.join(
            changes.distinct(), state.toDF("id", "saved_seq", "saved"), "left"
        )
        .withColumn("stale", F.expr("(seq <= saved_seq) IS TRUE"))
        .withColumn(
            "entries",
            F.expr(f"filter(array({', '.join(entries)}), e -> e IS NOT NULL)"),
        )
    )
    # Commit times are not monotonic, so the previous change can differ between visibility groups.
    folds, before_exprs, retained_exprs = {}, [], []
    for i, (visible_sql, group) in enumerate(visibility_groups.items()):
        folds[f"last_{i}"] = previous_non_null(
            f"if(NOT stale AND {visible_sql}, entries, NULL)"
        )
        keys = ", ".join(sql_text(version.key) for version in group)
        previous_entries = (
            f"filter(coalesce(last_{i}, saved, array()), e -> e.query IN ({keys}))"
        )
        before_exprs.append(f"if({visible_sql}, {previous_entries}, array())")
        retained_exprs.append(f"if({visible_sql}, array(), {previous_entries})")
    return hot_key_split.scan(
        evaluated, next_seq=next_value("seq"), **folds
    ).selectExpr(
        *changes.columns,
        "stale",
        "entries",
        f"concat({', '.join(before_exprs)}) AS before",
        f"if(next_seq IS NULL, concat(entries, {', '.join(retained_exprs)}), NULL) AS held",
    )


def get_result_changes(matched: DataFrame) -> DataFrame:
    """Return one added, updated or deleted row per change and affected query.

    Deletions include the removed row's values and a `reason`.
    """
    changes_sql = """concat(
        transform(entries, entry -> named_struct(
            'change', if(array_contains(before.query, entry.query), 'updated', 'added'),
            'entry', entry)),
        transform(filter(before, entry -> NOT array_contains(entries.query, entry.query)),
            entry -> named_struct('change', 'deleted', 'entry', entry)))"""
    entry_columns = [
        f"entry.{name}" for name in ("query", "endpoint", *RESULT_FIELDS, "result")
    ]
    reason_sql = "if(change = 'deleted', if(op = 'delete', 'deleted', 'unmatched'), NULL) AS reason"
    return (
        matched.selectExpr("id", "seq", "commit_ts", "op", f"inline({changes_sql})")
        .selectExpr("id", "seq", "commit_ts", "change", reason_sql, *entry_columns)
        .selectExpr("*", QUERY_ID_SQL, VERSION_SQL)
    )
