"""Sinks for live query results: JSON payloads for endpoints and per-query change logs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.changelog.continuous import RESULT_FIELDS, sql_text
from changewake.model import EVENTS_ENDPOINT
from changewake.storage.folders import safe_name
from changewake.storage.tables import Table
from changewake.streaming.matching import to_json_sql

_IS_REACTION = "change IN ('added', 'updated')"
_REACTION_COLUMNS = (
    "string(id) AS event_id",
    "updated_at AS source_commit_ts",
    "if(change = 'added', 'INSERT', 'UPDATE') AS operation",
)


def to_reactions(result_changes: DataFrame) -> DataFrame:
    """Build endpoint events: INSERT when an order enters a result, UPDATE for changes within it."""
    return result_changes.filter(_IS_REACTION).selectExpr(
        "query_id", "seq", "endpoint", *_REACTION_COLUMNS
    )


class Sinks:
    """JSON Lines output partitioned by sink, with a single write per batch for all sinks."""

    def __init__(self, spark: SparkSession, path: str, logged: Collection[str] = ()):
        self.logged = logged
        self._lines = Table(spark, path, "value string, sink string", ["sink"], "text")

    def outbox(self, endpoint: str) -> DataFrame:
        """Return the payloads sent to an endpoint. A query's custom output columns are in `row`."""
        return self._read(_outbox_name(endpoint))

    def log(self, query_id: str) -> DataFrame:
        """Return all result changes for a logged query."""
        return self._read(_sink_name("log", query_id))

    def send(
        self, result_changes: DataFrame, endpoints: Collection[str], tag: str
    ) -> None:
        if not endpoints and not self.logged:
            return
        outbox_sql = _sink_routing_sql(
            "endpoint", {name: _outbox_name(name) for name in endpoints}
        )
        log_sql = _sink_routing_sql(
            "query_id", {name: _sink_name("log", name) for name in self.logged}
        )
        routing_sql = f"stack(2, false, if({_IS_REACTION}, {outbox_sql}, NULL), true, {log_sql}) (is_log, sink)"
        reaction_columns = ", ".join(_REACTION_COLUMNS)
        # Omit `query_id` only for results with no custom columns that go to the events endpoint.
        line_sql = f"""CASE
            WHEN is_log THEN {to_json_sql(f"struct(seq, change, id, {', '.join(RESULT_FIELDS)})")}
            WHEN endpoint = '{EVENTS_ENDPOINT}' AND result IS NULL
                THEN {to_json_sql(f"struct({reaction_columns})")}
            ELSE {to_json_sql(f"struct({reaction_columns}, query_id)")} END AS line"""
        line_with_row_sql = (
            """concat(left(line, length(line) - 1), ',"row":', result, '}')"""
        )
        lines = (
            result_changes.selectExpr("*", routing_sql)
            .filter("sink IS NOT NULL")
            .selectExpr("sink", "result", line_sql)
            .selectExpr(
                "sink", f"if(result IS NULL, line, {line_with_row_sql}) AS value"
            )
        )
        self._lines.append(lines, tag)

    def _read(self, sink: str) -> DataFrame:
        return self._lines.read().filter(F.col("sink") == sink).drop("sink")


def _sink_name(kind: str, name: str) -> str:
    # Spark would escape each percent sign again, which could exceed the directory name limit.
    return f"{kind}-{safe_name(name).replace('%', '+')}"


def _outbox_name(endpoint: str) -> str:
    kind = "endpoint" if endpoint.startswith("/") else "sink"
    return _sink_name(kind, endpoint.removeprefix("/"))


def _sink_routing_sql(column: str, sinks: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {sql_text(key)} THEN '{sinks[key]}'" for key in sorted(sinks)
    )
    return f"CASE {column} {cases} END" if sinks else "string(NULL)"
