"""Decode the webhook feed: one HTTP POST per continuous query match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.times import parse_time_text
from changewake.model import EVENTS_ENDPOINT, FILTERED_ENDPOINT
from changewake.sources.messages import rejection_reason_sql, with_json_object

_OPTIONAL_STRING_FIELDS = ("source_commit_ts", "operation", "query_id")


def _json_type(field: str) -> str:
    """Build a SQL expression for a body field's type, which is VOID if it is null or missing."""
    return f"coalesce(schema_of_variant(message.{field}), 'VOID')"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse request bodies into typed columns and set `problem` for rejected requests.

    A request with an unparseable timestamp is still accepted, with a null `commit_ts`.
    """
    string_type_checks = " ".join(
        f"WHEN {_json_type(field)} NOT IN ('STRING', 'VOID') THEN 'bad_{field}'"
        for field in _OPTIONAL_STRING_FIELDS
    )
    rejection_reason = f"""CASE
        WHEN endpoint NOT IN ('{EVENTS_ENDPOINT}', '{FILTERED_ENDPOINT}') THEN 'unknown_endpoint'
        WHEN message IS NULL THEN {rejection_reason_sql("body", "not_json_object")}
        WHEN {_json_type("event_id")} != 'STRING' THEN 'bad_event_id'
        {string_type_checks}
        WHEN {_json_type("payload_bytes")} != if(payload_bytes IS NULL, 'VOID', 'BIGINT')
            THEN 'bad_payload_bytes' END"""
    schema_fields = (
        f"{name} variant"
        for name in ("event_id", "payload_bytes", *_OPTIONAL_STRING_FIELDS)
    )
    return (
        with_json_object(requests, "body", ", ".join(schema_fields))
        .selectExpr(
            "*",
            "try_cast(message.event_id AS string) AS event_id",
            "try_cast(message.source_commit_ts AS string) AS time_text",
            "try_cast(message.operation AS string) AS operation",
            "try_cast(message.query_id AS string) AS query_id",
            "try_cast(message.payload_bytes AS int) AS payload_bytes",
        )
        .withColumns(
            {
                "commit_ts": parse_time_text(F.col("time_text")),
                "problem": F.expr(rejection_reason),
            }
        )
        .drop("message", "time_text")
    )
