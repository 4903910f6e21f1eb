"""Audit the raw feeds and load them into a unified change table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.analytics.latency import PERCENTILES
from changewake.concurrency import run_concurrently
from changewake.functions.times import millis_between
from changewake.operators.folds import previous_non_null
from changewake.operators.latest import first_per_key
from changewake.operators.percentiles import exact_percentiles
from changewake.operators.skew import HotKeySplit
from changewake.sources import topic, wal
from changewake.sources.messages import with_json_object
from changewake.sources.schemas import REJECTED_SCHEMA
from changewake.storage.scratch import materialize, scratch_scope
from changewake.storage.tables import Table

CHANGE_SCHEMA = (
    "feed string, lsn bigint, ordinal int, op string, id bigint, commit_ts timestamp, "
    "customer_id string, amount decimal(12,2), currency string, status string"
)

_RECORD_KEY = ("topic", "partition_no", "record_offset")
_HOPS = {
    "connector": ("commit_ts", "connector_ts"),
    "broker": ("connector_ts", "broker_ts"),
    "consumer": ("broker_ts", "received_at"),
    "total": ("commit_ts", "received_at"),
}


def load_change_feeds(
    transactions: DataFrame, records: DataFrame, output_path: str
) -> DataFrame:
    """Append both JSON feeds to the typed table `<output_path>/changes` and return that table.

    Invalid records go to `<output_path>/rejected`. The load is idempotent: rows already in either
    table are skipped, so redeliveries and reruns have no effect.
    """
    spark = transactions.sparkSession
    changes_table = Table(spark, f"{output_path}/changes", CHANGE_SCHEMA)
    rejected_table = Table(spark, f"{output_path}/rejected", REJECTED_SCHEMA)

    def normalize_feed(df: DataFrame, feed: str, delivery_columns: str) -> DataFrame:
        return df.withColumn("feed", F.lit(feed)).selectExpr(
            *changes_table.schema.names,
            "problem AS reason",
            "message",
            f"if(problem IS NULL, NULL, to_json(struct({delivery_columns}))) AS delivery",
            "if(problem IS NULL, NULL, received_at) AS received_at",
        )

    def append_new_rows(table: Table, df: DataFrame) -> None:
        df = df.select(*table.schema.names)
        table.append(df if table.is_new() else df.subtract(table.read()))

    topic_changes = topic.decode_order_changes(records).withColumn("ordinal", F.lit(0))
    combined = normalize_feed(
        wal.typed_changes(transactions), "wal", "lsn, ordinal"
    ).union(normalize_feed(topic_changes, "topic", "partition_no, record_offset"))
    with scratch_scope():
        deduplicated = materialize(combined.distinct()).rows
        run_concurrently(
            spark,
            lambda: append_new_rows(
                changes_table, deduplicated.filter("reason IS NULL")
            ),
            lambda: append_new_rows(
                rejected_table, deduplicated.filter("reason IS NOT NULL")
            ),
        )
    return changes_table.read()


def replica_divergence(transactions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the orders whose latest status differs between the two JSON feeds."""

    def get_latest_states(changes: DataFrame, order_by: str, alias: str) -> DataFrame:
        state_expr = "if(op = 'delete', '(deleted)', coalesce(status, '(null)'))"
        valid_changes = changes.filter("problem IS NULL")
        return valid_changes.groupBy("id").agg(
            F.expr(f"max_by({state_expr}, struct({order_by})) AS {alias}")
        )

    wal_states = get_latest_states(
        wal.typed_changes(transactions), "lsn, received_at, ordinal", "wal_state"
    )
    topic_states = get_latest_states(
        topic.decode_order_changes(records),
        "lsn, received_at, partition_no, record_offset",
        "topic_state",
    )
    return (
        wal_states.join(topic_states, "id", "full")
        .fillna("(unseen)")
        .filter("wal_state != topic_state")
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count redeliveries, missing offsets and tombstones per topic partition."""
    offsets = records.groupBy(*_RECORD_KEY).agg(
        F.expr("count(*) AS deliveries"),
        F.expr("bool_or(record_value IS NULL) AS tombstone"),
    )
    partition_split = HotKeySplit.measure(
        records, ["topic", "partition_no"], "record_offset"
    )
    agg_exprs = [
        "sum(deliveries) AS deliveries",
        "count(*) AS records",
        "sum(deliveries - 1) AS redeliveries",
        "min(record_offset) AS first_offset",
        "max(record_offset) AS last_offset",
        "sum(skipped) AS missing_offsets",
        "count_if(skipped > 0) AS gaps",
        "max(skipped) AS longest_gap",
        "count_if(tombstone) AS tombstones",
    ]
    return (
        partition_split.scan(offsets, offset_before=previous_non_null("record_offset"))
        .withColumn("skipped", F.expr("coalesce(record_offset - offset_before - 1, 0)"))
        .groupBy("topic", "partition_no")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_latency_by_hop(records: DataFrame) -> DataFrame:
    """Compute connector, broker, consumer and total latency per topic, ignoring redeliveries."""
    # Parse before deduplicating to shuffle four timestamps instead of the full message.
    timestamps = topic.parse_envelopes(records).select(
        *_RECORD_KEY, "commit_ts", "connector_ts", "broker_ts", "received_at"
    )
    first_deliveries = first_per_key(timestamps, _RECORD_KEY, ["received_at"])
    hop_latencies = first_deliveries.filter(
        "commit_ts IS NOT NULL AND connector_ts IS NOT NULL"
    ).select(
        "topic", *[millis_between(*bounds).alias(hop) for hop, bounds in _HOPS.items()]
    )
    durations = materialize(hop_latencies).rows.unpivot(
        "topic", list(_HOPS), "hop", "ms"
    )
    return exact_percentiles(durations, ["topic", "hop"], "ms", PERCENTILES).selectExpr(
        "topic", "hop", "row_count AS records", "mean AS avg_ms", *PERCENTILES
    )


def compute_bytes_per_change(
    transactions: DataFrame, records: DataFrame, requests: DataFrame, frames: DataFrame
) -> DataFrame:
    """Compute each feed's wire bytes per row change, including malformed and duplicate messages."""

    def summarize_feed(
        feed: str, df: DataFrame, message_column: str, change_count_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{feed}' AS feed",
            "count(*) AS messages",
            f"coalesce(sum(octet_length({message_column})), 0) AS wire_bytes",
            f"coalesce(sum(int({change_count_expr})), 0) AS changes",
        )

    is_row_frame = "string(substring(frame, 1, 1)) IN ('I', 'U', 'D')"
    parsed_requests = with_json_object(requests, "body", "event_id string")
    feed_summaries = [
        summarize_feed(
            "wal_transactions",
            wal.parse_transactions(transactions),
            "payload",
            "array_size(elements)",
        ),
        summarize_feed(
            "topic_records",
            topic.parse_envelopes(records),
            "record_value",
            "problem IS NULL",
        ),
        summarize_feed("replication_frames", frames, "frame", is_row_frame),
        summarize_feed(
            "webhook_requests", parsed_requests, "body", "message IS NOT NULL"
        ),
    ]
    bytes_per_change = F.try_divide("wire_bytes", "changes")
    return reduce(DataFrame.union, feed_summaries).withColumn(
        "bytes_per_change", bytes_per_change
    )
