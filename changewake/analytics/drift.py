"""Schema drift detection: columns added to or dropped from captured tables, per raw feed."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.model import TOPIC_PREFIX
from changewake.operators.folds import sum_before
from changewake.operators.skew import HotKeySplit
from changewake.sources import frames, topic, wal
from changewake.sources.messages import repartition_for_decoding
from changewake.storage.scratch import materialize

_TABLE_KEY = ["feed", "table_name"]


def extract_column_lists(
    transactions: DataFrame, records: DataFrame, messages: DataFrame
) -> DataFrame:
    """Extract each delivered list of column `names` with `feed`, `table_name` and `received_at`."""
    changes = wal.explode_changes(
        wal.parse_transactions(repartition_for_decoding(transactions))
    )
    from_changes = changes.selectExpr(
        "'wal_transactions' AS feed",
        "concat(change.schema, '.', change.table) AS table_name",
        "received_at",
        "change.columnnames AS names",
    )
    from_envelopes = topic.parse_envelopes(
        repartition_for_decoding(records)
    ).selectExpr(
        "'topic_records'",
        f"regexp_replace(topic, r'^{re.escape(TOPIC_PREFIX)}', '')",
        "received_at",
        "json_object_keys(envelope.after)",
    )
    relations = frames.parse_frames(
        messages.filter("substring(frame, 1, 1) = binary('R')")
    )
    from_relations = relations.selectExpr(
        "'replication_frames'",
        "concat(layout.schema_name, '.', layout.table_name)",
        "received_at",
        "layout.column_names",
    )
    column_lists = from_changes.union(from_envelopes).union(from_relations)
    return column_lists.filter("table_name IS NOT NULL AND array_size(names) > 0")


def detect_schema_drift(column_lists: DataFrame) -> DataFrame:
    """Report each column's occurrence count and first and last seen times, per feed and table.

    `lists_before` and `lists_after` count the column lists received before and after that range.
    A nonzero value means the column was added or dropped, respectively. The running count is
    computed once per feed and table, then joined on each column's first and last seen times.
    """
    normalized = materialize(
        column_lists.withColumn("names", F.sort_array(F.array_distinct("names")))
    )
    time_range_aggs = [
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    ]
    column_stats = (
        normalized.rows.selectExpr(
            "*", "received_at AS first_seen", "received_at AS last_seen"
        )
        .groupBy(*_TABLE_KEY, "names")
        .agg(F.expr("count(*) AS lists"), *time_range_aggs)
        .withColumn("column_name", F.explode(F.array_compact("names")))
        .groupBy(*_TABLE_KEY, "column_name")
        .agg(F.expr("sum(lists) AS lists_with"), *time_range_aggs)
    )
    counts_per_timestamp = normalized.rows.groupBy(*_TABLE_KEY, "received_at").agg(
        F.expr("count(*) AS lists")
    )
    table_split = HotKeySplit.measure(
        normalized.rows, _TABLE_KEY, "unix_micros(received_at)", normalized.size
    )
    running_counts = table_split.scan(counts_per_timestamp, earlier=sum_before("lists"))
    totals = normalized.rows.groupBy(*_TABLE_KEY).agg(F.expr("count(*) AS total"))
    return (
        column_stats.join(totals, _TABLE_KEY)
        .withColumn("received_at", F.expr("explode(array(first_seen, last_seen))"))
        .join(running_counts, [*_TABLE_KEY, "received_at"])
        .groupBy(*column_stats.columns)
        .agg(
            F.expr("min(earlier) AS lists_before"),
            F.expr("min(total - earlier - lists) AS lists_after"),
        )
    )
