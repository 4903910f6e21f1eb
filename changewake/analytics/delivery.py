"""Reconcile each approach's delivered events against the change log.

Observations have no log position, so writes are matched on order id and commit timestamp. The
timestamp is truncated to milliseconds, the highest precision that all delivery paths preserve.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.changelog.continuous import HIGH_VALUE_ORDERS
from changewake.functions.text import is_delete, is_query_match
from changewake.functions.times import truncate_to_millis
from changewake.model import (
    APPROACHES,
    HIGH_VALUE_QUERY,
    FILTERED_NOTES,
    ORDERS_TABLE,
    QUERY_APPROACH,
    UNFILTERED_NOTES,
)
from changewake.operators.folds import previous_non_null
from changewake.operators.intervals import range_join
from changewake.operators.skew import HotKeySplit
from changewake.storage.scratch import materialize

WRITE_KEY = ("source_event_id", "commit_ms")


def get_order_writes(change_log: DataFrame) -> DataFrame:
    """Return order inserts and updates with their `WRITE_KEY` columns, including duplicates."""
    writes = change_log.filter(f"table_name = '{ORDERS_TABLE}' AND op != 'delete'")
    return writes.withColumns(
        {
            "source_event_id": F.expr("string(row_id)"),
            "commit_ms": truncate_to_millis("commit_ts"),
        }
    )


def get_keyed_observations(events: DataFrame) -> DataFrame:
    """Return observations from known approaches that can be joined to a write on `WRITE_KEY`."""
    is_joinable = (
        F.col("approach").isin(*APPROACHES) & F.col("source_commit_ts").isNotNull()
    )
    return events.filter(is_joinable).withColumn(
        "commit_ms", truncate_to_millis("source_commit_ts")
    )


def get_raw_captures(events: DataFrame) -> DataFrame:
    """Return keyed observations, excluding query matches because they duplicate a raw capture."""
    return get_keyed_observations(events).filter(~is_query_match())


def compute_completeness(
    change_log: DataFrame, events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Reconcile the writes committed during each run against its approach's captures.

    Returns expected, observed, matched, missing and surplus counts per run.
    """
    expected = get_order_writes(change_log).select("seq", *WRITE_KEY).distinct()
    observed = get_raw_captures(events).filter(~is_delete())
    counts_per_write = (
        expected.selectExpr(*WRITE_KEY, "string(NULL) AS seen_by")
        .union(observed.select(*WRITE_KEY, "approach"))
        .groupBy(*WRITE_KEY)
        .agg(
            F.expr("count_if(seen_by IS NULL) AS due"),
            *[F.expr(f"count_if(seen_by = '{name}') AS {name}") for name in APPROACHES],
        )
    )
    observed_count_expr = f"CASE approach {' '.join(f'WHEN {name!r} THEN {name}' for name in APPROACHES)} END"
    run_intervals = runs.select("run_id", "approach", "started_at", "ended_at")
    counts_per_run = (
        range_join(counts_per_write, "commit_ms", run_intervals)
        .groupBy("run_id")
        .agg(
            F.expr("sum(due) AS expected"),
            F.expr(f"sum({observed_count_expr}) AS observed"),
            F.expr(f"sum(least(due, {observed_count_expr})) AS matched"),
        )
    )
    all_runs = (
        runs.select("run_id", "approach")
        .join(counts_per_run, "run_id", "left")
        .fillna(0)
    )
    return all_runs.selectExpr(
        "*", "expected - matched AS missing", "observed - matched AS surplus"
    )


def compare_write_latency(events: DataFrame) -> DataFrame:
    """Return each write's minimum latency per approach, fastest approach and latency spread."""
    timed_events = get_raw_captures(events).filter(
        "latency_ms IS NOT NULL AND source_event_id != 'unknown'"
    )
    min_latency_exprs = [
        f"min(if(approach = '{name}', latency_ms, NULL)) AS {name}_ms"
        for name in APPROACHES
    ]
    latency_columns = ", ".join(f"{name}_ms" for name in APPROACHES)
    when_clauses = " ".join(f"WHEN {name}_ms THEN '{name}'" for name in APPROACHES)
    return (
        timed_events.filter(~is_delete())
        .groupBy(*WRITE_KEY)
        .agg(*map(F.expr, min_latency_exprs))
        .selectExpr(
            "*",
            " + ".join(f"int({name}_ms IS NOT NULL)" for name in APPROACHES)
            + " AS approaches",
            f"CASE least({latency_columns}) {when_clauses} END AS fastest",
            f"greatest({latency_columns}) - least({latency_columns}) AS spread_ms",
        )
    )


def filtered_delivery_audit(change_log: DataFrame, events: DataFrame) -> DataFrame:
    """Find missing and unexpected deliveries from the high-value order filter."""
    expected = (
        get_order_writes(change_log)
        .select(*WRITE_KEY, "order_row.*")
        .filter(HIGH_VALUE_ORDERS.matches())
    )
    observed = get_keyed_observations(events).filter(
        F.col("approach") == QUERY_APPROACH
    )
    flags = expected.selectExpr(
        *WRITE_KEY, "true AS due", "false AS delivered", "false AS unfiltered"
    )
    flags = flags.union(
        observed.filter("notes IS NOT NULL").select(
            *WRITE_KEY,
            F.lit(False),
            F.col("notes").startswith(f"{FILTERED_NOTES} [{HIGH_VALUE_QUERY}]"),
            F.col("notes").startswith(UNFILTERED_NOTES),
        )
    )
    return (
        flags.groupBy(*WRITE_KEY)
        .agg(
            *[
                F.bool_or(name).alias(name)
                for name in ("due", "delivered", "unfiltered")
            ]
        )
        .filter("due != delivered")
        .selectExpr(
            *WRITE_KEY,
            "if(due, 'missing', 'unexpected') AS problem",
            "unfiltered AS seen_unfiltered",
        )
    )


def find_delivery_gaps(change_log: DataFrame, events: DataFrame) -> DataFrame:
    """Find ranges of consecutive order writes, in log order, that an approach never captured.

    This is a gaps-and-islands query: missed writes are grouped by the last captured write that
    precedes them.
    """
    writes = get_order_writes(change_log)
    capture_flags = (
        get_raw_captures(events)
        .groupBy(*WRITE_KEY)
        .agg(
            *[F.expr(f"bool_or(approach = '{name}') AS {name}") for name in APPROACHES]
        )
    )
    flagged_writes = HotKeySplit.measure(writes, WRITE_KEY, "seq").join(
        writes.select("seq", "commit_ts", *WRITE_KEY).distinct(), capture_flags, "left"
    )
    flagged_writes = materialize(flagged_writes.select("seq", "commit_ts", *APPROACHES))
    anchors = {
        f"{name}_anchor": previous_non_null(f"if({name}, seq, NULL)")
        for name in APPROACHES
    }
    global_split = HotKeySplit.measure(
        flagged_writes.rows, [], "seq", flagged_writes.size
    )
    with_anchors = global_split.scan(flagged_writes.rows, **anchors)
    stack_args = ", ".join(f"'{name}', {name}, {name}_anchor" for name in APPROACHES)
    return (
        with_anchors.selectExpr(
            "seq",
            "commit_ts",
            f"stack({len(APPROACHES)}, {stack_args}) AS (approach, confirmed, anchor)",
        )
        .filter("confirmed IS NOT TRUE")
        .groupBy("approach", "anchor")
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("count(*) AS missed_changes"),
            F.expr("min(commit_ts) AS from_ts"),
            F.expr("max(commit_ts) AS to_ts"),
        )
        .drop("anchor")
    )
