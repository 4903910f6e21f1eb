"""Replication slot monitoring. A slot retains WAL until its consumer has read it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.functions.numbers import bytes_between, readable_size
from changewake.functions.times import DAY_SECONDS, seconds_between
from changewake.model import APPROACHES, RETENTION_CAP_BYTES
from changewake.operators.folds import previous_non_null
from changewake.operators.skew import HotKeySplit, lookup_join
from changewake.storage.scratch import materialize

SLOT_KEYS = ("host", "slot_name")
POLL_ORDER = "unix_micros(taken_at)"
BENCHMARK_SLOTS = tuple(f"{approach}_slot" for approach in APPROACHES)


def with_retained_bytes(slots: DataFrame) -> DataFrame:
    """Add the WAL bytes retained by each slot, or null if the slot has been invalidated."""
    return slots.withColumn(
        "retained_bytes", bytes_between("restart_lsn", "current_lsn")
    )


def get_latest_poll(slots: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return each host's latest poll with `retained_bytes`, `last_active_at` and `extra_cols`."""
    struct_fields = ", ".join(
        ["taken_at", "active", "current_lsn", "restart_lsn", *extra_cols]
    )
    latest_per_slot = slots.groupBy(*SLOT_KEYS).agg(
        F.expr(f"max_by(struct({struct_fields}), taken_at) AS newest"),
        F.expr("max(if(active, taken_at, NULL)) AS last_active_at"),
    )
    # Polls are already aggregated, so each host's window partition has only one row per slot.
    with_host_poll_time = latest_per_slot.selectExpr(
        *SLOT_KEYS,
        "newest.*",
        "last_active_at",
        "max(newest.taken_at) OVER (PARTITION BY host) AS polled",
    )
    return with_retained_bytes(
        with_host_poll_time.filter("taken_at = polled").drop("polled")
    )


def check_slot_safety(
    slots: DataFrame, cap_bytes: int = RETENTION_CAP_BYTES
) -> DataFrame:
    """Report retained WAL per current slot, flagging inactive or over-cap slots as at risk."""
    extra_cols = ["plugin", "slot_type", "confirmed_flush_lsn"]
    over_cap = F.coalesce(F.col("retained_bytes") > cap_bytes, F.lit(False))
    return get_latest_poll(slots, extra_cols).select(
        *SLOT_KEYS,
        *(
            "plugin",
            "slot_type",
            "active",
            "restart_lsn",
            "confirmed_flush_lsn",
            "retained_bytes",
        ),
        readable_size(F.col("retained_bytes")).alias("retained_wal"),
        over_cap.alias("over_cap"),
        (over_cap | ~F.col("active")).alias("at_risk"),
    )


def sender_lag(slots: DataFrame) -> DataFrame:
    """Compute send, write, flush and replay lag in bytes for each connected WAL sender."""
    connected = get_latest_poll(slots, ["sender"]).filter("sender IS NOT NULL")
    return connected.select(
        *SLOT_KEYS,
        *[f"sender.{name}" for name in ("pid", "usename", "application_name", "state")],
        bytes_between("sender.sent_lsn", "current_lsn").alias("unsent_bytes"),
        bytes_between("sender.write_lsn", "sender.sent_lsn").alias("unwritten_bytes"),
        bytes_between("sender.flush_lsn", "sender.write_lsn").alias("unflushed_bytes"),
        bytes_between("sender.replay_lsn", "sender.flush_lsn").alias(
            "unreplayed_bytes"
        ),
    )


def find_droppable_slots(
    slots: DataFrame, names: str = ",".join(BENCHMARK_SLOTS)
) -> DataFrame:
    """Return slots in the comma-separated `names` that are inactive now and can be dropped."""
    is_listed = F.col("slot_name").isin(*names.split(","))
    inactive_slots = get_latest_poll(slots).filter(is_listed & ~F.col("active"))
    return inactive_slots.select(*SLOT_KEYS, "retained_bytes", "last_active_at")


def build_lag_timeline(slots: DataFrame) -> DataFrame:
    """Return retained bytes, unconfirmed bytes and retention growth for each slot and poll."""
    polls = with_retained_bytes(slots).select(
        *SLOT_KEYS,
        *("taken_at", "active", "retained_bytes"),
        bytes_between("confirmed_flush_lsn", "current_lsn").alias("unconfirmed_bytes"),
    )
    return (
        HotKeySplit.measure(slots, SLOT_KEYS, POLL_ORDER)
        .scan(polls.distinct(), before=previous_non_null("struct(retained_bytes)"))
        .selectExpr(
            *polls.columns, "retained_bytes - before.retained_bytes AS growth_bytes"
        )
    )


def find_inactive_periods(slots: DataFrame) -> DataFrame:
    """Find periods of consecutive polls in which a slot had no consumer.

    Grouping by the previous active poll puts a period's inactive polls in the same group as the
    active poll that ends it.
    """
    polls = with_retained_bytes(slots).select(
        *SLOT_KEYS, "taken_at", "active", "retained_bytes"
    )
    agg_exprs = [
        "min(taken_at) AS started_at",
        "max(taken_at) FILTER (WHERE NOT active) AS last_seen_at",
        "count_if(NOT active) AS polls",
        "max(taken_at) FILTER (WHERE active) AS recovered_at",
        "max(retained_bytes) FILTER (WHERE NOT active) AS peak_retained_bytes",
    ]
    return (
        HotKeySplit.measure(slots, SLOT_KEYS, POLL_ORDER)
        .scan(
            polls.distinct(),
            last_active=previous_non_null("if(active, taken_at, NULL)"),
        )
        .groupBy(*SLOT_KEYS, "last_active")
        .agg(*map(F.expr, agg_exprs))
        .filter("polls > 0")
        .drop("last_active")
    )


def forecast_time_to_cap(
    slots: DataFrame,
    cap_bytes: int = RETENTION_CAP_BYTES,
    lookback_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Forecast when each current slot reaches the cap from a least-squares fit of recent growth."""
    current = materialize(
        get_latest_poll(slots)
        .filter("retained_bytes IS NOT NULL")
        .selectExpr(
            *SLOT_KEYS, "taken_at AS polled_at", "retained_bytes AS retained_now"
        )
    )
    polls = with_retained_bytes(slots.filter("restart_lsn IS NOT NULL"))
    # Offsets from the latest poll keep values small and give a flat series a slope of exactly 0.
    points = (
        lookup_join(polls, current.rows, SLOT_KEYS, POLL_ORDER, table_size=current.size)
        .withColumn("seconds", seconds_between("polled_at", "taken_at"))
        .filter(F.col("seconds") >= -lookback_seconds)
        .selectExpr(
            *SLOT_KEYS,
            "retained_now",
            "seconds",
            "retained_bytes - retained_now AS bytes",
        )
        .distinct()
    )
    fitted = points.groupBy(*SLOT_KEYS, F.expr("retained_now AS retained_bytes")).agg(
        F.expr("count(*) AS points"),
        F.expr("regr_slope(bytes, seconds) AS bytes_per_second"),
    )
    headroom = cap_bytes - F.col("retained_bytes")
    slope = F.col("bytes_per_second")
    seconds_to_cap = F.when(headroom <= 0, 0.0).when(slope > 0, headroom / slope)
    return fitted.withColumn("seconds_to_cap", seconds_to_cap)


def with_health(slots: DataFrame, cap_bytes: int = RETENTION_CAP_BYTES) -> DataFrame:
    """Add each poll's most severe `health` status: `lost`, `over_cap`, `inactive` or `ok`."""
    health_sql = f"""CASE WHEN restart_lsn IS NULL THEN 'lost'
        WHEN retained_bytes > {cap_bytes:d} THEN 'over_cap'
        WHEN NOT active THEN 'inactive' ELSE 'ok' END AS health"""
    return with_retained_bytes(slots).selectExpr("*", health_sql)
