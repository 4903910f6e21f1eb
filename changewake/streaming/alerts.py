"""Alerts on writes that an approach failed to deliver, and on unhealthy replication slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.analytics.delivery import get_raw_captures, get_order_writes
from changewake.concurrency import run_concurrently
from changewake.functions.times import add_seconds
from changewake.model import APPROACHES, RETENTION_CAP_BYTES
from changewake.monitoring.slots import POLL_ORDER, SLOT_KEYS, with_health
from changewake.operators.folds import previous_non_null
from changewake.operators.latest import last_per_key
from changewake.operators.ranges import build_range_filter
from changewake.operators.skew import HotKeySplit
from changewake.sources.schemas import SCHEMAS
from changewake.storage.scratch import materialize
from changewake.storage.tables import KeyedTable, Table
from changewake.streaming.feeds import Feed, MergedFeed, Source
from changewake.streaming.late import LateRows
from changewake.streaming.runner import start_stream

_WRITE_KEYS = ("source_event_id", "commit_millis")
_WRITE_SCHEMA = (
    "source_event_id string, commit_millis bigint, seq bigint, commit_ts timestamp"
)


class DeliveryAlerts:
    """Alerts for order writes that an approach observed `late` or `never`.

    Either stream may run arbitrarily far ahead of the other. Each write is checked on arrival, and
    its alert is updated or retracted if a matching observation arrives later.
    """

    def __init__(self, spark: SparkSession, path: str, allowed_seconds: int = 10):
        self.path = path
        self.allowed_seconds = allowed_seconds
        # Holds writes, plus rows with a null `seq` recording when each approach first observed one.
        first_seen_ddl = ", ".join(f"{name} timestamp" for name in APPROACHES)
        self._arrivals = Table(
            spark,
            f"{path}/arrivals",
            f"{_WRITE_SCHEMA}, {first_seen_ddl}",
            cluster_by="commit_millis",
        )
        self._alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            f"{_WRITE_SCHEMA}, approach string, first_observed_at timestamp, outcome string",
            keys=[*_WRITE_KEYS, "seq", "approach"],
            cluster_by="commit_millis",
        )

    def start(
        self, changelog: Source, events: Source, interval: str | None = None
    ) -> StreamingQuery:
        key_exprs = ["source_event_id", "unix_millis(commit_ms) AS commit_millis"]

        def select_writes(df: DataFrame) -> DataFrame:
            null_exprs = ["string(NULL) AS approach", "timestamp(NULL) AS observed_at"]
            return get_order_writes(df).selectExpr(
                *key_exprs, "seq", "commit_ts", *null_exprs
            )

        def select_observations(df: DataFrame) -> DataFrame:
            null_exprs = ["bigint(NULL) AS seq", "timestamp(NULL) AS commit_ts"]
            return get_raw_captures(df).selectExpr(
                *key_exprs, *null_exprs, "approach", "observed_at"
            )

        feed = MergedFeed(
            (
                Feed.of(changelog).transform(select_writes),
                Feed.of(events).transform(select_observations),
            )
        )
        return start_stream(feed, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return (
            self._alerts.read()
            .filter("outcome IS NOT NULL")
            .withColumn("id", F.expr("bigint(source_event_id)"))
            .select(
                "approach", "seq", "id", "commit_ts", "outcome", "first_observed_at"
            )
        )

    def _handle(self, batch_df: DataFrame, tag: str) -> None:
        first_seen_exprs = [
            f"min(if(approach = '{name}', observed_at, NULL)) {name}"
            for name in APPROACHES
        ]
        arrivals_df = batch_df.groupBy(*_WRITE_KEYS, "seq", "commit_ts").agg(
            *map(F.expr, first_seen_exprs)
        )
        self._arrivals.append(arrivals_df, tag)
        self._alerts.merge(
            self._changed_alerts(self._arrivals.read_part(tag), tag), tag
        )

    def _changed_alerts(self, arrivals_df: DataFrame, tag: str) -> DataFrame:
        """Return new, updated and retracted alerts. Retractions have a null `outcome`.

        The first observation time can only decrease, so an on-time write never becomes late. Only
        new writes and those with an active alert need to be checked.
        """
        range_filter = build_range_filter(arrivals_df, "commit_millis")
        writes_df = arrivals_df.filter("seq IS NOT NULL").select(
            *_WRITE_KEYS, "seq", "commit_ts"
        )
        active_alerts_df = self._alerts.read(without=tag, where=range_filter).filter(
            "outcome IS NOT NULL"
        )
        history_df = self._arrivals.read().filter(range_filter)
        observations_df = history_df.filter("seq IS NULL")

        alert_state_exprs = [
            f"bool_or(approach <=> '{name}') AS {name}_alerted" for name in APPROACHES
        ] + [
            f"min(if(approach = '{name}', first_observed_at, NULL)) AS {name}_stored"
            for name in APPROACHES
        ]
        candidates_df = (
            writes_df.unionByName(active_alerts_df, allowMissingColumns=True)
            .groupBy(*writes_df.columns)
            .agg(*map(F.expr, alert_state_exprs))
        )
        first_seen_df = observations_df.groupBy(*_WRITE_KEYS).agg(
            *[F.min(name).alias(name) for name in APPROACHES]
        )
        stack_args = ", ".join(
            f"'{a}', {a}, {a}_alerted, {a}_stored" for a in APPROACHES
        )

        first_seen = F.col("first_observed_at")
        deadline = add_seconds("commit_ts", self.allowed_seconds)
        return (
            HotKeySplit.measure(
                history_df.filter("seq IS NOT NULL"), _WRITE_KEYS, "seq"
            )
            .join(candidates_df, first_seen_df, "left")
            .selectExpr(
                *writes_df.columns,
                f"""stack({len(APPROACHES)}, {stack_args})
                    AS (approach, first_observed_at, alerted, stored)""",
            )
            .withColumn(
                "outcome",
                F.when(first_seen.isNull(), "never").when(
                    first_seen > deadline, "late"
                ),
            )
            .filter(
                "if(alerted, NOT first_observed_at <=> stored, outcome IS NOT NULL)"
            )
        )


class SlotAlerts:
    """Alerts for every slot health transition, including recoveries. The initial state is `ok`.

    Pending polls are processed in `taken_at` order. A poll that arrives after a later one for the
    same slot has been processed is stored in full in `late`. Duplicates are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, cap_bytes: int = RETENTION_CAP_BYTES
    ):
        self.path = path
        self.cap_bytes = cap_bytes
        poll_ddl = "host string, slot_name string, taken_at timestamp"
        self._health = KeyedTable(
            spark,
            f"{path}/health",
            f"{poll_ddl}, health string",
            SLOT_KEYS,
            version=["taken_at"],
        )
        self._alerts = Table(
            spark,
            f"{path}/alerts",
            f"{poll_ddl}, previous_health string, health string, retained_bytes bigint",
        )
        schema = SCHEMAS["slot_snapshots"]
        dedup_keys = [*SLOT_KEYS, "taken_at"]
        self.late = LateRows(
            spark, path, schema, dedup_keys, POLL_ORDER, "behind_later_poll"
        )

    def start(
        self, slot_snapshots: Source, interval: str | None = None
    ) -> StreamingQuery:
        feed = Feed.of(slot_snapshots).in_order(POLL_ORDER)
        return start_stream(feed, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _handle(self, polls_df: DataFrame, tag: str) -> None:
        evaluated_polls = materialize(
            self._judged(polls_df, tag), stale=F.count_if("stale")
        )
        fresh_df = evaluated_polls.rows.filter("NOT stale")
        run_concurrently(
            polls_df.sparkSession,
            lambda: self._alerts.append(
                fresh_df.filter("health != previous_health"), tag
            ),
            lambda: self._health.merge(
                last_per_key(fresh_df, SLOT_KEYS, ["taken_at"]), tag
            ),
            lambda: self.late.record(evaluated_polls, tag),
        )

    def _judged(self, polls_df: DataFrame, tag: str) -> DataFrame:
        state_df = self._health.read(without=tag).toDF(
            *SLOT_KEYS, "saved_at", "saved_health"
        )
        hot_key_split = HotKeySplit.measure(polls_df, SLOT_KEYS, POLL_ORDER)
        joined_df = hot_key_split.join(
            with_health(polls_df.distinct(), self.cap_bytes), state_df, "left"
        )
        flagged_df = joined_df.withColumn(
            "stale", F.expr("(taken_at <= saved_at) IS TRUE")
        )
        scanned_df = hot_key_split.scan(
            flagged_df, health_before=previous_non_null("if(stale, NULL, health)")
        )
        previous_health = F.expr("coalesce(health_before, saved_health, 'ok')")
        return scanned_df.withColumn("previous_health", previous_health)
