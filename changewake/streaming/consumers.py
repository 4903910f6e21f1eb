"""Consumers that each decode one raw feed into rows of the observation table.

An observation records that a consumer received a change, and its latency since commit. Redeliveries
are not deduplicated, because the benchmark measures what each pipeline actually delivers.
"""

import hashlib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake import model
from changewake.concurrency import run_concurrently
from changewake.functions.text import append_tag
from changewake.functions.times import millis_between
from changewake.sources import frames, topic, wal, webhook
from changewake.sources.messages import repartition_for_decoding
from changewake.storage.observations import ObservationTable
from changewake.storage.scratch import cached
from changewake.storage.tables import KeyedTable
from changewake.streaming.feeds import Feed, FileFeed, Source
from changewake.streaming.runner import start_stream

MEASURED_COLUMNS = (
    "approach",
    "source_event_id",
    "source_commit_ts",
    "observed_at",
    "latency_ms",
    "payload_bytes",
    "operation",
    "notes",
)


class Consumer(ABC):
    """Base class for consumers that read the `feed` table and write observations for `approach`.

    Each observation keeps the `channel` and `origin` columns, which trace it to its source record.
    Unparseable messages are quarantined with a reason in `problem`, without failing the stream.
    """

    feed: ClassVar[str]
    approach: ClassVar[str]
    origin: ClassVar[tuple[str, ...]]
    message_column: ClassVar[str]
    channel: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def decode(self, raw_df: DataFrame) -> DataFrame:
        """Apply stateless decoding to a batch or stream. Rejected rows have a non-null `problem`."""

    def start(
        self,
        source: Source,
        table: ObservationTable,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming `source` into `table`, resuming from `checkpoint_dir`.

        Each combination of feed, source and topic has its own checkpoint subdirectory.
        """
        source_feed = self._wanted(Feed.of(source))
        source_hash = hashlib.sha256(
            self._source_name(source_feed).encode()
        ).hexdigest()[:16]
        state_dir = f"{checkpoint_dir}/{self.feed}-{source_hash}-{table.generation(self.approach)}"

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            self._store(
                table, state_dir, self.decode(repartition_for_decoding(batch_df)), tag
            )

        return start_stream(source_feed, write_batch, f"{state_dir}/offsets", interval)

    def stored(self, table: ObservationTable) -> DataFrame:
        """Return this consumer's observations in `table`, with their source positions."""
        return (
            self._own_rows(table)
            .filter("NOT rejected")
            .select(*self.origin, *MEASURED_COLUMNS)
        )

    def rejected(self, table: ObservationTable) -> DataFrame:
        """Return this consumer's rejected messages in `table`, with their source positions."""
        rejected_df = self._own_rows(table).filter("rejected")
        return rejected_df.select(*self.origin, "observed_at", "problem", "message")

    def _wanted(self, source_feed: Feed) -> Feed:
        """Apply any filtering and ordering that this consumer requires."""
        return source_feed

    def _source_name(self, source_feed: Feed) -> str:
        return source_feed.origin

    def _own_rows(self, table: ObservationTable) -> DataFrame:
        return table.read_details(self.approach).filter(F.col("feed") == self.feed)

    def _store(
        self, table: ObservationTable, state_dir: str, decoded_df: DataFrame, tag: str
    ) -> None:
        table.append(decoded_df, tag)

    def _observed(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Build the observation columns, except for the id, which the table assigns."""
        columns |= {"latency_ms": millis_between("commit_ts", "received_at")}
        return df.withColumns(columns).selectExpr(
            "string(NULL) AS run_id",
            f"'{self.approach}' AS approach",
            "commit_ts AS source_commit_ts",
            "received_at AS observed_at",
            *columns,
            f"'{self.feed}' AS feed",
            *self.channel,
            *self.origin,
            "received_at",
            "problem",
            f"if(problem IS NULL, NULL, binary({self.message_column})) AS message",
        )


@dataclass(frozen=True)
class WalConsumer(Consumer):
    """Emits one observation per row change in a transaction message.

    Strict mode rejects messages without a valid commit timestamp and reports the full message size
    for every change. In `tolerant` mode, such changes are kept with a null latency, and payload
    size is measured per change.
    """

    tolerant: bool = False

    feed = "wal_transactions"
    approach = model.WAL_APPROACH
    origin = ("lsn", "ordinal")
    message_column = "payload"

    def decode(self, raw_df: DataFrame) -> DataFrame:
        missing_commit_ts_sql = "false" if self.tolerant else "commit_ts IS NULL"
        reject_reason_sql = f"""CASE WHEN NOT readable THEN {wal.MALFORMED_REASON_SQL}
            WHEN {missing_commit_ts_sql} THEN 'no_commit_time' END"""
        # Null out the raw payload before exploding, to avoid copying it into every change row.
        transactions_df = (
            wal.parse_transactions(raw_df)
            .selectExpr(
                "*",
                f"{reject_reason_sql} AS problem",
                "octet_length(payload) AS message_bytes",
            )
            .withColumns(
                {
                    "elements": F.expr("if(problem IS NULL, elements, NULL)"),
                    "payload": F.expr("if(problem IS NULL, NULL, payload)"),
                }
            )
        )
        change_bytes_sql = "greatest(octet_length(coalesce(element, 'null')), 1)"
        return self._observed(
            wal.explode_changes(transactions_df).filter(
                "ordinal IS NOT NULL OR problem IS NOT NULL"
            ),
            source_event_id=F.coalesce(wal.get_change_value("id"), F.lit("unknown")),
            payload_bytes=F.expr(
                change_bytes_sql if self.tolerant else "message_bytes"
            ),
            operation=F.expr("coalesce(change.kind, 'unknown')"),
            notes=append_tag(model.WAL_CONSUMER_NOTES, F.col("run_label")),
        )


@dataclass(frozen=True)
class TopicConsumer(Consumer):
    """Emits one observation per change envelope in a topic. Tombstones are skipped.

    Envelopes without a row id, such as deletes, use the connector timestamp as their event id.
    """

    topic: str = model.ORDERS_TOPIC

    feed = "topic_records"
    approach = model.TOPIC_APPROACH
    origin = ("partition_no", "record_offset")
    message_column = "record_value"
    channel = ("topic",)

    def decode(self, raw_df: DataFrame) -> DataFrame:
        def null_if_zero_or_empty(column: str) -> str:
            return f"""if(to_json({column}) IN ('0', '0.0', '""'), NULL, string({column}))"""

        id_exprs = [
            null_if_zero_or_empty("after.id"),
            null_if_zero_or_empty("envelope.ts_ms"),
            "'unknown'",
        ]
        return self._observed(
            topic.parse_envelopes(self._own_records(raw_df), "after"),
            source_event_id=F.coalesce(*map(F.expr, id_exprs)),
            payload_bytes=F.octet_length("record_value"),
            operation=F.col("envelope.op"),
            notes=append_tag(model.TOPIC_CONSUMER_NOTES, F.col("run_label")),
        )

    def _wanted(self, source_feed: Feed) -> Feed:
        return source_feed.transform(self._own_records)

    def _source_name(self, source_feed: Feed) -> str:
        return f"{self.topic} {source_feed.origin}"

    def _own_rows(self, table: ObservationTable) -> DataFrame:
        return super()._own_rows(table).filter(F.col("topic") == self.topic)

    def _own_records(self, raw_df: DataFrame) -> DataFrame:
        topic_df = raw_df.filter(F.col("topic") == self.topic).drop(
            "record_key", "broker_ts"
        )
        return topic_df.filter("record_value IS NOT NULL")


class WebhookConsumer(Consumer):
    """Emits one observation per accepted request, noting the query id for the filtered endpoint."""

    feed = "webhook_requests"
    approach = model.QUERY_APPROACH
    origin = ("request_id",)
    message_column = "body"

    def decode(self, raw_df: DataFrame) -> DataFrame:
        query_id = F.expr("coalesce(nullif(query_id, ''), 'filtered')")
        match_notes = append_tag(model.FILTERED_NOTES, query_id)
        is_unfiltered = F.col("endpoint") == model.EVENTS_ENDPOINT
        return self._observed(
            webhook.parse_requests(raw_df),
            source_event_id=F.col("event_id"),
            payload_bytes=F.col("payload_bytes"),
            operation=F.col("operation"),
            notes=F.when(is_unfiltered, model.UNFILTERED_NOTES).otherwise(match_notes),
        )


class FrameConsumer(Consumer):
    """Emits one observation per order insert or update, plus a second for high-value orders.

    Pending frames are processed in `frame_id` order. A frame that arrives after a later one from
    the same session has been processed is rejected as `late`. Each session's relation metadata and
    commit timestamp are persisted alongside the checkpoint.
    """

    feed = "replication_frames"
    approach = model.QUERY_APPROACH
    origin = ("frame_id", "filtered")
    message_column = "frame"
    channel = ("session_id",)

    def decode(self, raw_df: DataFrame) -> DataFrame:
        return frames.parse_frames(raw_df)

    def observe(
        self,
        decoded_df: DataFrame,
        context_df: DataFrame | None = None,
        num_frames: int | None = None,
    ) -> DataFrame:
        """Build observations from decoded frames, using the prior session state in `context_df`."""
        writes_df = frames.resolve_write_frames(decoded_df, context_df, num_frames)
        orders_df = writes_df.filter(
            "layout.table_name = 'orders' OR problem IS NOT NULL"
        )
        orders_df = frames.with_row_values(orders_df, "id", "amount", "status")
        # Compare only the integer part, so rounding cannot push an amount over the threshold.
        integer_part = F.regexp_extract("amount", r"^\+?(\d+)(\.\d*)?\z", 1).try_cast(
            "double"
        )
        meets_threshold = integer_part >= float(model.HIGH_VALUE_AMOUNT)
        is_high_value = meets_threshold & F.col("status").isin(
            *model.HIGH_VALUE_STATUSES
        )
        filtered_flags = F.when(is_high_value, F.expr("array(false, true)")).otherwise(
            F.expr("array(false)")
        )
        match_notes = f"{model.FILTERED_NOTES} [{model.HIGH_VALUE_QUERY}]"
        notes = F.when(F.col("filtered"), match_notes).otherwise(model.UNFILTERED_NOTES)
        return self._observed(
            orders_df.withColumn("filtered", F.explode(filtered_flags)),
            source_event_id=F.expr("coalesce(id, 'unknown')"),
            payload_bytes=F.col("frame_bytes"),
            operation=F.expr("if(kind = 'I', 'INSERT', 'UPDATE')"),
            notes=append_tag(notes, F.col("run_label")),
        )

    def _wanted(self, source_feed: Feed) -> Feed:
        return source_feed.in_order("frame_id")

    def _store(
        self, table: ObservationTable, state_dir: str, decoded_df: DataFrame, tag: str
    ) -> None:
        context_table = KeyedTable(
            table.spark,
            f"{state_dir}/sessions",
            frames.CONTEXT_SCHEMA,
            keys=frames.CONTEXT_KEYS,
            version=["frame_id"],
        )

        def write_observations(num_frames: int) -> None:
            context_df = context_table.read(
                without=tag, matching=decoded_df.select("session_id")
            )
            malformed_df = decoded_df.filter("problem IS NOT NULL").withColumn(
                "filtered", F.lit(False)
            )
            observations_df = self.observe(decoded_df, context_df, num_frames)
            table.append(
                observations_df.unionByName(
                    self._observed(malformed_df), allowMissingColumns=True
                ),
                tag,
            )

        with cached(decoded_df) as num_frames:
            upsert_context = partial(
                context_table.merge, frames.get_latest_context(decoded_df), tag
            )
            run_concurrently(
                table.spark, partial(write_observations, num_frames), upsert_context
            )


def ingest(
    spark: SparkSession,
    consumer: Consumer,
    source_path: str,
    target_path: str,
    checkpoint_dir: str,
    batch_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream feed files from `source_path` through `consumer` into the table at `target_path`."""
    source_feed = FileFeed(spark, source_path, consumer.feed, batch_files)
    return consumer.start(
        source_feed, ObservationTable(spark, target_path), checkpoint_dir, interval
    )


def ingest_to_database(
    records_df: DataFrame,
    consumer: TopicConsumer,
    jdbc_options: dict[str, str],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode a stream of topic records and append the observations to a JDBC table.

    `jdbc_options` are Spark JDBC options and must include `url` and `dbtable`. Delivery is
    at-least-once: the database generates row ids, so a retried batch may insert duplicates.
    """
    observations_df = (
        consumer.decode(records_df)
        .filter("problem IS NULL")
        .selectExpr(*MEASURED_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, _tag: str) -> None:
        batch_df.write.format("jdbc").options(**jdbc_options).mode("append").save()

    return start_stream(observations_df, write_batch, checkpoint_dir, interval)
