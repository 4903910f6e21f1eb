"""Ingestion of raw feeds into the observation table, individually or as end-to-end scenarios."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.model import TOPIC_APPROACH
from changewake.settings import get_files_per_batch
from changewake.sources.messages import repartition_for_decoding
from changewake.sources.tables import read_table, table_path
from changewake.storage.observations import ObservationTable
from changewake.storage.scratch import create_scratch_folder
from changewake.streaming.consumers import (
    Consumer,
    FrameConsumer,
    TopicConsumer,
    WalConsumer,
    WebhookConsumer,
    ingest,
)
from changewake.streaming.feeds import ObservationFeed
from changewake.streaming.runner import await_streams
from changewake.streaming.scenarios import (
    ParallelCapture,
    rerun_scenario,
    get_consumer_feeds,
)
from changewake.streaming.windows import LiveTimeline


def _ingest_feed(spark: SparkSession, data_dir: str, consumer: Consumer) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "ingest")
    source_path = table_path(data_dir, consumer.feed)
    target_path = f"{scratch_dir}/observations"
    await_streams(
        ingest(
            spark,
            consumer,
            source_path,
            target_path,
            f"{scratch_dir}/positions",
            get_files_per_batch(spark),
        )
    )
    return consumer.stored(ObservationTable(spark, target_path))


def _load_observation_table(spark: SparkSession, data_dir: str) -> ObservationTable:
    table = ObservationTable(spark, create_scratch_folder(spark, "observations"))
    return table.replace(read_table(spark, data_dir, "benchmark_events"))


def _rerun_and_count_other_rows(
    spark: SparkSession, data_dir: str, consumer: Consumer
) -> DataFrame:
    table = _load_observation_table(spark, data_dir)
    source_path = table_path(data_dir, consumer.feed)
    checkpoint_dir = create_scratch_folder(spark, "positions")
    summary_df = rerun_scenario(
        table, consumer, source_path, checkpoint_dir, get_files_per_batch(spark)
    )
    other_approaches_df = table.read().filter(F.col("approach") != consumer.approach)
    return summary_df.withColumn(
        "other_rows", other_approaches_df.selectExpr("count(*)").scalar()
    )


def ingest_wal_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the WAL feed as one observation per row change."""
    return _ingest_feed(spark, data_dir, WalConsumer())


def ingest_wal_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the WAL feed, allowing missing commit times and measuring payload size per change."""
    return _ingest_feed(spark, data_dir, WalConsumer(tolerant=True))


def ingest_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the orders topic as one observation per change envelope."""
    return _ingest_feed(spark, data_dir, TopicConsumer())


def ingest_webhook_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one observation per valid request to the two webhook endpoints."""
    return _ingest_feed(spark, data_dir, WebhookConsumer())


def ingest_replication_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the binary feed as one observation per order write, or two for high-value orders."""
    return _ingest_feed(spark, data_dir, FrameConsumer())


def scenario_wal_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the WAL approach, re-ingest its feed and summarise its latency."""
    return _rerun_and_count_other_rows(spark, data_dir, WalConsumer())


def scenario_topic_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the topic approach, re-ingest its topic and summarise its latency."""
    return _rerun_and_count_other_rows(spark, data_dir, TopicConsumer())


def scenario_frames_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the query approach, re-ingest the binary feed and summarise all and filtered rows."""
    table = _load_observation_table(spark, data_dir)
    source_path = table_path(data_dir, FrameConsumer.feed)
    checkpoint_dir = create_scratch_folder(spark, "positions")
    return rerun_scenario(
        table, FrameConsumer(), source_path, checkpoint_dir, get_files_per_batch(spark)
    )


def parallel_capture_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three approaches' feeds concurrently into one table and compare the results."""
    scratch_dir = create_scratch_folder(spark, "comparison")
    table = ObservationTable(spark, f"{scratch_dir}/observations")
    feeds = get_consumer_feeds(data_dir)
    return ParallelCapture(
        table, feeds, f"{scratch_dir}/positions", get_files_per_batch(spark)
    ).run()


def reports_on_captured_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observation table into the live timeline while three consumers write to it."""
    scratch_dir = create_scratch_folder(spark, "live-capture")
    table = ObservationTable(spark, f"{scratch_dir}/observations")
    timeline = LiveTimeline(spark, scratch_dir)
    table.create()
    capture = ParallelCapture(
        table,
        get_consumer_feeds(data_dir),
        f"{scratch_dir}/feeds",
        get_files_per_batch(spark),
    )
    timeline_query = timeline.start(ObservationFeed(table), interval="100 milliseconds")
    try:
        capture.catch_up()
        timeline_query.processAllAvailable()
    finally:
        timeline_query.stop()
    return (
        timeline.read()
        .drop("timed_events")
        .withColumnRenamed("median_latency_ms", "median_ms")
    )


def reset_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per approach before and after deleting the topic approach's observations."""
    table = _load_observation_table(spark, data_dir)
    before_df = table.read().groupBy("approach").agg(F.expr("count(*) AS rows_before"))
    table.reset(TOPIC_APPROACH)
    agg_exprs = ["count(*) AS rows_after", "max(observed_at) AS newest_observed_at"]
    after_df = table.read().groupBy("approach").agg(*map(F.expr, agg_exprs))
    return before_df.join(after_df, "approach", "left").fillna(0)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by feed and reason, with the first and last time received."""

    def get_rejection_reasons(consumer: Consumer) -> DataFrame:
        decoded_df = consumer.decode(
            repartition_for_decoding(read_table(spark, data_dir, consumer.feed))
        )
        return decoded_df.selectExpr(
            f"'{consumer.feed}' AS feed", "problem AS reason", "received_at"
        )

    consumers = (WalConsumer(), TopicConsumer(), WebhookConsumer(), FrameConsumer())
    rejected_df = reduce(DataFrame.union, map(get_rejection_reasons, consumers)).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.groupBy("feed", "reason").agg(
        F.expr("count(*) AS messages"),
        F.expr("min(received_at) AS first_at"),
        F.expr("max(received_at) AS last_at"),
    )
