"""End-to-end benchmark scenarios: reset, capture a workload, and summarize the observations."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewake.analytics.latency import compute_latency_stats, summarize_scenario
from changewake.model import QUERY_APPROACH
from changewake.sources.tables import table_path
from changewake.storage.observations import ObservationTable
from changewake.streaming.consumers import (
    Consumer,
    TopicConsumer,
    WalConsumer,
    WebhookConsumer,
    ingest,
)
from changewake.streaming.feeds import FileFeed
from changewake.streaming.runner import await_streams


def rerun_scenario(
    table: ObservationTable,
    consumer: Consumer,
    source: str,
    checkpoint_dir: str,
    batch_files: int | None = None,
) -> DataFrame:
    """Replace one approach's observations by re-ingesting `source`, and summarize them.

    The continuous-query approach reports separate rows for all captures and for filtered matches.
    """
    table.reset(consumer.approach)
    await_streams(
        ingest(table.spark, consumer, source, table.path, checkpoint_dir, batch_files)
    )
    split_filtered = consumer.approach == QUERY_APPROACH
    return summarize_scenario(
        table.read(consumer.approach), consumer.approach, split_filtered
    )


def get_consumer_feeds(data_dir: str) -> list[tuple[Consumer, str]]:
    """Return one consumer per approach, paired with its feed path under `data_dir`."""
    consumers = (WalConsumer(), TopicConsumer(), WebhookConsumer())
    return [(consumer, table_path(data_dir, consumer.feed)) for consumer in consumers]


@dataclass
class ParallelCapture:
    """Runs consumers concurrently, each appending from its own source to a shared table.

    Each consumer is a separate stream with its own checkpoint directory under `position`, so it
    can be stopped and resumed independently.
    """

    table: ObservationTable
    feeds: Sequence[tuple[Consumer, str]]
    position: str
    batch_files: int | None = None
    interval: str | None = None
    streams: dict[str, StreamingQuery] = field(default_factory=dict, init=False)

    def run(self) -> DataFrame:
        """Truncate the table, run all consumers to completion, and compare the approaches."""
        self.table.reset()
        self.catch_up()
        return self.comparison()

    def catch_up(self) -> None:
        """Resume all consumers from their checkpoints and run them to completion."""
        try:
            self.resume()
            await_streams(*self.streams.values())
        finally:
            self.stop()

    def resume(self, feed: str | None = None) -> None:
        """Resume the consumer for `feed` from its checkpoint. Defaults to all stopped consumers."""
        for consumer, source in self.feeds:
            if feed in (None, consumer.feed) and consumer.feed not in self.streams:
                file_feed = FileFeed(
                    self.table.spark, source, consumer.feed, self.batch_files
                )
                stream = consumer.start(
                    file_feed, self.table, self.position, self.interval
                )
                self.streams[consumer.feed] = stream

    def stop(self, feed: str | None = None) -> None:
        """Stop the consumer for `feed`. Defaults to all consumers."""
        for name in [name for name in self.streams if feed in (None, name)]:
            self.streams.pop(name).stop()

    def comparison(self) -> DataFrame:
        """Return counts and latency statistics per approach for the observations stored so far."""
        return compute_latency_stats(self.table.read())
