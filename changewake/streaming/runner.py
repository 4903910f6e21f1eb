"""Shared helpers for running streaming jobs.

A stream's checkpoint advances only after the batch handler returns, so an interrupted handler is
retried. Each batch has a tag that is stable across restarts. Handlers commit under that tag and
exclude it when reading state (`without=tag`). This makes retries idempotent: they see the same
state as the first attempt and complete only the missing writes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changewake.storage.folders import Folder
from changewake.storage.scratch import scratch_scope
from changewake.streaming.feeds import Feed, Source

_STREAM_ID_PROPERTY = "sql.streaming.queryId"
_POLL_INTERVAL_SECONDS = 0.1


def start_stream(
    source: Source,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler(df, tag)` for every batch, checkpointing progress in `checkpoint_dir`.

    With a trigger `interval` such as "5 seconds", the stream runs until it is stopped. Without one,
    it processes all available data and then terminates.
    """
    feed = Feed.of(source)

    def handle_micro_batch(micro_batch: DataFrame, batch_id: int) -> None:
        # The stream id is stored in the checkpoint, so a new checkpoint never reuses old tags.
        stream_id = micro_batch.sparkSession.sparkContext.getLocalProperty(
            _STREAM_ID_PROPERTY
        )
        metadata_dir = Folder(
            micro_batch.sparkSession, f"{checkpoint_dir}/batches/{batch_id}"
        )
        with scratch_scope():
            batches = feed.batches(micro_batch, metadata_dir)
            for index in range(len(metadata_dir.names("done-")), len(batches)):
                with scratch_scope():
                    if feed.before_batch:
                        feed.before_batch(batches[index])
                    handler(batches[index], f"{stream_id}-{batch_id}{index:06d}")
                if index + 1 < len(batches):
                    metadata_dir.create_empty(f"done-{index}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = feed.open().writeStream.foreachBatch(handle_micro_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_streams(*streams: StreamingQuery) -> None:
    """Wait for the streams to end. As soon as one fails, stop the others and raise its error."""
    try:
        running = list(streams)
        while running:
            running = [
                stream
                for stream in running
                if not stream.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for stream in streams:
            stream.stop()
