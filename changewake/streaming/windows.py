"""Windowed metrics for live charts, updated whenever a late observation arrives.

No watermark is used, because observations can be stored hours late and none may be dropped. Window
state is instead kept in tables sorted by time, and each batch reads only the parts it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.analytics.latency import compute_window_medians
from changewake.functions.text import display_label
from changewake.functions.times import bucket_start
from changewake.model import WINDOW_SECONDS
from changewake.operators.ranges import build_range_filter
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import materialize
from changewake.storage.tables import KeyedTable, Table
from changewake.streaming.feeds import Source
from changewake.streaming.runner import start_stream

_WINDOW_START = "timestamp_seconds(second) AS window_start"


def _with_window(events: DataFrame) -> DataFrame:
    window_start_seconds = F.unix_seconds(bucket_start("observed_at", WINDOW_SECONDS))
    return events.withColumns(
        {"label": display_label(), "second": window_start_seconds}
    )


class LiveThroughput:
    """Observation counts per approach, display label and window."""

    _WINDOW = ("approach", "label", "second")

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "approach string, label string, second bigint, events bigint",
            keys=self._WINDOW,
            version=["events"],
            cluster_by="second",
            view=("true", ["approach", "label", _WINDOW_START, "events"]),
        )

    def start(self, events: Source, interval: str | None = None) -> StreamingQuery:
        windows = events.transform(lambda df: _with_window(df).select(*self._WINDOW))
        return start_stream(windows, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self._counts.presented(self._counts.read())

    def _handle(self, windows: DataFrame, tag: str) -> None:
        batch_counts = materialize(
            windows.groupBy(*self._WINDOW).agg(F.expr("count(*) AS events"))
        ).rows
        stored_counts = self._counts.read(
            without=tag, matching=batch_counts.drop("events")
        )
        totals = (
            batch_counts.union(stored_counts)
            .groupBy(*self._WINDOW)
            .agg(F.expr("sum(events) AS events"))
        )
        self._counts.merge(totals, tag)


class LiveTimeline:
    """Event count, non-null latency count and exact median latency per display label and window.

    An exact median needs every value in its window, so values are stored in a table rather than a
    single state entry. Only the windows affected by a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._values = Table(
            spark,
            f"{path}/values",
            "id bigint, label string, second bigint, latency_ms double",
            cluster_by="second",
        )
        self._windows = KeyedTable(
            spark,
            f"{path}/windows",
            "label string, window_start timestamp, events bigint, timed_events bigint, "
            "median_latency_ms double",
            keys=["label", "window_start"],
            version=["events"],
        )

    def start(self, events: Source, interval: str | None = None) -> StreamingQuery:
        values = events.transform(
            lambda df: _with_window(df).select(self._values.schema.names)
        )
        return start_stream(values, self._handle, f"{self.path}/position", interval)

    def read(self) -> DataFrame:
        return self._windows.read()

    def _handle(self, values: DataFrame, tag: str) -> None:
        self._values.append(values, tag)
        candidates = self._values.read_part(tag).withColumn("is_new", F.lit(True))
        if not self._values.is_new(without=tag):
            stored_values = self._values.read(without=tag).filter(
                build_range_filter(candidates, "second")
            )
            candidates = candidates.union(
                stored_values.withColumn("is_new", F.lit(False))
            )

        window_keys = ["label", "second"]
        window_sizes = candidates.groupBy(*window_keys).agg(
            F.expr("count(*) AS size"), F.expr("bool_or(is_new) AS touched")
        )
        affected_windows = materialize(
            window_sizes.filter("touched"), largest=F.expr("coalesce(max(size), 0)")
        )
        values = lookup_join(
            candidates,
            affected_windows.rows,
            window_keys,
            "id",
            table_size=affected_windows.size,
        )
        events = values.withColumn("observed_at", F.timestamp_seconds("second"))
        medians = compute_window_medians(
            events, "label", largest_window=affected_windows.metrics["largest"]
        )
        self._windows.merge(medians, tag)


class LiveMedians(LiveTimeline):
    """A timeline restricted to observations with a non-null latency."""

    def start(self, events: Source, interval: str | None = None) -> StreamingQuery:
        timed_events = events.transform(lambda df: df.filter("latency_ms IS NOT NULL"))
        return super().start(timed_events, interval)

    def read(self) -> DataFrame:
        return super().read().drop("events")
