"""The observation table that all consumers write to."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewake.functions.times import utc_date
from changewake.model import APPROACHES
from changewake.settings import SORTED_VALUES, get_shuffle_task_count
from changewake.sources.schemas import OBSERVATIONS_SCHEMA
from changewake.storage.scratch import materialize, scratch_scope
from changewake.storage.tables import Table
from changewake.storage.versions import Version

# Metadata that consumers store with each observation: its feed and source position, plus the
# rejection reason and raw payload for rejected messages.
_SOURCE_POSITION_COLUMNS = {
    "lsn": "bigint",
    "ordinal": "int",
    "topic": "string",
    "partition_no": "int",
    "record_offset": "bigint",
    "request_id": "bigint",
    "session_id": "bigint",
    "frame_id": "bigint",
    "filtered": "boolean",
}
_DETAIL_COLUMNS = {
    "feed": "string",
    **_SOURCE_POSITION_COLUMNS,
    "problem": "string",
    "message": "binary",
}
_PARTITION_COLUMNS = {
    "section": "string",
    "rejected": "boolean",
    "observed_date": "date",
}
_OTHER_SECTION = "other"
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {2**33}"
# Maps each session to the path of the table it watches and the callback to run on changes.
_watches: dict[SparkSession, tuple[str, Callable[[], None]]] = {}


class ObservationTable:
    """Observations partitioned by UTC date and section (one per known approach, one for the rest).

    Rejected messages go to a separate partition of the same section, in the same write. Each batch
    is therefore decoded once, and its valid and rejected rows are committed and reset together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        extra_ddl = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (_DETAIL_COLUMNS | _PARTITION_COLUMNS).items()
        )
        view = "NOT rejected", StructType.fromDDL(OBSERVATIONS_SCHEMA).names
        self._table = Table(
            spark,
            path,
            f"{OBSERVATIONS_SCHEMA}, {extra_ddl}",
            list(_PARTITION_COLUMNS),
            view=view,
        )
        self.versions = self._table.versions

    def read(self, approach: str | None = None) -> DataFrame:
        """Return all observations, optionally filtered by approach."""
        return self._table.presented(self.read_details(approach))

    def read_last_day(self, now: datetime | None = None) -> DataFrame:
        """Read the two UTC dates covering the 24 hours up to `now` (default: latest observation)."""
        valid_df = self._table.read().filter("NOT rejected")
        end_date = (
            now.astimezone(UTC).date()
            if now
            else valid_df.agg(F.max("observed_date")).first()[0]
        )
        dates = [end_date - timedelta(days=1), end_date] if end_date else []
        return self._table.presented(
            valid_df.filter(F.col("observed_date").isin(dates))
        )

    def read_parts(self, part_names: list[str]) -> DataFrame:
        return self._table.presented(self._table.read_parts(part_names))

    def read_details(self, approach: str | None = None) -> DataFrame:
        """Return observations and `rejected` messages, including all consumer metadata columns."""
        df = self._table.read()
        if approach is not None:
            section = approach if approach in APPROACHES else _OTHER_SECTION
            df = df.filter(
                (F.col("section") == section) & (F.col("approach") == approach)
            )
        return df.drop("section", "observed_date")

    def create(self) -> None:
        self._table.create()

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append observations, marking rows with a `problem` as rejected. Detail columns are optional.

        Rows get new, non-consecutive ids that increase across batches and by arrival within a batch.
        """
        if self._table.has(tag):
            return
        input_cols = [name for name in self._table.schema.names if name in df.columns]
        sort_cols = [
            "observed_at",
            *(name for name in ("id", *_SOURCE_POSITION_COLUMNS) if name in input_cols),
        ]
        with scratch_scope():
            batch = materialize(df.selectExpr(*input_cols))
            num_partitions = min(
                get_shuffle_task_count(self.spark),
                batch.size // SORTED_VALUES.get(self.spark) + 1,
            )
            first_id = self._reserve_ids(num_partitions * batch.size)
            sorted_df = batch.rows.repartitionByRange(
                num_partitions, *sort_cols
            ).sortWithinPartitions(*sort_cols)
            id_expr = F.expr(
                f"{first_id} + spark_partition_id() * {batch.size}L + {_ROW_INDEX_IN_PARTITION}"
            )
            output_df = _filed(sorted_df.withColumn("id", id_expr))
            self._table.append(
                output_df.sortWithinPartitions(*_PARTITION_COLUMNS, "id"), tag
            )
        self._changed()

    def replace(self, df: DataFrame) -> ObservationTable:
        """Overwrite the table with `df`, preserving its ids. Consumer checkpoints remain valid."""
        self._reserve_ids(0, above=df.agg(F.max("id")).first()[0] or 0)
        self._table.replace(_filed(df))
        self._changed()
        return self

    def reset(self, approach: str | None = None) -> None:
        """Delete the rows of a single approach, or all rows. Stop the affected consumers first.

        This invalidates their checkpoints, so they will reprocess their feeds from the beginning.
        """
        if approach is None:
            self._table.clear()
        else:
            self._table.delete(
                "section" if approach in APPROACHES else "approach", approach
            )
        self._changed()

    def generation(self, approach: str) -> int:
        """Return a number that changes on each reset of `approach`, used in checkpoint paths."""
        return self._table.last_deletion("section", approach)

    def superseded(self) -> list[str]:
        """List the directories made obsolete by resets, overwrites and compaction."""
        return self._table.superseded()

    def watch(self, callback: Callable[[], None]) -> None:
        """Run `callback` after each change by this process, replacing the session's previous watch."""
        _watches[self.spark] = self._table.folder.qualified_path(), callback

    def _changed(self) -> None:
        for path, callback in list(_watches.values()):
            if path == self._table.folder.qualified_path():
                callback()

    def _reserve_ids(self, count: int, above: int = 0) -> int:
        """Reserve `count` ids exclusively for this writer and return the first."""

        def advance_last_id(version: Version) -> None:
            version.last_id = max(version.last_id, above) + count

        return self.versions.commit(advance_last_id).last_id - count + 1


def _filed(df: DataFrame) -> DataFrame:
    """Add the partition columns, and add any missing detail columns as nulls."""
    null_exprs = [
        f"{dtype}(NULL) {name}"
        for name, dtype in _DETAIL_COLUMNS.items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *null_exprs).withColumns(
        {
            "section": F.expr(
                f"if(approach IN {APPROACHES}, approach, '{_OTHER_SECTION}')"
            ),
            "rejected": F.expr("problem IS NOT NULL"),
            "observed_date": utc_date("observed_at"),
        }
    )
