"""Result tables stored as directories of immutable Parquet parts.

Spark writes each part to a new directory, which is then committed by a small versioned manifest
listing the active parts. Readers use the latest manifest, so they never see a partial write, and no
directory listing or renaming is needed. A write may carry a tag: a writer name and an increasing
batch id. Writing an already committed tag is a no-op, which makes micro-batch retries idempotent.

Replaced parts stay on disk because readers may still be using them. `Table.superseded` lists them
for the deployment's retention job.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changewake.operators.latest import last_per_key
from changewake.operators.ranges import PAGE_ROWS, build_range_filter
from changewake.storage.folders import Folder
from changewake.storage.versions import Part, Version, Versions

_PART_COLUMN = "part"
_EVERYTHING = ""


class Table:
    """A table supporting appends and full overwrites. Its directory is created on the first write.

    Concurrent appends are safe unless the rows they write are being overwritten or deleted.
    Every `fold_every` parts at the same level are compacted into one to keep the part count low.
    Partition columns must not be null. Parts are sorted by the bigint column `cluster_by` and use
    small pages, so filters on it can skip most data. `view` holds the filter condition and select
    expressions that `load` applies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        cluster_by: str | None = None,
        view: tuple[str, Sequence[str]] = ("true", ("*",)),
        fold_every: int = 16,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.versions = Versions(self.folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.cluster_by = cluster_by
        self.view = view
        self.fold_every = fold_every

    def read(self, without: str | None = None) -> DataFrame:
        """Read the current snapshot, excluding the part tagged `without`."""
        return self.read_parts(self._live(without))

    def read_part(self, tag: str) -> DataFrame:
        """Read only the rows that the latest write committed under `tag`."""
        return self.read_parts(
            [p.name for p in self.versions.latest().parts if p.tag == tag]
        )

    def read_parts(self, part_names: Sequence[str]) -> DataFrame:
        return self._current(self._scan(part_names), len(part_names))

    def presented(self, rows: DataFrame) -> DataFrame:
        """Apply the filter and projection of this table's `view` to `rows`."""
        condition, columns = self.view
        return rows.filter(condition).selectExpr(*columns)

    def is_new(self, without: str | None = None) -> bool:
        """Return whether the table has never been written to, ignoring the part tagged `without`."""
        return not self._live(without) and not self.versions.latest().deletions

    def has(self, tag: str | None) -> bool:
        """Return whether `tag`, or a later tag from the same writer, has been committed."""
        writer, batch_id = _parse_batch_tag(tag or "")
        return bool(tag) and batch_id <= self.versions.latest().writers.get(writer, -1)

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table, empty or from `rows`, unless it has already been written to."""
        if not self.is_new():
            return
        if rows is None:
            self.clear()
        else:
            self.replace(rows)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        if not self.has(tag):
            # Compact before writing, so a retried batch can still be distinguished from earlier ones.
            self._fold()
            self._publish(Part(self._write(rows), tag or ""), False)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from its current contents."""
        if not self.has(tag):
            self._publish(Part(self._write(rows), tag or ""), True)

    def clear(self) -> None:
        """Truncate the table without running a Spark job."""

        def truncate(version: Version) -> None:
            version.definition, version.parts = self._definition(), []
            version.deletions[_EVERYTHING] = version.number

        self.versions.commit(truncate)

    def delete(self, column: str, value: str) -> None:
        """Logically delete existing rows whose string `column` equals `value`, without a rewrite."""
        self.versions.commit(
            lambda version: version.deletions.update(
                {f"{column}={value}": version.number}
            )
        )

    def last_deletion(self, column: str, value: str) -> int:
        """Return the version number of the latest matching delete or truncation, or 0 if none."""
        deletions = self.versions.latest().deletions
        return max(
            deletions.get(predicate, 0)
            for predicate in (_EVERYTHING, f"{column}={value}")
        )

    def superseded(self) -> list[str]:
        """List the directories of replaced parts and deleted partitions, which no new reader needs."""
        published_parts = self.versions.published_parts()
        active_parts = self._live()
        obsolete_dirs = published_parts - set(active_parts)
        for predicate, delete_version in self.versions.latest().deletions.items():
            obsolete_dirs |= {
                f"{name}/{predicate}"
                for name in active_parts
                if predicate and name < _part_prefix(delete_version)
            }
        return sorted(
            self._part(name).path for name in obsolete_dirs if self._part(name).exists()
        )

    def _definition(self) -> dict[str, Any]:
        settings = {
            name: getattr(self, name)
            for name in ("partition_by", "file_format", "view")
        }
        return settings | {"schema": self.schema.jsonValue()}

    def _live(self, without: str | None = None) -> list[str]:
        return [
            part.name for part in self.versions.latest().parts if part.tag != without
        ]

    def _part(self, name: str) -> Folder:
        return self.folder / f"{_PART_COLUMN}={name}"

    def _write(self, rows: DataFrame) -> str:
        part_name = f"{_part_prefix(self.versions.latest().number)}-{uuid.uuid4().hex}"
        rows = rows.selectExpr(*(f"`{column}`" for column in self.schema.names))
        options = {}
        if self.cluster_by:
            rows = rows.orderBy(*self.partition_by, self.cluster_by)
            options["parquet.page.row.count.limit"] = PAGE_ROWS
        writer = rows.write.format(self.file_format).options(**options)
        writer.partitionBy(*self.partition_by).save(self._part(part_name).path)
        return part_name

    def _publish(self, part: Part, overwrite: bool) -> None:
        def register_part(version: Version) -> None:
            version.definition = self._definition()
            version.added = None if overwrite and version.parts else part.name
            version.parts = [part] if overwrite else [*version.parts, part]
            version.writers.update([_parse_batch_tag(part.tag)] if part.tag else [])

        self.versions.commit(register_part)

    def _fold(self) -> None:
        while True:
            parts = self.versions.latest().parts
            levels = [part.level for part in parts]
            full_levels = [
                level for level in levels if levels.count(level) >= self.fold_every
            ]
            if not full_levels:
                return
            parts_to_compact = parts[levels.index(full_levels[0]) :]
            rows = self.read_parts([part.name for part in parts_to_compact])
            output_df = (
                rows if self.cluster_by else rows.hint("rebalance", *self.partition_by)
            )
            compacted_part = Part(self._write(output_df), level=full_levels[0] + 1)
            self.versions.commit(
                lambda version: version.substitute(parts_to_compact, compacted_part)
            )

    def _scan(self, part_names: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(_PART_COLUMN, StringType())]
        )
        reader = self.spark.read.format(self.file_format).schema(schema)
        if not part_names:
            return reader.parquet().limit(0)
        paths = [self._part(name).path for name in part_names]
        rows = reader.option("basePath", self.folder.path).load(paths)
        if self.partition_by:
            # Spark writes empty strings to the null partition, so restore them on read.
            string_cols = [
                name
                for name in self.partition_by
                if schema[name].dataType == StringType()
            ]
            rows = rows.fillna("", string_cols).selectExpr(*schema.names)
        for predicate, delete_version in self.versions.latest().deletions.items():
            if predicate != _EVERYTHING and min(part_names) < _part_prefix(
                delete_version
            ):
                column, value = predicate.split("=", 1)
                written_after_delete = F.col(_PART_COLUMN) > _part_prefix(
                    delete_version
                )
                rows = rows.filter(
                    written_after_delete | ~F.col(column).eqNullSafe(value)
                )
        return rows

    def _current(self, rows: DataFrame, num_parts: int) -> DataFrame:
        return rows.drop(_PART_COLUMN)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by a single writer.

    A merge writes only changed rows, so its cost scales with batch size, not table size. Readers
    deduplicate each key by the highest `version` columns, or by the latest merge if none are set.
    With `groups`, a key can have any number of rows, and a merge replaces all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        groups: bool = False,
        **layout: Any,
    ):
        super().__init__(spark, path, schema, **layout)
        self.keys = list(keys)
        self.version = list(version) or [_PART_COLUMN]
        self.groups = groups

    def read(
        self,
        without: str | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the latest row for each key.

        `matching` (a DataFrame of key columns) and `where` (a condition on columns that are constant
        per key) filter the rows before deduplication. If `matching` includes the clustering column,
        the scan skips pages that contain none of its values.
        """
        part_names = self._live(without)
        rows = self._scan(part_names)
        if where is not None:
            rows = rows.filter(where)
        if matching is not None and part_names:
            if self.cluster_by in matching.columns:
                rows = rows.filter(build_range_filter(matching, self.cluster_by))
            matched_df = rows.join(matching.distinct(), matching.columns, "left_semi")
            rows = matched_df.selectExpr(*rows.columns)
        return self._current(rows, len(part_names))

    def merge(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert `rows`, which must contain each key, or each complete group, at most once."""
        self.append(rows, tag)

    def _definition(self) -> dict[str, Any]:
        key_settings = {
            "keys": self.keys,
            "version": self.version,
            "groups": self.groups,
        }
        return super()._definition() | key_settings

    def _current(self, rows: DataFrame, num_parts: int) -> DataFrame:
        if num_parts > 1 and self.groups:
            latest_parts_df = rows.groupBy(*self.keys).agg(
                F.max(_PART_COLUMN).alias(_PART_COLUMN)
            )
            rows = rows.join(
                latest_parts_df, latest_parts_df.columns, "left_semi"
            ).select(rows.columns)
        elif num_parts > 1:
            rows = last_per_key(rows, self.keys, self.version)
        return rows.drop(_PART_COLUMN)


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to `path`, overwriting any existing table, and return the stored rows."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.replace(rows)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path` using the table definition stored in its manifest."""
    definition = Versions(Folder(spark, path)).latest().definition
    if not definition:
        raise FileNotFoundError(f"no table has been stored at {path}")
    table_cls = KeyedTable if "keys" in definition else Table
    table = table_cls(
        spark,
        path,
        **definition | {"schema": StructType.fromJson(definition["schema"])},
    )
    return table.presented(table.read())


def _parse_batch_tag(tag: str) -> tuple[str, int]:
    writer, batch_id = re.fullmatch(r"(.*?)([0-9]*)", tag, re.DOTALL).groups()
    return writer, int(batch_id or 0)


def _part_prefix(version: int) -> str:
    """Return the name prefix for parts written between `version` and the next commit."""
    return f"{version + 1:010d}"
