"""Skew-aware window scans and joins that spread a hot key's rows across tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.operators.folds import Fold
from changewake.settings import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    MIN_CHUNK_ROWS,
    get_shuffle_task_count,
)

_UNSPLIT_CHUNK = -1
_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 100
_SMALL_TABLE_ROWS = 20_000


@dataclass(frozen=True)
class HotKeySplit:
    """A plan for range-partitioning a table's hot keys into chunks of consecutive rows.

    `along` is a non-null bigint SQL expression that orders the rows of a key. `cuts` holds its
    quantiles, which keeps chunks balanced even if the values are sparse or bursty. A key is hot if
    it has more rows than one chunk; other keys are not split and add no overhead. The split only
    affects partitioning: any choice of `hot` and `cuts` gives the same results.
    """

    keys: tuple[str, ...]
    along: str
    hot: tuple[int, ...] = ()
    cuts: tuple[int, ...] = ()

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        along: str,
        row_count: int | None = None,
    ) -> HotKeySplit:
        """Sample `rows` for hot keys and chunk boundaries. With no keys, the table is one hot key.

        Pass the cheapest DataFrame with the right distribution, such as the scan before
        deduplication, and its row count if known.
        """
        spark = rows.sparkSession
        unsplit = cls(tuple(keys), along)
        row_count = rows.count() if row_count is None else row_count
        # Cap at sqrt(row_count) chunks so that hot keys times chunks stays below the row count.
        num_chunks = min(
            _CHUNKS_PER_TASK * get_shuffle_task_count(spark),
            row_count // MIN_CHUNK_ROWS.get(spark),
            math.isqrt(row_count),
        )
        if num_chunks < 2:
            return unsplit
        # As in Spark's range partitioner, the sample size scales with the cluster, not the data.
        sample_df = rows.sample(
            min(1.0, _SAMPLES_PER_CHUNK * num_chunks / row_count), seed=0
        )
        percentiles = ", ".join(f"{i / num_chunks}D" for i in range(1, num_chunks))
        sample_size, top_keys, cuts = sample_df.selectExpr(
            "count(*)",
            f"approx_top_k({unsplit._key_hash}, {num_chunks}, {min(16 * num_chunks, 1_000_000)})",
            f"approx_percentile({along}, array({percentiles}), {16 * num_chunks})",
        ).first()
        hot = tuple(
            key_hash for key_hash, count in top_keys if count * num_chunks > sample_size
        )
        return (
            cls(unsplit.keys, along, hot, tuple(sorted(set(cuts)))) if hot else unsplit
        )

    def scan(
        self, rows: DataFrame, within: Sequence[str] = (), **folds: Fold
    ) -> DataFrame:
        """Add one column per fold, computed over each key's rows in order.

        Equivalent to a window partitioned by the keys plus `within`, none of which may be null;
        `along` must be unique in each window partition. Chunks are scanned independently, then
        combined with one summary row per chunk. Later scans and joins reuse the result's shuffle.
        """
        keys = [*self.keys, *within]
        rows = self._chunked(rows).withColumns(
            {name: fold.value for name, fold in folds.items()}
        )
        chunk_window = (
            f"PARTITION BY {', '.join([*keys, self.chunk])} ORDER BY {self.along}"
        )
        partial_df = rows.withColumns(
            {
                name: F.expr(fold.over_rows.format(value=name, window=chunk_window))
                for name, fold in folds.items()
            }
        )
        if not self.hot:
            return partial_df
        cross_chunk_df = self._from_other_chunks(rows, keys, folds)
        joined_df = partial_df.join(cross_chunk_df, [*keys, self.chunk], "left")
        return joined_df.withColumns(
            {
                name: F.expr(fold.combined.format(near=name, far=f"_far_{name}"))
                for name, fold in folds.items()
            }
        ).drop(*[f"_far_{name}" for name in folds])

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Run a salted join, replicating the few `other` rows of a hot key to all its chunks."""
        if not self.hot:
            return _equi_join(rows, other, self.keys, how, where)
        salts_sql = f"if({self._is_hot}, sequence(0, {len(self.cuts)}), array({_UNSPLIT_CHUNK}))"
        # Spark's size estimate ignores the replicated rows, so prevent an automatic broadcast.
        salted_df = other.withColumn(self.chunk, F.explode(F.expr(salts_sql))).hint(
            "merge"
        )
        return _equi_join(
            self._chunked(rows), salted_df, [*self.keys, self.chunk], how, where
        )

    @property
    def chunk(self) -> str:
        """Name of the chunk index column added to results, unique to this split."""
        return f"_chunk_{abs(hash(self)):x}"

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys) or 0})"

    @property
    def _is_hot(self) -> str:
        return f"{self._key_hash} IN ({', '.join(f'{key_hash}L' for key_hash in self.hot)})"

    def _chunked(self, rows: DataFrame) -> DataFrame:
        if self.chunk in rows.columns:
            return rows
        if not self.hot:
            return rows.withColumn(self.chunk, F.lit(_UNSPLIT_CHUNK))
        index_sql = chunk_index_sql(self.along, self.cuts)
        return rows.withColumn(
            self.chunk, F.expr(f"if({self._is_hot}, {index_sql}, {_UNSPLIT_CHUNK})")
        )

    def _from_other_chunks(
        self, rows: DataFrame, keys: list[str], folds: dict[str, Fold]
    ) -> DataFrame:
        is_split = f"{self.chunk} != {_UNSPLIT_CHUNK}"
        agg_exprs = [
            F.expr(f"{fold.whole_chunk.format(value=name, order=self.along)} AS {name}")
            for name, fold in folds.items()
        ]
        summary_df = rows.filter(is_split).groupBy(*keys, self.chunk).agg(*agg_exprs)
        # Each window partition has one row per chunk, so at most `len(cuts) + 1` rows.
        cross_chunk_window = (
            f"PARTITION BY {', '.join(keys) or is_split} ORDER BY {self.chunk}"
        )
        cross_chunk_exprs = [
            f"{fold.over_rows.format(value=name, window=cross_chunk_window)} AS _far_{name}"
            for name, fold in folds.items()
        ]
        return summary_df.selectExpr(*keys, self.chunk, *cross_chunk_exprs)


def chunk_index_sql(position: str, cuts: Sequence[int]) -> str:
    """Build binary search SQL that counts the sorted `cuts` at or below a bigint `position`."""
    cuts_sql = ", ".join(f"{cut}L" for cut in cuts)
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(cuts).bit_length()))
    )
    return f"""aggregate(array({strides}), 0, (_passed, _stride) -> if(
        get(array({cuts_sql}), _passed + _stride - 1) <= {position}, _passed + _stride, _passed))"""


def fits_broadcast(rows: DataFrame, max_rows: int) -> bool:
    """Return whether a table with at most `max_rows` rows is small enough to broadcast.

    Unless the table has very few rows, also check the byte size of its variable-length columns.
    """
    spark = rows.sparkSession
    if max_rows > BROADCAST_ROWS.get(spark):
        return False
    varlen_cols = [
        name
        for name, dtype in rows.dtypes
        if re.search("string|binary|array|map", dtype)
    ]
    if max_rows <= _SMALL_TABLE_ROWS or not varlen_cols:
        return True
    (total_bytes,) = rows.agg(
        F.sum(F.octet_length(F.struct(*varlen_cols).cast("string")))
    ).first()
    return (total_bytes or 0) <= BROADCAST_BYTES.get(spark)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    along: str,
    how: str = "inner",
    where: Column | None = None,
    table_size: int | None = None,
) -> DataFrame:
    """Join `rows` to a narrow lookup table that has few rows per key.

    The lookup table is broadcast if it fits; `table_size` is an upper bound on its row count.
    Otherwise both sides are shuffled, with the hot keys of `rows` split by the bigint expression
    `along`.
    """
    if fits_broadcast(
        lookup_df, lookup_df.count() if table_size is None else table_size
    ):
        return _equi_join(rows, F.broadcast(lookup_df), keys, how, where)
    split = HotKeySplit.measure(rows, keys, along)
    return split.join(rows, lookup_df, how, where).drop(split.chunk)


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), keys_match & where, how).drop(
        *aliases.values()
    )
