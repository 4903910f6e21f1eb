"""Exact percentiles for groups that are too large for one task.

Spark's `percentile` collects all distinct values of a group in one buffer. This module uses
histogram-based selection instead. The first scan builds a coarse histogram per group to locate the
few value ranges that contain the target ranks. The second scan examines only those ranges. A range
that is still too large to sort is subdivided by another scan. Only histograms are shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changewake.functions.numbers import log_scale_bucket
from changewake.operators.skew import fits_broadcast, lookup_join
from changewake.settings import SORTED_VALUES
from changewake.storage.scratch import materialize

# Enough to split a typical latency bucket at microsecond resolution, avoiding another scan.
_MIN_SLICES = 8_192
_UNBOUNDED_SIZE = 2**62


class Total(NamedTuple):
    """An extra per-group aggregate computed in the first scan: `sum`, `min` or `max` of `value`."""

    function: str
    value: Column


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    max_group_size: int | None = None,
    lazy: bool = False,
    **totals: Total,
) -> DataFrame:
    """Compute `row_count`, `value_count`, `mean`, `totals` and the named percentiles per group.

    Percentile p is interpolated linearly at rank `p * (value_count - 1)`. Null and non-finite
    values are ignored, and a group without values has null statistics. Keys must not be null.

    `rows` is scanned at least twice, so materialize it first if it is expensive to compute. One
    scan is enough if `max_group_size` is given and small enough to sort. With `lazy`, which views
    require, no jobs run until the result is read and refinement always uses three levels.
    """
    values = _values(rows, keys, value, totals)
    sort_limit = SORTED_VALUES.get(rows.sparkSession)
    if max_group_size is not None and max_group_size <= sort_limit:
        return _sort_based_percentiles(values, keys, fractions, totals)

    ranks = {
        name: f"{fraction!r}D * (value_count - 1)"
        for name, fraction in fractions.items()
    }
    rank_filter = " OR ".join(
        _contains_rank_sql(f"{round_func}({rank})")
        for rank in ranks.values()
        for round_func in ("floor", "ceil")
    )
    ranges = _build_histogram(values, keys, totals).filter(
        f"{rank_filter} OR value_count = 0"
    )
    levels = (_refine_three_levels if lazy else _refine_until_resolved)(
        values, keys, ranges, rank_filter, sort_limit
    )
    all_ranges = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    agg_exprs = [
        f"max({name}) AS {name}"
        for name in ("row_count", "value_count", "mean", *totals)
    ]
    agg_exprs += [f"{_interpolate_sql(rank)} AS {name}" for name, rank in ranks.items()]
    return all_ranges.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def skew_aware_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    split_expr: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute the same statistics as `exact_percentiles` when most groups are small.

    Only groups that are too large to sort use histogram-based selection. `split_expr` is a bigint
    expression used to distribute the rows of a large group across tasks.
    """
    sort_limit = SORTED_VALUES.get(rows.sparkSession)
    if max_group_size is None or max_group_size > sort_limit:
        hot_keys = materialize(
            rows.groupBy(*keys).count().filter(f"count > {sort_limit}")
        )
        if hot_keys.size:
            flagged = lookup_join(
                rows, hot_keys.rows, keys, split_expr, "left", table_size=hot_keys.size
            )
            small_groups = _values(flagged.filter("count IS NULL"), keys, value, {})
            hot_key_stats = exact_percentiles(
                flagged.filter("count IS NOT NULL"), keys, value, fractions
            )
            return _sort_based_percentiles(small_groups, keys, fractions, {}).union(
                hot_key_stats
            )
    return _sort_based_percentiles(_values(rows, keys, value, {}), keys, fractions, {})


def _values(
    rows: DataFrame, keys: Sequence[str], value: str, totals: dict[str, Total]
) -> DataFrame:
    return rows.select(
        *keys,
        F.expr(f"if(abs({value}) < double('inf'), double({value}), NULL) AS _value"),
        *[total.value.alias(name) for name, total in totals.items()],
    ).withColumn("_cell", log_scale_bucket(F.col("_value")))


def _refine_until_resolved(
    values: DataFrame,
    keys: Sequence[str],
    ranges: DataFrame,
    rank_filter: str,
    sort_limit: int,
) -> list[DataFrame]:
    """Subdivide the ranges matching `rank_filter` until each contains one distinct value."""
    levels = []
    while True:
        level = materialize(ranges, fullest=F.expr("max(if(_low < _high, _size, 0))"))
        levels.append(level.rows)
        if not level.metrics["fullest"]:
            return levels
        unresolved = _get_unresolved_ranges(level.rows, keys)
        if fits_broadcast(unresolved, level.size):
            value_counts = values.selectExpr(*keys, "_cell", "_value", "1L AS _copies")
        else:
            value_counts = _count_values(values, keys)
        candidates = lookup_join(
            value_counts,
            unresolved,
            [*keys, "_cell"],
            "xxhash64(_value)",
            table_size=level.size,
        )
        ranges = _subdivide_ranges(candidates, keys, sort_limit).filter(rank_filter)
        if level.metrics["fullest"] <= sort_limit:
            return [*levels, ranges]


def _refine_three_levels(
    values: DataFrame,
    keys: Sequence[str],
    ranges: DataFrame,
    rank_filter: str,
    sort_limit: int,
) -> list[DataFrame]:
    """Return three levels: the histogram, one subdivision and the remaining distinct values."""
    levels = [ranges]
    value_counts = _count_values(values, keys)
    for level_sort_limit in (sort_limit, _UNBOUNDED_SIZE):
        candidates = value_counts.join(
            _get_unresolved_ranges(levels[-1], keys), [*keys, "_cell"]
        )
        levels.append(
            _subdivide_ranges(candidates, keys, level_sort_limit).filter(rank_filter)
        )
    return levels


def _sort_based_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    totals: dict[str, Total],
) -> DataFrame:
    agg_exprs = [
        "count(*) AS row_count",
        "count(_value) AS value_count",
        "avg(_value) AS mean",
        *[f"{total.function}({name}) AS {name}" for name, total in totals.items()],
        *[
            f"percentile(_value, {fraction!r}D) AS {name}"
            for name, fraction in fractions.items()
        ],
    ]
    return values.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _contains_rank_sql(rank: str) -> str:
    """Build a predicate for whether `rank` is among the `_size` ranks starting at `_below`."""
    return f"({rank} >= _below AND {rank} < _below + _size)"


def _interpolate_sql(rank: str) -> str:
    lower, upper = (
        f"max(if(_low = _high AND {_contains_rank_sql(f'{round_func}({rank})')}, _low, NULL))"
        for round_func in ("floor", "ceil")
    )
    weight = f"max({rank} - floor({rank}))"
    return (
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], totals: dict[str, Total]
) -> DataFrame:
    """Return one range per group and log-scale bucket, with group-level statistics on each row."""
    agg_exprs = [
        "count(*) AS row_count",
        "count(_value) AS _size",
        "sum(_value) AS _sum",
        "min(_value) AS _low",
        "max(_value) AS _high",
        *[f"{total.function}({name}) AS {name}" for name, total in totals.items()],
    ]
    buckets = values.groupBy(*keys, "_cell").agg(*map(F.expr, agg_exprs))
    # Window partitions are bounded: one row per bucket, and the number of buckets is fixed.
    window = f"PARTITION BY {', '.join(keys)}"
    return buckets.selectExpr(
        *keys,
        "_cell",
        "_low",
        "_high",
        "_size",
        f"sum(_size) OVER ({window} ORDER BY _cell) - _size AS _below",
        f"sum(_size) OVER ({window}) AS value_count",
        f"sum(row_count) OVER ({window}) AS row_count",
        f"try_divide(sum(_sum) OVER ({window}), sum(_size) OVER ({window})) AS mean",
        *[
            f"{total.function}({name}) OVER ({window}) AS {name}"
            for name, total in totals.items()
        ],
    )


def _get_unresolved_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ranges.filter("_low < _high").selectExpr(
        *keys,
        "_cell",
        "value_count",
        "_below",
        "_size",
        "_low AS _from",
        "_high AS _to",
    )


def _count_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "_cell", "_value").agg(F.expr("count(*) AS _copies"))


def _subdivide_ranges(
    candidates: DataFrame, keys: Sequence[str], sort_limit: int
) -> DataFrame:
    """Split each unresolved range into distinct values, or into slices if too large to sort."""
    num_slices = (
        f"least({sort_limit}, greatest({_MIN_SLICES}, 16 * _size div {sort_limit}))"
    )
    slice_key = f"if(_size <= {sort_limit}, _value, width_bucket(_value, _from, _to, {num_slices}))"
    subranges = (
        candidates.filter("_value BETWEEN _from AND _to")
        .groupBy(
            *keys, "_cell", "value_count", "_below", F.expr(f"{slice_key} AS _piece")
        )
        .agg(
            *map(
                F.expr,
                [
                    "sum(_copies) AS _size",
                    "min(_value) AS _low",
                    "max(_value) AS _high",
                ],
            )
        )
    )
    window = f"PARTITION BY {', '.join(keys)}, _below ORDER BY _piece"
    return subranges.withColumn(
        "_below", F.expr(f"_below + sum(_size) OVER ({window}) - _size")
    )
