"""Literal range predicates on a batch's keys, used for data skipping when scanning stored state."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per page of a clustered table. A page is the smallest unit that a scan can skip.
PAGE_ROWS = 200
_MAX_BINS = 4096
_MAX_RANGES = 128


def build_range_filter(batch: DataFrame, key_col: str) -> Column:
    """Build a filter of at most 128 literal ranges covering the batch's integer `key_col` values.

    The ranges exclude the widest gaps, even when an outlier lies far from the rest of the batch.
    """
    min_max_exprs = [F.expr(f"min({key_col}) AS low"), F.expr(f"max({key_col})")]
    non_null_rows = batch.filter(f"{key_col} IS NOT NULL")

    def collect_bin_bounds(width: int) -> list[tuple[int, int]]:
        bins = non_null_rows.groupBy(F.expr(f"{key_col} div {width}")).agg(
            *min_max_exprs
        )
        return [row[1:] for row in bins.orderBy("low").take(_MAX_BINS + 2)]

    bin_bounds = collect_bin_bounds(PAGE_ROWS)
    if not bin_bounds:
        return F.lit(False)
    if len(bin_bounds) > _MAX_BINS:
        min_key, max_key = non_null_rows.agg(*min_max_exprs).first()
        bin_bounds = collect_bin_bounds((max_key - min_key) // _MAX_BINS + 1)
    gaps = [(low - high, high, low) for (_, high), (low, _) in pairwise(bin_bounds)]
    widest_gaps = sorted(gap for gap in gaps if gap[0] > PAGE_ROWS)[1 - _MAX_RANGES :]
    bounds = sorted(
        [
            bin_bounds[0][0],
            *(bound for gap in widest_gaps for bound in gap[1:]),
            bin_bounds[-1][1],
        ]
    )
    predicates = [
        f"{key_col} >= {low} AND {key_col} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(predicates))
