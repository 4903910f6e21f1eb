"""Top-k selection for large k."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from changewake.functions.numbers import log_scale_bucket

# Maps each column type to the SQL functions that convert it to and from bigint.
_BIGINT_CONVERSIONS = {
    "timestamp": ("unix_micros", "timestamp_micros"),
    "bigint": ("bigint", "bigint"),
}


def top_rows(df: DataFrame, order_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows by the bigint or timestamp columns `order_cols`, descending.

    A plain top-k sends `k` rows from every task to a single task. Here histograms first narrow the
    range containing the k-th row, until at most `2 * k` candidates remain for that task. The bounds
    are literals, so each successive scan benefits from more data skipping.
    """
    accepted_filters = ["false"]
    boundary_filter = "true"
    remaining_rows = k
    columns, origin = list(order_cols), 0
    while columns:
        column = columns[0]
        to_bigint, from_bigint = _BIGINT_CONVERSIONS[dict(df.dtypes)[column]]
        for bucket in _build_descending_histogram(
            df.filter(boundary_filter), f"{to_bigint}({column})", origin
        ):
            if bucket.size >= remaining_rows:
                break
            remaining_rows -= bucket.size
        else:
            break
        accepted_filters.append(
            f"{boundary_filter} AND {column} > {from_bigint}({bucket.high})"
        )
        boundary_filter += f" AND {column} BETWEEN {from_bigint}({bucket.low}) AND {from_bigint}({bucket.high})"
        if bucket.size <= k:
            break
        # Refine the same column, or move to the next one if all values in the bucket are tied.
        columns, origin = (
            (columns, bucket.high) if bucket.low < bucket.high else (columns[1:], 0)
        )

    candidates_df = df.filter(" OR ".join([*accepted_filters, boundary_filter]))
    return candidates_df.orderBy(*map(F.desc, order_cols)).limit(k)


def _build_descending_histogram(
    df: DataFrame, value_sql: str, origin: int
) -> list[Row]:
    """Collect a log-scale histogram, finest around `origin`. All bigints fit in 2,800 buckets."""
    bucket = log_scale_bucket(F.expr(f"double({value_sql} - ({origin}))"))
    agg_exprs = [
        "count(*) AS size",
        f"min({value_sql}) AS low",
        f"max({value_sql}) AS high",
    ]
    return sorted(
        df.groupBy(bucket).agg(*map(F.expr, agg_exprs)).collect(), reverse=True
    )
