"""Point-in-interval range join, implemented as an equi-join on time bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.operators.skew import lookup_join

_NUM_BINS = 256


def range_join(
    df: DataFrame,
    time_col: str,
    intervals: DataFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `intervals` on `keys` where `started_at <= time_col < ended_at`.

    A null `ended_at` means the interval is open-ended. The overall time range is split into a fixed
    number of bins and each interval is exploded into the bins it overlaps, so a row is only
    compared with intervals in its own bin.
    """
    interval_count, min_micros, max_micros = intervals.selectExpr(
        "count(*)",
        "coalesce(min(unix_micros(started_at)), 0)",
        "coalesce(max(unix_micros(greatest(started_at, ended_at))), 0)",
    ).first()

    def bin_sql(column: str) -> str:
        return f"width_bucket(unix_micros({column}), {min_micros}, {max_micros} + 1000000, {_NUM_BINS})"

    bins = f"sequence({bin_sql('started_at')}, coalesce({bin_sql('ended_at')}, {_NUM_BINS + 1}))"
    binned_intervals = intervals.filter(
        "ended_at IS NULL OR ended_at > started_at"
    ).withColumn("_time_cell", F.explode(F.expr(bins)))
    return lookup_join(
        df.withColumn("_time_cell", F.expr(bin_sql(time_col))),
        binned_intervals,
        [*keys, "_time_cell"],
        along=f"unix_micros({time_col})",
        how=how,
        where=F.expr(
            f"{time_col} >= started_at AND (ended_at IS NULL OR {time_col} < ended_at)"
        ),
        table_size=interval_count * (_NUM_BINS + 1),
    ).drop("_time_cell")
