"""Window functions that `HotKeySplit.scan` can evaluate over the rows of each key."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Fold:
    """An associative window function, defined by three SQL templates so it can run in chunks."""

    value: Column
    over_rows: str
    whole_chunk: str
    combined: str


def _to_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def previous_non_null(value: Column | str) -> Fold:
    """Return the last non-null preceding value. Wrap `value` in a struct to preserve nulls."""
    return Fold(
        _to_column(value),
        over_rows=f"last({{value}}, true) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        whole_chunk="max_by({value}, if({value} IS NULL, NULL, {order}))",
        combined="coalesce({near}, {far})",
    )


def next_value(value: Column | str) -> Fold:
    """Return the next row's value, or null for a key's last row. `value` must not be null."""
    return Fold(
        _to_column(value),
        over_rows="lead({value}) OVER ({window})",
        whole_chunk="min_by({value}, {order})",
        combined="coalesce({near}, {far})",
    )


def sum_before(value: Column | str) -> Fold:
    """Return the running sum of all preceding rows, or 0 for the first row."""
    return Fold(
        _to_column(value),
        over_rows=f"coalesce(sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME}), 0)",
        whole_chunk="sum({value})",
        combined="{near} + coalesce({far}, 0)",
    )


def max_before(value: Column | str) -> Fold:
    """Return the running maximum of all preceding rows, or null for the first row."""
    return Fold(
        _to_column(value),
        over_rows=f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        whole_chunk="max({value})",
        combined="greatest({near}, {far})",
    )
