"""Lists of the newest observations. Ties in time go to the row stored last."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.functions.numbers import round_latency
from changewake.functions.text import display_label, is_filtered
from changewake.functions.times import DAY_SECONDS, add_seconds
from changewake.model import FILTERED_NOTES
from changewake.operators.top import top_rows


def newest_first() -> list[Column]:
    return [F.desc("observed_at"), F.desc("id")]


def resolve_now(events: DataFrame, now: datetime | None) -> Column:
    """`now`, or the newest observation's time, as a constant that Parquet scans can skip by."""
    if now is not None:
        return F.lit(now)
    (newest,) = events.selectExpr("unix_micros(max(observed_at))").first()
    return F.timestamp_micros(F.lit(newest).cast("bigint"))


def filter_last_day(events: DataFrame, now: Column) -> DataFrame:
    """The observations of the 24 hours up to and including `now`, with their display `label`."""
    observed_at = F.col("observed_at")
    recent = events.filter(
        (observed_at > add_seconds(now, -DAY_SECONDS)) & (observed_at <= now)
    )
    return recent.drop("run_id").withColumn("label", display_label())


def recent_observations(
    events: DataFrame, rows: int = 200_000, now: datetime | None = None
) -> DataFrame:
    """The newest `rows` observations of the last day."""
    recent = filter_last_day(events, resolve_now(events, now))
    return top_rows(recent, ["observed_at", "id"], rows)


def latest_per_approach(events: DataFrame, rows: int = 5) -> DataFrame:
    """Each approach's newest observations.

    The constant bound on `rn` lets every map task keep only its own `rows` per approach.
    """
    rank = F.row_number().over(Window.partitionBy("approach").orderBy(*newest_first()))
    return (
        events.withColumn("rn", rank)
        .filter(F.col("rn") <= rows)
        .withColumn("latency_ms", round_latency("latency_ms"))
        .select(
            "approach",
            "rn",
            "id",
            "source_event_id",
            "operation",
            "latency_ms",
            "notes",
        )
    )


def get_latest_filtered_events(
    events: DataFrame, containing: int = 10, prefixed: int = 20
) -> DataFrame:
    """Two lists: notes that mention `filtered` anywhere, and notes of true query matches."""

    def newest(name: str, condition: Column, rows: int) -> DataFrame:
        listed = events.filter(condition).orderBy(*newest_first()).limit(rows)
        return listed.withColumn("list_name", F.lit(name))

    contains = newest("contains", is_filtered(), containing)
    prefix = newest("prefix", F.col("notes").startswith(FILTERED_NOTES), prefixed)
    rank = F.row_number().over(Window.partitionBy("list_name").orderBy(*newest_first()))
    shown = ["id", "source_event_id", "operation", "latency_ms", "observed_at", "notes"]
    lists = contains.withColumn("latency_ms", round_latency("latency_ms")).union(prefix)
    return lists.select("list_name", rank.alias("rn"), *shown)
