"""Record benchmark runs in real time."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.analytics.runs import with_active_run
from changewake.concurrency import run_concurrently
from changewake.functions.times import seconds_between
from changewake.model import APPROACHES, STAGES
from changewake.monitoring.overhead import compute_slot_retention
from changewake.operators.percentiles import exact_percentiles
from changewake.operators.skew import lookup_join
from changewake.sources.schemas import OBSERVATIONS_SCHEMA, RUNS_SCHEMA, SCHEMAS
from changewake.sources.tables import parameter_rows
from changewake.storage.scratch import Materialized, materialize, scratch_scope
from changewake.storage.tables import KeyedTable, Table
from changewake.streaming.feeds import Source
from changewake.streaming.runner import start_stream

_RESULTS_SCHEMA = "run_id string, events long, median_ms double, p95_ms double, max_retained_bytes long"


class RunRecorder:
    """Stores benchmark runs, their observations and per-run results.

    Each observation is assigned to the run of the same approach that was active at `observed_at`.
    If runs overlap, the most recently started one is used. This also applies to late observations
    and to runs opened or closed retroactively. `read_polls` returns the replication slot polls
    available when it is called.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_polls: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.runs = Table(spark, f"{path}/runs", RUNS_SCHEMA)
        self._results = KeyedTable(
            spark, f"{path}/results", _RESULTS_SCHEMA, ["run_id"]
        )
        self._recorded = KeyedTable(
            spark,
            f"{path}/recorded",
            f"{OBSERVATIONS_SCHEMA}, micros bigint",
            keys=["id"],
            cluster_by="micros",
            view=("true", ["* EXCEPT (micros)"]),
        )
        read_empty_polls = partial(parameter_rows, spark, [], SCHEMAS["slot_snapshots"])
        self._read_polls = read_polls or read_empty_polls

    def open_run(
        self,
        approach: str,
        stage: str,
        run_id: str | None = None,
        started_at: datetime | None = None,
        **settings: Any,
    ) -> str:
        """Open a run and return its id. Defaults to a new id and the current time."""
        run = {
            "run_id": run_id or str(uuid.uuid4()),
            "approach": approach,
            "stage": stage,
        }
        run |= {"started_at": started_at or datetime.now(UTC), **settings}
        self.open_runs(parameter_rows(self.spark, [run], RUNS_SCHEMA))
        return run["run_id"]

    def close_run(
        self, run_id: str, ended_at: datetime | None = None, notes: str | None = None
    ) -> None:
        """Close a run and store its results. `ended_at` defaults to the current time."""
        run_update = {
            "run_id": run_id,
            "ended_at": ended_at or datetime.now(UTC),
            "notes": notes,
        }
        self.close_runs(parameter_rows(self.spark, [run_update], RUNS_SCHEMA))

    def open_runs(self, runs: DataFrame) -> None:
        """Open runs. An unknown approach or stage, or an id that exists, refuses them all."""
        since_micros = _get_earliest_micros(runs, "started_at")
        if since_micros is None:
            return
        new_runs = runs.withColumn("ended_at", F.lit(None).cast("timestamp"))
        validation_sql = f"""CASE WHEN count(*) > 1 THEN 'exists already'
            WHEN (max(approach) IN {APPROACHES}) IS NOT TRUE THEN 'has an unknown approach'
            WHEN (max(stage) IN {STAGES}) IS NOT TRUE THEN 'has an unknown stage' END AS problem"""
        _raise_on_invalid_run(
            new_runs.unionByName(self.runs.read())
            .groupBy("run_id")
            .agg(F.expr(validation_sql))
        )
        self.runs.append(new_runs)
        self._relink(since_micros)

    def close_runs(self, run_updates: DataFrame) -> None:
        """Set `ended_at` and optional `notes` on open runs by `run_id`, and store their results."""
        since_micros = _get_earliest_micros(run_updates, "ended_at")
        if since_micros is None:
            return
        run_updates = run_updates.selectExpr(
            "run_id", "ended_at AS closed_at", "notes AS closing_notes"
        )
        validation_sql = """CASE WHEN started_at IS NULL THEN 'does not exist'
            WHEN ended_at != closed_at THEN 'is closed already' END AS problem"""
        _raise_on_invalid_run(
            run_updates.join(self.runs.read(), "run_id", "left").selectExpr(
                "run_id", validation_sql
            )
        )
        updated_columns = {
            "ended_at": F.coalesce("closed_at", "ended_at"),
            "notes": F.coalesce("closing_notes", "notes"),
        }
        self.runs.replace(
            self.runs.read()
            .join(run_updates, "run_id", "left")
            .withColumns(updated_columns)
        )
        self._relink(since_micros)
        self._measure_closed(run_updates)

    def start(self, events: Source, interval: str | None = None) -> StreamingQuery:
        """Start consuming observations, ignoring any run ids they already carry."""
        return start_stream(events, self._handle, f"{self.path}/position", interval)

    def measure_open_runs(self) -> None:
        """Compute and store interim results for runs that are still open."""
        self._measure(self.runs.read().filter("ended_at IS NULL"))

    def observations(self) -> DataFrame:
        return self._recorded.presented(self._recorded.read())

    def read(self) -> DataFrame:
        """Return the runs joined with their stored results."""
        throughput_sql = "if(duration_seconds > 0, events / duration_seconds, NULL) AS events_per_second"
        return (
            self.runs.read()
            .join(self._results.read(), "run_id", "left")
            .withColumn("duration_seconds", seconds_between("started_at", "ended_at"))
            .selectExpr(
                "* EXCEPT (max_retained_bytes)", throughput_sql, "max_retained_bytes"
            )
        )

    def _handle(self, events: DataFrame, tag: str) -> None:
        runs_version = self.runs.versions.latest().number
        assigned_events = with_active_run(events, self.runs.read()).withColumns(
            {"run_id": F.col("ruling_run"), "micros": F.unix_micros("observed_at")}
        )
        is_retry = self._recorded.has(tag)
        self._recorded.merge(assigned_events, tag)
        # A run may have been opened or closed while this batch was being processed.
        if (
            is_retry or self.runs.versions.latest().number != runs_version
        ) and not events.isEmpty():
            self._relink(_get_earliest_micros(events, "observed_at"))
        self._measure_closed(assigned_events)

    @scratch_scope()
    def _relink(self, since_micros: int) -> None:
        """Reassign run ids from `since_micros` on, and update results for affected closed runs."""
        candidate_events = self._recorded.read(where=F.col("micros") >= since_micros)
        if not candidate_events.isEmpty():
            assigned_events = with_active_run(candidate_events, self.runs.read())
            reassigned = materialize(
                assigned_events.filter("NOT run_id <=> ruling_run")
            )
            if reassigned.size:
                self._recorded.merge(
                    reassigned.rows.withColumn("run_id", F.col("ruling_run"))
                )
                affected_runs_sql = "explode(array(run_id, ruling_run)) AS run_id"
                self._measure_closed(reassigned.rows.selectExpr(affected_runs_sql))

    def _measure_closed(self, run_refs: DataFrame) -> None:
        closed_runs = self.runs.read().filter("ended_at IS NOT NULL")
        self._measure(
            closed_runs.join(
                run_refs.select("run_id").distinct(), "run_id", "left_semi"
            )
        )

    @scratch_scope()
    def _measure(self, runs: DataFrame) -> None:
        """Compute and store results for `runs`, scanning only the time range they cover."""
        target_runs = materialize(
            runs,
            first=F.expr("unix_micros(min(started_at))"),
            last=F.expr(
                "if(bool_or(ended_at IS NULL), NULL, unix_micros(max(ended_at)))"
            ),
        )
        if target_runs.size:
            latency, retention = run_concurrently(
                self.spark,
                lambda: self._latency(target_runs),
                lambda: compute_slot_retention(target_runs.rows, self._read_polls()),
            )
            results = target_runs.rows.join(latency, "run_id", "left").join(
                retention, "run_id", "left"
            )
            self._results.merge(
                results.withColumn("events", F.expr("coalesce(row_count, 0)"))
            )

    def _latency(self, runs: Materialized) -> DataFrame:
        events_in_range = self._recorded.read(
            where=_in_time_range(runs.metrics["first"], runs.metrics["last"])
        )
        events = lookup_join(
            events_in_range,
            runs.rows.select("run_id"),
            ["run_id"],
            "id",
            table_size=runs.size,
        )
        latencies = materialize(events.select("run_id", "latency_ms"))
        percentiles = {"median_ms": 0.5, "p95_ms": 0.95}
        return exact_percentiles(
            latencies.rows, ["run_id"], "latency_ms", percentiles, latencies.size
        )


def _get_earliest_micros(df: DataFrame, timestamp_col: str) -> int | None:
    return df.agg(F.unix_micros(F.min(timestamp_col))).first()[0]


def _in_time_range(start: int, end: int | None) -> Column:
    return (
        F.col("micros") >= start if end is None else F.col("micros").between(start, end)
    )


def _raise_on_invalid_run(validation_results: DataFrame) -> None:
    if invalid_run := validation_results.filter("problem IS NOT NULL").first():
        raise ValueError(f"run {invalid_run.run_id!r} {invalid_run.problem}")
