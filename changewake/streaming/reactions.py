"""Run continuous queries over a live change stream and route their results to sinks."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict
from datetime import datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changewake.changelog.continuous import ContinuousQuery
from changewake.changelog.log import order_changes
from changewake.concurrency import run_concurrently
from changewake.model import SNAPSHOT_SEQ
from changewake.sources.schemas import ORDER_VALUES_DDL
from changewake.storage.scratch import materialize
from changewake.storage.tables import KeyedTable, Table
from changewake.streaming import matching
from changewake.streaming.feeds import Feed, Source
from changewake.streaming.late import LateRows
from changewake.streaming.matching import QueryVersion
from changewake.streaming.registry import QueryRegistry
from changewake.streaming.runner import start_stream
from changewake.streaming.sinks import Sinks

_CHANGES_SCHEMA = (
    f"id bigint, seq bigint, op string, commit_ts timestamp, {ORDER_VALUES_DDL}"
)
_MEMBERS_SCHEMA = f"id bigint, seq bigint, held array<{matching.ENTRY_TYPE}>"
_RESULT_CHANGES_SCHEMA = (
    "query_id string, version int, seq bigint, commit_ts timestamp, change string, reason string, "
    f"endpoint string, id bigint, {matching.RESULT_VALUES_DDL}, result string"
)
# Placeholder used when no queries are registered, so each order's stored `seq` still advances.
_MATCH_NOTHING = QueryVersion(ContinuousQuery("", statuses=()))


def query_from_settings(settings: dict[str, Any]) -> ContinuousQuery:
    """Deserialize a query from its JSON settings. Only `query_id` is required."""
    parsers = {
        "min_amount": lambda amount: Decimal(str(amount)),
        "statuses": tuple,
        "returns": tuple,
        "registered_at": datetime.fromisoformat,
    }
    fields = {name: value for name, value in settings.items() if value is not None}
    return ContinuousQuery(
        **{name: parsers.get(name, str)(value) for name, value in fields.items()}
    )


class QueryService:
    """Incrementally maintains the results of all registered queries from one change log stream.

    All state is stored under `path`: the registry, the checkpoint, each query's result rows, the
    `moves` table of all result changes, and the `sinks` for the endpoints and for the queries in
    `logged`. Each batch reads only the stored pages of the orders that it changes.

    Pending changes are processed in `seq` order. A change that arrives after a later change to the
    same order has been processed is stored in full in `late`; duplicates are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, logged: Collection[str] = ()):
        self.spark = spark
        self.path = path
        self.moves = Table(spark, f"{path}/moves", _RESULT_CHANGES_SCHEMA)
        self.sinks = Sinks(spark, f"{path}/sinks", logged)
        self.late = LateRows(
            spark, path, _CHANGES_SCHEMA, ["seq"], "seq", "behind_later_change"
        )
        self._members = KeyedTable(
            spark, f"{path}/members", _MEMBERS_SCHEMA, ["id"], ["seq"], cluster_by="id"
        )
        self._registry = QueryRegistry(spark, f"{path}/registry")

    def register(self, query: ContinuousQuery) -> None:
        """Register a query, starting with an empty result at the next batch. Its id must be new."""
        matching.validate_expressions(self.spark, query)
        self._registry.add(**asdict(query))

    def replace(self, query: ContinuousQuery, from_seq: int | None = None) -> None:
        """Replace a registered query, effective at log position `from_seq` or the next batch.

        The new version starts empty, and the old version's rows are emitted as `withdrawn` changes.
        """
        next_version = self._versions_of(query.query_id)[-1].number + 1
        matching.validate_expressions(self.spark, query)
        start_seq = SNAPSHOT_SEQ if from_seq is None else from_seq
        self._registry.add(version=next_version, from_seq=start_seq, **asdict(query))

    def configure(self, queries: Iterable[ContinuousQuery]) -> None:
        """Register each query unless an identical definition was already registered."""
        registered = [version.query for version in self._versions()]
        for query in queries:
            if query not in registered:
                self.register(query)

    def queries(self) -> list[ContinuousQuery]:
        """Return the latest definition of each query."""
        return [
            version.query for version in self._versions() if version.until_seq is None
        ]

    def running(self) -> list[QueryVersion]:
        """Return the currently active version of each query."""
        active_by_id = {}
        for version in self._versions():
            if not self._is_withdrawn(version):
                active_by_id.setdefault(version.query.query_id, version)
        return list(active_by_id.values())

    def results(self) -> DataFrame:
        """Return the `id` and latest `seq` of every order in each `query_id`'s current result."""
        return self._held(self.running()).selectExpr(matching.QUERY_ID_SQL, "id", "seq")

    def current_rows(self, query_id: str) -> DataFrame:
        """Return a query's current result rows with all of its output columns."""
        version = self._in_force(query_id)
        return self._with_row(self._held([version]), version).select("row.*")

    def history(self, query_id: str) -> DataFrame:
        """Return the `seq`, `change` and `row` of each result change of a query's active version."""
        version = self._in_force(query_id)
        version_filter = (F.col("query_id") == query_id) & (
            F.col("version") == version.number
        )
        result_changes = self._with_row(
            self.moves.read().filter(version_filter), version
        )
        return result_changes.select("seq", "change", "row")

    def start(self, log: Source, interval: str | None = None) -> StreamingQuery:
        changes = Feed.of(log).in_order("seq").transform(order_changes)
        return start_stream(changes, self._handle, f"{self.path}/position", interval)

    def _handle(self, changes: DataFrame, tag: str) -> None:
        # The stream has its own session, and one query's arithmetic error must not fail the others.
        matching.disable_ansi_mode(changes.sparkSession)
        extent, state = run_concurrently(
            self.spark,
            lambda: matching.get_batch_extent(changes),
            lambda: self._members.read(without=tag, matching=changes.select("id")),
        )
        if not extent.size:
            return
        versions = _to_query_versions(self._registry.for_batch(tag))
        self._withdraw(versions, extent.first_seq)
        active = [
            version for version in versions if not version.has_ended(extent.first_seq)
        ]
        matched = materialize(
            matching.match_changes(changes, extent, active or [_MATCH_NOTHING], state),
            stale=F.count_if("stale"),
        )
        new_changes = matched.rows.filter("NOT stale")
        result_changes = matching.get_result_changes(new_changes)
        endpoints = {version.query.endpoint for version in active} - {None}
        run_concurrently(
            self.spark,
            lambda: self.moves.append(result_changes, tag),
            lambda: self._members.merge(new_changes.filter("held IS NOT NULL"), tag),
            lambda: self.sinks.send(result_changes, endpoints, tag),
            lambda: self.late.record(matched, tag),
        )
        self._withdraw(active, extent.last_seq)

    def _withdraw(self, versions: Sequence[QueryVersion], seq: int) -> None:
        """Idempotently emit `withdrawn` changes for the rows of versions that ended by `seq`."""
        for version in versions:
            if version.has_ended(seq) and not self._is_withdrawn(version):
                withdrawals = self._held([version]).selectExpr(
                    "*",
                    matching.QUERY_ID_SQL,
                    matching.VERSION_SQL,
                    "'withdrawn' AS change",
                    "'replaced' AS reason",
                    "timestamp(NULL) AS commit_ts",
                )
                self.moves.append(withdrawals, _withdrawal_tag(version))

    def _is_withdrawn(self, version: QueryVersion) -> bool:
        return version.until_seq is not None and self.moves.has(
            _withdrawal_tag(version)
        )

    def _versions(self) -> list[QueryVersion]:
        return _to_query_versions(self._registry.definitions())

    def _versions_of(self, query_id: str) -> list[QueryVersion]:
        versions = [
            version
            for version in self._versions()
            if version.query.query_id == query_id
        ]
        if not versions:
            raise ValueError(f"there is no query {query_id!r}")
        return versions

    def _in_force(self, query_id: str) -> QueryVersion:
        return next(v for v in self._versions_of(query_id) if not self._is_withdrawn(v))

    def _held(self, versions: Sequence[QueryVersion]) -> DataFrame:
        entries = self._members.read().selectExpr("id", "inline(held)")
        return entries.filter(
            F.col("query").isin([version.key for version in versions])
        )

    def _with_row(self, entries: DataFrame, version: QueryVersion) -> DataFrame:
        if not version.query.returns:
            return entries.withColumn("row", F.expr(version.query.row_sql))
        schema = matching.get_result_schema(self.spark, version.query)
        return entries.withColumn(
            "row", F.from_json("result", schema, matching.JSON_OPTIONS)
        )


def _to_query_versions(definitions: Sequence[dict[str, Any]]) -> list[QueryVersion]:
    """Convert registry definitions to versions, each ending at its successors' lowest `from_seq`."""
    versions, end_seqs = [], {}
    for settings in reversed(definitions):
        version_number = settings.pop("version")
        from_seq = settings.pop("from_seq", None)
        query = query_from_settings(settings)
        versions.append(
            QueryVersion(query, version_number, from_seq, end_seqs.get(query.query_id))
        )
        if from_seq is not None:
            end_seqs[query.query_id] = min(
                from_seq, end_seqs.get(query.query_id, from_seq)
            )
    return versions[::-1]


def _withdrawal_tag(version: QueryVersion) -> str:
    return f"withdrawn {version.query.query_id} {version.number}"
