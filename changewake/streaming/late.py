"""Record late-arriving rows for jobs that require in-order processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changewake.operators.ranges import build_range_filter
from changewake.storage.scratch import Materialized
from changewake.storage.tables import Table


class LateRows:
    """Stores each row that arrived too late to process, once and in full, with a `reason`.

    The `key_columns` of every received row are stored, clustered by the bigint expression `order`.
    They distinguish late rows from harmless duplicates, and are read only when a batch has either.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_columns: Sequence[str],
        order: str,
        reason: str,
    ):
        self._identity = list(key_columns)
        self._order = order
        self._reason = reason
        self._late = Table(spark, f"{path}/late", f"{schema}, reason string")
        key_schema = StructType([self._late.schema[name] for name in key_columns]).add(
            "place", "long"
        )
        self._received = Table(
            spark, f"{path}/received", key_schema, cluster_by="place"
        )

    def read(self) -> DataFrame:
        return self._late.read()

    def record(self, batch: Materialized, tag: str) -> None:
        """Record a batch's keys and any late rows.

        The batch must flag rows at or before the processed position in a `stale` column, and count
        them in a `stale` metric.
        """
        df = batch.rows.withColumn("place", F.expr(self._order))
        if batch.metrics["stale"]:
            stale = df.filter("stale")
            received = self._received.read(without=tag).filter(
                build_range_filter(stale, "place")
            )
            late = stale.join(received, self._identity, "left_anti")
            self._late.append(late.withColumn("reason", F.lit(self._reason)), tag)
        self._received.append(df, tag)
