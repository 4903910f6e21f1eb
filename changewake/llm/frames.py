"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewake.operators.folds import sum_before
from changewake.operators.skew import HotKeySplit, fits_broadcast
from changewake.storage.scratch import Materialized, materialize

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    With Spark's default, each task holds several copies of a large batch outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def broadcast_if_small(keys: Materialized) -> DataFrame:
    """Add a broadcast hint to a table of fixed-width keys if its measured size is small enough.

    Broadcasting avoids shuffling the texts on the other side. Larger tables use a shuffle join.
    """
    return F.broadcast(keys.rows) if fits_broadcast(keys.rows, keys.size) else keys.rows


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Shuffle-join `df` (`size` rows) to a lookup with unique keys, salting hot keys by `salt_by`."""
    split = HotKeySplit.measure(df, join_keys, f"xxhash64({salt_by})", size)
    return split.join(df, lookup_df, how).drop(split.chunk)


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: str
) -> DataFrame:
    """Add each SQL expression's running sum over all preceding rows; summing "1" gives a rank.

    Unlike an unpartitioned window, this distributes a large table across many tasks.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn("_at", F.monotonically_increasing_id())
    )
    split = HotKeySplit.measure(ordered.rows, [], "_at", ordered.size)
    folds = {name: sum_before(expr) for name, expr in exprs.items()}
    return split.scan(ordered.rows, **folds).drop(split.chunk, "_at")


def storage_order_key(df: DataFrame) -> Column:
    """Return a sort key that restores the order in which rows were written to their files.

    Spark reads the largest files first. If `df` is not backed by a single table, the key preserves
    its current order.
    """
    row_id = F.monotonically_increasing_id()
    file_order_key = F.struct(
        # File numbers are only padded to five digits, so longer names must sort later.
        F.length(F.input_file_name()).alias("name_length"),
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        row_id.alias("row"),
    )
    try:
        df.select(file_order_key)
    except AnalysisException:
        return row_id
    return file_order_key


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each `doc_id`. All rows with a null id are kept.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(counts.filter("count > 1").select("doc_id"))
    if not duplicate_ids.size:
        return docs
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = (
        rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.expr("max_by(row, struct(row.text, to_json(row))) AS row"))
    )
    return (
        rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
        .union(deduped)
        .select("row.*")
    )
