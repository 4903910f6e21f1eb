"""Skew-safe exact deduplication using only DataFrame functions.

Texts with a unique digest have no duplicates and are not shuffled. The rest are aggregated in three
stages, each keyed by both the digest and the full text, so that a hash collision can never merge
different texts:

1. each task aggregates its own duplicates (the partial aggregate before the shuffle);
2. the partial results are merged per salt, which spreads a hot key across many reducers;
3. the per-salt results, at most one row per salt, are merged to select the row to keep.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.llm.frames import broadcast_if_small
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import materialize

_SALTED_DIGEST_KEY = ["text_sha256", "salt"]
_SALTED_TEXT_KEY = [*_SALTED_DIGEST_KEY, "content"]
_TEXT_KEY = ["text_sha256", "content"]


def exact_duplicates(docs: DataFrame, content: Column | str = "text") -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Rows are duplicates if their `content`, which may be a normalising expression, is identical. The
    largest `doc_id` in each group is kept, with null ids ranked lowest. Null content is treated as
    empty, and texts are compared in full regardless of length. Repeated rows each count towards
    `group_size`, and exactly one row per group is marked `kept`. Other columns are ignored, and
    empty input produces an empty result.
    """
    keyed_df = _with_dedup_keys(docs, content).drop("row")
    digests = materialize(keyed_df.drop("content")).rows
    duplicate_digests = _find_duplicate_digests(digests)
    unique_df = digests.join(
        duplicate_digests, _SALTED_DIGEST_KEY, "left_anti"
    ).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )

    candidates_df = keyed_df.join(duplicate_digests, _SALTED_DIGEST_KEY, "left_semi")
    salt_stats = candidates_df.groupBy(*_SALTED_TEXT_KEY).agg(
        F.max("doc_id").alias("salt_winner"), F.count("*").alias("salt_size")
    )
    text_window = Window.partitionBy(*_TEXT_KEY)
    group_stats = salt_stats.select(
        *_SALTED_TEXT_KEY,
        F.max("salt_winner").over(text_window).alias("keep_id"),
        F.sum("salt_size").over(text_window).alias("group_size"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_SALTED_TEXT_KEY).orderBy(F.desc("doc_id"))
    )
    duplicates_df = candidates_df.join(group_stats, _SALTED_TEXT_KEY).withColumn(
        "kept", F.expr("doc_id <=> keep_id") & (row_number == 1)
    )
    return unique_df.union(duplicates_df.select(*unique_df.columns))


def drop_exact_duplicates(docs: DataFrame, content: Column | str = "text") -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, preserving all columns regardless of name."""
    keyed_df = _with_dedup_keys(docs, content)
    duplicate_digests = _find_duplicate_digests(keyed_df)
    max_id_row = F.expr("max_by(row, struct(row.doc_id)) AS row")
    deduplicated_df = (
        keyed_df.join(duplicate_digests, _SALTED_DIGEST_KEY, "left_semi")
        .groupBy(*_SALTED_TEXT_KEY)
        .agg(max_id_row)
        .groupBy(*_TEXT_KEY)
        .agg(max_id_row)
    )
    unique_df = keyed_df.join(duplicate_digests, _SALTED_DIGEST_KEY, "left_anti")
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)


def _with_dedup_keys(docs: DataFrame, content: Column | str) -> DataFrame:
    content = F.coalesce(content, F.lit(""))
    # The salt depends only on the row, so a retried task partitions its rows the same way.
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(get_shuffle_task_count(docs.sparkSession))
    )
    return docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        content.alias("content"),
        _digest(content).alias("text_sha256"),
        salt.alias("salt"),
    )


def _find_duplicate_digests(rows: DataFrame) -> DataFrame:
    """Return the distinct (digest, salt) pairs for digests that occur more than once."""
    counts = rows.groupBy(*_SALTED_DIGEST_KEY).count()
    totals = counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("text_sha256"))
    )
    return broadcast_if_small(
        materialize(totals.filter("total > 1").select(*_SALTED_DIGEST_KEY))
    )
