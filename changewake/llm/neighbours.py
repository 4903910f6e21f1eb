"""Approximate maximum inner product search with a permutation index.

Each vector is represented by an ordered list of its nearest pivots and added to each pivot's
posting list with that pivot's rank (Amato and Savino, 2008). A query scans the posting lists of its
own nearest pivots, which yields the Spearman footrule distance to every vector that shares a pivot.
The closest candidates are reranked using the original vectors.

The index is split into segments of bounded size, and the queries into blocks. Each task searches
one segment for one block, so skew from hot pivots or duplicate vectors cannot overload it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.llm.arrays import RaggedArray, to_lists, to_matrix
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import Materialized, materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROWS_PER_MATMUL = 1024
_VALID_VECTOR_PREDICATE = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and searching the index.

    Each vector is indexed under its `prefix` nearest pivots, out of `pivots` sampled from the
    distinct vectors. A top-k query reranks `reranked_share` of all rows, with a minimum of
    `reranked_roots * sqrt(k * rows)` to preserve recall on small tables. The defaults target
    unclustered vectors, the hardest case; clustered vectors can use lower values.
    """

    pivots: int = 1024
    prefix: int = 96
    reranked_share: float = 0.05
    reranked_roots: float = 2.5
    segment_rows: int = 8192
    block_queries: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class PermutationIndex:
    """An index of L2-normalized `pivots` and `entries` (vectors with their pivot `permutation`)."""

    pivots: np.ndarray
    entries: Materialized
    effort: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig()
    ) -> PermutationIndex:
        """Index every `embedding` by its `vec_id`; other columns are ignored.

        Skips rows with a null id, and vectors that are null or zero, contain a null or non-finite
        value, or do not have the most common dimension. The input may be empty.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        (dimensions,) = valid_vectors.agg(
            F.mode(F.size("embedding"), deterministic=True)
        ).first()
        sample = (
            valid_vectors.filter(F.size("embedding") == dimensions)
            .select("embedding")
            .distinct()
            .orderBy(F.xxhash64("embedding", F.lit(config.seed)))
            .limit(config.pivots)
        )
        pivots = _l2_normalize(
            np.array([row.embedding for row in sample.collect()] or [[1.0]])
        )
        return cls(pivots, _with_permutations(vectors, pivots, config), config)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` matches per query: `query_id`, `rank`, `vec_id` and exact `score`.

        Queries use the same schema and validation as indexed rows, and never match their own id.
        Ties are broken by the smaller id. Duplicate ids on either side appear once, with their best
        score.
        """
        config, pivots = self.effort, self.pivots
        encoded_queries = _with_permutations(queries, pivots, config)
        index_size = self.entries.size
        num_segments = max(1, math.ceil(index_size / config.segment_rows))
        num_blocks = max(1, math.ceil(encoded_queries.size / config.block_queries))
        rerank_count = max(
            config.reranked_share * index_size,
            config.reranked_roots * math.sqrt(k * index_size),
        )
        rerank_per_segment = max(k, math.ceil(rerank_count / num_segments))
        cosine_lookup = _estimate_cosine_by_footrule(pivots, config)

        def search_segment(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_segment(
                entries, query_block, cosine_lookup, len(pivots), rerank_per_segment, k
            )

        num_partitions = max(
            get_shuffle_task_count(queries.sparkSession),
            min(num_segments * num_blocks, 100_000),
        )

        def group_by_tile(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ):
            bucketed = df.withColumn(
                bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
            )
            return replicated.repartition(num_partitions, "segment", "block").groupBy(
                "segment", "block"
            )

        entry_groups = group_by_tile(
            self.entries.rows, "segment", num_segments, "block", num_blocks
        )
        query_groups = group_by_tile(
            encoded_queries.rows, "block", num_blocks, "segment", num_segments
        )
        matches = entry_groups.cogroup(query_groups).applyInArrow(
            search_segment, _MATCH_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def find_nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Index `vectors` and return the top `k` neighbours of each row that satisfies `is_query`."""
    return PermutationIndex.build(vectors, config).search(vectors.filter(is_query), k)


class InvertedIndex:
    """Posting lists mapping each pivot to the rows that contain it and its rank in each row."""

    def __init__(self, permutations: np.ndarray, num_pivots: int):
        self._size, self._prefix = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable")
        lengths = np.bincount(permutations.ravel(), minlength=num_pivots)
        rows, ranks = np.divmod(postings, self._prefix)
        self._rows = list(RaggedArray.from_sizes(rows, lengths))
        self._leads = list(
            RaggedArray.from_sizes((self._prefix - ranks).astype(np.int32), lengths)
        )

    def footrules(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance to each row, ranking missing pivots just past the prefix."""
        # Each shared pivot reduces the distance by 2 * (prefix length - the larger of its ranks).
        reduction = np.zeros(self._size, np.int32)
        for rank, pivot in enumerate(permutation.tolist()):
            np.add.at(
                reduction,
                self._rows[pivot],
                np.minimum(self._leads[pivot], self._prefix - rank),
            )
        return self._prefix * (self._prefix + 1) - 2 * reduction


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _VALID_VECTOR_PREDICATE
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_permutations(
    vectors: np.ndarray, pivots: np.ndarray, config: IndexConfig
) -> np.ndarray:
    chunks = np.array_split(vectors, math.ceil(len(vectors) / _ROWS_PER_MATMUL))
    pivot_orders = (np.argsort(-(chunk @ pivots.T), axis=1) for chunk in chunks)
    return np.vstack(
        [order[:, : config.prefix].astype(np.int32) for order in pivot_orders]
    )


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, config: IndexConfig
) -> Materialized:
    @F.arrow_udf("array<int>")
    def permutation_udf(embeddings: pa.Array) -> pa.Array:
        return to_lists(_compute_permutations(to_matrix(embeddings), pivots, config))

    valid_vectors = (
        _filter_valid_vectors(vectors)
        .filter(F.size("embedding") == pivots.shape[1])
        .distinct()
    )
    return materialize(
        valid_vectors.withColumn("permutation", permutation_udf("embedding"))
    )


def _estimate_cosine_by_footrule(pivots: np.ndarray, config: IndexConfig) -> np.ndarray:
    """Estimate the cosine similarity for each footrule distance by quantile matching on the pivots.

    Permutations only capture direction. Multiplying this estimate by a vector's norm approximates
    its inner product; for vectors of equal norm, the ranking matches the footrule ranking.
    """
    permutations = _compute_permutations(pivots, pivots, config)
    index = InvertedIndex(permutations, len(pivots))
    prefix_length = permutations.shape[1]
    sample = slice(_ROWS_PER_MATMUL // 4)
    distances = np.sort(
        [index.footrules(row) for row in permutations[sample]], axis=None
    )
    cosines = np.sort(pivots[sample] @ pivots.T, axis=None)[::-1]
    unique_distances, starts, counts = np.unique(
        distances, return_index=True, return_counts=True
    )
    mean_cosines = np.add.reduceat(cosines, starts) / counts
    return np.interp(
        np.arange(prefix_length * (prefix_length + 1) + 1),
        unique_distances,
        mean_cosines,
    )


def _search_segment(
    entries: pa.Table,
    query_block: pa.Table,
    cosine_lookup: np.ndarray,
    num_pivots: int,
    rerank_count: int,
    k: int,
) -> pa.Table:
    matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if entries and query_block:
        ids = entries["vec_id"].to_numpy()
        vectors = to_matrix(entries["embedding"]).astype(float)
        index = InvertedIndex(to_matrix(entries["permutation"]), num_pivots)
        norms = np.linalg.norm(vectors, axis=1)
        cutoff = max(0, len(ids) - rerank_count)
        query_matrices = (
            to_matrix(query_block[column]) for column in ("embedding", "permutation")
        )
        for query_id, query, permutation in zip(
            query_block["vec_id"].to_numpy(), *query_matrices
        ):
            not_self = ids != query_id
            approx_scores = np.where(
                not_self, norms * cosine_lookup[index.footrules(permutation)], -np.inf
            )
            candidates = np.flatnonzero(
                not_self
                & (approx_scores >= np.partition(approx_scores, cutoff)[cutoff])
            )
            scores = (vectors[candidates] * query).sum(axis=1)
            order = np.lexsort((ids[candidates], -scores))
            top_k = order[
                np.sort(np.unique(ids[candidates][order], return_index=True)[1])[:k]
            ]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates][top_k], scores[top_k])
            )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, ["query_id", "vec_id", "score"])
