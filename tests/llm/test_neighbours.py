from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from changewake.llm import queries
from changewake.llm.arrays import to_matrix
from changewake.llm.neighbours import (
    IndexConfig,
    InvertedIndex,
    find_nearest_neighbours,
)
from tests.llm.corpora import frame, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(rows: list, vectors: np.ndarray, query_stride: int, k: int) -> float:
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    vectors = vectors.astype(float)
    matches_by_query = defaultdict(list)
    hits = 0
    for row in sorted(rows):
        matches_by_query[row.query_id].append(row)
    assert list(matches_by_query) == list(range(0, len(vectors), query_stride))
    for query_id, matches in matches_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ids = [match.vec_id for match in matches]
        assert [match["rank"] for match in matches] == list(range(1, k + 1))
        expected_scores = np.sort(scores[ids])[::-1]
        assert [match.score for match in matches] == pytest.approx(
            expected_scores, 1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return hits / (k * len(matches_by_query))


def test_inverted_index_computes_spearman_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:4] for _ in range(50)])
    ranks = np.full((50, 12), 4)
    np.put_along_axis(ranks, permutations, np.arange(4), axis=1)
    distances = InvertedIndex(permutations, 12).footrules(permutations[0])
    assert (distances == np.abs(ranks - ranks[0]).sum(axis=1)).all()


@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_recall_across_multiple_segments_and_blocks(spark, length_spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, length_spread, (6000, 1))
    vectors = vectors.astype(np.float32)
    vectors_df = frame(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    config = IndexConfig(segment_rows=2000, block_queries=40)
    neighbours = find_nearest_neighbours(
        vectors_df, F.col("vec_id") % 100 == 0, 20, config
    ).collect()
    assert compute_recall(neighbours, vectors, 100, 20) >= 0.9


def test_query_recall(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    neighbours = queries.embedding_neighbours(spark, medium_dir).collect()
    assert compute_recall(neighbours, to_matrix(table["embedding"]), 20, 20) >= 0.9


def test_deduplicates_ids_and_skips_invalid_rows(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 1]),
        (4, [-1, 0]),
        (4, [-3, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [1, 1, 1],
    ]
    rows += [
        (None, [9, 9]),
        *((10 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA))
    neighbours_df = find_nearest_neighbours(vectors_df, F.col("vec_id") % 10 == 0, 20)
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(
            frame(spark, rows, VECTORS_SCHEMA), F.lit(True), 5
        ).collect()
        == []
    )
