"""Near-duplicate clustering with fast similarity sketches, LSH banding and exact verification.

Buckets are never truncated or expanded into all pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Every bucket member is verified against the bucket's leader. This takes linear time and resolves
   every bucket whose members end up in one connected component, regardless of its size.
3. In unresolved buckets, a document can gain an edge only if enough of its shingles occur in other
   components. This exact filter prunes documents that only share a line or a passage.
4. The remaining candidates are compared in tiles of bounded size, which emit only edges that merge
   components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.llm.arrays import (
    RaggedArray,
    build_shingle_sets,
    split_batches,
    to_lists,
    hash_words,
)
from changewake.llm.frames import (
    deduplicate_by_doc_id,
    salted_join,
    broadcast_if_small,
    use_small_arrow_batches,
)
from changewake.llm.sketching import compute_band_keys, compute_similarity_sketches
from changewake.operators.components import connected_components
from changewake.operators.skew import lookup_join
from changewake.storage.scratch import Materialized, materialize

_SHINGLES_PER_MATMUL = 2048
_SHINGLES_PER_TASK = 4_000_000

Materializer = Callable[[DataFrame], Materialized]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH banding and tile sizes for near-duplicate detection.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. With the default bands, LSH misses a pair at exactly 75% about
    5 times in a million, and a pair at 85% less than once in ten billion. `tile_documents` and
    `tile_shingles` size one side of a tile and do not affect which candidates are verified.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    tile_documents: int = 512
    tile_shingles: int = 1_000_000

    def links(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the cluster) and `kept`.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    Texts are never truncated. A text that is null or has no words matches nothing. Rows are
    deduplicated by id, keeping the greatest text, and rows with a null id are dropped. Other
    columns are ignored, and empty input gives an empty result.
    """
    return _cluster_documents(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), config
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` cluster, plus all rows with a null id."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = materialize(
        _cluster_documents(docs, config).filter("NOT kept").select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the `find_near_duplicates` result for `docs` that are already deduplicated by id."""
    use_small_arrow_batches(docs.sparkSession)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches = materialize(
        _compute_sketches(texts, config), shingles=F.sum("n_shingles")
    )
    materializer = _create_materializer(sketches)
    representatives = materializer(
        sketches.rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    )
    members = _find_shared_bucket_members(representatives, config, materializer).rows
    candidate_ids = materializer(members.select("doc_id").distinct())
    shingle_sets = materialize(
        _compute_shingles(
            texts.join(broadcast_if_small(candidate_ids), "doc_id"), config
        )
    ).rows

    leader_edges = _link_to_bucket_leaders(
        members, shingle_sets, config, materializer
    ).rows
    components = materializer(_find_components(leader_edges))
    link_candidates = _find_link_candidates(
        members, shingle_sets, components, config, materializer
    )
    if link_candidates.size:
        tile_edges = _verify_candidates_in_tiles(
            link_candidates.rows, shingle_sets, config, materializer
        )
        if tile_edges.size:
            components = materializer(
                _find_components(leader_edges.union(tile_edges.rows))
            )

    component_ids = materializer(
        components.rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    assignments = _with_component(
        representatives.rows.select("digest", "doc_id"), components
    )
    labeled = lookup_join(
        assignments,
        component_ids.rows,
        ["component"],
        "doc_id",
        "left",
        table_size=component_ids.size,
    )
    clusters = labeled.selectExpr(
        "digest", "coalesce(component_id, doc_id) AS class_id"
    )
    doc_digests = sketches.rows.drop("buckets")
    return salted_join(
        doc_digests, clusters, ["digest"], "doc_id", "left", sketches.size
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(class_id, doc_id) AS component_id",
        "doc_id = coalesce(class_id, doc_id) AS kept",
    )


def _create_materializer(sketches: Materialized) -> Materializer:
    """Create a materializer that coalesces by corpus size to avoid excess tasks and small files."""
    parallelism = sketches.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, (sketches.metrics["shingles"] or 0) // _SHINGLES_PER_TASK
    )
    return lambda df: materialize(df.coalesce(num_partitions))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                hash_words(batch["text"]), config.shingle_words
            )
            sketches = compute_similarity_sketches(
                shingle_sets, config.bands * config.band_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_lists(compute_band_keys(sketches, config.bands)),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _compute_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                hash_words(batch["text"]), config.shingle_words
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_sets.to_arrow()}
            )

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _find_shared_bucket_members(
    representatives: Materialized, config: SimilarityConfig, materializer: Materializer
) -> Materialized:
    """Return each `doc_id` in a `bucket` with multiple `members`, and its `leader` (minimum id)."""
    memberships = representatives.rows.selectExpr(
        "doc_id", "explode(buckets) AS bucket"
    )
    buckets = memberships.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = materializer(buckets.filter("members > 1")).rows
    num_memberships = representatives.size * config.bands
    return materializer(
        salted_join(
            memberships, shared_buckets, ["bucket"], "doc_id", size=num_memberships
        )
    )


def _link_to_bucket_leaders(
    members: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
) -> Materialized:
    pairs = materializer(
        members.filter("doc_id != leader").select("doc_id", "leader").distinct()
    )
    leaders = shingle_sets.selectExpr("doc_id AS leader", "shingles AS leader_shingles")
    joined = salted_join(pairs.rows, leaders, ["leader"], "doc_id", size=pairs.size)
    set_columns = (
        F.array_intersect("shingles", "leader_shingles"),
        "shingles",
        "leader_shingles",
    )
    is_match = config.links(*(F.size(column).cast("bigint") for column in set_columns))
    return materializer(
        joined.join(shingle_sets, "doc_id")
        .filter(is_match)
        .selectExpr("doc_id AS a", "leader AS b")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _with_component(df: DataFrame, components: Materialized) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_link_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: Materialized,
    config: SimilarityConfig,
    materializer: Materializer,
) -> Materialized:
    """Return documents that could still merge components, with one row per document and `pool`.

    A pool groups the unresolved buckets that have the same minimum component, so that documents
    colliding in many bands are not compared once per band.
    """
    assignments = _with_component(members.filter("members > 2"), components)
    component_ranges = assignments.groupBy("bucket").agg(
        F.min("component").alias("pool"), F.max("component").alias("last")
    )
    unresolved = materializer(component_ranges.filter("pool != last").drop("last"))
    doc_pools = materializer(
        lookup_join(
            assignments,
            unresolved.rows,
            ["bucket"],
            "doc_id",
            table_size=unresolved.size,
        )
        .groupBy("doc_id", "component")
        .agg(F.collect_set("pool").alias("pools"))
    )
    if not doc_pools.size:
        return doc_pools

    occurrences = shingle_sets.join(broadcast_if_small(doc_pools), "doc_id").selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) n_shingles",
        "explode(shingles) AS shingle",
    )
    shared_shingles = materializer(
        occurrences.groupBy("shingle")
        .agg(F.expr("min(component) != max(component) AS crosses"))
        .filter("crosses")
    )
    candidates = (
        lookup_join(
            occurrences,
            shared_shingles.rows,
            ["shingle"],
            "doc_id",
            table_size=shared_shingles.size,
        )
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(f"100 * count >= {config.percent} * n_shingles")
    )
    return materializer(
        candidates.join(broadcast_if_small(doc_pools), "doc_id").selectExpr(
            "explode(pools) AS pool", "doc_id", "component", "n_shingles"
        )
    )


def _verify_candidates_in_tiles(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
) -> Materialized:
    """Hash-partition each pool into blocks and verify each pair of blocks as one tile.

    The pool's largest component gets dedicated blocks, numbered last, which do not need to be
    compared with each other.
    """
    load_sql = (
        f"greatest(1 / {config.tile_documents}, n_shingles / {config.tile_shingles})"
    )
    layouts = materializer(
        candidates.groupBy("pool", "component")
        .agg(F.expr(f"sum({load_sql}) AS load"))
        .groupBy("pool")
        .agg(
            F.expr("max_by(component, load) AS largest"),
            F.expr("ceil(max(load)) AS own_blocks"),
            F.expr("ceil(sum(load) - max(load)) AS mixed_blocks"),
        )
        .filter("mixed_blocks > 0")
    )
    block_sql = """if(component = largest,
        mixed_blocks + pmod(xxhash64(doc_id), own_blocks), pmod(xxhash64(doc_id), mixed_blocks))"""
    paired_blocks_sql = (
        "sequence(0, mixed_blocks + if(component = largest, 0, own_blocks) - 1)"
    )
    tiles = (
        lookup_join(
            candidates, layouts.rows, ["pool"], "doc_id", table_size=layouts.size
        )
        .join(shingle_sets, "doc_id")
        .selectExpr(
            "pool",
            "component",
            "shingles",
            f"{block_sql} AS block",
            f"explode({paired_blocks_sql}) AS partner",
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = RaggedArray.from_arrow(tile["shingles"])
        components = tile["component"].to_numpy()
        blocks = tile["block"].to_numpy()
        left_rows, right_rows = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        left = shingles.take(left_rows)
        right = shingles.take(right_rows)
        adjacency = config.links(
            _compute_intersection_sizes(left, right), left.sizes[:, None], right.sizes
        )
        return _build_spanning_forest(
            adjacency, components[left_rows], components[right_rows]
        )

    return materializer(
        tiles.groupBy("pool", "low", "high").applyInArrow(
            verify_tile, "a bigint, b bigint"
        )
    )


def _compute_intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute exact pairwise set intersection sizes by multiplying incidence matrices."""
    shared_values = np.intersect1d(left.values, right.values)

    def iter_incidence_matrices(sets: RaggedArray) -> Iterator[np.ndarray]:
        indices = np.flatnonzero(np.isin(sets.values, shared_values))
        indices = indices[np.argsort(sets.values[indices])]
        rows = sets.owners[indices]
        columns = np.searchsorted(shared_values, sets.values[indices])
        for start in range(0, len(shared_values), _SHINGLES_PER_MATMUL):
            width = min(_SHINGLES_PER_MATMUL, len(shared_values) - start)
            chunk = slice(*np.searchsorted(columns, [start, start + width]))
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[rows[chunk], columns[chunk] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(left), iter_incidence_matrices(right)
    ):
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes


def _build_spanning_forest(
    adjacency: np.ndarray, left_labels: np.ndarray, right_labels: np.ndarray
) -> pa.Table:
    """Build a spanning forest of the edges between a tile's row and column components."""
    labels = np.r_[left_labels, right_labels]
    src, dst = [], []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbours = np.setdiff1d(
            labels[len(left_labels) :][adjacency[row]], labels[row]
        )
        src += neighbours.tolist()
        dst += [labels[row]] * len(neighbours)
        labels[np.isin(labels, neighbours)] = labels[row]
    return pa.table({"a": pa.array(src, pa.int64()), "b": pa.array(dst, pa.int64())})
