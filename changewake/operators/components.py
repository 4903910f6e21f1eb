"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges into partitions of bounded size, and every task contracts
each of its local components into a single node. Nodes that appear in several partitions link their
local components, and these links form the smaller graph for the next iteration. A local component
is labelled by its node with the smallest hash, so even a long chain shrinks by a constant factor
per iteration.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.operators.skew import lookup_join
from changewake.settings import EDGES_PER_TASK, MIN_CHUNK_ROWS, get_shuffle_task_count
from changewake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges between bigint nodes `a` and `b`.

    A component's ID is the ID of one of its nodes.
    """
    spark = edges.sparkSession
    graph = materialize(edges.select("a", "b"))
    edges, edge_count = graph.rows, graph.size
    parallelism = min(
        get_shuffle_task_count(spark), edge_count // MIN_CHUNK_ROWS.get(spark)
    )

    levels = []
    while edge_count:
        num_partitions = max(
            math.ceil(edge_count / EDGES_PER_TASK.get(spark)),
            1 if levels else parallelism,
        )
        level = materialize(
            _contract_edges(edges, num_partitions, seed=len(levels)),
            ties=F.expr("sum(size(pieces) - 1)"),
        )
        levels.append(level)
        contracted_edges = level.rows.selectExpr(
            "component AS a", "explode(pieces) AS b"
        )
        edges = contracted_edges.filter("a != b").distinct()
        edge_count = level.metrics["ties"]
    if not levels:
        return edges.selectExpr("a AS node", "b AS component")

    resolved = levels.pop()
    while levels:
        component_map = resolved.rows.selectExpr(
            "node AS component", "component AS merged"
        )
        joined = lookup_join(
            levels.pop().rows,
            component_map,
            ["component"],
            "node",
            "left",
            table_size=resolved.size,
        )
        nodes = joined.selectExpr("node", "coalesce(merged, component) AS component")
        if not levels:
            return nodes
        resolved = materialize(nodes)
    return resolved.rows.select("node", "component")


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return each node's local components (`pieces`) and its assigned `component`.

    A node belongs to at most one local component per partition.
    """
    ranked = edges.repartitionByRange(num_partitions, "a", "b").selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
    )
    return (
        ranked.mapInArrow(_make_local_component_finder(), "node bigint, piece bigint")
        .groupBy("node")
        .agg(
            F.expr(f"min_by(piece, xxhash64(piece, {seed})) AS component"),
            F.expr("collect_set(piece) AS pieces"),
        )
        .coalesce(num_partitions)
    )


def _make_local_component_finder() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    # Nested functions are pickled by value, so executors don't need this package installed.
    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_idx, inverse = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.r_[a_rank, b_rank][first_idx], kind="stable")
        nodes = nodes[rank_order]
        a, b = np.split(np.argsort(rank_order)[inverse], 2)

        parent = np.arange(len(nodes))
        while len(a):
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[a] != parent[b]
            a = parent[a[roots_differ]]
            b = parent[b[roots_differ]]
        yield pa.record_batch({"node": nodes, "piece": nodes[parent]})

    return find_local_components
