"""Bin-pack pieces into training sequences with an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size, so each shard reflects the corpus's length
distribution; when order matters, they are range-partitioned instead. Several islands, each a
separate Spark group, evolve packings of the same shard. Between epochs, a shuffle migrates each
island's best packing to the next island in a ring topology. The best packing per shard is selected,
and the most underfilled sequences from all shards are pooled and repacked the same way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewake.llm.arrays import to_lists, to_matrix
from changewake.llm.frames import with_running_sums
from changewake.llm.genetic import Island
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import materialize

_ISLAND_SCHEMA = (
    "shard bigint, island int, place int, cost array<bigint>, packing array<int>"
)
_PLACEMENT_SCHEMA = (
    "slot bigint, length int, sequence_id bigint, offset bigint, loose boolean"
)
# Maximum fraction of a shard's pieces carried over for repacking.
_UNDERFILLED_FRACTION = 0.05


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings: shard size, islands per shard, population and iterations."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    generations: int = 20
    seed: int = 0


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    config: EvolutionConfig = EvolutionConfig(),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    No sequence exceeds `capacity`. Every row is placed exactly once, including duplicates. Other
    columns are preserved, but existing `sequence_id` and `offset` columns are overwritten. Empty
    input gives an empty result. Raises `ValueError` if a length is null or outside 1 to `capacity`.

    With `order_by`, sequence ids follow the order of those columns to within one shard. Only
    repacked pieces, at most 5%, can move further.
    """
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    if order_by:
        # A sort reads its input twice, so materialize first to avoid recomputing the pieces.
        rows = materialize(rows).rows.orderBy(
            *(F.col("row")[name] for name in order_by)
        )
    # Materialize the generated slot ids so that they stay stable when later tasks are rerun.
    indexed = materialize(
        rows.withColumn("slot", F.monotonically_increasing_id()),
        unfit=F.expr(
            f"count_if(row.length IS NULL OR row.length NOT BETWEEN 1 AND {capacity})"
        ),
        short=F.expr(f"count_if(row.length < {capacity})"),
    )
    if indexed.metrics["unfit"]:
        raise ValueError(
            f"{indexed.metrics['unfit']} pieces are not 1 to {capacity} tokens long"
        )

    lengths = indexed.rows.selectExpr("slot", "int(row.length) AS length")
    placements = lengths.filter(f"length = {capacity}").selectExpr(
        "slot", "slot AS sequence_id", "0L AS offset"
    )
    pending = lengths.filter(f"length < {capacity}")
    num_pending = indexed.metrics["short"]
    while num_pending:
        num_shards = math.ceil(num_pending / config.shard_pieces)
        sharded = (
            _shard_by_range(pending, num_pending, num_shards)
            if order_by
            else _shard_by_hash(pending, num_shards)
        )
        packed = materialize(
            _pack_shards(sharded, num_shards, capacity, config),
            loose=F.count_if("loose"),
        )
        placements = placements.union(
            packed.rows.filter("NOT loose").select(*placements.columns)
        )
        pending = packed.rows.filter("loose")
        num_pending = packed.metrics["loose"]
    return indexed.rows.join(placements, "slot").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token `ids` and piece `offsets`."""
    sorted_pieces = F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids",
        "pieces.offset AS offsets",
    )


def _shard_by_hash(pieces: DataFrame, num_shards: int) -> DataFrame:
    return pieces.withColumn(
        "shard", F.pmod(F.xxhash64("slot", F.lit(num_shards)), F.lit(num_shards))
    )


def _shard_by_range(pieces: DataFrame, num_pieces: int, num_shards: int) -> DataFrame:
    ranked = with_running_sums(pieces.select("slot", "length"), ["slot"], rank="1")
    return ranked.withColumn(
        "shard", F.expr(f"rank div {math.ceil(num_pieces / num_shards)}")
    )


def _pack_shards(
    pieces: DataFrame, num_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    shards = materialize(
        pieces.groupBy("shard")
        .agg(F.expr("sort_array(collect_list(struct(length, slot))) AS pieces"))
        .selectExpr("shard", "pieces.length AS lengths", "pieces.slot AS slots")
    ).rows
    island_inputs = shards.selectExpr(
        "shard", "lengths", f"explode(sequence(0, {config.islands - 1})) AS island"
    )
    num_partitions = min(
        get_shuffle_task_count(pieces.sparkSession), num_shards * config.islands
    )
    destinations_sql = (
        f"if(place = 0, array(island, (island + 1) % {config.islands}), array(island))"
    )

    populations = island_inputs.withColumn("packing", F.lit(None).cast("array<int>"))
    for epoch in range(config.epochs):
        islands = populations.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        evolved = islands.applyInArrow(
            _make_breed_udf(capacity, config, epoch), _ISLAND_SCHEMA
        )
        migrated = evolved.selectExpr(
            "shard", "packing", f"explode({destinations_sql}) AS island"
        )
        populations = island_inputs.unionByName(migrated, allowMissingColumns=True)

    def apply_best_packing(shard: pa.Table, elites: pa.Table) -> pa.Table:
        costs = elites["cost"].to_pylist()
        best_packing = to_matrix(elites["packing"])[costs.index(min(costs))]
        lengths = to_matrix(shard["lengths"])[0]
        slots = to_matrix(shard["slots"])[0]
        return _build_placements(
            best_packing,
            lengths,
            slots,
            capacity,
            _UNDERFILLED_FRACTION if num_shards > 1 else 0,
        )

    elites = evolved.filter("place = 0").groupBy("shard")
    return (
        shards.groupBy("shard")
        .cogroup(elites)
        .applyInArrow(apply_best_packing, _PLACEMENT_SCHEMA)
    )


def _make_breed_udf(capacity: int, config: EvolutionConfig, epoch: int):
    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(to_matrix(group["lengths"].drop_null())[0], capacity, rng)
        if epoch:
            # Shuffle order is nondeterministic, so sort to get the same packings on a task retry.
            packings = sorted(
                to_matrix(group["packing"].drop_null()), key=np.ndarray.tobytes
            )
        else:
            packings = island.found(config.population)
        packings = island.evolve(packings, config.population, config.generations)
        return pa.table(
            {
                "shard": np.full(len(packings), shard_id, np.int64),
                "island": np.full(len(packings), island_id, np.int32),
                "place": np.arange(len(packings), dtype=np.int32),
                "cost": to_lists(
                    np.array([island.cost(packing) for packing in packings])
                ),
                "packing": to_lists(np.array(packings)),
            }
        )

    return evolve_island


def _build_placements(
    packing: np.ndarray,
    lengths: np.ndarray,
    slots: np.ndarray,
    capacity: int,
    repack_fraction: float,
) -> pa.Table:
    """Use each sequence's first slot as its id, and flag the most underfilled ones as `loose`."""
    sequence_lengths = np.bincount(packing, lengths)[packing]
    order = np.lexsort((-lengths, packing, sequence_lengths))
    lengths, slots = lengths[order], slots[order]
    starts = np.flatnonzero(np.diff(packing[order], prepend=-1))
    piece_counts = np.diff(starts, append=len(order))
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    needs_repack = (sequence_lengths[order][starts] < capacity) & (
        starts + piece_counts <= repack_fraction * len(order)
    )
    return pa.table(
        {
            "slot": slots,
            "length": lengths,
            "sequence_id": np.repeat(slots[starts], piece_counts),
            "offset": offsets - np.repeat(offsets[starts], piece_counts),
            "loose": np.repeat(needs_repack, piece_counts),
        }
    )
