"""Mix sources according to a curriculum of time-varying weights, using only DataFrame functions.

Training time runs from 0 to 1. A source's schedule lists its weight at evenly spaced knots, with
linear interpolation between them. The integral of the schedule sets the source's share of the
words, and its cumulative integral gives the demand for those words up to each point in time.
Documents are shuffled within their source using a seed, and each document's position is the time
at which cumulative demand reaches its midpoint.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changewake.llm.frames import (
    deduplicate_by_doc_id,
    with_running_sums,
    broadcast_if_small,
)
from changewake.operators.skew import lookup_join
from changewake.settings import get_shuffle_task_count
from changewake.storage.scratch import Materialized, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Curriculum:
    """Source weights and size limits for a training mix.

    `schedule` maps a source's name and rank columns (zero-based, in code point order, nulls last)
    to an array of its weights over time. A single weight is a constant schedule; null, empty or
    negative weights count as 0. The mix contains `volume` times the corpus word count, with each
    source used at most `max_epochs` times. Any shortfall is redistributed to the others by weight.
    """

    schedule: Callable[[Column, Column], Column]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the sampling plan, with one row per document.

    The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `positions`.
    Sizes are in words, and `positions` holds one training time per sampled copy of the document.
    Documents are never split, so a source deviates from its target by at most half a document.
    A null source is treated as a separate source. Null and empty texts have size 0 and are not
    sampled.

    Rows are deduplicated by id, keeping the greatest text, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives an empty result. The plan does not depend on
    how the input is partitioned.
    """
    return _build_mix_plan(
        deduplicate_by_doc_id(docs.select("doc_id", "text", "source")), curriculum
    )


def mix_documents(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per copy sampled by `plan_mix`, range-sorted into training order.

    All input columns are preserved, regardless of their names.
    """
    docs = deduplicate_by_doc_id(docs)
    sampled = materialize(
        _build_mix_plan(docs, curriculum)
        .filter("taken > 0")
        .select("doc_id", "positions")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(sampled), "doc_id"
    )
    exploded = joined.select("doc_id", "row", F.explode("positions").alias("position"))
    return exploded.orderBy("position", "doc_id").select("row.*")


def _build_mix_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build the `plan_mix` result for `docs` that are already deduplicated by id."""
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_task_count(docs.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64("doc_id", F.lit(curriculum.seed))
    doc_sizes = materialize(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id",
            # Unlike the source name, this key is never null, and it sorts the null source last.
            F.expr("coalesce(concat('+', source), '-') AS source_key"),
            F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
            .cast("bigint")
            .alias("size"),
            sort_key.alias("ticket"),
            F.shiftright(sort_key, 64 - range_bits).alias("stretch"),
        )
    ).rows
    sources = materialize(_compute_source_targets(doc_sizes, curriculum))

    # Full epochs include every document. The final, partial epoch takes a prefix in hash order.
    with_offsets = _join_on_source(_with_source_offsets(doc_sizes), sources, "inner")
    with_offsets = materialize(
        with_offsets.withColumn("in_head", F.expr("ahead + size <= remainder"))
    ).rows
    with_remainders = _join_on_source(
        with_offsets, materialize(_select_remainder_documents(with_offsets)), "left"
    )
    copies_sql = "if(size = 0, 0, epochs + int(in_head OR doc_id <=> closer))"
    offset_sql = "if(epoch = epochs AND NOT in_head, head_size, ahead)"
    midpoints_sql = f"""transform(array_repeat(0, {copies_sql}),
        (_, epoch) -> least((epoch * source_size + {offset_sql} + size / 2) / target, 1D))"""
    return with_remainders.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.expr(f"size * {copies_sql} AS taken"),
        F.expr("if(source_key = '-', NULL, substr(source_key, 2)) AS source"),
        F.transform(F.expr(midpoints_sql), _invert_cumulative_demand).alias(
            "positions"
        ),
    )


def _join_on_source(df: DataFrame, source_lookup: Materialized, how: str) -> DataFrame:
    return lookup_join(
        df,
        source_lookup.rows,
        ["source_key"],
        "ticket",
        how,
        table_size=source_lookup.size,
    )


def _compute_source_targets(doc_sizes: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, `weights`, their cumulative integral `demand`, and `target`."""
    source_name = F.expr("if(source_key = '-', NULL, substr(source_key, 2))")
    weights_sql = """transform(
        CASE WHEN size(given) > 1 THEN given ELSE array_repeat(get(given, 0), 2) END,
        weight -> greatest(weight, 0D))"""
    demand_sql = """transform(weights, (weight, knot) ->
        aggregate(slice(weights, 1, knot + 1), 0D, (sum, next) -> sum + next)
        - (weights[0] + weight) / 2)"""
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    schedule = curriculum.schedule(source_name, F.col("rank").cast("int"))
    sources = materialize(
        with_running_sums(source_sizes, ["source_key"], rank="1")
        .withColumn("given", schedule.cast("array<double>"))
        .withColumn("weights", F.expr(weights_sql))
        .withColumn("demand", F.expr(demand_sql))
        .withColumn("weight", F.expr("element_at(demand, -1) / (size(demand) - 1)"))
        .withColumn("cap", F.col("source_size") * curriculum.max_epochs),
        budget=F.zeroifnull(F.sum("source_size")) * float(curriculum.volume),
        weight=F.zeroifnull(F.sum("weight")),
    )
    target = F.least(
        F.col("cap").cast("double"), F.col("weight") * _solve_words_per_weight(sources)
    )
    epochs_sql = "int(zeroifnull(floor(try_divide(target, source_size))))"
    return sources.rows.withColumn("target", target).selectExpr(
        "source_key",
        "source_size",
        "weights",
        "demand",
        "target",
        f"{epochs_sql} AS epochs",
        f"target - {epochs_sql} * source_size AS remainder",
    )


def _solve_words_per_weight(sources: Materialized) -> float:
    """Solve for the words per unit weight that exhaust the budget, given each source's `cap`.

    This is water-filling: sources saturate in order of cap per weight. Each source gives a
    candidate level by assuming all earlier sources are capped, and the solution is the maximum.
    """
    saturation_order = [F.try_divide("cap", "weight"), "source_key"]
    active_sources = sources.rows.filter("weight > 0").select(
        "source_key", "cap", "weight"
    )
    cumulative = with_running_sums(
        active_sources, saturation_order, words_capped="cap", weight_capped="weight"
    )
    remaining_words = sources.metrics["budget"] - F.col("words_capped")
    remaining_weight = sources.metrics["weight"] - F.col("weight_capped")
    (words_per_weight,) = cumulative.agg(
        F.zeroifnull(F.max(F.try_divide(remaining_words, remaining_weight)))
    ).first()
    return words_per_weight


def _with_source_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add `ahead`, the word offset of each document within its source.

    The running sum is computed per hash range so that no task has to process an entire source.
    """

    def sum_preceding_words(window: Window) -> Column:
        return F.zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_keys = ["source_key", "stretch"]
    range_sizes = doc_sizes.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    range_start = sum_preceding_words(
        Window.partitionBy("source_key").orderBy("stretch")
    )
    offset_in_range = sum_preceding_words(
        Window.partitionBy(*range_keys).orderBy("ticket", "doc_id")
    )
    joined = doc_sizes.join(
        range_sizes.select(*range_keys, range_start.alias("start")), range_keys
    )
    return joined.withColumn("ahead", F.col("start") + offset_in_range).drop(
        "stretch", "start"
    )


def _select_remainder_documents(docs: DataFrame) -> DataFrame:
    """Select the document after each source's prefix that best fills the gap to its target."""
    prefix_sizes = docs.groupBy("source_key").agg(
        F.expr("sum(if(in_head, size, 0)) AS head_size")
    )
    return (
        _join_on_source(
            docs.filter("NOT in_head AND size > 0"), materialize(prefix_sizes), "inner"
        )
        .withColumn("miss", F.expr("abs(remainder - head_size - size)"))
        .filter("miss < remainder - head_size")
        .groupBy("source_key", "head_size")
        .agg(F.expr("min_by(doc_id, struct(miss, ticket, doc_id)) AS closer"))
    )


def _invert_cumulative_demand(share: Column) -> Column:
    """Return the training time at which a source reaches `share` of its target.

    Reads the source's `weights` and `demand` columns.
    """
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = share * F.element_at(demand, -1)
    knot = F.greatest(
        F.size(F.filter(demand, lambda x: x < target_demand)) - 1, F.lit(0)
    )
    weight = F.get(weights, knot)
    residual = target_demand - F.get(demand, knot)
    slope = F.get(weights, knot + 1) - weight
    # Solve weight * x + slope * x^2 / 2 = residual, in a form that is also valid for zero slope.
    final_weight = F.sqrt(
        F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0))
    )
    knot_offset = F.zeroifnull(F.try_divide(2 * residual, weight + final_weight))
    return (knot + F.least(knot_offset, F.lit(1.0))) / (F.size(weights) - 1)
