"""Check the generic operators against brute-force results, with and without hot-key splitting."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changewake.operators.components import connected_components
from changewake.operators.folds import (
    next_value,
    max_before,
    previous_non_null,
    sum_before,
)
from changewake.operators.intervals import range_join
from changewake.operators.percentiles import Total, exact_percentiles
from changewake.operators.skew import HotKeySplit, lookup_join
from changewake.operators.top import top_rows
from tests.brute_force import find_components
from tests.builders import at, frame
from tests.compare import as_rows, assert_same_rows


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_rows() -> list[tuple]:
    """Generate skewed rows: about half have key 0, and most positions fall in a narrow range."""
    rng = random.Random(3)
    positions = [*range(-200, 200), *(2**exponent for exponent in range(20, 62))]
    return [
        (
            rng.choice([0, rng.randrange(80)]),
            position,
            rng.choice([None, rng.randrange(99)]),
        )
        for position in positions
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_matches_sequential_scan_per_key(session, keys):
    rows = make_skewed_rows()
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if keys else None].append(row)
    expected = []
    for group in groups.values():
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index] if value is not None]
            next_position = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    [None, *preceding][-1],
                    sum(preceding),
                    max(preceding, default=None),
                    next_position,
                )
            )

    df = frame(session, "key int, position bigint, value bigint", rows)
    folds = {
        "last": previous_non_null("value"),
        "total": sum_before("value"),
        "peak": max_before("value"),
        "after": next_value("position"),
    }
    scanned_df = HotKeySplit.measure(df, keys, "position").scan(df, **folds)
    assert_same_rows(scanned_df.select(*df.columns, *folds), expected)


def test_hot_key_is_split_into_small_window_partitions(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS position"
    )
    split = HotKeySplit.measure(df, ["key"], "position")
    partition_sizes_df = (
        split.scan(df, step=sum_before("1L")).groupBy("key", split.chunk).count()
    )
    assert len(split.hot) == 1
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 500_000 / 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(session, how):
    df = frame(
        session,
        "key int, position bigint, value bigint",
        [*make_skewed_rows(), (None, 5, 5)],
    )
    lookup_df = frame(
        session,
        "key int, least bigint",
        [(0, 10), (0, 50), (3, 0), (None, 0), (999, 0)],
    )
    joined_df = lookup_join(
        df, lookup_df, ["key"], "position", how, where=F.expr("value >= least")
    )
    expected_df = df.join(
        lookup_df, (df.key == lookup_df.key) & (df.value >= lookup_df.least), how
    )
    assert_same_rows(joined_df, expected_df.drop(lookup_df.key))


def test_lookup_join_broadcasts_only_within_threshold(spark, strained):
    def has_broadcast_hint(session) -> bool:
        joined_df = lookup_join(session.range(50), session.range(5), ["id"], "id")
        return "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(spark) and not has_broadcast_hint(strained)


@pytest.mark.parametrize("largest_group", [None, 600])
def test_percentiles_match_numpy(session, largest_group):
    rng = random.Random(5)
    groups = {
        "spread": [
            rng.lognormvariate(3, 2) * rng.choice([1, 1, -1]) for _ in range(500)
        ],
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(200)],
        "tied": [7.0] * 300 + [7.001, 6.999, -0.0, 0.0],
        "extreme": [-1e300, 5e-324, 1e300, 1e300],
        "single": [4.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows += [("none", None), ("none", float("nan")), ("none", float("inf"))]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.99, "greatest": 1.0}
    expected = [
        (
            name,
            len(values) + 1,
            len(values),
            max(values),
            *np.quantile(values, [0, 0.5, 0.99, 1]),
        )
        for name, values in groups.items()
    ]
    result_df = exact_percentiles(
        frame(session, "name string, value double", rows),
        ["name"],
        "value",
        quantiles,
        largest_group,
        peak=Total("max", F.expr("if(name = 'none', NULL, value)")),
    )
    assert_same_rows(result_df.drop("mean"), [*expected, ("none", 3, 0, *[None] * 5)])


@pytest.mark.parametrize("count", [3, 40, 10_000])
def test_top_rows_breaks_ties_at_cutoff(spark, count):
    rows = [
        (10**15 + (key > 70) * key, position) for key, position, _ in make_skewed_rows()
    ]
    rows += [(-(2**63), 0), (2**63 - 1, 0)]
    top_df = top_rows(
        frame(spark, "moment bigint, id bigint", rows), ["moment", "id"], count
    )
    assert as_rows(top_df) == sorted(rows, reverse=True)[:count]


def test_range_join_includes_start_and_excludes_end(session):
    intervals = [
        ("a", 0, 10),
        ("b", 5, 6),
        ("open", 8, None),
        ("empty", 3, 3),
        ("reversed", 9, 2),
    ]
    points = [-(10**8), 0, 3, 5, 5.999999, 6, 9.999999, 10, 10**8] * 3
    expected = [
        (at(point), name)
        for point in points
        for name, start, end in intervals
        if start <= point and (end is None or point < end)
    ]
    joined_df = range_join(
        frame(session, "moment timestamp", [(at(point),) for point in points]),
        "moment",
        frame(
            session,
            "name string, started_at timestamp, ended_at timestamp",
            [(name, at(start), end and at(end)) for name, start, end in intervals],
        ),
    )
    assert_same_rows(joined_df.select("moment", "name"), expected)


def test_connected_components_on_chain_star_and_random_edges(session):
    rng = random.Random(7)
    chain = rng.sample(range(-(10**12), 10**12), 250)
    edges = [*zip(chain, chain[1:]), *((0, leaf) for leaf in range(1, 120)), (500, 500)]
    edges += [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(50)
    ] * 2

    components = defaultdict(set)
    for node, component in as_rows(
        connected_components(frame(session, "a long, b long", edges))
    ):
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_components(edges))
    )
    assert all(component in nodes for component, nodes in components.items())
