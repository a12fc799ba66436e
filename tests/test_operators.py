"""Tests for the generic operators against brute-force results, using a hot key that spans many partitions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changetrail.operators import joins, ordered
from changetrail.operators.cooccurrence import find_frequent_pairs
from changetrail.operators.graphs import connected_components, resolve_chains
from changetrail.operators.markov import reach_probabilities
from changetrail.operators.quantiles import exact_quantiles
from changetrail.operators.rows import repeat_rows
from changetrail.operators.similarity import find_nearest_sets
from changetrail.session import temporary_settings
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


def full_key_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(params=[12, 400])
def skewed(request, spark, many_partitions):
    """Build a skewed DataFrame with runs of equal values, sized for slices of one or two rows or for long slices."""
    rng, rows, value = Random(request.param), [], None
    for position in range(request.param):
        value = (
            rng.choice([None, "a", "b"]) if rng.random() < 8 / request.param else value
        )
        rows.append((rng.choice(["hot"] * 8 + ["cold", None]), position, value))
    rng.shuffle(rows)
    return make_df(spark, "key string, place bigint, value string", rows)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_with_previous(skewed):
    result_df = ordered.with_previous(
        skewed, ["key"], ["place"], F.col("value"), "previous"
    )
    assert_same_rows(
        result_df, skewed.withColumn("previous", F.lag("value").over(full_key_window()))
    )


def test_forward_fill(skewed):
    result_df = ordered.forward_fill(
        skewed, ["key"], ["place"], F.col("value"), "carried"
    )
    assert_same_rows(
        result_df,
        skewed.withColumn(
            "carried", F.last("value", ignorenulls=True).over(full_key_window())
        ),
    )


def test_with_row_number(skewed):
    result_df = ordered.with_row_number(skewed, ["key"], ["place"], "position")
    assert_same_rows(
        result_df, skewed.withColumn("position", F.row_number().over(full_key_window()))
    )


def test_find_run_starts(skewed):
    equals_previous = (
        F.lag(F.struct("value")).over(full_key_window()).eqNullSafe(F.struct("value"))
    )
    starts_df = (
        skewed.withColumn("repeats", equals_previous)
        .where("NOT repeats")
        .drop("repeats")
    )
    result_df = ordered.find_run_starts(
        skewed, ["key"], ["place"], F.col("value"), until="until"
    )
    assert_same_rows(
        result_df,
        starts_df.withColumn("until", F.lead("place").over(full_key_window())),
    )


def test_single_key_window_is_distributed_across_partitions(spark, many_partitions):
    df = spark.range(4_000).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key", "id AS place"
    )
    assert (
        max_partition_fraction(
            ordered.with_previous(df, ["key"], ["place"], F.col("place"), "previous")
        )
        < 0.6
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, many_partitions):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, string(id), NULL) AS key", "hash(id) AS id"
    )
    joined_df = joins.join_on(df, df.groupBy("key").count(), ["key"])
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with temporary_settings(spark, skew_settings):
        assert Counter(row[-1] for row in collect_rows(joined_df)) == {
            1: 4_000,
            36_000: 36_000,
        }
        assert max_partition_fraction(joined_df) < 0.3


def test_repeat_rows_beyond_one_block(spark):
    df = make_df(spark, "times bigint", [(0,), (2,), (25_001,)])
    expected = [(times, copy) for times in (2, 25_001) for copy in range(1, times + 1)]
    assert_same_rows(repeat_rows(df, F.col("times"), "copy"), expected)


def test_exact_quantiles_stay_exact_with_a_coarse_sketch(spark, many_partitions):
    rng = Random(1)
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    groups = {
        "hot": [rng.lognormvariate(0, 3) for _ in range(3_001)],
        "ties": [1.0, 2.0] * 50,
        None: [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = exact_quantiles(
        make_df(spark, "key string, value double", rows),
        ["key"],
        "value",
        percentiles,
        accuracy=20,
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("min_together", [1, 2, 3])
def test_frequent_pairs_with_oversized_baskets(spark, min_together):
    rng = Random(min_together)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 30, 30, 12, 9, 5, *[4, 3, 2, 1] * 10]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_together
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_same_rows(
        find_frequent_pairs(
            make_df(spark, "basket bigint, item bigint", basket_items), min_together, 4
        ),
        expected,
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = range(200)
    star = range(1_000, 1_300)
    cycle = [2_000, 2_001, 2_002]
    edges = [
        *pairwise(path),
        *((star[-1], node) for node in star),
        *pairwise(cycle * 2),
    ]
    components = defaultdict(list)
    for node, label in sorted(
        collect_rows(connected_components(make_df(spark, "a bigint, b bigint", edges)))
    ):
        components[label].append(node)
    assert sorted(components.values()) == [list(path), list(star), cycle]


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(100, 101), (101, 102), (102, 103), (103, 101), (200, 200)]
    expected = [(*edge, 70, 70 - edge[0]) for edge in chain_edges] + [
        (*edge, None, None) for edge in cyclic_edges
    ]
    assert_same_rows(
        resolve_chains(
            make_df(spark, "node bigint, successor bigint", chain_edges + cyclic_edges)
        ),
        expected,
    )


def test_reach_probabilities_with_long_chain_and_rarely_exited_cycle(spark):
    states = ["lost", *map(str, range(1, 601)), "won"]
    transitions = [
        (states[i], states[i + step], 1) for i in range(1, 601) for step in (-1, 1)
    ]
    transitions += [
        ("in", "out", 1),
        ("out", "in", 2997),
        ("out", "won", 1),
        ("out", "lost", 2),
    ]
    probabilities_df = reach_probabilities(
        make_df(spark, "state string, via string, weight bigint", transitions), ["won"]
    )
    expected = [(states[i], "won", i / 601) for i in range(1, 601)] + [
        (state, "won", 1 / 3) for state in ("in", "out")
    ]
    assert_same_rows(probabilities_df, expected)


def test_reach_probabilities_with_cycles_and_closed_class(spark):
    transitions = [
        ("a", "a", 50),
        ("a", "b", 1),
        ("a", "won", 99),
        ("b", "a", 1),
        ("b", "lost", 49),
        ("b", "trap", 50),
    ]
    transitions += [("trap", "pit", 1), ("pit", "trap", 1), ("won", "lost", 1)]
    transitions = make_df(spark, "state string, via string, weight bigint", transitions)
    cycle_factor = 1 / (1 - 0.01 * 0.01)
    expected = [
        ("a", "won", 0.99),
        ("a", "lost", 0.0049),
        ("b", "won", 0.0099),
        ("b", "lost", 0.49),
    ]
    assert_same_rows(
        reach_probabilities(transitions, ["won", "lost"]),
        [
            (state, target, probability * cycle_factor)
            for state, target, probability in expected
        ],
    )


def near_copies(random: Random) -> list[set[int]]:
    templates = [random.sample(range(60), size) for size in (5, 7, 10, 10, 20, 30)]
    return [
        set(random.choice(templates))
        ^ set(random.sample(range(70), random.randrange(6)))
        for _ in range(150)
    ]


def small_catalogue(random: Random) -> list[set[int]]:
    return [set(random.sample(range(22), random.randint(2, 10))) for _ in range(600)]


@pytest.mark.parametrize(
    ("make_sets", "tolerance", "crowd_size"),
    [
        (near_copies, 0.0, 500),
        (near_copies, 0.1, 500),
        (near_copies, 0.1, 8),
        (small_catalogue, 0.1, 4),
    ],
)
def test_nearest_sets_have_full_recall_and_are_within_tolerance(
    spark, make_sets, tolerance, crowd_size
):
    sets = make_sets(Random(5))

    def jaccard(a: int, b: int) -> float:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    max_similarity = {
        a: max(jaccard(a, b) for b in range(len(sets)) if b != a)
        for a in range(len(sets))
    }
    members_df = make_df(
        spark,
        "id bigint, item bigint",
        [(a, item) for a, items in enumerate(sets) for item in items],
    )
    matches = collect_rows(
        find_nearest_sets(
            members_df, threshold=0.7, tolerance=tolerance, crowd_size=crowd_size
        )
    )

    assert sorted(row[0] for row in matches) == [
        a for a in max_similarity if max_similarity[a] >= 0.7
    ]
    for a, size, match_id, similarity in matches:
        assert match_id != a and size == len(sets[a])
        assert (
            similarity
            == jaccard(a, match_id)
            >= max(0.7, max_similarity[a] - tolerance)
        )
