"""Tests for the generic operators against Python reference implementations, on random input with one hot key."""

from collections import Counter
from itertools import accumulate, combinations, count
from math import ceil
from random import Random
from statistics import median as exact_median

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from brokerlake.operators.bloom import build_filters, probe_filters, size_filters
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.histograms import histogram, median, percentile
from brokerlake.operators.joins import left_join_many_to_many
from brokerlake.operators.kmeans import refine_clusters
from brokerlake.operators.neighbours import nearest_neighbours
from brokerlake.operators.typos import fuzzy_match_owners
from brokerlake.session import session_settings
from tests.support import assert_same_rows, rows


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Stop AQE from coalescing these small inputs into one partition, which would hide cross-partition bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.none() | st.integers(0, 3), st.none() | st.integers(0, 5)))
)
def test_first_per_key_keeps_smallest_value_with_nulls_first(spark, pairs):
    expected = {}
    for key, value in sorted(pairs, key=lambda pair: (pair[1] is not None, pair[1])):
        expected.setdefault(key, value)
    deduplicated_df = first_per_key(
        spark.createDataFrame(pairs, "key int, value int"), ["key"], ["value"]
    )
    assert Counter(rows(deduplicated_df)) == Counter(expected.items())


def test_histogram_quantiles_are_exact(spark):
    rng = Random(3)
    groups = {
        size: sorted(rng.randint(-5, 30) for _ in range(size))
        for size in (1, 2, 19, 20, 21, 500)
    }
    df = spark.createDataFrame(
        [(size, x) for size in groups for x in groups[size]], "size int, x int"
    )
    quantiles_df = (
        histogram(df, ["size"], "x")
        .groupBy("size")
        .agg(percentile("x", 95), median("x"))
    )
    assert rows(quantiles_df) == [
        (n, xs[ceil(95 * n / 100) - 1], exact_median(xs)) for n, xs in groups.items()
    ]


@pytest.mark.parametrize("copies", [1, 20])
def test_left_join_many_to_many_matches_builtin_left_join(spark, copies):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, l string"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")] * copies, "key int, r string"
    )
    assert_same_rows(
        left_join_many_to_many(left_df, right_df, "key"),
        left_df.join(right_df, "key", "left"),
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous[column] + (left_char != right_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def test_fuzzy_match_equals_brute_force_comparison(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices("abé\U0001f3e0", k=rng.randint(1, 5))) for _ in range(110)
    ]
    texts += ["abba"] * 40 + ["x" * 60 + "1", "x" * 60 + "2", "x" * 60]
    labels = [(text, f"owner {rng.randrange(130)}") for text in texts]
    expected = {}
    for (text_a, owner_a), (text_b, owner_b) in combinations(labels, 2):
        if owner_a != owner_b and (distance := edit_distance(text_a, text_b)) <= 1:
            pair = min(owner_a, owner_b), max(owner_a, owner_b)
            expected[pair] = min(distance, expected.get(pair, 1))
    matches_df = fuzzy_match_owners(
        spark.createDataFrame(labels, "text string, owner string"), block_size=8
    )
    assert rows(matches_df) == sorted(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    def make_values(group, start, end):
        return spark.range(start, end).select(
            lit(group).alias("g"), col("id").cast("string").alias("v")
        )

    inserted_df = make_values("a", 0, 20_000)
    sizes = size_filters(inserted_df, "g", "v")
    filters = build_filters(inserted_df, sizes, "g", "v")

    def count_hits(probes_df):
        return (
            probe_filters(probes_df, sizes, filters, "g", "v", "hit")
            .where("hit")
            .count()
        )

    assert count_hits(inserted_df) == 20_000
    assert count_hits(make_values("a", 20_000, 40_000)) < 200
    assert count_hits(make_values("b", 0, 100)) == 0
    assert filters.count() * 64 < 20_000 * 2


def test_nearest_neighbours_have_high_recall_and_exact_cosine_similarity(spark):
    rng = np.random.default_rng(5)
    counts = rng.poisson(0.3, (1200, 20))
    for weight in (20, 9, 4):
        counts[np.arange(1200), rng.integers(0, 20, 1200)] += rng.poisson(weight, 1200)
    counts[:400] = counts[0]
    weights = [
        (str(item), str(feature), int(n))
        for (item, feature), n in np.ndenumerate(counts)
        if n
    ]
    df = spark.createDataFrame(weights, "item string, feature string, weight long")
    actual = rows(nearest_neighbours(df, 5, block_size=128))

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(1200)
    top_scores = -np.sort(-similarities, axis=1)
    assert (
        len({(item, neighbour) for item, _, neighbour, _ in actual})
        == len(actual)
        == 1200 * 5
    )
    assert all(
        score == pytest.approx(similarities[int(item), int(neighbour)])
        for item, _, neighbour, score in actual
    )
    assert (
        np.mean(
            [
                score >= top_scores[int(item), rank - 1] - 0.02
                for item, rank, _, score in actual
            ]
        )
        > 0.95
    )


def test_nearest_neighbours_keep_high_recall_with_50k_items(spark):
    rng, num_items = np.random.default_rng(6), 50_000
    counts = rng.poisson(0.15, (num_items, 54))
    for weight in (20, 9, 4):
        counts[np.arange(num_items), rng.integers(0, 54, num_items)] += rng.poisson(
            weight, num_items
        )
    item, feature = np.nonzero(counts)
    weights = pa.table(
        {
            "item": item.astype(str),
            "feature": feature.astype(str),
            "weight": counts[item, feature],
        }
    )
    actual = rows(
        nearest_neighbours(spark.createDataFrame(weights), 5).where(
            "int(item) % 100 = 0"
        )
    )

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    top_scores = -np.sort(np.partition(-unit_vectors[::100] @ unit_vectors.T, 6)[:, :6])
    assert len(actual) == num_items // 100 * 5
    assert (
        np.mean(
            [
                score >= top_scores[int(item) // 100, rank] - 0.02
                for item, rank, _, score in actual
            ]
        )
        > 0.95
    )


def test_kmeans_raises_if_not_converged(spark):
    points_df = spark.range(100).select((col("id") ** 2 / 100).alias("x"))
    unbalanced_assignment = (col("x") > 0).cast("int")
    with pytest.raises(RuntimeError, match="still move"):
        refine_clusters(points_df, ["x"], unbalanced_assignment, 2, give_up_after=2)
    actual = refine_clusters(points_df, ["x"], unbalanced_assignment, 2).toPandas()
    assert (
        (actual.x > actual.groupby("cluster").x.mean().mean()) == actual.cluster
    ).all()


@pytest.mark.parametrize("items", [1, 3])
def test_nearest_neighbours_returns_all_pairs_for_few_items_with_disjoint_features(
    spark, items
):
    weights = [
        (str(item), f"{item}-{feature}", 1)
        for item in range(items)
        for feature in range(700)
    ]
    neighbours_df = nearest_neighbours(
        spark.createDataFrame(weights, "item string, feature string, weight long"), 5
    )
    assert rows(neighbours_df, "similarity") == [(0.0,)] * (items * (items - 1))
