"""Tests for the graph jobs against pure-Python reference implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest

from brokerlake.definitions import load_sql_definition
from brokerlake.network.co_broking import co_broking_teams, find_teams
from brokerlake.operators.components import connected_components, find_roots
from tests.support import rows, run_sql

PAIRS_SCHEMA = "agent_a string, agent_b string, shared_deals long"


def reference_components(edges) -> dict:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b, *_ in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def modularity(edges, membership) -> float:
    total_weight = sum(weight for *_, weight in edges)
    strength = Counter()
    for a, b, weight in edges:
        strength[membership[a]] += weight
        strength[membership[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if membership[a] == membership[b]
    )
    return internal_weight / total_weight - sum(
        (value / 2 / total_weight) ** 2 for value in strength.values()
    )


def assert_valid_communities(teams_df, edges):
    actual = rows(teams_df)
    membership = {agent: team_id for agent, _, team_id, _ in actual}
    adjacency = defaultdict(list)
    for a, b, weight in edges:
        adjacency[a].append((-weight, b))
        adjacency[b].append((-weight, a))

    team_sizes = Counter(membership.values())
    assert actual == [
        (
            agent,
            -sum(weight for weight, _ in adjacency[agent]),
            membership[agent],
            team_sizes[membership[agent]],
        )
        for agent in sorted(adjacency)
    ]
    assert (
        reference_components(
            edge for edge in edges if membership[edge[0]] == membership[edge[1]]
        )
        == membership
    )
    heaviest_edge_components = reference_components(
        (agent, min(neighbours)[1]) for agent, neighbours in adjacency.items()
    )
    baseline = max(
        modularity(edges, reference_components(edges)),
        modularity(edges, heaviest_edge_components),
    )
    assert modularity(edges, membership) >= baseline - 1e-12


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(1)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((999, spoke) for spoke in range(400, 600))]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)] * 2
    components_df = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a int, b int")
    )
    assert rows(components_df) == sorted(reference_components(edges).items())


def test_find_roots_on_deep_tree(spark):
    forest = [(node, max(node - 1, 0)) for node in range(100)] + [(500, 500)]
    roots_df = find_roots(spark.createDataFrame(forest, "node int, parent int"))
    assert dict(rows(roots_df)) == {**dict.fromkeys(range(100), 0), 500: 500}


def test_teams_are_connected_and_meet_both_modularity_baselines(spark, register):
    pairs = run_sql(register, load_sql_definition("co_broking_pairs"))
    assert_valid_communities(
        co_broking_teams(spark, register),
        rows(pairs, "agent_a", "agent_b", "shared_deals"),
    )


@pytest.mark.parametrize("heavy", [0, 10**6])
def test_teams_do_not_depend_on_row_order(spark, heavy):
    """When one edge dominates the total weight, modularity is highest with the other component unsplit."""
    rng = Random(2)
    pairs = sorted({tuple(sorted(rng.sample(range(100, 220), 2))) for _ in range(170)})
    edges = [(f"R{a}", f"R{b}", rng.randint(1, 3)) for a, b in pairs] + [
        ("X", "Y", heavy + 1)
    ]
    teams_df = find_teams(spark.createDataFrame(edges, PAIRS_SCHEMA))
    assert_valid_communities(teams_df, edges)
    assert rows(
        find_teams(spark.createDataFrame(edges[::-1], PAIRS_SCHEMA).repartition(3))
    ) == rows(teams_df)
