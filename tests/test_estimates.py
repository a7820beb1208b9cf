"""Approximate results match the exact results within their documented error bounds."""

from collections import defaultdict
from itertools import product
from math import ceil, floor

import numpy as np
import pytest

from brokerlake.definitions import load_sql_definition
from brokerlake.estimates.agents import (
    approx_active_agents,
    approx_busiest_agents,
    approx_similar_agents,
    find_closest_competitors,
)
from brokerlake.estimates.crawl import approx_fetch_latency, approx_new_records
from brokerlake.models.fact import read_fact
from tests.support import delivery, rows, run_sql


def test_active_agent_counts_within_tolerance(spark, register):
    transactions = run_sql(
        register,
        """
        -- uses: enriched_fact
        SELECT property_region, year(transaction_date) * 12 + month(transaction_date),
               agent_registration_number
        FROM enriched_fact WHERE transaction_date IS NOT NULL
        """,
    )
    agents_by_region_month = defaultdict(list)
    for region, month, agent in rows(transactions):
        agents_by_region_month[region, month].append(agent)

    estimates = rows(approx_active_agents(spark, register))
    assert len(estimates) == len(agents_by_region_month)
    for region, month_start, count, monthly_estimate, yearly_estimate in estimates:
        month = month_start.year * 12 + month_start.month
        trailing_year_agents = {
            agent
            for lag in range(12)
            for agent in agents_by_region_month.get((region, month - lag), [])
        }
        assert count == len(agents_by_region_month[region, month])
        assert monthly_estimate == pytest.approx(
            len(set(agents_by_region_month[region, month])), rel=0.05
        )
        assert yearly_estimate == pytest.approx(len(trailing_year_agents), rel=0.05)


def test_latency_percentiles_within_rank_error(spark, register):
    exact = run_sql(
        register,
        """
        -- uses: checked_pages
        SELECT feed, requested_at::DATE, list(latency_ms ORDER BY latency_ms)
        FROM checked_pages WHERE received_at IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = rows(approx_fetch_latency(spark, register))
    for (*key, latencies), estimate in zip(rows(exact), estimates, strict=True):
        count = len(latencies)
        assert estimate[:3] == (*key, count)
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:]):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert latencies[min_rank - 1] <= value <= latencies[max_rank - 1]


def test_finds_busiest_agents_when_cardinality_exceeds_sketch_capacity(spark, source):
    volumes = {"a third": 30_000, "just in": 450, "just out": 359}
    agents = [agent for agent, volume in volumes.items() for _ in range(volume)]
    agents += [f"R{serial}" for serial in range(90_000 - len(agents))]
    actual = rows(
        approx_busiest_agents(
            spark, source(hdb_rental=[delivery("t", agent) for agent in agents])
        )
    )
    assert actual == [
        ("hdb_rental", agent, pytest.approx(volumes[agent], abs=90), 90_000)
        for agent in ("a third", "just in")
    ]


def test_loaded_records_are_never_reported_as_new(spark, register):
    exact = run_sql(
        register,
        """
        -- uses: unnest_landed_pages, deliveries
        SELECT feed, id, count(*), EXISTS (FROM deliveries AS d WHERE d.feed = r.feed AND d.id = r.id)
        FROM unnest_landed_pages AS r WHERE id IS NOT NULL GROUP BY feed, id
        """,
    )
    pairs = list(
        zip(rows(exact), rows(approx_new_records(spark, register)), strict=True)
    )
    assert all(
        expected[:3] == estimate[:3] and estimate[3] >= expected[3]
        for expected, estimate in pairs
    )
    false_positive_flags = [
        estimate[3] for expected, estimate in pairs if not expected[3]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def assert_close_competitors(result_df, source_dir, min_deals):
    agent_areas = run_sql(source_dir, load_sql_definition("stamped_fact")).select(
        ["agent_registration_number", "area"]
    )
    counts = agent_areas.to_pandas().value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= min_deals]
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T

    actual = rows(result_df)
    ranks = range(1, min(5, len(counts) - 1) + 1)
    assert [row[:2] for row in actual] == sorted(product(counts.index, ranks))
    assert all(
        score == pytest.approx(similarities[agent][competitor])
        for agent, _, competitor, score in actual
    )
    ranked_scores = {
        agent: sorted(similarities[agent].drop(agent), reverse=True)
        for agent in counts.index
    }
    assert (
        np.mean(
            [
                score >= ranked_scores[agent][rank - 1] - 0.02
                for agent, rank, _, score in actual
            ]
        )
        >= 0.95
    )


def test_similar_agents_match_exact_cosine_similarity(spark, sample):
    assert_close_competitors(approx_similar_agents(spark, sample), sample, min_deals=20)


def test_similar_agents_with_low_min_deals_on_edge_case_data(spark, odd):
    assert_close_competitors(
        find_closest_competitors(read_fact(spark, odd), min_deals=3), odd, min_deals=3
    )


def test_single_eligible_agent_has_no_competitors(spark, odd):
    assert approx_similar_agents(spark, odd).isEmpty()
