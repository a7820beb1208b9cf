"""Tests for the reports at their date range boundaries, using hand-written rows."""

from datetime import date

from brokerlake.history.agencies import agency_moves, transactions_agency_as_of
from brokerlake.reports.agencies import agency_market_share, registered_agents_by_month
from brokerlake.reports.agents import agent_activity_deciles
from brokerlake.reports.market import region_monthly_volume
from brokerlake.reports.transactions import (
    agent_experience_at_deal,
    transactions_outside_validity,
)
from tests.support import make_agent, delivery, rows


def make_transactions(*dates: str, agent: str = "R1") -> list[dict]:
    return [
        delivery(f"{agent}-{index}", agent, transactiondate=day)
        for index, day in enumerate(dates)
    ]


def make_agent_with_validity(start: str | None, end: str | None) -> dict:
    return make_agent("R1", validitydatestart=start, validitydateend=end)


def test_trailing_year_window_spans_calendar_months_not_rows(spark, source):
    source_dir = source(
        hdb_resale=make_transactions(
            "2023-01-31", "2023-02-01", "2024-01-01", "2024-01-02"
        )
    )
    actual = rows(
        region_monthly_volume(spark, source_dir),
        "month_start",
        "growth",
        "trailing_count",
    )
    assert actual == [
        (date(2023, 1, 1), None, 1),
        (date(2023, 2, 1), None, 2),
        (date(2024, 1, 1), 1.0, 3),
    ]


def test_experience_looks_back_365_days_and_excludes_same_day(spark, source):
    source_dir = source(
        hdb_resale=make_transactions(
            "2022-01-01", "2022-01-02", "2023-01-02", "2023-01-02"
        )
    )
    columns = ("earlier_count", "past_year_count", "days_since_previous")
    actual = rows(agent_experience_at_deal(spark, source_dir), *columns)
    assert actual == [(0, 0, None), (1, 1, 1), (2, 1, 365), (2, 1, 365)]


def test_validity_bounds_are_inclusive_and_reversed_period_is_empty(spark, source):
    periods = [
        ("2020-01-01", "2020-12-31"),
        ("2020-03-01", "2020-04-01"),
        ("2022-12-31", "2022-01-01"),
    ]
    source_dir = source(
        agents=[make_agent_with_validity(*bounds) for bounds in periods],
        hdb_resale=make_transactions(
            "2019-12-31", "2020-01-01", "2020-12-31", "2021-06-01", "2022-06-01"
        ),
    )
    flagged = rows(
        transactions_outside_validity(spark, source_dir), "transaction_id", "reason"
    )
    assert flagged == [
        ("R1-0", "before_start"),
        ("R1-3", "between_periods"),
        ("R1-4", "after_end"),
    ]


def test_monthly_count_includes_agents_registered_at_month_start(spark, source):
    source_dir = source(
        agents=[make_agent_with_validity("2024-01-02", "2024-03-01")] * 2,
        hdb_resale=make_transactions("2024-03-20"),
    )
    actual = rows(
        registered_agents_by_month(spark, source_dir).drop("agency_license_number")
    )
    assert actual == [(date(2024, 2, 1), 1, 0), (date(2024, 3, 1), 1, 1)]


def test_tied_agencies_share_rank_and_unlisted_agents_are_unranked(spark, source):
    volumes = {"A": 2, "B": 2, "C": 1, "unlisted": 5}
    source_dir = source(
        agents=[make_agent(agent, licensenumber=agent) for agent in "ABC"],
        hdb_resale=[
            delivery(f"{agent}{n}", agent)
            for agent, volume in volumes.items()
            for n in range(volume)
        ],
    )
    actual = rows(
        agency_market_share(spark, source_dir),
        "agency_license_number",
        "share",
        "share_rank",
    )
    assert actual == [("A", 0.2, 1), ("B", 0.2, 1), ("C", 0.1, 3), (None, 0.5, None)]


def test_three_tied_agents_are_assigned_distinct_deciles(spark, source):
    source_dir = source(hdb_resale=[delivery(agent, agent) for agent in "ABC"])
    assert rows(agent_activity_deciles(spark, source_dir), "decile", "agent_count") == [
        (4, 1),
        (7, 1),
        (10, 1),
    ]


def test_agency_history_tracks_agent_relisted_at_another_agency(spark, source):
    listings = [("R1", "old", 1), ("R2", "old", 4), ("R1", "new", 7)]
    source_dir = source(
        directory_entries=[
            make_agent(
                agent,
                licensenumber=licence,
                snapshot_date=date(2023, month, 1),
                profiletype=2,
            )
            for agent, licence, month in listings
        ],
        hdb_resale=make_transactions(
            "2022-06-30", "2023-03-31", "2023-04-01", "2023-07-01"
        ),
    )
    attributed_df = transactions_agency_as_of(spark, source_dir)
    assert rows(attributed_df, "transaction_id", "basis", "agency_license_number") == [
        ("R1-0", "before_history", None),
        ("R1-1", "listed", "old"),
        ("R1-2", "not_listed", None),
        ("R1-3", "listed", "new"),
    ]
    assert rows(agency_moves(spark, source_dir)) == [
        (date(2023, 7, 1), "old", "new", 1, 2)
    ]
