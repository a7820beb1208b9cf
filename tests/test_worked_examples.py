"""Test jobs on small datasets against hand-calculated results. Names and phone numbers are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from brokerlake.history.versions import directory_changes
from brokerlake.ingest.contacts import contact_range_coverage
from brokerlake.ingest.directory import directory_pages
from brokerlake.ingest.progress import run_restart_points
from brokerlake.learning.fetch_time import fetch_time_model
from brokerlake.network.co_broking import co_broking_influence, co_broking_pairs
from brokerlake.network.identity import shared_contact_numbers
from brokerlake.quality.freshness import agent_fetch_backlog
from brokerlake.quality.landing import landing_reconciliation
from brokerlake.quality.models import mart_fanout_audit
from brokerlake.reports.agencies import agency_productivity, area_concentration
from brokerlake.reports.agents import (
    agent_cohort_retention,
    agent_scorecard,
    top_agents_by_area,
)
from brokerlake.reports.market import market_totals, reporting_lag
from brokerlake.reports.transactions import agent_transaction_pages
from brokerlake.streaming.crawl import stream_fetch_health
from brokerlake.streaming.transactions import stream_region_volume
from tests.support import (
    CRAWL_START,
    make_agent,
    make_response_body,
    make_contact,
    delivery,
    make_directory_entry,
    make_page,
    rows,
    write_source,
)

FULL_PAGE_BODY = make_response_body(*(f"f{n}" for n in range(100)))
JANUARY = date(2025, 1, 1)
APRIL = date(2025, 4, 1)


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write six distinct transactions: three by R1 and one by R2 (agency L1), one by R3 (L2), one by unlisted R9."""
    resales = [
        ("a", "R1", "2024-01-01"),
        ("b", "R1", "2024-01-03"),
        ("c", "R3", "2024-01-04"),
    ]
    resales += [("d", "R9", "2023-12-26"), resales[0]]
    sales = [("e", "R1", "2024-07-09"), ("f", "R2", None)]
    return write_source(
        tmp_path_factory.mktemp("market"),
        hdb_resale=[
            delivery(id, agent, town="ALDER", transactiondate=transaction_date)
            for id, agent, transaction_date in resales
        ],
        private_sale=[
            delivery(
                id,
                agent,
                district="01",
                generallocation=id,
                transactiondate=transaction_date,
            )
            for id, agent, transaction_date in sales
        ],
        agents=[
            make_agent(
                f"R{n}", name=f"Agent {n}", licensenumber=licence, currentea="Oak"
            )
            for n, licence in enumerate(["L1", "L1", "L2", "L1"], start=1)
        ],
        mobile_numbers=[
            make_contact("R1", "80000001"),
            make_contact("R1", "80000002"),
            make_contact("R1", "80000003"),
        ],
        towns=[
            {
                "property_town": "ALDER",
                "region": "North",
                "central_region_category": "Outer",
            }
        ],
    )


def make_crawl_log_entry(
    run_id: int,
    item_number: int,
    total_items: int,
    registration_number: str,
    finished_at: datetime | None = CRAWL_START,
) -> dict:
    fields = {
        "run_id": run_id,
        "item_number": item_number,
        "total_items": total_items,
        "registration_number": registration_number,
    }
    return {**fields, "started_at": CRAWL_START, "finished_at": finished_at}


def test_contact_range_coverage(spark, source):
    source_dir = source(
        directory_entries=[
            make_directory_entry(n, "Ada", contactnumber=n)
            for n in ("81034300", "81035299", "98999999", "99000000")
        ],
        mobile_numbers=[
            make_contact("R1", n)
            for n in ("81034300", "81034300", "81035300", " 98999999")
        ],
    )
    blocks = rows(contact_range_coverage(spark, source_dir))
    assert len(blocks) == 17_966
    assert [block for block in blocks if any(block[2:])] == [
        ("81034300", "81035299", 2, 1, 1),
        ("81035300", "81036299", 0, 1, 0),
        ("98999300", "98999999", 1, 0, 1),
    ]


def test_landing_reconciliation(spark, source):
    source_dir = source(
        feed_pages=[
            make_page(1, "R1", 1, make_response_body("a", "b", "b", "c")),
            make_page(2, "R2", 1, make_response_body()),
            make_page(3, "R3", 1, "{}"),
        ],
        hdb_resale=[
            *map(delivery, ["a", "a", "z", None]),
            delivery("b", "R2"),
            delivery("y", "R3"),
        ],
        hdb_rental=[delivery("c")],
    )
    assert rows(landing_reconciliation(spark, source_dir)) == [
        ("hdb_resale", "R1", 1, 2, 1),
        ("hdb_resale", "R2", 0, 0, 1),
    ]


def test_agent_fetch_backlog(spark, source):
    dates_by_id = {
        "too old": "2022-12-31",
        "first": "2023-01-01",
        "last": "2023-12-31",
        "after": "2024-01-01",
    }
    source_dir = source(
        agents=[make_agent("R1"), make_agent("R2"), make_agent("R3")],
        hdb_resale=[
            delivery(id, transactiondate=transaction_date)
            for id, transaction_date in dates_by_id.items()
        ],
        fetch_log=[
            make_crawl_log_entry(1, 1, 1, "R1", datetime(2023, 12, 31, 23)),
            make_crawl_log_entry(2, 1, 2, "R2", datetime(2024, 3, 13)),
            make_crawl_log_entry(2, 2, 2, "R3", None),
        ],
    )
    assert rows(agent_fetch_backlog(spark, source_dir)) == [
        ("R1", date(2023, 12, 31), 73, 2, approx(0.4)),
        ("R2", date(2024, 3, 13), 0, 0, 0),
        ("R3", None, None, None, None),
    ]


def test_run_restart_points(spark, source):
    log = [
        make_crawl_log_entry(1, n, 300, f"R{n}", None if n == 151 else CRAWL_START)
        for n in range(1, 221)
    ]
    log += [make_crawl_log_entry(2, n, 2, f"R{n}") for n in (1, 2, 2)] + [
        make_crawl_log_entry(3, 2, 5, "R2")
    ]
    assert rows(run_restart_points(spark, source(fetch_log=log))) == [
        (1, 300, 219, 150, False, 100, "R100"),
        (2, 2, 2, 2, True, 2, "R2"),
        (3, 5, 1, 0, False, 0, None),
    ]


def test_directory_changes(spark, source):
    before = [("left", "Ada", "L1"), ("moved", "Bo", "L1"), ("same", None, None)]
    after = [
        ("joined", "Cy", "L2"),
        ("moved", "BO", "L2"),
        ("moved", "Bo", None),
        ("same", None, None),
    ]
    entries = [
        make_directory_entry(agent, name, snapshot_date, licensenumber=licence)
        for snapshot_date, snapshot_rows in ((JANUARY, before), (APRIL, after))
        for agent, name, licence in snapshot_rows
    ]
    assert rows(directory_changes(spark, source(directory_entries=entries))) == [
        (APRIL, "joined", "added", None, None, "L2"),
        (APRIL, "left", "removed", None, "L1", None),
        (APRIL, "moved", "changed", "licensenumber,name", "L1", "L2"),
    ]


def test_directory_pages(spark, source):
    entries = [
        make_directory_entry("R1", None),
        make_directory_entry("R2", "ada"),
        make_directory_entry("R3", "Zed"),
        make_directory_entry("R4", "Al", JANUARY),
    ]
    paginated_rows = rows(
        directory_pages(
            spark,
            source(directory_entries=entries + [make_directory_entry("R5", "Bo")] * 99),
        )
    )
    assert [row[:3] for row in paginated_rows[98:]] == [
        (1, 99, "Bo"),
        (1, 100, "Zed"),
        (2, 1, "ada"),
        (2, 2, None),
    ]


def test_agent_transaction_pages(spark, source):
    transactions = [delivery(f"t{n:02d}") for n in range(99)] + [
        delivery(None),
        delivery("other", "R2"),
    ]
    transactions += [
        delivery("undated", transactiondate=None),
        delivery("z", transactiondate="2024-01-01"),
    ]
    paginated_rows = [
        row[1:5]
        for row in rows(agent_transaction_pages(spark, source(hdb_resale=transactions)))
    ]
    assert paginated_rows[:2] == [("R1", 1, 1, "z"), ("R1", 1, 2, "t00")]
    assert paginated_rows[99:] == [
        ("R1", 1, 100, "t98"),
        ("R1", 2, 1, None),
        ("R1", 2, 2, "undated"),
        ("R2", 1, 1, "other"),
    ]


def test_mart_fanout_audit(spark, market):
    assert rows(mart_fanout_audit(spark, market)) == [
        ("hdb_resale", 1, 1, 2, 2),
        ("hdb_resale", 3, 1, 2, 6),
        ("private_sale", 1, 2, 1, 2),
        ("private_sale", 3, 2, 1, 6),
    ]


def test_market_totals(spark, market):
    totals = rows(market_totals(spark, market))
    assert len(totals) == 22
    assert [row for row in totals if row[0] in (0, 5, 6, 7)] == [
        (0, "hdb_resale", "Outer", 2023, 1, 1, 0),
        (0, "hdb_resale", "Outer", 2024, 3, 2, 2),
        (0, "private_sale", None, 2024, 1, 1, 1),
        (0, "private_sale", None, None, 1, 1, 1),
        (5, None, "Outer", None, 4, 3, 2),
        (5, None, None, None, 2, 2, 1),
        (6, None, None, 2023, 1, 1, 0),
        (6, None, None, 2024, 4, 2, 2),
        (6, None, None, None, 1, 1, 1),
        (7, None, None, None, 6, 4, 2),
    ]


def test_top_agents_by_area(spark, market):
    assert rows(top_agents_by_area(spark, market)) == [
        ("D:1", 2024, 1, "R1", "Agent 1", "Oak", 1, 1),
        ("T:ALDER", 2023, 1, "R9", None, None, 1, 1),
        ("T:ALDER", 2024, 1, "R1", "Agent 1", "Oak", 2, approx(2 / 3)),
        ("T:ALDER", 2024, 2, "R3", "Agent 3", "Oak", 1, approx(1 / 3)),
    ]


def test_area_concentration(spark, market):
    assert rows(area_concentration(spark, market)) == [
        ("D:1", 2024, 1, 1, 1, "L1", 1),
        ("T:ALDER", 2024, 3, 2, approx(5 / 9), "L1", approx(2 / 3)),
    ]


def test_agency_productivity(spark, market):
    assert rows(agency_productivity(spark, market)) == [
        ("L1", 3, 2, 3, 1, 0, 3),
        ("L2", 1, 0, 1, 1, 1, 1),
    ]


def test_reporting_lag(spark, market):
    assert rows(reporting_lag(spark, market)) == [
        ("hdb_resale", date(2024, 1, 1), 4, 2, 10, 10),
        ("private_sale", date(2024, 1, 1), 1, -186, -186, -186),
    ]


def test_agent_scorecard(spark, market):
    assert rows(agent_scorecard(spark, market)) == [
        ("R1", True, 2, 0, 0, 1, 3, date(2024, 1, 1), date(2024, 7, 9), 2, "T:ALDER"),
        ("R2", True, 0, 0, 0, 1, 1, None, None, 1, "D:1"),
        ("R3", True, 1, 0, 0, 0, 1, date(2024, 1, 4), date(2024, 1, 4), 1, "T:ALDER"),
        ("R4", True, 0, 0, 0, 0, 0, None, None, 0, None),
        (
            "R9",
            False,
            1,
            0,
            0,
            0,
            1,
            date(2023, 12, 26),
            date(2023, 12, 26),
            1,
            "T:ALDER",
        ),
    ]


def test_agent_cohort_retention(spark, market):
    assert rows(agent_cohort_retention(spark, market)) == [
        (date(2023, 10, 1), 0, 1, 1, 1),
        (date(2024, 1, 1), 0, 2, 2, 1),
        (date(2024, 1, 1), 2, 2, 1, 0.5),
    ]


def test_stream_region_volume(spark, market):
    assert rows(stream_region_volume(spark, market)) == [
        ("hdb_resale", "North", date(2023, 12, 1), 1),
        ("hdb_resale", "North", date(2024, 1, 1), 3),
        ("private_sale", None, date(2024, 7, 1), 1),
    ]


def test_shared_contact_numbers(spark, source):
    directory_contacts = [
        ("R2", JANUARY, "8000 0001"),
        ("R3", APRIL, "80000001"),
        ("R4", APRIL, "8000-0001"),
    ]
    directory_contacts.append(("R5", APRIL, "+6580000001"))
    mobile_by_agent = {
        "R1": "80000001",
        "R7": "90000000",
        "R6": "90000000",
        None: "6580000001",
    }
    source_dir = source(
        directory_entries=[
            make_directory_entry(agent, "Ada", snapshot_date, contactnumber=phone)
            for agent, snapshot_date, phone in directory_contacts
        ],
        mobile_numbers=[make_contact(*pair) for pair in mobile_by_agent.items()],
    )
    assert rows(shared_contact_numbers(spark, source_dir)) == [
        ("80000001", 4, "R1", 2),
        ("90000000", 2, "R6", 0),
    ]


def test_co_broking_pairs_and_influence(spark, source):
    agents_by_transaction = {
        "ab": "AB",
        "again": "BAA",
        "bc": "BC",
        "clash": "ABC",
        None: "AC",
    }
    source_dir = source(
        hdb_resale=[
            delivery(id, agent)
            for id, agents in agents_by_transaction.items()
            for agent in agents
        ],
        private_sale=[delivery("ab", agent) for agent in "AB"],
        agents=[make_agent(agent, licensenumber="L1") for agent in "AB"],
    )
    assert rows(co_broking_pairs(spark, source_dir)) == [
        ("A", "B", 3, 2, True),
        ("B", "C", 1, 1, False),
    ]
    assert rows(co_broking_influence(spark, source_dir, iterations=1)) == [
        ("A", 1, 3, approx(0.05 + 0.85 / 4)),
        ("B", 2, 4, approx(0.05 + 0.85 * 2 / 3)),
        ("C", 1, 1, approx(0.05 + 0.85 / 12)),
    ]


def make_page_with_latency(
    offset_seconds: int, latency_ms: float | None, body: str | None, **fields
) -> dict:
    received_at = latency_ms and CRAWL_START + timedelta(
        seconds=offset_seconds, milliseconds=latency_ms
    )
    return make_page(offset_seconds, "R1", 1, body, received_at=received_at, **fields)


def test_fetch_time_model(spark, source):
    pages = [
        make_page_with_latency(n, ms, make_response_body(*"t" * n))
        for n, ms in enumerate([100, 130, 130, None])
    ]
    pages += [
        make_page_with_latency(8, 999, "<html>"),
        make_page_with_latency(9, 50, make_response_body(), feed="private_sale"),
    ]
    assert rows(fetch_time_model(spark, source(feed_pages=pages))) == [
        ("hdb_resale", 3, approx(105), approx(15), approx(0.75)),
        ("private_sale", 1, None, None, None),
    ]


def test_stream_fetch_health(spark, source):
    pages = [
        make_page_with_latency(0, 100, make_response_body("a", "b")),
        make_page_with_latency(1, 200.5, make_response_body("c"), http_status=500),
    ]
    pages += [
        make_page_with_latency(299, None, "{}"),
        make_page_with_latency(300, None, None, http_status=None),
    ]
    assert rows(stream_fetch_health(spark, source(feed_pages=pages))) == [
        ("hdb_resale", CRAWL_START, 3, 2, 3, approx(150.25)),
        ("hdb_resale", CRAWL_START + timedelta(minutes=5), 1, 1, 0, None),
    ]
