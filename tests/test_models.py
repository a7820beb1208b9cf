"""Edge-case tests for the models, using hand-written rows. Phone numbers are fictitious."""

import pytest

from brokerlake.models.dimensions import dim_agencies, dim_districts, dim_towns
from brokerlake.models.fact import fact_property_transactions, read_fact
from brokerlake.models.mart import mart_deduplicated, mart_property_transactions
from brokerlake.models.staging import stg_agents, stg_hdb_resale
from brokerlake.operators.joins import BROADCAST_LIMIT_SETTING
from brokerlake.session import session_settings
from tests.support import (
    make_agent,
    assert_matches_definition,
    make_contact,
    delivery,
    rows,
)

DISTRICTS = [
    {
        "property_district_number": 9,
        "region": "Centre",
        "central_region_category": "Inner",
    }
]
TOWNS = [
    {"property_town": "ALDER", "region": "North", "central_region_category": "Outer"},
    {"property_town": "UNUSED", "region": "West", "central_region_category": "Outer"},
]


def test_dedup_keeps_earliest_load_and_breaks_ties_by_smallest_row(spark, source):
    source_dir = source(
        hdb_resale=[
            delivery("corrected", stamp="2024-02-05 00:00:00 ", client="Buyer"),
            delivery("corrected", stamp="2024-01-05 00:00:00 ", client="Seller"),
            delivery("shared", "R1", client="Buyer"),
            delivery("shared", "R2", client=None),
            delivery(None, "R4"),
            delivery(None, "R3"),
        ]
    )
    actual = rows(
        stg_hdb_resale(spark, source_dir),
        "transaction_id",
        "client",
        "agent_registration_number",
    )
    assert actual == [
        ("corrected", "Seller", "R1"),
        ("shared", None, "R2"),
        (None, None, "R3"),
    ]


def test_id_in_multiple_feeds_keeps_one_tagged_row_per_feed(spark, source):
    records = [delivery("t", property="Villa", rentaltype="Whole")]
    fact_df = read_fact(
        spark,
        source(
            hdb_resale=records,
            hdb_rental=records,
            private_rental=records,
            private_sale=records,
        ),
    )
    assert rows(
        fact_df,
        "hdb_or_private",
        "rental_or_resale",
        "property_type",
        "transaction_type",
    ) == [
        ("hdb", "rental", "HDB", "Whole"),
        ("hdb", "resale", "HDB", "Resale"),
        ("private", "rental", "Villa", "Whole"),
        ("private", "sale", "Villa", "Whole"),
    ]


def test_joins_fan_out_in_full_mart_but_not_in_deduplicated_mart(spark, source):
    source_dir = source(
        private_sale=[
            delivery(location, district="09", generallocation=location)
            for location in "abc"
        ],
        agents=[make_agent("R1")],
        mobile_numbers=[
            make_contact("R1", "80000002"),
            make_contact("R1", "80000003", "2025-01-01 00:00:00 "),
        ],
        districts=DISTRICTS,
    )
    assert (
        mart_property_transactions(spark, source_dir)
        .filter("transaction_id = 'a'")
        .count()
        == 2 * 3
    )
    columns = ("transaction_id", "agent_mobile_number", "property_region")
    deduplicated_df = mart_deduplicated(spark, source_dir)
    assert rows(deduplicated_df, *columns) == [
        (location, "80000003", "Centre") for location in "abc"
    ]


@pytest.mark.parametrize("job", [mart_property_transactions, mart_deduplicated])
def test_marts_match_definition_with_broadcast_disabled(spark, odd, job):
    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        assert_matches_definition(job(spark, odd), odd, job.__name__)


def test_district_zero_matches_every_row_without_a_district(spark, source):
    source_dir = source(
        private_sale=[
            delivery(location, district="00", generallocation=location)
            for location in "ab"
        ],
        hdb_resale=[delivery("flat", "unlisted", town="ALDER")],
        towns=TOWNS,
    )
    flats_df = mart_property_transactions(spark, source_dir).filter(
        "transaction_id = 'flat'"
    )
    actual = rows(flats_df, "property_region", "agent_registration_number", "agent_id")
    assert actual == [("North", "unlisted", None)] * 2


def test_location_dimensions_contain_observed_values_in_sorted_order(spark, source):
    source_dir = source(
        hdb_rental=[
            delivery(str(town), town=town) for town in ("alder", None, "ALDER", "")
        ],
        private_sale=[
            delivery(district, district=district) for district in ("10", "D9", " 9")
        ],
        districts=DISTRICTS,
        towns=TOWNS,
    )
    towns = [
        (row.property_town, row.region)
        for row in dim_towns(spark, source_dir).collect()
    ]
    assert towns == [("", None), ("ALDER", "North"), ("alder", None)]
    districts = [
        (row.property_district_number, row.region)
        for row in dim_districts(spark, source_dir).collect()
    ]
    assert districts == [(9, "Centre"), (10, None)]


def test_agencies_are_grouped_by_licence_and_name(spark, source):
    old, new = ({"licensenumber": "L1", "currentea": name} for name in ("Old", "New"))
    source_dir = source(
        agents=[
            make_agent("R1", **old),
            make_agent("R1", **old),
            make_agent("R2", **new),
            make_agent("R3", id=None),
        ]
    )
    counts = rows(dim_agencies(spark, source_dir), "agency_name", "count_agents")
    assert counts == [("New", 1), ("Old", 1), (None, 0)]


def test_photo_url_is_null_without_agent_id(spark, source):
    staged_df = stg_agents(
        spark,
        source(agents=[make_agent("R1", id="7"), make_agent("R2", id=None)]),
        "photos/o'k/",
    )
    assert rows(staged_df, "agent_photo_url") == [("photos/o'k/7/photo",), (None,)]


def test_stored_model_is_overwritten_on_each_run(spark, source, store):
    fact_property_transactions(spark, source(hdb_resale=[delivery("old")]), store.root)
    fact_property_transactions(spark, source(hdb_resale=[delivery("new")]), store.root)
    assert rows(store.read("fact_property_transactions"), "transaction_id") == [
        ("new",)
    ]
