"""Tests for the data quality audits, using hand-written rows. The JSON bodies are synthetic edge cases."""

import json

from brokerlake.quality.landing import page_schema_drift
from brokerlake.quality.loads import (
    dual_representation,
    ignored_corrections,
    load_batch_audit,
)
from brokerlake.quality.models import model_tests, unmapped_locations
from brokerlake.quality.values import raw_column_profile
from tests.support import make_agent, delivery, make_page, rows

JANUARY, MARCH, MAY = (f"2024-0{month}-05 00:00:00 " for month in (1, 3, 5))


def test_schema_drift_infers_json_types_of_edge_case_values(spark, source):
    edge_cases = {
        "quoted": "9",
        "empty": "",
        "like a key": '":',
        "long": '\\"' * 50_000,
        "flag": False,
    }
    body = (
        '{"data":['
        + json.dumps(edge_cases)
        + ',{"quoted" : 9,"huge":1e999,"nested":{"k":1,"k":2}}]}'
    )
    drift_df = page_schema_drift(
        spark, source(feed_pages=[make_page(1, "R1", 1, body)])
    )
    assert set(rows(drift_df, "json_key", "json_type")) == {
        *((key, "string") for key in ("quoted", "empty", "like a key", "long")),
        ("flag", "boolean"),
        ("quoted", "number"),
        ("huge", "number"),
        ("nested", "object"),
    }


def test_only_latest_delivery_from_retained_agent_counts_as_correction(spark, source):
    deliveries = [
        delivery("changed", "R1", JANUARY, town="ALDER"),
        delivery("changed", "R1", MAY, town=None),
        delivery("changed", "R2", MAY, town="BIRCH"),
        delivery("changed back", "R1", JANUARY, town="ALDER"),
        delivery("changed back", "R1", MARCH, town="BIRCH"),
        delivery("changed back", "R1", MAY, town="ALDER"),
    ]
    corrections_df = ignored_corrections(spark, source(hdb_resale=deliveries))
    assert rows(corrections_df) == [
        ("hdb_resale", "changed", "town", "ALDER", None, MAY)
    ]


def test_dual_representation_requires_both_sides_in_same_batch(spark, source):
    deliveries = [
        delivery("dual", stamp=MARCH, client="SELLER "),
        delivery("dual", stamp=MARCH, client="Buyer"),
        delivery("corrected", stamp=JANUARY, client="Seller"),
        delivery("corrected", stamp=MARCH, client="Buyer"),
    ]
    flagged_df = dual_representation(spark, source(hdb_resale=deliveries))
    assert rows(flagged_df, "id", "sides") == [("dual", "buyer|seller")]


def test_load_audit_counts_null_id_new_redelivered_and_duplicate_rows(spark, source):
    deliveries = [delivery("old", stamp=JANUARY)]
    deliveries += [delivery(id, stamp=MAY) for id in ("old", "new", "new", "new", None)]
    audit_df = load_batch_audit(spark, source(hdb_resale=deliveries))
    actual = rows(
        audit_df,
        "load_stamp",
        "null_id_rows",
        "new_ids",
        "redelivered_ids",
        "extra_rows",
    )
    assert actual == [(JANUARY, 0, 1, 0, 0), (MAY, 1, 1, 1, 2)]


def test_suggestion_edit_distance_counts_characters_not_bytes(spark, source):
    source_dir = source(
        hdb_resale=[delivery(town, town=town) for town in (" cote", "COTES EAST")],
        towns=[
            {
                "property_town": "CÔTÉ",
                "region": "West",
                "central_region_category": "Outer",
            }
        ],
    )
    actual = rows(
        unmapped_locations(spark, source_dir),
        "location_value",
        "suggestion",
        "edit_distance",
    )
    assert actual == [(" cote", "CÔTÉ", 2), ("COTES EAST", None, None)]


def test_valid_data_passes_all_model_tests(spark, source):
    results_df = model_tests(
        spark, source(hdb_resale=[delivery("t", "R1")], agents=[make_agent("R1")])
    )
    assert rows(results_df, "failures", "passed") == [(0, True)] * 10


def test_column_profile_includes_empty_tables(spark, source):
    profile_df = raw_column_profile(spark, source())
    assert (
        rows(profile_df, "row_count", "top_value", "top_count") == [(0, None, 0)] * 47
    )
