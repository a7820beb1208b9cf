"""Staging models: rename and cast raw columns, and deduplicate feeds to one row per transaction.

Columns are defined as SQL expressions so that :func:`build_staging_queries` can reuse them for views.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from brokerlake.feeds import (
    DETAIL_FIELDS,
    FEEDS,
    HDB_FEEDS,
    ACCESSED_AT_COL,
    unified_select_exprs,
)
from brokerlake.functions.parsing import (
    calendar_day,
    district_number,
    stamp_time,
    sql_string_literal,
)
from brokerlake.operators.dedup import first_per_key
from brokerlake.sources.tables import read_deliveries, read_table

PHOTO_URL_PREFIX = "https://register.example/profile/"

# Keep the earliest load of each transaction. Rows from the same write share a timestamp, so the
# other raw columns act as tie-breakers and make the result independent of input order.
DELIVERY_ORDER = (ACCESSED_AT_COL, *DETAIL_FIELDS, "registrationnumber")

TRANSACTION_COLUMNS = {
    "hdb_or_private": "substring_index(feed, '_', 1)",
    "rental_or_resale": "substring_index(feed, '_', -1)",
    "transaction_id": "id",
    "transaction_date": calendar_day("transactiondate"),
    "property_town": "town",
    "property_district_number": district_number("district"),
    "property_general_location": "generallocation",
    "property_type": "IF(startswith(feed, 'hdb'), 'HDB', property)",
    "client": "client",
    "transaction_type": "IF(feed = 'hdb_resale', 'Resale', rentaltype)",
    "agent_registration_number": "registrationnumber",
    "last_updated_at_utc": ACCESSED_AT_COL,
}

CONTACT_COLUMNS = {
    "agent_mobile_number": "mobile_number",
    "agent_id": "id",
    "agent_registration_number": "registration_number",
    "mobile_number_last_updated_at": ACCESSED_AT_COL,
}


def _agent_columns(photo_url_prefix: str) -> dict[str, str]:
    return {
        "agent_id": "id",
        "agent_registration_number": "registrationnumber",
        "agent_name": "name",
        "agent_alias": "businessname",
        "agent_registration_validity_from": calendar_day("validitydatestart"),
        "agent_registration_validity_to": calendar_day("validitydateend"),
        "agent_awards": "awards",
        "agent_disciplinary_actions": "disciplinaryactions",
        "agent_photo_url": f"concat({sql_string_literal(photo_url_prefix)}, id, '/photo')",
        "agency_name": "currentea",
        "agency_license_number": "licensenumber",
        "last_updated_at_utc": stamp_time(ACCESSED_AT_COL),
    }


def _feed_columns(feed: str) -> dict[str, str]:
    private_only_cols = ("property_district_number", "property_general_location")
    excluded_cols = private_only_cols if feed in HDB_FEEDS else ("property_town",)
    return {
        name: sql
        for name, sql in TRANSACTION_COLUMNS.items()
        if name not in excluded_cols
    }


def _select_list(columns: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]


def get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest-loaded raw row per feed and id. Null ids count as one id per feed."""
    return first_per_key(deliveries, ["id", "feed"], DELIVERY_ORDER)


def cast_deliveries(deliveries: DataFrame, *raw_columns: str) -> DataFrame:
    """Rename and cast delivery columns without deduplicating, passing ``raw_columns`` through."""
    return deliveries.selectExpr(*_select_list(TRANSACTION_COLUMNS), *raw_columns)


def stage_feed(deliveries: DataFrame, feed: str) -> DataFrame:
    """Deduplicate and stage one feed's deliveries, keeping only the location columns it provides."""
    return get_earliest_deliveries(deliveries).selectExpr(
        *_select_list(_feed_columns(feed))
    )


def stage_agents(
    agents: DataFrame, photo_url_prefix: str = PHOTO_URL_PREFIX
) -> DataFrame:
    """Rename and cast raw agent columns and add a photo URL. Duplicate agents are kept."""
    return agents.selectExpr(*_select_list(_agent_columns(photo_url_prefix)))


def stage_contacts(mobile_numbers: DataFrame) -> DataFrame:
    """Rename raw contact columns. An agent's older numbers are kept."""
    return mobile_numbers.selectExpr(*_select_list(CONTACT_COLUMNS))


def build_staging_queries(
    raw_schema: str, photo_url_prefix: str = PHOTO_URL_PREFIX
) -> dict[str, str]:
    """Build the SQL query for each staging model over the raw tables in a catalog schema."""

    def build_select(columns: Mapping[str, str], relation: str) -> str:
        return f"SELECT {', '.join(_select_list(columns))} FROM {relation}"

    queries = {
        "stg_agents": build_select(
            _agent_columns(photo_url_prefix), f"{raw_schema}.agents"
        ),
        "stg_mobile_numbers": build_select(
            CONTACT_COLUMNS, f"{raw_schema}.mobile_numbers"
        ),
    }
    row_number_expr = (
        f"row_number() OVER (PARTITION BY id ORDER BY {', '.join(DELIVERY_ORDER)})"
    )
    for feed in FEEDS:
        deliveries_sql = (
            f"SELECT {', '.join(unified_select_exprs(feed))} FROM {raw_schema}.{feed}"
        )
        earliest_sql = f"(SELECT *, {row_number_expr} AS place FROM ({deliveries_sql})) WHERE place = 1"
        queries[f"stg_{feed}"] = build_select(_feed_columns(feed), earliest_sql)
    return queries


def stg_agents(
    spark: SparkSession, source: str, photo_url_prefix: str = PHOTO_URL_PREFIX
) -> DataFrame:
    """Stage raw agents with model column names, parsed dates and a photo URL."""
    return stage_agents(read_table(spark, source, "agents"), photo_url_prefix)


def stg_mobile_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Stage all raw contact rows with model column names."""
    return stage_contacts(read_table(spark, source, "mobile_numbers"))


def stg_hdb_rental(spark: SparkSession, source: str) -> DataFrame:
    """Stage public-housing rentals, keeping the earliest-loaded row per transaction."""
    return stage_feed(read_deliveries(spark, source, ["hdb_rental"]), "hdb_rental")


def stg_hdb_resale(spark: SparkSession, source: str) -> DataFrame:
    """Stage public-housing resales, keeping the earliest-loaded row per transaction."""
    return stage_feed(read_deliveries(spark, source, ["hdb_resale"]), "hdb_resale")


def stg_private_rental(spark: SparkSession, source: str) -> DataFrame:
    """Stage private rentals, keeping the earliest-loaded row per transaction."""
    return stage_feed(
        read_deliveries(spark, source, ["private_rental"]), "private_rental"
    )


def stg_private_sale(spark: SparkSession, source: str) -> DataFrame:
    """Stage private sales, keeping the earliest-loaded row per transaction."""
    return stage_feed(read_deliveries(spark, source, ["private_sale"]), "private_sale")
