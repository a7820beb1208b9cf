"""The agent, agency, district and town dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, desc

from brokerlake.feeds import HDB_FEEDS, PRIVATE_FEEDS
from brokerlake.models.fact import AGENT_COL, read_fact
from brokerlake.models.staging import stg_agents, stg_mobile_numbers
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.joins import left_join_many_to_many
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table

LICENSE_COL = "agency_license_number"
VALID_FROM_COL = "agent_registration_validity_from"
VALID_TO_COL = "agent_registration_validity_to"

AGENT_COLUMNS = (
    "agent_id",
    AGENT_COL,
    "agent_name",
    "agent_alias",
    VALID_FROM_COL,
    VALID_TO_COL,
    "agent_photo_url",
    "agent_mobile_number",
    LICENSE_COL,
    "agency_name",
)


def build_dim_agents(agents: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join staged agents to contacts on ``agent_id``: one row per match, or one with a null number."""
    mobile_numbers = contacts.select("agent_id", "agent_mobile_number")
    return left_join_many_to_many(agents, mobile_numbers, "agent_id").select(
        *AGENT_COLUMNS
    )


def build_dim_agencies(agents: DataFrame) -> DataFrame:
    """Aggregate agent count and validity range by licence and name. A licence with two names gets two rows."""
    return agents.groupBy(LICENSE_COL, "agency_name").agg(
        count_distinct("agent_id").alias("count_agents"),
        F.min(VALID_FROM_COL).alias(f"earliest_{VALID_FROM_COL}"),
        F.max(VALID_TO_COL).alias(f"latest_{VALID_TO_COL}"),
    )


def build_dim_districts(fact: DataFrame, districts: DataFrame) -> DataFrame:
    """Return each distinct district and general location in the fact table, with its region if mapped."""
    return _build_location_dimension(
        fact, districts, "property_district_number", "property_general_location"
    )


def build_dim_towns(fact: DataFrame, towns: DataFrame) -> DataFrame:
    """Return each distinct town in the fact table, without normalization, with its region if mapped."""
    return _build_location_dimension(fact, towns, "property_town")


def _build_location_dimension(
    fact: DataFrame, lookup: DataFrame, join_key: str, *attribute_cols: str
) -> DataFrame:
    locations = (
        fact.select(join_key, *attribute_cols)
        .filter(col(join_key).isNotNull())
        .distinct()
    )
    return locations.join(lookup, join_key, "left")


def get_latest_contacts(contacts: DataFrame) -> DataFrame:
    """Return the most recently updated staged contact for each registration number."""
    order = [desc("mobile_number_last_updated_at"), "agent_mobile_number", "agent_id"]
    return first_per_key(contacts, [AGENT_COL], order)


def deduplicate_agents(agents: DataFrame) -> DataFrame:
    """Keep one staged agent per registration number, preferring rows with non-null values."""
    order = [asc_nulls_last(name) for name in agents.columns if name != AGENT_COL]
    return first_per_key(agents.filter(col(AGENT_COL).isNotNull()), [AGENT_COL], order)


def build_agent_profiles(agents: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return one agent dimension row per registration number, with its latest mobile number."""
    mobile_numbers = get_latest_contacts(contacts).select(
        AGENT_COL, "agent_id", "agent_mobile_number"
    )
    return (
        deduplicate_agents(agents)
        .join(mobile_numbers, [AGENT_COL, "agent_id"], "left")
        .select(*AGENT_COLUMNS)
    )


def get_agency_memberships(agents: DataFrame) -> DataFrame:
    """Return the distinct pairs of registration number and agency licence among staged agents."""
    return agents.select(AGENT_COL, LICENSE_COL).dropna().distinct()


def dim_agents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of agents and their mobile numbers.

    An agent appears once per contact row, so ``agent_id`` is not a unique key.
    """
    dim_df = build_dim_agents(
        stg_agents(spark, source), stg_mobile_numbers(spark, source)
    )
    return TableStore(spark, target).replace("dim_agents", dim_df)


def dim_agencies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of agencies and their agent counts.

    One row per licence and name, with the earliest start and latest end of its agents' registrations.
    """
    dim_df = build_dim_agencies(stg_agents(spark, source))
    return TableStore(spark, target).replace("dim_agencies", dim_df)


def dim_districts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension table of districts with private property transactions.

    One row per district and general location, sorted by district. Unmapped districts have a null region.
    """
    fact = read_fact(spark, source, PRIVATE_FEEDS)
    dim_df = build_dim_districts(fact, read_table(spark, source, "districts"))
    stored_df = TableStore(spark, target).replace("dim_districts", dim_df)
    return stored_df.orderBy("property_district_number", "property_general_location")


def dim_towns(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the dimension table of towns with public housing transactions.

    One row per spelling, sorted by town. Spellings missing from the lookup table have a null region.
    """
    dim_df = build_dim_towns(
        read_fact(spark, source, HDB_FEEDS), read_table(spark, source, "towns")
    )
    return (
        TableStore(spark, target).replace("dim_towns", dim_df).orderBy("property_town")
    )


def latest_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Return the most recently loaded mobile number for each agent."""
    return get_latest_contacts(stg_mobile_numbers(spark, source))
