"""Denormalized marts: transactions enriched with agent, agency, contact number and region.

``mart_property_transactions`` joins the dimensions without deduplicating them, so a transaction fans
out to each of its agent's rows and each location of its district. ``mart_deduplicated`` has the same
columns with exactly one row per transaction, and should be used for counts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from brokerlake.models.dimensions import (
    AGENT_COLUMNS,
    build_agent_profiles,
    build_dim_agents,
    build_dim_districts,
    build_dim_towns,
)
from brokerlake.models.fact import AGENT_COL, FACT_CATEGORIES, read_fact, store_fact
from brokerlake.models.staging import PHOTO_URL_PREFIX, stg_agents, stg_mobile_numbers
from brokerlake.operators.bloom import flag_possible_matches
from brokerlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_clustered,
    join_null_safe,
    left_join_many_to_many,
)
from brokerlake.operators.lineage import materialize
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_lookups

MART_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_type",
    "hdb_or_private",
    "rental_or_resale",
    "property_town",
    "property_district_number",
    "property_general_location",
    "property_region",
    "property_central_region_category",
    "property_type",
    "client",
    *AGENT_COLUMNS,
)

PROFILE_DETAIL_COLUMNS = tuple(name for name in AGENT_COLUMNS if name != AGENT_COL)
REGION_COLUMNS = ("property_region", "property_central_region_category")

# Sentinel join keys used by the full mart for transactions with a null district or town.
NO_DISTRICT = 0
NO_TOWN = " "


def _join_regions(
    df: DataFrame,
    districts: DataFrame,
    district_key: Column,
    towns: DataFrame,
    town_key: Column,
) -> DataFrame:
    """Add region and category from the matching district rows, falling back to the town's."""
    attributes = ("region", "central_region_category")

    def prefix_columns(lookup: DataFrame, key: str, prefix: str) -> DataFrame:
        renamed = (col(name).alias(f"{prefix}_{name}") for name in attributes)
        return lookup.select(col(key).alias(prefix), *renamed)

    district_lookup = prefix_columns(districts, "property_district_number", "_district")
    town_lookup = prefix_columns(towns, "property_town", "_town")
    joined = df.join(district_lookup, district_key == col("_district"), "left").join(
        town_lookup, town_key == col("_town"), "left"
    )
    region_cols = (
        coalesce(f"_district_{name}", f"_town_{name}").alias(f"property_{name}")
        for name in attributes
    )
    return joined.select(*df.columns, *region_cols)


def with_regions(fact: DataFrame, districts: DataFrame, towns: DataFrame) -> DataFrame:
    """Add region and category from the two lookups without dropping or duplicating rows."""
    district_key = col("property_district_number")
    town_key = col("property_town")
    return _join_regions(fact, districts, district_key, towns, town_key)


def read_regional_fact(spark: SparkSession, source: str) -> DataFrame:
    """Read the fact table and add each row's region and category."""
    return with_regions(read_fact(spark, source), *read_lookups(spark, source))


def build_mart_dimensions(
    spark: SparkSession,
    source: str,
    fact: DataFrame,
    photo_url_prefix: str = PHOTO_URL_PREFIX,
) -> dict[str, DataFrame]:
    """Build the three dimensions joined by the full mart, keyed by table name."""
    agents = stg_agents(spark, source, photo_url_prefix)
    districts, towns = read_lookups(spark, source)
    return {
        "dim_agents": build_dim_agents(agents, stg_mobile_numbers(spark, source)),
        "dim_districts": build_dim_districts(fact, districts),
        "dim_towns": build_dim_towns(fact, towns),
    }


def build_mart(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join each fact row to every matching dimension row from :func:`build_mart_dimensions`.

    Pass materialized dimensions so their sizes are known. Small ones are broadcast, which avoids
    shuffling the fact table. If the agent dimension is too large to broadcast, the fact table is
    shuffled once, and skewed agents with many transactions or contact rows are split across tasks.
    """
    district_key = coalesce("property_district_number", lit(NO_DISTRICT))
    town_key = coalesce("property_town", lit(NO_TOWN))
    agents = dimensions["dim_agents"]
    if fits_broadcast(agents):
        with_agents = fact.join(broadcast(agents), AGENT_COL, "left")
    else:
        with_agents = left_join_many_to_many(fact, agents, AGENT_COL)
    districts, towns = (
        broadcast_if_small(dimensions[name]) for name in ("dim_districts", "dim_towns")
    )
    return _join_regions(with_agents, districts, district_key, towns, town_key).select(
        *MART_COLUMNS
    )


def join_profiles(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join the materialized agent ``profiles``, broadcasting them if small to avoid a shuffle."""
    return fact.join(broadcast_if_small(profiles), AGENT_COL, "left")


def cluster_with_profiles(fact: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join agent profiles and cluster rows by agent so that each profile is repeated in few files."""
    return join_clustered(fact, profiles, AGENT_COL, FACT_CATEGORIES)


def renew_profiles(
    mart: DataFrame, profiles: DataFrame, agents: DataFrame
) -> DataFrame:
    """Refresh the profile columns for ``agents``, which must be distinct. Almost no other rows are shuffled."""
    updates = materialize(agents.join(profiles, AGENT_COL, "left"))
    if fits_broadcast(updates):
        packed = updates.select(
            AGENT_COL, struct(*PROFILE_DETAIL_COLUMNS).alias("_new")
        )
        new = col("_new")
        updated_cols = {
            name: when(new.isNull(), col(name)).otherwise(new[name])
            for name in PROFILE_DETAIL_COLUMNS
        }
        return (
            join_null_safe(mart, broadcast(packed), [AGENT_COL], "left")
            .withColumns(updated_cols)
            .drop("_new")
        )
    flagged = flag_possible_matches(mart, updates, AGENT_COL, updates.count())
    refreshed = cluster_with_profiles(
        flagged.filter("maybe").drop("maybe", *PROFILE_DETAIL_COLUMNS), profiles
    )
    return flagged.filter("NOT maybe").drop("maybe").unionByName(refreshed)


@dataclass(frozen=True)
class Enrichment:
    """Lookup tables that enrich fact rows for the deduplicated mart. Each has one row per key."""

    profiles: DataFrame
    districts: DataFrame
    towns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Enrichment":
        """Prepare the tables once from a source's agents, contacts and lookups."""
        profiles = build_agent_profiles(
            stg_agents(spark, source), stg_mobile_numbers(spark, source)
        )
        return cls(materialize(profiles), *read_lookups(spark, source))

    @cached_property
    def fingerprint(self) -> str:
        """A content hash of all three tables, independent of row order."""
        tables = (self.profiles, self.districts, self.towns)
        hashes = union_by_name(
            table.select(xxhash64(to_json(struct("*"))).alias("row"))
            for table in tables
        )
        return str(hashes.agg(F.sum(col("row").cast("decimal(20,0)"))).first()[0])

    def apply(
        self,
        fact: DataFrame,
        add_profiles: Callable[[DataFrame, DataFrame], DataFrame] = join_profiles,
    ) -> DataFrame:
        """Enrich fact rows one-to-one into the mart schema. Any extra input columns come last."""
        enriched = with_regions(
            add_profiles(fact, self.profiles), self.districts, self.towns
        )
        return enriched.select(*MART_COLUMNS, *fact.drop(*MART_COLUMNS).columns)


def mart_property_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and store the denormalized table of transactions, agents, agencies and regions.

    Also rebuilds the fact and dimension tables it joins. A transaction can appear more than once, so
    use this table for lookups and ``mart_deduplicated`` for counts.
    """
    with TableStore(spark, target).transaction() as transaction:
        fact = store_fact(transaction, source)
        dimensions = transaction.replace_all(build_mart_dimensions(spark, source, fact))
        return transaction.replace(
            "mart_property_transactions", build_mart(fact, dimensions)
        )


def mart_deduplicated(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and store the denormalized table with exactly one row per transaction.

    Uses one profile and the latest contact number per agent. Regions come directly from the
    lookup tables.
    """
    mart = Enrichment.read(spark, source).apply(read_fact(spark, source))
    return TableStore(spark, target).replace("mart_deduplicated", mart)
