"""Co-broking graph of agents who close deals together.

The fact table keeps only one agent per transaction, so the graph is built from the raw deliveries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from brokerlake.feeds import FEEDS
from brokerlake.models.dimensions import get_agency_memberships
from brokerlake.models.fact import AGENT_COL
from brokerlake.models.staging import stg_agents
from brokerlake.operators.communities import find_communities
from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import materialize
from brokerlake.operators.pagerank import pagerank
from brokerlake.sources.tables import read_deliveries


def count_shared_deals(deliveries: DataFrame) -> DataFrame:
    """Count shared deals per agent pair. Ids with more than two agents are excluded as collisions."""
    deal_agents = deliveries.filter(col("id").isNotNull()).select(
        "id", "feed", "registrationnumber"
    )
    deals = (
        deal_agents.distinct()
        .groupBy("id", "feed")
        .agg(
            count("*").alias("agents"),
            F.min("registrationnumber").alias("agent_a"),
            F.max("registrationnumber").alias("agent_b"),
        )
    )
    feed_count = sum(F.max((col("feed") == feed).cast("int")) for feed in FEEDS)
    return (
        deals.filter("agents = 2")
        .groupBy("agent_a", "agent_b")
        .agg(count("*").alias("shared_deals"), feed_count.alias("feed_count"))
    )


def flag_same_agency(pairs: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``same_agency``: whether both partners share an agency licence in the staged ``agents``.

    Each pair is expanded by the partner with fewer licences and semi-joined against the other's,
    which avoids join fan-out when one registration number is listed under many licences.
    """
    pair_cols = ["agent_a", "agent_b"]
    memberships = materialize(get_agency_memberships(agents))
    license_counts = memberships.groupBy(AGENT_COL).count()
    with_counts = pairs.select(pair_cols)
    for side in pair_cols:
        with_counts = join_dimension(
            with_counts, license_counts.toDF(side, f"{side}_licenses"), side, "inner"
        )

    sides = [
        struct(col(f"{side}_licenses").alias("count"), col(side).alias("agent"))
        for side in pair_cols
    ]
    ordered = with_counts.withColumns(
        {"fewer": least(*sides)["agent"], "more": greatest(*sides)["agent"]}
    )
    with_licenses = ordered.join(memberships.toDF("fewer", "license"), "fewer")
    shared_licenses = with_licenses.join(
        memberships.toDF("more", "license"), ["more", "license"], "left_semi"
    )
    same_agency_pairs = (
        shared_licenses.select(pair_cols)
        .distinct()
        .withColumn("same_agency", lit(True))
    )
    return pairs.join(same_agency_pairs, pair_cols, "left").fillna(
        {"same_agency": False}
    )


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("agent_a", "agent_b", "shared_deals").toDF("a", "b", "weight")


def rank_influence(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for each agent with a partner, using shared deals as edge weights."""
    return pagerank(_edges(pairs), iterations).toDF(
        AGENT_COL, "partner_count", "shared_deals", "influence"
    )


def find_teams(pairs: DataFrame) -> DataFrame:
    """Group co-broking agents into teams, each identified by its smallest registration number."""
    members = materialize(find_communities(_edges(pairs)))
    teams = members.groupBy("community").agg(
        F.min("node").alias("team_id"), count("*").alias("team_size")
    )
    return join_dimension(members, teams, "community").select(
        col("node").alias(AGENT_COL),
        col("strength").alias("shared_deals"),
        "team_id",
        "team_size",
    )


def co_broking_pairs(spark: SparkSession, source: str) -> DataFrame:
    """List the pairs of agents who have co-brokered deals.

    Returns one row per pair, with the shared deal count and whether both work for the same agency.
    """
    pairs = materialize(count_shared_deals(read_deliveries(spark, source)))
    return flag_same_agency(pairs, stg_agents(spark, source))


def co_broking_influence(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Score each agent's centrality in the co-broking graph.

    Returns one row per agent with a partner. ``influence`` is the PageRank score and sums to 1 over all rows.
    """
    return rank_influence(
        count_shared_deals(read_deliveries(spark, source)), iterations
    )


def co_broking_teams(spark: SparkSession, source: str) -> DataFrame:
    """Detect communities of agents who mostly co-broker with one another.

    Returns one row per agent with a partner. Teams need not align with agencies, and each forms a
    connected subgraph.
    """
    return find_teams(count_shared_deals(read_deliveries(spark, source)))
