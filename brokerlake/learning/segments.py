"""Segment agents by their mix of public and private sales and rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, count, count_if, greatest

from brokerlake.feeds import FEEDS
from brokerlake.models.fact import AGENT_COL, feed_name, read_fact
from brokerlake.operators.kmeans import refine_clusters
from brokerlake.operators.lineage import materialize

SHARE_COLUMN_TO_FEED = {f"{feed}_share": feed for feed in FEEDS}


def compute_feed_shares(fact_df: DataFrame) -> DataFrame:
    """Return each agent's transaction count and share of transactions per feed."""
    total_count = count("*")
    shares = (
        (count_if(col("feed") == feed) / total_count).alias(name)
        for name, feed in SHARE_COLUMN_TO_FEED.items()
    )
    return (
        fact_df.select(AGENT_COL, feed_name())
        .groupBy(AGENT_COL)
        .agg(total_count.alias("transaction_count"), *shares)
    )


def segment_agents(
    fact_df: DataFrame, segments: int = 5, min_deals: int = 10
) -> DataFrame:
    """Cluster agents with at least ``min_deals`` deals by feed share, seeding clusters by primary feed."""
    if segments < len(SHARE_COLUMN_TO_FEED):
        raise ValueError(
            f"There must be room for one segment per feed, so at least {len(SHARE_COLUMN_TO_FEED)}."
        )
    agent_shares = materialize(
        compute_feed_shares(fact_df).filter(col("transaction_count") >= min_deals)
    )
    primary_feed = array_position(
        array(*SHARE_COLUMN_TO_FEED), greatest(*SHARE_COLUMN_TO_FEED)
    )
    return refine_clusters(
        agent_shares, list(SHARE_COLUMN_TO_FEED), primary_feed, segments
    ).withColumnRenamed("cluster", "segment")


def agent_segments(spark: SparkSession, source: str, segments: int = 5) -> DataFrame:
    """Cluster agents into segments by transaction mix.

    Returns one row per agent with at least ten deals. A larger ``distance`` means the agent is less
    typical of the segment.
    """
    return segment_agents(read_fact(spark, source), segments)
