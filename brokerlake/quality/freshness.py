"""Per-agent data freshness checks.

Runs stop early and resume from a cursor, so some agents are not fetched for months even though
the tables as a whole look fresh.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from brokerlake.functions.times import to_utc_date
from brokerlake.ingest.crawl import registration_numbers
from brokerlake.models.fact import AGENT_COL, read_fact
from brokerlake.operators.joins import broadcast_if_small
from brokerlake.operators.lineage import materialize
from brokerlake.sources.tables import read_table


def estimate_backlog(
    fact: DataFrame, agents: DataFrame, fetch_log: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Return each listed agent's last completed fetch date and estimated transaction count since then.

    Staleness is measured against the latest date on which any fetch completed. The estimate
    extrapolates the agent's transaction rate over the ``lookback_days`` ending on its own last fetch.
    All metrics are null for agents that were never fetched.
    """
    fetches_by_agent = fetch_log.groupBy(col("registration_number").alias(AGENT_COL))
    last_fetches = materialize(
        fetches_by_agent.agg(
            F.max(to_utc_date("finished_at")).alias("last_fetched_on")
        ).dropna()
    )
    as_of_date = lit(last_fetches.agg(F.max("last_fetched_on")).first()[0]).cast("date")

    is_recent = datediff("last_fetched_on", "transaction_date").between(
        0, lookback_days - 1
    )
    daily_counts = (
        fact.groupBy(AGENT_COL, "transaction_date")
        .count()
        .join(broadcast_if_small(last_fetches), AGENT_COL)
    )
    recent_counts = (
        daily_counts.filter(is_recent)
        .groupBy(AGENT_COL)
        .agg(F.sum("count").alias("deals"))
    )

    days_stale = datediff(as_of_date, "last_fetched_on")
    recent_deals = when(days_stale.isNotNull(), coalesce("deals", lit(0)))
    agent_stats = (
        registration_numbers(agents)
        .toDF(AGENT_COL)
        .join(last_fetches, AGENT_COL, "left")
        .join(recent_counts, AGENT_COL, "left")
    )
    return agent_stats.select(
        AGENT_COL,
        "last_fetched_on",
        days_stale.alias("days_stale"),
        recent_deals.alias("recent_deals"),
        (recent_deals * days_stale / lookback_days).alias("expected_missing"),
    )


def agent_fetch_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many transactions are missing since each agent's last fetch.

    Returns one row per listed agent, for prioritizing the next crawl.
    """
    agents = read_table(spark, source, "agents")
    fetch_log = read_table(spark, source, "fetch_log")
    return estimate_backlog(read_fact(spark, source), agents, fetch_log)
