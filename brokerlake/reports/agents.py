"""Agent performance, ranking and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from brokerlake.feeds import FEEDS
from brokerlake.functions.times import month_index, month_start
from brokerlake.models.dimensions import deduplicate_agents
from brokerlake.models.fact import (
    AGENT_COL,
    area,
    filter_valid_dates,
    feed_name,
    read_fact,
    transaction_year,
)
from brokerlake.models.staging import stg_agents
from brokerlake.operators.dedup import top_per_key
from brokerlake.operators.histograms import histogram


def top_agents(fact_df: DataFrame, agents: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` agents by transaction count per area and year, with their market share."""
    market_keys = ["area", "transaction_year"]
    volumes_df = (
        filter_valid_dates(fact_df)
        .groupBy(area(), transaction_year(), AGENT_COL)
        .agg(F.count("*").alias("transaction_count"))
        .filter("area IS NOT NULL AND transaction_year IS NOT NULL")
    )
    totals_df = volumes_df.groupBy(market_keys).agg(
        F.sum("transaction_count").alias("total")
    )
    ranked_df = top_per_key(
        volumes_df, market_keys, [desc("transaction_count"), AGENT_COL], count
    )
    enriched_df = ranked_df.join(totals_df, market_keys).join(
        deduplicate_agents(agents), AGENT_COL, "left"
    )
    share = col("transaction_count") / col("total")
    return enriched_df.select(
        *market_keys,
        "place",
        AGENT_COL,
        "agent_name",
        "agency_name",
        "transaction_count",
        share.alias("share"),
    )


def scorecards(fact_df: DataFrame, agents: DataFrame) -> DataFrame:
    """Return volume by feed, first and last transaction date, and main area per listed or active agent."""
    count_exprs = {f"{feed}_count": count_if(col("feed") == feed) for feed in FEEDS}
    count_exprs["transaction_count"] = F.count("*")
    transactions_df = fact_df.select(AGENT_COL, area(), feed_name(), "transaction_date")
    per_area_df = transactions_df.groupBy(AGENT_COL, "area").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    area_sort_key = when(
        col("area").isNotNull(), struct(-col("transaction_count"), "area")
    )
    per_agent_df = per_area_df.groupBy(AGENT_COL).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("area").alias("area_count"),
        F.min(area_sort_key)["area"].alias("main_area"),
    )
    listed_df = (
        agents.select(AGENT_COL).dropna().distinct().withColumn("is_listed", lit(True))
    )
    return listed_df.join(per_agent_df, AGENT_COL, "full").fillna(0).fillna(False)


def activity_deciles(fact_df: DataFrame) -> DataFrame:
    """Split each year's active agents into deciles by transaction volume.

    Agents with equal volume are interchangeable, so each histogram bucket is allocated to the
    deciles that its rank range overlaps. This avoids ranking individual agents.
    """
    volumes_df = (
        filter_valid_dates(fact_df)
        .groupBy(transaction_year(), AGENT_COL)
        .agg(F.count("*").alias("volume"))
    )
    histogram_df = histogram(volumes_df, ["transaction_year"], "volume")
    last_rank = least("last_place", F.expr("decile * group_size div 10"))
    first_rank = greatest("first_place", F.expr("(decile - 1) * group_size div 10 + 1"))
    overlaps_df = (
        histogram_df.withColumn("decile", explode(sequence(lit(1), lit(10))))
        .withColumn("agents", last_rank - first_rank + 1)
        .filter("agents > 0")
    )
    deciles_df = overlaps_df.groupBy("transaction_year", "decile").agg(
        F.sum("agents").alias("agent_count"),
        F.sum(col("agents") * col("volume")).alias("transaction_count"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )
    window = Window.partitionBy("transaction_year")
    total = F.sum("transaction_count")
    return deciles_df.withColumn(
        "cumulative_share", total.over(window.orderBy("decile")) / total.over(window)
    )


def cohort_retention(fact_df: DataFrame) -> DataFrame:
    """Group agents into cohorts by first transaction quarter and count active agents per quarter."""
    quarter = floor(month_index("transaction_date") / 3).cast("int")
    active_df = (
        filter_valid_dates(fact_df)
        .select(AGENT_COL, quarter.alias("quarter"))
        .distinct()
    )
    cohorts_df = active_df.withColumn(
        "cohort", F.min("quarter").over(Window.partitionBy(AGENT_COL))
    )
    counts_df = cohorts_df.groupBy(
        "cohort", (col("quarter") - col("cohort")).alias("quarters_since")
    ).count()
    # Every member is active in the cohort's first quarter, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return counts_df.select(
        month_start(col("cohort") * 3).alias("cohort_start"),
        "quarters_since",
        cohort_size.alias("cohort_size"),
        col("count").alias("active_agents"),
        (col("count") / cohort_size).alias("retention"),
    )


def top_agents_by_area(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Rank agents by yearly transaction count in each town and district.

    Returns the top ``count`` agents, breaking ties by ascending registration number. Unlisted agents
    are included.
    """
    return top_agents(read_fact(spark, source), stg_agents(spark, source), count)


def agent_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each agent's transaction history in one row.

    Covers every agent that is listed or has transactions, with counts by feed, first and last
    transaction date, and most frequent area.
    """
    return scorecards(read_fact(spark, source), stg_agents(spark, source))


def agent_activity_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Measure market concentration by agent activity decile.

    Returns one row per year and decile of active agents, with deciles numbered by ascending volume.
    The cumulative shares form a Lorenz curve.
    """
    return activity_deciles(read_fact(spark, source))


def agent_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute agent retention by quarterly cohort.

    Returns one row per first transaction quarter and number of elapsed quarters, with the fraction
    of the cohort that was active in that quarter.
    """
    return cohort_retention(read_fact(spark, source))
