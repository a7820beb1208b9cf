"""Agency reports: market share, concentration, productivity and headcount."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from brokerlake.functions.times import month_index, month_start
from brokerlake.models.dimensions import (
    LICENSE_COL,
    VALID_FROM_COL,
    VALID_TO_COL,
    get_agency_memberships,
    deduplicate_agents,
)
from brokerlake.models.fact import (
    AGENT_COL,
    area,
    filter_valid_dates,
    feed_name,
    read_fact,
    transaction_year,
)
from brokerlake.models.staging import stg_agents
from brokerlake.operators.histograms import histogram, median
from brokerlake.operators.joins import join_dimension


def _agency_volumes(fact: DataFrame, agents: DataFrame, market: Column) -> DataFrame:
    """Count transactions with valid dates and active agents per market, year and current license."""
    per_agent = (
        filter_valid_dates(fact).groupBy(market, transaction_year(), AGENT_COL).count()
    )
    with_license = per_agent.join(
        deduplicate_agents(agents).select(AGENT_COL, LICENSE_COL), AGENT_COL, "left"
    )
    return with_license.groupBy(with_license.drop(AGENT_COL, "count").columns).agg(
        F.sum("count").alias("transaction_count"), count("*").alias("agent_count")
    )


def market_shares(fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute each agency's market share and rank per feed and year.

    Agents without an agency license form an unranked group. Ties share a rank, so only each market's
    distinct volumes need to be sorted.
    """
    market_key = ["feed", "transaction_year"]
    volumes = _agency_volumes(fact, agents, feed_name())
    volume_histogram = volumes.groupBy(*market_key, "transaction_count").agg(
        count(LICENSE_COL).alias("agencies"),
        F.sum("transaction_count").alias("transactions"),
    )
    market_window = Window.partitionBy(market_key)
    cumulative_agencies = F.sum("agencies").over(
        market_window.orderBy(desc("transaction_count"))
    )
    ranks = volume_histogram.select(
        *market_key,
        "transaction_count",
        (col("transaction_count") / F.sum("transactions").over(market_window)).alias(
            "share"
        ),
        (cumulative_agencies - col("agencies") + 1).alias("rank"),
    )
    ranked = join_dimension(volumes, ranks, [*market_key, "transaction_count"])
    share_rank = when(col(LICENSE_COL).isNotNull(), col("rank"))
    return ranked.select(*volumes.columns, "share", share_rank.alias("share_rank"))


def market_concentration(fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute the Herfindahl index (sum of squared agency shares) and top agency per area and year."""
    volumes = _agency_volumes(fact, agents, area()).dropna(subset=["area", LICENSE_COL])
    volume = col("transaction_count")
    total = F.sum(volume)
    return volumes.groupBy("area", "transaction_year").agg(
        total.alias("transaction_count"),
        count("*").alias("agency_count"),
        (F.sum(F.pow(volume, 2)) / F.pow(total, 2)).alias("concentration"),
        F.min(struct(-volume, LICENSE_COL))[LICENSE_COL].alias("top_license"),
        (F.max(volume) / total).alias("top_share"),
    )


def productivity(fact: DataFrame, agents: DataFrame, year: int) -> DataFrame:
    """Compute each agency's per-agent volume statistics for ``year``. Inactive agents count as zero."""
    volumes = fact.filter(F.year("transaction_date") == year).groupBy(AGENT_COL).count()
    members = get_agency_memberships(agents).join(volumes, AGENT_COL, "left")
    volume_histogram = histogram(
        members.withColumn("volume", coalesce("count", lit(0))), [LICENSE_COL], "volume"
    )
    total = F.sum(col("volume") * col("frequency"))
    return volume_histogram.groupBy(LICENSE_COL).agg(
        F.sum("frequency").alias("agent_count"),
        F.sum(when(col("volume") == 0, col("frequency")).otherwise(0)).alias(
            "idle_agents"
        ),
        total.alias("transaction_count"),
        (total / F.sum("frequency")).alias("mean_volume"),
        median("volume").alias("median_volume"),
        F.max("volume").alias("max_volume"),
    )


def monthly_head_counts(
    fact: DataFrame, agents: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count agents registered at month start, and how many of them transacted, per license and month."""
    first_index = month_index(lit(first_month))
    last_index = month_index(lit(last_month))
    periods = agents.dropna(subset=[AGENT_COL, VALID_FROM_COL, VALID_TO_COL]).select(
        AGENT_COL,
        LICENSE_COL,
        greatest(month_index(date_sub(VALID_FROM_COL, 1)) + 1, first_index).alias(
            "first"
        ),
        least(month_index(VALID_TO_COL), last_index).alias("last"),
    )
    # Both collected arrays are bounded by the number of months in the report, regardless of row count.
    months = array_distinct(flatten(collect_set(sequence("first", "last"))))
    registered_months = (
        periods.filter("first <= last")
        .groupBy(AGENT_COL, LICENSE_COL)
        .agg(months.alias("covered"))
    )
    month = col("month")
    transactions = fact.select(
        AGENT_COL, month_index("transaction_date").alias("month")
    )
    agent_months = transactions.filter(
        month.between(first_index, last_index)
    ).distinct()
    active_months = agent_months.groupBy(AGENT_COL).agg(
        collect_list(month).alias("traded")
    )

    members = join_dimension(registered_months, active_months, AGENT_COL).withColumn(
        "month", explode("covered")
    )
    return members.groupBy(LICENSE_COL, month_start(month).alias("month_start")).agg(
        count("*").alias("registered_agents"),
        count_if(array_contains("traded", month)).alias("trading_agents"),
    )


def agency_market_share(spark: SparkSession, source: str) -> DataFrame:
    """Rank agencies by their share of transactions in each feed and year.

    Each transaction is attributed to its agent's current agency license.
    """
    return market_shares(read_fact(spark, source), stg_agents(spark, source))


def area_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure agency market concentration in each town and district.

    Returns one row per area and year. ``concentration`` approaches 0 with many equally sized agencies
    and is 1 for a monopoly.
    """
    return market_concentration(read_fact(spark, source), stg_agents(spark, source))


def agency_productivity(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Report each agency's transaction volume for ``year`` relative to its headcount.

    Returns one row per license. Agents with no transactions lower the mean and median, and an agent
    listed under two licenses counts toward both.
    """
    return productivity(read_fact(spark, source), stg_agents(spark, source), year)


def registered_agents_by_month(
    spark: SparkSession,
    source: str,
    first_month: date = date(2019, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Report each agency's monthly registered and active agent counts.

    Returns one row per license and month. An agent is counted if its registration covers the first day
    of the month.
    """
    fact = read_fact(spark, source)
    agents = stg_agents(spark, source)
    return monthly_head_counts(fact, agents, first_month, last_month)
