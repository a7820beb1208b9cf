"""Approximate agent metrics: distinct active agents, heavy hitters and closest competitors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    sequence,
    when,
    xxhash64,
)

from brokerlake.functions.times import month_index
from brokerlake.models.fact import (
    AGENT_COL,
    area,
    filter_valid_dates,
    read_fact,
    transaction_month,
)
from brokerlake.models.mart import read_regional_fact
from brokerlake.operators.neighbours import nearest_neighbours
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_deliveries

# A HyperLogLog sketch with 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14

# A frequent-items sketch of this capacity has a maximum error of 0.03% of the input row count.
_MAX_TRACKED_AGENTS = 10_000


def build_monthly_agent_sketches(regional_fact: DataFrame) -> DataFrame:
    """Compute the transaction count and a mergeable HLL sketch of agents per region and month."""
    # Hash the key first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(AGENT_COL), _SKETCH_REGISTER_BITS)
    by_region_month = filter_valid_dates(regional_fact).groupBy(
        "property_region", transaction_month()
    )
    return by_region_month.agg(
        F.count("*").alias("transaction_count"), sketch.alias("agents")
    )


def estimate_active_agents(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct agent counts from the monthly sketches."""
    month = month_index("month_start")
    exploded = sketches.withColumn("year_end", explode(sequence(month, month + 11)))

    def get_end_month_value(value):
        return F.max(when(col("year_end") == month, value))

    rolling_years = exploded.groupBy("property_region", "year_end").agg(
        get_end_month_value(col("month_start")).alias("month_start"),
        get_end_month_value(col("transaction_count")).alias("transaction_count"),
        get_end_month_value(hll_sketch_estimate("agents")).alias("month_agents"),
        hll_sketch_estimate(hll_union_agg("agents")).alias("year_agents"),
    )
    return rolling_years.filter(col("month_start").isNotNull()).drop("year_end")


def find_heavy_hitters(deliveries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find agents with at least ``min_share`` of a feed's rows, using a fixed-size sketch per feed.

    The threshold is 10% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    if not 0.003 <= min_share <= 1:
        raise ValueError("The sketch is exact enough only for shares from 0.003 to 1.")
    threshold = min_share * 0.9
    top_k = expr(
        f"approx_top_k(registrationnumber, {int(2 / threshold)}, {_MAX_TRACKED_AGENTS})"
    )
    feed_stats = deliveries.groupBy("feed").agg(
        top_k.alias("top"), F.count("*").alias("feed_rows")
    )
    agents = feed_stats.select(
        "feed", inline("top").alias("registrationnumber", "estimated_rows"), "feed_rows"
    )
    return agents.filter(col("estimated_rows") >= col("feed_rows") * threshold)


def find_closest_competitors(
    fact: DataFrame, count: int = 5, min_deals: int = 20
) -> DataFrame:
    """Find nearest neighbours by area mix among agents with ``min_deals`` or more deals in known areas."""
    area_counts = (
        fact.groupBy(AGENT_COL, area())
        .count()
        .toDF("item", "feature", "weight")
        .dropna()
    )
    with_totals = area_counts.withColumn(
        "deals", F.sum("weight").over(Window.partitionBy("item"))
    )
    eligible = with_totals.filter(col("deals") >= min_deals)
    return nearest_neighbours(eligible, count).withColumnRenamed("item", AGENT_COL)


def approx_active_agents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each region's active agents per month and rolling year, to within about 1%.

    The monthly sketches are stored so they can be merged for other periods without rescanning the
    fact table.
    """
    sketches = build_monthly_agent_sketches(read_regional_fact(spark, source))
    return estimate_active_agents(
        TableStore(spark, target).replace("monthly_agent_sketches", sketches)
    )


def approx_busiest_agents(spark: SparkSession, source: str) -> DataFrame:
    """Find the hot keys in each raw feed: agents with about 0.5% of its rows or more.

    This scans a single column once, so it is a cheap skew check before an expensive job.
    """
    return find_heavy_hitters(read_deliveries(spark, source))


def approx_similar_agents(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Find likely competitors for each agent with at least 20 deals in known areas.

    Returns ``count`` rows per agent, ranked by cosine similarity of deal counts per area.
    """
    return find_closest_competitors(read_fact(spark, source), count)
