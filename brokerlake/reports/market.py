"""Transaction volume reports by period and region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    trunc,
    when,
)

from brokerlake.functions.parsing import calendar_day
from brokerlake.functions.times import month_index
from brokerlake.models.dimensions import LICENSE_COL, deduplicate_agents
from brokerlake.models.fact import (
    AGENT_COL,
    count_fact_input,
    filter_valid_dates,
    feed_name,
    transaction_month,
    transaction_year,
)
from brokerlake.models.mart import read_regional_fact
from brokerlake.models.staging import (
    get_earliest_deliveries,
    stg_agents,
    cast_deliveries,
)
from brokerlake.operators.histograms import histogram, percentile
from brokerlake.operators.lineage import materialize
from brokerlake.operators.sizing import bounded_tasks
from brokerlake.session import shuffle_partitions
from brokerlake.sources.tables import read_deliveries


def monthly_volume(regional_fact_df: DataFrame) -> DataFrame:
    """Compute monthly volume per feed and region, with year-over-year growth and a trailing 12-month total."""
    series_keys = ("feed", "property_region")
    monthly_df = (
        filter_valid_dates(regional_fact_df)
        .groupBy(feed_name(), "property_region", transaction_month())
        .agg(
            count("*").alias("transaction_count"),
            count_distinct(AGENT_COL).alias("agent_count"),
        )
    )
    window = Window.partitionBy(*series_keys).orderBy(month_index("month_start"))
    year_ago_count = F.sum("transaction_count").over(window.rangeBetween(-12, -12))
    return monthly_df.withColumns(
        {
            "year_ago_count": coalesce(year_ago_count, lit(0)),
            "growth": (col("transaction_count") - year_ago_count) / year_ago_count,
            "trailing_count": F.sum("transaction_count").over(
                window.rangeBetween(-11, 0)
            ),
        }
    )


def cube_totals(regional_fact_df: DataFrame, agents: DataFrame) -> DataFrame:
    """Count transactions, agents and agencies by feed, category and year, with all subtotals.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: feed (4), category (2) and year (1).

    A cube with two distinct counts would shuffle every row 24 times. Instead, each agent's rows are
    rolled up within their partition. An agent has one licence, so neither count needs a distinct.
    """
    dimensions = {"feed": 4, "category": 2, "transaction_year": 1}
    category = col("property_central_region_category").alias("category")
    counts_df = regional_fact_df.groupBy(
        feed_name(), category, transaction_year(), AGENT_COL
    ).count()
    # Set the partition count explicitly, or AQE would coalesce partitions by their size before the 8x explode.
    partitioned_df = counts_df.repartition(
        shuffle_partitions(counts_df.sparkSession), AGENT_COL
    )
    enriched_df = partitioned_df.join(
        deduplicate_agents(agents).select(AGENT_COL, LICENSE_COL), AGENT_COL, "left"
    )

    level = col("grouping_level")
    exploded_df = enriched_df.withColumn(
        "grouping_level", explode(lit(list(range(8))))
    ).withColumns(
        {
            name: when(level.bitwiseAND(bit) == 0, col(name))
            for name, bit in dimensions.items()
        }
    )
    per_agent_df = exploded_df.groupBy(AGENT_COL, LICENSE_COL, level, *dimensions).agg(
        F.sum("count").alias("count")
    )
    per_license_df = per_agent_df.groupBy(LICENSE_COL, level, *dimensions).agg(
        F.sum("count").alias("transactions"), count("*").alias("agents")
    )
    return per_license_df.groupBy("grouping_level", *dimensions).agg(
        F.sum("transactions").alias("transaction_count"),
        F.sum("agents").alias("agent_count"),
        count(LICENSE_COL).alias("agency_count"),
    )


def load_lags(deliveries_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from transaction to first load, per feed and load month."""
    load_date = expr(calendar_day("last_updated_at_utc"))
    lags_df = cast_deliveries(get_earliest_deliveries(deliveries_df), "feed").select(
        "feed",
        trunc(load_date, "month").alias("load_month"),
        datediff(load_date, "transaction_date").alias("days"),
    )
    group_keys = ["feed", "load_month"]
    histogram_df = histogram(lags_df.dropna(subset="days"), group_keys, "days")
    return histogram_df.groupBy(group_keys).agg(
        F.sum("frequency").alias("transaction_count"),
        percentile("days", 50).alias("median_days"),
        percentile("days", 95).alias("p95_days"),
        F.max("days").alias("max_days"),
    )


def region_monthly_volume(spark: SparkSession, source: str) -> DataFrame:
    """Report transaction volume by feed, region and month.

    Each row has the month's transaction and agent counts, the transaction count for the same month
    of the prior year, year-over-year growth, and the trailing 12-month total.
    """
    return monthly_volume(read_regional_fact(spark, source))


def market_totals(spark: SparkSession, source: str) -> DataFrame:
    """Precompute a cube of market totals by feed, region category and year.

    Distinct agent and agency counts are not additive, so a dashboard needs each subtotal as a row.
    ``grouping_level`` distinguishes a subtotal from a null dimension value.
    """
    with bounded_tasks(spark, count_fact_input(spark, source)):
        return materialize(
            cube_totals(read_regional_fact(spark, source), stg_agents(spark, source))
        )


def reporting_lag(spark: SparkSession, source: str) -> DataFrame:
    """Measure reporting lag to show when a month's figures become reliable.

    Returns one row per feed and load month, with the median, 95th percentile and maximum lag in days
    of the transactions first loaded in that month.
    """
    return load_lags(read_deliveries(spark, source))
