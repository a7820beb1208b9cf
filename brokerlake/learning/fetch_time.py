"""Model the source's response time as a function of the number of records per page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from brokerlake.sources.pages import latency_ms, parse_page_ids, read_pages


def fit_fetch_times(pages: DataFrame) -> DataFrame:
    """Fit a least-squares regression of latency on record count for each feed in a single aggregation."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    valid_pages = parse_page_ids(pages.filter(col("received_at").isNotNull())).filter(
        "verdict = 'ok'"
    )
    observations = valid_pages.select(
        "feed", col("record_count").alias("x"), latency_ms().alias("y")
    )
    return observations.groupBy("feed").agg(
        count("*").alias("page_count"),
        when(has_variance("x"), regr_intercept("y", "x")).alias("base_ms"),
        when(has_variance("x"), regr_slope("y", "x")).alias("ms_per_record"),
        when(has_variance("x") & has_variance("y"), regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )


def fetch_time_model(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each feed's response time into a fixed overhead and a per-record cost.

    Combine these with an agent's record count to estimate the fetch time for that agent.
    """
    return fit_fetch_times(read_pages(spark, source))
