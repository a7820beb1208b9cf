"""Forecast one year of monthly transaction counts for each feed and area.

Most series are too sparse to estimate seasonality or trend, so both are estimated at feed level:

    forecast = feed's annual forecast x month's seasonal share x area's share of the feed
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    try_divide,
    when,
)

from brokerlake.models.fact import area, feed_name, read_fact
from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import materialize

# Seasonality and area shares use all prior years, with weights decaying by this factor per year.
_YEARLY_DECAY = 0.4

# Damping exponent and clipping bounds for the latest year-over-year growth ratio.
_TREND_DAMPING = 0.3
_GROWTH_LIMITS = (0.8, 1.25)


def _sum_if(condition: Column, value_col: str = "count") -> Column:
    return F.sum(when(condition, col(value_col)).otherwise(0))


def _monthly_sums(condition: Column, value_col: str = "count") -> Column:
    return array(
        *(
            _sum_if(condition & (col("month") == month), value_col)
            for month in range(1, 13)
        )
    )


def forecast_volumes(fact_df: DataFrame, year: int) -> DataFrame:
    """Return monthly forecasts and actuals in ``year`` for each series active in the previous year."""
    years_ago = col("age")
    transactions = fact_df.select(
        feed_name(),
        area(),
        (year - F.year("transaction_date")).alias("age"),
        F.month("transaction_date").alias("month"),
    )
    monthly_counts = transactions.groupBy(*transactions.columns).count()
    # Sum as decimals so that the forecast does not depend on row order.
    decayed_count = (col("count") * F.pow(lit(_YEARLY_DECAY), years_ago)).cast(
        "decimal(28,14)"
    )
    weighted_df = materialize(
        monthly_counts.filter(col("area").isNotNull() & (years_ago >= 0)).withColumn(
            "weight", decayed_count
        )
    )
    history_weight = _sum_if(years_ago > 0, "weight").cast("double")

    min_growth, max_growth = (lit(limit) for limit in _GROWTH_LIMITS)
    growth = coalesce(
        try_divide(_sum_if(years_ago == 1), _sum_if(years_ago == 2)), lit(1.0)
    )
    trend = F.pow(least(greatest(growth, min_growth), max_growth), _TREND_DAMPING)
    feed_stats = weighted_df.groupBy("feed").agg(
        (_sum_if(years_ago == 1) * trend).alias("feed_year"),
        _monthly_sums(years_ago > 0, "weight").cast("array<double>").alias("season"),
        history_weight.alias("feed_weight"),
    )
    area_series = weighted_df.groupBy("feed", "area").agg(
        _monthly_sums(years_ago == 0).alias("actual"),
        _monthly_sums(years_ago == 1).alias("year_ago"),
        history_weight.alias("area_weight"),
    )

    active_series = join_dimension(
        area_series.filter(array_max("year_ago") > 0), feed_stats, "feed"
    )
    month = col("month")
    month_share = element_at("season", month) / col("feed_weight")
    return active_series.withColumn("month", explode(sequence(lit(1), lit(12)))).select(
        "feed",
        "area",
        make_date(lit(year), month, lit(1)).alias("month_start"),
        element_at("actual", month).alias("actual"),
        element_at("year_ago", month).alias("year_ago"),
        (
            col("feed_year") * month_share * col("area_weight") / col("feed_weight")
        ).alias("forecast"),
    )


def area_volume_forecast(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Forecast each feed's monthly transaction volume per town and district for ``year``.

    The forecast uses all prior years and no later data. Each row also includes the actual count
    and the count for the same month of the previous year.
    """
    return forecast_volumes(read_fact(spark, source), year)
