"""Transaction-level reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    exists,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from brokerlake.models.dimensions import VALID_FROM_COL, VALID_TO_COL
from brokerlake.models.fact import AGENT_COL, filter_valid_dates, feed_name, read_fact
from brokerlake.models.staging import stg_agents
from brokerlake.operators.joins import join_dimension
from brokerlake.operators.ordering import paginate
from brokerlake.sources.pages import PAGE_SIZE


def _deals(fact_df: DataFrame) -> DataFrame:
    return fact_df.select(feed_name(), "transaction_id", AGENT_COL, "transaction_date")


def paginate_transactions(fact_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate transactions per agent and feed, newest first."""
    order_by = [desc_nulls_last("transaction_date"), asc_nulls_last("transaction_id")]
    return paginate(_deals(fact_df), [AGENT_COL, "feed"], order_by, page_size).select(
        "feed",
        AGENT_COL,
        "page_number",
        "page_position",
        "transaction_id",
        "transaction_date",
    )


def with_prior_experience(fact_df: DataFrame) -> DataFrame:
    """Enrich each dated transaction with metrics on its agent's transactions before that date.

    The window runs over daily counts, so its size is bounded by the date range, not transaction volume.
    """
    deals_df = _deals(filter_valid_dates(fact_df))
    daily_counts_df = deals_df.groupBy(AGENT_COL, "transaction_date").count()
    window = Window.partitionBy(AGENT_COL).orderBy("day")

    def count_prior_transactions(start_offset: int):
        return F.sum("count").over(window.rangeBetween(start_offset, 0)) - col("count")

    metrics = {
        "earlier_count": count_prior_transactions(Window.unboundedPreceding),
        "past_year_count": count_prior_transactions(-365),
        "days_since_previous": col("day") - lag("day").over(window),
    }
    history_df = daily_counts_df.withColumn(
        "day", unix_date("transaction_date")
    ).withColumns(metrics)
    return join_dimension(deals_df, history_df, [AGENT_COL, "transaction_date"]).select(
        *deals_df.columns, *metrics
    )


def find_outside_validity(fact_df: DataFrame, agents: DataFrame) -> DataFrame:
    """Return dated transactions outside all of their agent's registration periods, with a reason code."""
    transaction_date = col("transaction_date")
    deals_df = _deals(filter_valid_dates(fact_df))
    is_covered = exists(
        "spans", lambda span: transaction_date.between(span["start"], span["end"])
    )
    invalid_df = join_dimension(
        deals_df, _merge_validity_periods(agents), AGENT_COL
    ).filter(~is_covered.eqNullSafe(True))
    reason = (
        when(col("spans").isNull(), "unknown_agent")
        .when(transaction_date < array_min("spans.start"), "before_start")
        .when(transaction_date > array_max("spans.end"), "after_end")
        .otherwise("between_periods")
    )
    return invalid_df.select(*deals_df.columns, reason.alias("reason"))


def _merge_validity_periods(agents: DataFrame) -> DataFrame:
    """Merge overlapping periods into one ``spans`` array per agent. Null bounds are open-ended.

    Periods are first aggregated to one per start date, so the date range bounds the window and array sizes.
    """
    periods_df = (
        agents.filter(col(AGENT_COL).isNotNull())
        .groupBy(
            AGENT_COL,
            coalesce(VALID_FROM_COL, lit(str(date.min)).cast("date")).alias("start"),
        )
        .agg(
            F.max(coalesce(VALID_TO_COL, lit(str(date.max)).cast("date"))).alias("end")
        )
    )
    window = Window.partitionBy(AGENT_COL).orderBy("start")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = periods_df.withColumn(
        "opens", when(col("start") <= max_prior_end, 0).otherwise(1)
    )
    spans_df = (
        flagged_df.withColumn("span", F.sum("opens").over(window))
        .groupBy(AGENT_COL, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans_df.groupBy(AGENT_COL).agg(
        collect_list(struct("start", "end")).alias("spans")
    )


def agent_transaction_pages(
    spark: SparkSession, source: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign each transaction a page number and position within its agent's feed, newest first.

    An agent profile can then serve any page with a filter instead of a sort.
    """
    return paginate_transactions(read_fact(spark, source), page_size)


def agent_experience_at_deal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the agent's prior experience as of each dated transaction.

    Returns the agent's all-time and trailing 365-day transaction counts before that date, and the
    days since the previous transaction date.
    """
    return with_prior_experience(read_fact(spark, source))


def transactions_outside_validity(spark: SparkSession, source: str) -> DataFrame:
    """Find transactions whose agent had no valid registration on the transaction date.

    ``reason`` is ``unknown_agent``, ``before_start``, ``after_end`` or ``between_periods``.
    """
    return find_outside_validity(read_fact(spark, source), stg_agents(spark, source))
