"""Join transactions to each agent's agency history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count, datediff, lag, lead, lit, when

from brokerlake.history.versions import REGISTRATION_NUMBER_COL, build_history
from brokerlake.models.dimensions import LICENSE_COL
from brokerlake.models.fact import AGENT_COL, feed_name, read_fact
from brokerlake.operators.joins import broadcast_if_small
from brokerlake.operators.lineage import materialize
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.tables import read_table


def _over_version_window(window_func: Column) -> Column:
    return window_func.over(
        Window.partitionBy(REGISTRATION_NUMBER_COL).orderBy("version_number")
    )


def join_agency_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Look up each fact row's agency as of the transaction date, or the reason there is no match.

    Each version covers the dates up to the next version, and the first also covers earlier and
    null dates. A known agent's transaction therefore matches exactly one version.
    """
    transaction_date = col("transaction_date")
    with_next = history.withColumn(
        "next_from", _over_version_window(lead("valid_from"))
    )
    versions = materialize(
        with_next.withColumnRenamed(REGISTRATION_NUMBER_COL, AGENT_COL).drop(
            "name", "contactnumber"
        )
    )
    is_unknown_agent = col("version_number").isNull()
    has_started = (col("version_number") == 1) | (transaction_date >= col("valid_from"))
    is_superseded = coalesce(transaction_date >= col("next_from"), lit(False))
    joined = fact.join(broadcast_if_small(versions), AGENT_COL, "left")
    matched = joined.filter(is_unknown_agent | (has_started & ~is_superseded))

    match_status = (
        when(transaction_date.isNull(), "no_date")
        .when(is_unknown_agent, "unknown_agent")
        .when(transaction_date < col("valid_from"), "before_history")
        .when(transaction_date >= col("valid_to"), "not_listed")
        .otherwise("listed")
    )
    return matched.select(
        feed_name(),
        "transaction_id",
        "transaction_date",
        AGENT_COL,
        match_status.alias("basis"),
        when(match_status == "listed", col("licensenumber")).alias(LICENSE_COL),
        when(match_status == "listed", col("currentea")).alias("agency_name"),
    )


def count_agency_transfers(
    fact: DataFrame, history: DataFrame, lookback_days: int = 365
) -> DataFrame:
    """Count agents who changed licence, and their prior transactions, per date and agency pair."""
    transfer_keys = ["move_date", "from_license", "to_license"]
    licensed = history.filter(col("licensenumber").isNotNull())
    transitions = licensed.select(
        col(REGISTRATION_NUMBER_COL).alias(AGENT_COL),
        col("valid_from").alias("move_date"),
        _over_version_window(lag("licensenumber")).alias("from_license"),
        col("licensenumber").alias("to_license"),
    )
    transfers = materialize(transitions.filter("from_license != to_license"))

    in_lookback = datediff("move_date", "transaction_date").between(1, lookback_days)
    prior_deals = (
        fact.join(broadcast_if_small(transfers), AGENT_COL)
        .filter(in_lookback)
        .select(*transfer_keys, "transaction_date")
    )
    return (
        union_by_name([transfers, prior_deals])
        .groupBy(transfer_keys)
        .agg(
            count(AGENT_COL).alias("agent_count"),
            count("transaction_date").alias("prior_transactions"),
        )
    )


def transactions_agency_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Look up each transaction's agency as of the transaction date.

    The marts use the agent's current agency, which inflates totals for agencies that recruit.
    ``basis`` is either ``listed`` or the reason no agency was found.
    """
    history = build_history(read_table(spark, source, "directory_entries"))
    return join_agency_as_of(read_fact(spark, source), history)


def agency_moves(spark: SparkSession, source: str) -> DataFrame:
    """Count agent transfers between agencies and those agents' prior transactions.

    Returns one row per snapshot and licence pair, counting transactions in the preceding 365 days.
    """
    history = build_history(read_table(spark, source, "directory_entries"))
    return count_agency_transfers(read_fact(spark, source), history)
