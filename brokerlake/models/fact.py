"""The transaction fact table: one row per feed and transaction id."""

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, trunc, year

from brokerlake.feeds import FEEDS
from brokerlake.models.staging import get_earliest_deliveries, cast_deliveries
from brokerlake.sources import files
from brokerlake.sources.store import Snapshot, TableStore, Transaction
from brokerlake.sources.tables import read_deliveries, table_paths

AGENT_COL = "agent_registration_number"

FACT_TABLE = "fact_property_transactions"
FACT_KEY = ("transaction_id", "hdb_or_private", "rental_or_resale")
FACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_type",
    "hdb_or_private",
    "rental_or_resale",
    "property_town",
    "property_district_number",
    "property_general_location",
    "property_type",
    "client",
    AGENT_COL,
)

# Columns whose cardinality stays low regardless of the number of transactions.
FACT_CATEGORIES = (
    "hdb_or_private",
    "rental_or_resale",
    "property_town",
    "property_general_location",
    "property_type",
    "client",
    "transaction_type",
)

_SOURCE_VERSION_KEY = "fact built from"


def feed_name() -> Column:
    """Return a fact row's source ``feed``."""
    return concat_ws("_", "hdb_or_private", "rental_or_resale").alias("feed")


def area() -> Column:
    """Return a fact row's ``area``: ``T:<town>``, falling back to ``D:<district>``, or null."""
    town = concat(lit("T:"), "property_town")
    district = concat(lit("D:"), col("property_district_number").cast("string"))
    return coalesce(town, district).alias("area")


def transaction_year() -> Column:
    """Return the year of the transaction date, as ``transaction_year``."""
    return year("transaction_date").alias("transaction_year")


def transaction_month() -> Column:
    """Return the first day of the transaction month, as ``month_start``."""
    return trunc("transaction_date", "month").alias("month_start")


def filter_valid_dates(fact: DataFrame) -> DataFrame:
    """Keep rows whose transaction date was parsed successfully."""
    return fact.filter(col("transaction_date").isNotNull())


def build_fact(deliveries: DataFrame) -> DataFrame:
    """Deduplicate all feeds in one shuffle, then cast only the remaining rows."""
    return cast_deliveries(get_earliest_deliveries(deliveries)).select(*FACT_COLUMNS)


def read_fact(
    spark: SparkSession, source: str, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Return the fact rows for the given feeds.

    Reads the source's stored fact table if no raw feed has changed since it was built, and otherwise
    computes the rows from the raw tables.
    """
    snapshot = Snapshot(spark, source)
    if FACT_TABLE in snapshot and not _is_stale(snapshot):
        return snapshot.read(FACT_TABLE).filter(feed_name().isin(*feeds))
    return build_fact(read_deliveries(spark, source, feeds))


def count_fact_input(spark: SparkSession, source: str) -> int:
    """Count the rows that :func:`read_fact` reads. This only needs the file footers."""
    snapshot = Snapshot(spark, source)
    is_current = FACT_TABLE in snapshot and not _is_stale(snapshot)
    return (
        snapshot.read(FACT_TABLE) if is_current else read_deliveries(spark, source)
    ).count()


def store_fact(transaction: Transaction, source: str) -> DataFrame:
    """Rebuild the fact table from the source's raw feeds and record their fingerprint for staleness checks."""
    transaction.progress[_SOURCE_VERSION_KEY] = _feeds_fingerprint(
        transaction.spark, source
    )
    return transaction.replace(
        FACT_TABLE, build_fact(read_deliveries(transaction.spark, source))
    )


def _is_stale(snapshot: Snapshot) -> bool:
    """Check whether the raw feeds changed since the fact table was built. Without raw feeds, it is never stale."""
    has_feeds = any(feed in snapshot or snapshot.plain_paths(feed) for feed in FEEDS)
    return has_feeds and snapshot.progress.get(
        _SOURCE_VERSION_KEY
    ) != _feeds_fingerprint(snapshot.spark, snapshot.root)


def _feeds_fingerprint(spark: SparkSession, source: str) -> str:
    paths = (path for feed in FEEDS for path in table_paths(spark, source, feed))
    return sha256(
        "\n".join(files.path_fingerprint(spark, path) for path in paths).encode()
    ).hexdigest()


def fact_property_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the fact table, which has one row per feed and transaction id.

    Columns missing from a feed are null. There are no prices, so analysis is based on row counts.
    """
    with TableStore(spark, target).transaction() as transaction:
        return store_fact(transaction, source)
