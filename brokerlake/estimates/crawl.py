"""Approximate crawl metrics: source latency and new record detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, percentile_approx

from brokerlake.feeds import FEEDS
from brokerlake.functions.times import to_utc_date
from brokerlake.operators.bloom import build_filters, probe_filters, size_filters
from brokerlake.sources.pages import latency_ms, parse_page_ids, read_pages
from brokerlake.sources.store import Snapshot, TableStore
from brokerlake.sources.tables import read_deliveries, read_table

_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_latency_percentiles(pages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per feed and UTC day, with relative rank error ``1 / accuracy``."""
    responses = pages.filter(col("received_at").isNotNull())
    percentiles = percentile_approx(latency_ms(), list(_PERCENTILES.values()), accuracy)
    return responses.groupBy(
        "feed", to_utc_date("requested_at").alias("request_day")
    ).agg(
        count("*").alias("page_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def write_id_bloom_filters(deliveries: DataFrame, store: TableStore) -> None:
    """Write a Bloom filter of each feed's loaded ids, using about 1.5 bytes per id."""
    with store.transaction() as transaction:
        sizes = transaction.replace(
            "id_filter_sizes", size_filters(deliveries, "feed", "id")
        )
        transaction.replace(
            "id_filters", build_filters(deliveries, sizes, "feed", "id")
        )


def probe_id_bloom_filters(pages: DataFrame, store_snapshot: Snapshot) -> DataFrame:
    """Flag landed ids that may already be loaded, using only the stored Bloom filters."""
    parsed = parse_page_ids(pages.filter(col("feed").isin(*FEEDS)))
    ids = parsed.select("feed", explode("records.id").alias("id")).dropna()
    id_counts = ids.groupBy("feed", "id").agg(count("*").alias("deliveries"))
    sizes = store_snapshot.read("id_filter_sizes")
    filters = store_snapshot.read("id_filters")
    return probe_filters(id_counts, sizes, filters, "feed", "id", "maybe_loaded")


def approx_fetch_latency(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the source's daily response latency.

    Returns one row per feed and UTC day, with the 50th, 95th and 99th percentiles in milliseconds.
    """
    return compute_latency_percentiles(read_table(spark, source, "feed_pages"))


def approx_new_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Identify landed ids that are definitely not loaded yet, without joining the raw feeds.

    Returns one row per feed and id. ``maybe_loaded`` has no false negatives and a false positive
    rate below 1%.
    """
    store = TableStore(spark, target)
    write_id_bloom_filters(read_deliveries(spark, source), store)
    return probe_id_bloom_filters(read_pages(spark, source), store.snapshot())
