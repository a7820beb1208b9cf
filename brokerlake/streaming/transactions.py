"""Streaming jobs that deduplicate raw transactions, update the mart and count transactions by region."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    greatest,
    lag,
    lead,
    lit,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from brokerlake.feeds import FEEDS, ACCESSED_AT_COL
from brokerlake.models.fact import transaction_month
from brokerlake.models.mart import Enrichment, with_regions
from brokerlake.models.staging import cast_deliveries
from brokerlake.operators.bloom import filter_possible_matches
from brokerlake.operators.dedup import deduplicate_by_key
from brokerlake.operators.lineage import cached
from brokerlake.operators.sizing import bounded_tasks
from brokerlake.plans.incremental import merge_into_mart, read_monthly_mart
from brokerlake.sources.store import TableStore, Transaction
from brokerlake.sources.tables import read_deliveries, read_lookups
from brokerlake.streaming.inbox import (
    BATCH_BYTES,
    Inbox,
    append_to,
    with_cached_batch,
    replace_table,
)
from brokerlake.streaming.replay import load_epoch_seconds, replay, waves_by_load_time

INACTIVITY_TTL = timedelta(days=35)

# Deduplication state is partitioned into this many time slices per TTL and expires one slice at a time.
_SLICES_PER_TTL = 5


def start_first_seen(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Append the first row received for each feed and ID to ``first_seen``. Deduplication state never expires."""
    deduplicated = deduplicate_by_key(inbox.deliveries(), ["id", "feed"])
    return inbox.start("first_seen", deduplicated, store, append_to("first_seen"))


def pass_after_silence(
    transaction: Transaction, deliveries: DataFrame, quiet: timedelta
) -> None:
    """Append a batch's deduplicated IDs to ``passed_ids``, and record last-seen times in ``recent_ids``.

    An ID is emitted when it is new or has been inactive for longer than the TTL, ``quiet``. Every
    occurrence resets the TTL, unlike in Spark's built-in expiring deduplication. Each feed's rows
    must arrive in event-time order, but one feed may run ahead of another. An event older than the
    stored last-seen time is never emitted.

    Events are bucketed into spans of one TTL. Only the first event in a span can be emitted and only the
    last affects the next span, so each ID reduces to one row per span however often it is delivered.
    """
    ttl_seconds = int(quiet.total_seconds())
    incoming = deliveries.select(
        "id", "feed", load_epoch_seconds().alias("second")
    ).dropna()
    key_hash = xxhash64("id", "feed").alias("key_hash")
    events = incoming.withColumn("remembered", lit(None).cast("long"))
    if transaction.folders("recent_ids"):
        state = filter_possible_matches(
            transaction.read("recent_ids"), incoming.select(key_hash), "key_hash"
        )
        events = events.unionByName(
            state.drop("key_hash").withColumn("remembered", col("second"))
        )
    spans = events.groupBy(
        "id", "feed", floor(col("second") / ttl_seconds).alias("span")
    ).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.max("remembered").alias("remembered"),
    )

    key_window = Window.partitionBy("id", "feed")
    last_seen = greatest(
        lag("last").over(key_window.orderBy("span")),
        F.max("remembered").over(key_window),
    )
    flags = {
        "passes": last_seen.isNull() | (col("first") - last_seen > ttl_seconds),
        "is_newest": lead("span").over(key_window.orderBy("span")).isNull(),
    }
    with cached(spans.withColumns(flags)) as flagged:
        passed_at = timestamp_seconds("first").alias("passed_at")
        transaction.append(
            "passed_ids", flagged.filter("passes").select("feed", "id", passed_at)
        )
        updates = flagged.filter(
            col("is_newest") & ~col("last").eqNullSafe(col("remembered"))
        )
        _update_seen_records(
            transaction,
            updates.select("id", "feed", col("last").alias("second"), key_hash),
            ttl_seconds,
        )


def _update_seen_records(
    transaction: Transaction, updates: DataFrame, ttl_seconds: int
) -> None:
    """Append last-seen times, partitioned by feed and time slice, and drop each feed's expired partitions."""
    slice_seconds = max(ttl_seconds // _SLICES_PER_TTL, 1)
    partitioned = updates.withColumn(
        "part", concat_ws(".", "feed", floor(col("second") / slice_seconds))
    )
    transaction.add_to_partitions(
        "recent_ids", partitioned.hint("rebalance", "part"), sort_by=["key_hash"]
    )
    for feed in FEEDS:
        feed_partitions = (
            part
            for part in transaction.partitions("recent_ids")
            if part.startswith(f"{feed}.")
        )
        starts = {
            part: int(part.partition(".")[2]) * slice_seconds
            for part in feed_partitions
        }
        cutoff = max(starts.values(), default=0) - ttl_seconds
        transaction.retire(
            "recent_ids",
            [part for part, start in starts.items() if start + slice_seconds <= cutoff],
        )
    transaction.repack("recent_ids")


def start_expiring_dedup(
    inbox: Inbox, store: TableStore, quiet: timedelta = INACTIVITY_TTL
) -> StreamingQuery:
    """Deduplicate deliveries, keeping state only for IDs seen within the inactivity TTL, ``quiet``."""
    events = inbox.deliveries().select("id", "feed", ACCESSED_AT_COL)
    return inbox.start(
        "expiring_dedup",
        events,
        store,
        with_cached_batch(partial(pass_after_silence, quiet=quiet)),
    )


def start_mart(
    inbox: Inbox, store: TableStore, enrichment: Enrichment
) -> StreamingQuery:
    """Upsert each batch into the monthly mart. A late row with an earlier timestamp still takes precedence."""
    write_batch = with_cached_batch(partial(merge_into_mart, enrichment=enrichment))
    return inbox.start("mart", inbox.deliveries(), store, write_batch)


def start_region_volume(
    inbox: Inbox, store: TableStore, districts: DataFrame, towns: DataFrame
) -> StreamingQuery:
    """Maintain distinct ID counts per feed, region and month in ``region_volume``. Late rows are never dropped."""
    enriched = with_regions(
        cast_deliveries(inbox.deliveries(), "feed"), districts, towns
    )
    region = col("property_region").alias("region")
    events = enriched.select("transaction_id", "feed", region, transaction_month())
    counts = (
        deduplicate_by_key(
            events.dropna(subset=["transaction_id", "month_start"]), events.columns
        )
        .groupBy("feed", "region", "month_start")
        .agg(count("*").alias("transaction_count"))
    )
    return inbox.start(
        "region_volume", counts, store, replace_table("region_volume"), "complete"
    )


def stream_first_seen(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the raw feeds into a table deduplicated by feed and ID.

    The first row received is kept and never updated, which suits consumers that cannot handle corrections.
    """
    store = TableStore(spark, target)
    replay(source, store, FEEDS, start_first_seen)
    return store.read("first_seen")


def stream_expiring_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the raw feeds through deduplication with a 35-day inactivity TTL.

    Emits a row when an ID first appears or reappears after a gap longer than the TTL. Each batch
    reads up to ``batch_bytes`` per feed; the batch size does not affect the result.
    """
    store = TableStore(spark, target)
    wave = waves_by_load_time(read_deliveries(spark, source))
    replay(
        source,
        store,
        FEEDS,
        start_expiring_dedup,
        wave,
        batch_bytes,
        order=load_epoch_seconds(),
    )
    return store.read("passed_ids")


def stream_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the raw feeds into the deduplicated mart.

    The result is independent of arrival order. The backfill runs in load-time order so that stored rows
    rarely need to be replaced.
    """
    store = TableStore(spark, target)
    job = partial(start_mart, enrichment=Enrichment.read(spark, source))
    deliveries = read_deliveries(spark, source)
    # Input files are split into tasks before a batch reaches the merge, using the settings at query start.
    with bounded_tasks(spark, deliveries.count()):
        replay(source, store, FEEDS, job, waves_by_load_time(deliveries))
    return read_monthly_mart(store.snapshot())


def stream_region_volume(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the raw feeds into running counts per feed, region and month.

    Each ID is counted once per group, however often it is delivered.
    """
    store = TableStore(spark, target)
    districts, towns = read_lookups(spark, source)
    replay(
        source,
        store,
        FEEDS,
        partial(start_region_volume, districts=districts, towns=towns),
    )
    return store.read("region_volume")
