"""Streaming jobs that ingest crawled pages and monitor crawl health, throughput and completeness.

Pages and log rows can arrive days late and must still be processed, so none of these jobs sets a watermark.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lag,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brokerlake.feeds import (
    FEEDS,
    RECORD_KEYS,
    ACCESSED_AT_COL,
    split_feeds,
    union_feeds,
)
from brokerlake.functions.times import (
    MICROS_PER_SECOND,
    elapsed_micros,
    to_utc_date,
    format_utc_timestamp,
)
from brokerlake.ingest.progress import get_finished_items
from brokerlake.operators.lineage import cached
from brokerlake.operators.unions import union_by_name
from brokerlake.session import run_concurrently
from brokerlake.sources.pages import (
    QUARANTINE_COLUMNS,
    is_usable,
    explode_page_records,
    parse_page_ids,
    parse_pages,
)
from brokerlake.sources.store import Snapshot, TableStore, Transaction
from brokerlake.sources.upsert import KeyedTable
from brokerlake.streaming.inbox import Inbox, upsert_into
from brokerlake.streaming.replay import replay

# Provenance columns for streamed records. They are hidden so that batch loads can share the raw tables.
PAGE_ORIGIN = StructType().add("page_id", "long").add("page_position", "integer")

_HEALTH_METRICS = ("page_count", "failed_pages", "records", "mean_latency_ms")
_ITEM_COLUMNS = ("run_id", "item_number", "registration_number")
_JOIN_SLOTS = 512
_SLOT_SECONDS = 5
_SESSION_GAP_SECONDS = 60
_SESSION_BUCKET_SECONDS = 6 * 3600


def _incoming_metrics() -> Column:
    return min_by(struct(*_HEALTH_METRICS), "is_stored")


def _window_day() -> Column:
    return to_utc_date("window_start").cast("string")


FETCH_HEALTH = KeyedTable(
    "fetch_health", ["feed", "window_start"], _window_day, _incoming_metrics
)


def append_page_records(transaction: Transaction, pages: DataFrame) -> None:
    """Append page records to their feed tables and quarantine unusable pages.

    Records take the page's timestamp rather than the batch's, so the output is independent of batching.
    """
    accessed_at = format_utc_timestamp(
        unix_seconds(coalesce("received_at", "requested_at"))
    )
    is_loadable = is_usable() & col("feed").isin(*FEEDS)
    pruned = parse_pages(pages).withColumns(
        {ACCESSED_AT_COL: accessed_at, "body": when(~is_loadable, col("body"))}
    )
    with cached(pruned) as parsed:
        records = split_feeds(explode_page_records(parsed, ACCESSED_AT_COL))
        unusable = parsed.filter(~is_loadable)
        writes = {
            "records": partial(
                transaction.append_all, records, hidden=PAGE_ORIGIN.names
            ),
            "pages": partial(
                transaction.append,
                "quarantined_pages",
                unusable.select(*QUARANTINE_COLUMNS),
            ),
        }
        run_concurrently(transaction.spark, writes)


def start_page_ingest(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Ingest incoming pages into the four raw tables as timestamped rows, exactly once."""
    return inbox.start(
        "page_ingest", inbox.read("feed_pages"), store, append_page_records
    )


def health_windows(pages: DataFrame, window_duration: str = "5 minutes") -> DataFrame:
    """Compute page, failure and record counts and mean latency per feed and request-time window."""
    has_failed = ~col("http_status").eqNullSafe(200) | (col("verdict") != "ok")
    windows = parse_page_ids(pages).groupBy(
        "feed", F.window("requested_at", window_duration)
    )
    metrics = windows.agg(
        count("*").alias("page_count"),
        count_if(has_failed).alias("failed_pages"),
        coalesce(F.sum("record_count"), lit(0)).alias("records"),
        (avg(elapsed_micros("requested_at", "received_at")) / 1000).alias(
            "mean_latency_ms"
        ),
    )
    return metrics.select(
        "feed", col("window.start").alias("window_start"), *_HEALTH_METRICS
    )


def start_fetch_health(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Upsert the windows updated by each batch of pages into ``fetch_health``."""
    windows = health_windows(inbox.read("feed_pages"))
    return inbox.start(
        "fetch_health", windows, store, upsert_into(FETCH_HEALTH), "update"
    )


def count_items_per_minute(items: DataFrame) -> DataFrame:
    """Count finished items per run and clock minute. A minute is too short to span two sessions."""
    intervals = items.select(
        "run_id",
        *(col("finished_at").alias(name) for name in ("session_start", "session_end")),
        lit(1).alias("item_count"),
        *(col("item_number").alias(name) for name in ("first_item", "last_item")),
    )
    return _aggregate_sessions(
        intervals, _time_bucket("session_start", _SESSION_GAP_SECONDS)
    )


def sessionize(minute_counts: DataFrame) -> DataFrame:
    """Merge :func:`count_items_per_minute` rows into sessions, split where items finish over a minute apart.

    Each run is processed in six-hour buckets. Only sessions near a bucket boundary are then merged
    in a single task, so this scales even if one run dominates the log.
    """
    minute_totals = _aggregate_sessions(
        minute_counts, _time_bucket("session_start", _SESSION_GAP_SECONDS)
    )
    sessions = _merge_adjacent_sessions(
        minute_totals, _time_bucket("session_start", _SESSION_BUCKET_SECONDS)
    )
    start_bucket = _time_bucket(
        "session_start", _SESSION_BUCKET_SECONDS, -_SESSION_GAP_SECONDS
    )
    is_within_bucket = start_bucket == _time_bucket(
        "session_end", _SESSION_BUCKET_SECONDS, _SESSION_GAP_SECONDS
    )
    return _merge_adjacent_sessions(
        sessions, when(is_within_bucket, col("session_start"))
    )


def _time_bucket(
    timestamp_col: str, bucket_seconds: int, offset_seconds: int = 0
) -> Column:
    return floor((unix_seconds(timestamp_col) + offset_seconds) / bucket_seconds)


def _merge_adjacent_sessions(sessions: DataFrame, scope: Column) -> DataFrame:
    """Merge consecutive sessions in the same run and ``scope`` that are at most the session gap apart."""
    window = Window.partitionBy("run_id", "scope").orderBy("session_start")
    gap_micros = elapsed_micros(lag("session_end").over(window), "session_start")
    with_session_ids = (
        sessions.withColumn("scope", scope)
        .withColumn(
            "after_stall", gap_micros > _SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("session", count_if("after_stall").over(window))
    )
    return _aggregate_sessions(with_session_ids, "scope", "session")


def _aggregate_sessions(sessions: DataFrame, *group_cols: Column | str) -> DataFrame:
    merged = sessions.groupBy("run_id", *group_cols).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("item_count").alias("item_count"),
        F.min("first_item").alias("first_item"),
        F.max("last_item").alias("last_item"),
    )
    return merged.select(
        "run_id",
        "session_start",
        "session_end",
        "item_count",
        "first_item",
        "last_item",
    )


def start_run_sessions(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Append each batch's per-minute item counts to ``run_minutes``, so late items require no rewrites."""

    def write_batch(transaction: Transaction, items: DataFrame) -> None:
        transaction.append("run_minutes", count_items_per_minute(items))

    return inbox.start(
        "run_sessions", get_finished_items(inbox.read("fetch_log")), store, write_batch
    )


def read_run_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the sessions for all items processed by :func:`start_run_sessions`."""
    return sessionize(snapshot.read("run_minutes"))


def match_item_pages(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per finished item, plus one for each page requested while it ran.

    The join key is salted with a time-based slot. This spreads a hot agent's pages across
    many state partitions, while each item is replicated only to the few slots that it spans.
    """

    def to_tick(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / _SLOT_SECONDS)

    slot = pmod("tick", lit(_JOIN_SLOTS)).alias("slot")
    ticks = sequence(
        to_tick("started_at"),
        least(to_tick("finished_at"), to_tick("started_at") + _JOIN_SLOTS - 1),
    )
    items = (
        get_finished_items(log.filter("started_at <= finished_at"))
        .withColumn("tick", explode(ticks))
        .select(*_ITEM_COLUMNS, "started_at", "finished_at", slot)
    )
    ok_feed = when(col("verdict") == "ok", col("feed")).alias("ok_feed")
    responses = (
        parse_page_ids(pages)
        .withColumn("tick", to_tick("requested_at"))
        .select("run_id", "registration_number", "requested_at", ok_feed, slot)
    )
    matches = items.join(responses, ["run_id", "registration_number", "slot"]).filter(
        col("requested_at").between(col("started_at"), col("finished_at"))
    )
    finished_items = log.filter(col("finished_at").isNotNull()).select(*_ITEM_COLUMNS)
    return union_by_name(
        [finished_items, matches.select(*_ITEM_COLUMNS, "ok_feed", "requested_at")]
    )


def start_item_pages(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Join the log and page streams, and append each batch's page counts to ``item_page_tallies``."""

    def write_batch(transaction: Transaction, matches: DataFrame) -> None:
        page_counts = matches.groupBy(*_ITEM_COLUMNS, "ok_feed").agg(
            count("requested_at").alias("pages")
        )
        transaction.append("item_page_tallies", page_counts)

    matched = match_item_pages(inbox.read("fetch_log"), inbox.read("feed_pages"))
    return inbox.start("item_pages", matched, store, write_batch)


def read_item_pages(snapshot: Snapshot) -> DataFrame:
    """Return each finished item's total page count and number of feeds with a successful page."""
    per_item = snapshot.read("item_page_tallies").groupBy(*_ITEM_COLUMNS)
    return per_item.agg(
        F.sum("pages").alias("page_count"),
        count_distinct("ok_feed").cast("int").alias("ok_feeds"),
    )


def stream_page_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the landed pages into the four raw feeds.

    Unlike the batch load, this ingests every valid page even if related pages failed. Returns the
    records with their source page and position.
    """
    store = TableStore(spark, target)
    replay(source, store, ["feed_pages"], start_page_ingest)
    snapshot = store.snapshot()
    records = union_feeds(
        {feed: snapshot.read(feed, PAGE_ORIGIN) for feed in FEEDS}, *PAGE_ORIGIN.names
    )
    return records.select(
        *PAGE_ORIGIN.names, "feed", *RECORD_KEYS, "registrationnumber", ACCESSED_AT_COL
    )


def stream_fetch_health(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the landed pages into crawl health metrics over five-minute windows.

    Returns one row per feed and window, with page, failure and record counts and mean latency.
    """
    store = TableStore(spark, target)
    replay(source, store, ["feed_pages"], start_fetch_health)
    return FETCH_HEALTH.read(store.snapshot())


def stream_run_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the progress log into sessions of continuous activity for each run.

    Returns one row per session. Sessions are separated by gaps of more than a minute.
    """
    store = TableStore(spark, target)
    replay(source, store, ["fetch_log"], start_run_sessions)
    return read_run_sessions(store.snapshot())


def stream_item_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile the progress log against the fetched pages with a stream-stream join.

    Returns one row per finished item. Fewer than four ``ok_feeds`` means that the agent was not
    fully fetched.
    """
    store = TableStore(spark, target)
    replay(source, store, ["fetch_log", "feed_pages"], start_item_pages)
    return read_item_pages(store.snapshot())
