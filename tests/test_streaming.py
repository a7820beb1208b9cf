"""Tests for streaming restarts, batch replay and late-arriving data. Phone numbers are synthetic."""

import os
from datetime import datetime, timedelta
from functools import partial
from shutil import copy

import pytest
from pyspark.errors import StreamingQueryException

from brokerlake.feeds import FEEDS
from brokerlake.models.mart import Enrichment
from brokerlake.plans.incremental import read_monthly_mart
from brokerlake.session import session_settings
from brokerlake.sources.schemas import SCHEMAS
from brokerlake.sources.store import Transaction
from brokerlake.sources.tables import read_deliveries, read_table
from brokerlake.streaming import contacts, crawl, transactions
from brokerlake.streaming.inbox import Inbox
from brokerlake.streaming.replay import replay
from tests.support import (
    CRAWL_START,
    assert_matches_definition,
    make_response_body,
    make_contact,
    delivery,
    make_page,
    rows,
)


@pytest.fixture
def deliver(spark, source, store, tmp_path):
    """Return a helper that appends rows to the inbox and runs a job until all available input is processed."""
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    for table in (*FEEDS, "feed_pages", "fetch_log"):
        (tmp_path / "inbox" / f"{table}.parquet").mkdir(parents=True)

    def run(job, **tables):
        source_dir = source(**tables)
        for table in tables:
            read_table(spark, source_dir, table).write.mode("append").parquet(
                inbox.path(table)
            )
        job(inbox, store).awaitTermination()

    return run


@pytest.fixture
def deliver_and_die(deliver, monkeypatch):
    """Like ``deliver``, but fail the job after the store commit and before Spark checkpoints the batch."""
    original_commit = Transaction.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        raise OSError("connection lost")

    def run(job, **tables):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="connection lost"
        ):
            patch.setattr(Transaction, "commit", commit_then_fail)
            deliver(job, **tables)

    return run


def make_crawl_item(
    item_number: int, duration_seconds: int, registration_number: str = "R1"
) -> dict:
    timestamps = {
        "started_at": CRAWL_START,
        "finished_at": CRAWL_START + timedelta(seconds=duration_seconds),
    }
    return {
        "run_id": 1,
        "item_number": item_number,
        "total_items": 9,
        "registration_number": registration_number,
        **timestamps,
    }


def test_page_ingest_is_idempotent_on_batch_replay(deliver, deliver_and_die, store):
    pages = [
        make_page(1, "R1", 1, make_response_body("a")),
        make_page(2, "R1", 2, "<html>"),
        make_page(3, "R1", 1, "{}", feed="shops"),
    ]
    deliver_and_die(crawl.start_page_ingest, feed_pages=pages)
    deliver(
        crawl.start_page_ingest,
        feed_pages=[make_page(4, "R2", 1, make_response_body("a", "b"))],
    )
    records_df = store.snapshot().read("hdb_resale", crawl.PAGE_ORIGIN)
    assert store.read("hdb_resale").schema == SCHEMAS["hdb_resale"]
    assert rows(records_df, "page_id", "id") == [(1, "a"), (4, "a"), (4, "b")]
    assert rows(store.read("quarantined_pages"), "page_id", "body") == [
        (2, "<html>"),
        (3, "{}"),
    ]


def test_state_is_preserved_on_batch_replay(deliver, deliver_and_die, store):
    latest_contact = make_contact("R1", "80000002", "2025-01-01 00:00:00")
    deliver_and_die(contacts.start_latest_contacts, mobile_numbers=[latest_contact])
    deliver(
        contacts.start_latest_contacts,
        mobile_numbers=[latest_contact, make_contact("R1", "80000001")],
    )
    assert rows(
        contacts.CURRENT_CONTACTS.read(store.snapshot()),
        "mobile_number",
        "numbers_seen",
    ) == [("80000002", 2)]


def test_first_seen_never_updates_emitted_rows(deliver, store):
    deliver(
        transactions.start_first_seen,
        hdb_resale=[delivery("t", "first", "2025-01-01 00:00:00")],
    )
    late_record = delivery("t", "late")
    other_feed_record = delivery("t", "other")
    deliver(
        transactions.start_first_seen,
        hdb_resale=[late_record],
        hdb_rental=[other_feed_record],
    )
    assert rows(store.read("first_seen"), "registrationnumber") == [
        ("first",),
        ("other",),
    ]


def test_first_seen_emits_one_source_row_per_feed_and_id(spark, odd, store):
    emitted_df = transactions.stream_first_seen(spark, odd, store.root)
    deliveries_df = read_deliveries(spark, odd)
    assert rows(emitted_df, "feed", "id") == rows(
        deliveries_df.select("feed", "id").distinct()
    )
    assert set(rows(emitted_df)) <= set(rows(deliveries_df))
    assert store.snapshot().progress["stream: first_seen"] >= 2
    with pytest.raises(FileExistsError):
        transactions.stream_first_seen(spark, odd, store.root)


def test_dedup_resets_ttl_on_each_event_and_evicts_expired_ids(deliver, store):
    def make_timestamp(day, seconds=0):
        return datetime(2024, 1, 1) + timedelta(days=day, seconds=seconds)

    batches = [
        [("kept", make_timestamp(0)), ("quiet", make_timestamp(0))],
        [("kept", make_timestamp(35))],
        [("kept", make_timestamp(70)), ("kept", make_timestamp(105, 1))],
    ]
    for batch in batches:
        events = [delivery(id, stamp=str(event_time)) for id, event_time in batch]
        deliver(transactions.start_expiring_dedup, hdb_resale=events)
    emitted_rows = rows(store.read("passed_ids"), "id", "passed_at")
    assert emitted_rows == [
        ("kept", make_timestamp(0)),
        ("kept", make_timestamp(105, 1)),
        ("quiet", make_timestamp(0)),
    ]
    assert rows(store.read("recent_ids"), "id") == [("kept",)]


def test_dedup_state_expires_independently_per_feed(deliver, store):
    def make_event_batch(id, day):
        return [delivery(id, stamp=str(datetime(2024, 1, 1) + timedelta(days=day)))]

    deliver(
        transactions.start_expiring_dedup,
        hdb_resale=make_event_batch("t", 0),
        hdb_rental=make_event_batch("u", 100),
    )
    initial_state_folders = store.snapshot().folders("recent_ids")
    deliver(transactions.start_expiring_dedup, hdb_resale=make_event_batch("t", 10))
    assert rows(store.read("passed_ids"), "id") == [("t",), ("u",)]
    assert set(initial_state_folders) < set(store.snapshot().folders("recent_ids"))


def test_dedup_expiry_is_independent_of_batch_size(spark, source, store):
    def make_events(days):
        return [
            delivery(
                f"t{day % 3}", stamp=str(datetime(2024, 1, 1) + timedelta(days=day))
            )
            for day in days
        ]

    source_dir = source(
        hdb_resale=make_events([91, 0, 9, 45, 1, 48, 37, 130, 2, 200]),
        hdb_rental=make_events([300, 100]),
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        emitted_df = transactions.stream_expiring_dedup(
            spark, source_dir, store.root, batch_bytes=1
        )
    assert_matches_definition(emitted_df, source_dir, "stream_expiring_dedup")
    assert store.snapshot().progress["stream: expiring_dedup"] >= 4


def test_streamed_mart_matches_full_rebuild(spark, sample):
    assert_matches_definition(
        transactions.stream_mart(spark, sample), sample, "mart_deduplicated"
    )


def test_streamed_mart_is_independent_of_arrival_order(spark, odd, store):
    replay(
        odd,
        store,
        FEEDS,
        partial(transactions.start_mart, enrichment=Enrichment.read(spark, odd)),
    )
    assert_matches_definition(
        read_monthly_mart(store.snapshot()), odd, "mart_deduplicated"
    )


@pytest.mark.parametrize(
    "job",
    [
        crawl.stream_run_sessions,
        transactions.stream_expiring_dedup,
        transactions.stream_mart,
    ],
)
def test_backfill_of_empty_tables_returns_empty_result(spark, source, job):
    assert job(spark, source()).isEmpty()


def test_late_item_merges_two_sessions(deliver, store):
    deliver(
        crawl.start_run_sessions,
        fetch_log=[make_crawl_item(1, 0), make_crawl_item(3, 120)],
    )
    assert crawl.read_run_sessions(store.snapshot()).count() == 2
    deliver(
        crawl.start_run_sessions,
        fetch_log=[make_crawl_item(2, 60), make_crawl_item(1, 0)],
    )
    assert rows(
        crawl.read_run_sessions(store.snapshot()),
        "item_count",
        "first_item",
        "last_item",
    ) == [(3, 1, 3)]


def test_items_and_pages_join_regardless_of_arrival_order(deliver, store):
    deliver(
        crawl.start_item_pages,
        fetch_log=[make_crawl_item(1, 5)],
        feed_pages=[make_page(2000, "R2", 1, make_response_body())],
    )
    deliver(
        crawl.start_item_pages,
        fetch_log=[
            make_crawl_item(1, 5),
            make_crawl_item(2, 10**7, "R2"),
            make_crawl_item(3, 5, "R3"),
        ],
        feed_pages=[
            make_page(5, "R1", 1, None),
            make_page(6, "R1", 1, make_response_body()),
        ],
    )
    joined_rows = rows(
        crawl.read_item_pages(store.snapshot()), "item_number", "page_count", "ok_feeds"
    )
    assert joined_rows == [(1, 1, 0), (2, 1, 1), (3, 0, 0)]


def test_new_file_with_old_modification_time_is_ingested(
    deliver, source, store, tmp_path
):
    deliver(
        crawl.start_page_ingest,
        feed_pages=[make_page(1, "R1", 1, make_response_body("fresh"))],
    )
    archive_dir = source(
        feed_pages=[make_page(2, "R2", 1, make_response_body("restored"))]
    )
    restored_path = copy(
        f"{archive_dir}/feed_pages.parquet", tmp_path / "inbox" / "feed_pages.parquet"
    )
    os.utime(restored_path, (10**9, 10**9))
    deliver(crawl.start_page_ingest)
    assert rows(store.read("hdb_resale"), "id") == [("fresh",), ("restored",)]


def test_running_query_processes_new_files_in_bounded_batches(
    spark, source, store, tmp_path
):
    inbox = Inbox(
        spark, str(tmp_path / "inbox"), interval="100 milliseconds", batch_bytes=1
    )
    query = crawl.start_page_ingest(inbox, store)
    try:
        source_dir = source(
            feed_pages=[
                make_page(n, "R1", n, make_response_body(f"t{n}")) for n in (1, 2)
            ]
        )
        writer = read_table(spark, source_dir, "feed_pages").write.option(
            "maxRecordsPerFile", 1
        )
        writer.parquet(inbox.path("feed_pages"), mode="append")
        # The first call can return early if a file listing started before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read("hdb_resale"), "id") == [("t1",), ("t2",)]
    assert store.snapshot().version == 2
