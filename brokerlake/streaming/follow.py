"""Run a streaming job on a live inbox."""

from functools import partial

from pyspark.sql import SparkSession

from brokerlake.models.mart import Enrichment
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_lookups
from brokerlake.streaming import contacts, crawl, transactions
from brokerlake.streaming.inbox import Inbox

STREAMS = {
    "first_seen": transactions.start_first_seen,
    "expiring_dedup": transactions.start_expiring_dedup,
    "mart": transactions.start_mart,
    "region_volume": transactions.start_region_volume,
    "latest_contacts": contacts.start_latest_contacts,
    "page_ingest": crawl.start_page_ingest,
    "fetch_health": crawl.start_fetch_health,
    "run_sessions": crawl.start_run_sessions,
    "item_pages": crawl.start_item_pages,
}


def follow(
    spark: SparkSession,
    stream: str,
    target: str,
    source: str | None = None,
    interval: str | None = None,
) -> None:
    """Run a stream over the files that arrive in the target's ``_inbox``.

    The stream resumes from the checkpoint of a backfill or earlier run, and stops once it has caught up
    unless an ``interval`` is given. Agents and lookups are read from ``source``, which defaults to ``target``.
    """
    start_query = STREAMS[stream]
    if stream == "mart":
        start_query = partial(
            start_query, enrichment=Enrichment.read(spark, source or target)
        )
    elif stream == "region_volume":
        districts, towns = read_lookups(spark, source or target)
        start_query = partial(start_query, districts=districts, towns=towns)
    store = TableStore(spark, target)
    start_query(
        Inbox(spark, f"{store.root}/_inbox", interval), store
    ).awaitTermination()
