"""Track each agent's current mobile number from contact rows that may arrive out of order."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerlake.feeds import ACCESSED_AT_COL
from brokerlake.functions.times import load_month
from brokerlake.operators.dedup import deduplicate_by_key, latest_struct
from brokerlake.sources.store import TableStore
from brokerlake.sources.upsert import KeyedTable
from brokerlake.streaming.inbox import Inbox, upsert_into
from brokerlake.streaming.replay import replay


def _latest_contact() -> Column:
    return latest_struct(ACCESSED_AT_COL, ["mobile_number", "id"]).withField(
        "numbers_seen", F.sum("numbers_seen")
    )


CURRENT_CONTACTS = KeyedTable(
    "current_contacts",
    ["registration_number"],
    partial(load_month, ACCESSED_AT_COL),
    _latest_contact,
)


def start_latest_contacts(inbox: Inbox, store: TableStore) -> StreamingQuery:
    """Upsert the agents changed by each batch into ``current_contacts``.

    Every row is a candidate for the latest number. Stateful deduplication emits one extra row for
    the first occurrence of each (agent, number) pair, and only that row increments ``numbers_seen``.
    """
    contacts = inbox.read("mobile_numbers").dropna(subset="registration_number")
    updates = contacts.select(
        "registration_number", "mobile_number", "id", ACCESSED_AT_COL
    )
    new_pairs = deduplicate_by_key(updates, ["registration_number", "mobile_number"])
    with_counts = updates.selectExpr("*", "0L AS numbers_seen").union(
        new_pairs.selectExpr("*", "1L")
    )
    return inbox.start(
        "latest_contacts", with_counts, store, upsert_into(CURRENT_CONTACTS)
    )


def stream_latest_contacts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream the contact rows into a table of each agent's latest mobile number.

    A late-arriving older row affects only ``numbers_seen``, the count of distinct numbers that the agent
    has had.
    """
    store = TableStore(spark, target)
    replay(source, store, ["mobile_numbers"], start_latest_contacts)
    return CURRENT_CONTACTS.read(store.snapshot())
