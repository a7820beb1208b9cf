"""Compact the append-only raw feeds by deduplicating redelivered records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from brokerlake.feeds import FEEDS, ACCESSED_AT_COL, union_feeds
from brokerlake.sources import files
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table


def compact_deliveries(raw: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in their access timestamp.

    The earliest timestamp is kept, so downstream models select the same record as before.
    """
    return raw.groupBy(*(name for name in raw.columns if name != ACCESSED_AT_COL)).agg(
        F.min(ACCESSED_AT_COL).alias(ACCESSED_AT_COL),
        F.max(ACCESSED_AT_COL).alias("last_stamp"),
        count("*").alias("deliveries"),
    )


def verify_deliveries(
    raw: Mapping[str, DataFrame], compacted: Mapping[str, DataFrame]
) -> None:
    """Raise ``RuntimeError`` unless each compacted feed's delivery counts sum to its raw row count."""
    negated_raw_counts = union_feeds(raw).select("feed", lit(-1).alias("deliveries"))
    signed_counts = negated_raw_counts.unionByName(
        union_feeds(compacted, "deliveries").select("feed", "deliveries")
    )
    count_diffs = signed_counts.groupBy("feed").agg(
        F.sum("deliveries").alias("balance")
    )
    if mismatches := dict(count_diffs.filter("balance != 0").collect()):
        raise RuntimeError(
            f"Compaction would change the number of deliveries by {mismatches}."
        )


def raw_compaction(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact the raw feeds by storing each distinct record once.

    Each row keeps its first and last timestamps and its delivery count. The output can replace the raw
    feeds as input to any model, and is committed only if the counts reconcile with the source.
    """
    store = TableStore(spark, target)
    if store.root == files.qualify_path(spark, source):
        raise ValueError("Compact into another folder than the source.")
    raw = {feed: read_table(spark, source, feed) for feed in FEEDS}
    with store.transaction() as transaction:
        compacted = transaction.replace_all(
            {feed: compact_deliveries(raw[feed]) for feed in FEEDS}
        )
        verify_deliveries(raw, compacted)
    return union_feeds(compacted, "last_stamp", "deliveries")
