"""Audits of duplicate deliveries and of information lost during deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from brokerlake.feeds import DETAIL_FIELDS, ACCESSED_AT_COL
from brokerlake.functions.text import ascii_lower
from brokerlake.models.staging import DELIVERY_ORDER
from brokerlake.operators.dedup import first_per_key, latest_struct
from brokerlake.operators.joins import broadcast_if_small
from brokerlake.operators.lineage import materialize
from brokerlake.sources.tables import read_deliveries


def audit_batches(deliveries: DataFrame) -> DataFrame:
    """Break down each batch's row count into null IDs, new IDs, redelivered IDs and in-batch duplicates.

    A single scan aggregates by both ID and agent, leaving at most one row per batch for each ID or
    agent, regardless of how often it was delivered.
    """
    facets = posexplode(array("id", "registrationnumber")).alias("facet", "value")
    value_counts = (
        deliveries.select("feed", col(ACCESSED_AT_COL).alias("load_stamp"), facets)
        .groupBy("value", "facet", "feed", "load_stamp")
        .count()
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("value", "facet", "feed").orderBy("load_stamp")
            ),
        )
    )
    is_id = col("facet") == 0
    has_value = col("value").isNotNull()

    def sum_if(condition: Column, row_count: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return value_counts.groupBy("feed", "load_stamp").agg(
        sum_if(is_id, col("count")).alias("row_count"),
        count_if(~is_id & has_value).alias("agent_count"),
        sum_if(is_id & ~has_value, col("count")).alias("null_id_rows"),
        count_if(is_id & has_value & (col("place") == 1)).alias("new_ids"),
        count_if(is_id & has_value & (col("place") > 1)).alias("redelivered_ids"),
        sum_if(is_id & has_value, col("count") - 1).alias("extra_rows"),
    )


def find_ignored_corrections(deliveries: DataFrame) -> DataFrame:
    """Return fields where the delivery kept by deduplication differs from the same agent's latest one."""
    record_key = ["id", "feed", "registrationnumber"]
    per_agent = (
        _filter_redelivered_rows(deliveries)
        .groupBy(record_key)
        .agg(
            F.min(struct(*DELIVERY_ORDER)).alias("kept"),
            latest_struct(ACCESSED_AT_COL, DETAIL_FIELDS).alias("latest"),
        )
    )
    is_later = col("latest")[ACCESSED_AT_COL] > col("kept")[ACCESSED_AT_COL]
    candidates = per_agent.select(
        "id", "feed", "kept", when(is_later, col("latest")).alias("latest")
    )
    earliest_per_id = candidates.groupBy("id", "feed").agg(
        F.min(struct("kept", "latest")).alias("pair")
    )
    pairs = earliest_per_id.select("id", "feed", "pair.*").filter("latest IS NOT NULL")

    field_structs = (
        struct(
            lit(field).alias("column_name"),
            col("kept")[field].alias("kept_value"),
            col("latest")[field].alias("latest_value"),
        )
        for field in DETAIL_FIELDS
    )
    comparisons = pairs.select(
        "feed",
        "id",
        inline(array(*field_structs)),
        col("latest")[ACCESSED_AT_COL].alias("latest_stamp"),
    )
    return comparisons.filter(~col("kept_value").eqNullSafe(col("latest_value")))


def _filter_redelivered_rows(deliveries: DataFrame) -> DataFrame:
    """Return all rows for IDs that any one agent delivered more than once, found by counting key hashes.

    This prefilter skips the wide comparison for most rows. Hash collisions only add false positives.
    """
    hashed = deliveries.dropna(subset="id").withColumn("key", xxhash64("id", "feed"))
    duplicate_keys = (
        hashed.groupBy("key", F.hash("registrationnumber")).count().filter("count > 1")
    )
    return hashed.join(
        broadcast_if_small(materialize(duplicate_keys.select("key"))),
        "key",
        "left_semi",
    )


def find_dual_representation(deliveries: DataFrame) -> DataFrame:
    """Return records where one agent represents multiple sides within a single batch.

    A side that changes between batches is treated as a correction and is not reported.
    """
    record_key = ["id", "feed", "registrationnumber"]
    normalized = deliveries.withColumn("side", ascii_lower(trim("client")))
    sides_per_batch = (
        normalized.filter(col("id").isNotNull() & (trim("client") != ""))
        .groupBy(*record_key, col(ACCESSED_AT_COL).alias("first_stamp"))
        .agg(collect_set("side").alias("sides"))
    )
    first_occurrences = first_per_key(
        sides_per_batch.filter(size("sides") > 1), record_key, ["first_stamp"]
    )
    sides = array_join(sort_array("sides"), "|")
    return first_occurrences.select(
        "feed", "id", "registrationnumber", "first_stamp", sides.alias("sides")
    )


def load_batch_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each raw feed batch was new data.

    Returns one row per feed and load timestamp, with its row count broken down into null IDs, new IDs,
    previously loaded IDs and in-batch duplicates.
    """
    return audit_batches(read_deliveries(spark, source))


def ignored_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Report fact table values that are stale because deduplication keeps the earliest delivery.

    Returns one row per transaction and field whose value differs in the same agent's latest delivery.
    """
    return find_ignored_corrections(read_deliveries(spark, source))


def dual_representation(spark: SparkSession, source: str) -> DataFrame:
    """Report transactions in which an agent represented both sides.

    Returns one row per feed, ID and agent, with the first batch where this occurs. The fact table keeps
    only one of the sides.
    """
    return find_dual_representation(read_deliveries(spark, source))
