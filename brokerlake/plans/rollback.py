"""Roll back a bad load from the raw feeds and the merged fact table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from brokerlake.feeds import FEEDS, ACCESSED_AT_COL, union_feeds
from brokerlake.models.fact import FACT_COLUMNS, FACT_KEY, feed_name
from brokerlake.models.staging import get_earliest_deliveries, cast_deliveries
from brokerlake.operators.bloom import filter_possible_matches
from brokerlake.operators.joins import join_null_safe
from brokerlake.operators.lineage import materialize
from brokerlake.plans.incremental import MERGED_FACT, merge_into_fact
from brokerlake.session import run_concurrently
from brokerlake.sources.schemas import SCHEMAS
from brokerlake.sources.store import TableStore, Transaction
from brokerlake.sources.tables import read_deliveries, table_paths

_FACT_TIMESTAMP_COLUMN = "last_updated_at_utc"


def roll_back_load(
    spark: SparkSession, source: str, first_stamp: str, end_stamp: str
) -> DataFrame:
    """Roll back a bad load, replacing its transactions with later deliveries where available.

    ``source`` holds the raw feeds and the fact table maintained by ``update_fact``. Rows with a load
    timestamp in ``[first_stamp, end_stamp)`` move to ``withdrawn_rows``, and only the affected transactions
    are repaired, all in one commit. Returns those transactions: ``replaced`` rows with their new values
    and ``deleted`` rows with their old values. Rerunning is a no-op.
    """

    def in_load_window(timestamp_col: str) -> Column:
        return (col(timestamp_col) >= first_stamp) & (col(timestamp_col) < end_stamp)

    with TableStore(spark, source).transaction() as transaction:
        withdrawn = read_deliveries(spark, source).filter(
            in_load_window(ACCESSED_AT_COL)
        )
        if not withdrawn.isEmpty():
            transaction.append("withdrawn_rows", withdrawn)
        run_concurrently(
            spark,
            {
                feed: partial(
                    _remove_rows, transaction, feed, in_load_window(ACCESSED_AT_COL)
                )
                for feed in FEEDS
            },
        )
        removed = MERGED_FACT.delete(
            transaction, in_load_window(_FACT_TIMESTAMP_COLUMN)
        )
        replacements = materialize(
            _find_replacement_deliveries(
                union_feeds({feed: transaction.read(feed) for feed in FEEDS}), removed
            )
        )
        merge_into_fact(transaction, replacements)

    output_cols = [*FACT_COLUMNS, _FACT_TIMESTAMP_COLUMN]
    replaced = cast_deliveries(replacements).select(
        lit("replaced").alias("action"), *output_cols
    )
    deleted = join_null_safe(removed, replaced.select(*FACT_KEY), FACT_KEY, "left_anti")
    return replaced.unionByName(
        deleted.select(lit("deleted").alias("action"), *output_cols)
    )


def _remove_rows(transaction: Transaction, feed: str, unwanted: Column) -> None:
    """Delete a feed's rows matching ``unwanted``, rewriting only the affected folders."""
    spark = transaction.spark
    schema = transaction.schema(feed) if feed in transaction else SCHEMAS[feed]
    paths = table_paths(spark, transaction.root, feed)
    affected_paths = [
        path
        for path in paths
        if not spark.read.schema(schema).parquet(path).filter(unwanted).isEmpty()
    ]
    transaction.adopt(
        feed, [path for path in paths if path not in affected_paths], schema
    )
    if affected_paths:
        df = spark.read.parquet(*affected_paths, mergeSchema=True)
        transaction.append(
            feed,
            df.filter(~unwanted.eqNullSafe(True)),
            hidden=df.drop(*schema.names).columns,
        )


def _find_replacement_deliveries(
    deliveries: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return the earliest remaining delivery of each removed transaction."""
    key_hash = xxhash64("id", "feed").alias("key_hash")
    keys = removed.select(col("transaction_id").alias("id"), feed_name())
    candidates = filter_possible_matches(
        deliveries.select("*", key_hash), keys.select(key_hash), "key_hash"
    )
    return join_null_safe(
        get_earliest_deliveries(candidates.drop("key_hash")),
        keys,
        ["id", "feed"],
        "left_semi",
    )
