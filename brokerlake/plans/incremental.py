"""Incrementally update stored tables from batches of raw deliveries.

Each merge reads only its batch and the stored data. All merges are idempotent and produce the
same table regardless of batch order.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, xxhash64

from brokerlake.feeds import DETAIL_FIELDS, ACCESSED_AT_COL
from brokerlake.functions.times import load_month, month_label
from brokerlake.models.fact import AGENT_COL, FACT_CATEGORIES, FACT_COLUMNS, FACT_KEY
from brokerlake.models.mart import (
    MART_COLUMNS,
    PROFILE_DETAIL_COLUMNS,
    REGION_COLUMNS,
    Enrichment,
    cluster_with_profiles,
    renew_profiles,
)
from brokerlake.models.staging import TRANSACTION_COLUMNS, cast_deliveries
from brokerlake.operators.dedup import latest_struct
from brokerlake.operators.joins import join_clustered, join_null_safe
from brokerlake.operators.lineage import materialize, temporary_steps
from brokerlake.operators.sizing import bounded_tasks
from brokerlake.sources.store import (
    MissingTableError,
    Snapshot,
    TableStore,
    Transaction,
)
from brokerlake.sources.tables import read_deliveries
from brokerlake.sources.upsert import STALE_FRACTION, KeyedTable

# Casting discards the raw date and district strings, which are needed to break ties between deliveries.
_RAW_TEXT_COLUMNS = ("transactiondate", "district")
_STORED_FACT_COLUMNS = (*FACT_COLUMNS, "last_updated_at_utc", *_RAW_TEXT_COLUMNS)

# The sort order that staging uses for deliveries, expressed in stored column names.
_STORED_ORDER = (
    "last_updated_at_utc",
    "transactiondate",
    "property_town",
    "district",
    "property_general_location",
    "property_type",
    "client",
    "transaction_type",
    AGENT_COL,
)

_RECORD_KEY = ("id", "feed", "registrationnumber")
_RECORD_CATEGORIES = (
    "feed",
    "town",
    "district",
    "generallocation",
    "property",
    "client",
    "rentaltype",
)

# Fingerprint of the agent and lookup data used to enrich the monthly mart; null if its rows mix versions.
_ENRICHMENT_VERSION_KEY = "monthly mart enriched with"


def _earliest_row() -> Column:
    return F.min(struct(*_STORED_ORDER))


def _latest_record() -> Column:
    return latest_struct("last_stamp", DETAIL_FIELDS).withField(
        "first_stamp", F.min("first_stamp")
    )


# The fact and records tables are partitioned by first load month, so a new load appends to one partition.
MERGED_FACT = KeyedTable(
    "merged_fact",
    FACT_KEY,
    partial(load_month, "last_updated_at_utc"),
    _earliest_row,
    alike=FACT_CATEGORIES,
)
CURRENT_RECORDS = KeyedTable(
    "current_records",
    _RECORD_KEY,
    partial(load_month, "first_stamp"),
    _latest_record,
    alike=_RECORD_CATEGORIES,
)
MONTHLY_MART = KeyedTable(
    "monthly_mart",
    FACT_KEY,
    partial(month_label, "transaction_date"),
    _earliest_row,
    cluster_by=(AGENT_COL,),
    alike=FACT_CATEGORIES,
)


def _select_merge_columns(deliveries: DataFrame) -> DataFrame:
    """Select the merge key and ordering columns. :func:`_with_typed_columns` derives the rest from them."""
    return cast_deliveries(deliveries, *_RAW_TEXT_COLUMNS).select(
        *FACT_KEY, *_STORED_ORDER
    )


def _with_typed_columns(rows: DataFrame) -> DataFrame:
    typed_cols = {
        name: expr(TRANSACTION_COLUMNS[name])
        for name in ("transaction_date", "property_district_number")
    }
    return rows.withColumns(typed_cols).select(
        *_STORED_FACT_COLUMNS, *rows.drop(*_STORED_FACT_COLUMNS).columns
    )


def merge_into_fact(transaction: Transaction, deliveries: DataFrame) -> set[str]:
    """Upsert transactions into the fact table, replacing existing rows when an earlier delivery arrives."""
    return MERGED_FACT.upsert(
        transaction, _select_merge_columns(deliveries), _with_typed_columns
    )


def read_merged_fact(snapshot: Snapshot) -> DataFrame:
    """Read the fact table maintained by :func:`merge_into_fact`, with each retained delivery's timestamp."""
    return MERGED_FACT.read(snapshot).drop(*_RAW_TEXT_COLUMNS)


def merge_into_mart(
    transaction: Transaction,
    deliveries: DataFrame,
    enrichment: Enrichment,
    stale_share: float = STALE_FRACTION,
) -> set[str]:
    """Upsert into the deduplicated mart, partitioned by transaction month, and return the changed months.

    Only incoming rows are enriched. Existing rows keep their details until :func:`reenrich_mart` runs.
    """
    is_empty = not MONTHLY_MART.row_counts(transaction)
    enrich = partial(
        enrichment.apply,
        add_profiles=lambda *tables: _with_typed_columns(
            cluster_with_profiles(*tables)
        ),
    )
    changed_months = MONTHLY_MART.upsert(
        transaction, _select_merge_columns(deliveries), enrich, stale_share
    )
    if (
        changed_months
        and transaction.progress.get(_ENRICHMENT_VERSION_KEY) != enrichment.fingerprint
    ):
        transaction.progress[_ENRICHMENT_VERSION_KEY] = (
            enrichment.fingerprint if is_empty else None
        )
    return changed_months


def read_monthly_mart(snapshot: Snapshot) -> DataFrame:
    """Read the mart maintained by :func:`merge_into_mart`."""
    return MONTHLY_MART.read(snapshot).select(*MART_COLUMNS)


def reenrich_mart(transaction: Transaction, enrichment: Enrichment) -> dict[str, int]:
    """Rewrite partitions with stale agent or region details, and return the stale row count per month.

    Skips scanning the mart if it was last enriched with the same agent and lookup data.
    """
    total_rows = sum(MONTHLY_MART.row_counts(transaction).values())
    if (
        not total_rows
        or transaction.progress[_ENRICHMENT_VERSION_KEY] == enrichment.fingerprint
    ):
        return {}
    with bounded_tasks(transaction.spark, total_rows), temporary_steps():
        stale_counts = materialize(
            _count_stale(MONTHLY_MART.read(transaction), enrichment)
        )
        stale_by_month = dict(stale_counts.groupBy("month").sum("count").collect())
        refresh_profiles = partial(
            renew_profiles,
            agents=stale_counts.filter("agent_differs").select(AGENT_COL).distinct(),
        )
        MONTHLY_MART.rewrite(
            transaction,
            stale_by_month,
            lambda rows: enrichment.apply(rows.drop(*REGION_COLUMNS), refresh_profiles),
        )
    transaction.progress[_ENRICHMENT_VERSION_KEY] = enrichment.fingerprint
    return stale_by_month


def _count_stale(mart: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Count stale rows by month and agent, shuffling a 64-bit hash instead of the full agent details."""
    regions = struct(*REGION_COLUMNS)
    details_hash = xxhash64(
        *PROFILE_DETAIL_COLUMNS, *map(isnull, PROFILE_DETAIL_COLUMNS)
    )
    with_regions = enrichment.apply(
        mart.withColumn("stored", regions).drop(*REGION_COLUMNS), lambda rows, _: rows
    )
    counts = with_regions.groupBy(
        AGENT_COL,
        MONTHLY_MART.partition().alias("month"),
        details_hash.alias("stored_details"),
        (regions != col("stored")).alias("region_differs"),
    ).count()
    joined = join_clustered(counts, enrichment.profiles, AGENT_COL)
    flagged = joined.withColumn("agent_differs", details_hash != col("stored_details"))
    return flagged.filter("agent_differs OR region_differs").select(
        "month", AGENT_COL, "agent_differs", "count"
    )


def refresh_mart_months(
    transaction: Transaction, deliveries: DataFrame, enrichment: Enrichment
) -> DataFrame:
    """Refresh the monthly mart with a new batch and the current agent and lookup data.

    A partition that loses a row is rewritten immediately, so its files contain only current rows. Returns
    each month's row count before and after, and whether its rows changed.
    """
    before = MONTHLY_MART.row_counts(transaction)
    changed_months = set(reenrich_mart(transaction, enrichment))
    changed_months |= merge_into_mart(
        transaction, deliveries, enrichment, stale_share=0
    )
    after = MONTHLY_MART.row_counts(transaction)
    report = [
        (month, before.get(month, 0), after.get(month, 0), month in changed_months)
        for month in before | after
    ]
    schema = (
        "transaction_month string, rows_before long, rows_after long, rewritten boolean"
    )
    return transaction.spark.createDataFrame(report, schema)


def upsert_records(transaction: Transaction, deliveries: DataFrame) -> set[str]:
    """Upsert the latest version of each agent's record of a transaction into ``current_records``.

    Unlike the fact table, this applies source corrections and keeps every agent on a shared transaction.
    Deliveries without an id cannot be matched, so they are deduplicated and appended to ``records_without_id``.
    """
    unmatched = deliveries.filter(col("id").isNull()).distinct()
    if "records_without_id" in transaction:
        existing = transaction.read("records_without_id")
        unmatched = join_null_safe(unmatched, existing, existing.columns, "left_anti")
    transaction.append("records_without_id", unmatched)

    timestamp_cols = (
        col(ACCESSED_AT_COL).alias(name) for name in ("first_stamp", "last_stamp")
    )
    records = deliveries.select(
        "feed", "id", "registrationnumber", *DETAIL_FIELDS, *timestamp_cols
    )
    return CURRENT_RECORDS.upsert(transaction, records.dropna(subset="id"))


def update_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge source deliveries into the target fact table.

    Batches may arrive late or be replayed; the result always matches a full rebuild from all batches.
    """
    with TableStore(spark, target).transaction() as transaction:
        merge_into_fact(transaction, read_deliveries(spark, source))
        return read_merged_fact(transaction)


def update_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert source deliveries into the target table of corrected records.

    Returns one row per feed, id and agent, with its latest values and its first and last delivery
    timestamps.
    """
    with TableStore(spark, target).transaction() as transaction:
        upsert_records(transaction, read_deliveries(spark, source))
        return CURRENT_RECORDS.read(transaction)


def update_monthly_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the target monthly mart from the source, writing only the partitions that change.

    Returns each month's row count before and after, and whether it changed.
    """
    deliveries = read_deliveries(spark, source)
    enrichment = Enrichment.read(spark, source)
    with TableStore(spark, target).transaction() as transaction:
        return refresh_mart_months(transaction, deliveries, enrichment)


def refresh_mart_details(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the agent and region details in an existing monthly mart.

    Updates the mart in ``target``, which defaults to ``source``. No raw feeds are read, and only partitions with
    changed rows are rewritten. Returns each month's total and changed row counts, and whether it was rewritten.
    """
    with TableStore(spark, target or source).transaction() as transaction:
        if MONTHLY_MART.versions not in transaction:
            raise MissingTableError(f"There is no monthly mart in {transaction.root}.")
        changed_counts = reenrich_mart(transaction, Enrichment.read(spark, source))
    row_counts = MONTHLY_MART.row_counts(transaction).items()
    report = [
        (month, count, changed_counts.get(month, 0), month in changed_counts)
        for month, count in row_counts
    ]
    schema = (
        "transaction_month string, row_count long, changed_rows long, rewritten boolean"
    )
    return spark.createDataFrame(report, schema)
