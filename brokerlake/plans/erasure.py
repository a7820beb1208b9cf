"""Erase the personal data of delisted agents from stored tables while preserving their transactions."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from brokerlake.models.dimensions import build_agent_profiles
from brokerlake.models.fact import AGENT_COL, count_fact_input, read_fact
from brokerlake.models.mart import (
    PROFILE_DETAIL_COLUMNS,
    Enrichment,
    cluster_with_profiles,
    renew_profiles,
)
from brokerlake.models.staging import stage_agents, stage_contacts
from brokerlake.operators.joins import broadcast_if_small, join_dimension
from brokerlake.operators.lineage import materialize, temporary_steps
from brokerlake.operators.sizing import bounded_tasks
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.store import Snapshot, TableStore, Transaction
from brokerlake.sources.tables import read_table

logger = logging.getLogger(__name__)

MART = "mart_deduplicated"
RECEIPTS = "erasure_receipts"

# Maps each table containing personal data to its registration number column.
RAW_REGISTRATION_COLUMNS = {
    "agents": "registrationnumber",
    "mobile_numbers": "registration_number",
    "directory_entries": "registrationnumber",
}
REGISTRATION_COLUMNS = RAW_REGISTRATION_COLUMNS | {MART: AGENT_COL}

_ERASURE_COUNT_KEY = "erasures made"


def departed_agent_erasure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    current_snapshots: int = 1,
) -> DataFrame:
    """Delete the profiles and phone numbers of delisted agents from the target tables.

    Any missing agents, contacts, directory or deduplicated mart table is first initialized from the source,
    which is never modified. Returns a receipt of the rows deleted or cleared per table and registration number.
    """
    store = TableStore(spark, target)
    with store.transaction() as transaction, temporary_steps():
        missing_tables = {
            table: read_table(spark, source, table)
            for table in RAW_REGISTRATION_COLUMNS
            if table not in transaction
        }
        transaction.replace_all(missing_tables)
        if MART not in transaction:
            with bounded_tasks(spark, count_fact_input(spark, source)):
                mart = Enrichment.read(spark, source).apply(
                    read_fact(spark, source), cluster_with_profiles
                )
                transaction.replace(MART, mart.sortWithinPartitions(AGENT_COL))
    return erase_delisted_agents(store, current_snapshots)


def erase_delisted_agents(store: TableStore, current_snapshots: int = 1) -> DataFrame:
    """Delete raw rows whose registration number and profile id are both absent from the latest directory snapshots.

    The mart keeps every transaction, with agent details derived from the remaining rows. All four tables
    and the receipt are committed atomically, so an interrupted run can be retried, and rerunning a completed
    one is a no-op that returns the same receipt. The receipt has ``rows_affected`` and ``rows_left`` per
    ``table_name`` and ``registration_number``, and contains no names or phone numbers. Other models derived
    from agent data must be rebuilt.

    Older table versions written through ``store`` are deleted. Files from earlier runs are not owned by the
    library and are only logged. The erasure is complete once :func:`files_to_purge` returns an empty list.
    """
    if current_snapshots < 1:
        raise ValueError("At least one snapshot must count as current.")
    with store.transaction() as transaction, temporary_steps():
        with bounded_tasks(store.spark, transaction.read(MART).count()):
            _erase(transaction, current_snapshots)
    store.remove_own_unused(REGISTRATION_COLUMNS)
    snapshot = store.snapshot()
    if stale_paths := files_to_purge(snapshot):
        logger.warning(
            "These files of earlier runs may still hold erased rows: %s.",
            ", ".join(stale_paths),
        )
    return (
        snapshot.read(RECEIPTS)
        .filter(col("erasure") == snapshot.progress[_ERASURE_COUNT_KEY])
        .drop("erasure")
    )


def files_to_purge(snapshot: Snapshot) -> list[str]:
    """List the superseded files and directories of tables that contain personal data."""
    plain_paths = (
        path
        for table in REGISTRATION_COLUMNS
        for path in snapshot.plain_paths(table)
        if path not in snapshot.folders(table)
    )
    table_prefixes = tuple(
        f"{snapshot.root}/{table}/" for table in REGISTRATION_COLUMNS
    )
    return [
        *plain_paths,
        *(
            folder
            for folder in snapshot.unused_folders()
            if folder.startswith(table_prefixes)
        ),
    ]


def _erase(transaction: Transaction, current_snapshots: int) -> None:
    current_entries = _current_entries(
        transaction.read("directory_entries"), current_snapshots
    )
    registration_numbers, profile_ids = (
        _distinct_values(current_entries, column)
        for column in ("registrationnumber", "id")
    )
    flagged = {
        table: _flag_delisted(
            transaction.read(table), {column: registration_numbers, "id": profile_ids}
        )
        for table, column in RAW_REGISTRATION_COLUMNS.items()
    }
    retained = {table: df.filter(~col("affected")) for table, df in flagged.items()}
    profiles = build_agent_profiles(
        stage_agents(retained["agents"]), stage_contacts(retained["mobile_numbers"])
    )
    mart = transaction.read(MART)
    profiles = materialize(profiles)
    counts_by_table = {
        table: df.withColumn("count", lit(1)) for table, df in flagged.items()
    }
    counts_by_table[MART] = _count_details(mart, profiles)

    receipt = materialize(
        union_by_name(
            _summarize_affected_rows(table, df) for table, df in counts_by_table.items()
        )
    )
    changed_tables = [
        row.table_name for row in receipt.select("table_name").distinct().collect()
    ]
    stale_agents = receipt.filter(col("table_name") == MART).select(
        col("registration_number").alias(AGENT_COL)
    )
    retained[MART] = renew_profiles(mart, profiles, stale_agents)
    transaction.replace_all(
        {
            table: retained[table].select(*transaction.schema(table).names)
            for table in changed_tables
        }
    )
    if changed_tables or RECEIPTS not in transaction:
        transaction.progress[_ERASURE_COUNT_KEY] = (
            transaction.progress.get(_ERASURE_COUNT_KEY, 0) + 1
        )
        transaction.append(
            RECEIPTS,
            receipt.withColumn(
                "erasure", lit(transaction.progress[_ERASURE_COUNT_KEY])
            ),
        )


def _current_entries(directory: DataFrame, num_snapshots: int) -> DataFrame:
    latest_dates = (
        directory.select("snapshot_date")
        .distinct()
        .orderBy(desc("snapshot_date"))
        .limit(num_snapshots)
    )
    return directory.filter(
        col("snapshot_date").isin([date for (date,) in latest_dates.collect()])
    )


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return broadcast_if_small(materialize(df.select(column).dropna().distinct()))


def _flag_delisted(df: DataFrame, current_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Add an ``affected`` flag that is true when none of the key columns has a match in ``current_keys``."""
    flagged = df.withColumn("affected", lit(True))
    for column, values in current_keys.items():
        joined = join_dimension(
            flagged, values.toDF(column).withColumn("listed", lit(True)), column
        )
        flagged = joined.withColumn(
            "affected", col("affected") & isnull("listed")
        ).drop("listed")
    return flagged


def _count_details(mart: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count rows by agent and profile details, flagging groups that differ from ``profiles`` as ``affected``."""
    details = struct(*PROFILE_DETAIL_COLUMNS)
    counts = (
        mart.groupBy(AGENT_COL, *PROFILE_DETAIL_COLUMNS)
        .count()
        .select(AGENT_COL, details.alias("before"), "count")
    )
    return join_dimension(counts, profiles, AGENT_COL).withColumn(
        "affected", details != col("before")
    )


def _summarize_affected_rows(table: str, counts: DataFrame) -> DataFrame:
    rows_affected = F.sum(when(col("affected"), col("count")).otherwise(0))
    rows_left = F.sum("count") if table == MART else F.sum("count") - rows_affected
    summary = counts.groupBy(
        col(REGISTRATION_COLUMNS[table]).alias("registration_number")
    ).agg(rows_affected.alias("rows_affected"), rows_left.alias("rows_left"))
    return summary.filter("rows_affected > 0").select(
        lit(table).alias("table_name"), "*"
    )
