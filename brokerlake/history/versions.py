"""SCD Type 2 agent history and change detection between consecutive directory snapshots.

Entries are first deduplicated by agent and snapshot, so each window partition holds at most one
row per snapshot date, regardless of how many duplicates an agent has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from brokerlake.ingest.defaults import AGENT_PROFILE_TYPE
from brokerlake.ingest.directory import get_snapshot_date_range
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.lineage import cached
from brokerlake.sources.store import Snapshot, TableStore
from brokerlake.sources.tables import read_table

REGISTRATION_NUMBER_COL = "registrationnumber"
TRACKED_COLUMNS = ("licensenumber", "currentea", "name", "contactnumber")
VERSION_COLUMNS = (
    REGISTRATION_NUMBER_COL,
    "version_number",
    "valid_from",
    "valid_to",
    *TRACKED_COLUMNS,
)

# A merge rewrites only each agent's latest version. Superseded versions are appended.
_LATEST_VERSIONS_TABLE = "agent_last_versions"
_EARLIER_VERSIONS_TABLE = "agent_earlier_versions"
_MERGE_WATERMARK_KEY = "agent history: merged through"


def select_listings(directory: DataFrame) -> DataFrame:
    """Select the tracked columns, deduplicated to one row per agent and snapshot."""
    agents = directory.filter(
        (col("profiletype") == AGENT_PROFILE_TYPE)
        & col(REGISTRATION_NUMBER_COL).isNotNull()
    )
    entries = agents.select(REGISTRATION_NUMBER_COL, "snapshot_date", *TRACKED_COLUMNS)
    return first_per_key(
        entries,
        [REGISTRATION_NUMBER_COL, "snapshot_date"],
        [asc_nulls_last(name) for name in TRACKED_COLUMNS],
    )


def _with_adjacent_snapshots(directory: DataFrame) -> DataFrame:
    """Return listings enriched with data from the previous and next snapshots.

    ``previous_date`` and ``next_date`` are the adjacent snapshot dates. ``before`` holds the agent's
    values in the previous snapshot, and ``stays`` is true if the agent appears in the next one.
    """
    snapshot_dates = directory.select("snapshot_date").distinct()
    calendar = (
        snapshot_dates.agg(sort_array(collect_list("snapshot_date")).alias("days"))
        .select("days", posexplode("days").alias("index", "snapshot_date"))
        .select(
            "snapshot_date",
            get("days", col("index") - 1).alias("previous_date"),
            get("days", col("index") + 1).alias("next_date"),
        )
    )
    agent_window = Window.partitionBy(REGISTRATION_NUMBER_COL).orderBy("snapshot_date")
    was_listed = lag("snapshot_date").over(agent_window) == col("previous_date")
    adjacent_cols = {
        "before": when(was_listed, lag(struct(*TRACKED_COLUMNS)).over(agent_window)),
        "stays": lead("snapshot_date").over(agent_window).eqNullSafe(col("next_date")),
    }
    # Safe to broadcast: the calendar has at most one row per day, regardless of directory size.
    return (
        select_listings(directory)
        .join(broadcast(calendar), "snapshot_date")
        .withColumns(adjacent_cols)
    )


def _differs_from_previous() -> Column:
    return ~col("before").eqNullSafe(struct(*TRACKED_COLUMNS))


def build_history(directory: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version per run of consecutive snapshots that list an agent unchanged.

    ``valid_to`` is the first snapshot date after the run, or null while the version is current.
    """
    agent_window = Window.partitionBy(REGISTRATION_NUMBER_COL).orderBy("snapshot_date")
    version_number = (
        F.sum(_differs_from_previous().cast("int")).over(agent_window).cast("int")
    )
    numbered = _with_adjacent_snapshots(directory).withColumn(
        "version_number", version_number
    )
    versions = numbered.groupBy(
        REGISTRATION_NUMBER_COL, "version_number", *TRACKED_COLUMNS
    ).agg(
        F.min("snapshot_date").alias("valid_from"),
        max_by("next_date", "snapshot_date").alias("valid_to"),
    )
    return versions.select(*VERSION_COLUMNS)


def detect_changes(directory: DataFrame) -> DataFrame:
    """Return the agents added, removed or changed in each snapshot after the first."""
    is_new = col("before").isNull()
    changed_cols = (
        when(~col("before")[name].eqNullSafe(col(name)), name)
        for name in TRACKED_COLUMNS
    )
    null_string = lit(None).cast("string")

    def build_event(
        date_col: str,
        change_type: Column,
        columns: Column,
        old_license: Column,
        new_license: Column,
    ) -> Column:
        return struct(
            col(date_col).alias("snapshot_date"),
            REGISTRATION_NUMBER_COL,
            change_type.alias("change_type"),
            columns.alias("changed_columns"),
            old_license.alias("old_licensenumber"),
            new_license.alias("new_licensenumber"),
        )

    upsert_event = build_event(
        "snapshot_date",
        when(is_new, "added").otherwise("changed"),
        when(~is_new, concat_ws(",", *changed_cols)),
        col("before.licensenumber"),
        col("licensenumber"),
    )
    delete_event = build_event(
        "next_date", lit("removed"), null_string, col("licensenumber"), null_string
    )
    events = array(
        when(col("previous_date").isNotNull() & _differs_from_previous(), upsert_event),
        when(~col("stays"), delete_event),
    )
    changes = _with_adjacent_snapshots(directory).select(
        explode(events).alias("change")
    )
    return changes.filter(col("change").isNotNull()).select("change.*")


def write_history(directory: DataFrame, store: TableStore) -> None:
    """Overwrite the stored history with a full rebuild from all directory snapshots."""
    is_latest = col("version_number") == F.max("version_number").over(
        Window.partitionBy(REGISTRATION_NUMBER_COL)
    )
    latest_date = get_snapshot_date_range(directory)[1]
    with cached(build_history(directory).withColumn("is_last", is_latest)) as versions:
        with store.transaction() as transaction:
            transaction.replace(
                _LATEST_VERSIONS_TABLE, versions.filter("is_last").drop("is_last")
            )
            transaction.replace(
                _EARLIER_VERSIONS_TABLE, versions.filter("NOT is_last").drop("is_last")
            )
            transaction.progress[_MERGE_WATERMARK_KEY] = (
                latest_date.isoformat() if latest_date else ""
            )


def merge_snapshot(
    directory: DataFrame, snapshot_date: date, store: TableStore
) -> bool:
    """Merge the next snapshot into the stored history. Returns False if it is not past the watermark."""
    with store.transaction() as transaction:
        stored_versions = transaction.read(_LATEST_VERSIONS_TABLE)
        if snapshot_date.isoformat() <= transaction.progress[_MERGE_WATERMARK_KEY]:
            return False
        listings = select_listings(
            directory.filter(col("snapshot_date") == snapshot_date)
        )
        with cached(
            _apply_scd2_changes(stored_versions, listings, snapshot_date)
        ) as merged:
            latest_versions = merged.select(
                coalesce("opened", "carried").alias("version")
            )
            transaction.replace(
                _LATEST_VERSIONS_TABLE, latest_versions.select("version.*")
            )
            transaction.append(
                _EARLIER_VERSIONS_TABLE, merged.dropna().select("carried.*")
            )
        transaction.progress[_MERGE_WATERMARK_KEY] = snapshot_date.isoformat()
    return True


def _apply_scd2_changes(
    latest_versions: DataFrame, listings: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return each agent's existing (``carried``) version, closed if outdated, and any new (``opened``) one."""
    incoming = listings.select(
        REGISTRATION_NUMBER_COL, struct(*TRACKED_COLUMNS).alias("listed")
    )
    has_history = col("version_number").isNotNull()
    is_unchanged = (
        has_history
        & col("valid_to").isNull()
        & col("listed").eqNullSafe(struct(*TRACKED_COLUMNS))
    )
    valid_to = coalesce("valid_to", when(~is_unchanged, lit(snapshot_date)))

    existing_version = struct(*VERSION_COLUMNS).withField("valid_to", valid_to)
    new_version = struct(
        REGISTRATION_NUMBER_COL,
        (coalesce("version_number", lit(0)) + 1).alias("version_number"),
        lit(snapshot_date).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        *(col("listed")[name].alias(name) for name in TRACKED_COLUMNS),
    )
    return latest_versions.join(incoming, REGISTRATION_NUMBER_COL, "full").select(
        when(has_history, existing_version).alias("carried"),
        when(col("listed").isNotNull() & ~is_unchanged, new_version).alias("opened"),
    )


def read_history(store_snapshot: Snapshot) -> DataFrame:
    """Read all stored versions of every agent."""
    return store_snapshot.read(_EARLIER_VERSIONS_TABLE).unionByName(
        store_snapshot.read(_LATEST_VERSIONS_TABLE)
    )


def agent_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each agent's agency, name and contact number.

    Returns one row per agent and version. The initial load processes all snapshots except the latest
    in one pass. Each snapshot after the watermark is then merged incrementally.
    """
    directory = read_table(spark, source, "directory_entries")
    store = TableStore(spark, target)
    snapshot_dates = sorted(
        row[0] for row in directory.select("snapshot_date").distinct().collect()
    )
    if _LATEST_VERSIONS_TABLE not in store.snapshot():
        write_history(
            directory.filter(~col("snapshot_date").isin(snapshot_dates[-1:])), store
        )
    watermark = store.snapshot().progress[_MERGE_WATERMARK_KEY]
    for snapshot_date in snapshot_dates:
        if snapshot_date.isoformat() > watermark:
            merge_snapshot(directory, snapshot_date, store)
    return read_history(store.snapshot())


def directory_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the agents added, removed or changed in each directory snapshot.

    Returns one row per snapshot and agent that differs from the previous snapshot, with the names of
    the changed columns.
    """
    return detect_changes(read_table(spark, source, "directory_entries"))
