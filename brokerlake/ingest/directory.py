"""Fetch the register's directory, load its agents and paginate its entries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, inline, lit

from brokerlake.functions.text import ascii_lower
from brokerlake.ingest.crawl import latest_attempts, stopping_pages
from brokerlake.ingest.defaults import AGENT_PROFILE_TYPE
from brokerlake.ingest.transactions import PageSource
from brokerlake.operators.lineage import materialize
from brokerlake.operators.ordering import paginate
from brokerlake.sources.pages import PAGE_SIZE, parse_pages
from brokerlake.sources.remote import query_text
from brokerlake.sources.schemas import PROFILE_KEYS, SCHEMAS
from brokerlake.sources.stamped import write_stamped
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table

# The request key that identifies the directory in a paginated source.
DIRECTORY_REQUEST = {"registration_number": "", "feed": "directory"}


def fetch_directory(
    spark: SparkSession,
    source: PageSource,
    snapshot: date,
    name_filter: str | None = None,
    profile_type: int = AGENT_PROFILE_TYPE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch all directory pages as one snapshot, including each entry's ``page_number``.

    Any missing or invalid page fails the job, because a partial snapshot would drop agents.
    """
    query = {
        "sortAscFlag": True,
        "sort": "name",
        "name": name_filter,
        "profileType": profile_type,
    }
    request = spark.range(1).select(
        *(lit(value).alias(name) for name, value in DIRECTORY_REQUEST.items())
    )
    pages = latest_attempts(source(request.withColumn("query", query_text(query))))
    parsed = materialize(
        parse_pages(pages, [*PROFILE_KEYS.values(), "contactNumber"]).drop("body")
    )

    last_page, status = (
        stopping_pages(request, parsed, page_size)
        .select("page_number", "verdict")
        .first()
    )
    if status != "ok":
        raise RuntimeError(
            f"Page {last_page} of the directory is unusable: {status or 'missing'}."
        )
    return (
        parsed.filter(col("page_number").between(1, last_page))
        .select(inline("records"), "page_number")
        .toDF(*PROFILE_KEYS, "contactnumber", "page_number")
        .withColumns({"profiletype": lit(profile_type), "snapshot_date": lit(snapshot)})
        .select(*SCHEMAS["directory_entries"].names, "page_number")
    )


def get_snapshot_date_range(directory: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest snapshot dates; both are None for an empty directory."""
    earliest, latest = directory.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    return earliest, latest


def get_snapshot_entries(
    directory: DataFrame,
    snapshot: date | None = None,
    profile_type: int = AGENT_PROFILE_TYPE,
) -> DataFrame:
    """Return the entries for a profile type in one snapshot, defaulting to the latest.

    The date is resolved first so that it is pushed down to the scan as a literal filter.
    """
    snapshot = snapshot or get_snapshot_date_range(directory)[1]
    return directory.filter(
        (col("snapshot_date") == snapshot) & (col("profiletype") == profile_type)
    )


def replace_agents(
    directory: DataFrame,
    store: TableStore,
    clock: datetime | None = None,
    *,
    snapshot: date | None = None,
    name_filter: str | None = None,
    profile_type: int = AGENT_PROFILE_TYPE,
) -> None:
    """Overwrite the raw ``agents`` table with a snapshot's entries, optionally filtered by name substring."""
    entries = get_snapshot_entries(directory, snapshot, profile_type)
    if name_filter is not None:
        entries = entries.filter(
            ascii_lower("name").contains(ascii_lower(lit(name_filter)))
        )
    with store.transaction() as transaction:
        write_stamped(transaction, "agents", entries.select(*PROFILE_KEYS), clock=clock)


def load_agent_directory(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime | None = None,
    snapshot: date | None = None,
    name_filter: str | None = None,
    profile_type: int = AGENT_PROFILE_TYPE,
) -> DataFrame:
    """Refresh the raw ``agents`` table from the directory.

    If ``snapshot`` is omitted, the latest is loaded; a new table is first initialised from the
    earliest. Agents no longer listed are dropped, but are retained in ``agent_history``.
    """
    directory = read_table(spark, source, "directory_entries")
    store = TableStore(spark, target)
    snapshot_dates = [snapshot]
    if snapshot is None:
        earliest, latest = get_snapshot_date_range(directory)
        snapshot_dates = (
            [latest] if "agents" in store.snapshot() else [earliest, latest]
        )
    for snapshot_date in snapshot_dates:
        replace_agents(
            directory,
            store,
            clock,
            snapshot=snapshot_date,
            name_filter=name_filter,
            profile_type=profile_type,
        )
    return store.read("agents")


def directory_pages(
    spark: SparkSession, source: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign a page number and position to each agent in the current directory, ordered by name.

    Any page can then be served with a filter instead of a sort. Duplicate entries each get their own
    position.
    """
    output_cols = ("name", "id", "registrationnumber")
    entries = get_snapshot_entries(read_table(spark, source, "directory_entries"))
    # Use the file row index as a tiebreaker so that heavily duplicated entries can span several tasks.
    indexed = entries.select(*output_cols, col("_metadata.row_index").alias("_copy"))
    pages = paginate(
        indexed, [], [asc_nulls_last(name) for name in indexed.columns], page_size
    )
    return pages.select("page_number", "page_position", *output_cols)
