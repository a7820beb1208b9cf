"""End-to-end pipelines that ingest the raw tables and then build the models."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from brokerlake.feeds import FEEDS
from brokerlake.ingest.contacts import append_contacts
from brokerlake.ingest.defaults import AGENT_PROFILE_TYPE
from brokerlake.ingest.directory import fetch_directory, replace_agents
from brokerlake.ingest.transactions import (
    AGENTS_PER_COMMIT,
    LANDED_AGENTS_PER_COMMIT,
    PageSource,
    landed,
    load_transactions,
)
from brokerlake.models.fact import AGENT_COL, FACT_TABLE
from brokerlake.models.staging import PHOTO_URL_PREFIX
from brokerlake.operators.unions import union_by_name
from brokerlake.plans.warehouse import (
    default_schema_prefix,
    publish_models,
    rebuild_models,
)
from brokerlake.sources.schemas import LOOKUP_TABLES, SCHEMAS
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import (
    read_deliveries,
    read_table,
    require_tables,
    table_paths,
)


def bootstrap_raw_layer(
    source: str, store: TableStore, tables: Sequence[str] = (*FEEDS, "mobile_numbers")
) -> None:
    """Initialize the store's raw ``tables`` from the source files without copying or modifying them.

    Existing raw tables keep their data. Lookup tables are always refreshed from the source.
    """
    with store.transaction() as transaction:
        new_tables = [table for table in tables if table not in transaction]
        for table in (*new_tables, *LOOKUP_TABLES):
            transaction.adopt(
                table, table_paths(store.spark, source, table), SCHEMAS[table]
            )


def refresh_end_to_end(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime | None = None,
    cursor: str | None = None,
    name_filter: str | None = None,
    schema_prefix: str | None = None,
    photo_url_prefix: str = PHOTO_URL_PREFIX,
    agents_per_commit: int | None = None,
    *,
    pages: PageSource | None = None,
) -> DataFrame:
    """Run the scheduled refresh: load agents, contacts and transactions, then rebuild every model.

    Reads the directory and feeds landed in ``source`` unless a live ``pages`` source is given. Each step
    commits before the next starts. To resume an interrupted run, rerun with the same ``clock``: appends
    that were already committed are skipped. Returns the rebuilt mart.
    """
    clock = clock or datetime.now(timezone.utc)
    is_live = pages is not None
    if is_live:
        directory = fetch_directory(spark, pages, clock.date())
    else:
        require_tables(spark, source, ["directory_entries", "feed_pages"])
        directory = read_table(spark, source, "directory_entries")
        pages = landed(read_table(spark, source, "feed_pages"))
    store = TableStore(spark, target)
    bootstrap_raw_layer(source, store)

    replace_agents(directory, store, clock, name_filter=name_filter)
    append_contacts(directory, store, clock)
    batch_size = agents_per_commit or (
        AGENTS_PER_COMMIT if is_live else LANDED_AGENTS_PER_COMMIT
    )
    load_transactions(
        store.read("agents"),
        pages,
        store,
        clock,
        cursor=cursor,
        agents_per_commit=batch_size,
        keep_pages=is_live,
    )
    _build_and_publish(store, schema_prefix, photo_url_prefix)
    return store.read("mart_property_transactions")


def crawl_into_warehouse(
    spark: SparkSession,
    source: str,
    pages: PageSource,
    target: str | None = None,
    clock: datetime | None = None,
    name_filter: str | None = None,
    profile_type: int = AGENT_PROFILE_TYPE,
    schema_prefix: str | None = None,
    **load_options,
) -> DataFrame:
    """Crawl the directory and its agents' feeds from a paginated source, then build the warehouse.

    Only contacts and lookups come from ``source``. An invalid directory page aborts the run before
    anything is written, and appends are idempotent for the same ``clock``. ``load_options`` are passed
    to :func:`load_transactions`. Returns one row per listed agent, with the first directory page it
    appears on and its row count in each layer.
    """
    clock = clock or datetime.now(timezone.utc)
    store = TableStore(spark, target)
    directory = fetch_directory(spark, pages, clock.date(), name_filter, profile_type)
    bootstrap_raw_layer(source, store, ["mobile_numbers"])
    replace_agents(
        directory, store, clock, snapshot=clock.date(), profile_type=profile_type
    )
    load_transactions(store.read("agents"), pages, store, clock, **load_options)
    _build_and_publish(store, schema_prefix, PHOTO_URL_PREFIX)
    return _summarize_agent_crawl(directory, store)


def _build_and_publish(
    store: TableStore, schema_prefix: str | None, photo_url_prefix: str
) -> None:
    rebuild_models(store.root, store, photo_url_prefix)
    publish_models(
        store.root,
        store,
        schema_prefix or default_schema_prefix(store),
        photo_url_prefix,
    )


def _summarize_agent_crawl(directory: DataFrame, store: TableStore) -> DataFrame:
    snapshot = store.snapshot()
    key_col = "registrationnumber"
    layers = {
        "listings": snapshot.read("agents").select(key_col),
        "failed_feeds": snapshot.read("failed_requests").select("registration_number"),
        "raw_rows": read_deliveries(store.spark, store.root).select(key_col),
        "fact_rows": snapshot.read(FACT_TABLE).select(AGENT_COL),
        "mart_rows": snapshot.read("mart_property_transactions").select(AGENT_COL),
    }
    tagged_layers = (
        df.toDF(key_col).withColumn(layer, lit(True)) for layer, df in layers.items()
    )
    agent_counts = (
        union_by_name([directory.select(key_col, "page_number"), *tagged_layers])
        .groupBy(key_col)
        .agg(
            F.min("page_number").cast("long").alias("directory_page"),
            *(count(name).alias(name) for name in layers),
        )
    )
    listed_agents = agent_counts.filter(isnotnull(key_col) & (col("listings") > 0))
    return listed_agents.withColumn("failed_feeds", col("failed_feeds").cast("int"))
