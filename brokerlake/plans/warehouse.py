"""Full warehouse build: staging views, dimensions, fact table and mart, with one schema per layer."""

import logging
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from brokerlake.feeds import FEEDS
from brokerlake.models.dimensions import build_dim_agencies
from brokerlake.models.fact import store_fact
from brokerlake.models.mart import build_mart, build_mart_dimensions
from brokerlake.models.staging import (
    PHOTO_URL_PREFIX,
    build_staging_queries,
    stg_agents,
)
from brokerlake.operators.sizing import bounded_tasks
from brokerlake.operators.unions import union_by_name
from brokerlake.quality.values import count_rejects, read_rejected_rows
from brokerlake.session import run_concurrently
from brokerlake.sources.catalog import (
    create_schema,
    publish_files,
    publish_table,
    publish_view,
)
from brokerlake.sources.schemas import LOOKUP_TABLES, RAW_TABLES, SCHEMAS
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_deliveries, require_tables, table_paths

logger = logging.getLogger(__name__)

STAGING_VIEWS = ("stg_agents", "stg_mobile_numbers", *(f"stg_{feed}" for feed in FEEDS))
STORED_LAYERS = {
    "dimensions": ("dim_agents", "dim_agencies", "dim_districts", "dim_towns"),
    "facts": ("fact_property_transactions",),
    "marts": ("mart_property_transactions",),
}
LAYERS = {"staging": STAGING_VIEWS, **STORED_LAYERS}


class UnparseableValuesError(ValueError):
    """Raised when a strict build finds unparseable dates, districts or timestamps."""


def rebuild_models(
    source: str,
    store: TableStore,
    photo_url_prefix: str = PHOTO_URL_PREFIX,
    strict: bool = False,
) -> None:
    """Rebuild all stored models in one atomic commit so readers always see a consistent build.

    The feeds are deduplicated once; the location dimensions and mart are derived from the stored fact
    table. Unparseable values are recorded in ``unreadable_values`` and fail the build if ``strict``.
    """
    spark = store.spark
    require_tables(spark, source, RAW_TABLES + LOOKUP_TABLES)
    with store.transaction() as transaction, bounded_tasks(
        spark, read_deliveries(spark, source).count()
    ):
        independent_tables = {
            "dim_agencies": build_dim_agencies(stg_agents(spark, source)),
            "unreadable_values": count_rejects(read_rejected_rows(spark, source)),
        }
        jobs = {
            "fact": partial(store_fact, transaction, source),
            "others": partial(transaction.replace_all, independent_tables),
        }
        fact = run_concurrently(spark, jobs)["fact"]
        _report_unparseable(transaction.read("unreadable_values"), strict)
        dimensions = transaction.replace_all(
            build_mart_dimensions(spark, source, fact, photo_url_prefix)
        )
        transaction.replace("mart_property_transactions", build_mart(fact, dimensions))


def _report_unparseable(rejects: DataFrame, strict: bool) -> None:
    column = concat_ws(".", "source_table", "column_name")
    totals = sorted(rejects.groupBy(column).agg(F.sum("row_count")).collect())
    summary = ", ".join(f"{count} in {name}" for name, count in totals)
    if totals and strict:
        raise UnparseableValuesError(f"Unreadable values: {summary}.")
    if totals:
        logger.warning("Unreadable values became null: %s.", summary)


def publish_models(
    source: str,
    store: TableStore,
    schema_prefix: str,
    photo_url_prefix: str = PHOTO_URL_PREFIX,
) -> None:
    """Register the raw tables and all models in the catalog as ``<schema_prefix>_<layer>.<name>``."""
    if not (schema_prefix.isascii() and schema_prefix.isidentifier()):
        raise ValueError(f"{schema_prefix!r} cannot start a schema name.")
    spark, snapshot = store.spark, store.snapshot()
    for layer in ("raw", *LAYERS):
        create_schema(
            spark, f"{schema_prefix}_{layer}", f"{store.root}/_schemas/{layer}"
        )
    for table in RAW_TABLES:
        paths = table_paths(spark, source, table)
        publish_files(spark, f"{schema_prefix}_raw.{table}", paths, SCHEMAS[table])
    for view, query in build_staging_queries(
        f"{schema_prefix}_raw", photo_url_prefix
    ).items():
        publish_view(spark, f"{schema_prefix}_staging.{view}", query)
    for layer, tables in STORED_LAYERS.items():
        for table in tables:
            [folder] = snapshot.folders(table)
            publish_table(
                spark,
                f"{schema_prefix}_{layer}.{table}",
                folder,
                snapshot.schema(table),
            )


def describe_models(spark: SparkSession, schema_prefix: str) -> DataFrame:
    """Return each published model's materialization, row count and column count, read via the catalog."""

    def describe_model(layer: str, model: str) -> DataFrame:
        name = f"{schema_prefix}_{layer}.{model}"
        model_df = spark.table(name)
        is_view = spark.catalog.getTable(name).tableType == "VIEW"
        return model_df.select(
            lit(layer).alias("layer"),
            lit(model).alias("model"),
            lit("view" if is_view else "table").alias("materialized"),
            F.count("*").alias("row_count"),
            lit(len(model_df.columns)).alias("column_count"),
        )

    return union_by_name(
        describe_model(layer, model)
        for layer, models in LAYERS.items()
        for model in models
    )


def default_schema_prefix(store: TableStore) -> str:
    """Derive a schema prefix from the store's root path to avoid name collisions between warehouses."""
    return f"warehouse_{crc32(store.root.encode()):08x}"


def build_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema_prefix: str | None = None,
    photo_url_prefix: str = PHOTO_URL_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all twelve models and publish them in the catalog.

    Staging models are published as views and the rest as tables, in the ``<schema_prefix>_<layer>``
    schemas. Returns one row per model with its row and column counts.
    """
    store = TableStore(spark, target)
    schema_prefix = schema_prefix or default_schema_prefix(store)
    rebuild_models(source, store, photo_url_prefix, strict)
    publish_models(source, store, schema_prefix, photo_url_prefix)
    return describe_models(spark, schema_prefix)
