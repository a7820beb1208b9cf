"""Read input tables by name.

A *source* is a directory. Each table in it is stored either as ``<name>.parquet`` (a file or a
directory of files) or as a table committed by one of the loads.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from brokerlake.feeds import FEEDS, union_feeds
from brokerlake.session import run_concurrently
from brokerlake.sources import files
from brokerlake.sources.schemas import SCHEMAS
from brokerlake.sources.store import MissingTableError, Snapshot

_SMALL_LOOKUP_BYTES = 1024**2


class MissingColumnError(LookupError):
    """A table is missing a column from its declared schema."""


def table_paths(spark: SparkSession, source: str, table: str) -> list[str]:
    """Return the paths of a table's files or directories."""
    snapshot = Snapshot(spark, source)
    if table in snapshot:
        return snapshot.folders(table)
    if paths := snapshot.plain_paths(table):
        return paths
    raise MissingTableError(f"There is no table {table} in {source}.")


def table_size(spark: SparkSession, source: str, table: str) -> int:
    """Return a table's size on disk in bytes."""
    return sum(files.size(spark, path) for path in table_paths(spark, source, table))


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(*table_paths(spark, source, table))


def read_deliveries(
    spark: SparkSession, source: str, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Read the given raw feeds and union them into one DataFrame."""
    return union_feeds({feed: read_table(spark, source, feed) for feed in feeds})


def read_lookups(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Read the district and town lookups, adding a broadcast hint to each one that is small enough."""

    def read_lookup(table: str) -> DataFrame:
        lookup = read_table(spark, source, table)
        return (
            broadcast(lookup)
            if table_size(spark, source, table) <= _SMALL_LOOKUP_BYTES
            else lookup
        )

    return read_lookup("districts"), read_lookup("towns")


def require_tables(spark: SparkSession, source: str, tables: Iterable[str]) -> None:
    """Raise if a table or column is missing. A declared schema would silently read a missing column as null."""

    def get_stored_columns(table: str) -> set[str]:
        schemas = (
            spark.read.parquet(path).columns
            for path in table_paths(spark, source, table)
        )
        return set.intersection(
            *({name.lower() for name in columns} for columns in schemas)
        )

    columns_by_table = run_concurrently(
        spark, {table: partial(get_stored_columns, table) for table in tables}
    )
    missing = [
        f"{table}.{name}"
        for table, columns in columns_by_table.items()
        for name in SCHEMAS[table].names
        if name not in columns
    ]
    if missing:
        raise MissingColumnError(f"{source} lacks the columns {', '.join(missing)}.")
