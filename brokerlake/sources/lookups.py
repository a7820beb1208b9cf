"""Load the manually maintained district and town lookup tables from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from brokerlake.operators.unions import union_by_name
from brokerlake.sources.schemas import LOOKUP_TABLES, SCHEMAS
from brokerlake.sources.store import TableStore

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and significant whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a lookup CSV, failing on a header mismatch or malformed row. District ``01`` parses as 1."""
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return (
        spark.read.schema(SCHEMAS[table])
        .options(**CSV_DIALECT, **strict_options)
        .csv(path)
        .fillna("")
    )


def load_lookup_files(folder: str, store: TableStore) -> None:
    """Replace both lookups from ``districts.csv`` and ``towns.csv``, or neither if one is bad.

    A missing or repeated key is refused, because it would multiply the rows of the mart.
    """
    lookups = {
        table: read_lookup_file(store.spark, f"{folder}/{table}.csv", table)
        for table in LOOKUP_TABLES
    }
    with store.transaction() as transaction:
        for table, stored_df in transaction.replace_all(lookups).items():
            key_col = stored_df.columns[0]
            row_count, distinct_key_count = stored_df.agg(
                count("*"), count_distinct(key_col)
            ).first()
            if row_count != distinct_key_count:
                raise ValueError(f"{table}.csv has a missing or repeated {key_col}.")


def import_lookups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Turn ``districts.csv`` and ``towns.csv`` into the stored lookups.

    These hand-kept files are the only source of regions. Returns the rows of both, labelled by
    ``lookup_name``.
    """
    store = TableStore(spark, target)
    load_lookup_files(source, store)
    lookups_df = union_by_name(
        store.read(table).withColumn("lookup_name", lit(table))
        for table in LOOKUP_TABLES
    )
    return lookups_df.select(
        "lookup_name",
        "property_district_number",
        "property_town",
        "region",
        "central_region_category",
    )
