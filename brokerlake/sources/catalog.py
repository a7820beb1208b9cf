"""Register stored tables and views in the session catalog for SQL users and BI tools."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from brokerlake.functions.parsing import sql_string_literal
from brokerlake.sources import files


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_string_literal(location)}"
    )


def publish_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Create an external Parquet table or update its location, with no downtime for readers."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {sql_string_literal(location)}"
        )


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a permanent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def publish_files(
    spark: SparkSession, name: str, paths: Sequence[str], schema: StructType
) -> None:
    """Publish the union of several Parquet paths as one view with the given schema."""
    columns = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    escaped_paths = (
        files.qualify_path(spark, path).replace("`", "``") for path in paths
    )
    selects = (
        f"SELECT {', '.join(columns)} FROM parquet.`{path}`" for path in escaped_paths
    )
    publish_view(spark, name, " UNION ALL ".join(selects))
