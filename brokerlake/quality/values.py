"""Column-level checks for the raw tables: unparseable values and data profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from brokerlake.feeds import HDB_FEEDS, PRIVATE_FEEDS, ACCESSED_AT_COL
from brokerlake.functions.parsing import calendar_day, district_number, stamp_time
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.schemas import RAW_TABLES
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table

# Raw columns that are cast in staging, mapped to their parsers.
TYPED_COLUMNS = {
    **dict.fromkeys(HDB_FEEDS, {"transactiondate": calendar_day}),
    **dict.fromkeys(
        PRIVATE_FEEDS, {"transactiondate": calendar_day, "district": district_number}
    ),
    "agents": {
        "validitydatestart": calendar_day,
        "validitydateend": calendar_day,
        ACCESSED_AT_COL: stamp_time,
    },
}


def find_rejected_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return raw rows that contain an unparseable value, with all columns and the rejection ``reasons``."""
    failure_conditions = {
        column: col(column).isNotNull() & expr(parser(column)).isNull()
        for column, parser in TYPED_COLUMNS[table].items()
    }
    reasons = (
        when(
            condition,
            struct(lit(column).alias("column_name"), col(column).alias("raw_value")),
        )
        for column, condition in failure_conditions.items()
    )
    return raw_df.filter(greatest(lit(False), *failure_conditions.values())).select(
        lit(table).alias("source_table"),
        array_compact(array(*reasons)).alias("reasons"),
        "*",
    )


def read_rejected_rows(spark: SparkSession, source: str) -> DataFrame:
    """Union the results of :func:`find_rejected_rows` for all tables with typed columns."""
    return union_by_name(
        find_rejected_rows(read_table(spark, source, table), table)
        for table in TYPED_COLUMNS
    )


def count_rejects(rejected: DataFrame) -> DataFrame:
    """Count rejected rows per table, column and unparseable value."""
    reasons = rejected.select("source_table", inline("reasons"))
    return reasons.groupBy(*reasons.columns).agg(count("*").alias("row_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact column statistics for an all-string table from a single value-count aggregation."""
    unpivoted = df.select(posexplode(array(*df.columns)).alias("position", "value"))
    value_counts = unpivoted.groupBy("position", "value").count()

    value, frequency = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    profiles = value_counts.groupBy("position").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        F.sum(when(trim(value) == "", frequency)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rank"]).alias("top_count"),
    )
    column_names = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "position", "column_name"
    )
    named_profiles = column_names.join(profiles, "position", "left").drop("position")
    return named_profiles.fillna(
        0, [name for name in named_profiles.columns if name.endswith("_count")]
    )


def raw_value_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the dates, districts and timestamps that staging cannot parse.

    Returns one row per table, column and value. The affected rows are copied to ``quarantined_rows``.
    """
    store = TableStore(spark, target)
    return count_rejects(
        store.replace("quarantined_rows", read_rejected_rows(spark, source))
    )


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the raw tables.

    Returns one row per table and column, with exact null, blank and distinct counts, the maximum length
    and the most frequent value. Differences between two profiles indicate an upstream change.
    """
    return union_by_name(
        profile_columns(read_table(spark, source, table)).select(
            lit(table).alias("source_table"), "*"
        )
        for table in RAW_TABLES
    )
