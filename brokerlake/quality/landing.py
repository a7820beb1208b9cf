"""Pre-load reconciliation and schema drift checks for landed pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    map_entries,
    regexp_replace,
    transform_values,
    when,
)

from brokerlake.feeds import FEEDS, RECORD_KEYS
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.pages import parse_page_ids, parse_pages, read_pages
from brokerlake.sources.tables import read_deliveries

KNOWN_KEYS = (*RECORD_KEYS.values(), "registrationNumber")

# "9" and 9 are indistinguishable once parsed as strings, so string values are first tagged with a space
# after the opening quote. Keys get a harmless space after the closing quote. JSON validity is unaffected.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING = rf'("{_STRING_REST}(?=\s*+:))|(")({_STRING_REST})'

# Maps the first character of a JSON value to its type. Anything else is a number.
_JSON_TYPES = {
    " ": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def reconcile(pages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare landed IDs with already loaded IDs for each request that has a valid page.

    Both sides are tagged, unioned and grouped by ID rather than joined by agent, to avoid skew from
    high-volume agents. An empty page yields a null ID, which keeps its request in the output.
    """
    request_key = ["feed", "registration_number"]
    ids = when(col("feed").isin(*FEEDS), col("records.id"))
    valid_pages = parse_page_ids(pages).filter(col("verdict") == "ok")
    landed_ids = valid_pages.select(
        *request_key, explode_outer(ids).alias("id"), lit(True).alias("landed")
    )
    loaded_ids = deliveries.withColumnRenamed(
        "registrationnumber", "registration_number"
    ).select(*request_key, "id", lit(True).alias("held"))
    per_id = (
        union_by_name([landed_ids, loaded_ids])
        .groupBy(*request_key, "id")
        .agg((count("landed") > 0).alias("landed"), (count("held") > 0).alias("held"))
    )

    def count_ids_where(condition: str) -> Column:
        return count(when(expr(condition), col("id")))

    per_request = per_id.groupBy(request_key).agg(
        bool_or("landed").alias("landed"),
        count_ids_where("landed AND held").alias("in_both"),
        count_ids_where("landed AND NOT held").alias("only_landed"),
        count_ids_where("held AND NOT landed").alias("only_held"),
    )
    return per_request.filter("landed").drop("landed")


def observed_fields(pages: DataFrame) -> DataFrame:
    """Count records per feed, JSON key and JSON type, with first-seen and last-seen timestamps."""
    tagged_pages = pages.withColumn(
        "body", regexp_replace("body", _KEY_OR_STRING, "$1$2 $3")
    )
    parsed = parse_pages(tagged_pages, keys=None)
    records = parsed.select("feed", "requested_at", explode("records").alias("record"))
    field_types = transform_values("record", lambda _, value: _json_type(value))
    entries = records.select(
        "feed", "requested_at", inline(array_distinct(map_entries(field_types)))
    )
    field_stats = entries.groupBy(
        "feed", col("key").alias("json_key"), col("value").alias("json_type")
    ).agg(
        count("*").alias("records"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )
    return field_stats.withColumn("is_known", col("json_key").isin(*KNOWN_KEYS))


def _json_type(text: Column) -> Column:
    type_cases = (
        when(text.startswith(prefix), type_name)
        for prefix, type_name in _JSON_TYPES.items()
    )
    return coalesce(when(text.isNull(), "null"), *type_cases, lit("number"))


def landing_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Preview what loading the landed pages would add, and what the source no longer lists.

    Returns one row per feed and agent with a valid page, counting IDs that are only in the landed
    pages, only in the raw feeds, or in both.
    """
    return reconcile(read_pages(spark, source), read_deliveries(spark, source))


def page_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile the JSON fields in the landed pages to detect schema drift.

    Returns one row per feed, key and value type. ``is_known`` is false for keys that ingestion drops.
    """
    return observed_fields(read_pages(spark, source))
