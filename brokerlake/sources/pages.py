"""Land, validate and flatten the source's JSON responses.

A valid body is ``{"data": [record, ...]}``. Each page's ``verdict`` is the first that applies:

* ``no_body``: the body is null or only whitespace;
* ``bad_json``: it is not exactly one well-formed JSON object;
* ``no_data``: it has no ``data`` key, which counts as an empty page;
* ``null_data``: ``data`` is null;
* ``bad_data``: ``data`` is not an array of objects;
* ``ok``: anything else, including an empty array.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    posexplode,
    regexp_replace,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)

from brokerlake.feeds import FEED_FIELDS, FEEDS, RECORD_KEYS
from brokerlake.functions.times import elapsed_micros
from brokerlake.sources.schemas import SCHEMAS
from brokerlake.sources.tables import read_table, table_size

PAGE_SIZE = 100
QUARANTINE_COLUMNS = (*SCHEMAS["feed_pages"].names, "verdict")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_LANDED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_SMALL_INPUT_BYTES_PER_CORE = 4 * 1024 * 1024

# Patterns for float literals (numbers with a fraction or exponent). The first is a cheap pre-check;
# the second captures the next literal and the text before it.
_FRACTION_HINT = r"[:,\[](?<![0-9]:)\s*+-?[0-9]++[.eE]"
_UP_TO_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def read_pages(spark: SparkSession, source: str) -> DataFrame:
    """Read ``feed_pages``, repartitioning across all cores if it is too small to yield enough file splits."""
    pages_df = read_table(spark, source, "feed_pages")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        table_size(spark, source, "feed_pages")
        < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    ):
        return pages_df.repartition(num_cores, "page_id")
    return pages_df


def land_pages(pages_df: DataFrame, folder: str) -> None:
    """Append pages to ``folder`` as JSON Lines, partitioned by feed, with bodies unmodified."""
    partition_value = when(col("feed").isin(*FEEDS), col("feed")).otherwise("other")
    writer = (
        pages_df.withColumn("landed", partition_value)
        .write.mode("append")
        .partitionBy("landed")
    )
    writer.json(folder, timestampFormat=_LANDED_TIME_FORMAT)


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`land_pages`. A corrupt file fails the job; a malformed body does not."""
    reader = spark.read.schema(SCHEMAS["feed_pages"]).option(
        "recursiveFileLookup", True
    )
    return reader.json(folder, mode="FAILFAST", timestampFormat=_LANDED_TIME_FORMAT)


def latency_ms() -> Column:
    """Return a page's latency in fractional milliseconds, or null if no response was received."""
    return elapsed_micros("requested_at", "received_at") / 1000


def parse_pages(
    pages_df: DataFrame, keys: Collection[str] | None = RECORD_KEYS.values()
) -> DataFrame:
    """Add each page's ``verdict``, ``records`` (null unless ok) and ``record_count``.

    Records are structs of the given JSON ``keys``, or maps of all keys if ``keys`` is None or empty. All values
    are read as strings. Valid pages are parsed once; only the others are reparsed to classify the error.
    """
    record_type = (
        "struct<" + ", ".join(f"{key}: string" for key in keys) + ">"
        if keys
        else "map<string, string>"
    )
    marked_df = _evaluate_once(
        pages_df, "_marked", when(col("body").rlike(_FRACTION_HINT), _mark_fractions())
    )
    parsed_body = _parse_body(
        f"struct<data: array<{record_type}>, seal: string>", coalesce("_marked", "body")
    )
    typed_df = _evaluate_once(marked_df, "_typed", parsed_body)
    data = _extract_valid_object(col("_typed"))["data"]
    is_ok = coalesce(forall(data, lambda item: item.isNotNull()), lit(False))

    fallback_df = _evaluate_once(
        typed_df,
        "_loose",
        when(~is_ok, _parse_body("map<string, string>", col("body"))),
    )
    body_fields = _extract_valid_object(col("_loose"))
    verdict = (
        when(is_ok, "ok")
        .when(col("body").isNull() | ~col("body").rlike(r"[^ \t\r\n]"), "no_body")
        .when(body_fields.isNull(), "bad_json")
        .when(~map_contains_key(body_fields, "data"), "no_data")
        .when(body_fields["data"].isNull(), "null_data")
        .otherwise("bad_data")
    )
    records = when(is_ok & isnull("_marked"), data).when(
        is_ok, _unmark_fractions(data, keys)
    )
    validated_df = fallback_df.select(
        *pages_df.columns, verdict.alias("verdict"), records.alias("records")
    )
    record_count = when(col("verdict") == "no_data", 0).otherwise(array_size("records"))
    return validated_df.withColumn("record_count", record_count)


def parse_page_ids(pages_df: DataFrame) -> DataFrame:
    """Parse only each record's ``id``, which is cheaper than a full :func:`parse_pages`."""
    return parse_pages(pages_df, ["id"])


def is_usable() -> Column:
    """Return a predicate for parsed pages that can be loaded, including empty pages."""
    return col("verdict").isin("ok", "no_data")


def explode_page_records(
    parsed_df: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Explode :func:`parse_pages` output to one row per record, keeping the page's ``passthrough_cols``.

    ``registrationnumber`` comes from the request, regardless of the value in the record. Fields
    that the page's feed doesn't store are null.
    """
    records_df = parsed_df.select("*", posexplode("records").alias("_index", "_record"))
    field_cols = []
    for field, key in RECORD_KEYS.items():
        feeds_with_field = [
            feed for feed, feed_fields in FEED_FIELDS.items() if field in feed_fields
        ]
        field_cols.append(
            when(col("feed").isin(feeds_with_field), col("_record")[key]).alias(field)
        )
    return records_df.select(
        "page_id",
        (col("_index") + 1).alias("page_position"),
        "feed",
        *field_cols,
        col("registration_number").alias("registrationnumber"),
        *passthrough_cols,
    )


def _body_sentinel() -> Column:
    return xxhash64("body").cast("string")


def _mark_fractions() -> Column:
    """Quote the body's float literals with a sentinel prefix, so Spark won't alter them by parsing as doubles."""
    return regexp_replace(
        "body", lit(_UP_TO_FRACTION), concat(lit('$1"'), _body_sentinel(), lit('#$2"'))
    )


def _unmark_fractions(records: Column, keys: Collection[str] | None) -> Column:
    pattern, replacement = concat(lit('"?'), _body_sentinel(), lit('#([^"]+)"?')), lit(
        "$1"
    )

    def unmark_record(record: Column) -> Column:
        if keys:
            return struct(
                *(
                    regexp_replace(record[key], pattern, replacement).alias(key)
                    for key in keys
                )
            )
        return transform_values(
            record, lambda _, value: regexp_replace(value, pattern, replacement)
        )

    return transform(records, unmark_record)


def _parse_body(schema: str, body: Column) -> Column:
    """Parse the body in an array with a trailing sentinel object.

    Spark stops reading after the first JSON value and ignores any trailing content. The
    sentinel is the second array element only if the body is exactly one value.
    """
    wrapped_body = concat(
        lit('{"values":['), body, lit(',{"seal":"'), _body_sentinel(), lit('"}]}')
    )
    return from_json(
        wrapped_body, f"values array<{schema}>, error string", _STRICT_JSON
    )


def _extract_valid_object(parsed_body: Column) -> Column:
    """Return the body's object from :func:`_parse_body`, or null if it did not parse cleanly."""
    values = parsed_body["values"]
    has_sentinel = get(values, 1)["seal"] == _body_sentinel()
    return when(parsed_body["error"].isNull() & has_sentinel, get(values, 0))


def _evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so that downstream filters don't recompute it."""
    return df.select("*", explode(array(expr)).alias(name))
