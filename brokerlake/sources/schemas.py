"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from brokerlake.feeds import FEED_FIELDS, FEEDS, ACCESSED_AT_COL

# Maps each raw agent profile column to its key in the source JSON.
PROFILE_KEYS = {
    "id": "id",
    "registrationnumber": "registrationNumber",
    "name": "name",
    "businessname": "businessName",
    "validitydatestart": "validityDateStart",
    "validitydateend": "validityDateEnd",
    "awards": "awards",
    "disciplinaryactions": "disciplinaryActions",
    "currentea": "currentEa",
    "licensenumber": "licenseNumber",
}

RAW_TABLES = (*FEEDS, "agents", "mobile_numbers")
LOOKUP_TABLES = ("districts", "towns")


def _schema(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema of nullable columns, defaulting to string when no type is given."""
    typed_columns = [
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


SCHEMAS = {
    **{
        feed: _schema(*fields, "registrationnumber", ACCESSED_AT_COL)
        for feed, fields in FEED_FIELDS.items()
    },
    "agents": _schema(*PROFILE_KEYS, ACCESSED_AT_COL),
    "mobile_numbers": _schema(
        "mobile_number", "id", "registration_number", "name", ACCESSED_AT_COL
    ),
    "directory_entries": _schema(
        *PROFILE_KEYS,
        ("profiletype", IntegerType()),
        "contactnumber",
        ("snapshot_date", DateType()),
    ),
    "feed_pages": _schema(
        ("page_id", LongType()),
        ("run_id", LongType()),
        "feed",
        "registration_number",
        ("page_number", IntegerType()),
        ("requested_at", TimestampType()),
        ("received_at", TimestampType()),
        ("http_status", IntegerType()),
        "body",
    ),
    "fetch_log": _schema(
        ("run_id", LongType()),
        ("item_number", LongType()),
        ("total_items", LongType()),
        "registration_number",
        ("started_at", TimestampType()),
        ("finished_at", TimestampType()),
    ),
    "districts": _schema(
        ("property_district_number", LongType()), "region", "central_region_category"
    ),
    "towns": _schema("property_town", "region", "central_region_category"),
}
