"""The four transaction feeds and the unified schema used to process them together.

``hdb`` is public housing, located by town. ``private`` housing is located by numbered district
and general location. A raw row is one *delivery* of one agent's record of a transaction.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brokerlake.operators.unions import union_by_name

ACCESSED_AT_COL = "_accessed_at_utc"

# Maps each raw column of a transaction record to its key in the source JSON.
RECORD_KEYS = {
    "id": "id",
    "transactiondate": "transactionDate",
    "town": "town",
    "district": "district",
    "generallocation": "generalLocation",
    "property": "property",
    "client": "client",
    "rentaltype": "rentalType",
}

_PRIVATE_FIELDS = tuple(field for field in RECORD_KEYS if field != "town")

FEED_FIELDS = {
    "hdb_resale": ("id", "transactiondate", "town", "client"),
    "hdb_rental": ("id", "transactiondate", "town", "client", "rentaltype"),
    "private_rental": _PRIVATE_FIELDS,
    "private_sale": _PRIVATE_FIELDS,
}

HDB_FEEDS = ("hdb_resale", "hdb_rental")
PRIVATE_FEEDS = ("private_rental", "private_sale")
FEEDS = HDB_FEEDS + PRIVATE_FEEDS

DETAIL_FIELDS = tuple(field for field in RECORD_KEYS if field != "id")


def unified_select_exprs(feed: str) -> list[str]:
    """Return SQL select expressions that project a feed's raw table onto the unified schema."""
    fields = [
        field if field in FEED_FIELDS[feed] else f"CAST(NULL AS STRING) AS {field}"
        for field in RECORD_KEYS
    ]
    return [f"'{feed}' AS feed", *fields, "registrationnumber", ACCESSED_AT_COL]


def union_feeds(tables: Mapping[str, DataFrame], *passthrough_cols: str) -> DataFrame:
    """Union raw feed tables or streams into deliveries, with the source table name in ``feed``."""
    return union_by_name(
        raw_df.selectExpr(*unified_select_exprs(feed), *passthrough_cols)
        for feed, raw_df in tables.items()
    )


def split_feeds(deliveries: DataFrame) -> dict[str, DataFrame]:
    """Split deliveries by feed, dropping record fields that are not in each feed's schema."""
    return {
        feed: deliveries.filter(col("feed") == feed).drop(
            "feed", *(RECORD_KEYS.keys() - fields)
        )
        for feed, fields in FEED_FIELDS.items()
    }
