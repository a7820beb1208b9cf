"""Match a range of mobile numbers against the stored directory.

The range is applied as a filter, so its size does not affect cost and no remote requests are made.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    least,
    lit,
)

from brokerlake.ingest.defaults import AGENT_PROFILE_TYPE, MOBILE_RANGE
from brokerlake.ingest.directory import get_snapshot_entries
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.stamped import stamp_text, write_stamped
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table


def _in_range(column: str, numbers: tuple[int, int]) -> Column:
    """Check for an eight-digit string within the range. Fixed-width digit strings sort numerically."""
    first, last = numbers
    if not 0 <= first <= last <= 99_999_999:
        raise ValueError(f"{first} to {last} is not a range of eight-digit numbers.")
    return col(column).between(f"{first:08d}", f"{last:08d}") & col(column).rlike(
        r"^[0-9]{8}\z"
    )


def match_contacts(
    entries: DataFrame, numbers: tuple[int, int] = MOBILE_RANGE
) -> DataFrame:
    """Return the first directory entry, ordered by name, for each listed number in the range."""
    candidates = entries.filter(_in_range("contactnumber", numbers)).select(
        col("contactnumber").alias("mobile_number"),
        "id",
        col("registrationnumber").alias("registration_number"),
        "name",
    )
    order_by = [asc_nulls_last(name) for name in ("name", "id", "registration_number")]
    return first_per_key(candidates, ["mobile_number"], order_by)


def append_contacts(
    directory: DataFrame,
    store: TableStore,
    clock: datetime,
    numbers: tuple[int, int] = MOBILE_RANGE,
    profile_type: int = AGENT_PROFILE_TYPE,
) -> None:
    """Append the latest snapshot's matches to ``mobile_numbers``. Rerunning the same load is a no-op."""
    idempotency_key = f"contacts: type {profile_type}, {numbers[0]} to {numbers[1]}, at {stamp_text(clock)}"
    with store.transaction() as transaction:
        if idempotency_key not in transaction.progress:
            matches = match_contacts(
                get_snapshot_entries(directory, profile_type=profile_type), numbers
            )
            write_stamped(transaction, "mobile_numbers", matches, "append", clock)
            transaction.progress[idempotency_key] = "done"


def compute_range_coverage(
    entries: DataFrame, contacts: DataFrame, numbers: tuple[int, int], block_size: int
) -> DataFrame:
    """Count the listed, stored and missing numbers in every block of the range."""
    first, last = numbers

    def flag_numbers(df: DataFrame, column: str, flag_col: str) -> DataFrame:
        filtered = df.filter(_in_range(column, numbers))
        return filtered.select(
            col(column).try_cast("long").alias("number"), lit(True).alias(flag_col)
        )

    flagged = union_by_name(
        [
            flag_numbers(entries, "contactnumber", "listed"),
            flag_numbers(contacts, "mobile_number", "stored"),
        ]
    )
    per_number = flagged.groupBy("number").agg(
        (count("listed") > 0).alias("listed"), (count("stored") > 0).alias("stored")
    )
    count_exprs = {
        "directory_numbers": count_if("listed"),
        "stored_numbers": count_if("stored"),
        "missing_numbers": count_if(col("listed") & ~col("stored")),
    }
    block_start = col("number") - (col("number") - first) % block_size
    per_block = per_number.groupBy(block_start.alias("start")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    blocks = entries.sparkSession.range(first, last + 1, block_size).toDF("start")
    block_end = least(col("start") + block_size - 1, lit(last))
    return blocks.join(per_block, "start", "left").select(
        format_string("%08d", "start").alias("first_number"),
        format_string("%08d", block_end).alias("last_number"),
        *(coalesce(name, lit(0)).alias(name) for name in count_exprs),
    )


def load_contact_numbers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime | None = None,
    numbers: tuple[int, int] = MOBILE_RANGE,
    profile_type: int = AGENT_PROFILE_TYPE,
) -> DataFrame:
    """Append the directory's mobile numbers within a range to the raw contacts table.

    Entries are deduplicated by number, keeping the first by name. Returns the stored table.
    """
    clock = clock or datetime.now(timezone.utc)
    store = TableStore(spark, target)
    append_contacts(
        read_table(spark, source, "directory_entries"),
        store,
        clock,
        numbers,
        profile_type,
    )
    return store.read("mobile_numbers")


def contact_range_coverage(
    spark: SparkSession,
    source: str,
    numbers: tuple[int, int] = MOBILE_RANGE,
    block_size: int = 1000,
) -> DataFrame:
    """Find gaps in the contact loads' coverage of the number range.

    Returns one row per block of ``block_size`` numbers, including empty blocks, with counts of numbers
    that are listed in the directory, stored, and listed but not stored.
    """
    entries = get_snapshot_entries(read_table(spark, source, "directory_entries"))
    return compute_range_coverage(
        entries, read_table(spark, source, "mobile_numbers"), numbers, block_size
    )
