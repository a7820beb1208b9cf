"""Calendar and duration arithmetic in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    pmod,
    substring,
    trunc,
    try_divide,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 as seconds since the epoch.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. Returns null if the quotient exceeds 32 digits."""
    numerator = dividend.cast("decimal(38,0)")
    denominator = lit(divisor).cast("decimal(38,0)")
    return try_divide(
        try_subtract(numerator, pmod(numerator, denominator)), denominator
    ).cast("decimal(38,0)")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if the clock moved backwards."""
    return unix_micros(end) - unix_micros(start)


def format_utc_timestamp(epoch_seconds: Column) -> Column:
    """Format integer epoch seconds as ``yyyy-MM-dd HH:mm:ss``; null outside years 1 to 9999."""
    since_epoch = epoch_seconds.cast("long") * expr("INTERVAL 1 SECOND")
    timestamp_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return when(
        epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp_ntz.cast("string"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_index(day: Column | str) -> Column:
    """Return a sequential month index for use in range frames and month differences."""
    return year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a given :func:`month_index`."""
    return make_date(
        floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), lit(1)
    )


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or ``unknown`` if null. Safe to use as a folder name."""
    return coalesce(substring(trunc(day, "month").cast("string"), 1, 7), lit("unknown"))


def load_month(stamp: Column | str) -> Column:
    """Return a load timestamp's ``yyyy-MM`` prefix, or ``unknown``. Safe to use as a folder name."""
    month = substring(stamp, 1, 7)
    return when(month.rlike("^[0-9]{4}-(0[1-9]|1[0-2])"), month).otherwise("unknown")
