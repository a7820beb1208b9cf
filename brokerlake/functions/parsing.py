"""Parse raw strings into typed values. Invalid values become null.

Each parser returns a Spark SQL expression so that DataFrames and published views share one definition.
Values are validated by regex first because Spark's casts also accept input like ``2024-1-5`` or ``+9``.
"""

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def calendar_day(column: str) -> str:
    """Parse the first ten characters as a date, ignoring any time or UTC offset."""
    return f"CASE WHEN {column} RLIKE '^{_DATE_PATTERN}' THEN try_cast(left({column}, 10) AS DATE) END"


def district_number(column: str) -> str:
    """Parse an optionally padded district code of 1 to 18 digits as an integer."""
    trimmed = f"trim({column})"
    return rf"CASE WHEN {trimmed} RLIKE r'^[0-9]{{1,18}}\z' THEN try_cast({trimmed} AS BIGINT) END"


def stamp_time(column: str) -> str:
    """Parse a UTC load timestamp in ``yyyy-MM-dd HH:mm:ss`` format, ignoring surrounding spaces."""
    trimmed = f"trim({column})"
    timestamp = f"try_cast(concat({trimmed}, 'Z') AS TIMESTAMP_LTZ)"
    return rf"CASE WHEN {trimmed} RLIKE r'^{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN {timestamp} END"


def sql_string_literal(value: str) -> str:
    """Quote a Python string for use in Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
