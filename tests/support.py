"""Build small input tables and compare results."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from brokerlake.definitions import load_sql_definition, prepend_definitions
from brokerlake.feeds import ACCESSED_AT_COL
from brokerlake.sources.schemas import SCHEMAS

CRAWL_START = datetime(2025, 4, 1, 12)

# Run parameters assumed by the SQL definitions of the ingestion jobs.
RUN_PARAMS = {"clock": datetime(2025, 5, 1), "cursor": "R011469G", "name_filter": "a"}


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write the source tables as Parquet. Omitted tables are empty, and missing columns are null."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(table, []), to_arrow_schema(schema, timestamp_utc=False)
        )
        pq.write_table(arrow_table, source_dir / f"{table}.parquet")
    return str(source_dir)


def delivery(
    id: str | None, agent: str = "R1", stamp: str = "2024-01-05 00:00:00 ", **fields
) -> dict:
    """Build a raw row for any feed."""
    return {
        "id": id,
        "registrationnumber": agent,
        ACCESSED_AT_COL: stamp,
        "transactiondate": "2023-06-15",
        **fields,
    }


def make_agent(registration_number: str | None, **fields) -> dict:
    """Build a raw agent row, or a directory entry if given a profile type and snapshot date."""
    return {
        "id": f"profile-{registration_number}",
        "registrationnumber": registration_number,
        ACCESSED_AT_COL: "2025-02-14 09:00:00 ",
        **fields,
    }


def make_directory_entry(
    registration_number: str | None,
    name: str | None,
    snapshot_date=date(2025, 4, 1),
    profiletype=2,
    **fields,
) -> dict:
    """Build a directory snapshot entry."""
    return make_agent(
        registration_number,
        name=name,
        snapshot_date=snapshot_date,
        profiletype=profiletype,
        **fields,
    )


def make_contact(
    registration_number: str | None,
    mobile_number: str,
    stamp: str = "2024-03-01 00:00:00 ",
) -> dict:
    """Build a raw contact row for the agent created by :func:`make_agent`."""
    return {
        "mobile_number": mobile_number,
        "id": f"profile-{registration_number}",
        "registration_number": registration_number,
        ACCESSED_AT_COL: stamp,
    }


def make_response_body(*ids: str) -> str:
    """Build a valid JSON response body with one record per id."""
    return json.dumps({"data": [{"id": id} for id in ids]})


def make_page(
    page_id: int, agent: str, page_number: int, body: str | None, **fields
) -> dict:
    """Build a ``feed_pages`` row. The request time increases with the page id."""
    requested_at = CRAWL_START + timedelta(seconds=page_id)
    return {
        "page_id": page_id,
        "run_id": 1,
        "feed": "hdb_resale",
        "registration_number": agent,
        "page_number": page_number,
        "requested_at": requested_at,
        "received_at": requested_at + timedelta(milliseconds=200),
        "http_status": 200,
        "body": body,
        **fields,
    }


def run_sql(source_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB. The statement may reference the library's SQL definitions."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(prepend_definitions(statement)).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps as naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    values = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in result.select(columns or result.column_names).columns
    ]
    return sorted(zip(*values), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    return [(value is None, 0 if isinstance(value, float) else value) for value in row]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert actual.schema.names == expected.schema.names
    if any(isinstance(value, float) for row in expected_rows for value in row):
        assert actual_rows == [
            tuple(map(_approx_if_float, row)) for row in expected_rows
        ]
    else:
        assert Counter(actual_rows) == Counter(expected_rows)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def assert_matches_definition(
    actual: DataFrame, source_dir: str, definition_name: str
) -> None:
    """Assert that a result matches the named SQL definition run on the same source."""
    assert_same_rows(actual, run_sql(source_dir, load_sql_definition(definition_name)))
