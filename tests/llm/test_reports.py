"""Test that reports run through the CLI match their reference SQL definitions."""

import duckdb
import pytest

from brokerlake.cli import main
from brokerlake.definitions import load_sql_definition
from brokerlake.llm.queries import REPORTS
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["benchmark_contamination", "line_dedup"])
def test_report_matches_sql_definition(spark, sample, tmp_path, name):
    main([name, sample, "--output", str(tmp_path / "report")], REPORTS)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    assert_same_rows(spark.read.parquet(str(tmp_path / "report")), expected)
