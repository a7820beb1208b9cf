"""Tests for scalar functions, using synthetic values on both sides of each boundary."""

from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from brokerlake.functions.parsing import (
    calendar_day,
    district_number,
    stamp_time,
    sql_string_literal,
)
from brokerlake.functions.text import (
    ascii_lower,
    descending_sort_key,
    digits_only,
    normalize_spaces,
)
from brokerlake.functions.times import floor_divide, month_label, format_utc_timestamp
from tests.support import rows


def assert_expression_results(spark, data_type, expression, cases):
    input_df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert dict(rows(input_df.select("x", expression.alias("result")))) == cases


def test_date_parsing_ignores_timezone_offset(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-01-01T00:00:00+08:00": date(2024, 1, 1),
        "2024-01-01T23:30:00-05:00": date(2024, 1, 1),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-5", " 2024-01-05", "0000-01-01", "2024", "", None]
        ),
    }
    assert_expression_results(spark, "string", expr(calendar_day("x")), cases)


def test_district_parsing_accepts_only_digits(spark):
    cases = {
        " 09 ": 9,
        "00": 0,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["1" * 19, "+9", "-", "9.0", "D09", "9\n", "\t9", "", None]),
    }
    assert_expression_results(spark, "string", expr(district_number("x")), cases)


def test_parses_timestamps_as_utc(spark):
    cases = {
        "2025-03-09 02:30:00 ": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            [
                "2025-03-09T02:30:00",
                "2025-03-09 24:00:00",
                "2025-03-09 02:30:60",
                "2025-03-09",
            ]
        ),
    }
    assert_expression_results(spark, "string", expr(stamp_time("x")), cases)


def test_formats_epoch_seconds_as_utc_within_supported_range(spark):
    cases = {
        -1: "1969-12-31 23:59:59",
        1741487400: "2025-03-09 02:30:00",
        -62135596800: "0001-01-01 00:00:00",
        253402300799: "9999-12-31 23:59:59",
        **dict.fromkeys([-62135596801, 253402300800, 2**63 - 1]),
    }
    assert_expression_results(spark, "long", format_utc_timestamp(col("x")), cases)


def test_floor_division_is_exact(spark):
    assert_expression_results(
        spark,
        "long",
        floor_divide(col("x"), 7),
        {x: x // 7 for x in (-8, -7, -1, 0, 6, 2**63 - 1)},
    )


def test_month_labels(spark):
    assert_expression_results(
        spark, "date", month_label("x"), {date(987, 6, 5): "0987-06", None: "unknown"}
    )


def test_text_normalization_uses_ascii_character_classes(spark):
    assert_expression_results(
        spark,
        "string",
        normalize_spaces(ascii_lower("x")),
        {"  ÉLO   Tan\t ": "Élo tan\t"},
    )
    assert_expression_results(spark, "string", digits_only("x"), {"+00 12-٣4": "00124"})


def test_sql_string_literal_round_trips(spark):
    text = "it's a \\ 'path'"
    assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text


@settings(max_examples=10, deadline=None, database=None)
@given(st.sets(st.text("a b\x00é\U0001f3e0Ａ", max_size=4), min_size=10))
def test_descending_sort_key_reverses_code_point_order(spark, texts):
    sorted_df = spark.createDataFrame([(text,) for text in texts], "x string").orderBy(
        descending_sort_key("x")
    )
    assert [row.x for row in sorted_df.collect()] == sorted(texts, reverse=True)
