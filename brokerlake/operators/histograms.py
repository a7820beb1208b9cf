"""Exact ranks and quantiles from value counts.

Aggregating to frequencies first means that only a group's distinct values are sorted. This suits
low-cardinality values such as days and counts: n rows yield at most about sqrt(2n) distinct counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with the value's rank range in ascending order.

    Adds ``frequency``, ``first_place`` and ``last_place`` (1-based ranks) and ``group_size``.
    """
    group_window = Window.partitionBy(*group_cols)
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))
    ranked = counts.withColumns(
        {
            "last_place": F.sum("frequency").over(group_window.orderBy(value_col)),
            "group_size": F.sum("frequency").over(group_window),
        }
    )
    return ranked.withColumn("first_place", col("last_place") - col("frequency") + 1)


def value_at(value_col: str, rank: Column) -> Column:
    """Aggregate a :func:`histogram` group to the value at the given rank."""
    return F.min(when(col("last_place") >= rank, col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`histogram` group to its nearest-rank percentile."""
    return value_at(value_col, expr(f"(group_size * {percent:d} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate a :func:`histogram` group to its median, averaging the two middle values for even sizes."""
    return (
        percentile(value_col, 50) + value_at(value_col, expr("group_size div 2 + 1"))
    ) / 2
