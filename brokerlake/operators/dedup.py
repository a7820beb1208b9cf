"""Deduplication and top-N selection per key.

Spark plans a bounded ``row_number`` as a window group limit on both sides of the shuffle. Each input
partition therefore sends at most ``limit`` rows per key, however skewed the key is.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from brokerlake.functions.text import descending_sort_key


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Null keys form one group; plain column names sort with nulls first."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_struct(timestamp_col: str, detail_cols: Sequence[str]) -> Column:
    """Aggregate a group to a struct of its latest string timestamp and details. Ties take the smallest details."""
    return F.min(
        struct(
            descending_sort_key(timestamp_col).alias("_recency"),
            *detail_cols,
            timestamp_col
        )
    ).dropFields("_recency")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key in a batch or streaming DataFrame.

    For a stream, Spark shuffles every row to the task that holds its key's state. Duplicates are
    therefore dropped within each Arrow batch first, so that a hot key cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    pre_deduplicated = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return pre_deduplicated.dropDuplicates(list(keys))
