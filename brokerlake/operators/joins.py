"""Skew-tolerant joins for data where one key accounts for a large share of the rows.

A side is broadcast only after its size has been measured, here or by Spark. Otherwise both sides
are shuffled, using a plan that lets Spark split a skewed partition across several tasks.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from brokerlake.operators.lineage import materialize
from brokerlake.session import shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.brokerlake.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 1024**2

# Fixed size of a broadcast row, excluding variable-length data: a header plus one slot per column.
_ROW_BYTES = 48
_COLUMN_BYTES = 16

# Above this many matches per key, join fan-out makes input size a poor indicator of skew.
_SKEW_MATCH_THRESHOLD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's in-memory size is within the session's broadcast limit.

    Spark estimates from compressed file size, so it has to be far more conservative. This measures
    the rows with one scan.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return (df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= limit_bytes


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return _estimate_struct_bytes(df, df.schema) + _ROW_BYTES


def _estimate_struct_bytes(record: DataFrame | Column, schema: StructType) -> Column:
    slot_bytes = lit(_COLUMN_BYTES * len(schema)).cast("long")
    return sum(
        (
            _estimate_content_bytes(record[field.name], field.dataType)
            for field in schema
        ),
        slot_bytes,
    )


def _estimate_content_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes, excluding its fixed-width slot."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return _estimate_struct_bytes(value, data_type)
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        total = aggregate(
            value,
            zero,
            lambda acc, item: acc
            + _COLUMN_BYTES
            + _estimate_content_bytes(item, data_type.elementType),
        )
        return coalesce(total, zero)
    return 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it passes :func:`fits_broadcast`."""
    return broadcast(df) if fits_broadcast(df) else df


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a skewed ``df`` to a dimension that was just grouped or ranked by the join key.

    Spark splits a skewed join only if both inputs come directly from a shuffle. A dimension
    already partitioned by the key is not reshuffled, which would leave the whole hot key in
    one task. Passing the key through a generator hides that partitioning, and costs nothing if
    the dimension turns out small enough to broadcast. The output partitioning is hidden too,
    because Spark skips skew handling if it would add a shuffle to a downstream step.
    """
    keys = [on] if isinstance(on, str) else on
    return _hide_partitioning(
        df.join(_hide_partitioning(dimension, keys), keys, how), keys
    )


def join_clustered(
    df: DataFrame, dimension: DataFrame, key: str, cluster_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join to a dimension with one row per key, co-locating the rows of each key.

    Nothing is broadcast, and Spark may split a hot key. Before the shuffle, rows are clustered within
    partitions by ``cluster_cols``, which defaults to the join key.
    """
    return cluster_within_partitions(df, cluster_cols or [key]).join(
        dimension.hint("shuffle_hash"), key, "left"
    )


def cluster_within_partitions(df: DataFrame, cluster_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by ``cluster_cols`` within each partition to improve shuffle compression.

    Low-cardinality columns work best, as a partition holds many rows per value regardless of table size.
    Earlier columns take precedence, so adjacent rows still share those when each reducer gets few rows.
    """
    # A single integer packed with hash bits from each column sorts much faster than the columns themselves.
    radix = lit(2 ** (62 // len(cluster_cols))).cast("long")
    sort_key = reduce(
        lambda high, low: high * radix + low,
        (pmod(F.hash(name), radix) for name in cluster_cols),
    )
    # The optimizer would eliminate a sort directly below a join or an aggregation.
    return _hide_partitioning(
        df.sortWithinPartitions(sort_key), [cluster_cols[0]]
    ).select(*df.columns)


def _hide_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        inline(array(struct(*keys))), *(name for name in df.columns if name not in keys)
    )


def left_join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a key that may be heavily skewed on either or both sides.

    Spark splits a skewed join based on input size, and only on the left. Keys with many matches are therefore
    salted over a two-dimensional grid: each left row is replicated across one grid row, and each right row
    across one grid column. Falls back to a plain join if there are no such keys.
    """
    skewed_keys = (
        right.dropna(subset=key)
        .groupBy(key)
        .count()
        .filter(col("count") > _SKEW_MATCH_THRESHOLD)
    )
    if skewed_keys.isEmpty():
        return left.join(right, key, "left")

    key_counts = left.groupBy(key).agg(count("*").alias("rows")).join(skewed_keys, key)
    num_cells = least(
        sqrt(col("rows") * col("count")), lit(shuffle_partitions(left.sparkSession))
    )
    grid_height = ceil(least(sqrt(num_cells * col("rows") / col("count")), num_cells))
    grid_shapes = key_counts.select(
        key,
        grid_height.alias("_lines"),
        ceil(num_cells / grid_height).alias("_columns"),
    )
    grids = broadcast_if_small(materialize(grid_shapes))

    def add_salt(
        df: DataFrame, row_hash: Column, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_grid = (
            df.withColumn("_draw", row_hash)
            .join(grids, key, "left")
            .fillna(1, [salt_col, replica_col])
        )
        replica_index = explode(sequence(lit(0), col(replica_col) - 1))
        cell_coords = (
            pmod("_draw", salt_col).alias(salt_col),
            replica_index.alias(replica_col),
        )
        return with_grid.select(
            *df.columns,
            *cell_coords,
            (col(replica_col) > 1).alias(f"{replica_col}_copied"),
        )

    right_with_id = materialize(
        right.withColumn("_match", monotonically_increasing_id())
    )
    joined = add_salt(left, xxhash64(*left.columns), "_lines", "_columns").join(
        add_salt(right_with_id, xxhash64("_match"), "_columns", "_lines"),
        [key, "_lines", "_columns"],
        "left",
    )
    output_cols = dict.fromkeys([key, *left.columns, *right.columns])
    return joined.filter("_match IS NOT NULL OR NOT _columns_copied").select(
        *output_cols
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())
