"""A split-block Bloom filter stored as a DataFrame, so no single process has to hold all of it.

Each value sets one bit in each of the eight words of one block. At 12 bits per value, the
false positive rate is below 1%. See Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    pmod,
    xxhash64,
)

from brokerlake.operators.joins import broadcast_if_small
from brokerlake.operators.lineage import materialize
from brokerlake.operators.unions import union_by_name

BITS_PER_VALUE = 12

# Maximum number of values a broadcast filter is sized for, which keeps it under 470,000 rows.
MAX_BROADCAST_VALUES = 20_000_000

_WORDS = tuple(f"word_{index}" for index in range(8))
_BLOCK_BITS = 64 * len(_WORDS)


def _block_index(value_col: str) -> Column:
    return pmod(xxhash64(value_col), col("blocks"))


def _bit_mask(value_col: str, word: str) -> Column:
    return expr(f"shiftleft(1L, int(pmod(xxhash64('{word}', {value_col}), 64)))")


def _set_bits(value_col: str) -> list[Column]:
    return [bit_or(_bit_mask(value_col, word)).alias(word) for word in _WORDS]


def _might_contain(value_col: str) -> Column:
    bit_checks = (
        col(word).bitwiseAND(_bit_mask(value_col, word)) != 0 for word in _WORDS
    )
    return coalesce(least(*bit_checks), lit(False))


def size_filters(
    df: DataFrame, group_col: str, value_col: str, bits_per_value: int = BITS_PER_VALUE
) -> DataFrame:
    """Estimate the number of ``blocks`` needed for each group's Bloom filter."""
    distinct_count = approx_count_distinct(value_col)
    return df.groupBy(group_col).agg(
        (floor(distinct_count * bits_per_value / _BLOCK_BITS) + 1).alias("blocks")
    )


def build_filters(
    df: DataFrame, sizes: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Build Bloom filters from the non-null values, with one row per group and non-empty block."""
    with_sizes = df.dropna(subset=value_col).join(broadcast_if_small(sizes), group_col)
    return with_sizes.groupBy(group_col, _block_index(value_col).alias("block")).agg(
        *_set_bits(value_col)
    )


def probe_filters(
    df: DataFrame,
    sizes: DataFrame,
    filters: DataFrame,
    group_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, which is false only if the value is definitely absent from the group."""
    with_blocks = df.join(broadcast_if_small(sizes), group_col, "left").withColumn(
        "block", _block_index(value_col)
    )
    probed = with_blocks.join(filters, [group_col, "block"], "left")
    return probed.select(*df.columns, _might_contain(value_col).alias(output_col))


def flag_possible_matches(
    df: DataFrame, lookup: DataFrame, value_col: str, expected_count: int
) -> DataFrame:
    """Add ``maybe``, which is false only if the row's value is absent from ``lookup``. ``df`` is not shuffled.

    The filter is sized for ``expected_count`` values, up to its limit. The false positive rate rises beyond that.
    """
    num_blocks = lit(
        min(expected_count, MAX_BROADCAST_VALUES) * BITS_PER_VALUE // _BLOCK_BITS + 1
    )

    def assign_blocks(table: DataFrame) -> DataFrame:
        return table.withColumn("blocks", num_blocks).withColumn(
            "block", _block_index(value_col)
        )

    bloom = broadcast(assign_blocks(lookup).groupBy("block").agg(*_set_bits(value_col)))
    return (
        assign_blocks(df)
        .join(bloom, "block", "left")
        .select(*df.columns, _might_contain(value_col).alias("maybe"))
    )


def filter_possible_matches(
    df: DataFrame, lookup: DataFrame, hash_col: str
) -> DataFrame:
    """Keep rows whose 64-bit ``hash_col`` is in ``lookup``, with no shuffle and a false positive rate below 1%.

    If the hashes exceed one filter's capacity, they are processed in hash ranges. When the files behind
    ``df`` are sorted by the hash, each range reads only its own part of them.
    """
    num_hashes = lookup.count()
    num_ranges = -(-num_hashes // MAX_BROADCAST_VALUES)

    def filter_range(condition: Column) -> DataFrame:
        flagged = flag_possible_matches(
            df.filter(condition), lookup.filter(condition), hash_col, num_hashes
        )
        return flagged.filter("maybe").drop("maybe")

    if num_ranges <= 1:
        return filter_range(lit(True))
    bounds = [index * 2**64 // num_ranges - 2**63 for index in range(num_ranges + 1)]
    return union_by_name(
        materialize(filter_range(col(hash_col).between(low, high - 1)))
        for low, high in pairwise(bounds)
    )
