"""Find all pairs of strings at edit distance 1 without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    xxhash64,
)

from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import materialize
from brokerlake.session import shuffle_partitions


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs ``text_a`` < ``text_b`` of the distinct ``text`` values at edit distance 1.

    A *pattern* is a string with a wildcard substituted for one character or inserted between two.
    Two different strings share a pattern if and only if they are one edit apart, so each pattern's
    group is bounded by the alphabet size and has no false positives. Only hashes are shuffled to find
    candidates, which are then verified on the strings, so hash collisions cannot add or drop a pair.
    """

    def hash_pattern(num_replaced: int) -> Column:
        prefix = left("text", "cut")
        return xxhash64("cut", prefix, substr("text", col("cut") + 1 + num_replaced))

    keyed = texts.select(xxhash64("text").alias("key"), "text")
    splits = keyed.withColumn("cut", explode(sequence(lit(0), length("text"))))
    patterns = splits.select(
        "key", explode(array_distinct(array(hash_pattern(0), hash_pattern(1))))
    )
    shared_patterns = patterns.groupBy("col").count().filter("count > 1")
    pattern_members = patterns.join(shared_patterns, "col", "left_semi").select(
        "key", "col"
    )
    candidates = pattern_members.toDF("key_a", "col").join(
        pattern_members.toDF("key_b", "col"), "col"
    )

    text_pairs = (
        candidates.select("key_a", "key_b")
        .distinct()
        .join(keyed.toDF("key_a", "text_a"), "key_a")
        .join(keyed.toDF("key_b", "text_b"), "key_b")
    )
    is_match = (col("text_a") < col("text_b")) & (
        levenshtein("text_a", "text_b", 1) == 1
    )
    return text_pairs.filter(is_match).select("text_a", "text_b")


def fuzzy_match_owners(labels: DataFrame, block_size: int = 256) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of ``owner`` values whose ``text`` is within edit distance 1.

    Each distinct string is matched once, regardless of its number of owners. To avoid skew, the owners
    of a frequent string are split into blocks of about ``block_size``, spreading pair generation across tasks.
    """
    distinct_labels = materialize(labels.select("text", "owner").distinct())
    text_counts = distinct_labels.groupBy("text").count()
    exact_matches = (
        text_counts.filter("count > 1")
        .select("text", "text", lit(0))
        .toDF("text_a", "text_b", "distance")
    )
    matches = (
        find_one_edit_pairs(text_counts)
        .withColumn("distance", lit(1))
        .unionByName(exact_matches)
    )

    block_id = pmod(xxhash64("owner"), ceil(col("count") / block_size))
    blocks = (
        join_dimension(distinct_labels, text_counts, "text")
        .groupBy("text", block_id)
        .agg(collect_list("owner"))
    )
    block_pairs = matches.join(
        blocks.toDF("text_a", "block_a", "owners_a"), "text_a"
    ).join(blocks.toDF("text_b", "block_b", "owners_b"), "text_b")
    owner_pairs = (
        block_pairs.repartition(
            shuffle_partitions(labels.sparkSession), "text_a", "block_a", "block_b"
        )
        .withColumn("one", explode("owners_a"))
        .select("one", explode("owners_b").alias("other"), "distance")
        .filter("one < other OR (one > other AND distance = 1)")
    )
    grouped_pairs = owner_pairs.groupBy(
        least("one", "other").alias("a"), greatest("one", "other").alias("b")
    )
    return grouped_pairs.agg(F.min("distance").alias("distance"))
