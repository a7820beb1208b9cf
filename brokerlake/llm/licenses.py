"""Detect license notices with an exact set-containment join of text blocks against templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words are
ordered by corpus frequency, rarest first. A candidate must share one of the template's first few words
(prefix filter), contain enough words (length filter) and have enough words remaining after the shared
one (positional filter), as in Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). The intersection is computed only for pairs that pass all three filters.
"""

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from brokerlake.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    let,
    lower_ascii,
    regex_find_all,
    index_range,
)
from brokerlake.llm.frames import (
    join_results,
    stored,
    with_computed_columns,
    with_struct_fields,
    to_working_rows,
)
from brokerlake.llm.license_templates import LICENSE_OVERRIDES, PHRASES, TEMPLATES

Templates = Mapping[str, Sequence[str]]
_WordSets = list[tuple[str, set[str]]]


def scan_licenses(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.9,
    stride: int = 32,
) -> DataFrame:
    """Detect licenses, returning ``doc_id`` and the following columns for each input row.

    - ``n_words``: number of words (runs of digits, letters and non-ASCII characters, with A-Z lowercased);
    - ``n_base``, ``first_word``, ``last_word``: number of exact ``PHRASES`` matches and the zero-based word
      offsets where the first and last start (null if there are none); ``base_labels``: their labels;
    - ``labels``: sorted union of ``base_labels`` and the labels from :func:`find_matching_blocks`, where
      a more specific license overrides a general one within each block;
    - ``score``: maximum containment over the matching blocks, or 0 if there are none.

    A null or empty text has no words and no labels. Other input columns are ignored.
    """
    word_sets = _build_word_sets(templates)
    scanned = _scan_words(docs, word_sets, stride)
    blocks = _containment_join(scanned, word_sets, threshold).groupBy("key", "block")
    per_block = blocks.agg(
        collect_set("label").alias("found"), F.max("containment").alias("score")
    )
    per_doc = per_block.groupBy("key").agg(
        flatten(collect_set(_most_specific_labels(col("found")))).alias("found"),
        F.max("score").alias("score"),
    )
    return join_results(scanned, per_doc).select(
        "key.doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").cast("long").alias("first_word"),
        array_max("phrases.start").cast("long").alias("last_word"),
        sort_array(array_distinct("phrases.label")).alias("base_labels"),
        sort_array(array_union("phrases.label", coalesce("found", array()))).alias(
            "labels"
        ),
        coalesce("score", lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Templates = TEMPLATES,
    threshold: float = 0.9,
    stride: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``first_word``, ``label`` and ``containment`` for each matching block-template pair.

    Blocks are sliding windows of ``2 * stride`` words starting every ``stride`` words, so a notice of up to
    ``stride`` words always fits in one block, regardless of line wrapping. ``containment`` is the fraction
    of the template's distinct words found in the block, and is at least ``threshold``.
    """
    word_sets = _build_word_sets(templates)
    matches = _containment_join(
        _scan_words(docs, word_sets, stride), word_sets, threshold
    )
    return matches.select(
        "key.doc_id",
        (col("block") * stride).alias("first_word"),
        "label",
        "containment",
    )


def _build_word_sets(templates: Templates) -> _WordSets:
    word_sets = [
        (
            label,
            set(re.findall(ALPHANUMERIC_WORD_PATTERN, text.encode().lower().decode())),
        )
        for label, texts in templates.items()
        for text in texts
    ]
    if not word_sets or not all(words for _, words in word_sets):
        raise ValueError("There must be templates, and each must have a word.")
    return word_sets


def _build_vocabulary(word_sets: _WordSets) -> list[str]:
    return sorted(set().union(*(words for _, words in word_sets)))


def _scan_words(docs: DataFrame, word_sets: _WordSets, stride: int) -> DataFrame:
    """Scan the texts in a single pass, keeping only words in the template vocabulary for each half block."""
    vocabulary = _build_vocabulary(word_sets)

    def scan(words: Column) -> Column:
        def extract_template_words(start: Column) -> Column:
            return array_distinct(
                F.filter(
                    F.slice(words, start + 1, stride),
                    lambda word: word.isin(vocabulary),
                )
            )

        return struct(
            size(words).cast("long").alias("n_words"),
            let(
                array_join(words, " "),
                lambda joined_text: _find_phrase_positions(words, joined_text),
            ).alias("phrases"),
            transform(index_range(size(words), stride), extract_template_words).alias(
                "halves"
            ),
        )

    words = regex_find_all(lower_ascii(col("text")), ALPHANUMERIC_WORD_PATTERN)
    return stored(
        with_struct_fields(to_working_rows(docs), let(words, scan)).select(
            "key", "n_words", "phrases", "halves"
        )
    )


def _find_phrase_positions(words: Column, joined_text: Column) -> Column:
    def find_matches(label: str, phrase: str) -> Column:
        phrase_words = phrase.split()
        candidates = index_range(
            when(joined_text.contains(phrase), size(words)).otherwise(0)
        )
        starts = F.filter(
            candidates,
            lambda start: F.slice(words, start + 1, len(phrase_words))
            == lit(phrase_words),
        )
        return transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )

    return concat(*(find_matches(label, phrase) for label, phrase in PHRASES.items()))


def _containment_join(
    scanned: DataFrame, word_sets: _WordSets, threshold: float
) -> DataFrame:
    """Return ``key``, ``block``, ``label`` and ``containment`` for each match. Rarer words have higher ranks."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be at most 1.")
    ranked_words = _rank_words_by_frequency(scanned, _build_vocabulary(word_sets))
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(words)) for _, words in word_sets
    ]
    prefix_index = _build_prefix_index(
        scanned.sparkSession, word_sets, min_overlaps, ranked_words
    )

    half_blocks = col("halves")
    block_words = transform(
        F.slice(half_blocks, 1, greatest(size(half_blocks) - 1, lit(1))),
        lambda half_block, i: array_union(
            half_block, coalesce(get(half_blocks, i + 1), array())
        ),
    )
    blocks = scanned.select("key", posexplode(block_words).alias("block", "words"))
    ranks = transform(
        "words", lambda word: array_position(lit(ranked_words), word).cast("int")
    )
    ranked_blocks = with_computed_columns(
        blocks.filter(size("words") >= min(min_overlaps)),
        ranks=sort_array(ranks, asc=False),
    )
    prefix = F.slice("ranks", 1, size("ranks") - min(min_overlaps) + 1)
    probes = ranked_blocks.select(
        "key", "block", "ranks", posexplode(prefix).alias("place", "rank")
    )

    length_filter = size("ranks") >= col("needed")
    positional_filter = size("ranks") - col("place") >= col("needed")
    candidates = probes.join(broadcast(prefix_index), "rank").filter(
        length_filter & positional_filter
    )
    overlaps = with_computed_columns(
        candidates, shared=array_intersect("ranks", "template")
    )
    is_first_shared_word = array_max("shared") == col("rank")
    return overlaps.filter(
        is_first_shared_word & (size("shared") >= col("needed"))
    ).select(
        "key",
        "block",
        "label",
        (size("shared") / size("template")).alias("containment"),
    )


def _rank_words_by_frequency(scanned: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by descending corpus frequency. Collects at most one row per word."""
    counts = dict(
        scanned.select(explode(flatten("halves"))).groupBy("col").count().collect()
    )
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _build_prefix_index(
    spark: SparkSession,
    word_sets: _WordSets,
    min_overlaps: list[int],
    ranked_words: list[str],
) -> DataFrame:
    """Build an inverted index of each template's rarest words. A matching block must contain at least one."""
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words, start=1)}
    templates = [
        struct(
            lit(label).alias("label"),
            lit(sorted(map(rank_by_word.get, words), reverse=True)).alias("template"),
            lit(min_overlap).alias("needed"),
        )
        for (label, words), min_overlap in zip(word_sets, min_overlaps)
    ]
    prefix = F.slice("template", 1, size("template") - col("needed") + 1)
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*templates)))
    return templates_df.withColumn("rank", explode(prefix))


def _most_specific_labels(labels: Column) -> Column:
    overridden_labels = (
        when(array_contains(labels, label), lit(list(general_labels))).otherwise(
            array()
        )
        for label, general_labels in LICENSE_OVERRIDES.items()
    )
    return array_except(labels, concat(*overridden_labels))
