"""Evaluate document quality with interpretable rules over text statistics, learned from labelled examples."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from brokerlake.llm.decision_list import Rule, first_matching_rule, learn_rules
from brokerlake.llm.expressions import (
    SPACED_WORD_PATTERN,
    let,
    regex_find_all,
    index_range,
    total,
)
from brokerlake.llm.flagged_words import (
    MAX_FLAGGED_WORDS,
    count_flagged_words,
    learn_flagged_words,
)
from brokerlake.llm.frames import (
    to_result_rows,
    stored,
    with_struct_fields,
    to_working_rows,
)
from brokerlake.operators.joins import broadcast_if_small
from brokerlake.operators.lineage import temporary_steps

MAX_EXAMPLES = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
TOXIC_PRECISION = 0.95

_PASSAGE_WORDS = 50
_REPORTED_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": r"[!?]",
    "n_digits": r"[0-9]",
}

# Statistics available to the rules, defined as (count,) or (numerator, denominator).
_JUNK_STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_worded_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_worded_lines"),
    "n_words": ("n_words",),
}
_TOXIC_STATISTICS = {
    "flagged_words": ("n_flagged_words",),
    "flagged_word_share": ("n_flagged_words", "n_words"),
}
_STATISTICS = _JUNK_STATISTICS | _TOXIC_STATISTICS


@dataclass(frozen=True)
class QualityRules:
    """Document rejection rules in evaluation order, and the flagged words they count."""

    rules: Sequence[Rule] = ()
    flagged_words: Sequence[str] = ()


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_flagged_words: int = MAX_FLAGGED_WORDS,
) -> QualityRules:
    """Learn rules that reject documents similar to those with ``quality`` 0 or ``toxic`` 1 in ``labels``.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash, excluding those that
    fail the base rule. Null labels and ids are ignored. Multiple labels for a document are resolved by
    majority vote. A label without both positive and negative examples produces no rules.

    Toxicity rules come last and are omitted if there is no ``toxic`` column. They count matches against
    a list of at most ``max_flagged_words`` words. Two thirds of the examples are used to select the words;
    the rest are held out to fit the thresholds, which would overfit on the texts the words came from.
    """
    in_vocab_split = pmod("key.text_hash", lit(3)) > 0
    with temporary_steps():
        sample = _sample_labelled_docs(docs, labels, max_examples)
        flagged_words = learn_flagged_words(
            sample.filter(in_vocab_split), max_flagged_words
        )
        examples = (
            _with_counts(sample, _required_counts(_STATISTICS), flagged_words)
            .filter(~_fails_base_rule())
            .select(
                xxhash64("key").alias("draw"),
                "junk",
                when(~in_vocab_split, col("toxic")).alias("toxic"),
                *(column.alias(name) for name, column in _statistic_columns().items()),
            )
            .orderBy("draw")
            .limit(max_examples)
            .collect()
        )
    junk_rules = learn_rules(*_build_training_set(examples, _JUNK_STATISTICS, "junk"))
    toxic_rules = learn_rules(
        *_build_training_set(examples, _TOXIC_STATISTICS, "toxic"), TOXIC_PRECISION
    )
    return QualityRules(
        (*junk_rules, *toxic_rules), flagged_words if toxic_rules else ()
    )


def evaluate_quality(docs: DataFrame, model: QualityRules) -> DataFrame:
    """Add each document's text statistics and quality filter result. Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars`` (total characters in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by any 8-word window that occurs more than once in the text;
    - ``base_failed``: fewer than 20 words (including null or empty text), or over 30% repeated words;
    - ``rejected_by``: ``base``, the text of the model's first matching rule, or null;
    - ``kept``: true if no rule rejects the document.
    """
    evaluated_df = _with_rejection_reason(docs, model, *_REPORTED_COUNT_COLUMNS)
    results = {
        "base_failed": _fails_base_rule(),
        "rejected_by": col("rejected_by"),
        "kept": isnull("rejected_by"),
    }
    return to_result_rows(docs, evaluated_df, *_REPORTED_COUNT_COLUMNS, **results)


def drop_low_quality(docs: DataFrame, model: QualityRules) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    return to_result_rows(
        docs, _with_rejection_reason(docs, model).filter(isnull("rejected_by"))
    )


def _with_rejection_reason(
    docs: DataFrame, model: QualityRules, *counts: str
) -> DataFrame:
    """Return working rows with ``rejected_by``, computing only the requested ``counts`` and those the rules need."""
    required = _required_counts(
        condition.statistic for rule in model.rules for condition in rule.conditions
    )
    df = _with_counts(
        to_working_rows(docs),
        {"n_words", "n_repeat_words", *required, *counts},
        model.flagged_words,
    )
    rejected_by = when(_fails_base_rule(), "base").otherwise(
        first_matching_rule(model.rules, _statistic_columns())
    )
    return df.withColumn("rejected_by", rejected_by)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Materialise a labelled sample with ``key``, ``text``, ``junk`` and ``toxic``. One of the labels may be null."""
    working_df = to_working_rows(docs).select("doc_id", "text", "key")
    toxic = col("toxic") if "toxic" in map(str.lower, labels.columns) else lit(None)
    majority_labels = labels.groupBy("doc_id").agg(
        (avg(col("quality").cast("double")) < 0.5).alias("junk"),
        (avg(toxic.cast("double")) > 0.5).alias("toxic"),
    )
    valid_labels = majority_labels.dropna(how="all", subset=["junk", "toxic"])
    matched_labels = stored(
        valid_labels.join(working_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return stored(
        working_df.join(
            broadcast_if_small(stored(_sample_by_id_hash(matched_labels, max_ids))),
            "doc_id",
        )
    )


def _build_training_set(
    examples: Iterable[Row], statistics: Iterable[str], label_col: str
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    labelled = [
        example.asDict() for example in examples if example[label_col] is not None
    ]
    features = {
        name: np.array([example[name] for example in labelled], float)
        for name in statistics
    }
    return features, np.array([example[label_col] for example in labelled], bool)


def _sample_by_id_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hashes, pre-filtering to reduce the sort input."""
    scaled_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash * df.count() < 2 * sample_size + 100)
        .orderBy(scaled_hash)
        .limit(sample_size)
    )


def _fails_base_rule() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        col("n_repeat_words") * 100 > n_words * MAX_REPEAT_PERCENT
    )


def _statistic_columns() -> dict[str, Column]:
    def build_ratio(numerator: str, denominator: str | None = None) -> Column:
        return col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)

    return {name: build_ratio(*counts) for name, counts in _STATISTICS.items()}


def _required_counts(statistics: Iterable[str]) -> set[str]:
    return {count for name in statistics for count in _STATISTICS[name]}


def _with_counts(
    df: DataFrame, count_names: Collection[str], flagged_words: Sequence[str]
) -> DataFrame:
    text = col("text")

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "n_distinct_words": _distinct_per_passage(words),
            "word_chars": length(array_join(words, "")),
            "n_worded_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_flagged_words": count_flagged_words(text, flagged_words),
        } | {
            name: regexp_count(text, lit(pattern))
            for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        }
        return struct(
            *(
                expr.cast("long").alias(name)
                for name, expr in count_exprs.items()
                if name in count_names
            )
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(SPACED_WORD_PATTERN)
    )
    return with_struct_fields(
        df,
        let(
            regex_find_all(text, SPACED_WORD_PATTERN),
            lambda words: let(
                non_blank_lines, lambda lines: build_counts(words, lines)
            ),
        ),
    )


def _distinct_per_passage(words: Column) -> Column:
    """Sum the distinct word counts per passage, since the ratio over a whole text decreases with its length."""
    starts = index_range(size(words), _PASSAGE_WORDS)
    return total(
        transform(
            starts,
            lambda start: size(
                array_distinct(F.slice(words, start + 1, _PASSAGE_WORDS))
            ),
        )
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by repeatedly combining pairs of hashes, which is cheaper than slicing each window."""

    def combine_hashes(hashes: Column, step: int) -> Column:
        shifted = F.slice(hashes, step + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        hashes, width = let(hashes, partial(combine_hashes, step=step)), width + step
    return F.slice(hashes, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. The sort is skipped in the common case where all windows are distinct.
    """

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, width),
            )
        )

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
    )
