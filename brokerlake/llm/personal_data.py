"""Find and redact personal data with a span classifier that is trained by weak supervision."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    exp,
    inline,
    left,
    lit,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from brokerlake.llm import labelers
from brokerlake.llm.expressions import (
    map_gaps,
    let,
    regex_find_all,
    merge_spans,
    prefix_sums,
)
from brokerlake.llm.frames import to_result_rows, with_computed_columns, to_working_rows
from brokerlake.llm.labelers import EXPECTED_ACCURACY, PII_TYPES, SPAN_FEATURES, PiiType
from brokerlake.llm.weak_supervision import estimate_accuracies, fit_classifier

_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one PII type: estimated labeler accuracies and weights for the intercept, votes and features."""

    accuracies: dict[str, float]
    weights: list[float]

    def probability(self, features: Column) -> Column:
        intercept, *weights = self.weights
        terms = zip_with(
            features, lit(weights), lambda feature, weight: feature * weight
        )
        return 1 / (
            1 + exp(-aggregate(terms, lit(intercept), lambda acc, term: acc + term))
        )


def fit_span_classifiers(docs: DataFrame) -> dict[str, SpanClassifier]:
    """Fit one classifier per PII type from the labelers' votes on every candidate span in ``docs``.

    Spark counts the distinct combinations of votes and span features (at most 11,664 per type), and
    the models are fitted to those counts. A type with no candidates keeps the expected accuracies.
    """
    candidates = to_working_rows(docs).select(
        inline(_concat_spans_by_type(_find_candidate_spans))
    )
    patterns = sorted(candidates.groupBy("kind", "votes", "traits").count().collect())
    classifiers = {}
    for kind in PII_TYPES:
        kind_patterns = [pattern for pattern in patterns if pattern.kind == kind.name]
        votes = np.array([pattern.votes for pattern in kind_patterns]).reshape(
            -1, len(EXPECTED_ACCURACY)
        )
        span_features = np.array([pattern.traits for pattern in kind_patterns]).reshape(
            -1, len(SPAN_FEATURES)
        )
        counts = np.array([pattern["count"] for pattern in kind_patterns], float)
        accuracies = estimate_accuracies(
            votes, counts, np.array(list(EXPECTED_ACCURACY.values()))
        )
        weights = fit_classifier(votes, span_features, counts, accuracies)
        classifiers[kind.name] = SpanClassifier(
            dict(zip(EXPECTED_ACCURACY, accuracies.tolist())), weights.tolist()
        )
    return classifiers


def find_personal_data(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``spans`` and ``redacted_text``, in which each merged span is replaced by ``[redacted]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``probability``.
    ``base`` is true for an email address, an IP address with octets up to 255, 16 to 19 digits that
    pass the Luhn check, or an international phone number of 8 to 15 digits. Base spans are always included;
    other candidates must reach ``min_probability``. Spans are ordered by ``PII_TYPES``, then by start
    offset. Spans of the same type never overlap. Null or empty text yields no spans.
    """

    def detect_spans(kind: PiiType) -> Column:
        def score_candidate(candidate: Column) -> Column:
            features = concat(candidate["votes"], candidate["traits"])
            return struct(
                *(candidate[name].alias(name) for name in ("kind", "start", "end")),
                ((candidate["votes"][0] == 1) & kind.base).alias("base"),
                classifiers[kind.name].probability(features).alias("probability"),
            )

        spans = transform(_find_candidate_spans(kind), score_candidate)
        return F.filter(
            spans, lambda span: span["base"] | (span["probability"] >= min_probability)
        )

    spans_df = with_computed_columns(
        to_working_rows(docs), spans=_concat_spans_by_type(detect_spans)
    )
    redacted = when(size("spans") > 0, let(split("text", ""), _redact)).otherwise(
        col("text")
    )
    return to_result_rows(docs, spans_df, "spans", redacted_text=redacted)


def _redact(characters: Column) -> Column:
    def substring(position: Column, length: Column) -> Column:
        return array_join(F.slice(characters, position, length), "")

    segments = let(
        merge_spans(col("spans")),
        lambda merged: map_gaps(merged, size(characters), substring),
    )
    return array_join(segments, "[redacted]")


def _concat_spans_by_type(find_spans: Callable[[PiiType], Column]) -> Column:
    """Concatenate the spans of every PII type whose trigger matches the text, evaluating each trigger once."""
    triggers = sorted({kind.trigger for kind in PII_TYPES})

    def concat_spans(matched: Column) -> Column:
        return concat(
            *(
                when(matched[triggers.index(kind.trigger)], find_spans(kind)).otherwise(
                    array()
                )
                for kind in PII_TYPES
            )
        )

    return let(
        array(*(col("text").rlike(trigger) for trigger in triggers)), concat_spans
    )


def _find_candidate_spans(kind: PiiType) -> Column:
    """Return each match of a PII type's pattern with its offsets, labeler votes and span features.

    Spark has no function that returns the offsets of all matches, so they are derived from the lengths
    of the matches and the gaps between them. The gaps also provide the surrounding context.
    """

    def build_candidates(matches: Column, gaps: Column, end_offsets: Column) -> Column:
        def build_candidate(span: Column, index: Column) -> Column:
            after = left(gaps[index + 1], lit(1))
            return let(
                right(gaps[index], lit(_CONTEXT_CHARACTERS)),
                lambda before: struct(
                    lit(kind.name).alias("kind"),
                    (end_offsets[index] - F.length(span)).alias("start"),
                    end_offsets[index].alias("end"),
                    labelers.votes(kind, span, before, after).alias("votes"),
                    labelers.traits(span, before, after).alias("traits"),
                ),
            )

        return transform(matches, build_candidate)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda span, index: F.length(gaps[index]) + F.length(span)
        )
        return let(
            prefix_sums(offset_deltas),
            lambda end_offsets: build_candidates(matches, gaps, end_offsets),
        )

    def candidates_or_empty(matches: Column) -> Column:
        candidates = let(
            split("text", kind.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return let(regex_find_all(col("text"), kind.pattern), candidates_or_empty)
