"""Test PII detection: validated spans match the reference regexes, and the classifier adds spans based on context.

All addresses, numbers, keys and names here are synthetic.
"""

import random
import re

import numpy as np
import pytest

from brokerlake.llm import queries
from brokerlake.llm.personal_data import find_personal_data, fit_span_classifiers
from brokerlake.llm.weak_supervision import (
    POSITIVE_CLASS_PRIOR,
    estimate_accuracies,
    fit_classifier,
)
from tests.llm.support import EDGE_CASE_TEXTS, rows_by_id, sha256


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def scan(docs) -> dict:
    return rows_by_id(find_personal_data(docs, fit_span_classifiers(docs)))


def test_report_matches_brute_force_and_adds_only_secrets(spark, sample, sample_texts):
    result = rows_by_id(queries.personal_data(spark, sample))
    for doc_id, text in sample_texts.items():
        base_spans = brute_force(text)
        counts = [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer('(?i)token = "([0-9a-f]{40})"', text)
        ]
        formatted = ["{}:{}:{}".format(*span) for span in base_spans + secret_spans]
        assert result[doc_id] == (
            doc_id,
            *counts,
            sha256(",".join(formatted[: len(base_spans)])),
            ",".join(formatted),
        )


def test_validated_spans_match_brute_force_on_random_and_edge_case_texts(documents):
    rng = random.Random(5)
    parts = [*"..@@+- ()_🙂é\n", "a", "b.c", "1", "25", "256", ".0", ".007"]
    parts += ["4111111111111111", "5500-0000-0000-0004"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.1.1.00000000000000000001",
        "1.1.1.99999999999",
    ]
    texts += ["".join(rng.choices(parts, k=80)) for _ in range(600)]
    result = scan(documents(texts))
    actual = [
        [span[:3] for span in result[i].spans if span.base] for i in range(len(texts))
    ]
    assert actual == list(map(brute_force, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_handles_long_runs_and_many_spans(documents):
    texts = [
        "7" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "x@" + "a." * 200_000 + "b",
        "é a@b.org" * 20_000,
    ]
    result = scan(documents(texts))
    assert [sum(span.base for span in result[i].spans) for i in range(len(texts))] == [
        0,
        0,
        0,
        1,
        20_000,
    ]
    assert result[4].redacted_text == "é [redacted]" * 20_000


def test_unvalidated_pii_types_are_classified_by_context(documents):
    cases = {
        "Call me on (212) 555-0188, or +1 (212) 555-0199.": "Call me on [redacted], or [redacted].",
        "🙂 SSN: 123-45-6789": "🙂 SSN: [redacted]",
        "Order 123-45-6789 has shipped.": "Order 123-45-6789 has shipped.",
        "Pay to account DE89 3704 0044 0532 0130 00 today": "Pay to account [redacted] today",
        'api_key = "9f2c4e7a1b8d3f6c0e5a7b2d"': 'api_key = "[redacted]"',
        "See commit 9f2c4e7a1b8d3f6c0e5a7b2d for more": "See commit 9f2c4e7a1b8d3f6c0e5a7b2d for more",
        "Dear Dr. Okafor, meet Maria Keller in New York.": "Dear Dr. [redacted], meet [redacted] in New York.",
        "A count of 4111111111111112 stars": "A count of 4111111111111112 stars",
    }
    result = scan(documents(list(cases)))
    assert {row.text: row.redacted_text for row in result.values()} == cases


def test_accuracies_are_recovered_without_true_labels():
    rng = np.random.default_rng(1)
    y_true = np.where(rng.random(30_000) < POSITIVE_CLASS_PRIOR, 1, -1)[:, None]
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    votes = np.where(rng.random((len(y_true), 4)) < accuracies, y_true, -y_true) * (
        rng.random((len(y_true), 4)) < 0.7
    )
    features = rng.random(y_true.shape) < np.where(y_true > 0, 0.9, 0.1)
    patterns, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )

    estimated = estimate_accuracies(patterns[:, :4], counts, np.full(4, 0.75))
    assert estimated == pytest.approx(accuracies, abs=0.07)
    weights = fit_classifier(patterns[:, :4], patterns[:, 4:], counts, estimated)
    y_pred = np.sign(weights[0] + np.hstack([votes, features]) @ weights[1:])
    majority_vote = np.where(votes.sum(axis=1) > 0, 1, -1)
    assert (
        np.mean(y_pred == y_true[:, 0]) > np.mean(majority_vote == y_true[:, 0]) + 0.04
    )
