"""Test license detection, checking the filtered join against a brute-force comparison of blocks and templates."""

from collections import Counter
from fractions import Fraction

import pytest

from brokerlake.llm import queries
from brokerlake.llm.license_templates import PHRASES, TEMPLATES
from brokerlake.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    rows_by_id,
    column_values,
    random_text,
)


def phrase_places(text: str | None) -> tuple:
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_matches_brute_force(spark, sample, sample_texts):
    result = rows_by_id(queries.license_scan(spark, sample))
    for doc_id, text in sample_texts.items():
        *stats, labels = phrase_places(text)
        assert result[doc_id][1:6] == (*stats, ",".join(labels))
        extra_phrases = {
            "gpl-3": "gnu general public license version 3",
            "all-rights-reserved": "all rights reserved",
        }
        labels += [
            label
            for label, phrase in extra_phrases.items()
            if phrase in " ".join(alphanumeric_words(text))
        ]
        assert result[doc_id][6:] == (",".join(sorted(labels)), float(bool(labels)))


def test_finds_phrases_in_edge_case_and_long_texts(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY-NC",
        "acc by nc, cc by ncé",
        "cc by nc\nunder\tTHE (MIT) license cc by",
    ]
    texts.append("cc by nc " * 40_000)
    result = rows_by_id(scan_licenses(documents(texts)))
    assert [result[i][1:6] for i in range(len(texts))] == list(
        map(phrase_places, texts)
    )


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_candidate_filters_keep_all_matching_pairs(documents, threshold):
    templates = {f"t{n}": [random_text(n, 2 + n, vocabulary=22)] for n in range(9)}
    texts = [random_text(100 + n, n, vocabulary=24) for n in range(90)]
    expected = Counter()
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        for start in range(0, max(len(words) - 8, 1), 8):
            for label, [template] in templates.items():
                template_words = set(template.split())
                containment = Fraction(
                    len(template_words & set(words[start : start + 16])),
                    len(template_words),
                )
                if containment >= Fraction(str(threshold)):
                    expected[doc_id, start, label, float(containment)] += 1
    assert (
        Counter(
            find_matching_blocks(
                documents(texts), templates, threshold, stride=8
            ).collect()
        )
        == expected
    )
    assert expected


def test_labels_each_notice_regardless_of_position(documents):
    notices = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    wrapped = [text.replace(" ", "\n * ") for _, text in notices]
    texts = [
        f"{random_text(n, 7 * n)} {notice} {random_text(n, 90)}"
        for n, notice in enumerate(wrapped)
    ]
    assert column_values(scan_licenses(documents(texts)), "labels") == [
        [label] for label, _ in notices
    ]


def test_reworded_notice_scores_below_one(documents):
    [row] = scan_licenses(
        documents([TEMPLATES["mit"][1].replace("person", "party")])
    ).collect()
    assert (row.base_labels, row.labels) == ([], ["mit"]) and 0.9 <= row.score < 1
