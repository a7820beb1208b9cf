"""Test that line deduplication removes common lines from every document and preserves the order of the rest."""

from collections import defaultdict

from brokerlake.llm import queries
from brokerlake.llm.lines import drop_common_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    column_values,
    lower_ascii,
    sha256,
)


def brute_force(texts: dict[int, str | None], min_documents: int) -> dict[int, tuple]:
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    docs = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    ids_by_line = defaultdict(set)
    for doc_id, lines in docs.items():
        for line in filter(normalize, lines):
            ids_by_line[normalize(line)].add(doc_id)
    deduped = {
        i: [line for line in lines if len(ids_by_line[normalize(line)]) < min_documents]
        for i, lines in docs.items()
    }
    return {
        i: (len(lines), len(lines) - len(deduped[i]), "\n".join(deduped[i]))
        for i, lines in docs.items()
    }


def test_report_matches_brute_force(spark, sample, sample_texts):
    expected = {
        i: (i, n, n_dropped, sha256(text))
        for i, (n, n_dropped, text) in brute_force(sample_texts, 10).items()
    }
    assert rows_by_id(queries.line_dedup(spark, sample)) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected.values())


def test_edge_case_and_long_texts_match_brute_force(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::2],
        "\n".join(f"WORD\nline {n}" for n in range(50_000)),
    ]
    result = rows_by_id(drop_common_lines(documents(texts), min_documents=2))
    assert {i: row[2:] for i, row in result.items()} == brute_force(
        dict(enumerate(texts)), 2
    )


def test_ignores_only_ascii_case_and_surrounding_whitespace(documents):
    texts = ["a\n Menu \nb", "MENU\r\n\nÉté", "\tmenu\n\nété\nme nu", "\nété"]
    actual = column_values(
        drop_common_lines(documents(texts), min_documents=3), "kept_text"
    )
    assert actual == ["a\nb", "\nÉté", "\nété\nme nu", "\nété"]


def test_line_frequency_counts_each_document_once(documents):
    docs = documents(
        ["x\nx\nx\ny", "x\ny\nown", "x\ny", "x\ny", "y"], ids=[1, 1, None, None, 2]
    )
    result = drop_common_lines(docs, min_documents=3).collect()
    assert sorted(row.kept_text for row in result) == [
        "",
        "x",
        "x",
        "x\nown",
        "x\nx\nx",
    ]
