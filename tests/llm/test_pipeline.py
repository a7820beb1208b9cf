"""Test that each pipeline stage feeds the next and that clean documents are retained."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from brokerlake.llm.corpus import tokenizer_path
from brokerlake.llm.queries import PIECE_MODEL
from tests.llm.support import rows_by_id, random_text

DOCUMENTS = "doc_id long, text string, key string, n_chars long, kept string, contaminated string"
QUESTION = random_text(500, 30)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Return a source directory with injected data quality issues, and the expected clean texts."""
    clean_texts = {n: random_text(n, 1500 if n == 20 else 80) for n in range(40)}
    texts = {
        n: text + "\nSubscribe to our newsletter" * (n < 12)
        for n, text in clean_texts.items()
    }
    texts |= {100 + n: random_text(100 + n, 80).replace(" ", "### ") for n in range(12)}
    texts |= {
        200: clean_texts[15],
        201: clean_texts[20] + " again",
        202: clean_texts[3],
        300: f"{random_text(300, 60)} {QUESTION}",
    }
    texts |= {400: None, 401: "", 402: "too short"}
    rows = [*texts.items(), (16, clean_texts[16])]
    tables = {
        "documents": [
            {"doc_id": i, "text": text, "lang": None, "n_chars": len(text or "")}
            for i, text in rows
        ],
        "labels": [
            {"doc_id": i, "quality": int(i < 100)}
            for i in [*range(30), *range(100, 109)]
        ],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    source_dir = tmp_path_factory.mktemp("corpus")
    schemas = {
        "documents": pa.schema(
            {"doc_id": "int64", "text": "string", "lang": "string", "n_chars": "int64"}
        )
    }
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(table, schemas.get(name)),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir), clean_texts


def test_encodes_only_clean_texts(spark, corpus):
    source_dir, clean_texts = corpus
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )
    result = rows_by_id(corpus_pipeline.run(spark, source_dir))
    encoded = {
        i: np.frombuffer(row.packed_ids, "<u4").tolist() for i, row in result.items()
    }
    assert encoded == {i: tokenizer.encode(text) for i, text in clean_texts.items()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, stage):
    texts = [random_text(1, 60), random_text(2, 60), random_text(3, 100_000)]
    rows = [
        (doc_id, text, "mine", len(text), None, "no")
        for doc_id, text in zip([None, 2, 3], texts)
    ]
    docs = spark.createDataFrame(
        [*rows, rows[1], (4, None, None, None, None, None), (5, "", "", 0, "", "")],
        DOCUMENTS,
    )
    result = stage(spark, docs.coalesce(2), corpus[0])
    actual = result.collect()
    assert len(actual) == (4 if name in ("quality_rules", "simhash_near_dedup") else 6)
    if name != "sentencepiece_encoding":
        assert result.dtypes == docs.dtypes
        assert set(rows) <= set(actual)
    empty_result = stage(spark, docs.limit(0), corpus[0])
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_line_dedup_updates_n_chars(spark, corpus):
    rows = [(n, f"é{n}\nfooter", 9) for n in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert sorted(corpus_pipeline.line_dedup(spark, docs, corpus[0]).collect()) == [
        (n, f"é{n}", 2) for n in range(10)
    ]
