"""Test every operator's handling of null ids, duplicate rows, conflicting column names and empty tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from brokerlake.llm import frames
from brokerlake.llm.corpus import tokenizer_path
from brokerlake.llm.decontamination import find_contamination
from brokerlake.llm.language_model import fit_language_model, score_texts
from brokerlake.llm.licenses import scan_licenses
from brokerlake.llm.lines import drop_common_lines
from brokerlake.llm.personal_data import find_personal_data, fit_span_classifiers
from brokerlake.llm.pieces import decode_ids, encode_texts
from brokerlake.llm.quality import fit_quality_rules, evaluate_quality
from brokerlake.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from brokerlake.llm.repeats import remove_repeats
from brokerlake.llm.simhash import group_near_duplicates
from brokerlake.llm.token_counts import count_tokens
from tests.llm.support import random_text

OPERATORS = {
    "licenses": scan_licenses,
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", col("doc_id"))
    ),
    "pieces": lambda docs: decode_ids(
        encode_texts(docs, tokenizer_path(PIECE_MODEL)), tokenizer_path(PIECE_MODEL)
    ),
    "personal data": lambda docs: find_personal_data(docs, fit_span_classifiers(docs)),
    "repeats": remove_repeats,
    "lines": lambda docs: drop_common_lines(docs, min_documents=2),
    "language model": lambda docs: score_texts(
        docs, fit_language_model(docs, portions=1)
    ),
    "quality": lambda docs: evaluate_quality(
        docs, fit_quality_rules(docs, docs.withColumn("quality", lit(1)))
    ),
    "token counts": lambda docs: count_tokens(docs, tokenizer_path(BYTE_TOKENIZER)),
    "near duplicates": group_near_duplicates,
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *"key row count col start end body anchor line position words halves block hashes found dropped".split(),
    *"n_words n_tokens n_bytes spans ids kept kept_text score fingerprint decoded junk _input_0 a.b".split(),
]


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_regardless_of_ids_and_columns(documents, name):
    shared_text = random_text(1, 150) + "\nCC BY-NC a@b.org"
    other_text = random_text(2, 150)
    ids = [1, 1, 1, None, None, None, 2]
    texts = [shared_text, shared_text, other_text, shared_text, other_text, None, ""]
    docs = documents(texts, ids).select(
        *(lit("mine").alias(column) for column in CONFLICTING_COLUMNS), "*"
    )
    result = OPERATORS[name](
        docs.withColumn("extra", lit(None).cast("map<string, int>"))
    )
    rows = result.drop("text").collect()
    assert len(set(result.columns)) == len(result.columns)
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert sorted(
        Counter(str(row.asDict() | {"doc_id": None}) for row in rows).values()
    ) == [2, 2, 3]
    if "text" in result.columns:
        assert {(row["key"], row["a.b"], row["_input_0"]) for row in rows} == {
            ("mine",) * 3
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(documents, name):
    result = OPERATORS[name](documents([]))
    assert result.collect() == [] and len(result.columns) > 2


@pytest.mark.parametrize("name", ["licenses", "personal data", "lines", "quality"])
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, sample, monkeypatch, name
):
    intermediate_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df: intermediate_dfs.append(df) or original_materialize(df),
    )
    result = OPERATORS[name](
        spark.read.parquet(f"{sample}/documents.parquet").where("doc_id < 20")
    )
    for step_df in [*intermediate_dfs, result]:
        plan = step_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan
        )
