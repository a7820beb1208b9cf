"""Test contamination detection against a brute-force comparison of document and benchmark n-grams."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brokerlake.llm import queries
from brokerlake.llm.decontamination import (
    SHARD_BYTES,
    build_index,
    drop_contaminated,
    find_contamination,
    scan_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    rows_by_id,
    column_values,
    random_text,
    sha256,
)

ITEMS = "item_id long, text string"


def brute_force(texts, items, window=13) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    results = []
    for words in map(alphanumeric_words, texts):
        hits, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= ids
        item_ids = sorted(map(str, matched_ids - {None}))
        results.append(
            (
                len(words),
                len(hits),
                item_ids,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def test_report_matches_brute_force(spark, sample, sample_texts):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample}/benchmark.parquet").to_pylist()
    ]
    expected = {
        i: (i, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for i, (n_words, n_hit, item_ids, contaminated) in zip(
            sample_texts, brute_force(sample_texts.values(), items)
        )
    }
    assert rows_by_id(queries.benchmark_contamination(spark, sample)) == expected
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1500])
def test_edge_case_items_match_brute_force_across_shard_sizes(
    spark, documents, shard_bytes
):
    rng = random.Random(4)
    items = [
        (n % 25 or None, random_text(n, rng.randint(2, 9), vocabulary=7))
        for n in range(30)
    ]
    items += [*enumerate(EDGE_CASE_TEXTS, start=95), items[1]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(100 + n, n, vocabulary=8) for n in range(120)),
        random_text(7, 60_000, vocabulary=8),
    ]
    result = find_contamination(
        documents(texts),
        spark.createDataFrame(items, ITEMS),
        5,
        shard_bytes=shard_bytes,
    )
    assert [row[2:6] for _, row in sorted(rows_by_id(result).items())] == brute_force(
        texts, items, window=5
    )


def test_removes_contaminated_passages_or_documents(spark, documents):
    benchmark = spark.createDataFrame([(1, "What is two plus two?")], ITEMS)
    texts = [
        '"Ask: WHAT is two-plus-two? Then stop."',
        "what is two plus two " + random_text(1, 95),
        "what is two plus two " + random_text(1, 96),
        "what is two",
        "plus two",
    ]
    cleaned = column_values(
        find_contamination(documents(texts), benchmark), "clean_text"
    )
    assert cleaned == [
        '"Ask: Then stop."',
        random_text(1, 95),
        random_text(1, 96),
        *texts[3:],
    ]
    assert (
        column_values(drop_contaminated(documents(texts), benchmark), "text")
        == texts[2:]
    )


def test_empty_benchmark_produces_no_matches(spark, documents):
    result = find_contamination(
        documents(EDGE_CASE_TEXTS), spark.createDataFrame([], ITEMS)
    )
    assert set(column_values(result, "n_hit")) == {0}


def test_hash_collision_is_not_a_match():
    index = build_index(pa.array(["1"]), pa.array(["red green"]), 13)
    colliding_index = replace(
        index,
        word_codes=np.zeros_like(index.word_codes),
        hashes=np.zeros_like(index.hashes),
        occupied=np.ones_like(index.occupied),
    )
    result = scan_texts(colliding_index, pa.array(["green red blue", "blue red green"]))
    assert result.field("hit_words").to_pylist() == [[], [1, 2]]
