"""SimHash fingerprints and groups match a brute-force reference that hashes every shingle and compares all pairs."""

import random

import numpy as np
import pytest
import xxhash

from brokerlake.llm import queries
from brokerlake.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
    find_near_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_id,
    lower_ascii,
    random_text,
    spaced_words,
)


def plain_fingerprint(text: str | None) -> int:
    words = spaced_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def all_near_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for j, b in enumerate(fingerprints)
        for i in range(j)
        if (fingerprints[i] ^ b).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate a mix of dense clusters, chains and isolated fingerprints."""
    rng = random.Random(seed)

    def flip_random_bits(fingerprint, count):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [
        flip_random_bits(fingerprints[n % 2], rng.randint(1, 5)) for n in range(300)
    ]
    for _ in range(60):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 3, 3, 4]))
        )
    return sorted(set(fingerprints))


def test_near_dedup_query_matches_brute_force(spark, sample, sample_texts):
    ids = list(sample_texts)
    fingerprints = [plain_fingerprint(text) for text in sample_texts.values()]
    components = reference_components(
        ids, ((ids[i], ids[j]) for i, j in all_near_pairs(fingerprints))
    )
    expected = {
        i: (i, f"{fingerprint:016x}", components[i])
        for i, fingerprint in zip(ids, fingerprints)
    }
    assert rows_by_id(queries.simhash_near_dedup(spark, sample)) == expected
    assert len(set(components.values())) < len(ids)


def test_transitive_near_duplicates_match_brute_force(documents):
    words = random_text(5, 900).split()
    texts = [" ".join(words[start : start + 600]) for start in range(0, 300, 3)]
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_components(range(len(texts)), all_near_pairs(fingerprints))
    assert {
        i: row.component_id
        for i, row in rows_by_id(group_near_duplicates(documents(texts))).items()
    } == components
    assert 1 < len(set(components.values())) < len(set(fingerprints))


def test_handles_edge_case_and_long_texts(documents):
    texts = [*EDGE_CASE_TEXTS, "a b c d", random_text(1, 300_000)]
    result = rows_by_id(group_near_duplicates(documents(texts)))
    assert [result[i].fingerprint % 2**64 for i in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )
    assert [result[i].component_id for i in range(len(texts))] == [0] * 5 + list(
        range(5, len(texts))
    )


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pivot_pruning_keeps_all_near_pairs(max_distance):
    fingerprints = make_clustered_fingerprints(max_distance)
    left, right = find_near_pairs(
        np.zeros(len(fingerprints), np.int64),
        np.array(fingerprints, np.uint64),
        max_distance,
    )
    actual = sorted(map(sorted, zip(left.tolist(), right.tolist())))
    assert actual == sorted(map(list, all_near_pairs(fingerprints, max_distance)))


def test_splitting_oversized_cells_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(9)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in signed], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, cell_rows=48).collect()
    pairs = [(signed[i], signed[j]) for i, j in all_near_pairs(fingerprints)]
    assert reference_components(signed, edges) == reference_components(signed, pairs)
    assert len(edges) < len(pairs)


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    a, b, c, d = (random_text(seed, 3000) for seed in range(4))
    texts = [a, a + " more", a.upper(), b, b, c, c, d, d]
    deduplicated = drop_near_duplicates(
        documents(texts, ids=[7, 3, None, 3, 3, None, None, 9, 8])
    ).collect()
    assert sorted(deduplicated, key=lambda row: texts.index(row.text)) == [
        (3, a + " more"),
        (3, b),
        (None, c),
        (8, d),
    ]
