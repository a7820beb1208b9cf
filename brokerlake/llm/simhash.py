"""Group near-duplicate documents by SimHash fingerprints, searched with pivot distance tables.

By the triangle inequality, two fingerprints within Hamming distance ``d`` have distances to any
reference fingerprint, a *pivot*, that differ by at most ``d``. A table of distances to many pivots
therefore prunes nearly all pairs, and only the remaining candidates are compared.

One table cannot cover a corpus, so fingerprints are first assigned to bounded-size buckets (the ``cell``
column) such that any two within the distance share a bucket. Exact duplicates are processed as a single
fingerprint throughout.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    transform,
    xxhash64,
)

from brokerlake.llm.batches import batch_udf, flat_view, run_start_mask, rebatch_by_key
from brokerlake.llm.expressions import (
    SPACED_WORD_PATTERN,
    let,
    lower_ascii,
    regex_find_all,
    index_range,
)
from brokerlake.llm.frames import (
    join_results,
    to_result_rows,
    stored,
    with_computed_columns,
    to_working_rows,
)
from brokerlake.operators.components import connected_components
from brokerlake.operators.joins import broadcast_if_small, join_dimension
from brokerlake.operators.unions import union_by_name

MAX_BUCKET_ROWS = 2048

_FINGERPRINT_BITS = 64
_BIT_MASKS = np.int64(1) << np.arange(_FINGERPRINT_BITS)
_PIVOTS = np.random.default_rng(0).integers(
    2**_FINGERPRINT_BITS, size=24, dtype=np.uint64
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and null only if all its ids are null. A text with fewer
    than ``shingle_words`` words is one shingle. A null or blank text has fingerprint 0, which is matched
    like any other. Rows that share an id are connected only by their texts. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(
        to_working_rows(docs), shingle_words, max_distance, cell_rows
    )
    component_id = coalesce("leader", "key")["doc_id"]
    return grouped.select(
        "key.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per :func:`group_near_duplicates` group.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by a hash of the row.
    """
    rows = to_working_rows(docs)
    members = _assign_duplicate_groups(
        rows, shingle_words, max_distance, cell_rows
    ).filter(isnotnull("leader"))
    key_counts = members.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = stored(key_counts.filter("NOT leads OR count > 1"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("leads").select("key")
    if not repeated_canonical_keys.isEmpty():
        row = struct(*rows.columns)
        tied_rows = rows.join(
            broadcast_if_small(repeated_canonical_keys), "key", "left_semi"
        )
        canonical_rows = tied_rows.groupBy("key").agg(
            min_by(row, xxhash64(row.cast("string"))).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return to_result_rows(docs, deduplicated)


def _assign_duplicate_groups(
    rows: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its group's canonical key, null for singletons)."""
    fingerprints = stored(_compute_fingerprints(rows, shingle_words))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, cell_rows
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = stored(
        distinct.join(components, "fingerprint", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_keys = duplicates.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments = join_dimension(
        duplicates, canonical_keys, "component", "inner"
    ).select("fingerprint", "leader")
    return join_results(fingerprints, assignments, "fingerprint")


def _compute_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's SimHash: the bits set in over half of its word shingles' XXH64 hashes (seed 42)."""

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(
            index_range(n_shingles),
            lambda i: xxhash64(array_join(F.slice(words, i + 1, shingle_words), " ")),
        )

    hashed = with_computed_columns(
        rows,
        hashes=let(
            regex_find_all(lower_ascii(col("text")), SPACED_WORD_PATTERN), hash_shingles
        ),
    )
    return hashed.select(
        "key",
        batch_udf(lambda: _majority_bits, "long")(col("hashes")).alias("fingerprint"),
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return each list's bitwise majority, using a histogram per byte position to count eight bits at a time."""
    hashes, offsets = flat_view(hash_lists)
    sizes = np.diff(offsets)
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(sizes) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, cell_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges ``a``-``b`` between distinct fingerprints.

    They form the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < cell_rows.bit_length():
        raise ValueError(
            "max_distance must not be negative, and cell_rows must be 2 ** max_distance or more."
        )
    buckets = _split_oversized_buckets(fingerprints, max_distance + 1, cell_rows)
    partitioned = buckets.repartition("cell").sortWithinPartitions("cell")
    return partitioned.mapInArrow(
        partial(_link_within_buckets, max_distance), "a long, b long"
    ).distinct()


def _split_oversized_buckets(
    fingerprints: DataFrame, n_bands: int, cell_rows: int
) -> DataFrame:
    """Split buckets until none exceeds ``cell_rows`` fingerprints, keeping near-duplicate pairs together.

    The bits that vary within a bucket are divided into ``n_bands`` bands. A near-duplicate pair differs in
    fewer bits than there are bands, so it matches on at least one and shares the bucket for that band's value.
    """
    final_buckets = []
    masks = np.array([_BIT_MASKS[band::n_bands].sum() for band in range(n_bands)])
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), lit(masks).alias("masks")
    )
    while True:
        exploded = pending.select("cell", "fingerprint", explode("masks").alias("mask"))
        band_value = col("fingerprint").bitwiseAND(col("mask"))
        buckets = stored(
            exploded.select(
                xxhash64("cell", "mask", band_value).alias("cell"), "fingerprint"
            )
        )
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = buckets.groupBy("cell").agg(
            count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized = stored(
            bucket_stats.filter(col("rows") > cell_rows).select(
                "cell", _split_bits_into_masks(col("varying"), n_bands)
            )
        )
        if oversized.isEmpty():
            return union_by_name([*final_buckets, buckets])
        oversized = broadcast_if_small(oversized)
        final_buckets.append(buckets.join(oversized, "cell", "left_anti"))
        pending = buckets.join(oversized, "cell")


def _split_bits_into_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits of a long round-robin across ``n_bands`` longs, aliased as ``masks``."""
    set_bits = F.filter(lit(_BIT_MASKS), lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(index_range(lit(n_bands)), build_mask).alias("masks")


def _link_within_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit at most one edge per fingerprint, to the smallest in its connected component."""
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        left, right = find_near_pairs(
            batch["cell"].to_numpy(), fingerprints.view(np.uint64), max_distance
        )
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = nodes[
            _connected_components(len(nodes), node_ids[left], node_ids[right])
        ]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def find_near_pairs(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of near-duplicate pairs within each run of equal ``bucket_ids``.

    Each bucket's rows are sorted by distance to the first pivot, and a row is paired only with later
    rows within ``max_distance``. Fingerprints are compared only if no pivot distance differs by more.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ _PIVOTS).astype(np.int8)
    sort_keys = (
        np.cumsum(run_start_mask(bucket_ids)) * 4 * _FINGERPRINT_BITS + distances[:, 0]
    )
    order = np.argsort(sort_keys)
    distances = distances[order]
    sort_keys = sort_keys[order]
    fingerprints = fingerprints[order]
    window_sizes = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    rows = np.arange(len(sort_keys))
    pairs = [np.zeros((2, 0), np.int64)]
    for step in range(1, window_sizes.max(initial=0)):
        rows = rows[window_sizes[rows] > step]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + step]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + step]))
    left, right = order[np.hstack(pairs)]
    return left, right


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels
