"""Detect benchmark contamination in training documents and remove the affected passages or documents."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from brokerlake.llm.batches import (
    ALPHANUMERIC_WORD_BYTES,
    batch_udf,
    dictionary_encode,
    expand_ranges,
    list_array,
    tokenize_lowercase,
    find_item_indices,
    run_start_mask,
    struct_array,
)
from brokerlake.llm.expressions import regex_find_all, drop_positions
from brokerlake.llm.frames import (
    join_results,
    to_result_rows,
    stored,
    with_struct_fields,
    to_working_rows,
)
from brokerlake.operators.unions import union_by_name

SHARD_BYTES = 8 * 1024**2

_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
)
_ITEM_BYTES = 32
_SLOTS_PER_WINDOW = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item's windows
    are its word n-grams of length ``window``, or the entire item if it is shorter. Adds these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a matching window;
    - ``item_ids``: the IDs of the matching items, as distinct, sorted strings;
    - ``contaminated``: whether matches exist and cover at least ``min_percent`` percent of the words;
    - ``clean_text``: the text with matched words and their trailing separators removed.

    Null text is treated as empty in both inputs. Items with a null ID still match but are not listed.

    The corpus is scanned map-side against a broadcast index. A benchmark larger than ``shard_bytes``
    is indexed in shards, and each additional shard costs another scan of the corpus.
    """
    working_df = to_working_rows(docs)
    *other_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    shard_hits = [
        _materialize_hits(working_df, shard, window) for shard in other_shards
    ]
    scanned_df = with_struct_fields(
        working_df, _scan_with_index(_broadcast_index(last_shard, window))
    )
    if shard_hits:
        scanned_df = _merge_hits(scanned_df, union_by_name(shard_hits))
    n_hit = size("hit_words").cast("long")
    return to_result_rows(
        docs,
        scanned_df,
        "n_words",
        n_hit=n_hit,
        item_ids=array_sort(array_distinct(array_compact("item_ids"))),
        contaminated=(n_hit > 0) & (n_hit * 100 >= col("n_words") * min_percent),
        clean_text=when(n_hit > 0, _remove_matched_words()).otherwise(col("text")),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination` and return the remaining rows unchanged."""
    annotated_df = find_contamination(to_working_rows(docs), benchmark, **options)
    return to_result_rows(docs, annotated_df.filter(~col("contaminated")))


def _remove_matched_words() -> Column:
    words = regex_find_all(col("text"), f"[^{_SEPARATORS}]+[{_SEPARATORS}]*")
    leading_separators = regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    return concat_ws("", leading_separators, drop_positions(words, col("hit_words")))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark into shards no larger than ``shard_bytes`` plus one item."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    item_size = (
        octet_length(concat_ws("", "item_id", "text")).cast("long") + _ITEM_BYTES
    )
    n_shards = 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_shard_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_shard_size <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * max_shard_size / shard_bytes)


def _broadcast_index(items: DataFrame, window: int) -> Broadcast:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    return items.sparkSession.sparkContext.broadcast(
        vars(build_index(item_ids, texts, window))
    )


def _scan_with_index(index: Broadcast) -> Column:
    return batch_udf(
        lambda: partial(scan_texts, WindowIndex(**index.value)), _SCAN_RESULT_SCHEMA
    )(col("text"))


def _materialize_hits(
    working_df: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    index = _broadcast_index(items, window)
    matched_df = with_struct_fields(working_df, _scan_with_index(index)).filter(
        size("hit_words") > 0
    )
    hits = stored(matched_df.select("key", "hit_words", "item_ids"))
    index.destroy()
    return hits


def _merge_hits(scanned_df: DataFrame, shard_hits: DataFrame) -> DataFrame:
    array_cols = ("hit_words", "item_ids")
    hits_by_key = shard_hits.groupBy("key").agg(
        *(flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols)
    )
    return join_results(scanned_df, hits_by_key).withColumns(
        {
            name: array_union(name, coalesce(f"more_{name}", array()))
            for name in array_cols
        }
    )


@dataclass(frozen=True)
class WindowIndex:
    """Hash index of a benchmark's distinct windows, including the words needed to verify a match.

    ``words`` stores the items as indices into ``vocabulary``, and ``hashes`` is sorted. Window ``i`` has
    hash ``hashes[i]``, starts at ``starts[i]`` in ``words``, and occurs in the items in the posting list
    ``holders[holder_offsets[i] : holder_offsets[i + 1]]``. ``occupied`` is a prefilter on the leading hash
    bits that lets most windows skip the binary search.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    word_codes: np.ndarray
    words: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray
    occupied: np.ndarray


def build_index(item_ids: pa.Array, texts: pa.Array, window: int) -> WindowIndex:
    """Index the items' windows, reseeding the random word codes until there are no hash collisions."""
    words, offsets = tokenize_lowercase(texts, ALPHANUMERIC_WORD_BYTES)
    vocabulary, word_ids = dictionary_encode(words)
    word_counts = np.diff(offsets)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
    )
    starts = expand_ranges(offsets[:-1], window_counts).astype(np.int32)
    item_idx = np.repeat(np.arange(len(word_counts), dtype=np.int32), window_counts)
    lengths = np.minimum(word_counts, window).astype(np.int32)[item_idx]
    for seed in count():
        codes = np.random.default_rng(seed).integers(
            2**64, size=len(vocabulary) + 1, dtype=np.uint64
        )
        hashes = np.zeros(len(starts), np.uint64)
        for length, rolling_hashes in _window_hashes(codes[word_ids], lengths):
            hashes[lengths == length] = rolling_hashes[starts[lengths == length]]
        order = np.argsort(hashes)
        is_first = run_start_mask(hashes[order])
        dup_idx = order[~is_first]
        prev_idx = order[np.flatnonzero(~is_first) - 1]
        same_length = np.array_equal(lengths[dup_idx], lengths[prev_idx])
        if (
            same_length
            and _windows_equal(
                word_ids, starts[dup_idx], word_ids, starts[prev_idx], lengths[dup_idx]
            ).all()
        ):
            break
    unique_idx = order[is_first]
    occupied = np.zeros(
        1 << (_SLOTS_PER_WINDOW * (len(unique_idx) + 1) // 2).bit_length(), bool
    )
    occupied[_hash_to_slots(hashes, occupied)] = True
    posting_offsets = np.append(np.flatnonzero(is_first), len(order))
    return WindowIndex(
        item_ids=item_ids,
        vocabulary=vocabulary,
        word_codes=codes,
        words=word_ids,
        hashes=hashes[unique_idx],
        starts=starts[unique_idx],
        lengths=lengths[unique_idx],
        holders=item_idx[order],
        holder_offsets=posting_offsets,
        occupied=occupied,
    )


def scan_texts(index: WindowIndex, texts: pa.Array) -> pa.Array:
    """Return each text's word count, matched word positions and matching benchmark item IDs."""
    words, offsets = tokenize_lowercase(texts, ALPHANUMERIC_WORD_BYTES)
    word_ids = (
        pc.index_in(words, index.vocabulary).fill_null(len(index.vocabulary)).to_numpy()
    )
    positions, window_idx = _find_window_matches(index, word_ids, offsets)

    coverage_deltas = np.bincount(positions, minlength=len(word_ids) + 1)
    coverage_deltas -= np.bincount(
        positions + index.lengths[window_idx], minlength=len(word_ids) + 1
    )
    hit_positions = np.flatnonzero(np.cumsum(coverage_deltas))
    hit_words = (
        hit_positions - offsets[find_item_indices(offsets, hit_positions)]
    ).astype(np.int32)

    text_idx, window_idx = _distinct_pairs(
        find_item_indices(offsets, positions), window_idx
    )
    n_postings = index.holder_offsets[window_idx + 1] - index.holder_offsets[window_idx]
    postings = index.holders[
        expand_ranges(index.holder_offsets[window_idx], n_postings)
    ]
    text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, n_postings), postings)
    return struct_array(
        n_words=np.diff(offsets),
        hit_words=list_array(hit_words, np.searchsorted(hit_positions, offsets)),
        item_ids=list_array(
            index.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(len(offsets))),
        ),
    )


def _find_window_matches(
    index: WindowIndex, word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's start position in ``word_ids`` and window index. Hash matches are verified word by word."""
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for length, hashes in _window_hashes(index.word_codes[word_ids], index.lengths):
        positions = np.flatnonzero(
            index.occupied[_hash_to_slots(hashes, index.occupied)]
        )
        window_idx = np.minimum(
            np.searchsorted(index.hashes, hashes[positions]), len(index.hashes) - 1
        )
        is_hash_match = (index.hashes[window_idx] == hashes[positions]) & (
            index.lengths[window_idx] == length
        )
        candidates.append((positions[is_hash_match], window_idx[is_hash_match]))
    positions, window_idx = map(np.concatenate, zip(*candidates))
    lengths = index.lengths[window_idx]
    within_text = (
        positions + lengths <= offsets[find_item_indices(offsets, positions) + 1]
    )
    is_verified = within_text & _windows_equal(
        word_ids, positions, index.words, index.starts[window_idx], lengths
    )
    return positions[is_verified], window_idx[is_verified]


def _window_hashes(codes: np.ndarray, lengths: np.ndarray):
    """Yield ``(length, hashes)`` for each distinct window length, with one hash per start position."""
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for length, n_windows in enumerate(np.bincount(lengths)[1:], start=1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + codes[length - 1 :]
        if n_windows:
            yield length, hashes


def _hash_to_slots(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(occupied).bit_length())).view(np.int64)


def _windows_equal(
    left_words: np.ndarray,
    left_starts: np.ndarray,
    right_words: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for step in range(lengths.max(initial=0)):
        offset = np.minimum(step, lengths - 1)
        is_equal &= (
            left_words[left_starts + offset] == right_words[right_starts + offset]
        )
    return is_equal


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
