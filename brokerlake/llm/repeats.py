"""Find and remove every long byte string that occurs more than once in a corpus.

The corpus's suffix array is built in shards. Suffixes that share their first ``min_length`` bytes have
the same anchor, so the segments of one anchor contain all occurrences of their repeats. Bytes are shuffled
only for segments with a non-unique anchor, and segments are deduplicated before building a suffix array.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from brokerlake.llm.anchors import SEGMENTS_SCHEMA, Segmenter
from brokerlake.llm.batches import (
    balanced_ranges,
    batch_udf,
    flat_view,
    find_item_indices,
    run_start_mask,
    rebatch_by_key,
)
from brokerlake.llm.expressions import (
    SPACED_WORD_PATTERN,
    map_gaps,
    let,
    regex_find_all,
    merge_spans,
    total,
    hash128,
)
from brokerlake.llm.frames import (
    join_results,
    to_result_rows,
    stored,
    materialize_step,
    with_computed_columns,
    to_working_rows,
)
from brokerlake.llm.suffix_array import build_suffix_array, find_maximal_repeats
from brokerlake.operators.joins import broadcast_if_small, join_dimension

ANCHOR_BYTES = 1024**2

_SHARD_BYTES = 64 * 1024
_RANGES_SCHEMA = "segment struct<high: long, low: long>, offset long, size long"

# Each word is encoded as a 35-bit hash in five bytes. Only the first byte has its top bit set.
_CODE_BYTES = 5
_CODE_HASH_MASK = 0x7F7F7F7F7F
_CODE_MARKER_BIT = 0x8000000000

_Repeats = Iterator[tuple[int, np.ndarray]]
_ReportFunction = Callable[[pa.RecordBatch, _Repeats], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for a repeat search.

    ``report`` converts a shard's repeats to rows of ``schema``; ``condense`` may merge a text's matches.
    """

    min_length: int
    anchor_bytes: int
    report: _ReportFunction
    schema: str
    condense: Callable[[DataFrame], DataFrame]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    anchor_bytes: int = ANCHOR_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicate substring of at least ``min_length`` bytes.

    All occurrences are removed, including the first. They may overlap or lie in the same text, but
    never span two texts. Duplicate rows count as repeats of each other. Adds these columns:

    - ``n_bytes`` and ``n_removed``, both 0 for a null or empty text;
    - ``spans``: the maximal removed ranges, each a ``start`` and an exclusive ``end`` in bytes;
    - ``kept``: the remaining bytes; and ``kept_text``: those bytes decoded, with U+FFFD for split characters.

    A copied passage of many short words can stay below ``min_length``. If ``passage_words`` is set, a second
    search finds repeated sequences of that many words, regardless of byte length and whitespace between
    words. It compares words by hash and removes nothing. It adds ``passages``, the maximal ranges of repeated
    words as a ``start`` and an exclusive ``end`` in words, and ``n_repeated_words``, their total length.

    ``anchor_bytes`` limits the distinct text that a task must hold in memory. It never changes the result.
    """
    rows = to_working_rows(docs)
    spans = _find_covered_spans(
        _to_binary_texts(rows), min_length, anchor_bytes, _report_covered_ranges
    )
    annotated = rows.join(broadcast_if_small(spans), "key", "left")
    passage_columns = {}
    if passage_words:
        annotated = annotated.join(
            broadcast_if_small(
                _find_repeated_passages(rows, passage_words, anchor_bytes)
            ),
            "key",
            "left",
        )
        passages = coalesce("passages", array())
        passage_columns = {
            "n_repeated_words": _total_length(passages),
            "passages": passages,
        }
    remaining_text = let(col("text").cast("binary"), _remove_spans)
    return to_result_rows(
        docs,
        with_computed_columns(annotated, spans=coalesce("runs", array())),
        n_bytes=octet_length("text").cast("long"),
        n_removed=_total_length(col("spans")),
        spans=col("spans"),
        kept=remaining_text.cast("binary"),
        kept_text=make_valid_utf8(remaining_text),
        **passage_columns,
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Return every occurrence of each repeat: ``group_id``, ``length``, ``doc_id`` and ``start``, in bytes.

    Each shard finds repeats that are maximal within its segments. Overlapping repeats with the same
    occurrences are merged into one group, so a long passage is listed once at its full length. It can
    only be split where it contains a passage shared by more texts, appearing as the parts around it.
    Together the occurrences cover exactly what :func:`remove_repeats` removes. Identical rows are
    listed once.
    """
    config = _SearchConfig(
        min_length,
        anchor_bytes,
        _report_occurrences,
        f"{_RANGES_SCHEMA}, piece binary",
        lambda df: df,
    )
    occurrences = materialize_step(
        _to_binary_texts(to_working_rows(docs)),
        lambda texts: _find_repeats(texts, config).distinct(),
    )
    first_occurrences = occurrences.groupBy("piece").agg(
        F.min(struct("key", "start", "end")).alias("origin")
    )
    relative_position_hash = xxhash64("key", col("start") - col("origin.start"))
    pieces = (
        join_dimension(occurrences, first_occurrences, "piece", "inner")
        .groupBy("piece", "origin")
        .agg(bit_xor(relative_position_hash).alias("layout"))
    )
    position_window = Window.partitionBy("layout", "origin.key").orderBy("origin")
    max_previous_end = F.max("origin.end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    groups = (
        pieces.withColumn("opens", col("origin.start") > max_previous_end)
        .withColumn("chain", count_if("opens").over(position_window))
        .groupBy("layout", "origin.key", "chain")
        .agg(
            min_by("piece", "origin").alias("piece"),
            (F.max("origin.end") - F.min("origin.start")).alias("length"),
        )
    )
    return occurrences.join(groups.select("piece", "length"), "piece").select(
        lower(F.hex("piece")).alias("group_id"), "length", "key.doc_id", "start"
    )


def _remove_spans(body: Column) -> Column:
    def slice_body(position: Column, length: Column) -> Column:
        return substring(body, position, length).cast("string")

    return array_join(map_gaps(col("spans"), F.length(body), slice_body), "")


def _total_length(spans: Column) -> Column:
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def _find_covered_spans(
    texts: DataFrame, min_length: int, anchor_bytes: int, report: _ReportFunction
) -> DataFrame:
    config = _SearchConfig(
        min_length,
        anchor_bytes,
        report,
        _RANGES_SCHEMA,
        lambda df: _merge_spans_by_key(df).select("key", inline("runs")),
    )
    return materialize_step(
        texts, lambda df: _merge_spans_by_key(_find_repeats(df, config))
    )


def _find_repeated_passages(
    rows: DataFrame, min_words: int, anchor_bytes: int
) -> DataFrame:
    """Find repeated word sequences, using fixed-width word codes so that byte offsets map to word offsets."""

    def encode_word(word: Column) -> Column:
        return F.hex(
            xxhash64(word).bitwiseAND(_CODE_HASH_MASK).bitwiseOR(_CODE_MARKER_BIT)
        )

    def to_word_span(span: Column) -> Column:
        return struct(
            *(
                (span[field] / _CODE_BYTES).cast("long").alias(field)
                for field in ("start", "end")
            )
        )

    codes = unhex(
        array_join(
            transform(regex_find_all(col("text"), SPACED_WORD_PATTERN), encode_word), ""
        )
    )
    texts = stored(_to_binary_texts(rows.withColumn("text", codes)))
    min_length = min_words * _CODE_BYTES
    spans = _find_covered_spans(
        texts,
        min_length,
        anchor_bytes,
        partial(_report_code_aligned_ranges, min_length),
    )
    return spans.select("key", transform("runs", to_word_span).alias("passages"))


def _merge_spans_by_key(matches: DataFrame) -> DataFrame:
    ranges = matches.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    return ranges.select("key", merge_spans(col("ranges")).alias("runs"))


def _to_binary_texts(rows: DataFrame) -> DataFrame:
    return rows.select(
        "key",
        col("text").cast("binary").alias("body"),
        lit(1).cast("long").alias("copies"),
    )


def _find_repeats(texts: DataFrame, config: _SearchConfig, depth: int = 0) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each match. An input row represents ``copies`` identical texts.

    Near duplicates, or a passage in very many contexts, can skew an anchor with more distinct segments than a
    task should hold. Those segments are searched recursively as separate texts with longer anchors, which
    distinguish the variants. Recursion ends when the anchor spans the window, as no variants remain.
    """
    window_size = config.min_length
    anchor_length = (
        window_size // 4 + 1,
        window_size - window_size // 12,
        window_size,
    )[depth]
    segments = _extract_candidate_segments(texts, window_size, anchor_length)
    anchor_sizes = (
        segments.select("anchor", "segment", "length")
        .distinct()
        .groupBy("anchor")
        .sum("length")
    )
    is_skewed = (col("sum(length)") > config.anchor_bytes) & (
        anchor_length < window_size
    )
    skewed_anchors = stored(anchor_sizes.filter(is_skewed).select("anchor"))
    if skewed_anchors.isEmpty():
        matches = _scan_segments(_deduplicate_segments(segments), config)
    else:
        skewed_anchors = broadcast_if_small(skewed_anchors)
        variants = stored(
            _deduplicate_segments(segments.join(skewed_anchors, "anchor", "left_semi"))
        )
        variant_matches = _find_repeats(
            variants.select(hash128(col("body")).alias("key"), "body", "copies"),
            config,
            depth + 1,
        )
        variant_ranges = (
            config.condense(variant_matches)
            .withColumn("size", col("end") - col("start"))
            .drop("end")
        )
        matches = _scan_segments(
            _deduplicate_segments(segments.join(skewed_anchors, "anchor", "left_anti")),
            config,
        ).unionByName(
            variant_ranges.withColumnsRenamed({"key": "segment", "start": "offset"})
        )
    start = col("start") + col("offset")
    text_matches = segments.select("segment", "key", "start").join(matches, "segment")
    return text_matches.withColumns({"start": start, "end": start + col("size")}).drop(
        "segment", "offset", "size"
    )


def _extract_candidate_segments(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Count the anchors of all segments, then fetch the bytes of those whose anchor is not unique."""
    segment_udf = batch_udf(
        lambda: Segmenter(min_length, anchor_length).cut, SEGMENTS_SCHEMA
    )
    segments = stored(texts.select("key", "copies", inline(segment_udf(col("body")))))
    anchors = segments.groupBy("anchor").agg(
        ((F.sum("copies") > 1) | bool_or("recurs")).alias("repeated")
    )
    candidates = (
        join_dimension(
            segments, anchors.filter("repeated").select("anchor"), "anchor", "left_semi"
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("offset", "length", "anchor"))).alias(
                "wanted"
            )
        )
    )

    def extract_segments(body: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            offset = segment["offset"].cast("int")
            length = segment["length"].cast("int")
            return struct(
                offset.alias("start"),
                length.alias("length"),
                segment["anchor"].alias("anchor"),
                substring(body, offset + 1, length).alias("body"),
            )

        return transform("wanted", with_bytes)

    extracted = join_results(texts, candidates, how="inner").select(
        "key", "copies", inline(let(col("body"), extract_segments))
    )
    return stored(extracted.withColumn("segment", hash128(col("body"))))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("anchor", "body").agg(F.sum("copies").alias("copies"))


def _scan_segments(distinct_segments: DataFrame, config: _SearchConfig) -> DataFrame:
    """Partition the distinct segments by anchor and report the repeats among them."""
    partitioned = distinct_segments.repartition("anchor").sortWithinPartitions("anchor")
    scan = partial(_scan_shards, config.min_length, config.report)
    return partitioned.withColumn("segment", hash128(col("body"))).mapInArrow(
        scan, config.schema
    )


def _scan_shards(
    min_length: int, report: _ReportFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor"):
        bounds = np.append(
            np.flatnonzero(run_start_mask(batch["anchor"].to_numpy())), batch.num_rows
        )
        for start, end in balanced_ranges(
            flat_view(batch["body"])[1][bounds], _SHARD_BYTES
        ):
            shard = batch[bounds[start] : bounds[end]]
            yield from report(shard, _find_shard_repeats(shard, min_length))


def _find_shard_repeats(shard: pa.RecordBatch, min_length: int) -> _Repeats:
    """Yield the length and byte positions of each repeat in a shard.

    A segment with multiple copies is itself a repeat. If no other segment shares its anchor, it makes
    up its entire subtree and needs no suffix sorting.
    """
    offsets = flat_view(shard["body"])[1]
    is_duplicate = shard["copies"].to_numpy() > 1
    for row in np.flatnonzero(is_duplicate):
        yield int(offsets[row + 1] - offsets[row]), offsets[row : row + 1]
    is_anchor_start = run_start_mask(shard["anchor"].to_numpy())
    rows = np.flatnonzero(
        ~(is_duplicate & is_anchor_start & np.roll(is_anchor_start, -1))
    )
    if len(rows):
        data, local_offsets = flat_view(shard["body"].take(rows))
        shifts = np.repeat(offsets[rows] - local_offsets[:-1], np.diff(local_offsets))
        for length, positions in find_maximal_repeats(
            build_suffix_array(data, local_offsets, min_length), min_length
        ):
            yield length, positions + shifts[positions]


def _report_covered_ranges(
    shard: pa.RecordBatch, repeats: _Repeats
) -> Iterator[pa.RecordBatch]:
    """Yield the union of the byte ranges covered by repeats within each segment."""
    data, offsets = flat_view(shard["body"])
    max_lengths = np.zeros(len(data), np.int64)
    for length, positions in repeats:
        max_lengths[positions] = np.maximum(max_lengths[positions], length)
    starts = np.flatnonzero(max_lengths)
    if len(starts):
        ends = np.maximum.accumulate(starts + max_lengths[starts])
        is_range_start = np.append(True, starts[1:] >= ends[:-1])
        yield _build_ranges_batch(
            shard, offsets, starts[is_range_start], ends[np.roll(is_range_start, -1)]
        )


def _report_code_aligned_ranges(
    min_length: int, shard: pa.RecordBatch, repeats: _Repeats
) -> Iterator[pa.RecordBatch]:
    """Report the covered ranges after trimming partial word codes from both ends of each repeat."""
    data = flat_view(shard["body"])[0]

    def align_repeats() -> _Repeats:
        for length, positions in repeats:
            leading_bytes = int(
                data[positions[0] : positions[0] + _CODE_BYTES].argmax()
            )
            if (
                aligned_length := (length - leading_bytes) // _CODE_BYTES * _CODE_BYTES
            ) >= min_length:
                yield aligned_length, positions + leading_bytes

    return _report_covered_ranges(shard, align_repeats())


def _report_occurrences(
    shard: pa.RecordBatch, repeats: _Repeats
) -> Iterator[pa.RecordBatch]:
    """Yield every occurrence of each repeat, keyed by a hash of the repeated bytes."""
    data, offsets = flat_view(shard["body"])
    for length, positions in repeats:
        digest = xxhash.xxh3_128_digest(data[positions[0] : positions[0] + length])
        yield _build_ranges_batch(
            shard, offsets, positions, positions + length
        ).append_column("piece", pa.repeat(digest, len(positions)))


def _build_ranges_batch(
    shard: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    rows = find_item_indices(offsets, starts)
    return pa.record_batch(
        {
            "segment": shard["segment"].take(rows),
            "offset": starts - offsets[rows],
            "size": ends - starts,
        }
    )
