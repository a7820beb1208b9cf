"""SentencePiece BPE encoding and decoding, with merges vectorised across all words in a batch."""

import heapq
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    replace,
    when,
)

from brokerlake.llm.batches import (
    BATCH_BYTES,
    balanced_ranges,
    batch_udf,
    binary_array,
    dictionary_encode,
    expand_ranges,
    flat_view,
    list_array,
    lengths_to_offsets,
    struct_array,
    segment_sums,
)
from brokerlake.llm.frames import (
    to_result_rows,
    with_computed_columns,
    with_struct_fields,
    to_working_rows,
)
from brokerlake.llm.piece_model import NO_PIECE, SPACE_MARK, PieceTables, read_tables

_SPACE = ord(" ")
_MERGE_BATCH_BYTES = 128 * 1024
_LONG_WORD_THRESHOLD = 512
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_texts(
    docs: DataFrame, model_file: str, add_begin_end: bool = True
) -> DataFrame:
    """Add ``ids``, the token ids of each text, exactly matching the SentencePiece library's output.

    ``model_file`` is read on the driver. Null or empty text yields only the BOS and EOS ids.
    """
    ids = _apply_encoder(docs, model_file, add_begin_end, _encode, "array<int>")
    return to_result_rows(
        docs, with_computed_columns(to_working_rows(docs), ids=ids), "ids"
    )


def encode_and_decode(
    docs: DataFrame, model_file: str, add_begin_end: bool = True
) -> DataFrame:
    """Add ``packed_ids``, the ids of :func:`encode_texts` as little-endian 32-bit integers, and their ``decoded`` text.

    Training jobs read ids in this format. Running both steps in one UDF halves the number of Python workers.
    """
    result = _apply_encoder(
        docs,
        model_file,
        add_begin_end,
        _round_trip,
        "struct<packed_ids: binary, decoded: string>",
    )
    return to_result_rows(
        docs, with_struct_fields(to_working_rows(docs), result), "packed_ids", "decoded"
    )


def decode_ids(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's ``ids``.

    Null ids decode to an empty string, out-of-vocabulary ids decode as the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_tables = encoded_df.sparkSession.sparkContext.broadcast(
        vars(read_tables(model_file))
    )
    decode_udf = batch_udf(
        lambda: partial(_decode, PieceTables(**broadcast_tables.value)), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf(coalesce("ids", array())))


def _apply_encoder(
    docs: DataFrame,
    model_file: str,
    add_begin_end: bool,
    encode: Callable,
    return_type: str,
) -> Column:
    """Apply ``encode`` as a batch UDF after replacing ``SPACE_MARK`` with a space and adding any dummy prefix."""
    tables = read_tables(model_file)
    if add_begin_end and min(tables.begin_id, tables.end_id) < 0:
        raise ValueError(f"{model_file} has no begin and end ids.")
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(vars(tables))
    cleaned_text = replace(make_valid_utf8("text"), lit(SPACE_MARK), lit(" "))
    text = when(
        col("text") != "", concat(lit(" " * tables.adds_space), cleaned_text)
    ).otherwise("")
    return batch_udf(
        lambda: partial(encode, PieceTables(**broadcast_tables.value), add_begin_end),
        return_type,
    )(text)


def _round_trip(tables: PieceTables, add_begin_end: bool, texts: pa.Array) -> pa.Array:
    id_lists = _encode(tables, add_begin_end, texts)
    ids, offsets = flat_view(id_lists)
    packed = binary_array(ids.astype("<i4", copy=False), offsets * 4)
    return struct_array(
        packed_ids=packed.cast(pa.binary()), decoded=_decode(tables, id_lists)
    )


def _encode(tables: PieceTables, add_begin_end: bool, texts: pa.Array) -> pa.Array:
    """Split texts into words, keeping leading spaces, and encode each distinct word once per batch."""
    data, offsets = flat_view(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    id_chunks = [np.zeros(0, np.int32)]
    lengths = np.zeros(len(word_offsets) - 1, np.int64)
    for start, end in balanced_ranges(word_offsets, BATCH_BYTES):
        words, word_indices = dictionary_encode(
            binary_array(data, word_offsets[start : end + 1])
        )
        merge_batches = balanced_ranges(flat_view(words)[1], _MERGE_BATCH_BYTES)
        merged = [
            _merge_words(tables, *_words_to_symbols(tables, words[lo:hi]))
            for lo, hi in merge_batches
        ]
        word_ids, word_lengths = map(np.concatenate, zip(*merged))
        lengths[start:end] = word_lengths[word_indices]
        id_chunks.append(
            word_ids[
                expand_ranges(
                    lengths_to_offsets(word_lengths)[word_indices], lengths[start:end]
                )
            ]
        )
    ids = np.concatenate(id_chunks)
    id_offsets = lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)]
    if not add_begin_end:
        return list_array(ids, id_offsets)
    id_offsets += 2 * np.arange(len(id_offsets))
    output_ids = np.full(id_offsets[-1], NO_PIECE, np.int32)
    output_ids[id_offsets[:-1]], output_ids[id_offsets[1:] - 1] = (
        tables.begin_id,
        tables.end_id,
    )
    output_ids[output_ids == NO_PIECE] = ids
    return list_array(output_ids, id_offsets)


def _words_to_symbols(
    tables: PieceTables, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per character (per byte if out of vocabulary) and the symbol count of each word."""
    data, offsets = flat_view(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_char_start = data & 0xC0 != 0x80
    ids = tables.character_ids.take(code_points, mode="clip")[
        np.cumsum(is_char_start) - 1
    ]
    is_unknown = ids == NO_PIECE
    ids[is_unknown] = tables.byte_ids[data[is_unknown]]
    is_symbol = is_char_start | is_unknown
    return ids[is_symbol], segment_sums(is_symbol, offsets)


def _merge_words(
    tables: PieceTables, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to the words concatenated in ``symbols``; return the piece ids and their count per word.

    Each pass scans a whole word to apply a single merge, so long words (e.g. Chinese or base64) are first
    split between characters that are never adjacent in a piece. Segments that are still long, such as a
    thousand spaces, get the same merges using a priority queue.
    """
    word_offsets = offsets = lengths_to_offsets(lengths)
    if lengths.max() > _LONG_WORD_THRESHOLD:
        offsets = np.union1d(
            offsets, np.flatnonzero(~tables.can_touch(symbols[:-1], symbols[1:])) + 1
        )
    lengths = np.diff(offsets)
    merged = np.empty_like(symbols)
    is_long = lengths > _LONG_WORD_THRESHOLD
    in_short_word = np.repeat(~is_long, lengths)
    merged[in_short_word] = _merge_in_passes(
        tables, symbols[in_short_word], lengths[~is_long]
    )
    for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
        merged[start:end] = _merge_from_queue(tables, symbols[start:end].tolist())
    is_piece = merged != NO_PIECE
    return merged[is_piece], segment_sums(is_piece, word_offsets)


def _merge_in_passes(
    tables: PieceTables, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an array with each merged piece at the position of its first symbol and ``NO_PIECE`` elsewhere.

    Each pass merges the leftmost best-ranked pair in every word, then drops the right symbol of each
    merged pair and any word with no mergeable pair. Passes repeat until no words remain.
    """
    merged = np.full(len(symbols), NO_PIECE, np.int32)
    source_pos = np.arange(len(symbols))
    pairs = tables.merged(symbols, np.roll(symbols, -1))
    pairs[np.cumsum(lengths) - 1] = NO_PIECE
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        priority_keys = tables.ranks[pairs] << 32 | np.arange(len(pairs))
        best_pos = np.minimum.reduceat(priority_keys, offsets[:-1]) & 0xFFFFFFFF
        can_merge = pairs[best_pos] != NO_PIECE
        is_active = np.repeat(can_merge, lengths)
        merged[source_pos[~is_active]] = symbols[~is_active]

        pos = best_pos[can_merge]
        symbols[pos], pairs[pos], is_active[pos + 1] = pairs[pos], NO_PIECE, False
        pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
        pos_with_prev = pos[pos > offsets[:-1][can_merge]]
        pairs[pos_with_next] = tables.merged(
            symbols[pos_with_next], symbols[pos_with_next + 2]
        )
        pairs[pos_with_prev - 1] = tables.merged(
            symbols[pos_with_prev - 1], symbols[pos_with_prev]
        )

        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        pairs = pairs[active]
        source_pos = source_pos[active]
        lengths = lengths[can_merge] - 1
    return merged


def _merge_from_queue(tables: PieceTables, symbols: list[int]) -> list[int]:
    """Merge one long word using a priority queue. The result matches :func:`_merge_in_passes`."""
    n_symbols = len(symbols)
    symbols = [*symbols, NO_PIECE]
    prev_pos = list(range(-1, n_symbols))
    next_pos = list(range(1, n_symbols + 2))
    queue, merge_cache = [], {}

    def enqueue_pair(pos: int) -> None:
        pair = symbols[pos], symbols[next_pos[pos]]
        if pair not in merge_cache:
            piece = int(tables.merged(*pair))
            merge_cache[pair] = int(tables.ranks[piece]), piece
        rank, piece = merge_cache[pair]
        if piece != NO_PIECE:
            heapq.heappush(queue, rank << 32 | pos)

    for pos in range(n_symbols - 1):
        enqueue_pair(pos)
    while queue:
        queued_rank, pos = divmod(heapq.heappop(queue), 1 << 32)
        right = next_pos[pos]
        rank, piece = merge_cache.get((symbols[pos], symbols[right]), (None, NO_PIECE))
        if rank == queued_rank:
            symbols[pos], symbols[right] = piece, NO_PIECE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            enqueue_pair(pos)
            if pos:
                enqueue_pair(prev_pos[pos])
    return symbols[:n_symbols]


def _decode(tables: PieceTables, id_lists: pa.Array) -> pa.Array:
    """Concatenate the pieces' bytes into text, stripping the dummy prefix space added during encoding."""
    ids, offsets = flat_view(id_lists)
    ids = np.where(
        (ids >= 0) & (ids < len(tables.opens_word)), ids, tables.unknown_id
    ).astype(np.intp)
    starts = tables.surface_offsets[ids]
    lengths = np.diff(tables.surface_offsets)[ids]
    if tables.adds_space:
        non_empty_pos = np.append(np.flatnonzero(lengths), len(ids))
        first_pos = non_empty_pos[np.searchsorted(non_empty_pos, offsets[:-1])]
        first_pos = first_pos[first_pos < offsets[1:]]
        first_pos = first_pos[tables.opens_word[ids[first_pos]]]
        starts[first_pos] += 1
        lengths[first_pos] -= 1
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    for lo, hi in balanced_ranges(byte_offsets, BATCH_BYTES):
        data[byte_offsets[lo] : byte_offsets[hi]] = tables.surfaces[
            expand_ranges(starts[lo:hi], lengths[lo:hi])
        ]
    texts = binary_array(data, byte_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
            pa.string(),
        )
