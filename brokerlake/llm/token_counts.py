"""Count the tokens in each text without storing the tokens."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, octet_length, when

from brokerlake.llm.batches import (
    BATCH_BYTES,
    balanced_ranges,
    batch_udf,
    binary_array,
    dictionary_encode,
    flat_view,
    segment_sums,
)
from brokerlake.llm.frames import to_result_rows, with_computed_columns, to_working_rows
from brokerlake.llm.piece_model import encodes_word_by_word, read_model

_ENCODE_BATCH_BYTES = 64 * 1024
_MAX_CACHED_SEGMENTS = 400_000
_MAX_CACHED_SEGMENT_LENGTH = 32

# Lead bytes of the two- and three-byte UTF-8 sequences that include whitespace and U+2581.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, each text's length in bytes and in tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece ``.model``, and is read on the
    driver. No special tokens are added, and nothing is truncated or padded. Special-token strings
    inside a text are counted as the tokenizer library counts them. A null or empty text has no tokens.

    Texts are split at guaranteed token boundaries, so long texts need little memory and a repeated
    segment is encoded once. If a tokenizer has no known safe split points, texts are encoded whole.
    """
    load = _load_piece_model if tokenizer_file.endswith(".model") else _load_json
    tokenizer = load(tokenizer_file)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(vars(tokenizer))
    count_udf = batch_udf(
        lambda: _TokenCounter(_Tokenizer(**broadcast_tokenizer.value)).count, "long"
    )
    text = when(
        col("text") != "", concat(lit(tokenizer.prefix), make_valid_utf8("text"))
    )
    rows = with_computed_columns(
        to_working_rows(docs), n_bytes=octet_length("text").cast("long")
    )
    return to_result_rows(
        docs,
        with_computed_columns(rows, n_tokens=count_udf(text.otherwise(""))),
        "n_bytes",
        "n_tokens",
    )


@dataclass(frozen=True)
class _Tokenizer:
    """A serialized tokenizer, its text prefix, and the bytes before which a text can safely be split."""

    definition: str | bytes
    prefix: str = ""
    cut_before: bytes = b""

    def open(self) -> Callable[[list[str]], list]:
        """Return a batch encoding function, single-threaded because each task has one core."""
        if isinstance(self.definition, bytes):
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda texts: processor.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )


def _load_json(path: str) -> _Tokenizer:
    definition = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    splits_before_spaces = (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", ())
        )
    )
    return _Tokenizer(
        json.dumps(definition), cut_before=b" \n" if splits_before_spaces else b""
    )


def _load_piece_model(path: str) -> _Tokenizer:
    model = read_model(path)
    if not encodes_word_by_word(model):
        return _Tokenizer(model.SerializeToString())
    prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
    model.normalizer_spec.add_dummy_prefix = False
    return _Tokenizer(model.SerializeToString(), prefix, b" ")


def find_safe_split_offsets(
    data: np.ndarray, offsets: np.ndarray, delimiters: bytes
) -> np.ndarray:
    """Return segment offsets: the text boundaries, plus each delimiter byte that follows a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    for byte in delimiters:
        positions = np.flatnonzero(data[3:] == byte) + 3
        is_boundary[positions] = (
            (data[positions - 1] > ord(" "))
            & (data[positions - 2] != _TWO_BYTE_SPACE_LEAD)
            & ~np.isin(data[positions - 3], _THREE_BYTE_SPACE_LEADS)
        )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class _TokenCounter:
    """Per-task token counter with a bounded cache of token counts for short segments."""

    def __init__(self, tokenizer: _Tokenizer):
        self._encode = tokenizer.open()
        self._cut_before = tokenizer.cut_before
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_view(texts)
        split_offsets = find_safe_split_offsets(data, offsets, self._cut_before)
        token_counts = np.zeros(len(split_offsets) - 1, np.int64)
        for start, end in balanced_ranges(split_offsets, BATCH_BYTES):
            segments, indices = dictionary_encode(
                binary_array(data, split_offsets[start : end + 1])
            )
            batch_ranges = balanced_ranges(flat_view(segments)[1], _ENCODE_BATCH_BYTES)
            token_counts[start:end] = np.concatenate(
                [self._lengths(segments[a:b]) for a, b in batch_ranges]
            )[indices]
        return pa.array(
            segment_sums(token_counts, np.searchsorted(split_offsets, offsets))
        )

    def _lengths(self, batch: pa.Array) -> np.ndarray:
        segments = batch.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        token_counts = np.array([self._known.get(segment, -1) for segment in segments])
        cache_misses = segments[token_counts < 0].tolist()
        new_counts = (
            [len(encoding) for encoding in self._encode(cache_misses)]
            if cache_misses
            else []
        )
        token_counts[token_counts < 0] = new_counts
        if len(self._known) < _MAX_CACHED_SEGMENTS:
            self._known.update(
                entry
                for entry in zip(cache_misses, new_counts)
                if len(entry[0]) <= _MAX_CACHED_SEGMENT_LENGTH
            )
        return token_counts
