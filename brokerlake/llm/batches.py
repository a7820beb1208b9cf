"""Utilities for processing Arrow batches as flat NumPy arrays.

A batch of texts or lists is represented as a single values array plus *offsets*: item ``i`` is
``values[offsets[i] : offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 2 * 1024**2

BatchFunction = Callable[[pa.Array], pa.Array]

# Lookup tables marking which UTF-8 bytes belong to a word, for the two word patterns in ``expressions``.
SPACED_WORD_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_WORD_BYTES = bytes(
    bytes([byte]).isalnum() or byte > 0x7F for byte in range(256)
)


def batch_udf(
    func_factory: Callable[[], BatchFunction], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a single non-null string, binary or array column.

    ``func_factory`` is called once per task. The function it returns is applied to slices of roughly
    equal byte size, so its memory usage does not depend on the number of long rows in a batch.
    """
    batch_func = None

    @arrow_udf(return_type)
    def apply_in_slices(batch: pa.Array) -> pa.Array:
        nonlocal batch_func
        batch_func = batch_func or func_factory()
        values, offsets = flat_view(batch)
        ranges = balanced_ranges(offsets, BATCH_BYTES // values.itemsize)
        return pa.concat_arrays([batch_func(batch[start:end]) for start, end in ranges])

    return apply_in_slices


def flat_view(items: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values (text bytes or list elements) and their zero-based offsets."""
    if pa.types.is_list(items.type) or pa.types.is_large_list(items.type):
        offsets = items.offsets.to_numpy().astype(np.int64)
        return items.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    items = items.cast(pa.large_binary())
    _, offset_buffer, data_buffer = items.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, items.offset + len(items) + 1)[
        items.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item's values using a 64-bit accumulator."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def balanced_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` item ranges of at most ``max_size`` values. Oversized items get their own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(find_item_indices(offsets, offsets[start] + max_size)))
        yield start, end
        start = end


def tokenize_lowercase(
    texts: pa.Array, word_bytes: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, lowercasing only A-Z. Return a flat array of words and per-text offsets into it."""
    data, offsets = flat_view(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = binary_array(
        data[is_word_byte].tobytes().lower(), lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, offsets)


def dictionary_encode(items: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each item's index into it."""
    encoded = items.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the integer column ``key``."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
    yield from pending
