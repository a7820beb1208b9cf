"""Split texts into overlapping segments so that identical windows get the same key.

A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings (Roberts
et al., 2004). It depends only on the window's bytes, and adjacent windows usually share it. A
*segment* is a run of consecutive windows with the same anchor.
"""

import numpy as np
import pyarrow as pa

from brokerlake.llm.batches import (
    expand_ranges,
    flat_view,
    list_array,
    find_item_indices,
    run_start_mask,
    struct_array,
)

SEGMENTS_SCHEMA = (
    "array<struct<offset: long, length: long, anchor: long, recurs: boolean>>"
)

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_SEGMENT_WINDOWS = 1024
_BASE = 0x9E3779B97F4A7C15


class Segmenter:
    """Splits batches of byte strings into segments using fixed window and anchor lengths."""

    def __init__(self, window: int, anchor_length: int):
        self._window = window
        self._anchor_length = anchor_length
        block_size = _BLOCK_WINDOWS + window
        if block_size > _POSITION_MASK:
            raise ValueError(f"A window of {window} bytes is too long.")
        self._powers = np.cumprod(np.full(block_size, _BASE, np.uint64)) * np.uint64(
            _BASE
        )
        self._inverse_powers = np.cumprod(
            np.full(block_size, pow(_BASE, -1, 2**64), np.uint64)
        )
        self._places = np.arange(block_size, dtype=np.uint64)

    def cut(self, texts: pa.Array) -> pa.Array:
        """Return the segments of each text. Every window belongs to exactly one segment.

        ``recurs`` is true if the segment's anchor occurs at multiple positions, a necessary condition for
        it to contain duplicate windows. Periodic text is split further to bound the segment length.
        """
        data, offsets = flat_view(texts)
        run_offsets, anchors, recurs = self._stretches(data)
        text_idx = np.flatnonzero(np.diff(offsets) >= self._window)
        last_window_starts = offsets[1:] - self._window
        first_run = find_item_indices(run_offsets, offsets[text_idx])
        n_runs = (
            find_item_indices(run_offsets, last_window_starts[text_idx]) - first_run + 1
        )
        run_idx, text_idx = expand_ranges(first_run, n_runs), np.repeat(
            text_idx, n_runs
        )
        starts = np.maximum(run_offsets[run_idx], offsets[text_idx])
        ends = np.minimum(run_offsets[run_idx + 1], last_window_starts[text_idx] + 1)

        n_segments = -((starts - ends) // _SEGMENT_WINDOWS)
        run_idx, text_idx, starts, ends = (
            np.repeat(values, n_segments)
            for values in (run_idx, text_idx, starts, ends)
        )
        starts += (
            expand_ranges(np.zeros_like(n_segments), n_segments) * _SEGMENT_WINDOWS
        )
        segments = struct_array(
            offset=starts - offsets[text_idx],
            length=np.minimum(ends - starts, _SEGMENT_WINDOWS) + self._window - 1,
            anchor=anchors[run_idx].view(np.int64),
            recurs=recurs[run_idx],
        )
        return list_array(segments, np.searchsorted(text_idx, np.arange(len(offsets))))

    def _stretches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return offsets, anchors and recurrence flags for runs of same-anchor windows across all texts.

        Data is processed in blocks that fit in the CPU cache. Blocks overlap by one window so that
        a change in anchor position at a block boundary is detected.
        """
        n_windows = len(data) - self._window + 1
        if n_windows <= 0:
            return np.zeros(1, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
        block_runs = [
            self._block_stretches(data, block_start)
            for block_start in range(0, n_windows, _BLOCK_WINDOWS)
        ]
        starts, anchors, recurs = map(np.concatenate, zip(*block_runs))
        run_starts = np.flatnonzero(run_start_mask(anchors))
        return (
            np.append(starts[run_starts], n_windows),
            anchors[run_starts],
            np.logical_or.reduceat(recurs, run_starts),
        )

    def _block_stretches(
        self, data: np.ndarray, block_start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block = data[block_start : block_start + len(self._places)]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[self._anchor_length :] - prefix_sums[: -self._anchor_length]
        )
        hashes *= self._inverse_powers[: len(hashes)]

        minimizers = hashes & ~_POSITION_MASK | self._places[: len(hashes)]
        span = 1
        n_candidates = self._window - self._anchor_length + 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span += step

        change_points = np.flatnonzero(run_start_mask(minimizers))
        anchors = hashes[(minimizers[change_points] & _POSITION_MASK).view(np.int64)]
        run_starts = np.flatnonzero(run_start_mask(anchors))
        return (
            block_start + change_points[run_starts],
            anchors[run_starts],
            np.diff(run_starts, append=len(change_points)) > 1,
        )
