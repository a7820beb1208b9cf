"""Find maximal repeats in a batch of byte strings using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from brokerlake.llm.batches import expand_ranges, lengths_to_offsets, run_start_mask


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """A suffix array with its longest common prefix (LCP) array and preceding symbols.

    For each sorted suffix, ``places`` holds its start position, ``common`` its LCP length with the
    previous suffix, and ``preceding`` the symbol to its left.
    """

    places: np.ndarray
    common: np.ndarray
    preceding: np.ndarray


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> EnhancedSuffixArray:
    """Sort all suffixes of at least ``min_length`` bytes using prefix doubling.

    Each string ends in a unique sentinel, so no common prefix crosses a string boundary, and the start
    of each string has a unique preceding symbol.
    """
    string_ids = np.arange(len(offsets) - 1)
    symbols = np.insert(data.astype(np.int32), offsets[1:], 256 + string_ids)
    ranks = [symbols]
    while True:
        width = 1 << (len(ranks) - 1)
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-width] |= ranks[-1][width:]
        order = np.argsort(keys)
        is_new_rank = run_start_mask(keys[order])
        if is_new_rank.all():
            break
        ranks.append(np.empty_like(symbols))
        ranks[-1][order] = np.cumsum(is_new_rank, dtype=np.int32)

    suffix_counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    positions = np.full(len(symbols), -1)
    positions[expand_ranges(offsets[:-1] + string_ids, suffix_counts)] = expand_ranges(
        offsets[:-1], suffix_counts
    )
    order = order[positions[order] >= 0]
    lcp = np.zeros(len(order), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (rank[order[1:] + lcp[1:]] == rank[order[:-1] + lcp[1:]]) * (
            1 << level
        )
    return EnhancedSuffixArray(positions[order], lcp, symbols[order - 1])


def find_maximal_repeats(
    index: EnhancedSuffixArray, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the length and all positions of each maximal repeat of at least ``min_length`` bytes.

    Traverses the LCP interval tree bottom-up with a stack. An interval is right-maximal by construction,
    and left-maximal if the symbols preceding its suffixes are not all equal. Subtrees in which they are
    all equal are skipped.
    """
    cumulative_runs = lengths_to_offsets(run_start_mask(index.preceding))

    def is_left_diverse(start, end):
        return cumulative_runs[end] > cumulative_runs[start + 1]

    bounds = np.append(np.flatnonzero(index.common < min_length), len(index.common))
    subtrees = np.column_stack([bounds[:-1], bounds[1:]])[
        is_left_diverse(bounds[:-1], bounds[1:])
    ]
    for root_start, root_end in subtrees.tolist():
        open_intervals = []
        for end, lcp in enumerate(
            [*index.common[root_start + 1 : root_end].tolist(), 0], root_start + 1
        ):
            start = end - 1
            while open_intervals and open_intervals[-1][0] > lcp:
                length, start = open_intervals.pop()
                if is_left_diverse(start, end):
                    yield length, index.places[start:end]
            if not open_intervals or open_intervals[-1][0] < lcp:
                open_intervals.append((lcp, start))
