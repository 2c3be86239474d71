"""Depth-limited suffix sorting, and selection of the anchors (minimizers) used to partition suffixes across tasks."""

import numpy as np

from tillbook.llm.arrays import SpanHasher, is_run_start, concat_ranges, run_starts

DIGIT_BYTES = 8

_POSITION_BITS = 20
# Number of suffixes processed at a time when selecting anchors. Also caps the length of a run.
_BLOCK_SIZE = 1 << 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes using a most-significant-digit radix sort.

    Returns the sort order, as indices into ``starts``, and a mask of the sorted positions that start a new group.
    Suffixes in a group share all ``depth`` bytes. Each pass reads the next eight bytes of the suffixes that are still
    tied and reorders only the groups in which those bytes differ. Singleton groups are skipped in later passes.
    """
    padded = np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)])
    digit_view = np.ndarray(len(data), np.uint64, padded, strides=(1,))
    order = np.arange(len(starts))
    is_group_start = order == 0
    positions = order.copy()
    cursors = starts.copy()
    is_boundary = is_group_start.copy()
    for byte_offset in range(0, depth, DIGIT_BYTES):
        digits = digit_view[byte_offset:][cursors]
        if depth - byte_offset < DIGIT_BYTES:
            digits &= np.frombuffer(
                (b"\xff" * (depth - byte_offset)).ljust(DIGIT_BYTES, b"\0"), np.uint64
            )
        is_split = is_run_start(digits) & ~is_boundary
        if not is_split.any():
            continue
        group_ids = np.cumsum(is_boundary) - 1
        dst = np.flatnonzero(
            np.bincount(group_ids[is_split], minlength=group_ids[-1] + 1)[group_ids]
        )
        src = dst[
            _argsort_by_group_and_digit(
                group_ids[dst], digits[dst].view(">u8").astype(np.uint64)
            )
        ]
        order[positions[dst]], cursors[dst], digits[dst] = (
            order[positions[src]],
            cursors[src],
            digits[src],
        )
        is_boundary |= is_run_start(digits)
        is_group_start[positions] = is_boundary
        is_tied = ~(is_boundary & np.append(is_boundary[1:], True))
        positions = positions[is_tied]
        cursors = cursors[is_tied]
        is_boundary = is_boundary[is_tied]
    return order, is_group_start


def _argsort_by_group_and_digit(
    group_ids: np.ndarray, digits: np.ndarray
) -> np.ndarray:
    """Argsort by group, then digit. Uses two unstable sorts, which are several times faster than ``lexsort``."""
    digit_order = np.argsort(digits)
    keys = group_ids[digit_order] << 32 | np.arange(len(digits))
    keys.sort()
    return digit_order[keys & 0xFFFFFFFF]


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the suffixes of concatenated texts into runs of consecutive suffixes with the same anchor.

    A suffix's anchor is the minimum hash over all substrings of length ``anchor_bytes`` in its first ``depth`` bytes,
    so suffixes that share that prefix have the same anchor. Suffixes shorter than ``depth`` are skipped.

    Returns each run's start offset, suffix count, anchor, and number of distinct anchor positions.
    """
    n_suffixes = np.maximum(np.diff(offsets) - depth + 1, 0)
    is_suffix = np.zeros(len(data), bool)
    is_suffix[concat_ranges(offsets[:-1], n_suffixes)] = True
    block_results = [(np.zeros(0, np.int64),) * 4]
    for block_start in range(0, len(data), _BLOCK_SIZE):
        suffixes = np.flatnonzero(is_suffix[block_start : block_start + _BLOCK_SIZE])
        if not len(suffixes):
            continue
        hashes = SpanHasher(
            data[block_start : block_start + _BLOCK_SIZE + depth - 1]
        ).of_all(anchor_bytes)
        anchor_positions = _leftmost_minima(hashes, depth - anchor_bytes + 1)[suffixes]
        segment_ids = suffixes - np.arange(len(suffixes))
        position_run_starts = run_starts(anchor_positions, segment_ids)
        anchors = hashes[anchor_positions[position_run_starts]].view(np.int64)
        anchor_run_starts = run_starts(anchors, segment_ids[position_run_starts])
        starts = position_run_starts[anchor_run_starts]
        lengths = np.diff(starts, append=len(suffixes))
        n_occurrences = np.diff(anchor_run_starts, append=len(position_run_starts))
        block_results.append(
            (
                block_start + suffixes[starts],
                lengths,
                anchors[anchor_run_starts],
                n_occurrences,
            )
        )
    return tuple(np.concatenate(column) for column in zip(*block_results))


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window, comparing only the high bits."""
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & position_mask).view(np.int64)
