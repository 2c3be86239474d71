"""NumPy helpers shared by the operators: runs, ranges and 64-bit hashes."""

from functools import cache

import numpy as np

# The constants of the SplitMix64 generator: its increment and its two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_POWER_TABLE_SIZE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run in which all keys are constant."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where :func:`is_run_start` is true."""
    return np.flatnonzero(is_run_start(*keys))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values, so that similar inputs give uncorrelated outputs."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        terms = self._sums[1:]
        np.add(symbols, np.uint64(1), out=terms)
        terms *= _powers(_BASE, len(symbols))
        np.cumsum(terms, out=terms)
        self._inverse_powers = _powers(_INVERSE_BASE, len(symbols) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash each span. The hash depends only on the span's symbols, not on its position."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def of_all(self, length: int) -> np.ndarray:
        """Hash every span of the given length, in order of start position."""
        n_spans = max(len(self._sums) - length, 0)
        return self.of(slice(0, n_spans), slice(length, length + n_spans))


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _power_table(base)[:count]
        if count <= _POWER_TABLE_SIZE
        else np.cumprod(np.full(count, base, np.uint64))
    )


@cache
def _power_table(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_TABLE_SIZE, base, np.uint64))
