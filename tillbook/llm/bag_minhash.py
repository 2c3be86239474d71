"""BagMinHash signatures, parity bitmaps and exact weighted Jaccard similarity for bags (multisets) of word shingles."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_starts,
)
from tillbook.llm.words import Words, non_spaces

BITMAP_BITS = 2048

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HALF_WORD_BITS = np.uint64(32)


@dataclass(frozen=True)
class Bags:
    """The 64-bit shingle hashes of each text in a batch, sorted in ascending order and including duplicates."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], shingle_words: int) -> "Bags":
        """Lowercase each text, split it on whitespace and shingle it. A text with too few words yields one shingle."""
        words = Words.of(texts, non_spaces())
        sizes = np.maximum(words.per_text - shingle_words + 1, 1)
        starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], sizes)
        ends = starts + np.repeat(np.minimum(words.per_text, shingle_words), sizes)
        shingles = SpanHasher(words.hashes()).of(starts, ends)
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        return cls(shingles, offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each bag, which equals the sum of its weights."""
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per bag. Equal bags have equal checksums."""
        salts = (GOLDEN_RATIO_64, ~GOLDEN_RATIO_64)
        return np.stack(
            [
                np.add.reduceat(mix64(self.shingles ^ salt), self.offsets[:-1])
                for salt in salts
            ],
            axis=1,
        )

    def occurrences(self) -> np.ndarray:
        """Return a distinct hash per shingle occurrence, so that set intersection matches multiset intersection."""
        first_indices, weights = self._distinct()
        return (
            self.shingles
            + concat_ranges(np.zeros_like(first_indices), weights).view(np.uint64)
            * GOLDEN_RATIO_64
        )

    def overlaps(self, other: "Bags") -> np.ndarray:
        """Return the multiset intersection size (sum of minimum weights) for each pair of corresponding bags."""
        left, right = (
            np.split(bags.occurrences(), bags.offsets[1:-1]) for bags in (self, other)
        )
        return np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(left, right)]
        )

    def bitmaps(self) -> np.ndarray:
        """Return a parity bitmap per bag. Hamming distance is a lower bound on the number of differing shingles."""
        bits = (self.occurrences() % np.uint64(BITMAP_BITS)).view(np.int64)
        counts = np.bincount(
            lengths_to_segment_ids(self.sizes) * BITMAP_BITS + bits,
            minlength=len(self.sizes) * BITMAP_BITS,
        )
        return np.packbits(counts.astype(np.uint8) & 1).reshape(len(self.sizes), -1)

    def signatures(self, length: int) -> np.ndarray:
        """Compute a BagMinHash signature (Ertl, KDD 2018) for each bag.

        The probability that two signatures match in a slot equals the bags' weighted Jaccard similarity.

        Each unit of a shingle's weight generates a Poisson process. Each point is assigned to a random slot, and each
        slot keeps its minimum arrival time. Rather than being processed individually, units are grouped into the weight
        ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, each with one process at the combined rate. Random bisection
        maps a point to one unit in its range, and the point is accepted if the shingle's weight covers that unit. Seeds
        depend only on the shingle and the range, so a shared shingle has the same points in every bag. Points arrive in
        ascending order, so a process stops once one exceeds its bag's maximum slot value, usually at the first point.
        """
        first_indices, weights = self._distinct()
        n_ranges = np.frexp(weights - 1)[1] + 1
        shingle_ids = lengths_to_segment_ids(n_ranges)
        levels = concat_ranges(np.zeros_like(first_indices), n_ranges)
        lower_bounds = (1 << levels) >> 1
        rates, residuals = (
            np.maximum(lower_bounds, 1),
            weights[shingle_ids] - lower_bounds,
        )
        bag_ids = lengths_to_segment_ids(self.sizes)[first_indices][shingle_ids]
        seeds = mix64(
            self.shingles[first_indices][shingle_ids] + levels.view(np.uint64)
        )

        slots = np.full((len(self.sizes), length), np.inf)
        last_times = np.zeros(len(seeds))
        n_drawn = 0
        while len(seeds):
            draw_ids = np.arange(
                n_drawn, n_drawn + min(max(n_drawn // 2, 1), 64), dtype=np.uint64
            ) + np.uint64(1)
            random_bits = mix64(seeds + draw_ids[:, None] * GOLDEN_RATIO_64)
            times = (
                last_times
                - np.cumsum(
                    np.log(
                        ((random_bits >> _HALF_WORD_BITS).view(np.int64) + 0.5)
                        * 2.0**-32
                    ),
                    axis=0,
                )
                / rates
            )
            slot_ids = bag_ids * length + (
                (random_bits & _LOW_32_MASK) * np.uint64(length) >> _HALF_WORD_BITS
            ).view(np.int64)
            is_accepted = mix64(random_bits).view(np.int64) & rates - 1 < residuals
            np.minimum.at(
                slots.ravel(),
                slot_ids.ravel(),
                np.where(is_accepted, times, np.inf).ravel(),
            )
            active = np.flatnonzero(times[-1] < slots.max(axis=1)[bag_ids])
            seeds, bag_ids, rates, residuals, last_times = (
                values[active]
                for values in (seeds, bag_ids, rates, residuals, times[-1])
            )
            n_drawn += len(draw_ids)
        # Cast to float32 to mask last-digit rounding differences in the logarithm across processors.
        return slots.astype(np.float32).view(np.uint32)

    def _distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index and the weight (occurrence count) of each distinct shingle in each bag."""
        first_indices = run_starts(self.shingles, lengths_to_segment_ids(self.sizes))
        return first_indices, np.diff(first_indices, append=len(self.shingles))


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into LSH bands, and hash each band together with its index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
