"""Convert a batch of texts to a single array of lowercase code points and split it into words."""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillbook.llm.arrays import SpanHasher, lengths_to_offsets, lengths_to_segment_ids

SEPARATOR = ord(" ")


@cache
def letters() -> np.ndarray:
    """Return a translation table that keeps and lowercases the letters and combining marks of all scripts."""
    return _build_translation_table(
        lambda character: unicodedata.category(character)[0] in "LM"
    )


@cache
def non_spaces() -> np.ndarray:
    """Return a translation table that keeps and lowercases all non-whitespace characters."""
    return _build_translation_table(lambda character: not character.isspace())


def _build_translation_table(is_word_char) -> np.ndarray:
    """Map each code point to its lowercase form, or to the separator if it is not a word character."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if is_word_char(c) else SEPARATOR for c in characters),
        np.uint32,
    )


def normalise_texts(
    texts: Sequence[str], translation_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a separator on both sides and translate it. Return the joined code points and text offsets."""
    joined = "".join(f" {text} " for text in texts)
    code_points = translation_table[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
    return code_points, lengths_to_offsets([len(text) + 2 for text in texts])


@dataclass(frozen=True)
class Words:
    """The word spans in a batch of texts, in order. A word is a maximal run of non-separator characters."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray
    hasher: SpanHasher

    @classmethod
    def of(cls, texts: Sequence[str], translation_table: np.ndarray) -> "Words":
        """Split the texts into words."""
        code_points, offsets = normalise_texts(texts, translation_table)
        in_word = code_points != SEPARATOR
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            starts,
            ends,
            np.diff(np.searchsorted(starts, offsets)),
            SpanHasher(code_points),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hasher.of(self.starts, self.ends)
