"""Word-by-word encoding with a tokenizer from the ``tokenizers`` library.

The tokenizer must drop whitespace and end a token wherever a letter is followed by punctuation, as those with an
end-of-word suffix do. A text's token ids are then the concatenation of its words' ids, so each distinct word needs to
be encoded only once.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, split
from tokenizers import Tokenizer

from tillbook.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    to_python_strings,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Split on this whitespace, and between an ASCII letter and this punctuation. The tokenizer handles other boundaries.
SPACES = " \n"
MARKS = ".,;:!?"
WORD_BOUNDARY = f"[{SPACES}]|(?=[{MARKS}])(?<=[A-Za-z])"

_PROBE_TEXT = "It's 12.5 o'clock,  said the Café;\n\tthen... été?! "
_UNSUPPORTED_TOKENIZER_MESSAGE = "This tokenizer keeps white space or merges across words; it cannot go word by word."
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(tokenizer_file: str | None = None) -> str:
    """Return the given path, falling back to the default tokenizer in ``TOKENIZER_DIR``."""
    return tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )


def split_words(text_col: str) -> Column:
    """Split a text column at each ``WORD_BOUNDARY``. Splitting on a space is much faster than on that regex."""
    space_delimited = regexp_replace(
        replace(text_col, lit("\n"), lit(" ")), f"[{MARKS}](?<=[A-Za-z].)", " $0"
    )
    return split(space_delimited, " ")


@dataclass
class Vocabulary:
    """A tokenizer's JSON definition, kept so executors need no file access, and its ``id`` to ``piece`` mapping.

    The tokenizer uses 30 times the memory of its definition, so it is built lazily, only where words are encoded.
    """

    definition: str = field(repr=False)
    pieces: pa.Table
    has_decoder: bool

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.definition, self.pieces, self.has_decoder)

    @classmethod
    def load(cls, tokenizer_file: str | None = None) -> "Vocabulary":
        """Load a tokenizer's JSON file, raising ``ValueError`` if it has no end-of-word suffix."""
        definition = Path(resolve_tokenizer_path(tokenizer_file)).read_text(
            encoding="utf-8"
        )
        config = json.loads(definition)
        if not config["model"].get("end_of_word_suffix"):
            raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)
        piece_to_id = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pieces = pa.table(
            {
                "id": pa.array(piece_to_id.values(), pa.int32()),
                "piece": list(piece_to_id),
            }
        )
        return cls(definition, pieces, config["decoder"] is not None)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled. Its per-word and whole-text encodings must match."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = _PROBE_TEXT + "x".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        word_encoding = tokenizer.encode(
            re.split(WORD_BOUNDARY, probe),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        if word_encoding.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(_UNSUPPORTED_TOKENIZER_MESSAGE)
        return tokenizer

    def encode_words(self, words: Sequence[str]) -> pa.Array:
        """Return the list of token ids for each word."""
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        alpha_words = list(compress(words, is_alpha))
        other_words = list(compress(words, ~is_alpha))
        batches = [
            alpha_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(alpha_words), _WORDS_PER_CALL)
        ]
        encoded = pa.concat_arrays(
            [*map(self._encode_together, batches), self._encode_singly(other_words)]
        )
        return encoded.take(
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )

    def _encode_together(self, words: Sequence[str]) -> pa.Array:
        """Encode the words as one string, which is much faster, and split the ids at end-of-word tokens.

        Falls back to encoding each word separately if the end-of-word token count differs from the word count.
        """
        ids = np.array(self._ids_of(" ".join(words)), np.int32)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            list_array(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_singly(words)
        )

    def _encode_singly(self, words: Sequence[str]) -> pa.Array:
        return pa.array(map(self._ids_of, words), pa.list_(pa.int32()))

    @cached_property
    def _ends_word(self) -> np.ndarray:
        is_word_end = np.zeros(pc.max(self.pieces["id"]).as_py() + 1, bool)
        is_word_end[self.pieces["id"]] = pc.ends_with(
            self.pieces["piece"], self.tokenizer.model.end_of_word_suffix
        )
        return is_word_end

    def _ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class CachingEncoder:
    """Encodes whole texts within one process, caching the token ids of the first ``max_words`` distinct words."""

    MAX_WORD_BYTES = 64

    def __init__(self, vocabulary: Vocabulary, max_words: int = 1_000_000) -> None:
        self._vocabulary = vocabulary
        self._max_words = max_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Texts must not be null."""
        words, text_offsets = _split_texts(texts)
        encoded = words.dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return ids, word_offsets[text_offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Look up the cached words in the input, so that the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        new_ids = self._vocabulary.encode_words(to_python_strings(new_words))
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)

        cacheable = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= self.MAX_WORD_BYTES
        )
        if len(to_cache := cacheable[: self._max_words - len(self._words)]):
            self._words = pa.concat_arrays([self._words, new_words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return ids


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at each ``WORD_BOUNDARY``, returning a flat array of words and the offsets that delimit each text."""
    data, offsets = flatten_bytes(texts)
    in_word = ~_matches_any_char(data, SPACES)
    is_word_start = np.append(True, ~in_word)
    is_word_start[offsets] = True
    punctuation_indices = np.flatnonzero(_matches_any_char(data, MARKS))
    previous_lower = data[punctuation_indices - 1] | 0x20
    is_word_start[
        punctuation_indices[(previous_lower >= ord("a")) & (previous_lower <= ord("z"))]
    ] = True
    is_word_start = is_word_start[:-1] & in_word
    word_bytes = data[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def _matches_any_char(data: np.ndarray, characters: str) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in characters.encode():
        mask |= data == byte
    return mask
