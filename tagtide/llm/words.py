"""Vectorised word tokenisation for batches of texts. Only the space and U+0009 to U+000D are delimiters."""

from dataclasses import dataclass

import numpy as np
import xxhash

from tagtide.llm.arrays import (
    to_byte_strings,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    windows,
)

_LONG_WORD_THRESHOLD = 64


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | ((data - ord("A") < 26).view(np.uint8) * 32)


@dataclass(frozen=True)
class Words:
    """The byte span of each word in ``data``. ``offsets[i]`` is the index of the first word of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        is_word_byte = (data != ord(" ")) & (data - ord("\t") >= 5)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        return cls(
            data, starts, ends - starts + 1, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        chunks = windows(self.data, "<u8")
        hashes = mix64(self.lengths.astype(np.uint64))
        pending = np.flatnonzero(self.lengths <= _LONG_WORD_THRESHOLD)
        for offset in range(0, _LONG_WORD_THRESHOLD, 8):
            remaining_bytes = self.lengths[pending] - offset
            excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).view(np.uint64)
            hashes[pending] = mix64(
                hashes[pending] + (chunks[self.starts[pending] + offset] << excess_bits)
            )
            pending = pending[remaining_bytes > 8]
        for index in np.flatnonzero(self.lengths > _LONG_WORD_THRESHOLD):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] :][: self.lengths[index]]
            )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as ids starting at 1. Two words share an id if and only if they are equal."""
        tokens = to_byte_strings(
            self.data[expand_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )
        return tokens.dictionary_encode().indices.to_numpy() + 1
