"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word per task."""

import json
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagtide.llm.arrays import (
    to_byte_strings,
    flatten_byte_strings,
    lengths_to_offsets,
    expand_ranges,
    slice_by_size,
)

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_IS_WORD_TERMINATOR = np.isin(_BYTES, list(b".,;:!?\n"))
# Bytes that can start a whitespace character in UTF-8.
_MAY_BE_SPACE = (_BYTES <= ord(" ")) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_CACHE_TOKENS = 4_000_000
_BYTES_PER_CALL = 1 << 16


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer always splits before a space that precedes a word, and between a letter and
    punctuation. Texts are split at these boundaries into fragments whose ids are cached. Other tokenizers encode the
    full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._begins_word = ~_MAY_BE_SPACE & ~np.isin(
            _BYTES, [token[0] for token in added_tokens.values()]
        )
        self._can_cut = _is_plain_byte_level(config) and not any(
            set(t) & set(b" .,;:!?\n") for t in added_tokens.values()
        )
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if not self._can_cut:
            return self._encode_each(texts)
        data, offsets = flatten_byte_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._begins_word.take(data[1:])
        is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_WORD_TERMINATOR.take(
            data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_byte_strings(data, boundaries).dictionary_encode()
        cache_indices = self._entries(fragments.dictionary)
        fragment_indices = fragments.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[fragment_indices]
        return (
            self._ids[expand_ranges(starts[fragment_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct fragments, encoding and caching any misses."""
        if len(self._ids) > _CACHE_TOKENS:
            self._forget()
        cache_keys = fragments.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known.get, cache_keys, repeat(-1)), np.int64, len(cache_keys)
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._known.update(zip(cache_keys[misses], cache_indices[misses].tolist()))
            self._learn(*flatten_byte_strings(fragments.take(misses)))
        return cache_indices

    def _learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Encode fragments and append their ids to the cache.

        A fragment that starts with a space followed by a word can safely be encoded together with the previous one.
        """
        starts = offsets[:-1]
        can_concat = (data[starts] == ord(" ")) & (np.diff(offsets) > 1)
        can_concat &= self._begins_word[data.take(starts + 1, mode="clip")]
        can_concat[::64] = False
        ids, _ = self._encode_each(
            to_byte_strings(data, np.append(starts[~can_concat], len(data)))
        )
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:], "right")
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for chunk in slice_by_size(
            np.diff(flatten_byte_strings(texts)[1]), _BYTES_PER_CALL
        ):
            strings = [text.decode() for text in texts[chunk].to_pylist()]
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets([len(ids) for ids in id_lists])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[key]
            for token in config["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )
