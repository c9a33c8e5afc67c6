"""Locality-sensitive fingerprints for finding near-duplicate texts by edit distance.

Each text is embedded by a random walk. Every step emits the current character, and a random bit that depends only on
the step and that character decides whether to advance. All texts share the random bits, so the walks over two similar
texts diverge at an edit and soon realign. This embeds edit distance into Hamming distance (Chakraborty, Goldenberg and
Koucký, 2016). A fingerprint samples the output of several walks, LSH banding of the samples generates candidates, and
the exact edit distance verifies them (Zhang and Zhang, 2017).
"""

import heapq
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, sha2, unhex

from tagtide.llm.arrays import (
    chunked_udf,
    to_code_points,
    flatten_byte_strings,
    lengths_to_offsets,
    rows_to_bytes,
    utf8,
)
from tagtide.llm.linking import (
    TILE_ROWS,
    Matcher,
    build_keyed_texts,
    find_duplicate_groups,
)
from tagtide.sinks.scratch import store

_SHIFT_BITS = 14
_CHUNK_BYTES = 24 << 20
_CANDIDATE_TYPE = pa.struct(
    [("fingerprint", pa.binary()), ("likeness", pa.float64()), ("is_match", pa.bool_())]
)
_COMPARISON_TYPE = pa.struct(
    [("fingerprint", pa.binary()), ("others", pa.list_(_CANDIDATE_TYPE))]
)


class EditMatcher(Matcher):
    """Match texts that differ by at most ``max_edits`` character insertions, deletions and substitutions.

    A fingerprint has ``samples`` bytes for each of ``walks`` walks. Banding finds nearly all matches whose edit
    distance is below a fifth of the square root of the text length; more walks improve recall for the rest.
    """

    band_bytes = 8

    def __init__(
        self, max_edits: int = 8, walks: int = 6, samples: int = 48, seed: int = 0
    ) -> None:
        if min(walks, samples) < 1 or samples % self.band_bytes or max_edits < 0:
            raise ValueError(
                "walks must be positive, samples a positive multiple of 8, and max_edits not negative"
            )
        self.max_edits = max_edits
        self.walks = walks
        self.samples = samples
        self.seed = seed
        self.bands = walks * samples // self.band_bytes

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of a whole text. It is all zeros for a null or empty text."""
        return chunked_udf(self.fingerprint_chunk, pa.binary(), _CHUNK_BYTES)(
            utf8(text)
        )

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return the ``fingerprint`` of ``text``, plus ``fingerprint, likeness, is_match`` for each of ``others``.

        ``likeness`` is the highest fraction of equal samples in any one walk: 1 for identical texts, about 0.5 if their
        first halves are equal, and near 0 for unrelated texts. A match requires a shared band and an edit distance of
        at most ``max_edits``. Null texts are treated as empty.
        """

        def compare_chunk(*columns: pa.Array) -> pa.Array:
            texts = pa.concat_arrays(columns)
            num_rows = len(columns[0])
            fingerprints = self.fingerprint_chunk(texts)
            verify = self.verifier(texts)
            other_idx = np.arange(num_rows, len(texts)).reshape(-1, num_rows).T.ravel()
            matrix = flatten_byte_strings(fingerprints)[0].reshape(
                len(texts), self.bands, -1
            )
            is_equal = matrix[other_idx % num_rows] == matrix[other_idx]
            candidates = zip(
                other_idx.tolist(), is_equal.all(axis=2).any(axis=1).tolist()
            )
            matches = pa.array(
                [
                    shares_band and verify(other % num_rows, other)
                    for other, shares_band in candidates
                ]
            )
            results = pa.StructArray.from_arrays(
                [fingerprints.take(other_idx), self._likeness(is_equal), matches],
                _CANDIDATE_TYPE.names,
            )
            results_per_row = pa.FixedSizeListArray.from_arrays(
                results, len(columns) - 1
            )
            return pa.StructArray.from_arrays(
                [fingerprints[:num_rows], results_per_row], _COMPARISON_TYPE.names
            )

        return chunked_udf(compare_chunk, _COMPARISON_TYPE, _CHUNK_BYTES)(
            *map(utf8, (text, *others))
        )

    def screen(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.argsort(-self._likeness(others == sketch), kind="stable")

    def verifier(self, texts: pa.Array) -> Callable[[int, int], bool]:
        return lambda *pair: is_within_edit_distance(
            *[_characters(texts[index].as_py()) for index in pair], self.max_edits
        )

    def fingerprint_chunk(self, texts: pa.Array) -> pa.Array:
        """Fingerprint an array of byte strings, processing each distinct text once."""
        encoded = texts.dictionary_encode()
        return self._walk(encoded.dictionary).take(encoded.indices)

    def _walk(self, texts: pa.Array) -> pa.Array:
        """Run the random walks over all texts in lockstep, sorted longest first so that active texts form a prefix."""
        symbols = [_to_byte_symbols(_characters(text.as_py())) for text in texts]
        data = np.concatenate(symbols)
        offsets = lengths_to_offsets([len(text_symbols) for text_symbols in symbols])
        order = np.argsort(-np.diff(offsets))
        positions = np.repeat(offsets[order], self.walks)
        ends = offsets[order + 1]
        walk_offsets = np.tile(np.arange(self.walks) * 256, len(order))
        fingerprints = np.zeros((len(order), self.walks, self.samples), np.uint8)

        rng, step = random.Random(self.seed), 0
        random_bits = (
            np.frombuffer(
                rng.randbytes((1 << _SHIFT_BITS) + 256 * self.walks), np.uint8
            ).astype(np.intp)
            & 1
        )
        for sample_step, walk, sample in self._sampled_steps(rng):
            for _ in range(sample_step - step):
                bit_idx = walk_offsets + data.take(positions, mode="clip")
                positions += random_bits[rng.getrandbits(_SHIFT_BITS) :].take(
                    bit_idx, mode="clip"
                )
            step, mask = sample_step, rng.getrandbits(8)
            active = np.flatnonzero(positions[walk :: self.walks] < ends)
            fingerprints[order[active], walk, sample] = (
                data[positions[walk :: self.walks][active]] ^ mask
            )
            while len(ends) and positions[-self.walks :].min() >= ends[-1]:
                positions = positions[: -self.walks]
                walk_offsets = walk_offsets[: -self.walks]
                ends = ends[:-1]
            if not len(ends):
                return rows_to_bytes(fingerprints.reshape(len(order), -1))

    def _sampled_steps(self, rng: random.Random) -> Iterator[tuple[int, int, int]]:
        """Yield an infinite schedule of sample replacements as ``step, walk, sample``.

        This is reservoir sampling with shared randomness. Each sample ends up at a uniformly random step of a walk of
        any length, and at the same step for walks of similar length.
        """
        heap = [
            (0, walk, sample)
            for walk in range(self.walks)
            for sample in range(self.samples)
        ]
        while True:
            step, walk, sample = heap[0]
            yield heapq.heapreplace(
                heap, (int((step + 1) / (1 - rng.random())), walk, sample)
            )

    def _likeness(self, is_equal: np.ndarray) -> np.ndarray:
        return (
            is_equal.reshape(len(is_equal), self.walks, self.samples)
            .mean(axis=2)
            .max(axis=1)
        )


def group_by_edit_distance(
    docs: DataFrame,
    matcher: EditMatcher | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``group_id``, the smallest id connected to it by verified matches.

    Null texts are treated as empty, and identical texts always match. Rows with a null id match nothing. Rows that
    share an id count as one document, with the matches of all its texts. Other columns are ignored. ``docs`` is read
    twice.
    """
    matcher = matcher or EditMatcher()
    texts = build_keyed_texts(docs, id_column, text_column)
    digest = unhex(sha2("text", 256)).alias("digest")
    sketch = matcher.fingerprint("text").alias("sketch")
    sketches = store(texts.select("id", "handle", digest, sketch))
    return sketches.join(
        find_duplicate_groups(texts, sketches, matcher, tile_rows), "id", "left"
    ).select(
        col("id").alias(id_column),
        col("sketch").alias("fingerprint"),
        coalesce("group", "id").alias("group_id"),
    )


def is_within_edit_distance(
    source: np.ndarray, target: np.ndarray, max_edits: int
) -> bool:
    """Check whether the edit distance is at most ``max_edits``, using the diagonal algorithm of Ukkonen (1985)."""
    final_diagonal = len(target) - len(source)
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(
            max(-edits, final_diagonal - max_edits + edits),
            min(edits, final_diagonal + max_edits - edits) + 1,
        ):
            pos = max(
                previous.get(diagonal + shift, -2) + advance
                for shift, advance in ((-1, 0), (0, 1), (1, 1))
            )
            end = min(len(source), len(target) - diagonal)
            pos = min(pos, end)
            if min(pos, pos + diagonal) >= 0:
                if pos < end and source[pos] == target[pos + diagonal]:
                    pos += int(
                        np.append(
                            source[pos:end] == target[pos + diagonal : end + diagonal],
                            False,
                        ).argmin()
                    )
                furthest[diagonal] = pos
        if furthest.get(final_diagonal) == len(source):
            return True
    return False


def _characters(text: bytes) -> np.ndarray:
    return to_code_points(text.decode(errors="replace"))


def _to_byte_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map each code point to one byte. Non-ASCII ones hash to 128 values; collisions can only reduce edit distance."""
    symbols = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    symbols[non_ascii] = (code_points[non_ascii] * 0x9E3779B1 >> 25) | 128
    return symbols
