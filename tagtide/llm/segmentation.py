"""N-best encoding and decoding of text with a SentencePiece model.

A segmentation's score is the sum of its piece scores. For a unigram model, the best segmentation is the model's own
encoding. BPE scores are merge ranks, so the best segmentation favours early merges but can differ from greedy merging.
"""

import heapq
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tagtide.llm.arrays import (
    to_byte_strings,
    to_code_points,
    flatten_byte_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_ranges,
    streaming_udf,
    utf8,
)
from tagtide.llm.piece_lattice import Lattice, Vocabulary

SPACE_MARKER = "\u2581"
_SEGMENTATION_TYPE = pa.struct(
    [("score", pa.float64()), ("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())]
)


def encode_n_best(text: Column | str, model_file: str, n: int = 1) -> Column:
    """Return up to ``n`` highest-scoring segmentations of the full text, best first.

    Each has a ``score``, piece ``ids``, and a ``round_trip`` flag that is true if the ids decode to exactly the input.
    The model's normaliser is applied first. Out-of-vocabulary characters use byte fallback if the model supports it.
    Null or empty text yields a single empty segmentation. Ties are broken deterministically.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    model_proto = Path(model_file).read_bytes()
    return streaming_udf(
        lambda: Segmenter(model_proto, n).encode, pa.list_(_SEGMENTATION_TYPE), 1 << 20
    )(utf8(text))


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode a list of piece ids. Any segmentation decodes to its normalised source text.

    Invalid UTF-8 bytes become U+FFFD, and null or out-of-range ids map to the unknown piece. A null list decodes to
    null. SentencePiece represents a space as U+2581, so a literal U+2581 decodes to a space.
    """
    model_proto = Path(model_file).read_bytes()
    return streaming_udf(lambda: Decoder(model_proto).decode, pa.string(), 1 << 19)(ids)


class Segmenter:
    """Splits texts into *words* at boundaries no piece can span, and scores each distinct word once per chunk.

    Words are segmented independently, and changing a word's segmentation lowers the score by at least its margin. The
    ``n`` best segmentations thus differ only in the ``n - 1`` words with the smallest margins, so only those are searched.
    """

    def __init__(self, model_proto: bytes, n: int) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._vocabulary = Vocabulary(self._model)
        self._decoder = Decoder(model_proto)
        self._n = n

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = [
            self._model.normalize(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        code_points = to_code_points("".join(normalised))
        offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._vocabulary.never_joined(code_points)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_byte_strings(code_points, boundaries).dictionary_encode()
        word_ids, (
            word_bytes,
            word_offsets,
        ) = dict_encoded.indices.to_numpy(), flatten_byte_strings(
            dict_encoded.dictionary
        )
        lattice = Lattice(
            self._vocabulary,
            word_bytes.view(np.uint32),
            word_offsets // code_points.itemsize,
        )

        pieces, starts = lattice.best_paths()
        sizes = np.diff(starts)[word_ids]
        best_pieces = pieces[expand_ranges(starts[word_ids], sizes)]
        piece_offsets = lengths_to_offsets(sizes)
        variants_by_text = [
            self._variants(
                lattice,
                word_ids[start:stop],
                best_pieces,
                piece_offsets[start : stop + 1],
            )
            for start, stop in pairwise(np.searchsorted(boundaries, offsets).tolist())
        ]
        scores, id_lists = zip(
            *[variant for variants in variants_by_text for variant in variants]
        )
        ids = pa.LargeListArray.from_arrays(
            lengths_to_offsets([len(id_list) for id_list in id_lists]),
            np.concatenate(id_lists),
        )
        variant_offsets = lengths_to_offsets(
            [len(variants) for variants in variants_by_text]
        )
        round_trip = pc.equal(
            self._decoder.decode(ids).cast(texts.type),
            texts.take(offsets_to_row_indices(variant_offsets)),
        )
        segmentations = pa.StructArray.from_arrays(
            [np.array(scores), ids, round_trip], _SEGMENTATION_TYPE.names
        )
        return pa.LargeListArray.from_arrays(variant_offsets, segmentations)

    def _variants(
        self,
        lattice: Lattice,
        word_ids: np.ndarray,
        best_pieces: np.ndarray,
        offsets: np.ndarray,
    ) -> list[tuple[float, np.ndarray]]:
        """Return one text's n-best segmentations. Word ``i``'s best path is ``best_pieces[offsets[i]:offsets[i + 1]]``."""
        candidates = _smallest_indices(lattice.margins[word_ids], self._n - 1)
        top_score = lattice.scores[word_ids].sum()
        variants = []
        bounds = [
            offsets[0],
            *[
                offsets[word_index + side]
                for word_index in candidates
                for side in (0, 1)
            ],
            offsets[-1],
        ]
        parts = [None] * (2 * len(candidates) + 1)
        parts[::2] = [
            best_pieces[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        ]
        for score_gap, pieces in lattice.paths(word_ids[candidates].tolist(), self._n):
            parts[1::2] = pieces
            ids, _ = self._vocabulary.spell_out(
                np.concatenate(parts, dtype=np.int32), np.zeros(0, np.int64)
            )
            variants.append((top_score - score_gap, ids))
        return variants


class Decoder:
    """Decodes piece ids to text by concatenating the bytes of each piece."""

    def __init__(self, model_proto: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._unknown = processor.unk_id()
        self._surfaces = pa.array(
            [_piece_to_bytes(processor, n) for n in range(len(processor))],
            pa.large_binary(),
        )
        # A model may add a dummy prefix space to every text, which decoding strips from the first piece.
        is_word_start = np.array(
            [
                processor.id_to_piece(n).startswith(SPACE_MARKER)
                for n in range(len(processor))
            ]
        )
        self._added_bytes = is_word_start * int(
            processor.normalize("a").startswith(SPACE_MARKER)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = flatten_byte_strings(self._surfaces.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        prefix_lengths = np.append(self._added_bytes[ids], 0)[
            np.searchsorted(piece_offsets, offsets[:-1], "right") - 1
        ]
        prefixed_texts = zip(
            to_byte_strings(data, offsets).to_pylist(), prefix_lengths.tolist()
        )
        texts = [
            text[prefix_length:].decode(errors="replace")
            for text, prefix_length in prefixed_texts
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:-1])
    is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
    return (
        model.decode([piece_id]) if is_special else piece.replace(SPACE_MARKER, " ")
    ).encode()


def _smallest_indices(values: np.ndarray, k: int) -> list[int]:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k or not k:
        return list(range(min(len(values), k)))
    candidates = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return sorted(heapq.nsmallest(k, candidates.tolist(), values.item))
