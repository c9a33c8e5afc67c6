"""Pack documents into training sequences of several lengths (hierarchical balance packing; Yao et al., 2025).

Each document is routed to the shortest context window, or *tier*, that fits it. Tiers are packed from longest to
shortest, and leftover capacity is filled from the shorter tiers. Sequences with the same tier and similar attention
cost are then grouped into training steps, so that no device waits for another.

The corpus is partitioned evenly across tasks. Each task packs one bounded-size shard at a time and carries its last
sequence over to the next shard, so it produces at most one partially filled sequence.
"""

import math
import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from tagtide.llm.arrays import flatten_byte_strings, slice_by_size, split_ranges, utf8
from tagtide.llm.token_ids import TokenEncoder

_PLACEMENT_COLUMNS = [
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "device",
]
_CHUNK_BYTES = 1 << 20
# Per-row overhead counted towards the shard size, in addition to the text.
_ROW_BYTES = 256
_ROWS_PER_BATCH = 1024


class _Document(NamedTuple):
    id: object
    tokens: np.ndarray


class Piece(NamedTuple):
    """A span of ``length`` tokens beginning at ``start`` in a document. Pieces sort by length."""

    length: int
    doc: int
    start: int


@dataclass
class PackedSequence:
    """The pieces packed into one context window."""

    window: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared piece lengths, since attention does not cross piece boundaries."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    devices: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 24 << 20,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece.

    ``end_id`` is appended to each document's tokens, and every token belongs to exactly one piece.

    The output columns are the document id; ``start``, ``length`` and ``doc_tokens``, which locate the piece in the
    document; ``sequence_id``, ``offset`` and ``window``, which locate it in a sequence; that sequence's ``step_id`` and
    ``device``; and ``token_ids`` as little-endian unsigned 32-bit integers. Sequence and step ids are unique but not
    consecutive.

    Every input row is a document, even if its id is null or duplicated. A null or empty text yields only the end token.
    Other columns are ignored, and empty input produces empty output. ``docs`` is read twice.
    """
    if not tiers or min(*tiers, devices) < 1:
        raise ValueError(
            "there must be at least one tier and one device, and windows must be positive"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(
        col(id_column).alias("id"), utf8(make_valid_utf8(text_column)).alias("text")
    )
    placement_fields = [(name, pa.int64()) for name in _PLACEMENT_COLUMNS]
    schema = pa.schema(
        [
            ("id", to_arrow_type(texts.schema["id"].dataType)),
            *placement_fields,
            ("token_ids", pa.binary()),
        ]
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first_id, carryover = TaskContext.get().partitionId() << 36, []
        for shard, is_last in _iter_tokenised_shards(
            batches, TokenEncoder(tokenizer_json), end_id, shard_bytes
        ):
            carryover_pieces = [
                piece._replace(doc=doc_idx)
                for doc_idx, (piece, _) in enumerate(carryover, len(shard))
            ]
            sequences = pack_tiers(
                np.array([len(doc.tokens) for doc in shard], np.int64),
                tiers,
                carryover_pieces,
            )
            shard += [doc for _, doc in carryover]
            carryover = (
                []
                if is_last
                else [(piece, shard[piece.doc]) for piece in sequences.pop().pieces]
            )
            rows = _iter_piece_rows(
                shard, balance_steps(sequences, max(tiers), devices), first_id
            )
            while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema)
            first_id += len(sequences)

    # Sort within partitions so that a retried task packs the same sequences.
    partitioned = texts.repartition(
        _estimate_num_partitions(docs, text_column, shard_bytes)
    ).sortWithinPartitions("id", "text")
    return partitioned.mapInArrow(
        pack_shards, from_arrow_schema(schema)
    ).withColumnRenamed("id", id_column)


def pack_tiers(
    lengths: np.ndarray, tiers: Sequence[int], carryover_pieces: Sequence[Piece] = ()
) -> list[PackedSequence]:
    """Pack documents of the given lengths and ``carryover_pieces`` into sequences. All but the last are full."""
    windows = sorted(set(tiers), reverse=True)
    doc_indices, starts, sizes = split_ranges(
        np.zeros_like(lengths), lengths, windows[0]
    )
    pending = sorted(
        [
            *map(Piece, sizes.tolist(), doc_indices.tolist(), starts.tolist()),
            *carryover_pieces,
        ]
    )
    sequences = []
    for window, next_window in zip(windows, [*windows[1:], 0]):
        while pending and pending[-1].length > next_window:
            sequences.append(PackedSequence(window, _fill_gap(window, pending)))
    return sequences


def balance_steps(
    sequences: list[PackedSequence], max_window: int, devices: int
) -> Iterator[list[tuple[int, PackedSequence]]]:
    """Yield training steps as lists of ``(device, sequence)`` pairs.

    A full step gives each device ``max_window`` tokens from a single tier. Each step takes sequences of similar cost
    and assigns them to devices in zigzag order.
    """
    device_order = [*range(devices), *reversed(range(devices))]
    for window, tier in groupby(sequences, lambda sequence: sequence.window):
        by_cost, step_size = sorted(
            tier, key=lambda sequence: -sequence.cost
        ), devices * (max_window // window)
        for start in range(0, len(by_cost), step_size):
            yield [
                (device_order[i % len(device_order)], sequence)
                for i, sequence in enumerate(by_cost[start : start + step_size])
            ]


def _fill_gap(capacity: int, pending: list[Piece]) -> list[Piece]:
    """Greedily pop the longest pending pieces that fit, splitting a piece only if none fits.

    This prioritises the current tier's pieces over those of shorter tiers.
    """
    pieces = []
    while capacity and pending:
        piece = pending.pop(max(bisect_left(pending, (capacity + 1,)) - 1, 0))
        if piece.length > capacity:
            insort(
                pending,
                Piece(piece.length - capacity, piece.doc, piece.start + capacity),
            )
            piece = piece._replace(length=capacity)
        pieces.append(piece)
        capacity -= piece.length
    return pieces


def _estimate_num_partitions(
    docs: DataFrame, text_column: str, shard_bytes: int
) -> int:
    """Target one partition per shard, capped at the shuffle partition count but raised if needed to use the cores."""
    total_bytes = (
        docs.agg(F.sum(F.length(utf8(text_column)) + _ROW_BYTES)).first()[0] or 1
    )
    spark = docs.sparkSession
    min_partitions = min(
        math.ceil(total_bytes / _CHUNK_BYTES), spark.sparkContext.defaultParallelism
    )
    return max(
        min_partitions,
        min(
            math.ceil(total_bytes / shard_bytes),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )


def _iter_tokenised_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    end_id: int,
    shard_bytes: int,
) -> Iterator[tuple[list[_Document], bool]]:
    """Tokenise a partition's documents and yield ``(shard, is_last)`` pairs. The last shard may be empty."""
    shard, size = [], 0
    for batch in batches:
        row_sizes = np.diff(flatten_byte_strings(batch["text"])[1]) + _ROW_BYTES
        for rows in slice_by_size(row_sizes, min(_CHUNK_BYTES, shard_bytes)):
            token_ids, offsets = encoder.encode(batch["text"][rows])
            terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            tokens = np.split(terminated_ids, (offsets + np.arange(len(offsets)))[1:-1])
            shard += map(_Document, batch["id"][rows].to_pylist(), tokens)
            if (size := size + row_sizes[rows].sum()) >= shard_bytes:
                yield shard, False
                shard, size = [], 0
    yield shard, True


def _iter_piece_rows(
    docs: list[_Document],
    steps: Iterator[list[tuple[int, PackedSequence]]],
    first_id: int,
) -> Iterator[tuple]:
    """Yield one row per piece: the document id, the ``_PLACEMENT_COLUMNS`` values and the token bytes."""
    sequence_id = first_id
    for step_id, step in enumerate(steps, first_id):
        for device, sequence in step:
            offset = 0
            for length, doc_idx, start in sequence.pieces:
                doc = docs[doc_idx]
                placement = (sequence_id, offset, sequence.window, step_id, device)
                yield doc.id, start, length, len(doc.tokens), *placement, doc.tokens[
                    start : start + length
                ].tobytes()
                offset += length
            sequence_id += 1
