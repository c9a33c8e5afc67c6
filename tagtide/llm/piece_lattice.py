"""Subword segmentation lattice with Viterbi and n-best decoding.

A forward Viterbi pass, vectorised across words, computes the best score for reaching each position. A backward A*
search uses those scores as its heuristic. Because the heuristic is exact, the search finds paths in score order and
expands only positions on those paths (Soong and Huang, 1991; Nagata, 1994).
"""

from array import array
from bisect import insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from tagtide.llm.arrays import lengths_to_offsets

_CHARACTER_BITS = 21
# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# Words longer than this are too rare to justify the per-step overhead of the vectorised pass.
_MAX_VECTORISED_LENGTH = 128


class Vocabulary:
    """A trie of a model's pieces. In the lattice, an out-of-vocabulary character ``c`` has the id ``~ord(c)``."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self._numbers = {
            model.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self.scores = np.array([model.get_score(i) for i in piece_ids])
        self.unknown_score = (
            self.scores[list(self._numbers.values())].min().item() - _UNKNOWN_PENALTY
        )
        self._longest = max(map(len, self._numbers))
        self._unknown = model.unk_id()
        self._bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        prefixes = list(
            {piece[:end] for piece in self._numbers for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {"": -1}
        self._steps = pd.Index(
            [
                nodes[prefix[:-1]] << _CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self.piece_at = np.array([self._numbers.get(prefix, -1) for prefix in prefixes])
        self._joints = pd.Index(
            list(
                {
                    ord(p[-2]) << _CHARACTER_BITS | ord(p[-1])
                    for p in prefixes
                    if len(p) > 1
                }
            )
        )

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each trie node by one character. Both the root and a missing transition are represented by -1."""
        return self._steps.get_indexer(nodes << _CHARACTER_BITS | characters)

    def never_joined(self, characters: np.ndarray) -> np.ndarray:
        """Return a mask of adjacent character pairs that occur in no piece and are therefore split on every path."""
        return (
            self._joints.get_indexer(
                characters[:-1].astype(np.int64) << _CHARACTER_BITS | characters[1:]
            )
            < 0
        )

    def ending_at(self, word: str, end: int) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, piece_id, score)`` for each piece ending at position ``end`` of ``word``, shortest first."""
        for start in range(end - 1, max(end - self._longest, 0) - 1, -1):
            if (piece_id := self._numbers.get(word[start:end])) is not None:
                yield start, piece_id, self.scores.item(piece_id)
            elif start == end - 1:
                yield start, ~ord(word[start]), self.unknown_score

    def spell_out(
        self, pieces: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to out-of-vocabulary characters and return the updated piece ids and offsets.

        If the model lacks byte pieces, the unknown piece is used instead.
        """
        unknown = np.flatnonzero(pieces < 0)
        if not len(unknown) or self._unknown in self._bytes:
            return np.where(pieces < 0, self._unknown, pieces), offsets
        characters = ~pieces[unknown]
        widths = np.ones(len(pieces), np.int64)
        widths[unknown] += np.searchsorted([0x80, 0x800, 0x10000], characters, "right")
        expanded = np.repeat(pieces, widths)
        encoded = characters.astype("<u4").tobytes().decode("utf-32-le").encode()
        expanded[expanded < 0] = self._bytes[np.frombuffer(encoded, np.uint8)]
        return expanded, lengths_to_offsets(widths)[offsets]


class Lattice:
    """Viterbi forward scores for a batch of words. Each character's entry describes the paths ending just after it."""

    def __init__(
        self, vocabulary: Vocabulary, characters: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._characters = characters
        self._offsets = offsets
        self._best, self._runner_up = np.full((2, len(characters)), -np.inf)
        self._last_piece, self._last_length = np.zeros((2, len(characters)), np.int32)
        is_long = np.diff(offsets) > _MAX_VECTORISED_LENGTH
        self._forward_in_lockstep(offsets[:-1][~is_long])
        for word_idx in np.flatnonzero(is_long):
            self._forward_alone(word_idx)
        self.scores = self._best[offsets[1:] - 1]
        # Score difference between each word's best and second-best paths; infinite if there is only one path.
        self.margins = self.scores - self._runner_up[offsets[1:] - 1]

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of every word's best path, and the per-word offsets."""
        is_piece_end = np.zeros(len(self._characters), bool)
        word_starts = self._offsets[:-1]
        positions = self._offsets[1:] - 1
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self._last_length[positions]
            word_starts, positions = (
                word_starts[positions >= word_starts],
                positions[positions >= word_starts],
            )
        return self._vocabulary.spell_out(
            self._last_piece[is_piece_end],
            lengths_to_offsets(is_piece_end)[self._offsets],
        )

    def paths(
        self, word_indices: list[int], n: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the ``n`` best paths through a word sequence as (score gap to the best path, piece ids per word).

        A hypothesis is a partial path from some position to the end. Its score plus that position's forward score
        equals the score of its best completion, so only the top ``n`` hypotheses need to be kept. Ties go to the most
        recent hypothesis so that the search does not fan out.
        """
        words = [self._spelling(word_idx) for word_idx in word_indices]
        forward_scores = [
            [0.0, *self._best[self._span(word_idx)].tolist()]
            for word_idx in word_indices
        ]
        tiebreaker = count(0, -1)
        agenda = [(0.0, next(tiebreaker), len(word_indices), 0, None)]
        while agenda:
            score_gap, _, word_idx, end, tail = agenda.pop(0)
            if not end and word_idx:
                word_idx, end = word_idx - 1, len(words[word_idx - 1])
            if end:
                word_scores = forward_scores[word_idx]
                for start, piece_id, score in self._vocabulary.ending_at(
                    words[word_idx], end
                ):
                    loss = word_scores[end] - (word_scores[start] + score)
                    insort(
                        agenda,
                        (
                            score_gap + loss,
                            next(tiebreaker),
                            word_idx,
                            start,
                            (word_idx, piece_id, tail),
                        ),
                    )
            else:
                pieces, n = [[] for _ in word_indices], n - 1
                while tail:
                    word_idx, piece_id, tail = tail
                    pieces[word_idx].append(piece_id)
                yield score_gap, pieces
            del agenda[n:]

    def _span(self, word_idx: int) -> slice:
        return slice(self._offsets[word_idx], self._offsets[word_idx + 1])

    def _spelling(self, word_idx: int) -> str:
        return self._characters[self._span(word_idx)].tobytes().decode("utf-32-le")

    def _forward_alone(self, word_idx: int) -> None:
        """Apply the ``_relax`` recurrence to one word, position by position. Ties go to the longest final piece."""
        word = self._spelling(word_idx)
        span = self._span(word_idx)
        best = array("d", [0.0])
        runner_up = array("d", [-np.inf])
        for end, position in enumerate(range(span.start, span.stop), 1):
            edges = self._vocabulary.ending_at(word, end)
            *other_edges, (start, piece_id, score) = sorted(
                edges, key=lambda edge: best[edge[0]] + edge[2]
            )
            best.append(best[start] + score)
            runner_up.append(
                max(
                    [
                        runner_up[start] + score,
                        *[
                            best[edge_start] + edge_score
                            for edge_start, _, edge_score in other_edges[-1:]
                        ],
                    ]
                )
            )
            self._last_piece[position], self._last_length[position] = (
                piece_id,
                end - start,
            )
        self._best[span], self._runner_up[span] = best[1:], runner_up[1:]

    def _forward_in_lockstep(self, starts: np.ndarray) -> None:
        """Run the vectorised forward pass for the words beginning at ``starts``, tracking all active trie prefixes."""
        vocabulary = self._vocabulary
        is_word_end = np.zeros(len(self._characters), bool)
        is_word_end[self._offsets[1:] - 1] = True
        start_scores = np.zeros(len(starts))
        positions, nodes, lengths, prev_scores = *np.zeros((3, 0), np.int64), np.zeros(
            0
        )
        while len(starts):
            positions = np.concatenate([starts, positions])
            prev_scores = np.concatenate([start_scores, prev_scores])
            lengths = np.concatenate([np.zeros_like(starts), lengths]) + 1
            nodes = vocabulary.step(
                np.concatenate([np.full_like(starts, -1), nodes]),
                self._characters[positions],
            )
            pieces = np.where(nodes >= 0, vocabulary.piece_at[nodes], -1)
            complete = np.flatnonzero((pieces >= 0) | (lengths == 1))
            self._relax(
                positions[complete],
                pieces[complete],
                lengths[complete],
                prev_scores[complete],
                is_word_end,
            )
            active = np.flatnonzero((nodes >= 0) & ~is_word_end[positions])
            positions = positions[active] + 1
            nodes = nodes[active]
            lengths = lengths[active]
            prev_scores = prev_scores[active]
            starts = starts[~is_word_end[starts]]
            starts, start_scores = starts + 1, self._best[starts]

    def _relax(
        self,
        positions: np.ndarray,
        pieces: np.ndarray,
        lengths: np.ndarray,
        prev_scores: np.ndarray,
        is_word_end: np.ndarray,
    ) -> None:
        """Update the best and second-best paths to ``positions``, given all pieces that end there."""
        piece_scores = np.where(
            pieces >= 0, self._vocabulary.scores[pieces], self._vocabulary.unknown_score
        )
        path_scores = prev_scores + piece_scores
        np.maximum.at(self._best, positions, path_scores)
        tied = np.flatnonzero(path_scores == self._best[positions])
        np.maximum.at(
            self._last_length, positions[tied], lengths[tied].astype(np.int32)
        )
        best_idx = tied[lengths[tied] == self._last_length[positions[tied]]]
        ends = positions[best_idx]
        prev_ends = positions[best_idx] - lengths[best_idx]
        self._last_piece[ends] = np.where(
            pieces[best_idx] >= 0,
            pieces[best_idx],
            ~self._characters[ends].astype(np.int64),
        )
        path_scores[best_idx] = np.where(
            is_word_end[prev_ends],
            -np.inf,
            self._runner_up[prev_ends] + piece_scores[best_idx],
        )
        np.maximum.at(self._runner_up, positions, path_scores)
