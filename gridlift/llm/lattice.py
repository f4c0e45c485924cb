"""Subword segmentation lattices, marginalised with the forward algorithm.

The computation is vectorised across words and advances one byte at a time, so loops run over byte positions rather
than over words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from gridlift.llm.texts import utf8_bytes


class Vocabulary:
    """A trie of byte-string pieces. All 256 single bytes are included, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        all_pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in all_pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.size = len(all_pieces)
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, self.size, np.int32)
        self.piece_at[terminal_nodes] = np.arange(self.size)

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a tiktoken file, in which each line holds a base64-encoded piece and its rank."""
        with open(path, "rb") as rank_file:
            pieces = [
                base64.b64decode(line.split()[0]) for line in rank_file if line.strip()
            ]
        return cls([piece for piece in pieces if piece])


class Lattice:
    """The segmentation lattice for a batch of words, each prefixed with a space.

    ``ending[i, n - 1]`` is the id of the ``n``-byte piece ending at position ``i``, or the vocabulary size if there is
    none. Log probability tables hold negative infinity in that final sentinel row.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = utf8_bytes(words)
        # Each word has positions for its start, its leading space and its bytes; each stores the byte consumed to reach it.
        padded_bytes = np.insert(
            np.frombuffer(data, np.uint8), np.repeat(offsets[:-1], 2), ord(" ")
        )
        self.first = offsets[:-1] + 2 * np.arange(len(words))
        self.lengths = np.diff(offsets) + 1
        in_word = np.ones(len(padded_bytes) + 1, bool)
        in_word[self.first] = in_word[-1] = False

        columns = []
        positions = np.flatnonzero(in_word)
        nodes = np.zeros(len(positions), np.int64)
        while len(positions):
            nodes = (
                vocabulary.steps.get_indexer(nodes << 8 | padded_bytes[positions]) + 1
            )
            columns.append(np.full(len(padded_bytes), vocabulary.size, np.int32))
            columns[-1][positions] = vocabulary.piece_at[nodes]
            can_extend = (nodes > 0) & in_word[positions + 1]
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        self.ending = np.stack(columns, axis=1)

    def _steps(
        self, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the end positions, ids and start positions of the pieces ending at each byte offset in the words."""
        order = np.argsort(self.lengths)
        word_starts = self.first[order]
        lengths = self.lengths[order]
        piece_lengths = np.arange(1, self.ending.shape[1] + 1)[:, None]
        offsets = range(1, lengths[-1] + 1)
        for offset in reversed(offsets) if backwards else offsets:
            ends = word_starts[lengths.searchsorted(offset) :] + offset
            yield ends, self.ending[ends, :offset].T, ends - piece_lengths[:offset]

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros((len(self.ending), *log_probabilities.shape[1:]))
        for ends, piece_ids, starts in self._steps():
            path_scores = log_alpha.take(starts, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            max_scores = path_scores.max(axis=0)
            log_alpha[ends] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over segmentations, per column of ``log_probabilities``."""
        return self._forward(log_probabilities)[self.first + self.lengths]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighting words by ``weights``."""
        log_alpha = self._forward(log_probabilities)
        position_counts = np.zeros(len(log_alpha))
        edge_counts = np.zeros(self.ending.shape)
        position_counts[self.first + self.lengths] = weights
        for ends, piece_ids, starts in self._steps(backwards=True):
            incoming_counts = position_counts[ends] * np.exp(
                log_alpha[starts] + log_probabilities[piece_ids] - log_alpha[ends]
            )
            position_counts[starts] += incoming_counts
            edge_counts[ends, : len(incoming_counts)] = incoming_counts.T
        return np.bincount(
            self.ending.ravel(), edge_counts.ravel(), len(log_probabilities)
        )[:-1]
