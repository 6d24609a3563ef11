"""Compute a word's marginal probability by summing over all of its subword segmentations.

A lattice has a node after every byte and an edge for every piece that matches between two nodes.
A *cut node* (``is_joint``) is a node that no edge spans, so a word's probability factorises over
the segments between its cut nodes. The forward and backward passes advance one byte at a time but
are vectorised across all segments, which keeps them fast on text without spaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_utf8_buffer,
)

_LATTICE_BYTES = 1 << 17
_SPACE = 0x20


@dataclass(frozen=True, eq=False)
class UnigramVocabulary:
    """A fixed vocabulary of byte strings with natural log probabilities. A space starts a word."""

    log_probs: np.ndarray
    # Trie of reversed pieces: entry n is parent * 256 + byte and points to node n + 1.
    trie: pd.Index
    # Piece IDs on the path to each trie node; these pieces all end at the same byte of a word.
    endings: pa.Array
    # Byte length of each piece, and of the longest piece in each trie node's ``endings``.
    lengths: np.ndarray
    reaches: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> UnigramVocabulary:
        """Normalise positive weights. Missing bytes get the minimum, so any word is segmentable."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([value]): min_weight for value in range(256)} | dict(weights)
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        nodes, transitions, node_pieces = {b"": 0}, [], [[]]
        for suffix in (
            piece[start:] for piece in weights for start in reversed(range(len(piece)))
        ):
            if suffix not in nodes:
                parent, nodes[suffix] = nodes[suffix[1:]], len(nodes)
                transitions.append(parent * 256 + suffix[0])
                node_pieces.append(
                    node_pieces[parent]
                    + ([piece_ids[suffix]] if suffix in piece_ids else [])
                )
        probs = np.array([*weights.values()]) / sum(weights.values())
        lengths = np.array([*map(len, weights)], np.int32)
        max_lengths = np.array(
            [lengths[ids[-1]] if ids else 0 for ids in node_pieces], np.int32
        )
        node_pieces = pa.array(node_pieces, pa.list_(pa.int32()))
        return cls(
            np.log(probs), pd.Index(transitions), node_pieces, lengths, max_lengths
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the pieces of a SentencePiece model that can occur in a lowercased word.

        Unigram scores are log probabilities. BPE scores are integers (negated merge ranks) and
        are converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        scores = {
            model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i)
            for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        valid_pieces = [
            piece
            for piece in scores
            if piece == piece.lower() and b" " not in piece[1:]
        ]
        values = np.array([scores[piece] for piece in valid_pieces])
        weights = (
            1 / (1 - values) if (values == values.round()).all() else np.exp(values)
        )
        return cls.from_weights(dict(zip(valid_pieces, weights)))

    def reweighted(self, weights: np.ndarray) -> UnigramVocabulary:
        """Return a copy with piece probabilities proportional to ``weights``."""
        return replace(self, log_probs=np.log(weights / weights.sum()))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability summed over all segmentations."""
        batch_marginals = [
            _Lattice(self, words[batch]).log_marginals()
            for batch in _cache_sized_slices(words)
        ]
        return np.concatenate([np.empty(0), *batch_marginals])

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word counts."""
        batch_counts = (
            _Lattice(self, words[batch]).flows(counts[batch])
            for batch in _cache_sized_slices(words)
        )
        return sum(batch_counts, np.zeros(len(self.log_probs)))


def _cache_sized_slices(words: pa.Array) -> Iterator[slice]:
    """Split words into contiguous slices whose lattices fit in the CPU cache."""
    _, starts = np.unique(
        to_utf8_buffer(words)[1][:-1] // _LATTICE_BYTES, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(words)])
    )


class _Lattice:
    """Concatenated lattices for a batch of words, with their forward log probabilities."""

    def __init__(self, vocab: UnigramVocabulary, words: pa.Array):
        data, offsets = to_utf8_buffer(words)
        # Prefix each word with a start node and the leading space of its first piece.
        data = np.insert(data, np.repeat(offsets[:-1], 2), _SPACE)
        offsets = offsets + 2 * np.arange(len(offsets))
        self.owners = offsets_to_segment_ids(offsets)
        self.n_pieces = len(vocab.log_probs)
        trie_nodes = _deepest_trie_nodes(
            vocab.trie, data, np.arange(len(data)) - offsets[self.owners]
        )
        self.is_joint, depths = _find_lattice_segments(vocab.reaches[trie_nodes])

        nodes = np.argsort(depths, kind="stable")[len(words) :]
        incoming_edges = vocab.endings.take(trie_nodes[nodes])
        edge_offsets = incoming_edges.offsets.to_numpy()
        self.labels = incoming_edges.values.to_numpy()
        self.targets = np.repeat(nodes, np.diff(edge_offsets))
        self.sources = self.targets - vocab.lengths[self.labels]
        # Start every segment from the first word's start node, so each is scored independently.
        self.sources[self.is_joint[self.sources]] = 0
        self.weights = vocab.log_probs[self.labels]
        level_offsets = lengths_to_offsets(np.bincount(depths)[1:])
        self.levels_at = edge_offsets[level_offsets]

        self.forward = np.zeros(len(data))
        for start, end in pairwise(level_offsets):
            edges = slice(edge_offsets[start], edge_offsets[end])
            path_log_probs = self.forward[self.sources[edges]] + self.weights[edges]
            edge_starts = edge_offsets[start:end] - edges.start
            self.forward[nodes[start:end]] = np.logaddexp.reduceat(
                path_log_probs, edge_starts
            )

    def log_marginals(self) -> np.ndarray:
        return np.bincount(self.owners, self.forward * self.is_joint)

    def flows(self, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by propagating word counts backward from each cut node."""
        edge_counts = np.exp(
            self.forward[self.sources] + self.weights - self.forward[self.targets]
        )
        node_counts = np.where(self.is_joint, counts[self.owners], 0.0)
        for end, start in pairwise(self.levels_at[::-1]):
            edge_counts[start:end] *= node_counts[self.targets[start:end]]
            node_counts[self.sources[start:end]] += edge_counts[start:end]
        return np.bincount(self.labels, edge_counts, self.n_pieces)


def _find_lattice_segments(
    max_edge_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cut-node mask and depths within segments, given each longest incoming edge."""
    nodes = np.arange(len(max_edge_lengths))
    earliest_sources = np.minimum.accumulate((nodes - max_edge_lengths)[::-1])[::-1]
    is_cut_node = np.append(earliest_sources[1:] >= nodes[:-1], True)
    last_cut_nodes = np.maximum.accumulate(nodes * is_cut_node)
    return is_cut_node, np.where(
        max_edge_lengths > 0, nodes - np.roll(last_cut_nodes, 1), 0
    )


def _deepest_trie_nodes(
    trie: pd.Index, data: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return the deepest trie node matched backward from each byte, staying within its word."""
    nodes = np.zeros(len(data), np.int64)
    active = np.arange(len(data))
    for lookback in count():
        active = active[depths[active] > lookback]
        if not len(active):
            return nodes
        children = trie.get_indexer(nodes[active] * 256 + data[active - lookback]) + 1
        active = active[children > 0]
        nodes[active] = children[children > 0]
