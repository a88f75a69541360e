"""Find the optimal segmentation of strings into vocabulary pieces.

Strings are split into pre-tokens at boundaries that no piece can span. The distinct pre-tokens are
inserted into a trie and the Viterbi algorithm runs over its nodes, so the forward score of a shared
prefix is computed only once. Scores are integers, so sums are exact in any order.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    from_blobs,
    sizes_to_offsets,
    positions_within_rows,
    offsets_to_row_indices,
    find_run_offsets,
    stable_argsort,
    to_blobs,
    to_lists,
)
from tallyloom.llm.vocabulary import Vocabulary

TRIE_BYTES = 2**21


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Cast to bytes and prepend a space to non-empty texts so all words are tokenized alike."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    return pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
    )


def find_forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the byte boundaries that no piece can span, including both ends."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    return is_boundary


class PreTokens:
    """Strings split at forced boundaries, encoded as `codes` into sorted `distinct` pre-tokens."""

    def __init__(self, strings: pa.Array, vocabulary: Vocabulary):
        data, self.string_starts = from_blobs(strings, np.uint8)
        is_boundary = find_forced_boundaries(data, vocabulary)
        is_boundary[self.string_starts] = True
        self.starts = np.flatnonzero(is_boundary)
        self.offsets = np.searchsorted(self.starts, self.string_starts)
        encoded = to_blobs(data, self.starts).dictionary_encode()
        order = pc.array_sort_indices(encoded.dictionary).to_numpy()
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        self.distinct = encoded.dictionary.take(order)
        self.codes = ranks[encoded.indices.to_numpy()]


class ScoredTrie:
    """A trie of sorted, distinct words that stores the best segmentation of every prefix.

    Nodes are numbered breadth-first from the root (0), so each level is scored in one vectorized
    step. Ties are broken in favor of the segmentation with the longer last piece.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, self._offsets = from_blobs(words, np.uint8)
        positions, depths = self._insert(data)
        self._levels = list(pairwise((find_run_offsets(depths) + 1).tolist()))
        self._terminals = self._node_at[self._offsets[1:] - 1]
        self._scores = np.zeros(len(positions) + 1, np.int64)
        self._previous, self._last_piece = np.zeros((2, len(positions) + 1), np.int32)
        self._score_levels(
            self._pieces_ending_at(data, positions, depths, vocabulary), vocabulary
        )

    def _score_levels(self, edges: np.ndarray, vocabulary: Vocabulary) -> None:
        edge_offsets = np.append(0, find_run_offsets(edges[0]))
        pair_cache = {}
        for start, stop in self._levels:
            targets, sources, pieces = edges[
                :, edge_offsets[start] : edge_offsets[stop]
            ]
            group_starts = edge_offsets[start:stop] - edge_offsets[start]
            scores = self._scores[sources] + vocabulary.scores[pieces]
            if merges := vocabulary.merges:
                # The merge rules allow at most one piece besides the single-byte fallback.
                is_best = merges.allow(self._last_piece[sources], pieces, pair_cache)
                is_best |= sources == 0
            else:
                is_best = (
                    scores == np.maximum.reduceat(scores, group_starts)[targets - start]
                )
            best_edges = np.maximum.reduceat(
                is_best * np.arange(len(targets)), group_starts
            )
            self._scores[start:stop] = scores[best_edges]
            self._previous[start:stop] = sources[best_edges]
            self._last_piece[start:stop] = pieces[best_edges]

    def _insert(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte to its prefix's node, and return each node's byte position and depth."""
        sizes = np.diff(self._offsets)
        depths = positions_within_rows(self._offsets)
        prev_sizes = np.repeat(np.append(0, sizes)[:-1], sizes)
        is_mismatch = (depths >= prev_sizes) | (
            data != data[np.arange(len(data)) - prev_sizes]
        )
        mismatch_counts = sizes_to_offsets(is_mismatch)
        is_new = mismatch_counts[1:] > np.repeat(
            mismatch_counts[self._offsets[:-1]], sizes
        )
        level_order = stable_argsort(depths)
        self._node_at = np.empty(len(data), np.int32)
        self._node_at[level_order] = np.cumsum(is_new[level_order], dtype=np.int32)
        positions = level_order[is_new[level_order]]
        return positions, depths[positions] + 1

    def _pieces_ending_at(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        depths: np.ndarray,
        vocabulary: Vocabulary,
    ) -> np.ndarray:
        """Return (target node, source node, piece id) for each matching piece, sorted by target."""
        nodes = np.arange(1, len(positions) + 1)
        states = np.zeros(len(positions), np.int64)
        matches = []
        for length in count(1):
            states = (
                vocabulary.suffix_edges.get_indexer(256 * states + data[positions]) + 1
            )
            pieces = vocabulary.piece_at_state[states]
            hits = np.flatnonzero(pieces >= 0)
            sources = np.where(
                depths[hits] > length, self._node_at[positions[hits] - 1], 0
            )
            matches.append(np.array([nodes[hits], sources, pieces[hits]], np.int32))
            active = np.flatnonzero((states > 0) & (depths > length))
            if not len(active):
                break
            nodes = nodes[active]
            states = states[active]
            depths = depths[active]
            positions = positions[active] - 1
        edges = np.concatenate(matches, axis=1)
        return edges.take(np.argsort(edges[0], kind="stable"), axis=1)

    def prefixes(
        self, words: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each prefix's best score, first piece and last piece. Lengths must be positive."""
        nodes = self._node_at[self._offsets[words] + lengths - 1]
        return self._scores[nodes], self._first_piece[nodes], self._last_piece[nodes]

    @cached_property
    def _first_piece(self) -> np.ndarray:
        pieces = self._last_piece.copy()
        for start, stop in self._levels:
            previous = self._previous[start:stop]
            np.copyto(pieces[start:stop], pieces[previous], where=previous > 0)
        return pieces

    def token_counts(self) -> np.ndarray:
        """Count the pieces in each word's best segmentation without backtracking."""
        counts = np.zeros(len(self._scores), np.int64)
        for start, stop in self._levels:
            counts[start:stop] = counts[self._previous[start:stop]] + 1
        return counts[self._terminals]

    def token_ids(self) -> pa.ListArray:
        """Return the piece ids of each word's best segmentation by backtracking from its end."""
        offsets = sizes_to_offsets(self.token_counts())
        ids = np.empty(offsets[-1], np.int32)
        nodes = self._terminals
        positions = offsets[1:] - 1
        while len(nodes):
            ids[positions], nodes = self._last_piece[nodes], self._previous[nodes]
            nodes, positions = nodes[nodes > 0], positions[nodes > 0] - 1
        return to_lists(ids, offsets)


def find_best_segmentations(strings: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the piece ids of the best segmentation of each string."""
    pretokens = PreTokens(strings, vocabulary)
    piece_ids = (
        ScoredTrie(pretokens.distinct, vocabulary).token_ids().take(pretokens.codes)
    )
    return to_lists(piece_ids.values, piece_ids.offsets.to_numpy()[pretokens.offsets])


def score_prefixes(
    strings: pa.Array, lengths: Sequence[np.ndarray], vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Return each string's best scores, first pieces and last pieces at the given prefix lengths.

    An empty prefix has score 0 and piece id -1.
    """
    pretokens = PreTokens(strings, vocabulary)
    trie = ScoredTrie(pretokens.distinct, vocabulary)
    sizes = np.diff(pretokens.starts)
    cum_scores = sizes_to_offsets(trie.prefixes(pretokens.codes, sizes)[0])
    offsets = sizes_to_offsets(list(map(len, lengths)))
    lengths = np.concatenate(lengths)
    result = np.tile([[0], [-1], [-1]], len(lengths))
    non_empty = lengths > 0
    first = pretokens.offsets[offsets_to_row_indices(offsets)[non_empty]]
    lengths = lengths[non_empty]
    ends = pretokens.starts[first] + lengths
    last = np.searchsorted(pretokens.starts, ends) - 1
    scores, _, last_pieces = trie.prefixes(
        pretokens.codes[last], ends - pretokens.starts[last]
    )
    first_pieces = trie.prefixes(
        pretokens.codes[first], np.minimum(lengths, sizes[first])
    )[1]
    result[:, non_empty] = (
        cum_scores[last] - cum_scores[first] + scores,
        first_pieces,
        last_pieces,
    )
    return np.split(result, offsets[1:-1], axis=1)
