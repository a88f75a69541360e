"""Compute the optimal segmentation of a long text as a max-plus matrix product over its chunks.

The state of a boundary between two chunks is the vocabulary piece that covers the first byte of the
second chunk. A chunk's transfer matrix holds the best path score from each left boundary state to
each right boundary state, or -inf if there is no path. The matrix product is associative, and once
the optimal states are known, each chunk can be segmented independently.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from tallyloom.llm.arrays import slice_by_budget
from tallyloom.llm.segmentation import (
    TRIE_BYTES,
    score_prefixes,
    find_forced_boundaries,
)
from tallyloom.llm.vocabulary import Vocabulary

# This byte never occurs in UTF-8, so it is the only possible state at the start and end of a text.
_PADDING_BYTE = b"\xff"


def split_into_chunks(text: bytes, chunk_bytes: int, margin: int) -> list[bytes]:
    """Split text at character boundaries into similar-sized chunks, plus `margin` bytes per side."""
    padded = _PADDING_BYTE * (margin + 1) + text + _PADDING_BYTE * margin
    length = len(text) + 1
    chunk_count = max(1, length // max(chunk_bytes, margin + 3))

    def find_boundary(chunk_index: int) -> int:
        offset = margin + length * chunk_index // chunk_count
        while padded[offset] & 0xC0 == 0x80:
            offset += 1
        return offset

    boundaries = map(find_boundary, range(chunk_count + 1))
    return [
        padded[start - margin : stop + margin] for start, stop in pairwise(boundaries)
    ]


def _states(
    chunk: bytes, vocabulary: Vocabulary, piece_ids: dict[bytes, int]
) -> Iterator[np.ndarray]:
    """Yield the starts, ends and IDs of the pieces covering the left boundary, then the right."""
    margin = vocabulary.max_bytes
    for boundary in (margin, len(chunk) - margin):
        is_forced = find_forced_boundaries(
            np.frombuffer(chunk, np.uint8, 2 * margin, boundary - margin), vocabulary
        )
        starts = range(boundary - is_forced[margin::-1].argmax(), boundary + 1)
        ends = range(boundary + 1, boundary + 2 + is_forced[margin + 1 :].argmax())
        spans = (
            (start, end, piece_ids.get(chunk[start:end]))
            for start in starts
            for end in ends
        )
        yield np.array([span for span in spans if span[2] is not None]).T


def _score_prefixes_in_blocks(
    queries: Sequence[tuple[bytes, np.ndarray]],
    costs: Sequence[int],
    vocabulary: Vocabulary,
) -> Iterator[np.ndarray]:
    for block in slice_by_budget(np.array(costs), TRIE_BYTES):
        strings, lengths = zip(*queries[block], strict=True)
        yield from score_prefixes(pa.array(strings, pa.binary()), lengths, vocabulary)


def transfer_matrices(
    chunks: Sequence[bytes], vocabulary: Vocabulary
) -> list[np.ndarray]:
    """Compute each chunk's transfer matrix, indexed by its left and right boundary states.

    All paths pass through the chunk's first forced boundary, so only the head before it is scored
    once per distinct state start offset. The tail, if any, is scored just once.
    """
    piece_ids = vocabulary.ids_by_piece()
    search_start = vocabulary.max_bytes + 1
    states = {
        chunk: tuple(_states(chunk, vocabulary, piece_ids))
        for chunk in dict.fromkeys(chunks)
    }
    queries, costs = [], []
    for chunk, ((starts, _, _), (_, ends, _)) in states.items():
        is_forced = find_forced_boundaries(np.frombuffer(chunk, np.uint8), vocabulary)
        split, starts = search_start + is_forced[search_start:].argmax(), np.unique(
            starts
        )
        queries += [
            (chunk[start:split], np.minimum(ends, split) - start) for start in starts
        ]
        queries.append((chunk[split:], np.maximum(ends - split, 0)))
        # Heads share few prefixes, so they use more trie memory than ordinary text.
        costs += [*(16 * (split - starts)), len(chunk) - split]

    results = _score_prefixes_in_blocks(queries, costs, vocabulary)
    matrices = {}
    for chunk, ((starts, _, entry_ids), (_, _, exit_ids)) in states.items():
        unique_starts, head_indices = np.unique(starts, return_inverse=True)
        *heads, (tail_scores, _, tail_last_ids) = islice(
            results, len(unique_starts) + 1
        )
        scores, first_ids, last_ids = np.stack(heads, axis=1)[:, head_indices]
        last_ids = np.where(tail_last_ids >= 0, tail_last_ids, last_ids)
        is_valid_path = (first_ids == entry_ids[:, None]) & (last_ids == exit_ids)
        scores_before_exit = scores + tail_scores - vocabulary.scores[exit_ids]
        matrices[chunk] = np.where(is_valid_path, scores_before_exit, -np.inf)
    return [matrices[chunk] for chunk in chunks]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring (max as addition, + as multiplication)."""
    return (left[:, :, None] + right).max(axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the state at each boundary along an optimal path, in text order.

    Adjacent matrices are multiplied in a tree reduction. Backtracking then uses the outer states
    of each pair to recover the state between them.
    """
    states = [0]
    if pairs := list(zip(matrices[::2], matrices[1::2])):
        products = [max_plus_product(*pair) for pair in pairs]
        outer_states = best_states(products + matrices[2 * len(pairs) :])
        for (left, right), (entry_state, exit_state) in zip(
            pairs, pairwise(outer_states)
        ):
            states += [
                int((left[entry_state] + right[:, exit_state]).argmax()),
                exit_state,
            ]
    return states + [0] * (len(matrices) % 2)


def trim_chunks_to_states(
    chunks: Sequence[bytes],
    entry_states: Sequence[int],
    exit_states: Sequence[int],
    vocabulary: Vocabulary,
) -> pa.Array:
    """Trim each chunk to the bytes to be segmented, given its entry and exit states."""
    piece_ids, trimmed = vocabulary.ids_by_piece(), []
    for chunk, entry_state, exit_state in zip(
        chunks, entry_states, exit_states, strict=True
    ):
        left, right = _states(chunk, vocabulary, piece_ids)
        trimmed.append(
            chunk[left[0, entry_state] : right[0, exit_state]].lstrip(_PADDING_BYTE)
        )
    return pa.array(trimmed, pa.binary())
