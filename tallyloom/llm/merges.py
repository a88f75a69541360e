"""Check which adjacent pieces are valid in a BPE encoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This
reduces merging, which has no fixed direction, to a left-to-right path search.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pandas as pd

NO_MERGE_RANK = 2**31 - 1


@dataclass(frozen=True)
class MergeRules:
    """Merge ranks for pairs of pieces, and the merge history of each piece.

    A history is a contiguous range of `steps` starting at `first_step`. Each step holds the piece's
    current leftmost and rightmost symbols and the rank of its next merge. `first_step` is -1 for
    pieces that are unreachable by merging.
    """

    pairs: pd.Index
    ranks: np.ndarray
    first_step: np.ndarray
    steps: np.ndarray

    def allow(
        self, left: np.ndarray, right: np.ndarray, cache: dict[int, bool]
    ) -> np.ndarray:
        """Return whether each pair is a valid BPE encoding, memoizing results in `cache`."""
        codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
        results = np.fromiter(
            map(cache.get, pairs.tolist(), repeat(-1)), np.int8, len(pairs)
        )
        if len(misses := pairs[results < 0]):
            results[results < 0] = computed = self._replay(
                misses >> 32, misses & NO_MERGE_RANK
            )
            cache.update(zip(misses.tolist(), computed.tolist(), strict=True))
        return results[codes] > 0

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both histories in rank order, rejecting pairs that merge across the boundary."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_step[left]
        right = self.first_step[right]
        leftmost, rightmost, next_rank = self.steps
        while len(pending):
            cross_rank = self.ranks[
                self.pairs.get_indexer(rightmost[left] << 32 | leftmost[right])
            ]
            left_rank = next_rank[left]
            right_rank = next_rank[right]
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_valid[pending[merges_across]] = False
            active = ~merges_across & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_valid


def _iter_merge_history(
    text: str, ranks: Mapping[str, int]
) -> Iterator[tuple[str, str, int]]:
    symbols, rank = list(text), None
    while rank != NO_MERGE_RANK:
        merges = [
            (ranks.get(a + b, NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(pairwise(symbols))
        ]
        rank, i = min(merges, default=(NO_MERGE_RANK, 0))
        yield symbols[0], symbols[-1], rank
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]


def build_merge_rules(
    ids: Mapping[str, int], ranks: Mapping[str, int], vocab_size: int
) -> MergeRules:
    """Build BPE rules that merge the lowest-ranked adjacent pair first, leftmost on ties.

    Ids below `vocab_size` that do not represent a piece, such as byte ids, never merge.
    """
    rank_by_pair = {
        ids[text[:i]] << 32 | ids[text[i:]]: rank
        for text, rank in ranks.items()
        for i in range(1, len(text))
        if text[:i] in ids and text[i:] in ids
    }
    first_step = np.zeros(vocab_size, np.int64)
    steps = [(vocab_size, vocab_size, NO_MERGE_RANK)]
    for text, piece_id in ids.items():
        history = list(_iter_merge_history(text, ranks))
        if history[-1][0] == text and all(char in ids for char in text):
            first_step[piece_id] = len(steps)
            steps += [(ids[first], ids[last], rank) for first, last, rank in history]
        else:
            first_step[piece_id] = -1
    pairs = pd.Index(list(rank_by_pair), np.int64)
    pair_ranks = np.array([*rank_by_pair.values(), NO_MERGE_RANK])
    return MergeRules(pairs, pair_ranks, first_step, np.array(steps).T.copy())
