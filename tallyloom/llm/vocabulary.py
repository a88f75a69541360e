"""Load SentencePiece models into lookup tables for vectorized tokenization."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.merges import MergeRules, build_merge_rules

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
SCORE_SCALE = 2**16
FALLBACK_PENALTY = 10


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 pieces and integer scores indexed by id, with lookup tables for matching them in text.

    `suffix_edges` is a trie of the reversed pieces: the key `256 * state + byte` is stored at index
    `next_state - 1`. `joinable` marks the byte pairs that occur within a piece. If `merges` is set,
    it restricts which pieces may be adjacent.
    """

    pieces: pa.Array
    scores: np.ndarray
    suffix_edges: pd.Index
    piece_at_state: np.ndarray
    joinable: np.ndarray
    max_bytes: int
    merges: MergeRules | None

    def ids_by_piece(self) -> dict[bytes, int]:
        """Map each piece that can appear in a segmentation to its id."""
        ids = self.piece_at_state[self.piece_at_state >= 0]
        return dict(
            zip(self.pieces.take(ids).to_numpy(False), ids.tolist(), strict=True)
        )


def build_vocabulary(
    pieces: Mapping[int, tuple[str, float]],
    byte_ids: Sequence[int],
    size: int,
    ranks: Mapping[str, int] | None = None,
) -> Vocabulary:
    """Build a vocabulary of `size` ids from (text, log-probability) pairs by id and 256 byte ids.

    Characters not covered by any piece use byte fallback, which costs more than any piece. Other
    ids, such as control symbols, are never emitted and map to empty text. `ranks` gives the BPE
    merge rank of each piece.
    """
    texts, scores = [b""] * size, np.zeros(size)
    fallback_score = min(score for _, score in pieces.values()) - FALLBACK_PENALTY
    for byte, piece_id in enumerate(byte_ids):
        texts[piece_id], scores[piece_id] = bytes([byte]), fallback_score * (
            byte & 0xC0 != 0x80
        )
    for piece_id, (text, score) in pieces.items():
        texts[piece_id], scores[piece_id] = text.encode(), score
    merges = ranks and build_merge_rules(
        {text: i for i, (text, _) in pieces.items()}, ranks, size
    )

    edges, terminals = {}, {}
    for piece_id in [
        *byte_ids,
        *(i for i in pieces if not merges or merges.first_step[i] >= 0),
    ]:
        state = 0
        for byte in reversed(texts[piece_id]):
            state = edges.setdefault(256 * state + byte, len(edges) + 1)
        terminals[state] = piece_id
    joinable = np.zeros(2**16, bool)
    joinable[
        [256 * first + second for text in texts for first, second in pairwise(text)]
    ] = True
    return Vocabulary(
        pa.array(texts, pa.binary()),
        np.round(scores * SCORE_SCALE).astype(np.int64),
        pd.Index(list(edges)),
        np.array(
            [terminals.get(state, -1) for state in range(len(edges) + 1)], np.int32
        ),
        joinable,
        max(map(len, texts)),
        merges,
    )


def load_vocabulary(
    model_path: str | None = None, as_unigram: bool = False
) -> Vocabulary:
    """Load a SentencePiece model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The model must be lossless: it uses byte fallback, and normalization only adds a leading space.
    Unigram models provide their own log-probabilities. BPE models have only ranks, so probabilities
    are assigned by Zipf's law and merge rules restrict which pieces may be adjacent. `as_unigram`
    lifts that restriction, giving the most likely segmentation instead of the BPE segmentation.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "A  ﬁ\t"
    normalized = model.normalize(probe).replace(SPACE_MARK, " ")
    if normalized != f" {probe}" or not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} does not keep texts as they are")

    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(check(i) for check in special_token_checks)
    ]
    texts = [piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
    scores = np.array(model.get_score(ids))
    ranks = None
    if (scores == scores.round()).all():
        ranks = None if as_unigram else dict(zip(texts, map(int, -scores), strict=True))
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = dict(zip(ids, zip(texts, scores, strict=True), strict=True))
    return build_vocabulary(pieces, byte_ids, len(model), ranks)
