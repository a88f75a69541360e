"""Count tokens per document without materializing the tokens.

The distinct pre-tokens of each block are inserted into a trie whose terminal nodes store the length
of their best segmentation. A document's token count is the sum over its pre-tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyloom.llm.arrays import slice_by_budget, row_sums
from tallyloom.llm.max_plus import (
    best_states,
    trim_chunks_to_states,
    split_into_chunks,
    transfer_matrices,
)
from tallyloom.llm.segmentation import (
    TRIE_BYTES,
    PreTokens,
    ScoredTrie,
    find_best_segmentations,
    with_leading_space,
)
from tallyloom.llm.texts import apply_text_udf, iter_block_slices, sanitize_text
from tallyloom.llm.vocabulary import Vocabulary

MAX_TRIE_DEPTH = 2**12
RUN_CHUNK_BYTES = 2**9


def _count_long_pretoken(pretoken: bytes, vocabulary: Vocabulary) -> int:
    """Count the tokens in a pre-token too long for a trie, chunk by chunk along its best path."""
    chunks = split_into_chunks(pretoken, RUN_CHUNK_BYTES, vocabulary.max_bytes)
    states = best_states(transfer_matrices(chunks, vocabulary))
    trimmed = trim_chunks_to_states(chunks, states[:-1], states[1:], vocabulary)
    blocks = iter_block_slices(trimmed, TRIE_BYTES // 8)
    return sum(
        len(find_best_segmentations(trimmed[block], vocabulary).values)
        for block in blocks
    )


def _count_block_tokens(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    pretokens = PreTokens(with_leading_space(column), vocabulary)
    sizes = pc.binary_length(pretokens.distinct).to_numpy()
    counts = np.zeros(len(sizes), np.int64)
    short_indices = np.flatnonzero(sizes <= MAX_TRIE_DEPTH)
    # Only very long texts have enough distinct pre-tokens to need more than one trie.
    for block in slice_by_budget(sizes[short_indices], TRIE_BYTES // 2):
        words = pretokens.distinct.take(short_indices[block])
        counts[short_indices[block]] = ScoredTrie(words, vocabulary).token_counts()
    for index in np.flatnonzero(sizes > MAX_TRIE_DEPTH):
        counts[index] = _count_long_pretoken(
            pretokens.distinct[index].as_py(), vocabulary
        )
    return pa.array(row_sums(counts[pretokens.codes], pretokens.offsets))


def token_count(vocabulary: Vocabulary) -> Column:
    """Return a column with the number of tokens in the best segmentation of `text`."""
    return apply_text_udf(
        partial(_count_block_tokens, vocabulary),
        "long",
        sanitize_text(),
        block_bytes=TRIE_BYTES,
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, computed over each row's full `text` without a shuffle.

    Null or empty text has 0 tokens. Duplicate rows are preserved, and empty input produces empty
    output. An existing `n_tokens` column is overwritten; other columns are preserved.
    """
    return docs.withColumn("n_tokens", token_count(vocabulary))
