"""Encode documents as SentencePiece token ids and decode them back to text.

Oversized documents are segmented in parallel. Their chunks are distributed across the cluster and
reduced to transfer matrices, a max-plus scan over the matrices finds where the best path crosses
each chunk boundary, and each chunk is then backtracked independently. Every other document is a
single chunk with known boundary states and is encoded without a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyloom.llm.arrays import slice_by_budget, from_blobs, sizes_to_offsets, to_blobs
from tallyloom.llm.max_plus import (
    best_states,
    trim_chunks_to_states,
    split_into_chunks,
    transfer_matrices,
)
from tallyloom.llm.segmentation import (
    TRIE_BYTES,
    find_best_segmentations,
    with_leading_space,
)
from tallyloom.llm.texts import BLOCK_BYTES, apply_text_udf, sanitize_text
from tallyloom.llm.vocabulary import Vocabulary
from tallyloom.storage import materialize_lookup_table, materialize


def _encode_unchunked(vocabulary: Vocabulary, column: pa.Array) -> pa.Array:
    ids = find_best_segmentations(with_leading_space(column), vocabulary)
    return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=column.is_null())


def _chunk_texts(chunk_bytes: int, margin: int, column: pa.Array) -> pa.Array:
    texts = with_leading_space(column).tolist()
    return pa.array(split_into_chunks(text, chunk_bytes, margin) for text in texts)


def _compute_transfer_matrices(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    return pa.array(
        matrix.tolist() for matrix in transfer_matrices(chunks.tolist(), vocabulary)
    )


def _scan(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("part")
    states = best_states([np.array(matrix) for matrix in chunks["matrix"].to_pylist()])
    return pa.table(
        {
            "giant": chunks["giant"],
            "part": chunks["part"],
            "entry": states[:-1],
            "exit": states[1:],
        }
    )


def _trace_back(vocabulary: Vocabulary, *chunks_and_states: pa.Array) -> pa.Array:
    strings = trim_chunks_to_states(
        *(column.tolist() for column in chunks_and_states), vocabulary
    )
    return find_best_segmentations(strings, vocabulary)


def _encode_by_scan(
    oversized_docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return `others` and `token_ids` per `text`, materializing chunks to parallelize the work."""
    split_texts = partial(_chunk_texts, chunk_bytes, vocabulary.max_bytes)
    chunk = col("chunk")
    indexed_chunks = posexplode_outer(
        apply_text_udf(split_texts, "array<binary>", col("text"))
    )
    chunks = materialize(
        oversized_docs.withColumn("giant", monotonically_increasing_id())
        .select("giant", "others", indexed_chunks.alias("part", "chunk"))
        .withColumn("others", when(col("part") == 0, col("others"))),
        "chunks",
    )
    matrix = apply_text_udf(
        partial(_compute_transfer_matrices, vocabulary),
        "array<array<double>>",
        chunk,
        block_bytes=TRIE_BYTES,
    )
    states = (
        chunks.select("giant", "part", matrix.alias("matrix"))
        .groupBy("giant")
        .applyInArrow(_scan, "giant long, part int, entry long, exit long")
    )
    state_cols = col("entry"), col("exit")
    ids = apply_text_udf(
        partial(_trace_back, vocabulary),
        "array<int>",
        chunk,
        *state_cols,
        block_bytes=TRIE_BYTES
    )
    ordered_ids = sort_array(collect_list(struct("part", "ids")))["ids"]
    return (
        chunks.join(materialize_lookup_table(states, "states"), ["giant", "part"])
        .select("giant", "others", "part", ids.alias("ids"))
        .groupBy("giant")
        .agg(
            any_value("others", True).alias("others"),
            flatten(ordered_ids).alias("token_ids"),
        )
        .drop("giant")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    giant_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
) -> DataFrame:
    """Replace `text` with `token_ids`, its best segmentation under the model.

    The ids match the SentencePiece library except for its whitespace marker, U+2581. The library
    treats it as a space; here it is encoded as bytes so that every text round-trips.

    Texts longer than `giant_bytes` use the parallel scan, in chunks of `chunk_bytes`. The result is
    the same, except that ties between unigram segmentations may be broken differently.

    Null text yields null and empty text yields an empty array. Each input row produces one output
    row, including duplicate rows or ids, so empty input yields empty output. Other columns are
    preserved, but an existing `token_ids` column is overwritten.
    """
    rows = docs.drop("token_ids").select(
        sanitize_text(), struct("*").withField("text", lit("")).alias("others")
    )
    is_oversized = zeroifnull(octet_length("text")) > giant_bytes
    unchunked_ids = apply_text_udf(
        partial(_encode_unchunked, vocabulary),
        "array<int>",
        col("text"),
        block_bytes=TRIE_BYTES,
    )
    return (
        rows.filter(~is_oversized)
        .select("others", unchunked_ids.alias("token_ids"))
        .union(_encode_by_scan(rows.filter(is_oversized), vocabulary, chunk_bytes))
        .select("others.*", "token_ids")
        .drop("text")
    )


def _decode_batches(
    pieces: pa.Array, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for batch in batches:
        sizes = batch.value_lengths().fill_null(0).to_numpy()
        for block in slice_by_budget(sizes, BLOCK_BYTES):
            ids = batch[block].flatten().fill_null(-1).to_numpy()
            decoded = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
            data, starts = from_blobs(decoded.fill_null("�".encode()), np.uint8)
            texts = to_blobs(data, starts[sizes_to_offsets(sizes[block])])
            texts = pc.if_else(
                pc.starts_with(texts, " "), pc.binary_slice(texts, 1, 2**31), texts
            )
            yield pc.if_else(batch[block].is_valid(), texts, None)


def decode_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. Ids produced by `encode` decode to exactly the original text.

    Null input yields null, and control ids produce no text. Null ids, out-of-vocabulary ids and
    invalid UTF-8 sequences are each replaced with U+FFFD.
    """
    pieces = vocabulary.pieces

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode_batches(pieces, batches)

    return make_valid_utf8(decode_udf(token_ids).cast("string"))
