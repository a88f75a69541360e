"""Score documents with an n-gram model whose counts are stored in a log-frequency Bloom filter.

The model uses interpolated absolute discounting with a discount of 1. Let r be an n-gram's count
minus one, R the sum of r over the words that follow a context h, and T the number of such words:

    P(w | h) = (r(h w) + T(h) * P(w | shorter h)) / (R(h) + T(h))

The recursion ends at an add-one unigram estimate from exact word counts. A singleton n-gram has
r = 0, and a context with R = 0 backs off to the lower order, so neither is stored in the filter.

The model is a materialized table, sharded by hash range, that grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    from_blobs,
    sizes_to_offsets,
    representative_indices,
    pack_by_bucket,
    positions_within_rows,
    row_sums,
    mix64,
    to_blobs,
)
from tallyloom.llm.frequency_filter import build_filter, estimate_counts
from tallyloom.llm.texts import (
    BLOCK_BYTES,
    TextBuffer,
    split_batches,
    sanitize_text,
    with_text_columns,
)
from tallyloom.storage import materialize, materialize_with_metric

TEXT_BYTES_PER_SHARD = 8 * 2**20
COUNTING_BLOCK_BYTES = 4 * BLOCK_BYTES
MAX_UNMERGED_RECORDS = 2**20
MAX_BROADCAST_BYTES = 192 * 2**20

SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

_END_TOKEN = np.uint64(1)
# Statistics for each n-gram: the exact count (unigrams only), followed by r, R and T.
_NGRAM_STATS_DTYPE = np.dtype(
    [("count", "i8"), ("repeats", "f8"), ("continued", "f8"), ("followers", "f8")]
)
_COUNT_COLUMNS = ("word_counts", "gram_counts", "continued")
_PACKED_COUNTS_SCHEMA = (
    "bucket long, keys binary, word_counts binary, gram_counts binary, continued binary"
)


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: materialized `shards`, their count and size, and training token counts."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    order: int
    tokens: int
    distinct_tokens: int


def _extend_ngram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute each n-gram's key from its context key and 32 bits of its last word's hash."""
    return mix64(contexts * GOLDEN_GAMMA + words.astype(np.uint32))


class _Ngrams:
    """Keys of the n-grams ending at each token in a batch of texts, with one array per order.

    Each text is prefixed with an end token that is used only as context and excluded from `tokens`.
    """

    def __init__(self, column: pa.Array, order: int):
        words = TextBuffer(pc.ascii_lower(column)).words()
        self.offsets = sizes_to_offsets(np.diff(words.offsets) + 1)
        self.history = positions_within_rows(self.offsets) + 1
        self.tokens = np.arange(len(self.history)) + np.cumsum(self.history == 1)
        unigrams = np.full(len(self.tokens) + len(column), _END_TOKEN)
        unigrams[np.arange(len(words.rows)) + 2 * words.rows + 1] = words.hashes()
        self.keys = [unigrams]
        for _ in range(1, order):
            self.keys.append(_extend_ngram_keys(np.roll(self.keys[-1], 1), unigrams))

    def ending(self, order: int) -> np.ndarray:
        """Return the indices of tokens with enough context to end an n-gram of this order."""
        return np.flatnonzero(self.history >= order - 1)


def _pack_counts(
    shard_count: int, keys: np.ndarray, **counts: np.ndarray
) -> pa.RecordBatch:
    columns = {
        name: counts.get(name, np.zeros(len(keys))).astype(np.int64)
        for name in _COUNT_COLUMNS
    }
    return pack_by_bucket(hash_to_bucket(keys, shard_count), keys=keys, **columns)


def _count_words(
    shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, COUNTING_BLOCK_BYTES):
        ngrams = _Ngrams(block["text"], 1)
        codes, words = pd.factorize(ngrams.keys[0][ngrams.tokens])
        yield _pack_counts(shard_count, words, word_counts=np.bincount(codes))


def _count_ngrams(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per block, bucketing by the full n-gram to avoid skew from frequent contexts."""
    for block in split_batches(batches, COUNTING_BLOCK_BYTES):
        ngrams = _Ngrams(block["text"], order)
        positions = ngrams.tokens[ngrams.ending(order)]
        codes, keys = pd.factorize(ngrams.keys[-1][positions])
        positions = positions[representative_indices(codes, len(keys))]
        yield pack_by_bucket(
            hash_to_bucket(keys, buckets),
            contexts=ngrams.keys[-2][positions - 1],
            words=ngrams.keys[0][positions].astype(np.uint32),
            counts=np.bincount(codes).astype(np.uint32),
        )


def _sum_counts_by_key(
    batches: Iterator[pa.RecordBatch],
    keys: Mapping[str, type],
    counts: Mapping[str, type],
) -> list[np.ndarray]:
    """Aggregate packed batches by key, returning the key columns followed by the summed counts.

    A frequent key appears in every block, so records are merged incrementally to limit memory use.
    """
    buffered = []

    def merge() -> None:
        columns = [np.concatenate(chunks) for chunks in zip(*buffered, strict=True)]
        buffered.clear()
        codes, unique_keys = pd.factorize(
            reduce(_extend_ngram_keys, columns[: len(keys)])
        )
        indices = representative_indices(codes, len(unique_keys))
        sums = (
            np.bincount(codes, column).astype(np.int64)
            for column in columns[len(keys) :]
        )
        buffered.append([*(column[indices] for column in columns[: len(keys)]), *sums])

    for batch in batches:
        if sum(len(columns[0]) for columns in buffered[1:]) > MAX_UNMERGED_RECORDS:
            merge()
        buffered.append(
            [
                from_blobs(batch[name], dtype)[0]
                for name, dtype in (keys | counts).items()
            ]
        )
    merge()
    return buffered[0]


def _count_repeated_ngrams(
    shard_count: int, bucket: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counts of n-grams seen more than once, then their contributions to each context's R."""
    totals = _sum_counts_by_key(
        bucket, {"contexts": np.uint64, "words": np.uint32}, {"counts": np.uint32}
    )
    contexts, words, counts = (column[totals[2] > 1] for column in totals)
    yield _pack_counts(
        shard_count, _extend_ngram_keys(contexts, words), gram_counts=counts
    )
    codes, contexts = pd.factorize(contexts)
    yield _pack_counts(shard_count, contexts, continued=np.bincount(codes, counts - 1))


def _build_shard(
    shard: tuple[pa.Scalar, ...], tallies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, word_counts, ngram_counts, context_repeats = _sum_counts_by_key(
        tallies, {"keys": np.uint64}, dict.fromkeys(_COUNT_COLUMNS, np.int64)
    )
    # Every occurrence of a context is followed by a token, so its count is R + T.
    follower_counts = np.where(
        context_repeats > 0, word_counts + ngram_counts - context_repeats, 0
    )
    cells = build_filter(
        np.concatenate([keys, keys + 1, keys + 2]),
        np.concatenate([ngram_counts - 1, context_repeats, follower_counts]),
    )
    word_indices = np.flatnonzero(word_counts)
    word_indices = word_indices[np.argsort(keys[word_indices])]
    arrays = {
        "words": keys[word_indices],
        "word_counts": word_counts[word_indices],
        "cells": cells,
    }
    blobs = {name: [values.tobytes()] for name, values in arrays.items()}
    yield pa.record_batch(
        {"shard": list(shard), "tokens": [word_counts.sum()], **blobs}
    )


def fit_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Fit a model on all n-grams up to `order` in each row's full `text`, with one scan per order.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each row.
    Null text is treated as empty, and duplicate rows are counted each time they occur.
    """
    texts = docs.select(sanitize_text())
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = text_bytes // TEXT_BYTES_PER_SHARD + 1

    def count_repeated(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_repeated_ngrams(shard_count, bucket)

    def count_for_order(ngram_order: int) -> DataFrame:
        if ngram_order == 1:
            return texts.mapInArrow(
                partial(_count_words, shard_count), _PACKED_COUNTS_SCHEMA
            )
        partial_counts = texts.mapInArrow(
            partial(_count_ngrams, ngram_order, shard_count),
            "bucket long, contexts binary, words binary, counts binary",
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            count_repeated, _PACKED_COUNTS_SCHEMA
        )

    shards = materialize(
        reduce(DataFrame.union, map(count_for_order, range(1, order + 1)))
        .groupBy("bucket")
        .applyInArrow(
            _build_shard,
            "shard long, tokens long, words binary, word_counts binary, cells binary",
        ),
        "ngram-model",
    )
    metrics = col("tokens"), octet_length("words"), octet_length("cells")
    token_count, word_bytes, cell_bytes = shards.agg(
        *(zeroifnull(F.sum(c)) for c in metrics)
    ).first()
    size_bytes = 2 * word_bytes + cell_bytes
    return NgramModel(
        shards, shard_count, size_bytes, order, token_count, word_bytes // 8
    )


def _concat_shards(
    fetch_columns: Callable[[list[str]], pa.Table], shard_count: int
) -> tuple[np.ndarray, ...]:
    """Concatenate shards into sorted word hashes, word counts, filter cells and cell offsets.

    Columns are fetched one at a time so that at most one is duplicated in memory.
    """
    sizes = np.zeros(shard_count, np.int64)

    def concat_column(name: str) -> np.ndarray:
        shard_ids, blobs = fetch_columns(["shard", name]).columns
        chunks = [np.frombuffer(blob.as_buffer(), np.uint64) for blob in blobs]
        sizes[shard_ids.to_numpy() % shard_count] = list(map(len, chunks))
        return np.concatenate(
            [np.zeros(0, np.uint64), *(chunks[i] for i in np.argsort(shard_ids))]
        )

    counts = concat_column("word_counts")
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return (
        concat_column("words"),
        counts,
        concat_column("cells"),
        sizes_to_offsets(sizes),
    )


def _lookup_ngram_stats(
    arrays: tuple[np.ndarray, ...], order: int, keys: np.ndarray, lengths: np.ndarray
):
    """Return a `_NGRAM_STATS_DTYPE` record per n-gram, with 0 in fields unused at its length."""
    words, word_counts, cells, offsets = arrays
    stats = np.zeros(len(keys), _NGRAM_STATS_DTYPE)
    shard_ids = hash_to_bucket(keys, len(offsets) - 1)
    sizes = np.diff(offsets)[shard_ids]

    def probe_filter(field: str, salt: int, mask: np.ndarray) -> None:
        indices = np.flatnonzero(mask & (sizes > 0))
        starts = offsets[shard_ids[indices]]
        stats[field][indices] = estimate_counts(
            cells, starts, sizes[indices], keys[indices] + salt
        )

    probe_filter("repeats", 0, lengths > 1)
    probe_filter(
        "continued", 1, (lengths < order) & ((lengths == 1) | (stats["repeats"] > 0))
    )
    probe_filter("followers", 2, stats["continued"] > 0)
    if len(words):
        indices = np.flatnonzero(lengths == 1)
        indices = indices[np.argsort(keys[indices])]
        positions = np.searchsorted(words, keys[indices]) % len(words)
        stats["count"][indices] = np.where(
            words[positions] == keys[indices], word_counts[positions], 0
        )
    return stats


def _score(
    order: int, add_one_total: int, look_up: Callable[..., np.ndarray], column: pa.Array
) -> dict:
    ngrams = _Ngrams(column, order)

    def lookup_stats(length: int) -> np.ndarray:
        codes, keys = pd.factorize(ngrams.keys[length - 1])
        return look_up(keys, np.full(len(keys), length, np.uint8)).take(codes)

    lower_order_stats = lookup_stats(1)
    counts = lower_order_stats["count"][ngrams.tokens]
    unigram_probs = (counts + 1) / add_one_total
    probs = unigram_probs.copy()
    max_repeats = np.maximum(counts - 1.0, 0)
    for length in range(2, order + 1):
        stats = lookup_stats(length)
        indices = ngrams.ending(length)
        indices = indices[
            lower_order_stats["followers"][ngrams.tokens[indices] - 1] > 0
        ]
        context_stats = lower_order_stats.take(ngrams.tokens[indices] - 1)
        # An n-gram cannot be more frequent than its parts, so capping removes most false positives.
        repeats = np.minimum(stats["repeats"][ngrams.tokens], max_repeats)
        discounted_counts = np.minimum(repeats[indices], context_stats["continued"])
        probs[indices] = (
            discounted_counts + context_stats["followers"] * probs[indices]
        ) / (context_stats["continued"] + context_stats["followers"])
        lower_order_stats, max_repeats = stats, repeats
    return {
        "n_tokens": np.diff(ngrams.offsets),
        "n_known": row_sums(counts > 0, ngrams.offsets),
        "base_score": row_sums(np.log10(unigram_probs), ngrams.offsets),
        "score": row_sums(np.log10(probs), ngrams.offsets),
    }


def _lookup_broadcast_stats(
    shared: Broadcast, order: int, keys: np.ndarray, lengths: np.ndarray
):
    return _lookup_ngram_stats(shared.value, order, keys, lengths)


def _build_lookup_requests(order: int, shard_count: int, block: pa.Table) -> pa.Table:
    keys_by_order = [
        pd.unique(keys) for keys in _Ngrams(block["text"].combine_chunks(), order).keys
    ]
    keys = np.concatenate(keys_by_order)
    lengths = np.repeat(
        np.arange(1, order + 1, dtype=np.uint8), list(map(len, keys_by_order))
    )
    requests = pa.table(
        pack_by_bucket(hash_to_bucket(keys, shard_count), keys=keys, lengths=lengths)
    )
    return requests.append_column("block", pa.repeat(block["block"][0], len(requests)))


def _resolve_lookup_requests(
    order: int, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    keys, offsets = from_blobs(requests["keys"], np.uint64)
    lengths = from_blobs(requests["lengths"], np.uint8)[0]
    stats = _lookup_ngram_stats(_concat_shards(shard.select, 1), order, keys, lengths)
    is_known = stats != np.zeros(1, _NGRAM_STATS_DTYPE)
    offsets = sizes_to_offsets(row_sums(is_known, offsets))
    blobs = {
        "keys": to_blobs(keys[is_known], offsets),
        "facts": to_blobs(stats[is_known], offsets),
    }
    return pa.table({"block": requests["block"], **blobs})


def _score_from_lookups(
    score: Callable[..., dict], block: pa.Table, answers: pa.Table
) -> pa.Table:
    key_index = pd.Index(from_blobs(answers["keys"], np.uint64)[0])
    stats = np.append(
        from_blobs(answers["facts"], _NGRAM_STATS_DTYPE)[0],
        np.zeros(1, _NGRAM_STATS_DTYPE),
    )
    scores = score(
        lambda keys, _: stats[key_index.get_indexer(keys)],
        block["text"].combine_chunks(),
    )
    return pa.table({"number": block["number"], **scores})


def _score_with_shuffle(
    docs: DataFrame, model: NgramModel, score: Callable[..., dict]
) -> DataFrame:
    """Score texts by shuffling each block's distinct n-grams to the model shards for lookup."""
    order = model.order
    shard_count = model.shard_count
    score_columns = StructType.fromDDL(SCORE_SCHEMA).names
    docs_with_ids = docs.drop(*score_columns).select(
        struct("*").alias("row"), monotonically_increasing_id().alias("number")
    )
    size_metric = F.sum(zeroifnull(octet_length("row.text")) + 1)
    rows, text_bytes = materialize_with_metric(
        docs_with_ids, "scored-rows", size_metric
    )
    block_count = text_bytes // COUNTING_BLOCK_BYTES + 1
    block_id = pmod(xxhash64("number"), lit(block_count)).alias("block")

    def group_by_block():
        texts = rows.select("number", "row.text")
        return texts.select("number", sanitize_text(), block_id).groupBy("block")

    # Salt the requests and replicate the shards when the input is much larger than the training set.
    salt_count = math.ceil(
        block_count * COUNTING_BLOCK_BYTES / (2 * shard_count * TEXT_BYTES_PER_SHARD)
    )
    requests = group_by_block().applyInArrow(
        lambda texts: _build_lookup_requests(order, shard_count, texts),
        "bucket long, keys binary, lengths binary, block long",
    )
    salted_shards = model.shards.withColumn(
        "lane", explode(sequence(lit(0), lit(salt_count - 1)))
    )
    responses = (
        requests.withColumn("lane", (col("block") % salt_count).cast("int"))
        .groupBy("bucket", "lane")
        .cogroup(salted_shards.groupBy("shard", "lane"))
        .applyInArrow(
            lambda shard_requests, shard: _resolve_lookup_requests(
                order, shard_requests, shard
            ),
            "block long, keys binary, facts binary",
        )
    )
    scores = (
        group_by_block()
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda texts, lookups: _score_from_lookups(score, texts, lookups),
            f"number long, {SCORE_SCHEMA}",
        )
    )
    return rows.join(scores, "number").select("row.*", *score_columns)


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Score each row's full `text` and add the columns in `SCORE_SCHEMA`.

    `score` is the text's log10 probability under the model, and `base_score` is the same under the
    add-one unigram model alone. `n_known` counts the tokens seen in training. Models of up to
    `max_broadcast_bytes` are broadcast. Larger models use shuffle lookups, with identical results.

    Null or empty text contains only the end token. A model fitted on no rows scores every text 0.
    Duplicate rows are preserved, and empty input produces empty output. Existing columns are kept
    unless a score column has the same name.
    """
    score = partial(_score, model.order, model.tokens + model.distinct_tokens + 1)
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shuffle(docs, model, score)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _concat_shards(
            lambda columns: model.shards.select(columns).toArrow(), model.shard_count
        )
    )
    look_up = partial(_lookup_broadcast_stats, broadcast_model, model.order)
    return with_text_columns(docs, partial(score, look_up), SCORE_SCHEMA)
