"""Reduce documents to the word shingles they share with other documents, rarest first.

A shingle unique to one set cannot contribute to an overlap, so it is only counted. The rest are
encoded as tokens, with the log document frequency in the high bits and the shingle hash in the low
bits. Sorting tokens numerically therefore gives a global ordering from rare to frequent.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.arrays import (
    GOLDEN_GAMMA,
    hash_to_bucket,
    from_blobs,
    sizes_to_offsets,
    pack_by_bucket,
    row_sums,
    find_run_offsets,
    mix64,
    stable_argsort,
    to_blobs,
    to_lists,
)
from tallyloom.llm.texts import BLOCK_BYTES, TextBuffer, split_batches, sanitize_text
from tallyloom.session import shuffle_partitions
from tallyloom.storage import materialize_lookup_table, materialize_with_metric

HASH_BITS = 58
POSTINGS_PER_BUCKET = 2**20
MAX_HOT_SHINGLES = 2**18
MIN_HOT_DOC_FREQ_PER_BLOCK = 4
SHINGLE_BLOCK_BYTES = 2 * BLOCK_BYTES
# Extra fraction sampled for screening, beyond the fraction of unshared shingles that prunes a set.
SCREENING_MARGIN = Fraction(2, 15)

_POSTINGS_SCHEMA = "bucket long, owners binary, values binary"
_SHINGLE_STATS_SCHEMA = """doc_id long, text_hash long, set_key binary, n_shingles long, n_screened long,
    shingle long, holders long"""


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def _shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, and their row offsets."""
    words = TextBuffer(pc.ascii_lower(column)).words()
    hashes = words.hashes()
    positions = np.arange(len(words.starts))
    words_left = words.offsets[1:][words.rows] - positions
    shingles = hashes.copy()
    for step in range(1, width):
        shingles *= GOLDEN_GAMMA
        shingles[:-step] += hashes[step:] * (words_left[:-step] > step)
    is_shingle = (words_left >= width) | (positions == words.offsets[words.rows])
    shingles = mix64(shingles[is_shingle]) >> 64 - HASH_BITS
    rows = words.rows[is_shingle]
    offsets = sizes_to_offsets(row_sums(is_shingle, words.offsets))
    _sort_rows(shingles, offsets)
    run_offsets = find_run_offsets(shingles, rows)
    return shingles[run_offsets[:-1]], np.searchsorted(run_offsets, offsets)


def _fingerprint_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint of each set, as a row of two 64-bit values."""
    return np.column_stack(
        [row_sums(mix64(shingles + salt), offsets) for salt in (0, GOLDEN_GAMMA)]
    )


def _mark_first_seen(keys: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask of the keys seen for the first time, adding every key to `seen`."""
    is_new = np.zeros(len(keys), bool)
    for i, key in enumerate(keys.tolist()):
        is_new[i] = key not in seen
        seen.add(key)
    return is_new


def _is_sampled(shingles: np.ndarray, share: Fraction) -> np.ndarray:
    return shingles < int(share * 2**HASH_BITS)


def _compute_shingle_stats(
    width: int, screened_share: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document, plus one per shingle that is frequent among a block's sets."""
    for block in split_batches(batches, SHINGLE_BLOCK_BYTES):
        shingles, offsets = _shingle_sets(block["text"], width)
        keys = _fingerprint_sets(shingles, offsets)
        sizes = np.diff(offsets)
        doc_stats = {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "set_key": to_blobs(keys.ravel(), 2 * np.arange(len(offsets))),
            "n_shingles": sizes,
            "n_screened": row_sums(_is_sampled(shingles, screened_share), offsets),
        }
        sorted_shingles = np.sort(
            shingles[np.repeat(_mark_first_seen(keys[:, 0], set()), sizes)]
        ).view(np.int64)
        runs = find_run_offsets(sorted_shingles)
        is_hot = np.diff(runs) >= MIN_HOT_DOC_FREQ_PER_BLOCK
        hot_stats = {
            "shingle": sorted_shingles[runs[:-1][is_hot]],
            "holders": np.diff(runs)[is_hot],
        }
        stats = pa.concat_tables(
            [pa.table(doc_stats), pa.table(hot_stats)], promote_options="default"
        )
        yield from stats.to_batches()


def _emit_postings(
    width: int,
    hot: Broadcast,
    share: Fraction,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings by shingle, salting hot shingles by owner to avoid skew."""
    seen = set()
    for block in split_batches(batches, SHINGLE_BLOCK_BYTES):
        block = block.filter(_mark_first_seen(block["owner"].to_numpy(), seen))
        shingles, offsets = _shingle_sets(block["text"], width)
        in_sample = _is_sampled(shingles, share)
        owners = (
            block["owner"]
            .to_numpy()
            .view(np.uint64)
            .repeat(row_sums(in_sample, offsets))
        )
        shingles = shingles[in_sample]
        is_hot = hot.value.index.get_indexer(shingles.view(np.int64)) >= 0
        bucket_ids = hash_to_bucket(mix64(shingles + owners * is_hot), buckets)
        yield pack_by_bucket(bucket_ids, owners=owners, values=shingles)


def _unpack_postings(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_blobs(bucket["owners"], np.int64)[0],
        from_blobs(bucket["values"], np.int64)[0],
    )


def _emit_shared_tokens(hot: Broadcast, buckets: int, bucket: pa.Table) -> pa.Table:
    """Convert the postings of shared shingles to tokens, hash-partitioned by owner."""
    owners, shingles = _unpack_postings(bucket)
    ordered = np.sort(shingles)
    repeated = pd.unique(
        np.append(ordered[1:][ordered[1:] == ordered[:-1]], hot.value.index)
    )
    is_repeated = pd.Index(repeated).get_indexer(shingles) >= 0
    postings = pd.DataFrame(
        {"owner": owners[is_repeated], "shingle": shingles[is_repeated]}
    ).drop_duplicates()
    shingle = postings["shingle"]
    doc_freq = shingle.map(hot.value).fillna(
        shingle.groupby(shingle, sort=False).transform("size")
    )
    postings = postings[doc_freq > 1]
    log_doc_freq = np.log2(doc_freq[doc_freq > 1]).clip(upper=31)
    tokens = (
        log_doc_freq.to_numpy(np.int64) << HASH_BITS | postings["shingle"].to_numpy()
    )
    owners = postings["owner"].to_numpy().view(np.uint64)
    return pa.table(
        pack_by_bucket(
            hash_to_bucket(mix64(owners), buckets), owners=owners, values=tokens
        )
    )


def _group_tokens_by_owner(bucket: pa.Table) -> pa.Table:
    owners, tokens = _unpack_postings(bucket)
    codes, unique_owners = pd.factorize(owners)
    tokens = tokens[stable_argsort(codes)]
    offsets = sizes_to_offsets(np.bincount(codes))
    _sort_rows(tokens, offsets)
    return pa.table({"owner": unique_owners, "tokens": to_lists(tokens, offsets)})


def _find_shared_tokens(
    texts: DataFrame, width: int, hot: Broadcast, share: Fraction, num_postings: int
) -> DataFrame:
    """Return the sorted shared `tokens` per `owner`, sampling `share` of the shingle hash space."""
    num_buckets = max(
        shuffle_partitions(texts.sparkSession), num_postings // POSTINGS_PER_BUCKET
    )
    return (
        texts.mapInArrow(
            partial(_emit_postings, width, hot, share, num_buckets), _POSTINGS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _emit_shared_tokens(hot, num_buckets, bucket),
            _POSTINGS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_group_tokens_by_owner, "owner long, tokens array<long>")
    )


def _broadcast_hot_shingles(stats: DataFrame) -> Broadcast:
    """Broadcast the most frequent shingles with their approximate document frequencies.

    Approximate counts suffice for ordering. Any other shingle is rare enough to count in one bucket.
    """
    top_shingles = (
        stats.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    doc_freq = pd.Series(
        top_shingles["holders"].to_numpy(), top_shingles["shingle"].to_numpy()
    )
    return stats.sparkSession.sparkContext.broadcast(doc_freq)


def distinct_sets(documents: DataFrame) -> DataFrame:
    """Deduplicate by `set_key`, returning `size`, `copies` and the lowest-id row as `own`."""
    row = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    return (
        documents.where("n_shingles > 0")
        .groupBy("set_key", col("n_shingles").alias("size"), "n_screened")
        .agg(count("*").alias("copies"), F.min(row).alias("own"))
    )


def build_candidate_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return per-document shingle statistics and candidate sets, scanning the texts three times.

    The first DataFrame is materialized and has `doc_id`, `text_hash`, `set_key` and `n_shingles`
    for every row. The second has the `distinct_sets` that share enough shingles to meet the
    threshold, each with a unique `node` and its `tokens`.

    A screening pass counts document frequencies for a sample of the shingles, which is enough to
    prune most sets for having too many unshared ones. Only the remaining sets emit all postings.
    """
    sample_fraction = min(1 - threshold + SCREENING_MARGIN, 1)
    numerator, denominator = threshold.as_integer_ratio()
    rows = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), sanitize_text()
    )
    stats, num_postings = materialize_with_metric(
        rows.mapInArrow(
            partial(_compute_shingle_stats, width, sample_fraction),
            _SHINGLE_STATS_SCHEMA,
        ),
        "census",
        F.sum("n_screened"),
    )
    documents = stats.where("shingle IS NULL")
    hot = _broadcast_hot_shingles(stats)

    texts = rows.select(col("text_hash").alias("owner"), "text")
    sampled_tokens = _find_shared_tokens(
        texts, width, hot, sample_fraction, num_postings
    )
    shared_counts = sampled_tokens.select("owner", size("tokens").alias("shared"))
    num_unshared = col("n_screened") - zeroifnull("shared")
    candidates, num_postings = materialize_with_metric(
        distinct_sets(documents)
        .join(shared_counts, expr("own.text_hash = owner"), "left")
        .where(denominator * (col("size") - num_unshared) >= numerator * col("size"))
        .select(
            "set_key",
            "size",
            "copies",
            "own",
            monotonically_increasing_id().alias("owner"),
        ),
        "suspects",
        F.sum("size"),
    )

    candidate_keys = materialize_lookup_table(
        candidates.select("own.doc_id", "own.text_hash", "owner"), "wanted"
    )
    join_condition = rows.doc_id.eqNullSafe(candidate_keys.doc_id) & (
        rows.text_hash == candidate_keys.text_hash
    )
    texts = rows.join(candidate_keys, join_condition).select("owner", "text")
    sets = candidates.join(
        _find_shared_tokens(texts, width, hot, Fraction(1), num_postings), "owner"
    )
    eligible_sets = sets.where(
        denominator * size("tokens").cast("long") >= numerator * col("size")
    )
    return documents, eligible_sets.withColumnRenamed("owner", "node")
