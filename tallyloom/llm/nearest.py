"""Exact top-k search by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot, and each pivot's vectors
are partitioned by distance into annuli (Jagadish et al., "iDistance", 2005). Queries probe annuli
nearest first, in rounds of increasing size. The triangle inequality gives an upper bound on the
scores in each annulus, which is pruned if the bound is below the query's current k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import (
    from_lists,
    positions_within_rows,
    offsets_to_row_indices,
    to_lists,
)
from tallyloom.session import create_empty_df, shuffle_partitions
from tallyloom.storage import materialize, materialize_with_metric

BLOCK_ROWS = 1024
FIRST_ROUND_ANNULI = 4
ROUND_GROWTH_FACTOR = 8
# Well above the rounding error of the bounds, so that rounding never prunes a true match.
BOUND_TOLERANCE = 1e-6

_HITS_SCHEMA = "query_row long, vec_id long, score long"
_INT64_LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class Annuli:
    """The pivots, plus the key, pivot, radii and maximum squared norm of each non-empty annulus."""

    pivots: np.ndarray
    keys: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    max_square: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Fixed-size index metadata and a materialized table with blocks of `rows` per `annulus`."""

    annuli: Annuli
    blocks: DataFrame


def quantize_embedding(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`; return null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `width`."""
    values, offsets = from_lists(column)
    if (np.diff(offsets) == width).all():
        return values.reshape(len(column), width)
    matrix = np.zeros((len(column), width), np.int64)
    positions = positions_within_rows(offsets)
    matrix[
        offsets_to_row_indices(offsets)[positions < width], positions[positions < width]
    ] = values[positions < width]
    return matrix


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (vectors**2).sum(axis=1)[:, None]
        - 2 * vectors @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(sq_distances.clip(min=0))


def _map_vector_blocks(func, schema: str, width: int) -> Column:
    """Apply `func` to blocks of `vector`, returning its columns as a generator for `select`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = _to_matrix(batch[start : start + BLOCK_ROWS], width).astype(
                    float
                )
                yield pa.record_batch(func(block)).to_struct_array()

    return inline(array(arrow_udf(apply, schema)("vector")))


def _fit_pivots(
    sample: np.ndarray, pivot_count: int, rings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means centroids and the radii that split each cluster into equal-frequency rings."""
    pivots = sample[:pivot_count].copy()
    for _ in range(8):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    distances = _pivot_distances(sample, pivots)
    nearest, radii = distances.argmin(axis=1), np.zeros((len(pivots), rings - 1))
    for pivot in np.unique(nearest):
        radii[pivot] = np.quantile(
            distances[nearest == pivot, pivot], np.arange(1, rings) / rings
        )
    return pivots, radii


def _assign_annuli(pivots: np.ndarray, radii: np.ndarray, vectors: np.ndarray) -> dict:
    distances = _pivot_distances(vectors, pivots)
    pivot = distances.argmin(axis=1)
    distance = distances.min(axis=1)
    ring = (distance[:, None] > radii[pivot]).sum(axis=1)
    annulus = ring * len(pivots) + pivot
    return {
        "annulus": annulus,
        "distance": distance,
        "square": (vectors**2).sum(axis=1),
    }


def build_index(
    vectors: DataFrame, pivots: int = 64, rings: int = 4, sample_rows: int = 8192
) -> PivotIndex:
    """Index all rows (`vec_id`, integer `vector`) into `pivots` times `rings` annuli.

    Only the pivots and radii are fitted on a sample, of at most `sample_rows` rows; they affect
    performance but not results. Large annuli are split into multiple blocks.
    """
    valid_vectors, width = materialize_with_metric(
        _filter_valid_vectors(vectors), "vectors", F.max(size("vector"))
    )
    sampled_vectors = (
        valid_vectors.orderBy(xxhash64("vec_id", "vector"))
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    sample = (
        _to_matrix(sampled_vectors, width).astype(float)
        if len(sampled_vectors)
        else np.zeros((1, width))
    )
    centroids, radii = _fit_pivots(sample, pivots, rings)
    annulus_cols = _map_vector_blocks(
        partial(_assign_annuli, centroids, radii),
        "annulus long, distance double, square double",
        width,
    )
    with_row_ids = valid_vectors.select("*", annulus_cols).withColumn(
        "row", monotonically_increasing_id()
    )
    keyed_vectors = materialize(with_row_ids, "keyed")
    annulus_stats = materialize(
        keyed_vectors.groupBy("annulus").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("max_square"),
            ceil(count("*") / BLOCK_ROWS).alias("parts"),
        ),
        "annuli",
    )
    blocks = (
        keyed_vectors.join(broadcast(annulus_stats), "annulus")
        .groupBy("annulus", pmod(xxhash64("row"), "parts").alias("part"))
        .agg(sort_array(collect_list(struct("vec_id", "vector"))).alias("rows"))
    )
    stats_table = annulus_stats.drop("parts").toArrow().sort_by("annulus")
    keys, *bounds = (column.to_numpy() for column in stats_table.columns)
    annuli = Annuli(centroids, keys, keys % len(centroids), *bounds)
    return PivotIndex(annuli, materialize(blocks, "blocks"))


def _plan_probe_order(annuli: Annuli, queries: np.ndarray) -> dict:
    """Order the annuli nearest first for each query, with an upper bound on each one's scores."""
    pivot_distances = _pivot_distances(queries, annuli.pivots)[:, annuli.pivot]
    min_distances = np.maximum(
        pivot_distances - annuli.outer, annuli.inner - pivot_distances
    ).clip(min=0)
    sq_norms = (queries**2).sum(axis=1)[:, None]
    distance_bound = (sq_norms + annuli.max_square - min_distances**2) / 2
    radius_bound = (queries @ annuli.pivots.T)[:, annuli.pivot] + np.sqrt(
        sq_norms
    ) * annuli.outer
    tolerance = BOUND_TOLERANCE * (sq_norms + annuli.max_square + pivot_distances**2)
    upper_bounds = np.maximum(
        np.minimum(distance_bound, radius_bound) + tolerance, _INT64_LIMITS.min
    )
    order = np.lexsort((pivot_distances, min_distances))
    probes = {
        "annulus": annuli.keys[order].ravel(),
        "ceiling": np.take_along_axis(upper_bounds, order, axis=1).ravel(),
    }
    offsets = np.arange(len(queries) + 1) * len(annuli.keys)
    return {"stops": to_lists(pa.record_batch(probes).to_struct_array(), offsets)}


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamped to int64, using floating point when it is lossless."""
    floats = left.astype(float), right.astype(float)
    scores = floats[0] @ floats[1].T
    if math.prod(np.linalg.norm(side, axis=1).max() for side in floats) < 2**52:
        return scores.astype(np.int64)
    overflow_masks = [scores >= _INT64_LIMITS.max, scores <= _INT64_LIMITS.min]
    return np.select(
        overflow_masks, [_INT64_LIMITS.max, _INT64_LIMITS.min], left @ right.T
    )


def _top_k_in_block(
    k: int, width: int, queries: pa.StructArray, rows: pa.StructArray
) -> dict:
    """Return each query's top k rows scoring at least its `floor`. `rows` must be sorted by id."""
    ids = rows.field("vec_id").to_numpy()
    scores = _inner_products(
        *(_to_matrix(side.field("vector"), width) for side in (queries, rows))
    )
    is_not_self = queries.field("vec_id").to_numpy()[:, None] != ids
    is_candidate = is_not_self & (scores >= queries.field("floor").to_numpy()[:, None])
    over_limit = np.flatnonzero(is_candidate.sum(axis=1) > k)
    if len(over_limit):
        masked_scores = np.where(
            is_candidate[over_limit], scores[over_limit], _INT64_LIMITS.min
        )
        kth_score = np.partition(masked_scores, -k, axis=1)[:, -k, None]
        tied = is_candidate[over_limit] & (masked_scores == kth_score)
        is_candidate[over_limit] = (masked_scores > kth_score) | (
            tied & (tied.cumsum(axis=1) <= k)
        )
    query_idx, row_idx = np.nonzero(is_candidate)
    query_rows = queries.field("query_row").to_numpy()
    return {
        "query_row": query_rows[query_idx],
        "vec_id": ids[row_idx],
        "score": scores[query_idx, row_idx],
    }


def _score(
    k: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, rows in zip(batch["queries"], batch["rows"], strict=True):
            yield pa.record_batch(
                _top_k_in_block(k, width, queries.values, rows.values)
            )


def _visit(index: PivotIndex, visits: DataFrame, query_count: int, k: int) -> DataFrame:
    """Score query blocks against the index blocks of the annuli they probe.

    Neither side is broadcast. When there are more partitions than annuli, the join key is salted
    with `lane` to spread the work across all partitions.
    """
    block_count = math.ceil(query_count / BLOCK_ROWS)
    partition_count = shuffle_partitions(visits.sparkSession)
    salt_count = min(block_count, math.ceil(partition_count / len(index.annuli.keys)))
    salted_blocks = index.blocks.withColumn(
        "lane", explode(sequence(lit(0), lit(salt_count - 1)))
    )
    return (
        visits.groupBy("annulus", pmod(F.hash("query_row"), block_count).alias("block"))
        .agg(
            collect_list(struct("query_row", "vec_id", "vector", "floor")).alias(
                "queries"
            )
        )
        .withColumn("lane", col("block") % salt_count)
        .join(salted_blocks, ["annulus", "lane"])
        .select("queries", "rows")
        .mapInArrow(partial(_score, k, index.annuli.pivots.shape[1]), _HITS_SCHEMA)
    )


def search_top_k(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k matches for each query (`vec_id`, `vector`).

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. A query never matches
    rows with its own id. Ties go to the smaller id, and a query with fewer than k candidates
    returns all of them. Scores are clamped to the int64 range.

    Rows with a null id, vector or component are excluded from both the queries and the index.
    Shorter vectors are zero-padded. Neither queries nor matches are deduplicated. The result is
    empty if either input is empty. Other columns are not read.
    """
    annuli = index.annuli
    probe_order = _map_vector_blocks(
        partial(_plan_probe_order, annuli),
        "stops array<struct<annulus: long, ceiling: double>>",
        annuli.pivots.shape[1],
    )
    valid_queries = _filter_valid_vectors(queries).withColumn(
        "query_row", monotonically_increasing_id()
    )
    probe_plans, query_count = materialize_with_metric(
        valid_queries.select("*", probe_order), "plans", count("*")
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    )
    top_k = create_empty_df(queries.sparkSession, f"{_HITS_SCHEMA}, rank int")
    probe_start, probe_end = 0, FIRST_ROUND_ANNULI
    while query_count and probe_start < len(annuli.keys):
        thresholds = top_k.filter(col("rank") == k).select("query_row", "score")
        visits = (
            probe_plans.join(thresholds, "query_row", "left")
            .withColumn("floor", coalesce("score", lit(int(_INT64_LIMITS.min))))
            .select(
                "*", inline(F.slice("stops", probe_start + 1, probe_end - probe_start))
            )
            .filter("ceiling >= floor")
        )
        candidates = top_k.drop("rank").union(_visit(index, visits, query_count, k))
        top_k = materialize(
            candidates.withColumn("rank", rank).filter(col("rank") <= k), "best"
        )
        probe_start = probe_end
        probe_end = probe_end * ROUND_GROWTH_FACTOR
    query_ids = probe_plans.select("query_row", col("vec_id").alias("query_id"))
    return top_k.join(query_ids, "query_row").select(
        "query_id", "rank", "vec_id", "score"
    )
