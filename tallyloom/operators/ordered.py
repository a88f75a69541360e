"""Skew-resistant running sums and forward fills over ordered groups of any size.

`Window.partitionBy(key).orderBy(...)` processes all rows of a key in one task. This module
range-partitions each hot key into chunks of roughly equal size. The window is evaluated per chunk
and combined with a prefix aggregate of the key's preceding chunks, taken from a small summary
table. Chunk boundaries are literals in the plan, so the bounded sample used to choose them affects
only load balance, never the result, and a retried task sees the same rows. Boundaries store key
hashes and truncated strings, so their size is bounded regardless of key or string length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions.evaluation import prevent_inlining
from tallyloom.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from tallyloom.session import shuffle_partitions
from tallyloom.storage import materialize_with_metric

MIN_CHUNK_ROWS_SETTING = "spark.tallyloom.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 10_000
LARGE_CHUNK_ROWS = 5_000_000
CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 16_384
SAMPLES_PER_CHUNK = 20
MAX_CUT_CHARS = 256

_CHUNK_COLUMN = "_chunk"
_KEY_IS_SPLIT_COLUMN = "_key_is_split"
_CONSTANT_KEY_COLUMN = "_one_key"
_KEY_HASH_COLUMN = "_key_hash"


@dataclass(frozen=True)
class OrderedRows:
    """Builder for running aggregates. Create with `prepare_ordered_rows`, finish with `frame`."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool

    def running_sum(
        self, columns: Mapping[str, Column], inclusive: bool = True
    ) -> OrderedRows:
        """Add each expression's running sum per key, or 0 where there are no values to sum."""
        return self._scan(
            columns,
            inclusive,
            fold=F.sum,
            summarize=F.sum,
            combine=lambda local, prefix: zeroifnull(local) + zeroifnull(prefix),
        )

    def last_value(
        self, columns: Mapping[str, Column], inclusive: bool = True
    ) -> OrderedRows:
        """Forward-fill each expression with its last non-null value per key."""
        last_by = min_by if self.descending else max_by
        return self._scan(
            columns,
            inclusive,
            fold=lambda value: last(value, ignorenulls=True),
            summarize=lambda value: last_by(
                value, when(value.isNotNull(), struct(*self.order))
            ),
            combine=coalesce,
        )

    def frame(self) -> DataFrame:
        """Return the resulting DataFrame without the internal helper columns."""
        return self.rows.drop(_CHUNK_COLUMN, _KEY_IS_SPLIT_COLUMN, _CONSTANT_KEY_COLUMN)

    def _so_far(self, keys: Sequence[str], order: Sequence[str], inclusive: bool):
        direction = desc if self.descending else asc
        return (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        )

    def _scan(
        self,
        columns: Mapping[str, Column],
        inclusive: bool,
        fold: Callable[[Column], Column],
        summarize: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedRows:
        if _CHUNK_COLUMN not in self.rows.columns:
            window = self._so_far(self.keys, self.order, inclusive)
            new_cols = {
                n: combine(fold(c).over(window), lit(None)) for n, c in columns.items()
            }
            return replace(self, rows=self.rows.withColumns(new_cols))

        chunk_keys = [*self.keys, _CHUNK_COLUMN]
        prefix_window = self._so_far(self.keys, [_CHUNK_COLUMN], inclusive=False)
        # Only a chunk's first and last key can be split, so this has at most 2 * MAX_CHUNKS rows.
        prefix_aggs = (
            self.rows.filter(col(_KEY_IS_SPLIT_COLUMN))
            .groupBy(*chunk_keys)
            .agg(*(summarize(column).alias(name) for name, column in columns.items()))
            .select(
                struct(*chunk_keys).alias("_piece"),
                struct(
                    *(
                        fold(col(name)).over(prefix_window).alias(name)
                        for name in columns
                    )
                ).alias("_inherited"),
            )
        )
        window = self._so_far(chunk_keys, self.order, inclusive)
        result = (
            self.rows.withColumns(
                {name: fold(c).over(window) for name, c in columns.items()}
            )
            .join(broadcast(prefix_aggs), struct(*chunk_keys) == col("_piece"), "left")
            .withColumns({n: combine(col(n), col("_inherited")[n]) for n in columns})
            .drop("_piece", "_inherited")
        )
        return replace(self, rows=result)


def prepare_ordered_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    stored: bool = False,
    row_count: int | None = None,
    largest_key: int | None = None,
) -> OrderedRows:
    """Prepare rows for running sums and forward fills per key, or globally if `keys` is empty.

    `order` should be unique within a key: tied rows share a chunk in nondeterministic order.
    The input is scanned several times, so it is first materialized to scratch space, unless
    `stored` indicates that it already comes from a table or a cache.

    Passing `row_count` for stored input skips the count. Passing `largest_key`, an upper bound on
    rows per key, skips sampling when no key exceeds the chunk size. Neither affects the result.
    """
    spark = df.sparkSession
    if not keys:
        df = df.withColumn(_CONSTANT_KEY_COLUMN, lit(0))
        keys = [_CONSTANT_KEY_COLUMN]
    if not stored:
        df, row_count = materialize_with_metric(df, "ordered", count("*"))
    elif row_count is None:
        row_count = df.count()
    min_rows = int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))
    target_chunks = max(
        CHUNKS_PER_PARTITION * shuffle_partitions(spark), row_count // LARGE_CHUNK_ROWS
    )
    num_chunks = min(math.ceil(row_count / min_rows), target_chunks, MAX_CHUNKS)
    if num_chunks > 1 and (largest_key is None or largest_key > row_count / num_chunks):
        hashed = df.withColumn(_KEY_HASH_COLUMN, xxhash64(*keys))
        if boundaries := _sample_chunk_boundaries(hashed, order, num_chunks, row_count):
            df = _assign_chunks(hashed, order, boundaries).drop(_KEY_HASH_COLUMN)
    return OrderedRows(df, tuple(keys), tuple(order), descending)


def _sample_chunk_boundaries(
    df: DataFrame, order: Sequence[str], num_chunks: int, row_count: int
) -> list[str]:
    """Sample evenly spaced boundaries as JSON, keeping only midpoints of single-key ranges."""
    sample_size = num_chunks * SAMPLES_PER_CHUNK
    sort_keys = df.select(_KEY_HASH_COLUMN, *order)
    cols_to_truncate = (
        name for name, dtype in sort_keys.dtypes if dtype in ("string", "binary")
    )
    sample = (
        sort_keys.sample(min(1.0, sample_size / row_count), seed=0)
        .withColumns(
            {name: substring(name, 1, MAX_CUT_CHARS) for name in cols_to_truncate}
        )
        .orderBy(_KEY_HASH_COLUMN, *order)
        .limit(2 * sample_size)
        .select(
            _KEY_HASH_COLUMN,
            to_json(struct(_KEY_HASH_COLUMN, *order), MICROSECOND_TIMESTAMP_OPTIONS),
        )
        .collect()
    )
    step = max(2, math.ceil(len(sample) / num_chunks))
    segments = (
        sample[start : start + step + 1] for start in range(0, len(sample) - step, step)
    )
    return [
        segment[step // 2][1] for segment in segments if segment[0][0] == segment[-1][0]
    ]


def _assign_chunks(
    df: DataFrame, order: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Assign each row a chunk index by binary search, and flag the keys split by a boundary."""
    sort_key = struct(_KEY_HASH_COLUMN, *order)
    chunk = col(_CHUNK_COLUMN)
    bounds_json = lit(f"[{','.join(boundaries)}]")
    schema = ArrayType(df.select(_KEY_HASH_COLUMN, *order).schema)
    sorted_bounds = sort_array(
        from_json(bounds_json, schema, MICROSECOND_TIMESTAMP_OPTIONS)
    )
    df = df.withColumn(_CHUNK_COLUMN, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate = chunk + (1 << bit)
        reaches_boundary = get(sorted_bounds, candidate - 1) <= sort_key
        df = df.withColumn(
            _CHUNK_COLUMN, when(reaches_boundary, candidate).otherwise(chunk)
        )

    lower_hash, upper_hash = (
        get(sorted_bounds, i)[_KEY_HASH_COLUMN] for i in (chunk - 1, chunk)
    )
    is_split = lower_hash.eqNullSafe(col(_KEY_HASH_COLUMN)) | upper_hash.eqNullSafe(
        col(_KEY_HASH_COLUMN)
    )
    return df.withColumn(_CHUNK_COLUMN, prevent_inlining(chunk)).withColumn(
        _KEY_IS_SPLIT_COLUMN, is_split
    )
