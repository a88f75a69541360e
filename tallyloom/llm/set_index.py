"""An inverted index over set prefixes, with positional filtering and block skipping.

Two sets can only be similar if, starting at their first shared token, each has enough tokens left
for the overlap their sizes require. A token's position in a set therefore determines its reach: the
maximum size of a set it could still match. Each posting list is divided into blocks of equal set
size, sorted by position. A probe scans only the blocks within its reach, and stops scanning a block
at the first entry whose reach is less than the probe's size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import (
    slice_by_budget,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from tallyloom.llm.shingles import HASH_BITS
from tallyloom.session import shuffle_partitions

ENTRIES_PER_BUCKET = 2**20
PAIRS_PER_BATCH = 2**20
# A posting list gets one salt value (`lane`) per 2**LANE_BITS sets that contain its token.
LANE_BITS = 16


def prefix_length(min_overlap_ratio: Fraction) -> Column:
    """Return the length of the `tokens` prefix that any overlap of this ratio of `size` must hit."""
    numerator, denominator = min_overlap_ratio.as_integer_ratio()
    return (
        size("tokens")
        - expr(f"(size * {numerator} + {denominator - 1}) div {denominator}").cast(
            "int"
        )
        + 1
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into bounded batches of (range indices, values)."""
    sizes = np.maximum(stops - starts, 0)
    for batch in slice_by_budget(sizes, PAIRS_PER_BATCH):
        range_indices = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
        yield range_indices, concat_ranges(starts[batch], sizes[batch])


def probe_posting_lists(
    tokens: np.ndarray, sizes: np.ndarray, reaches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of entries that share a token and whose sizes are within each other's reach."""
    order = np.lexsort((-reaches, sizes, tokens))
    tokens = tokens[order]
    sizes = sizes[order]
    reaches = reaches[order]
    list_keys = offsets_to_row_indices(find_run_offsets(tokens)) << 32
    block_offsets = find_run_offsets(tokens, sizes)
    block_keys = (list_keys + sizes)[block_offsets[:-1]]
    entry_keys = (offsets_to_row_indices(block_offsets) << 32) - reaches

    running_max_reach = np.maximum.accumulate((list_keys + reaches)[block_offsets[:-1]])
    first_blocks = np.searchsorted(running_max_reach, list_keys + sizes)
    last_blocks = np.searchsorted(
        block_keys, list_keys + np.minimum(sizes, reaches), side="right"
    )
    for probes, blocks in _expand_ranges(first_blocks, last_blocks):
        scan_stops = np.searchsorted(
            entry_keys, (blocks << 32) - sizes[probes], side="right"
        )
        for scan_indices, entries in _expand_ranges(
            block_offsets[blocks], np.minimum(scan_stops, probes)
        ):
            yield order[probes[scan_indices]], order[entries]


def _probe_bucket(entries: pa.Table) -> pa.Table:
    families, codes = np.unique(entries["family"].to_numpy(), return_inverse=True)
    columns = (entries[name].to_numpy() for name in ("token", "size", "reach"))
    pair_batches = [np.zeros(0, np.int64)]
    for probes, matches in probe_posting_lists(*columns):
        pair_codes = codes[probes], codes[matches]
        pair_batches.append(
            np.unique(np.maximum(*pair_codes) << 32 | np.minimum(*pair_codes))
        )
    pairs = np.unique(np.concatenate(pair_batches))
    return pa.table(
        {"left": families[pairs >> 32], "right": families[pairs & 0xFFFFFFFF]}
    )


def find_candidate_family_pairs(
    sets: DataFrame, token_count: int, threshold: Fraction
) -> DataFrame:
    """Return the family pairs (`left` > `right`) whose sets may meet the similarity threshold.

    `sets` has `family`, `size` and `tokens`, with about `token_count` tokens in total. A family has
    one entry per posting list however many members contain the token, so duplicates do not grow the
    lists. Entries with `reach` < `size` can still grow a list, but cannot match each other. For a
    frequent token these entries are salted, and the others are replicated to every salt value.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix = posexplode(F.slice("tokens", 1, prefix_length(threshold)))
    reach = expr(
        f"(shared - position) * {numerator + denominator} div {numerator} - size"
    )
    num_salts = expr(
        f"shiftleft(1, int(greatest(shiftright(token, {HASH_BITS}) - {LANE_BITS}, 0)))"
    )
    single_salt = when(expr("reach < size"), array(pmod(F.hash("family"), num_salts)))
    entry_count = int(token_count * (1 - threshold))
    num_buckets = max(
        4 * shuffle_partitions(sets.sparkSession), entry_count // ENTRIES_PER_BUCKET
    )
    return (
        sets.withColumn("shared", size("tokens").cast("long"))
        .select("family", "size", "shared", prefix.alias("position", "token"))
        .groupBy("token", "family")
        .agg(F.min("size").alias("size"), F.max(reach).alias("reach"))
        .withColumn(
            "lane", explode(single_salt.otherwise(sequence(lit(0), num_salts - 1)))
        )
        .select(xxhash64("token", "lane").alias("token"), "family", "size", "reach")
        .groupBy(pmod("token", lit(num_buckets)).alias("bucket"))
        .applyInArrow(_probe_bucket, "left long, right long")
        .filter("left != right")
        .distinct()
    )
