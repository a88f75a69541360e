"""Apply user-defined Python functions to Arrow batches on executors.

For predicates and one-to-one transformations, pass an `arrow_udf` or a `pandas_udf` to `where` or
`select`. This module covers flat map and reduce by key, which have no single DataFrame call.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyloom.session import register_module_by_value

register_module_by_value(__name__)


def flat_map(
    df: DataFrame,
    func: Callable[..., pd.DataFrame],
    schema: str,
    setup: Callable[[], Any],
    args: Sequence[Any] = (),
) -> DataFrame:
    """Apply `func(batch, resource, *args)` to each batch; it may return any number of rows.

    `setup()` creates the resource once per task.
    """

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for batch in batches:
            yield func(batch, resource, *args)

    return df.mapInPandas(map_batches, schema)


def reduce_by_key(
    df: DataFrame, key: str, value_col: str, func: Callable[[pa.Array], Any]
) -> DataFrame:
    """Reduce each key's values with `func(values)`, which must accept its own partial results.

    A grouped pandas aggregate would load a whole group into memory. This uses a map-side combine
    before the shuffle, and `func` receives at most one Arrow batch plus one partial result.
    """

    def reduce_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = pc.run_end_encode(batch[key])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        results = [func(batch[value_col][start:end]) for start, end in bounds]
        return pa.record_batch([runs.values, results], schema=batch.schema)

    def reduce_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            reduced = reduce_batch(pa.concat_batches([*carryover, batch]))
            carryover = [reduced[-1:]]
            yield reduced[:-1]
        yield from carryover

    def reduce_partitions(pairs: DataFrame) -> DataFrame:
        return pairs.sortWithinPartitions(key).mapInArrow(
            reduce_sorted_batches, pairs.schema
        )

    return reduce_partitions(
        reduce_partitions(df.select(key, value_col)).repartition(key)
    )
