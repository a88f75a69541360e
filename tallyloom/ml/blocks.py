"""Cache training data as numeric blocks and aggregate over them."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

# Maximum partial sums to collect to the driver; above this, the executors pre-aggregate them.
MAX_COLLECTED_SUMS = 256

_SUM_SCHEMA = "task int, total array<double>"


class Blocks:
    """A context manager that caches numeric columns as one matrix per Arrow batch.

    Tasks reuse the cached matrices instead of converting every row on each pass.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], num_partitions: int):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.column_stack(
                    [column.to_numpy() for column in batch.columns]
                )
                yield pa.record_batch({"block": [matrix.tobytes()]})

        numeric_df = rows.select(*(col(name).cast("double") for name in columns))
        self._blocks = numeric_df.mapInArrow(serialize_batches, "block binary")
        self._width = len(columns)
        self._partitions = num_partitions

    def __enter__(self) -> "Blocks":
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def sum(
        self, summarize: Callable[[Iterator[np.ndarray]], np.ndarray]
    ) -> np.ndarray:
        """Apply `summarize` to each partition's matrices and sum the resulting vectors in one pass.

        Vectors are added in a fixed order, so results are bitwise reproducible for the same input.
        """
        width = self._width

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in batch["block"])
            total = summarize(
                np.frombuffer(block.as_py()).reshape(-1, width) for block in blocks
            )
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch({"task": partition_id, "total": [total]})

        def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
            partial_sums = partial_sums.sort_by("task")
            total = np.sum(partial_sums["total"].to_pylist(), axis=0)
            return pa.table({"task": partial_sums["task"][:1], "total": [total]})

        partial_sums = self._blocks.mapInArrow(summarize_partition, _SUM_SCHEMA)
        if self._partitions > MAX_COLLECTED_SUMS:
            groups = partial_sums.groupBy(col("task") % MAX_COLLECTED_SUMS)
            partial_sums = groups.applyInArrow(merge_partial_sums, _SUM_SCHEMA)
        return np.sum([row.total for row in sorted(partial_sums.collect())], axis=0)
