"""Deterministic dataset splits based on line checksums."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.functions.checksum import checksum
from tallyloom.functions.evaluation import prevent_inlining

# Of ten checksum buckets, the first eight form the training set and the last two the test set.
TRAIN_TEST_RATIO = (8, 2)
SPLIT_NAMES = ("train", "test")


def assign_splits(lines: DataFrame, ratio: Sequence[int]) -> DataFrame:
    """Add each line's `checksum`, `bucket` and 0-based `split_no`.

    The bucket is the checksum modulo `sum(ratio)`, and the split is the first whose
    cumulative ratio exceeds it. Split before parsing: `32` and `32.0` have different checksums.
    """
    if not ratio or min(ratio) < 0 or sum(ratio) == 0:
        raise ValueError(
            f"a ratio needs non-negative parts and a positive total, not {ratio}"
        )
    bound_flags = ((col("bucket") >= bound).cast("int") for bound in accumulate(ratio))
    return (
        lines.withColumn("checksum", prevent_inlining(checksum("line")))
        .withColumn("bucket", (col("checksum") % sum(ratio)).cast("int"))
        .withColumn("split_no", sum(bound_flags))
    )


def assign_train_test(
    lines: DataFrame, ratio: Sequence[int] = TRAIN_TEST_RATIO
) -> DataFrame:
    """Apply a two-way `assign_splits` and label each line `train` or `test` in `split_name`."""
    if len(ratio) != len(SPLIT_NAMES):
        raise ValueError(
            f"a split into train and test needs a ratio of two parts, not {ratio}"
        )
    return assign_splits(lines, ratio).withColumn(
        "split_name", lit(list(SPLIT_NAMES))[col("split_no")]
    )
