"""Jobs that split input lines into multiple datasets."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tallyloom import storage
from tallyloom.jobs.common import Lines, LinesOrPaths, Report, resolve_lines
from tallyloom.operators.split import SPLIT_NAMES, TRAIN_TEST_RATIO, assign_splits
from tallyloom.sinks.files import write_partitioned
from tallyloom.sources.files import read_lines

ASSIGNED_OUTPUT = "assigned lines"


def get_split_path(output: str, name: str) -> str:
    """Return the partition directory for a split."""
    return f"{output}/split={name}"


def split_lines(
    spark: SparkSession,
    lines: Lines,
    output: str,
    names: Sequence[str],
    ratio: Sequence[int],
) -> Report:
    """Partition lines by checksum in the given ratio, writing them unchanged to a directory per split.

    The `ASSIGNED_OUTPUT` output contains the input rows, including any ids, and their assigned splits.
    """
    if len(ratio) != len(set(names)) or len(ratio) != len(names):
        raise ValueError(
            f"the ratio {ratio} needs one distinct output per part, not {names}"
        )
    if not all(name.isidentifier() for name in names):
        raise ValueError(
            f"outputs are named by letters, digits and underscores, not {names}"
        )
    split_name = lit(list(names))[col("split_no")]
    assigned_df = assign_splits(lines, ratio).withColumn("split_name", split_name)
    write_partitioned(
        assigned_df.select(split_name.alias("split"), "line"), "split", output, "text"
    )
    split_paths = {name: get_split_path(output, name) for name in names}
    for path in split_paths.values():
        storage.make_folder(spark, path)
    outputs = {name: read_lines(spark, path) for name, path in split_paths.items()}
    return Report(outputs | {ASSIGNED_OUTPUT: assigned_df})


def split_train_test(
    spark: SparkSession,
    source: LinesOrPaths,
    output: str,
    ratio: Sequence[int] = TRAIN_TEST_RATIO,
) -> Report:
    """Split headerless CSV files, or their lines, into training and test files by checksum."""
    return split_lines(spark, resolve_lines(spark, source), output, SPLIT_NAMES, ratio)
