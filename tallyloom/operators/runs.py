"""Runs of consecutive rows (gaps and islands), such as periods of team membership or activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tallyloom.operators.ordered import OrderedRows, prepare_ordered_rows


def with_previous_row(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> OrderedRows:
    """Add a `previous` struct of `columns` from the key's preceding row, null for its first row."""
    previous = {"previous": struct(*columns)}
    return prepare_ordered_rows(df, [key], order).last_value(previous, inclusive=False)


def number_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    lag_cols: Sequence[str],
    start_condition: Column,
) -> DataFrame:
    """Add a 1-based `run_no` per key, starting a new run wherever `start_condition` is true.

    The condition may reference the preceding row's `lag_cols` through the `previous` struct.
    """
    start_flag = (col("previous").isNull() | start_condition).cast("int")
    numbered = with_previous_row(df, key, order, lag_cols).running_sum(
        {"run_no": start_flag}
    )
    return numbered.frame().drop("previous")
