"""Ranking, top-N and exact order statistics without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tallyloom.operators.ordered import prepare_ordered_rows


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top `places` rows per group by `order`, with a 1-based row number in `place`.

    Spark also applies the `row_number` limit before the shuffle, so each task outputs at most
    `places` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= places)


def rank_distinct_values(
    rows: DataFrame, group: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Count the rows equal to (`tied`) and sorted before (`ahead`) each distinct value per group."""
    counts = rows.groupBy(*group, value_col).agg(count("*").alias("tied"))
    ordered = prepare_ordered_rows(counts, group, [value_col], descending)
    return ordered.running_sum({"ahead": col("tied")}, inclusive=False).frame()


def with_rank(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Add `place`, the descending SQL `RANK` within the group, and the tie count `tied`.

    The input is scanned twice, so pass a materialized table rather than an expensive plan.
    """
    ranks = rank_distinct_values(rows, group, value_col, descending=True).select(
        *group, value_col, (col("ahead") + 1).alias("place"), "tied"
    )
    return rows.join(ranks, [*group, value_col])


def value_at(position: Column, value_col: str) -> Column:
    """Return the value at a 1-based position, as an aggregate over `rank_distinct_values`."""
    offset = position - col("ahead")
    return F.max(when(offset.between(1, col("tied")), col(value_col)))


def approximate_percentiles(
    rows: DataFrame,
    group: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return an approximate percentile and the exact `value_count` per group and `pct`.

    The relative rank error is at most `1 / accuracy`.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = rows.groupBy(group).agg(
        count(value_col).alias("value_count"),
        percentile_approx(value_col, quantiles, accuracy).alias("estimates"),
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", value_col
    )
    return summaries.select(group, "value_count", pairs).select(
        group, "pct", "value_count", value_col
    )
