"""Cumulative totals emitted at fixed arrival-time intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    explode,
    expr,
    lead,
    lit,
    unix_seconds,
    zeroifnull,
)

from tallyloom.functions.numbers import integer_divide
from tallyloom.functions.times import window_end
from tallyloom.operators.ranking import top_per_group
from tallyloom.operators.scores import leaderboard_order, sum_scores
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import Part
from tallyloom.streaming.outputs import StatefulStream
from tallyloom.streaming.windows import with_arrival_watermark, emit_on_close


def emit_closed_periods(
    events_df: DataFrame, key: str, period_seconds: int, disorder_seconds: int = 0
) -> StatefulStream:
    """Emit each key's event count and score per arrival-time period, once the period closes."""
    windowed_df = events_df.withColumn(
        "period_end", window_end("arrived_at", period_seconds)
    )
    watermarked_df = with_arrival_watermark(windowed_df, "period_end", disorder_seconds)
    return emit_on_close(sum_scores(watermarked_df, key, "period_end"))


class CumulativeTotals:
    """Tracks each key's cumulative score over the periods closed by previous micro-batches.

    Write a batch's results before calling `carry`, so that a retry reads the same totals.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self._table = KeyedTable(
            spark, path, [key], f"{key} string, total_score bigint"
        )

    def all_time(self, periods_df: DataFrame) -> DataFrame:
        """Replace `total_score` with the key's cumulative total at the end of each closed period."""
        running_total = F.sum("total_score").over(self._by_period())
        return (
            self._table.with_stored(periods_df)
            .withColumn("total_score", running_total + zeroifnull("stored.total_score"))
            .drop("stored")
        )

    def leaders(
        self, periods_df: DataFrame, period_seconds: int, top_n: int
    ) -> DataFrame:
        """Return the all-time leaderboard at the end of each period, including inactive keys.

        A total is valid from one of the key's active periods to the next. That range is covered by
        a few aligned blocks with power-of-two lengths. Each block keeps only its `top_n` totals,
        and each period ranks the candidates from the one block of each length that contains it.
        """
        end_seconds = unix_seconds("period_end")
        min_end, max_end = (
            end or 0
            for end in periods_df.agg(F.min(end_seconds), F.max(end_seconds)).first()
        )
        period_index = integer_divide(end_seconds - min_end, period_seconds)
        period_count = (max_end - min_end) // period_seconds + 1
        level = explode(lit(list(range(period_count.bit_length())))).alias("level")

        totals_df = self.all_time(periods_df).unionByName(
            self._table.read(), allowMissingColumns=True
        )
        ranges_df = totals_df.select(
            self.key,
            "total_score",
            zeroifnull(period_index).alias("since"),
            lead(period_index, 1, period_count).over(self._by_period()).alias("until"),
        )
        first_block = expr("-shiftright(-since, level)")
        last_block = expr("shiftright(until, level) - 1")
        blocks_df = (
            ranges_df.select("*", level)
            .filter(first_block <= last_block)
            .withColumn(
                "stretch", explode(array_distinct(array(first_block, last_block)))
            )
        )
        block_leaders_df = top_per_group(
            blocks_df, ["level", "stretch"], leaderboard_order(self.key), top_n
        )
        candidates_df = (
            periods_df.select("period_end", period_index.alias("number"))
            .distinct()
            .select("*", level)
            .withColumn("stretch", expr("shiftright(number, level)"))
            .join(block_leaders_df, ["level", "stretch"])
            .select("period_end", self.key, "total_score")
            .distinct()
        )
        return top_per_group(
            candidates_df, ["period_end"], leaderboard_order(self.key), top_n
        )

    def carry(self, periods_df: DataFrame, part: Part) -> None:
        """Add closed periods to the stored totals. Periods flushed at the end of input stay open."""
        if not part.closing:
            increments_df = periods_df.groupBy(self.key).agg(
                F.sum("total_score").alias("total_score")
            )
            self._table.add(increments_df, part)

    def _by_period(self):
        return Window.partitionBy(self.key).orderBy("period_end")
