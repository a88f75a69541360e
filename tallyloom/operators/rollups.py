"""Metrics per team and hour, with team subtotals, hourly subtotals and a grand total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tallyloom.functions.times import HOUR, time_text
from tallyloom.operators.scores import filter_not_null, assign_fixed_windows

# 2^14 registers take at most 8 KB and give a standard error of 0.8%.
SKETCH_BITS = 14


def _aggregate_cube(df: DataFrame, *metrics: Column) -> DataFrame:
    """Aggregate over the cube of team and hour, marking rolled-up dimensions with `*`."""
    grain = lit(["team_hour", "team", "hour", "all"])[grouping_id().cast("int")]
    cube = df.cube("team", "window_start").agg(grain.alias("grain"), *metrics)
    return cube.select(
        "grain",
        coalesce("team", lit("*")).alias("team"),
        coalesce(time_text("window_start"), lit("*")).alias("hour_start"),
        *cube.columns[3:],
    )


def score_rollup(events: DataFrame) -> DataFrame:
    """Compute exact event counts, distinct player counts and total scores at every grain.

    Events are pre-aggregated per player before the cube expands the rows.
    """
    player_totals = (
        assign_fixed_windows(filter_not_null(events, "team", "score"), HOUR)
        .groupBy("team", "window_start", "user_name")
        .agg(count("*").alias("events"), F.sum("score").alias("score"))
    )
    return _aggregate_cube(
        player_totals,
        F.sum("events").alias("event_count"),
        count_distinct("user_name").alias("user_count"),
        F.sum("score").alias("total_score"),
    )


def build_player_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of players per team and hour."""
    # Hash the names first: Spark's sketch ignores the empty string, which is a valid name.
    return (
        assign_fixed_windows(filter_not_null(events, "user_name", "team"), HOUR)
        .groupBy("team", "window_start")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(xxhash64("user_name"), SKETCH_BITS).alias("players"),
        )
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Compute exact event counts and approximate distinct player counts at every grain.

    Requires only the output of `build_player_sketches`.
    """
    return _aggregate_cube(
        sketches,
        F.sum("events").alias("event_count"),
        hll_sketch_estimate(hll_union_agg("players")).alias("approx_users"),
    )
