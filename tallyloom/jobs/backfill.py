"""Backfill a stored team leaderboard with events that were dropped as late."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallyloom.functions.times import MINUTE
from tallyloom.jobs.common import Report, Table
from tallyloom.operators.scores import (
    arrived_before_close,
    assign_fixed_windows,
    sum_scores,
)
from tallyloom.sinks.keyed_table import KeyedTable

MERGE_KEYS = ("team", "window_start")
LIVE_SCHEMA = (
    "team string, window_start timestamp, event_count bigint, total_score bigint"
)

# The two added columns are null for rows that have never been backfilled.
BACKFILLED_SCHEMA = f"{LIVE_SCHEMA}, live_score bigint, merge_action string"


def store_team_board(
    spark: SparkSession,
    events: Table,
    table: str,
    window_seconds: int = 5 * MINUTE,
    lateness_seconds: int = 10 * MINUTE,
) -> Report:
    """Store the streaming job's leaderboard in batch, using events within the allowed lateness."""
    accepted_df = assign_fixed_windows(events, window_seconds, lateness_seconds).filter(
        arrived_before_close()
    )
    leaderboard = KeyedTable(spark, table, MERGE_KEYS, LIVE_SCHEMA)
    leaderboard.upsert(sum_scores(accepted_df, *MERGE_KEYS), "live")
    return Report({"board": leaderboard.read()})


def backfill_team_board(
    spark: SparkSession,
    events: Table,
    table: str,
    label: str,
    window_seconds: int = 5 * MINUTE,
    lateness_seconds: int = 10 * MINUTE,
) -> Report:
    """Merge dropped late events into a stored leaderboard. Idempotent per `label`."""
    late_df = assign_fixed_windows(events, window_seconds, lateness_seconds).filter(
        ~arrived_before_close()
    )
    leaderboard = KeyedTable(spark, table, MERGE_KEYS, BACKFILLED_SCHEMA)
    already_backfilled = isnotnull("stored.merge_action")
    merged_df = leaderboard.with_stored(sum_scores(late_df, *MERGE_KEYS)).withColumns(
        {
            "event_count": col("event_count") + zeroifnull("stored.event_count"),
            "total_score": col("total_score") + zeroifnull("stored.total_score"),
            "live_score": when(already_backfilled, col("stored.live_score")).otherwise(
                col("stored.total_score")
            ),
        }
    )
    action = when(isnull("live_score"), "inserted").otherwise("updated")
    leaderboard.upsert(
        merged_df.withColumn("merge_action", action), f"backfill-{label}"
    )

    is_unchanged = isnull("merge_action")
    result_df = leaderboard.read().select(
        *MERGE_KEYS,
        when(is_unchanged, col("total_score"))
        .otherwise(col("live_score"))
        .alias("live_score"),
        "event_count",
        "total_score",
        coalesce("merge_action", lit("unchanged")).alias("merge_action"),
    )
    return Report({"board": result_df})
