"""Batch windows and panes over `game_events` that reproduce the streaming leaderboard output."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.times import MINUTE
from tallyloom.jobs.live_boards import ARRIVAL_ORDER
from tallyloom.operators import panes, scores
from tallyloom.plans import sql
from tallyloom.sources.tables import read_table

_ORDER = ", ".join(ARRIVAL_ORDER)
_TEAM_EVENTS = sql.game_events("team", "score", "event_time")


def _read_events(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return scores.filter_not_null(
        read_table(spark, data_dir, "game_events"), key, "score"
    )


def window_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format five-minute team totals as output records, using the window end as processing time."""
    windowed = scores.assign_fixed_windows(
        _read_events(spark, data_dir, "team"), 5 * MINUTE
    )
    totals = scores.sum_scores(windowed, "team", "window_start", "closes_at")
    return scores.team_records(totals, now=totals.closes_at)


WINDOW_METADATA_SQL = f"""
SELECT team, sum(score)::BIGINT AS total_score, {sql.format_timestamp("window_start")} AS window_start,
    {sql.format_timestamp("window_end")} AS processing_time
FROM {_TEAM_EVENTS} GROUP BY ALL"""


def accumulating_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all early, on-time and late team panes with cumulative totals per window."""
    events = _read_events(spark, data_dir, "team")
    return panes.build_window_panes(
        events, "team", ARRIVAL_ORDER, panes.TriggerPolicy()
    )


ACCUMULATING_PANES_SQL = (
    f"SELECT * FROM {sql.team_panes(_TEAM_EVENTS, _ORDER, 300, 600)}"
)


def user_pane_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cumulative score after every ten events and after their final event."""
    events = _read_events(spark, data_dir, "user_name")
    return panes.build_global_panes(
        events, "user_name", ARRIVAL_ORDER, every=10, flush=True
    ).select("user_name", "pane_index", "event_count", "total_score")


USER_PANE_HISTORY_SQL = f"""
SELECT * EXCLUDE (emitted_at)
FROM {sql.user_panes(sql.game_events("user_name", "score"), _ORDER, 10, flush=True)}"""
