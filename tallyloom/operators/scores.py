"""Score aggregation and event-time windowing for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, current_timestamp, desc

from tallyloom.functions.times import add_seconds, time_text, window_end, window_start


def filter_not_null(events: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    for column in columns:
        events = events.filter(col(column).isNotNull())
    return events


def sum_scores(events: DataFrame, *keys: str) -> DataFrame:
    """Compute `event_count` and `total_score` per key, skipping rows with a null key or score."""
    return (
        filter_not_null(events, *keys, "score")
        .groupBy(*keys)
        .agg(count("*").alias("event_count"), F.sum("score").alias("total_score"))
    )


def leaderboard_order(name_col: str, score_col: str = "total_score") -> list[Column]:
    """Return the leaderboard sort order: score descending, with ties broken by name."""
    return [desc(score_col), asc(name_col)]


def window_close_time(window_seconds: int, lateness_seconds: int = 0) -> Column:
    """Return the close time of an event's fixed window: its end plus the allowed lateness."""
    return add_seconds(window_end("event_time", window_seconds), lateness_seconds)


def assign_fixed_windows(
    events: DataFrame, window_seconds: int, lateness_seconds: int = 0
) -> DataFrame:
    """Add the event-time `window_start` and `closes_at`, the window end plus allowed lateness."""
    return (
        filter_not_null(events, "event_time")
        .withColumn("window_start", window_start("event_time", window_seconds))
        .withColumn(
            "closes_at", add_seconds("window_start", window_seconds + lateness_seconds)
        )
    )


def assign_sliding_windows(
    events: DataFrame,
    window_seconds: int,
    slide_seconds: int,
    lateness_seconds: int = 0,
) -> DataFrame:
    """Like `assign_fixed_windows`, but emit one row per sliding window containing the event."""
    window = F.window(
        "event_time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    return events.withColumn("window_start", window.start).withColumn(
        "closes_at", add_seconds("window_start", window_seconds + lateness_seconds)
    )


def arrived_before_close() -> Column:
    """Return whether an event arrived before its window closed."""
    return col("arrived_at") < col("closes_at")


def team_records(totals: DataFrame, now: Column | None = None) -> DataFrame:
    """Format team totals for output, with the window start and processing time as strings."""
    return totals.select(
        "team",
        "total_score",
        time_text("window_start").alias("window_start"),
        time_text(current_timestamp() if now is None else now).alias("processing_time"),
        *(
            ("pane_index", "timing", "event_count")
            if "pane_index" in totals.columns
            else ()
        ),
    )


def user_records(totals: DataFrame) -> DataFrame:
    """Format user totals for output, renaming `user_name` to `user`."""
    return totals.withColumnRenamed("user_name", "user")
