"""Streaming sessionization of gameplay events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window

from tallyloom.functions.times import add_seconds
from tallyloom.streaming.outputs import StatefulStream
from tallyloom.streaming.windows import with_arrival_watermark, emit_on_close


def sessions(
    events_df: DataFrame,
    key: str,
    gap_seconds: int,
    lateness_seconds: int,
    disorder_seconds: int = 0,
) -> StatefulStream:
    """Sessionize each key's events with gaps of at most `gap_seconds`, and emit final sessions.

    An event that arrives `lateness_seconds` or more after its event time is dropped. A session is
    therefore final that long after its gap expires; until then, a late event can extend it or
    merge it with the next session.
    """
    on_time_df = events_df.filter(
        col("arrived_at") < add_seconds("event_time", lateness_seconds)
    )
    sessions_df = (
        with_arrival_watermark(
            on_time_df, "event_time", lateness_seconds + disorder_seconds
        )
        .groupBy(key, session_window("event_time", f"{gap_seconds} seconds"))
        .agg(count("*").alias("event_count"), F.sum("score").alias("total_score"))
    )
    bounds = {
        "session_start": col("session_window.start"),
        "session_end": add_seconds("session_window.end", -gap_seconds),
    }
    return emit_on_close(sessions_df).transform(
        lambda df: df.withColumns(bounds).drop("session_window")
    )
