"""Counts and summaries of parsed sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    min_by,
    sqrt,
    struct,
    when,
)

from tallyloom.functions.text import composite_key
from tallyloom.functions.times import add_seconds
from tallyloom.operators.ingest import MOTION_AXES, NO_ACTIVITY
from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.operators.runs import number_runs, with_previous_row
from tallyloom.operators.scores import filter_not_null, assign_fixed_windows
from tallyloom.storage import materialize_lookup_table, materialize

_ORDER = ("event_time", "line_id")


def with_user_activity(readings: DataFrame) -> DataFrame:
    """Add `user_activity`, the composite grouping key used to count readings."""
    return readings.withColumn("user_activity", composite_key("user_name", "activity"))


def count_by_window(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Compute `activity_count` per `user_activity` and window, for batch or streaming input."""
    return (
        assign_fixed_windows(with_user_activity(readings), window_seconds)
        .groupBy("user_activity", "window_start")
        .agg(count("*").alias("activity_count"))
    )


def count_by_field(readings: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Count readings by activity and each column in `fields` (`{label: column}`) in one pass."""
    keys = (
        composite_key(column, "activity").alias(label)
        for label, column in fields.items()
    )
    unpivoted_df = readings.select(*keys).unpivot(
        [], list(fields), "key_field", "activity_key"
    )
    return (
        filter_not_null(unpivoted_df, "activity_key")
        .groupBy("key_field", "activity_key")
        .agg(count("*").alias("activity_count"))
    )


def dominant_activities(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Return each user's most frequent activity per window, breaking ties by ascending name."""
    counts = (
        assign_fixed_windows(readings, window_seconds)
        .groupBy("user_name", "window_start", "activity")
        .agg(count("*").alias("n"))
    )
    return counts.groupBy("user_name", "window_start").agg(
        min_by("activity", struct(-col("n"), "activity")).alias("activity"),
        F.max("n").alias("activity_count"),
        F.sum("n").alias("readings"),
        (F.max("n") / F.sum("n")).alias("share"),
    )


def magnitude() -> Column:
    """Return the Euclidean norm of a reading's motion vector."""
    x, y, z = map(col, MOTION_AXES)
    return sqrt(x * x + y * y + z * z)


def summarize_motion(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Compute mean, min and max magnitude of complete readings per user, activity and window."""
    magnitudes = assign_fixed_windows(readings, window_seconds).withColumn(
        "magnitude", magnitude()
    )
    return (
        magnitudes.groupBy("user_name", "activity", "window_start")
        .agg(
            count("magnitude").alias("readings"),
            avg("magnitude").alias("mean_magnitude"),
            F.min("magnitude").alias("min_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
        .filter(col("readings") > 0)
    )


def _is_within_gap(previous_col: str, gap_seconds: int) -> Column:
    return col("event_time") <= add_seconds(f"{previous_col}.event_time", gap_seconds)


def _select_timeline(readings: DataFrame) -> DataFrame:
    return readings.select("user_name", "activity", *_ORDER)


def sessionize_activities(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize each user's readings, splitting on activity changes or gaps over `gap_seconds`."""
    is_new_session = (col("activity") != col("previous.activity")) | ~_is_within_gap(
        "previous", gap_seconds
    )
    return (
        number_runs(
            _select_timeline(readings),
            "user_name",
            _ORDER,
            ["activity", "event_time"],
            is_new_session,
        )
        .groupBy("user_name", col("run_no").alias("bout_no"), "activity")
        .agg(
            F.min("event_time").alias("bout_start"),
            F.max("event_time").alias("bout_end"),
            count("*").alias("readings"),
        )
    )


def transitions(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Count direct transitions and distinct users for each pair of different activities."""
    lagged_rows = with_previous_row(
        _select_timeline(readings), "user_name", _ORDER, ["activity", "event_time"]
    )
    pair_counts = materialize(
        lagged_rows.frame()
        .filter(
            (col("activity") != col("previous.activity"))
            & _is_within_gap("previous", gap_seconds)
        )
        .groupBy(
            col("previous.activity").alias("from_activity"),
            col("activity").alias("to_activity"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_name").alias("user_count"),
        ),
        "transitions",
    )
    outgoing_totals = pair_counts.groupBy("from_activity").agg(
        F.sum("transitions").alias("leaving")
    )
    return pair_counts.join(
        materialize_lookup_table(outgoing_totals, "leaving"), "from_activity"
    ).select(*pair_counts.columns, (col("transitions") / col("leaving")).alias("share"))


def forward_fill_labels(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Return unlabelled readings filled with the user's last label, if within `gap_seconds`.

    This as-of join takes one pass over each user's readings. Labelled readings sort first when
    timestamps tie.
    """
    flagged_df = _select_timeline(readings).withColumn(
        "unlabelled", col("activity") == NO_ACTIVITY
    )
    label = when(~col("unlabelled"), struct("activity", "event_time"))
    recent_label = when(_is_within_gap("label", gap_seconds), col("label"))
    return (
        prepare_ordered_rows(
            flagged_df, ["user_name"], ["event_time", "unlabelled", "line_id"]
        )
        .last_value({"label": label})
        .frame()
        .filter("unlabelled")
        .select(
            "line_id",
            "user_name",
            "event_time",
            recent_label.activity.alias("activity"),
            recent_label.event_time.alias("labelled_at"),
        )
    )
