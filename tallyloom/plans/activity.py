"""Queries over the sensor readings in `activity_lines` and the `activity` topic."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import activity as jobs
from tallyloom.operators import activity, ingest
from tallyloom.plans import sql
from tallyloom.plans.common import (
    archived_topic_address,
    parse_key_and_count,
    decode_payloads,
    scratch_paths,
)
from tallyloom.session import repartition_if_needed
from tallyloom.sources.replay import restore_text_files
from tallyloom.sources.tables import read_table

GAP_SECONDS = 120

_READINGS_SQL = sql.parsed_readings("activity_lines")
_LABELLED_READINGS_SQL = f"""(
    SELECT *, {sql.window_start("event_time", 120)} AS window_start
    FROM {_READINGS_SQL} WHERE status = 'ok')"""
_WITH_PREVIOUS_SQL = f"""(
    SELECT *, lag(activity) OVER timeline AS before,
        event_time - lag(event_time) OVER timeline <= INTERVAL 120 SECOND AS is_near
    FROM {_LABELLED_READINGS_SQL} WINDOW timeline AS (PARTITION BY user_name ORDER BY event_time, line_id))"""


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "activity_lines").select("line_id", "line")
    )


def _read_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.accepted(ingest.parse_activity_lines(_read_lines(spark, data_dir)))


def filter_null_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, labelled readings used by the activity reports."""
    return _read_labelled_readings(spark, data_dir).select(
        "line_id", "user_name", "activity", "event_time"
    )


FILTER_NULL_ACTIVITY_SQL = (
    f"SELECT line_id, user_name, activity, event_time FROM {_LABELLED_READINGS_SQL}"
)


def activity_count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per user, activity and two-minute tumbling window in batch mode."""
    return activity.count_by_window(
        _read_labelled_readings(spark, data_dir), jobs.WINDOW_SECONDS
    )


ACTIVITY_COUNT_TUMBLING_SQL = f"""
SELECT user_name || '_' || activity AS user_activity, window_start, count(*) AS activity_count
FROM {_LABELLED_READINGS_SQL} GROUP BY ALL"""


def job_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor file job and return its counts per user, activity and two-minute window."""
    source = restore_text_files(read_table(spark, data_dir, "activity_lines"))
    paths = scratch_paths(spark, "counts", "rejects", "checkpoint")
    return jobs.activity_files(spark, source, *paths)["counts"]


JOB_ACTIVITY_FILES_SQL = ACTIVITY_COUNT_TUMBLING_SQL


def job_activity_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running counts the topic job publishes every 100 readings per user and activity."""
    paths = scratch_paths(spark, "counts", "rejects")
    report = jobs.activity_topics(
        spark, *paths, archived_topic_address(data_dir, "activity")
    )
    columns = parse_key_and_count("message", "user_activity", "activity_count")
    return decode_payloads(report["messages"]).select(*columns)


JOB_ACTIVITY_TOPICS_SQL = f"""
SELECT user_activity, activity_count, user_activity || ': ' || activity_count AS message
FROM (
    SELECT user_name || '_' || activity AS user_activity,
        row_number() OVER (PARTITION BY user_activity) AS activity_count
    FROM {sql.parsed_readings(sql.messages("activity"))} WHERE status = 'ok')
WHERE activity_count % 100 = 0"""


def activity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per activity, grouped separately by user, device and device model."""
    fields = {"user": "user_name", "device": "device", "model": "device_model"}
    return activity.count_by_field(_read_labelled_readings(spark, data_dir), fields)


ACTIVITY_COUNT_SQL = f"""
SELECT key_field, name || '_' || activity AS activity_key, count(*) AS activity_count
FROM (
    SELECT activity, unnest(['user', 'device', 'model']) AS key_field,
        unnest([user_name, device, device_model]) AS name
    FROM {_LABELLED_READINGS_SQL})
WHERE name IS NOT NULL GROUP BY ALL"""


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's readings into single-activity bouts with start and end times."""
    return activity.sessionize_activities(
        _read_labelled_readings(spark, data_dir), GAP_SECONDS
    )


ACTIVITY_BOUTS_SQL = f"""
SELECT user_name, bout_no, activity, min(event_time) AS bout_start, max(event_time) AS bout_end,
    count(*) AS readings
FROM (
    SELECT *, count(*) FILTER ((before = activity AND is_near) IS NOT TRUE)
        OVER (PARTITION BY user_name ORDER BY event_time, line_id) AS bout_no
    FROM {_WITH_PREVIOUS_SQL})
GROUP BY ALL"""


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions from one activity to another."""
    return activity.transitions(_read_labelled_readings(spark, data_dir), GAP_SECONDS)


ACTIVITY_TRANSITIONS_SQL = f"""
SELECT before AS from_activity, activity AS to_activity, count(*) AS transitions,
    count(DISTINCT user_name) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY before) AS share
FROM {_WITH_PREVIOUS_SQL} WHERE before != activity AND is_near GROUP BY before, activity"""


def dominant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent activity per two-minute window."""
    return activity.dominant_activities(
        _read_labelled_readings(spark, data_dir), jobs.WINDOW_SECONDS
    )


DOMINANT_ACTIVITY_SQL = f"""
SELECT user_name, window_start, activity, count(*) AS activity_count,
    (sum(count(*)) OVER (PARTITION BY user_name, window_start))::BIGINT AS readings,
    activity_count / readings AS share
FROM {_LABELLED_READINGS_SQL} GROUP BY user_name, window_start, activity
QUALIFY row_number() OVER (
    PARTITION BY user_name, window_start ORDER BY count(*) DESC, activity) = 1"""


def activity_label_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlabelled readings, forward-filling each user's last label for up to two minutes."""
    readings = ingest.filter_valid(
        ingest.parse_activity_lines(_read_lines(spark, data_dir))
    )
    return activity.forward_fill_labels(readings, GAP_SECONDS)


ACTIVITY_LABEL_FILL_SQL = f"""
WITH readings AS MATERIALIZED (SELECT * FROM {_READINGS_SQL})
SELECT u.line_id, u.user_name, u.event_time, l.activity, l.event_time AS labelled_at
FROM (SELECT * FROM readings WHERE status = 'unlabelled') u
LEFT JOIN (SELECT * FROM readings WHERE status = 'ok') l ON l.user_name = u.user_name
    AND l.event_time BETWEEN u.event_time - INTERVAL 120 SECOND AND u.event_time
QUALIFY row_number() OVER (PARTITION BY u.line_id ORDER BY l.event_time DESC, l.line_id DESC) = 1"""


def sensor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute motion magnitude statistics per user, activity and two-minute window."""
    return activity.summarize_motion(
        _read_labelled_readings(spark, data_dir), jobs.WINDOW_SECONDS
    )


SENSOR_WINDOW_STATS_SQL = f"""
SELECT user_name, activity, window_start, count(*) AS readings, avg(size) AS mean_magnitude,
    min(size) AS min_magnitude, max(size) AS max_magnitude
FROM (SELECT *, sqrt(x * x + y * y + z * z) AS size FROM {_LABELLED_READINGS_SQL})
WHERE size IS NOT NULL GROUP BY ALL"""


def activity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity of each held-out or unlabelled reading from its motion data."""
    paths = scratch_paths(spark, "output", "model")
    return jobs.recognise_activities(spark, _read_lines(spark, data_dir), *paths)[
        "predictions"
    ]
