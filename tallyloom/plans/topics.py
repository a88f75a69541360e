"""Plans for publishing to, consuming from and monitoring topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tallyloom.jobs import topics as jobs
from tallyloom.plans import sql
from tallyloom.plans.common import (
    archived_topic_address,
    decode_payloads,
    create_scratch_database,
    scratch_path,
    scratch_paths,
)
from tallyloom.sources.replay import restore_text_files
from tallyloom.sources.tables import read_table


def job_files_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all sensor files to a topic and return its messages."""
    source = restore_text_files(read_table(spark, data_dir, "activity_lines"))
    report = jobs.files_to_topic(
        spark, source, *scratch_paths(spark, "topic", "checkpoint")
    )
    return decode_payloads(report["messages"]).withColumn(
        "byte_count", octet_length("message")
    )


JOB_FILES_TO_TOPIC_SQL = """
SELECT line AS message, strlen(line)::INT AS byte_count FROM activity_lines"""


def job_topic_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topics into a table and return the deduplicated messages."""
    subscription = scratch_path(spark, "subscription")
    jobs.create_subscription(spark, subscription, archived_topic_address(data_dir))
    report = jobs.drain_topics(
        spark, subscription, f"{create_scratch_database(spark)}.messages"
    )
    return report["messages"].select(
        "topic", "message_id", "published_at", "byte_count", "message"
    )


JOB_TOPIC_DRAIN_SQL = f"""
SELECT DISTINCT topic, message_id, {sql.utc("published_at")} AS published_at,
    octet_length(payload)::INT AS byte_count, {sql.MESSAGE_TEXT} AS message
FROM topic_messages"""


def parse_error_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, unparsable and undecodable game and sensor messages per five-minute window."""
    paths = scratch_paths(spark, "health", "rejects")
    return jobs.watch_topics(
        spark, *paths, archived_topic_address(data_dir, "game,activity")
    )["health"]


PARSE_ERROR_COUNT_SQL = f"""
SELECT topic, {sql.window_start("arrived_at", 300)} AS window_start, count(*) AS deliveries,
    count(*) FILTER (status IN ('ok', 'unlabelled')) AS accepted,
    count(*) FILTER (status NOT IN ('ok', 'unlabelled', 'undecodable')) AS num_parse_errors,
    count(*) FILTER (status = 'undecodable') AS undecodable
FROM (
    SELECT 'game' AS topic, arrived_at, status FROM {sql.parsed_games(sql.messages("game"))}
    UNION ALL
    SELECT 'activity', arrived_at, status FROM {sql.parsed_readings(sql.messages("activity"))})
GROUP BY ALL"""
