"""Jobs that publish to, consume from and monitor topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from tallyloom.functions.text import message_text
from tallyloom.functions.times import MINUTE, window_start
from tallyloom.jobs.common import RAW_MESSAGE_COLUMNS, Report
from tallyloom.operators import ingest
from tallyloom.session import cached
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import Part, PartFolder, PartTable
from tallyloom.sources.files import stream_lines
from tallyloom.sources.topics import MESSAGE_SCHEMA, open_input, open_topic, subscribe
from tallyloom.streaming.runner import UNTIL_IDLE, StreamingJob, StreamOptions
from tallyloom.streaming.triggers import deduplicate_messages

LANDED_SCHEMA = f"{MESSAGE_SCHEMA}, byte_count int, message string"
HEALTH_SCHEMA = (
    "topic string, window_start timestamp, deliveries bigint, accepted bigint, "
    "num_parse_errors bigint, undecodable bigint"
)


def create_subscription(spark: SparkSession, subscription: str, topic: str) -> Report:
    """Create the subscription directory that tracks one job's read position in a topic."""
    subscribe(spark, subscription, topic)
    return Report()


def files_to_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
) -> Report:
    """Publish each line of a directory's existing and newly arriving files as a UTF-8 message."""
    lines = stream_lines(spark, source, options.files_per_batch)
    target_topic = open_topic(spark, topic)
    job = StreamingJob(spark, checkpoint, options.until)
    job.add(
        "lines", lines.select(col("line").alias("message")), target_topic.publish
    ).run()
    return Report({"messages": target_topic.read()})


def drain_topics(
    spark: SparkSession,
    subscription: str,
    table: str,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Deduplicate a subscription's pending messages and write them to a table with raw payloads."""
    source, checkpoint = open_input(spark, None, subscription)
    landing_table = PartTable(spark, table, LANDED_SCHEMA)
    payload_columns = {
        "byte_count": octet_length("payload"),
        "message": message_text(col("payload")),
    }
    messages = deduplicate_messages(
        source.stream(options.files_per_batch), ["topic", "message_id"]
    )
    job = StreamingJob(spark, checkpoint, options.until)
    job.add(
        "messages",
        messages.transform(lambda df: df.withColumns(payload_columns)),
        landing_table.write,
    )
    job.run()
    return Report({"messages": landing_table.read()})


def watch_topics(
    spark: SparkSession,
    table: str,
    rejects: str,
    topic: str | None = None,
    subscription: str | None = None,
    game_topic: str = "game",
    activity_topic: str = "activity",
    window_seconds: int = 5 * MINUTE,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Count valid, unparsable and undecodable game and sensor messages per topic and window."""
    source, checkpoint = open_input(spark, topic, subscription, table)
    messages = ingest.decode_messages(source.stream(options.files_per_batch))
    games = ingest.parse_game_lines(messages.filter(col("topic") == game_topic))
    readings = ingest.parse_activity_lines(
        messages.filter(col("topic") == activity_topic)
    )
    parsed = games.select(*RAW_MESSAGE_COLUMNS, "status").union(
        readings.select(*RAW_MESSAGE_COLUMNS, "status")
    )
    health_table = KeyedTable(spark, table, ["topic", "window_start"], HEALTH_SCHEMA)
    quarantine = PartFolder(spark, rejects, f"{MESSAGE_SCHEMA}, reason string")

    def write_batch(batch: DataFrame, part: Part) -> None:
        with cached(batch):
            quarantine.write(ingest.rejected(batch, RAW_MESSAGE_COLUMNS), part)
            windowed = batch.withColumn(
                "window_start", window_start("published_at", window_seconds)
            )
            health_table.add(
                ingest.compute_delivery_metrics(windowed, health_table.keys), part
            )

    StreamingJob(spark, checkpoint, options.until).add(
        "health", parsed, write_batch
    ).run()
    return Report({"health": health_table.read(), "rejects": quarantine.read()})
