"""Shared helpers for running jobs on a data directory and reading their output."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, substring_index

from tallyloom.sinks.parts import create_database
from tallyloom.sources.replay import Replay, restore_in_order
from tallyloom.sources.tables import read_table, table_path
from tallyloom.storage import create_scratch_folder


def scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return an unused path for each name, all under one new scratch directory."""
    scratch_dir = create_scratch_folder(spark, "job")
    return [f"{scratch_dir}/{name}" for name in names]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path under a new scratch directory."""
    return scratch_paths(spark, name)[0]


def unique_database_name() -> str:
    """Generate a database name that is unique across runs."""
    return f"tallyloom_{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database stored in a scratch directory and return its name."""
    name = unique_database_name()
    create_database(spark, name, scratch_path(spark, "database"))
    return name


def archived_topic_address(data_dir: str, topics: str = "") -> str:
    """Return the archive address for `topics` (all by default). Message order is not guaranteed."""
    return f"{table_path(data_dir, 'topic_messages')}#{topics}"


def create_topic_replay(spark: SparkSession, data_dir: str, topic: str) -> Replay:
    """Restore a topic's archived messages as a file-based topic, ordered by publish time."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        col("topic") == topic
    )
    return restore_in_order(messages, "published_at")


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode published payloads into a string column named `message`."""
    return messages.select(col("payload").cast("string").alias("message"))


def parse_key_and_count(
    line_col: str, key_alias: str, count_alias: str
) -> list[Column]:
    """Parse `key: count` strings and return the key, count and original columns."""
    count_text = substring_index(line_col, ": ", -1)
    key = left(col(line_col), length(line_col) - length(count_text) - 2)
    return [
        key.alias(key_alias),
        count_text.cast("bigint").alias(count_alias),
        col(line_col),
    ]
