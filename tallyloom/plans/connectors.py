"""Queries that exercise each source and sink type. Sink output is always read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, replace

from tallyloom.jobs.common import write_and_read_back
from tallyloom.jobs.live_boards import EVENT_SCHEMA
from tallyloom.ml.features import LABELLED_COLUMNS
from tallyloom.operators.ingest import decode_messages
from tallyloom.plans import sql
from tallyloom.plans.common import (
    archived_topic_address,
    create_scratch_database,
    scratch_path,
)
from tallyloom.session import repartition_if_needed
from tallyloom.sinks.files import write_csv_with_header
from tallyloom.sinks.parts import PartFolder, PartTable
from tallyloom.sources import files
from tallyloom.sources.replay import restore_text_files
from tallyloom.sources.tables import read_query, read_table, stream_table, table_path
from tallyloom.sources.topics import open_topic
from tallyloom.streaming.runner import StreamingJob

_ALL_EVENTS_SQL = f"""
SELECT event_id, user_name, team, score, event_time, arrived_at
FROM {sql.game_events("event_id")}"""


def _write_and_read_back(
    spark: SparkSession, stream: DataFrame, sink: PartFolder | PartTable
) -> DataFrame:
    StreamingJob(spark, scratch_path(spark, "checkpoint")).add(
        "rows", stream, sink.write
    ).run()
    return sink.read()


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the text files that match a glob pattern."""
    input_dir = restore_text_files(read_table(spark, data_dir, "text_lines"))
    return files.read_lines(spark, f"{input_dir}/*.txt")


TEXT_SCAN_SQL = "SELECT line FROM text_lines"


def text_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the game log files as a stream."""
    lines = files.stream_lines(
        spark, restore_text_files(read_table(spark, data_dir, "game_lines"))
    )
    return _write_and_read_back(
        spark, lines, PartFolder(spark, scratch_path(spark, "lines"), "line string")
    )


TEXT_STREAM_SCAN_SQL = "SELECT line FROM game_lines"


def csv_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless patient CSV files into nine named string columns."""
    input_dir = restore_text_files(read_table(spark, data_dir, "patient_lines"))
    return files.read_headerless_csv(spark, input_dir, LABELLED_COLUMNS)


CSV_SCHEMA_SCAN_SQL = f"""
SELECT {sql.format_per_feature("f[#] AS @")}, f[9] AS class_label
FROM (SELECT {sql.csv_fields("line")} AS f FROM patient_lines WHERE line != '')"""


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to CSV with headers and multiline fields, then read them back."""
    columns = ["doc_id", "text", "lang", "source"]
    csv_dir = scratch_path(spark, "documents")
    write_csv_with_header(
        repartition_if_needed(
            read_table(spark, data_dir, "documents").select(*columns)
        ),
        csv_dir,
    )
    newline_count = length("text") - length(replace("text", lit("\n")))
    return files.read_csv_columns(
        spark, [csv_dir], columns, multi_line=True
    ).withColumns(
        {"doc_id": col("doc_id").try_cast("bigint"), "line_breaks": newline_count}
    )


CSV_MULTILINE_SCAN_SQL = r"""
SELECT *, (len(string_split(text, chr(10))) - 1)::INT AS line_breaks
FROM (
    SELECT doc_id,
        regexp_replace(coalesce(COLUMNS('^(text|lang|source)$'), ''), '\r\n?', chr(10), 'g')
    FROM documents)"""


def sql_query_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `patient_records` warehouse table with a SQL query."""
    return read_query(
        spark, f"SELECT * FROM parquet.`{table_path(data_dir, 'patient_records')}`"
    )


SQL_QUERY_SOURCE_SQL = "SELECT * FROM patient_records"


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and decode all topics, including redeliveries. Undecodable payloads become null."""
    messages = decode_messages(
        open_topic(spark, archived_topic_address(data_dir)).stream()
    )
    schema = "topic string, message_id bigint, line string"
    return _write_and_read_back(
        spark, messages, PartFolder(spark, scratch_path(spark, "messages"), schema)
    )


TOPIC_SOURCE_SQL = (
    f"SELECT topic, message_id, {sql.MESSAGE_TEXT} AS line FROM topic_messages"
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write game events to headerless CSV files and read them back."""
    events = read_table(spark, data_dir, "game_events")
    return write_and_read_back(events, scratch_path(spark, "events"), "csv")


CSV_SINK_SQL = _ALL_EVENTS_SQL


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write game events to JSON Lines files and read them back."""
    events = read_table(spark, data_dir, "game_events")
    return write_and_read_back(events, scratch_path(spark, "events"), "json")


JSON_SINK_SQL = _ALL_EVENTS_SQL


def stream_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game events to JSON files, one directory per micro-batch, and read them back."""
    sink = PartFolder(spark, scratch_path(spark, "events"), EVENT_SCHEMA, "json")
    return _write_and_read_back(
        spark, stream_table(spark, data_dir, "game_events"), sink
    )


STREAM_FILE_SINK_SQL = _ALL_EVENTS_SQL


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game events to a new warehouse table with an explicit schema and read them back."""
    sink = PartTable(spark, f"{create_scratch_database(spark)}.events", EVENT_SCHEMA)
    return _write_and_read_back(
        spark, stream_table(spark, data_dir, "game_events"), sink
    )


TABLE_SINK_SQL = _ALL_EVENTS_SQL
