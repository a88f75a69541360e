"""Streaming window aggregations over plain-text log files, written as each window closes.

The files have no arrival timestamps, so windows close by event time. An event time only advances
the watermark if it is no later than the end of its delivery period, so clock skew cannot close
windows early. A file's delivery period comes from a `delivered_by=<epoch seconds>` directory in its
path, falling back to the `delivery_seconds` period that contains its modification time.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyloom.functions.text import composite_key
from tallyloom.functions.times import MINUTE, window_end
from tallyloom.jobs.common import StreamIngestor, Report, get_late_events_path
from tallyloom.operators import ingest
from tallyloom.operators.scores import assign_fixed_windows
from tallyloom.sinks.parts import PartFolder
from tallyloom.sources.files import stream_deliveries
from tallyloom.streaming.gates import DeliveryWatermark
from tallyloom.streaming.runner import StreamingJob
from tallyloom.streaming.windows import with_arrival_watermark, emit_on_close

WINDOW_SCHEMA = (
    "name string, window_start timestamp, total bigint, written_after timestamp"
)


def _write_closed_windows(
    job: StreamingJob,
    parsed_df: DataFrame,
    name: Column,
    amount: Column,
    output: str,
    rejects: str,
    window_seconds: int,
) -> Report:
    event_time = when(col("status") == ingest.OK, col("event_time"))
    columns = {
        "name": name,
        "amount": amount.cast("bigint"),
        "event_time": event_time,
        "believed_time": when(event_time <= col("delivered_by"), event_time),
    }
    deadline = window_end("event_time", window_seconds)
    watermark = DeliveryWatermark(
        job.spark, job.checkpoint, get_late_events_path(rejects), deadline
    )
    ingestor = StreamIngestor(
        job,
        parsed_df.withColumns(columns),
        [*columns, "delivered_by"],
        rejects,
        watermark,
    )
    windowed = assign_fixed_windows(
        ingestor.events.filter("NOT is_dropped"), window_seconds
    )
    totals = (
        with_arrival_watermark(windowed, "closes_at", clock="believed_time")
        .groupBy("name", "window_start", "closes_at")
        .agg(F.sum("amount").alias("total"))
    )
    closed_windows = emit_on_close(totals).transform(
        lambda df: df.withColumn("written_after", watermark.passed_after("closes_at"))
    )
    sink = PartFolder(job.spark, output, WINDOW_SCHEMA, "json")
    job.add("windows", closed_windows, sink.write).run()
    return Report({"windows": sink.read()}, ingestor.figures())


def live_activity_windows(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    checkpoint: str,
    window_seconds: int = 2 * MINUTE,
    delivery_seconds: int = 10 * MINUTE,
    until: Literal["idle", "stopped"] = "idle",
) -> Report:
    """Stream sensor files from a directory and write activity counts as each window closes."""
    parsed_df = ingest.parse_activity_lines(
        stream_deliveries(spark, source, delivery_seconds)
    )
    job = StreamingJob(spark, checkpoint, until)
    group_key = composite_key("user_name", "activity")
    return _write_closed_windows(
        job, parsed_df, group_key, lit(1), output, rejects, window_seconds
    )


def live_team_windows(
    spark: SparkSession,
    source: str,
    output: str,
    rejects: str,
    checkpoint: str,
    window_seconds: int = 30,
    delivery_seconds: int = 10 * MINUTE,
    until: Literal["idle", "stopped"] = "idle",
) -> Report:
    """Stream game logs from a directory and write team totals as each window closes."""
    parsed_df = ingest.parse_game_lines(
        stream_deliveries(spark, source, delivery_seconds)
    )
    job = StreamingJob(spark, checkpoint, until)
    team = col("team")
    score = col("score")
    return _write_closed_windows(
        job, parsed_df, team, score, output, rejects, window_seconds
    )
