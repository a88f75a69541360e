"""Word count jobs for files and topics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when, zeroifnull

from tallyloom.functions.text import ASCII_WORD, UNICODE_WORD, key_value_line
from tallyloom.functions.times import MINUTE
from tallyloom.jobs.common import (
    Lines,
    NumberedLines,
    Report,
    get_late_events_path,
    write_and_read_back,
)
from tallyloom.operators.ingest import decode_messages
from tallyloom.operators.scores import assign_fixed_windows
from tallyloom.operators.words import count_words, prefix_totals, build_inverted_index
from tallyloom.sinks.files import write_lines
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import PartFolder
from tallyloom.sources.files import Paths, read_lines
from tallyloom.sources.topics import open_input, open_topic
from tallyloom.storage import materialize
from tallyloom.streaming.gates import ArrivalClock
from tallyloom.streaming.runner import UNTIL_IDLE, StreamingJob, StreamOptions
from tallyloom.streaming.windows import (
    emit_at_end_of_input,
    with_arrival_watermark,
    emit_on_close,
)

STORED_COUNT_SCHEMA = "word string, word_count bigint, first_day date, last_day date, last_day_count bigint"
WINDOW_COUNT_SCHEMA = (
    "window_start timestamp, word string, word_count bigint, message string"
)


def word_count(
    spark: SparkSession, source: Paths, output: str, ascii_only: bool = False
) -> Report:
    """Count the words in text files and write one `word: count` line per word."""
    pattern = ASCII_WORD if ascii_only else UNICODE_WORD
    counts = count_words(read_lines(spark, source), pattern=pattern)
    write_lines(counts, key_value_line("word", "word_count"), output)
    return Report({"counts": read_lines(spark, output)})


def prefix_report(
    spark: SparkSession, source: Paths, word_output: str, prefix_output: str
) -> Report:
    """Count words once, then write all counts and the totals for words starting with a or b."""
    counts = materialize(count_words(read_lines(spark, source)), "counts")
    write_lines(counts, key_value_line("word", "word_count"), word_output)
    write_lines(prefix_totals(counts), key_value_line("label", "total"), prefix_output)
    return Report(
        {
            "words": read_lines(spark, word_output),
            "prefixes": read_lines(spark, prefix_output),
        }
    )


def index_words(spark: SparkSession, lines: NumberedLines, table: str) -> Report:
    """Write an inverted index of each word's files, first occurrence and relevance to those files.

    The first column of `lines` identifies the file.
    """
    return Report(
        {
            "index": write_and_read_back(
                build_inverted_index(lines, lines.columns[0]), table, "parquet"
            )
        }
    )


def load_word_counts(
    spark: SparkSession, lines: Lines, day: date, table: str
) -> Report:
    """Upsert one day's word counts into a cumulative table. Each day is loaded at most once."""
    counts_table = KeyedTable(spark, table, ["word"], STORED_COUNT_SCHEMA)
    stored_is_newer = col("stored.last_day") > day
    merged = counts_table.with_stored(count_words(lines)).select(
        "word",
        (col("word_count") + zeroifnull("stored.word_count")).alias("word_count"),
        least(lit(day), "stored.first_day").alias("first_day"),
        greatest(lit(day), "stored.last_day").alias("last_day"),
        when(stored_is_newer, col("stored.last_day_count"))
        .otherwise(col("word_count"))
        .alias("last_day_count"),
    )
    counts_table.upsert(merged, day.isoformat())
    return Report({"counts": counts_table.read()})


def word_count_topics(
    spark: SparkSession,
    output_topic: str,
    output: str,
    topic: str | None = None,
    subscription: str | None = None,
    window_seconds: int = 5 * MINUTE,
    close_by_clock: bool = False,
    options: StreamOptions = UNTIL_IDLE,
) -> Report:
    """Count a topic's words per publish-time window, and publish each window's counts once.

    Every message is counted, regardless of read order. A window is published when there is no
    backlog and a later window has started, or when the input ends. If a late message arrives after
    that, the affected counts are republished. Output messages do not identify their window, so
    the counts are also written to `output` with their window start.

    For a topic that is never idle, `close_by_clock` publishes a window and evicts its state as soon
    as the watermark (delayed by `options.disorder_seconds`) passes its end. Late messages then go
    to a separate output, and their number is reported.
    """

    def filter_complete_windows(counts: DataFrame) -> DataFrame:
        return counts.filter(
            col("window_start") < counts.agg(F.max("window_start")).scalar()
        )

    source, checkpoint = open_input(spark, topic, subscription, output)
    job = StreamingJob(spark, checkpoint, options.until)
    lines = decode_messages(source.stream(options.files_per_batch)).select(
        "line", "arrived_at", col("published_at").alias("event_time")
    )
    windowed = assign_fixed_windows(lines, window_seconds)
    watermark_delay = options.disorder_seconds
    clock = ArrivalClock(
        spark,
        checkpoint,
        get_late_events_path(output),
        col("closes_at"),
        watermark_delay,
    )
    if close_by_clock:
        on_time_lines = job.share(windowed, gate=clock).filter("NOT is_dropped")
        watermarked = with_arrival_watermark(
            on_time_lines, "closes_at", watermark_delay
        )
        counts = emit_on_close(count_words(watermarked, "window_start", "closes_at"))
    else:
        counts = emit_at_end_of_input(
            count_words(windowed, "window_start"), filter_complete_windows
        )
    messages = counts.transform(
        lambda df: df.withColumn("message", key_value_line("word", "word_count"))
    )
    target_topic = open_topic(spark, output_topic)
    counts_sink = PartFolder(spark, output, WINDOW_COUNT_SCHEMA)
    job.add(
        "counts",
        messages,
        counts_sink.write,
        job.without_repeats("counts", target_topic.publish),
    ).run()
    return Report(
        {"counts": counts_sink.read(), "messages": target_topic.read()}, clock.figures()
    )
