"""Batch and streaming readers for text, CSV and JSON files."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    count,
    format_string,
    get,
    ifnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    split,
    timestamp_micros,
    timestamp_seconds,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyloom import storage
from tallyloom.functions.csv import csv_fields
from tallyloom.functions.times import window_end
from tallyloom.operators.ingest import (
    parse_fields_by_header,
    header_positions,
    extract_named_fields,
)
from tallyloom.session import core_count
from tallyloom.sinks.files import unescape_null_markers, format_options

Paths = str | list[str]

BATCH_BYTES_PER_CORE = 128 * 2**20
ALL_FILES = 2**31 - 1

# By default a file stream ignores files that are a week older than the newest it has seen.
READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, folders or glob patterns into a `line` column, one row per line."""
    return spark.read.text(paths).select(col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `file`, `line_no` (1-based) and `line` without forcing each file into a single task.

    A task reads a file block's lines in order and assigns them consecutive IDs. The line number is
    the position within the block plus the line counts of the file's preceding blocks. The IDs are
    materialized before counting because a second scan might split the files differently.
    """
    lines = storage.materialize(
        spark.read.text(paths, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        ),
        "lines",
    )
    window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("lines").over(window)) - col("first_id") + 1
    offsets = (
        lines.groupBy("file", "block")
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select("file", "block", offset.alias("shift"))
    )
    return lines.join(
        storage.materialize_lookup_table(offsets, "shifts"), ["file", "block"]
    ).select("file", (col("row_id") + col("shift")).alias("line_no"), "line")


def read_lines_with_header_flag(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `file`, `line` and `is_header` (a file's first line) without materializing or shuffling."""

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    # Relies on a task reading each block's lines in order. No filter may run before this UDF.
    is_first_in_block = differs_from_previous.asNondeterministic()(
        xxhash64(file_path, block_start)
    )
    return spark.read.text(paths, recursiveFileLookup=True).select(
        file_path.alias("file"),
        col("value").alias("line"),
        (is_first_in_block & (block_start == 0)).alias("is_header"),
    )


def _read_headers(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return each `file` with its first `line`."""
    lines = spark.read.text(paths, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    indexed_lines = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id()
    )
    by_file = indexed_lines.toDF("file", "line", "place").groupBy("file")
    return by_file.agg(min_by("line", "place").alias("line"))


def read_csv_columns(
    spark: SparkSession, paths: Paths, names: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read the named string columns from CSV files with varying headers. Missing columns are null.

    With `multi_line`, quoted fields may contain line breaks, which are normalized to LF, and short
    records are padded with empty strings. Such files are not splittable, so one task reads each.
    """
    positions = header_positions(_read_headers(spark, paths), names, "file")
    if multi_line:
        max_position = F.max(array_max(array(*positions.columns[1:])))
        num_fields = (positions.agg(max_position).first()[0] or 0) + 1
        schema = ", ".join(f"field_{index} string" for index in range(num_fields))
        options = {
            "header": True,
            "multiLine": True,
            "escape": '"',
            "recursiveFileLookup": True,
        }
        records = spark.read.csv(paths, schema, **options)
        fields = (
            regexp_replace(ifnull(c, lit("")), "\r\n?", "\n") for c in records.columns
        )
        rows = records.select("_metadata.file_path", array(*fields))
    else:
        lines = read_lines_with_header_flag(spark, paths).filter(
            "NOT is_header AND line != ''"
        )
        rows = lines.select("file", csv_fields(col("line")))
    return (
        rows.toDF("file", "_fields")
        .join(positions, "file")
        .select(*extract_named_fields(names))
    )


def read_csv_by_header(
    spark: SparkSession, paths: Paths, names: Sequence[str]
) -> DataFrame:
    """Read `file`, `line_no` and the named string columns from CSV files with varying headers."""
    return parse_fields_by_header(read_numbered_lines(spark, paths), names, "file")


def read_headerless_csv(
    spark: SparkSession, paths: Paths, names: Sequence[str]
) -> DataFrame:
    """Read each non-empty line's leading fields as string columns. Only missing fields are null."""
    lines = read_lines(spark, paths).filter(col("line") != "")
    return lines.select(csv_fields(col("line")).alias("fields")).select(
        *(get("fields", index).alias(name) for index, name in enumerate(names))
    )


def read_records(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str,
    file_format: str = "json",
) -> DataFrame:
    """Read JSON Lines, headerless CSV or Parquet with an explicit schema."""
    raw_df = spark.read.load(paths, file_format, schema, **format_options(file_format))
    return unescape_null_markers(raw_df, file_format)


def read_parquet(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read Parquet from files, folders or glob patterns."""
    return spark.read.load(paths, "parquet")


def read_json_arrays(spark: SparkSession, paths: Paths, schema: str) -> DataFrame:
    """Read one row per object from files that each hold a JSON array. Fail on malformed files."""
    return spark.read.json(
        paths, schema, multiLine=True, mode="FAILFAST", allowSingleQuotes=False
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from a folder or glob, oldest first, in bounded batches."""
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {"maxBytesPerTrigger": core_count(spark) * BATCH_BYTES_PER_CORE}
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(
        path, file_format, schema, **READ_ALL_FILES_OPTIONS, **rate_limit
    )


def stream_deliveries(
    spark: SparkSession, path: str, delivery_seconds: int
) -> DataFrame:
    """Stream text files as `line` and `delivered_by`, the end of the file's delivery window.

    The timestamp comes from a `delivered_by=<epoch seconds>` folder in the path, falling back to
    the end of the window containing the file's modification time. Each micro-batch reads all
    available files.
    """
    path_epoch = regexp_extract("_metadata.file_path", r"/delivered_by=(-?[0-9]+)/", 1)
    fallback = window_end("_metadata.file_modification_time", delivery_seconds)
    return stream_files(spark, path, "text", "value string", ALL_FILES).select(
        coalesce(timestamp_seconds(path_epoch.try_cast("bigint")), fallback).alias(
            "delivered_by"
        ),
        col("value").alias("line"),
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    stamped: bool = False,
) -> DataFrame:
    """Stream log files as `arrived_at`, `line_id` and `line`. The first two form the sort key.

    Lines in a plain file use the file's modification time as their arrival time. In a `stamped`
    file, a collector has prefixed each line with its arrival time in epoch microseconds and a
    sequence number, each followed by a tab.
    """
    raw_df = stream_files(spark, path, "text", "value string", files_per_batch)
    if not stamped:
        return raw_df.select(
            col("_metadata.file_modification_time").alias("arrived_at"),
            format_string(
                "%s@%020d", "_metadata.file_path", "_metadata.file_block_start"
            ).alias("line_id"),
            col("value").alias("line"),
        )
    fields = split("value", "\t", 3)
    return raw_df.select(
        timestamp_micros(get(fields, 0).try_cast("bigint")).alias("arrived_at"),
        get(fields, 1).try_cast("bigint").alias("line_id"),
        get(fields, 2).alias("line"),
    )
