"""Restore archived rows to their original file and stream formats for reprocessing."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    repeat,
    size,
    substring_index,
    unix_micros,
    unix_seconds,
    when,
)

from tallyloom import storage
from tallyloom.functions.times import utc_day, window_end
from tallyloom.session import (
    core_count,
    shuffle_partitions,
    count_input_partitions,
    repartition_if_needed,
)
from tallyloom.sources.files import ALL_FILES
from tallyloom.streaming.runner import StreamOptions

MIN_RANGES_SETTING = "spark.tallyloom.minReplayRanges"
LINES_PER_CHUNK = 1_000_000
BYTE_ORDER_MARK = "\ufeff"

Result = TypeVar("Result")


class Replay(NamedTuple):
    """Rows staged in one folder per time range, and the input `folder` that a job should watch."""

    spark: SparkSession
    held_back: str
    folder: str

    def through(self, job: Callable[..., Result], *args, **kwargs) -> Result:
        """Feed the staged time ranges to a streaming job in order, one micro-batch per range."""
        names = sorted(
            storage.list_child_names(self.spark, self.held_back),
            key=lambda n: (len(n), n),
        )
        storage.make_folder(self.spark, self.folder)
        for name in names:
            storage.rename(
                self.spark, f"{self.held_back}/{name}", f"{self.folder}/{name}"
            )
            if name != names[-1]:
                job(
                    self.spark,
                    *args,
                    **kwargs,
                    options=StreamOptions("idle", ALL_FILES),
                )
        return job(self.spark, *args, **kwargs, options=StreamOptions("end", ALL_FILES))


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Double a leading byte order mark (BOM) on a file's first line, since readers strip one."""
    needs_escape = is_first_line & col("line").startswith(BYTE_ORDER_MARK)
    return when(needs_escape, concat(lit(BYTE_ORDER_MARK), "line")).otherwise(
        col("line")
    )


def restore_text_files(lines: DataFrame) -> str:
    """Write each row's `line` to text files in scratch space, and return the folder."""
    folder = f"{storage.create_scratch_folder(lines.sparkSession, 'files')}/lines"
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    repartition_if_needed(lines.select("line")).select(
        _escape_leading_bom(is_first_line)
    ).write.text(folder)
    return folder


def restore_csv_files(lines: DataFrame, lines_per_piece: int = LINES_PER_CHUNK) -> str:
    """Rebuild CSV files with headers from `file_id`, `line_no` and `line`, and return the folder.

    Large files are split into chunks that each repeat the header, so no single task writes the
    whole file. Lines missing from the archive are left blank to preserve line numbers.
    """
    folder = f"{storage.create_scratch_folder(lines.sparkSession, 'files')}/csv"
    chunk_keys = ["file_id", "skipped"]
    chunk_offset = floor((col("line_no") - 2) / lines_per_piece) * lines_per_piece
    data = lines.filter(col("line_no") != 1).withColumn("skipped", chunk_offset)
    headers = (
        data.select(*chunk_keys)
        .distinct()
        .join(lines.filter(col("line_no") == 1), "file_id")
    )
    chunked_df = data.withColumn(
        "line_no", col("line_no") - col("skipped")
    ).unionByName(headers)
    prev_line_no = lag("line_no", 1, 0).over(
        Window.partitionBy(*chunk_keys).orderBy("line_no")
    )
    padding = repeat(lit("\n"), (col("line_no") - prev_line_no - 1).cast("int"))
    # A small input can still produce many files, so AQE must not coalesce these partitions.
    (
        chunked_df.repartition(shuffle_partitions(lines.sparkSession), *chunk_keys)
        .withColumn("line", concat(padding, _escape_leading_bom(col("line_no") == 1)))
        .sortWithinPartitions(*chunk_keys, "line_no")
        .select(*chunk_keys, "line")
        .write.partitionBy(*chunk_keys)
        .text(folder)
    )
    return folder


def with_archive_positions(rows: DataFrame) -> DataFrame:
    """Map `file` and `line_no` of restored CSV files to the archive's file IDs and line numbers."""

    def get_partition_value(name: str) -> Column:
        return substring_index(substring_index("file", f"/{name}=", -1), "/", 1).cast(
            "bigint"
        )

    return rows.select(
        get_partition_value("file_id").alias("file_id"),
        (get_partition_value("skipped") + col("line_no")).cast("int").alias("line_no"),
        *(name for name in rows.columns if name not in ("file", "line_no")),
    )


def restore_days(lines: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Partition lines by the UTC day of `arrived_at` and yield (day, DataFrame), oldest first."""
    spark = lines.sparkSession
    folder = f"{storage.create_scratch_folder(spark, 'files')}/days"
    by_day = lines.select(utc_day("arrived_at").alias("day"), "line")
    by_day.write.partitionBy("day").parquet(folder)
    for name in storage.list_child_names(spark, folder):
        day = date.fromisoformat(name.removeprefix("day="))
        yield day, spark.read.schema("line string").parquet(f"{folder}/{name}")


def restore_deliveries(lines: DataFrame, delivery_seconds: int) -> str:
    """Write lines partitioned by the delivery window of `arrived_at`, and return the folder."""
    folder = f"{storage.create_scratch_folder(lines.sparkSession, 'files')}/deliveries"
    delivered_by = unix_seconds(window_end("arrived_at", delivery_seconds)).alias(
        "delivered_by"
    )
    # Sort lines with a leading BOM last, since readers strip a BOM at the start of a file.
    rows = repartition_if_needed(lines.select(delivered_by, "line"))
    rows = rows.sortWithinPartitions(
        "delivered_by", col("line").startswith(BYTE_ORDER_MARK)
    )
    rows.write.partitionBy("delivered_by").text(folder)
    return folder


def _write_time_ranges(
    rows: DataFrame,
    timestamp_col: str,
    columns: Sequence[Column | str],
    file_format: str,
) -> Replay:
    """Partition rows into time ranges of about one file split per core. No sort is required."""
    spark = rows.sparkSession
    root = storage.create_scratch_folder(spark, "replay")
    required_ranges = math.ceil(count_input_partitions(rows) / core_count(spark))
    num_ranges = max(required_ranges, int(spark.conf.get(MIN_RANGES_SETTING, "1")))
    micros, bounds = unix_micros(timestamp_col), []
    if quantiles := [i / num_ranges for i in range(1, num_ranges)]:
        bounds = rows.agg(percentile_approx(micros, quantiles)).first()[0] or []
    range_id = size(
        F.filter(lit(bounds).cast("array<bigint>"), lambda bound: bound <= micros)
    )
    writer = (
        repartition_if_needed(rows)
        .select(*columns, range_id.alias("range"))
        .write.partitionBy("range")
    )
    writer.save(f"{root}/held-back", file_format)
    return Replay(spark, f"{root}/held-back", f"{root}/files")


def restore_in_order(rows: DataFrame, timestamp_col: str) -> Replay:
    """Stage rows as Parquet files for replay to a file stream in `timestamp_col` order."""
    return _write_time_ranges(rows, timestamp_col, rows.columns, "parquet")


def restore_stamped_logs(lines: DataFrame) -> Replay:
    """Stage `arrived_at`, `line_id` and `line` as timestamped collector logs for ordered replay."""
    log_line = concat_ws("\t", unix_micros("arrived_at"), "line_id", "line").alias(
        "line"
    )
    return _write_time_ranges(lines, "arrived_at", [log_line], "text")
