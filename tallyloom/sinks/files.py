"""Batch writers for sharded files. Each write overwrites the directory's previous output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, regexp_replace

from tallyloom import storage
from tallyloom.functions.times import MICROSECOND_TIMESTAMP_OPTIONS

OUTPUT_MARKER = "_TALLYLOOM_OUTPUT"

JSON_OPTIONS = {
    **MICROSECOND_TIMESTAMP_OPTIONS,
    "ignoreNullFields": "false",
    "maxStringLen": str(2**31 - 1),
}
CSV_OPTIONS = {
    **MICROSECOND_TIMESTAMP_OPTIONS,
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {"json": JSON_OPTIONS, "csv": CSV_OPTIONS, "parquet": {}}


def format_options(file_format: str) -> dict[str, str]:
    """Return format options that preserve nulls, whitespace, quotes, newlines and microseconds."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {sorted(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
    return rows.withColumns(
        {
            name: regexp_replace(f"`{name}`", pattern, replacement)
            for name in string_columns
        }
    )


def escape_null_markers(rows: DataFrame, file_format: str) -> DataFrame:
    """For CSV, prepend a backslash to strings that could be mistaken for the null marker."""
    return (
        _replace_in_string_columns(rows, r"\A(\\+N)\z", r"\\$1")
        if file_format == "csv"
        else rows
    )


def unescape_null_markers(rows: DataFrame, file_format: str) -> DataFrame:
    """Reverse `escape_null_markers`."""
    return (
        _replace_in_string_columns(rows, r"\A\\(\\+N)\z", "$1")
        if file_format == "csv"
        else rows
    )


@contextmanager
def own_output(spark: SparkSession, folder: str) -> Iterator[None]:
    """Guard against overwriting a directory that is not a job's output.

    The directory must be empty or contain the output marker, which is written on success.
    """
    child_names = set(storage.list_child_names(spark, folder, hidden=True)) - {
        "_temporary"
    }
    if child_names and OUTPUT_MARKER not in child_names:
        raise FileExistsError(
            f"{folder} holds {min(child_names)!r} and is no output of a job"
        )
    yield
    storage.write_text_atomic(spark, folder, OUTPUT_MARKER, "")


def _replace(rows: DataFrame, folder: str, file_format: str, **options) -> None:
    with own_output(rows.sparkSession, folder):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.save(folder, file_format, **options)


def write_lines(rows: DataFrame, line: Column | str, folder: str) -> None:
    """Write one text line per row to `.txt` files."""
    _replace(rows.select(line), folder, "text")


def write_records(rows: DataFrame, folder: str, file_format: str = "json") -> int:
    """Write rows as JSON Lines, headerless CSV or Parquet, and return the row count."""
    observation = Observation()
    observed_df = escape_null_markers(rows, file_format).observe(
        observation, count("*").alias("rows")
    )
    _replace(observed_df, folder, file_format, **format_options(file_format))
    return observation.get["rows"]


def write_csv_with_header(rows: DataFrame, folder: str) -> None:
    """Write CSV for external tools, with a header in each file and nulls as empty fields."""
    options = CSV_OPTIONS | {"header": "true", "nullValue": "", "emptyValue": ""}
    _replace(rows, folder, "csv", **options)


def write_partitioned(
    rows: DataFrame, partition_column: str, folder: str, file_format: str
) -> None:
    """Write rows in one pass, partitioned into `<partition_column>=<value>` subdirectories."""
    _replace(rows, folder, file_format, partitionBy=partition_column)
