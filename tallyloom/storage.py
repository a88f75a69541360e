"""Utilities for Hadoop-compatible file systems and for scratch space shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from tallyloom.session import is_local

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_FIELD = 16

_temp_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system."""
    return _resolve_hadoop_path(spark, path)[0].getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(
    spark: SparkSession, folder: str, hidden: bool = False
) -> list[str]:
    """List sorted entry names, excluding hidden ones by default. Return [] for a missing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, since one Py4J call per path is slow for a large folder.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if hidden or not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising OSError on failure."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Call this only on folders created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text_atomic(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, staging_path = _resolve_hadoop_path(spark, f"{folder}/_{name}")
    stream = fs.create(staging_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, f"{folder}/_{name}", f"{folder}/{name}")


def read_text_file(spark: SparkSession, folder: str, name: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    name = f"tallyloom-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{_get_scratch_root(spark)}/{name}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    folder = fs.makeQualified(hadoop_path).toString()
    if (created_folders := _temp_paths.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created within this context on exit. Intended for repeated steps."""
    created_folders: list[str] = []
    token = _temp_paths.set(created_folders)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for folder in created_folders:
            remove_own_folder(spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch table and reload it, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/table"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Materialize rows and return them with an integer aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"] or 0


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the lookup side of a potentially skewed join, and broadcast it if small.

    Materializing also helps large tables: AQE splits a skewed partition only when neither side of
    the join comes directly from an aggregation. Nested columns are not supported.
    """
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(BYTES_PER_FIELD * len(rows.columns)))
    lookup_df, total_bytes = materialize_with_metric(rows, label, F.sum(row_bytes))
    return (
        lookup_df.hint("broadcast") if total_bytes <= MAX_BROADCAST_BYTES else lookup_df
    )
