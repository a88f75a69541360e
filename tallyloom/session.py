"""SparkSession setup and helpers for running Spark actions."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.RLock()


def get_session(app_name: str = "tallyloom") -> SparkSession:
    """Get or create a SparkSession. Master and resources are configured by `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of every column operation triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of available cores."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive execution coalesces small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_input_partitions(scan: DataFrame) -> int:
    """Return the number of input partitions. This plans the scan without reading data."""
    return scan.rdd.getNumPartitions()


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition to the core count if the input has fewer partitions than cores.

    Intended for expensive per-row work on small or unsplittable inputs. Inputs with enough
    partitions are returned unchanged.
    """
    num_cores = core_count(rows.sparkSession)
    return (
        rows.repartition(num_cores)
        if count_input_partitions(rows) < num_cores
        else rows
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_local_df(spark, [], schema)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
