"""Streaming sinks that write one part per micro-batch to a folder or a warehouse table.

A micro-batch retried after a failure reuses the same part name, so writes are idempotent.
"""

import re
import threading
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyloom import storage
from tallyloom.session import create_empty_df
from tallyloom.sinks.files import (
    unescape_null_markers,
    escape_null_markers,
    format_options,
)


class Part(NamedTuple):
    """Identifies a streaming query's output for one micro-batch or one flush of its open state.

    Each `closing` part has its own sequence number in `batch_id` and replaces the previous one.
    A `provisional` part only refreshes that output and is not intended for append-only sinks.
    """

    writer: str
    batch_id: int
    closing: bool = False
    provisional: bool = False

    @property
    def name(self) -> str:
        """The part name, which sorts in write order for a given writer."""
        return (
            f"{self.writer}-end"
            if self.closing
            else f"{self.writer}-{self.batch_id:010d}"
        )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Exactly the declared columns, in order and with their types. A missing one is refused."""
    target_schema = StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if name not in rows.columns]
    if missing:
        raise ValueError(f"rows lack the declared columns {missing}")
    return rows.select(
        *(col(field.name).cast(field.dataType) for field in target_schema)
    )


class PartFolder:
    """A folder with one `part=<name>` subfolder per part, readable as an ordinary dataset."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._options = format_options(file_format)
        self._own_parts: list[str] = []

    def write(self, rows: DataFrame, part: Part) -> None:
        """Write a part. Closing parts are overwritten because more input may have arrived."""
        if part.closing:
            self._save(rows, self._location(part.name))
        else:
            self.write_once(rows, part.name)

    def write_once(
        self,
        rows: DataFrame,
        name: str,
        pre_commit_hook: Callable[[], None] = lambda: None,
    ) -> None:
        """Write a part atomically, skipping the write if the part already exists."""
        if not storage.exists(self.spark, self._location(name)):
            staging_path = f"{self.path}/_pending-{name}"
            self._save(rows, staging_path)
            pre_commit_hook()
            storage.rename(self.spark, staging_path, self._location(name))
            self._own_parts.append(name)

    def write_measured(
        self,
        rows: DataFrame,
        name: str,
        metrics: Sequence[Column],
        pre_commit_hook: Callable[[], None] = lambda: None,
    ) -> dict:
        """Call `write_once` and return the aggregate metrics observed during the write, by name.

        The part is read back to compute the metrics only if an earlier attempt already wrote it.
        """
        if not metrics:
            self.write_once(rows, name, pre_commit_hook)
            return {}
        if storage.exists(self.spark, self._location(name)):
            return self.read([name]).agg(*metrics).first().asDict()
        observation = Observation()
        self.write_once(rows.observe(observation, *metrics), name, pre_commit_hook)
        return observation.get

    def discard_own_parts(self) -> None:
        """Delete only the parts created by this instance."""
        while self._own_parts:
            storage.remove_own_folder(self.spark, self._location(self._own_parts.pop()))

    def names(self) -> list[str]:
        """Return the sorted names of the stored parts."""
        children = storage.list_child_names(self.spark, self.path)
        return [
            name.removeprefix("part=") for name in children if name.startswith("part=")
        ]

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named parts, or all existing parts by default."""
        paths = [
            self._location(name) for name in (self.names() if names is None else names)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        raw_df = self.spark.read.load(
            paths, self.file_format, self.schema, **self._options
        )
        return unescape_null_markers(raw_df, self.file_format)

    def _location(self, name: str) -> str:
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"a part is named by letters, digits, _ and -, not {name!r}"
            )
        return f"{self.path}/part={name}"

    def _save(self, rows: DataFrame, folder: str) -> None:
        writer = escape_null_markers(
            conform_to_schema(rows, self.schema), self.file_format
        ).write.mode("overwrite")
        writer.save(folder, self.file_format, **self._options)


class SplitPartFolder(PartFolder):
    """A Parquet folder that writes rows matching the `apart` predicate to separate files.

    Filters that select only matching or non-matching rows can skip the rest using file statistics.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, apart: Column):
        super().__init__(spark, path, schema)
        self.apart = apart
        self._options = {"recursiveFileLookup": "true"}

    def _save(self, rows: DataFrame, folder: str) -> None:
        flagged_df = conform_to_schema(rows, self.schema).withColumn(
            "set_apart", self.apart.eqNullSafe(True)
        )
        flagged_df.write.save(
            folder, self.file_format, "overwrite", partitionBy="set_apart"
        )


def quote_identifier(name: str) -> str:
    """Quote a possibly qualified catalog name for safe use in a SQL statement."""
    return ".".join(
        "`" + segment.replace("`", "``") + "`" for segment in name.split(".")
    )


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at `location` or in the warehouse directory."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", args={"location": location})


class PartTable:
    """A catalog table with a declared schema and one `_part` partition per part."""

    def __init__(self, spark: SparkSession, name: str, schema: str):
        """Create the table if it does not exist."""
        self.spark = spark
        self.name = quote_identifier(name)
        self.schema = schema
        # Writes to one table share a staging folder, so serialize them across a job's queries.
        self._turn = threading.Lock()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}, _part string) "
            "USING parquet PARTITIONED BY (_part)"
        )

    def write(self, rows: DataFrame, part: Part) -> None:
        """Write a part to its partition, overwriting any output from an earlier attempt."""
        with self._turn:
            rows.sparkSession.sql(
                f"INSERT OVERWRITE {self.name} PARTITION (_part = :part) BY NAME TABLE {{rows}}",
                args={"part": part.name},
                rows=conform_to_schema(rows, self.schema),
            )

    def names(self) -> list[str]:
        """Return the sorted names of the stored parts."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(row.partition.removeprefix("_part=") for row in partitions)

    def read(self, part: Part | None = None) -> DataFrame:
        """Read the declared columns of one part, or of all existing parts by default."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        return (rows.filter(col("_part") == part.name) if part else rows).drop("_part")
