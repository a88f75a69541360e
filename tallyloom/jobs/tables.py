"""Jobs that create, append to, export and drop training tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct

from tallyloom.functions.json import to_json_string
from tallyloom.jobs.common import Report, Table
from tallyloom.sinks.files import write_lines
from tallyloom.sinks.parts import quote_identifier
from tallyloom.sources.files import Paths, read_json_arrays
from tallyloom.tables.journal import open_journal
from tallyloom.tables.store import ID, TrainingTables


def create_table(
    spark: SparkSession, database: str, table: str, columns: Sequence[str]
) -> Report:
    """Create a training table with the given numeric columns if it does not exist."""
    return Report(
        figures={"created": TrainingTables(spark, database).create(table, columns)}
    )


def append_to_table(
    spark: SparkSession, database: str, table: str, source: Paths
) -> Report:
    """Append records from JSON files, each containing an array of objects, to a training table."""
    tables = TrainingTables(spark, database)
    schema = ", ".join(
        f"{quote_identifier(name)} double" for name in tables.columns(table)
    )
    tables.append(table, read_json_arrays(spark, source, schema))
    return Report(figures={"row_count": tables.highest_id(table)})


def export_table(spark: SparkSession, database: str, table: str, output: str) -> Report:
    """Export a training table as JSON lines in insertion order, keeping nulls and omitting the id."""
    tables = TrainingTables(spark, database)
    record_json = to_json_string(struct(*tables.columns(table)))
    df = tables.read_with_ids(table)
    write_lines(df.orderBy(ID), record_json, output)
    return Report({"rows": df.withColumn("_record", record_json)})


def drop_table(spark: SparkSession, database: str, table: str) -> Report:
    """Drop a training table and its data. Raise an error if the table does not exist."""
    TrainingTables(spark, database).drop(table)
    return Report()


def apply_table_requests(
    spark: SparkSession, requests: Table, database: str, location: str | None = None
) -> Report:
    """Apply unprocessed create, append, read and drop requests from a log, and report the outcomes.

    A missing database is created under `location`, or in the warehouse directory by default.
    """
    journal = open_journal(spark, database, location)
    journal.apply(requests)
    return Report({"outcomes": journal.outcomes()})
